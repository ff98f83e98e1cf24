"""Partitioned file-based datasets with explicit schemas, and their write modes."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from chattertape.session import create_empty_df, session_defaults
from chattertape.sources import folders

# Spark's partition directory naming: the null placeholder and the characters that it escapes.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# The cost of a small write is dominated by file count rather than data size, so it should
# not be coalesced into a single task.
_WRITE_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Use concurrent file writers to avoid a sort when a task writes to only a few partitions.
_UNORDERED_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# A metadata-only Parquet file that lets any reader get the schema of an empty table.
SCHEMA_FILE = "_common_metadata"


def _partition_dir_name(column: str, value: object) -> str:
    """Build a partition directory name, escaping the value to prevent path traversal."""
    text = _NULL_PARTITION if value in (None, "") else str(value)
    return f"{column}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", text
    )


@dataclass(frozen=True)
class Dataset:
    """A dataset stored under ``path`` and partitioned by the ``partition_by`` columns.

    Writes are rebalanced on the partition columns, so a small partition becomes one file,
    while adaptive query execution splits a large one across tasks according to its size.
    Pass ``arranged=True`` to skip the rebalance for data that is already well distributed; with
    ``keeps_order``, its row order is also preserved within each file.
    """

    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    keeps_order: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Dataset":
        """Open the Parquet dataset that :meth:`ensure` created at ``path``."""
        arrow_schema = pq.read_schema(
            pa.BufferReader(folders.read_file(spark, f"{path}/{SCHEMA_FILE}"))
        )
        partition_by = arrow_schema.metadata[b"partition_by"].decode().split()
        return cls(path, from_arrow_schema(arrow_schema), partition_by)

    def ensure(self, spark: SparkSession) -> None:
        """Create an empty dataset with this schema and partitioning if it does not exist."""
        if not folders.exists(spark, f"{self.path}/{SCHEMA_FILE}"):
            metadata = {"partition_by": " ".join(self.partition_by)}
            footer = BytesIO()
            pq.write_metadata(
                to_arrow_schema(self.schema).with_metadata(metadata), footer
            )
            folders.create_file(spark, f"{self.path}/{SCHEMA_FILE}", footer.getvalue())

    def _load(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = (
            spark.read.format(self.format).schema(self.schema).options(**self.options)
        )
        if paths != [self.path]:
            reader = reader.option("basePath", self.path)
        return reader.load(paths).select(*self.schema.names)

    def read(
        self, spark: SparkSession, partitions: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Read all rows, or only ``partitions``, each given by its leading partition values.

        Only the requested directories are listed. A missing partition or dataset reads as empty.
        """
        paths = (
            [self.path] if partitions is None else list(map(self._folder, partitions))
        )
        # Without a partition directory, the text reader would treat partition columns as data.
        required_glob = (
            "*=*"
            if self.format == "text" and partitions is None and self.partition_by
            else ""
        )
        return self._load(
            spark, folders.filter_existing_paths(spark, paths, holding=required_glob)
        )

    def read_present(
        self, spark: SparkSession, partitions: Iterable[Sequence]
    ) -> DataFrame:
        """Read ``partitions``, all of which must exist."""
        return self._load(spark, sorted(map(self._folder, partitions)))

    def require(self, spark: SparkSession) -> DataFrame:
        """Read all rows, raising if the dataset is missing so a wrong path is not read as empty."""
        if not folders.exists(spark, self.path):
            raise FileNotFoundError(self.path)
        return self.read(spark)

    def read_days(
        self, spark: SparkSession, days: Iterable[date | None] | None
    ) -> DataFrame:
        """Like :meth:`read`, for a dataset whose first partition column is a date."""
        return self.read(spark, None if days is None else [(day,) for day in days])

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append ``df``, keeping existing files."""
        self._save(df, arranged, "append", "static")

    def append_journaled(self, df: DataFrame, journal_dir: str) -> None:
        """Append idempotently: repeated calls with the same ``journal_dir`` write exactly once.

        Files are staged there and then moved into place, so a retry moves only the remaining ones.
        """
        spark = df.sparkSession
        staging_dir = folders.get_or_create_completed_attempt(
            spark,
            journal_dir,
            lambda attempt_dir: replace(self, path=attempt_dir).append(df),
        )
        depth = len(self.partition_by)
        for staged_file in folders.matches(
            spark, f"{staging_dir}/{'*/' * depth}part-*"
        ):
            *partition_dirs, file_name = staged_file.split("/")[-depth - 1 :]
            target_dir = "/".join([self.path, *partition_dirs])
            folders.make_dirs(spark, target_dir)
            folders.move(spark, staged_file, f"{target_dir}/{file_name}")

    def rebuild(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the whole dataset, dropping partitions that are absent from ``df``."""
        self._save(df, arranged, "overwrite", "static")

    def replace_partitions(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._save(df, arranged, "overwrite", "dynamic")

    def replace_exactly(
        self, df: DataFrame, partitions: Iterable[tuple], *, arranged: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating any that receive no rows."""
        observation = Observation()
        observed_df = self._arrange(df, arranged).observe(
            observation, F.collect_set(F.struct(*self.partition_by)).alias("partitions")
        )
        self.replace_partitions(observed_df, arranged=True)
        empty_df = create_empty_df(df.sparkSession, self.schema).drop(
            *self.partition_by
        )
        for values in set(partitions) - set(map(tuple, observation.get["partitions"])):
            self._writer(empty_df, "overwrite").save(self._folder(values))

    def _folder(self, values: Sequence) -> str:
        return "/".join(
            [self.path, *map(_partition_dir_name, self.partition_by, values)]
        )

    def _arrange(self, df: DataFrame, arranged: bool) -> DataFrame:
        df = df.select(*self.schema.names)
        if arranged or not self.partition_by:
            return df
        return df.hint("rebalance", *self.partition_by)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        return df.write.format(self.format).options(**self.options).mode(mode)

    def _save(
        self, df: DataFrame, arranged: bool, mode: str, overwrite_mode: str
    ) -> None:
        writer = self._writer(self._arrange(df, arranged), mode)
        writer = writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *self.partition_by
        )
        defaults = _WRITE_DEFAULTS | (
            {} if self.keeps_order else _UNORDERED_WRITE_DEFAULTS
        )
        with session_defaults(df.sparkSession, defaults):
            writer.save(self.path)


def route_rows(df: DataFrame, path: str, **conditions: Column) -> list[DataFrame]:
    """Route rows to named partitions in a single pass, and read each partition back.

    Each row is routed by the first condition it matches; rows that match none are dropped.
    Each run writes its own partitions under ``path``, alongside those of earlier runs.
    """
    route = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    df = df.withColumn("folder", route).where(F.col("folder").isNotNull())
    dataset = Dataset(folders.new_run_partition(path), df.schema, ["folder"])
    dataset.append(df, arranged=True)
    return [
        dataset.read(df.sparkSession, [(name,)]).drop("folder") for name in conditions
    ]


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect the distinct days or hours in ``df``, bounded by time range rather than row count."""
    return [tuple(row) for row in df.select(*columns).distinct().collect()]


def collect_days(df: DataFrame, column: str) -> list[date | None]:
    return [day for (day,) in collect_partitions(df, [column])]
