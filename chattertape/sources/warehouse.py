"""Warehouse model tables, laid out as ``<root>/<target>/<layer>/<table>``."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chattertape import schemas
from chattertape.sources import folders
from chattertape.sources.datasets import SCHEMA_FILE, Dataset
from chattertape.sources.published import SNAPSHOTS_DIR, PublishedTable
from chattertape.sources.raw_table import raw_path, raw_table

TARGETS = ("dev", "prod")

# Table name -> (layer, schema, date partition column).
_MODELS = {
    "latest_posts": ("staging", schemas.LATEST_POSTS, "created_date"),
    "live_posts": ("staging", schemas.LATEST_POSTS, "created_date"),
    "posts": ("staging", schemas.POSTS, "created_date"),
    "mentions": ("staging", schemas.MENTIONS, "created_date"),
    "mart": ("marts", schemas.MART, "date"),
    "live_mart": ("marts", schemas.LIVE_MART, "date"),
    "symbol_mart": ("marts", schemas.SYMBOL_MART, "date"),
}


@dataclass(frozen=True)
class Warehouse:
    """The tables of one target environment. All targets are built from the same raw table."""

    root: str
    raw_path: str
    target: str = "dev"

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}, not {self.target!r}")

    @property
    def raw(self) -> Dataset:
        return raw_table(self.raw_path)

    def table(self, name: str) -> PublishedTable:
        """Return a model table by name, such as ``posts`` or ``mart``."""
        layer, schema, partition_col = _MODELS[name]
        return PublishedTable(
            f"{self.root}/{self.target}/{layer}/{name}", schema, partition_col
        )

    def materialize(
        self, name: str, df: DataFrame, *, arranged: bool = False
    ) -> DataFrame:
        """Atomically overwrite a table with ``df`` and read back the committed rows."""
        table = self.table(name)
        table.replace(df, arranged=arranged)
        return table.read(df.sparkSession)

    def create_views(self, spark: SparkSession) -> None:
        """Register the current contents of each stored table as a temp view of the same name."""
        if folders.exists(spark, self.raw_path):
            self.raw.read(spark).createOrReplaceTempView("raw_posts")
        for entry in list_stored_tables(spark, self.root):
            if entry.target == self.target:
                entry.table.read(spark).createOrReplaceTempView(entry.name)


class StoredTable(NamedTuple):
    target: str
    layer: str
    name: str
    table: Dataset | PublishedTable


def list_stored_tables(spark: SparkSession, root: str) -> list[StoredTable]:
    """List the tables under ``root``, reading names, schemas and partitioning from storage."""
    tables = []
    if folders.exists(spark, f"{raw_path(root)}/{SCHEMA_FILE}"):
        tables.append(
            StoredTable("shared", "raw", "raw", Dataset.open(spark, raw_path(root)))
        )
    for snapshots_dir in folders.matches(
        spark, f"{root}/{{{','.join(TARGETS)}}}/*/*/{SNAPSHOTS_DIR}"
    ):
        parts = snapshots_dir.split("/")[-4:-1]
        tables.append(
            StoredTable(*parts, PublishedTable.open(spark, "/".join([root, *parts])))
        )
    return tables


def open_table(
    spark: SparkSession, root: str, name: str, target: str = "dev"
) -> DataFrame:
    """Read ``raw`` or one of a target's tables by name, even if it is empty."""
    for entry in list_stored_tables(spark, root):
        if entry.name == name and entry.target in ("shared", target):
            return entry.table.read(spark)
    raise FileNotFoundError(f"{root}/{target}/*/{name}")
