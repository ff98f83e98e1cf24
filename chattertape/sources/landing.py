"""The landing zone: compressed JSON lines partitioned by UTC date and hour.

New records are written in Spark's Snappy format. Legacy collectors wrote one raw Snappy block per
file; this module also decompresses those files, which can be converted to gzip for loading.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattertape import schemas
from chattertape.functions.snappy import decompress_lines
from chattertape.schemas import BATCH_KEY
from chattertape.sources.datasets import Dataset

# Compressed text is not splittable across tasks, so cap the size of each file.
MAX_LINES_PER_FILE = 500_000


def text_options(compression: str) -> dict[str, str]:
    """Return options for compressed text delimited by line feeds only, not carriage returns."""
    return {
        "compression": compression,
        "lineSep": "\n",
        "maxRecordsPerFile": str(MAX_LINES_PER_FILE),
    }


def hourly_lines_dataset(path: str, compression: str) -> Dataset:
    """Return an hourly partitioned dataset of text lines, read and written unchanged."""
    return Dataset(
        path, schemas.LANDING_LINES, BATCH_KEY, "text", text_options(compression)
    )


def hourly_records_dataset(
    path: str, record_schema: StructType, compression: str
) -> Dataset:
    """Return an hourly JSON dataset. Reads ignore unknown fields and fail on malformed lines."""
    options = {
        **text_options(compression),
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    }
    return Dataset(
        path, schemas.fields(schemas.BATCH, record_schema), BATCH_KEY, "json", options
    )


def landing_path(root: str) -> str:
    return f"{root}/landing"


def write_landing(records_df: DataFrame, root: str) -> None:
    """Append records to their hourly partitions, keeping existing files."""
    hourly_records_dataset(landing_path(root), schemas.LANDED_RECORD, "snappy").append(
        records_df
    )


def read_landing(
    spark: SparkSession, root: str, partitions: Iterable[tuple] | None = None
) -> DataFrame:
    """Read all landed records, or only the given ``(date,)`` or ``(date, hour)`` partitions."""
    dataset = hourly_records_dataset(
        landing_path(root), schemas.LANDED_RECORD, "snappy"
    )
    return dataset.read(spark, partitions)


def scan_snappy_files(spark: SparkSession, path: str) -> DataFrame:
    """Read hourly partitions of raw Snappy files into the ``landing_files`` table schema.

    Spark skips zero-byte files, so they are omitted from the result.
    """
    schema = (
        "path string, modificationTime timestamp, length long, content binary, "
        "ingest_date date, ingest_hour string"
    )
    files_df = spark.read.format("binaryFile").schema(schema).load(path)
    return files_df.select(
        F.col("path").alias("file_name"),
        *BATCH_KEY,
        F.col("modificationTime").alias("written_at"),
        F.col("content").alias("file_bytes"),
    )


def decompress_files(
    files_df: DataFrame, day: date | None = None, hour: str | None = None
) -> DataFrame:
    """Decompress raw Snappy files into lines numbered from 1, optionally filtered by day or hour.

    A file that fails to decompress yields one row with null ``line_no`` and ``json_line``.
    """
    if day is not None:
        files_df = files_df.filter(F.col("ingest_date") == day)
    if hour is not None:
        files_df = files_df.filter(F.col("ingest_hour") == hour)
    exploded = F.posexplode_outer(decompress_lines("file_bytes"))
    lines_df = files_df.select(
        "file_name", *BATCH_KEY, exploded.alias("line_no", "json_line")
    )
    return lines_df.withColumn("line_no", F.col("line_no").cast("long") + 1)
