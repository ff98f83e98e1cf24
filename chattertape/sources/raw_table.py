"""The raw table: every loaded version of every post, partitioned by ingest date."""

from pyspark.sql import DataFrame, SparkSession

from chattertape.schemas import RAW_POSTS
from chattertape.sources.datasets import Dataset


def raw_path(root: str) -> str:
    """Return the path of the raw table under an ingest root."""
    return f"{root}/raw_posts"


def raw_table(path: str) -> Dataset:
    return Dataset(path, RAW_POSTS, ["ingest_date"])


def ensure_raw_table(spark: SparkSession, path: str) -> Dataset:
    """Return the raw table at ``path``, creating an empty one if it does not exist.

    The schema is stored with the table, so any Parquet reader can open it even when it is empty.
    """
    table = raw_table(path)
    table.ensure(spark)
    return table


def overwrite_day_partitions(records: DataFrame, path: str) -> None:
    """Overwrite the ingest date partitions present in ``records``, leaving the rest unchanged."""
    ensure_raw_table(records.sparkSession, path).replace_partitions(records)
