"""Read input tables from a data directory by name."""

from pyspark.sql import DataFrame, SparkSession

from chattertape.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: a Parquet file or an optionally partitioned Parquet directory."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))
