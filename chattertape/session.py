"""Spark session helpers.

Jobs run in the session they are given and leave its configuration unchanged, except that
parsing JSON lines enables duplicate keys on the session. Times are computed from epoch
values, so no result depends on the session's time zone.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single refresh generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("chattertape")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for SQL settings that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of config or report rows, readable without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
