"""Join helpers with no built-in Spark equivalent. None of them forces a broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed key to an aggregate with one row per key.

    A plain join would reuse the aggregate's shuffle, but adaptive query execution can only split
    a skewed partition if both sides read directly from their own shuffle. A null-safe join ensures
    this because it partitions by different expressions. Null keys still never match.
    """
    return join_null_safe(df, lookup.filter(F.col(key).isNotNull()), [key], how)


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_day: str,
    right_day: str,
) -> DataFrame:
    """Left join each row to the latest right row with the same key on or before its day.

    Both sides are daily series with at most one row per key and day. They are unioned into one
    timeline per key, bounded by the number of days, to avoid pairing each left row with every
    earlier right row.
    """
    value_cols = [name for name in right.columns if name not in keys]
    left_rows = left.select(
        *keys, F.col(left_day).alias("_day"), F.struct("*").alias("_left")
    )
    right_rows = right.select(
        *keys, F.col(right_day).alias("_day"), F.struct(*value_cols).alias("_right")
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    timeline = timeline.withColumn(
        "_right", F.last("_right", ignorenulls=True).over(window)
    )
    return timeline.filter(F.col("_left").isNotNull()).select("_left.*", "_right.*")


def count_rows_by_side(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count each named side's rows per key, as in a full outer join with missing counts set to 0.

    The sides are unioned and aggregated together. This takes a single shuffle, and map-side
    aggregation reduces duplicate keys to their counts beforehand.
    """
    tagged = [
        df.select(*keys, F.lit(name).alias("_side")) for name, df in sides.items()
    ]
    counts = [F.count_if(F.col("_side") == name).alias(name) for name in sides]
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)
