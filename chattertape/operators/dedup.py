"""Deduplication to one row per key. Null is treated as a regular key value.

Both operators drop duplicates map-side before the shuffle, so a hot key sends at most one row
from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape.operators.ranking import top_k_per_group


def dedup_first(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted ascending by ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1).drop("rank")


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result never depends on the order of the input.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return latest.select(*keys, "_winner.*").select(*df.columns)
