"""Upserts into a date-partitioned table, where an update may move a row between partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chattertape.operators.joins import join_null_safe
from chattertape.sources.datasets import collect_days
from chattertape.sources.published import PublishedTable


def find_days_with_keys(
    table: PublishedTable, updates: DataFrame, key: str
) -> DataFrame:
    """Return the day partitions containing a key from ``updates``, scanning only the key column."""
    existing = table.read(updates.sparkSession)
    matched = join_null_safe(existing, updates.select(key), [key], "left_semi")
    return matched.select(table.day).distinct()


def merge_by_day(
    table: PublishedTable,
    updates: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Atomically upsert ``updates``, which must have one row per key, into ``table``.

    ``merge_fn(existing, updates)`` must return one row per key, in the day partition of one of its
    inputs. Only partitions that contain or receive an updated key are read in full. Each is
    rewritten once, which also removes a moved row from its previous partition.
    """
    days = collect_days(
        find_days_with_keys(table, updates, key).union(updates.select(table.day)),
        table.day,
    )
    table.replace(merge_fn(table.read(updates.sparkSession, days), updates), days)
