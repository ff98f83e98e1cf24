"""Order-dependent operators for groups that may be too large for one task.

A plain window sends a whole group to a single task. These operators split each group into slices,
process the slices in parallel, and combine the results using one or two rows per slice.

``slice_by`` identifies a row's slice, as produced by :func:`with_range_slice` or
:func:`sequence_slice`. It must be non-decreasing along ``order_by``, and ``order_by`` must be
unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattertape.sources.folders import stash

_GROUP_COLUMNS = ("_hash", "_group")
_SLICE_COLUMNS = (*_GROUP_COLUMNS, "_slice")


def _with_slice_keys(
    df: DataFrame, keys: Sequence[Column | str], slice_by: Column
) -> DataFrame:
    # These structs are never null, so a plain equi-join works even with null keys and can share
    # its shuffle with the windows. The hash goes first because it is much faster to sort by.
    return df.withColumns(
        {
            "_hash": F.xxhash64(*keys),
            "_group": F.struct(*keys),
            "_slice": F.struct(slice_by),
        }
    )


def sequence_slice(sequence_col: Column | str) -> Column:
    """Bucket a unique sequence number into slices of at most about a million rows."""
    return F.shiftright(sequence_col, 20)


def with_range_slice(
    df: DataFrame, order_by: Sequence[str], checkpoint_dir: str
) -> DataFrame:
    """Add ``slice`` by range-partitioning on ``order_by``, which should list the group keys first.

    Slices are roughly equal in size, so even tightly clustered rows are spread across tasks. Range
    boundaries are sampled, so the result is written to ``checkpoint_dir`` to give every reader the
    same slices.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    return stash(partitioned, checkpoint_dir)


def with_row_number(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add ``position``, the 1-based, 64-bit row number within the group."""
    sliced = _with_slice_keys(df, keys, slice_by)
    group_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy("_slice")
    offsets = sliced.groupBy(*_SLICE_COLUMNS).count()
    offsets = offsets.select(
        *_SLICE_COLUMNS,
        (F.sum("count").over(group_window) - F.col("count")).alias("_offset"),
    )
    slice_window = Window.partitionBy(*_SLICE_COLUMNS).orderBy(*order_by)
    position = F.col("_offset") + F.row_number().over(slice_window)
    return sliced.join(offsets, list(_SLICE_COLUMNS)).select(
        *df.columns, position.alias("position")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``value_cols``; null in a group's first row."""
    current = F.struct(*value_cols)
    slice_window = Window.partitionBy(*_SLICE_COLUMNS).orderBy(*order_by)
    frame_size = F.count("*").over(slice_window.rowsBetween(-1, 1))
    marked = _with_slice_keys(df, keys, slice_by).select(
        *df.columns,
        F.lag(current).over(slice_window).alias("previous"),
        F.when(frame_size == 3, F.col("_slice")).alias("_inner_slice"),
    )
    # The first and last rows of a group's slices share one window partition, so lag gives each
    # first row the last row of the previous slice. Interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order_by)
    previous = F.coalesce("previous", F.lag(current).over(boundary_window))
    return marked.select(*df.columns, previous.alias("previous"))


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with equal ``value_cols`` into one row.

    ``run`` numbers a group's runs from 1 and ``rows`` counts their rows. ``start`` is the first
    ``order_by`` column of the run's first row; ``end`` is the next run's start, or null.
    """
    value = F.col("_value")
    slice_window = Window.partitionBy(*_SLICE_COLUMNS).orderBy(*order_by)
    marked = _with_slice_keys(df, keys, slice_by).withColumn(
        "_value", F.struct(*value_cols)
    )
    marked = marked.withColumn("_changed", F.lag(value).over(slice_window) != value)
    # A segment is the part of a run within one slice; ``_piece`` numbers them from 0 per slice.
    segments = (
        marked.withColumn("_piece", F.count_if("_changed").over(slice_window))
        .groupBy(*_SLICE_COLUMNS, "_piece", "_value")
        .agg(F.min(order_by[0]).alias("start"), F.count("*").alias("rows"))
    )

    group_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy("_slice")
    slices = segments.groupBy(*_SLICE_COLUMNS).agg(
        F.min_by(value, "_piece").alias("_first"),
        F.max_by(value, "_piece").alias("_last"),
        F.max("_piece").alias("_changes"),
        F.min("start").alias("start"),
    )
    starts_run = ~F.col("_first").eqNullSafe(F.lag("_last").over(group_window))
    slices = slices.withColumn(
        "_opened", starts_run.cast("long") + F.col("_changes")
    ).select(
        *_SLICE_COLUMNS,
        (F.sum("_opened").over(group_window) - F.col("_changes")).alias("_first_run"),
        F.lead("start").over(group_window).alias("_next_slice_start"),
    )

    next_segment_start = F.lead("start").over(
        Window.partitionBy(*_SLICE_COLUMNS).orderBy("_piece")
    )
    numbered = segments.join(slices, list(_SLICE_COLUMNS)).withColumns(
        {
            "run": F.col("_first_run") + F.col("_piece"),
            "end": F.coalesce(next_segment_start, "_next_slice_start"),
        }
    )
    runs = numbered.groupBy("_group", "run", "_value").agg(
        F.min("start").alias("start"),
        F.when(F.every(F.col("end").isNotNull()), F.max("end")).alias("end"),
        F.sum("rows").alias("rows"),
    )
    return runs.select("_group.*", "run", "_value.*", "start", "end", "rows")


def streak_id(keys: Sequence[str], step_col: str) -> Column:
    """Return an id shared by a group's rows with consecutive integer ``step_col`` values.

    Intended for rows aggregated to one per hour or day, so the time range bounds each group's size.
    """
    return F.col(step_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(step_col)
    )
