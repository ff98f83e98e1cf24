"""Data monitoring: column profiles, volume anomalies, late-arriving data and fetch gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from chattertape.functions.text import extract_tickers, post_text
from chattertape.functions.times import epoch_to_date, epoch_hour, hour_start
from chattertape.operators.dedup import dedup_latest
from chattertape.operators.posts import VERSION_ORDER
from chattertape.schemas import DOUBLE, LONG, STRING
from chattertape.sources.tables import scan_table

# Each data type has its own struct field, so profiled values are compared without lossy casts.
_VALUE_TYPES = {"text": STRING, "whole": LONG, "real": DOUBLE}


def _to_profile_struct(field: StructField) -> Column:
    if field.dataType not in _VALUE_TYPES.values():
        raise TypeError(f"cannot profile {field.simpleString()}")
    value_cols = [
        (F.col(field.name) if field.dataType == dtype else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in _VALUE_TYPES.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *value_cols)


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Profile each other column per ``group_col``: row, null and exact distinct counts, min, max.

    Min and max use lengths for string columns. NaN counts as a value but is excluded from both.
    """
    unpivoted = F.inline(
        F.array(
            *(
                _to_profile_struct(field)
                for field in df.schema
                if field.name != group_col
            )
        )
    )
    value_counts = (
        df.select(group_col, unpivoted)
        .groupBy(group_col, "column_name", *_VALUE_TYPES)
        .count()
    )
    measure = F.coalesce(
        F.length("text").cast("double"), F.col("whole").cast("double"), "real"
    )
    non_nan_measure = F.when(~F.isnan(measure), measure)
    return value_counts.groupBy(group_col, "column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(measure.isNull(), F.col("count")).otherwise(0)).alias("n_nulls"),
        F.count(measure).alias("n_distinct"),
        F.min(non_nan_measure).alias("lowest"),
        F.max(non_nan_measure).alias("highest"),
    )


def flag_volume_anomalies(
    raw: DataFrame, history_days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Flag daily volumes that deviate from the trailing median, counting missing days as zero."""
    daily_counts = raw.groupBy("ingest_date").agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("posts"),
        F.count_if(F.col("selftext").isNull()).alias("null_selftext"),
    )
    metrics = daily_counts.unpivot("ingest_date", None, "metric", "observed")
    metric_window = Window.partitionBy("metric").orderBy("ingest_date")

    # Fill date gaps by expanding each loaded day to cover the missing days that follow it.
    gap_end = F.coalesce(
        F.date_sub(F.lead("ingest_date").over(metric_window), 1), "ingest_date"
    )
    gap_filled = metrics.withColumn("until", gap_end).withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.datediff("until", "ingest_date")))
    )
    gap_filled = gap_filled.select(
        F.date_add("ingest_date", "gap").alias("ingest_date"),
        "metric",
        F.when(F.col("gap") == 0, F.col("observed")).otherwise(0).alias("observed"),
    )

    trailing_window = metric_window.rowsBetween(-history_days, -1)
    median = F.percentile("observed", 0.5).over(trailing_window)
    with_baseline = gap_filled.withColumn(
        "baseline", F.when(F.count("*").over(trailing_window) == history_days, median)
    )
    in_range = F.col("observed").between(
        F.col("baseline") / factor, F.col("baseline") * factor
    )
    return with_baseline.withColumn("anomaly", F.coalesce(~in_range, F.lit(False)))


def delay_histogram(raw: DataFrame) -> DataFrame:
    """Count posts by days from creation to first load, with the cumulative share."""
    delay = F.datediff(F.min("ingest_date"), epoch_to_date(F.max("created_utc")))
    posts = (
        raw.filter(F.col("id").isNotNull()).groupBy("id").agg(delay.alias("delay_days"))
    )
    histogram = posts.dropna().groupBy("delay_days").agg(F.count("*").alias("posts"))
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("posts").over(cumulative_window) / F.sum("posts").over(total_window)
    return histogram.withColumn("cumulative_share", share)


def compute_restatements(raw: DataFrame) -> DataFrame:
    """Compute the mention delta and running total for each creation date, by ingest date.

    A version's mentions are added when it becomes current and subtracted when it is superseded.
    """
    daily_versions = dedup_latest(raw, ["id", "ingest_date"], VERSION_ORDER).select(
        "id",
        "ingest_date",
        "created_utc",
        F.size(extract_tickers(post_text())).alias("mentions"),
    )
    # Keeping one version per day bounds each post's window size. Ties go to the later ingest date.
    post_window = Window.partitionBy("id").orderBy("ingest_date")
    is_latest = F.col("created_utc").eqNullSafe(F.max("created_utc").over(post_window))
    version_history = daily_versions.withColumn("leads", is_latest).filter("leads")
    version_history = version_history.withColumn(
        "overtaken", F.lead("ingest_date").over(post_window)
    )
    deltas = F.stack(
        F.lit(2), "ingest_date", "mentions", "overtaken", -F.col("mentions")
    )
    changes = (
        version_history.select(
            epoch_to_date(F.col("created_utc")).alias("date"),
            deltas.alias("ingest_date", "change"),
        )
        .groupBy("date", "ingest_date")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("ingest_date").isNotNull() & (F.col("change") != 0))
    )
    cumulative_window = Window.partitionBy("date").orderBy("ingest_date")
    return changes.withColumn("mentions", F.sum("change").over(cumulative_window))


def find_fetch_gaps(listing: DataFrame, forums: DataFrame) -> DataFrame:
    """Find each configured forum's consecutive hours without rows in the listing's time range.

    Gaps are derived from adjacent observed hours, which avoids a cross join of forums and hours.
    """
    fetch_hours = listing.select(
        F.lower("forum").alias("forum"), epoch_hour("fetched_at").alias("hour")
    )
    configured_forums = forums.select(F.lower("forum").alias("forum")).distinct()

    # Add sentinel hours just outside the range for each forum to detect leading and trailing gaps.
    bounds = fetch_hours.agg(F.array(F.min("hour") - 1, F.max("hour") + 1)).scalar()
    sentinels = configured_forums.select("forum", bounds.alias("fence"))
    sentinels = sentinels.select("forum", F.explode("fence").alias("hour"))
    forum_hours = (
        fetch_hours.distinct().join(configured_forums, "forum").unionByName(sentinels)
    )

    forum_window = Window.partitionBy("forum").orderBy("hour")
    gaps = forum_hours.withColumns(
        {
            "hours": F.lead("hour").over(forum_window) - F.col("hour") - 1,
            "ongoing": F.lead("hour", 2).over(forum_window).isNull(),
        }
    )
    return gaps.filter(F.col("hours") > 0).select(
        "forum",
        hour_start(F.col("hour") + 1).alias("first_hour"),
        hour_start(F.col("hour") + F.col("hours")).alias("last_hour"),
        "hours",
        "ongoing",
    )


def profile_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw table per ingest date."""
    return profile_columns(scan_table(spark, data_dir, "raw_posts"), "ingest_date")


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ingest dates with row, post or null-body counts under half or over twice baseline."""
    return flag_volume_anomalies(scan_table(spark, data_dir, "raw_posts"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post arrival delays, which determine the lookback window a refresh needs."""
    return delay_histogram(scan_table(spark, data_dir, "raw_posts"))


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how later loads restated daily mention counts, to show when they become stable."""
    return compute_restatements(scan_table(spark, data_dir, "raw_posts"))


def forum_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges in which a configured forum returned no rows."""
    listing = scan_table(spark, data_dir, "listings")
    return find_fetch_gaps(listing, scan_table(spark, data_dir, "forums"))
