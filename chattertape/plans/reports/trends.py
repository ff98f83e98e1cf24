"""Rolling metrics over the mart. Its grain is ticker and day, so window partitions stay small."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattertape.functions.times import epoch_to_date
from chattertape.operators.mentions import mention_mart, score_sum, ticker_mentions
from chattertape.plans.inputs import scan_posts
from chattertape.sources.tables import scan_table


def rolling_sentiment(
    mart: DataFrame, until: Column, window_days: int = 7
) -> DataFrame:
    """Compute mention counts and mean sentiment over a trailing window, up to ``until``.

    Dates with no mentions are gap-filled as long as the ticker's window still contains a mention.
    """
    daily = mart.dropna(subset="date").withColumn("day", F.unix_date("date"))
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    daily = daily.withColumn("next_day", F.lead("day").over(ticker_window))
    fill_end = F.least(
        F.col("day") + (window_days - 1), F.col("next_day") - 1, F.unix_date(until)
    )
    daily = daily.withColumn("reach", fill_end - F.col("day")).filter(
        F.col("reach") >= 0
    )

    is_observed = F.col("quiet_for") == 0
    gap_filled = daily.withColumn(
        "quiet_for", F.explode(F.sequence(F.lit(0), "reach"))
    ).select(
        "ticker",
        (F.col("day") + F.col("quiet_for")).alias("day"),
        F.when(is_observed, F.col("mentions")).otherwise(0).alias("mentions"),
        F.when(is_observed, score_sum()).alias("scores"),
    )
    rolling_window = ticker_window.rangeBetween(1 - window_days, 0)
    rolling_mentions = F.sum("mentions").over(rolling_window)
    return gap_filled.select(
        "ticker",
        F.date_from_unix_date("day").alias("date"),
        "mentions",
        rolling_mentions.alias(f"mentions_{window_days}d"),
        (F.sum("scores").over(rolling_window) / rolling_mentions).alias(
            f"sentiment_{window_days}d"
        ),
    )


def find_spikes(
    mart: DataFrame, lookback_days: int = 14, min_ratio: int = 4, min_mentions: int = 5
) -> DataFrame:
    """Find the dates on which a ticker's mentions reach ``min_ratio`` times its trailing mean."""
    ticker_window = Window.partitionBy("ticker").orderBy(F.unix_date("date"))
    lookback_window = ticker_window.rangeBetween(-lookback_days, -1)
    mentions = F.col("mentions")
    prior_mentions = F.col("earlier")
    daily = mart.dropna(subset="date").withColumn(
        "earlier", F.coalesce(F.sum(mentions).over(lookback_window), F.lit(0))
    )
    # Use integer arithmetic so that rounding never drops a day exactly on the threshold.
    spikes = daily.filter(
        (mentions >= min_mentions)
        & (mentions * lookback_days >= prior_mentions * min_ratio)
    )
    baseline = prior_mentions / lookback_days
    ratio = F.try_divide(mentions, baseline).alias("ratio")
    return spikes.select(
        "ticker", "date", "mentions", baseline.alias("baseline"), ratio
    )


def rolling_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day mention volume and sentiment per ticker, up to the latest post date."""
    raw_posts = scan_table(spark, data_dir, "raw_posts")
    post_dates = raw_posts.groupBy("id").agg(
        epoch_to_date(F.max("created_utc")).alias("date")
    )
    mart = mention_mart(ticker_mentions(scan_posts(spark, data_dir)))
    return rolling_sentiment(mart, until=post_dates.agg(F.max("date")).scalar())


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for tickers whose daily mentions spike above their trailing baseline."""
    return find_spikes(mention_mart(ticker_mentions(scan_posts(spark, data_dir))))
