"""Deduplicate and clean the raw table of all fetched versions into one row per post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattertape import schemas
from chattertape.functions.times import epoch_to_timestamp, utc_date
from chattertape.operators.dedup import dedup_latest

# Deduplication keeps the version that sorts highest by these columns. Fetches of one post usually
# share a creation time, so the other columns act as deterministic tiebreakers.
VERSION_ORDER = (
    "created_utc",
    "ingest_date",
    "engagement",
    "ups",
    "forum",
    "title",
    "selftext",
    "num_comments",
)


def project_model(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema)
    )


def cast_posts(raw: DataFrame) -> DataFrame:
    """Cast raw rows to their declared types and rename ``id`` to ``post_id``."""
    return project_model(raw, schemas.RAW_POSTS).withColumnRenamed("id", "post_id")


def fill_text(posts: DataFrame) -> DataFrame:
    """Replace null titles and bodies with empty strings. Other columns keep their nulls."""
    return posts.fillna(
        "", [name for name in ("title", "selftext") if name in posts.columns]
    )


def latest_versions(raw: DataFrame, through: str = VERSION_ORDER[-1]) -> DataFrame:
    """Return each post's latest version, with the ``VERSION_ORDER`` columns up to ``through``.

    Later columns only break ties on all earlier ones. Callers that do not need them get the same
    values without reading or shuffling them, which matters most for post bodies.
    """
    order_by = VERSION_ORDER[: VERSION_ORDER.index(through) + 1]
    return dedup_latest(
        cast_posts(raw).select("post_id", *order_by), ["post_id"], order_by
    )


def clean_posts(latest_posts: DataFrame) -> DataFrame:
    """Convert latest versions to staged posts: fill null text, add creation time and UTC date."""
    posts = fill_text(latest_posts).withColumn(
        "created_ts", epoch_to_timestamp(F.col("created_utc"))
    )
    return project_model(
        posts.withColumn("created_date", utc_date("created_ts")), schemas.POSTS
    )


def build_staged_posts(raw: DataFrame) -> DataFrame:
    """Return one typed and cleaned row per post."""
    return clean_posts(latest_versions(raw))


def select_post_versions(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the raw rows whose ``id`` matches a ``post_id`` in ``posts``."""
    return raw.join(posts.select(F.col("post_id").alias("id")), "id", "left_semi")


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null creation date."""
    return posts.filter(F.col("created_date").isNotNull())


def engagement_order() -> list[Column]:
    """Return the digest sort order: engagement descending, then id ascending, both nulls last."""
    return [F.desc_nulls_last("engagement"), F.asc_nulls_last("post_id")]
