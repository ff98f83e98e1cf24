"""Explicit schemas for the input tables and all job outputs.

Schemas are never inferred. Every field is nullable; constraints are enforced by data quality
checks (see ``operators.quality``), so an invalid row is reported instead of failing the read.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def fields(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# A batch covers one UTC hour of fetches. The hour is a two-digit string, as in partition paths.
BATCH = fields(ingest_date=DATE, ingest_hour=STRING)
BATCH_KEY = tuple(BATCH.names)

_POST_TEXT = fields(id=STRING, forum=STRING, title=STRING, selftext=STRING)
_COUNTERS = fields(ups=LONG, num_comments=LONG, engagement=LONG)

# Post schemas by stage: polled from a forum, written to the landing zone, and loaded.
POLLED_POST = fields(
    _POST_TEXT,
    score=LONG,
    num_comments=LONG,
    stickied=BOOLEAN,
    permalink=STRING,
    created_utc=DOUBLE,
)
LANDED_RECORD = fields(_POST_TEXT, _COUNTERS, permalink=STRING, created_utc=DOUBLE)
RAW_RECORD = fields(_POST_TEXT, _COUNTERS, created_utc=DOUBLE)

LISTINGS = fields(fields(fetch_seq=LONG, fetched_at=TIMESTAMP), POLLED_POST)
LANDING = fields(BATCH, LANDED_RECORD)
TEXT_LINES = fields(json_line=STRING)
LANDING_LINES = fields(BATCH, TEXT_LINES)
MANIFEST_LINES = fields(BATCH, id_line=STRING)
RAW_POSTS = fields(RAW_RECORD, ingest_date=DATE)

CAPTURED_POSTS = fields(fields(line_id=LONG, fetched_at=TIMESTAMP), POLLED_POST)
REJECTED_CAPTURES = fields(
    line_id=LONG, polled_forum=STRING, reason=STRING, json_line=STRING
)
CLASSIFIED_CAPTURES = fields(
    CAPTURED_POSTS, polled_forum=STRING, outcome=STRING, reason=STRING, json_line=STRING
)

_POST = fields(
    fields(post_id=STRING, forum=STRING, title=STRING, selftext=STRING), _COUNTERS
)
POSTS = fields(_POST, created_ts=TIMESTAMP, created_date=DATE)
LATEST_POSTS = fields(_POST, created_utc=DOUBLE, ingest_date=DATE, created_date=DATE)
MENTIONS = fields(
    post_id=STRING,
    created_date=DATE,
    ticker=STRING,
    engagement=LONG,
    sentiment_label=STRING,
    sentiment_score=DOUBLE,
)
MART = fields(
    ticker=STRING, date=DATE, mentions=LONG, avg_sentiment=DOUBLE, total_engagement=LONG
)
# A mart variant that supports retractions: ``engaged`` counts mentions with non-null engagement.
LIVE_MART = fields(MART, engaged=LONG)
SYMBOL_MART = fields(
    symbol=STRING, date=DATE, posts=LONG, avg_sentiment=DOUBLE, total_engagement=LONG
)

INPUT_TABLES = {
    "raw_posts": RAW_POSTS,
    "listings": LISTINGS,
    "capture_lines": fields(
        line_id=LONG, fetched_at=TIMESTAMP, polled_forum=STRING, json_line=STRING
    ),
    "batch_lines": fields(fields(line_id=LONG, file_name=STRING), LANDING_LINES),
    "landing_files": fields(
        fields(file_name=STRING), BATCH, written_at=TIMESTAMP, file_bytes=BinaryType()
    ),
    "manifest_lines": MANIFEST_LINES,
    "forums": fields(forum=STRING),
    "post_labels": fields(
        label_id=LONG,
        post_id=STRING,
        labeled_at=TIMESTAMP,
        sentiment=STRING,
        tickers=ArrayType(STRING),
    ),
    "symbols": fields(symbol=STRING, company=STRING, sector=STRING),
    "symbol_prices": fields(symbol=STRING, price_date=DATE, close_price=DOUBLE),
    "coin_prices": fields(price_date=DATE, close_price=DOUBLE),
}
