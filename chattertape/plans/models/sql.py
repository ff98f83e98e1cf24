"""DuckDB SQL for the model tables and their build reports."""

from pyspark.sql.types import StructType

from chattertape import schemas
from chattertape.plans.sql import (
    LANDED,
    LINES,
    MODEL_CTES,
    SYMBOL_MENTIONS,
    LATEST_FIRST_ORDER,
    RAW_COLUMNS,
    creation_time,
    model_ctes,
)

_POST_CHECKS = """post_checks(step, n_rows) AS (
    SELECT 'post_id_not_null', count(*) - count(post_id) FROM posts UNION ALL
    SELECT 'post_id_unique', count(post_id) - count(DISTINCT post_id) FROM posts UNION ALL
    SELECT 'created_ts_not_null', count(*) - count(created_ts) FROM posts UNION ALL
    SELECT 'created_date_not_null', count(*) - count(created_date) FROM posts)"""
_HAS_FAILED_CHECKS = "(SELECT max(n_rows) > 0 FROM post_checks)"

STAGE_POSTS = f"""
WITH {MODEL_CTES}
SELECT post_id, forum, title, selftext, ups, num_comments, engagement, created_ts, created_date
FROM posts
"""

STAGE_TICKERS = f"WITH {MODEL_CTES} SELECT * FROM mentions"

STOCK_MENTIONS = f"WITH {MODEL_CTES} SELECT * FROM mart"

LISTED_SYMBOL_MENTIONS = f"""
WITH {SYMBOL_MENTIONS}
SELECT symbol, created_date AS date, count(*) AS posts, avg(sentiment_score) AS avg_sentiment,
    sum(engagement)::BIGINT AS total_engagement
FROM named GROUP BY ALL
"""

BUILD_MODELS = f"""
WITH {MODEL_CTES}, {_POST_CHECKS},
later(step, is_check, n_rows) AS (
    SELECT 'mentions', false, count(*) FROM mentions UNION ALL
    SELECT 'ticker_not_null', true, count(*) FROM mentions WHERE ticker IS NULL UNION ALL
    SELECT 'ticker_format', true, count(*) FROM mentions
        WHERE NOT regexp_full_match(ticker, '[A-Z]{{1,5}}') UNION ALL
    SELECT 'label_accepted', true, count(*) FROM mentions
        WHERE sentiment_label NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL') UNION ALL
    SELECT 'mart', false, count(*) FROM mart)
SELECT 'posts' AS step, 'ok' AS status, count(*) AS n_rows FROM posts
UNION ALL
SELECT step, if(n_rows > 0, 'failed', 'ok'), n_rows FROM post_checks
UNION ALL
SELECT step, if({_HAS_FAILED_CHECKS}, 'skipped', if(is_check AND n_rows > 0, 'failed', 'ok')),
    if({_HAS_FAILED_CHECKS}, NULL, n_rows)
FROM later
"""

CHECK_STAGED_POSTS = f"""
WITH {LINES}, {model_ctes(f"(SELECT {RAW_COLUMNS} FROM lines WHERE well_typed)")}, {_POST_CHECKS}
SELECT step AS check_name, (SELECT count(*) FROM posts) AS posts, n_rows AS failures,
    n_rows = 0 AS passed, {_HAS_FAILED_CHECKS} AS blocked
FROM post_checks
"""

REBUILD_FROM_BATCHES = f"""
WITH {LINES},
recovered AS (
    SELECT {RAW_COLUMNS} FROM lines
    WHERE well_typed AND id IS NOT NULL AND {creation_time("created_utc")} IS NOT NULL),
{model_ctes("recovered")}
SELECT * FROM mart
"""

HOURLY_REFRESH = f"""
WITH {LANDED},
refreshed AS (
    SELECT {RAW_COLUMNS} FROM landed
    UNION ALL
    SELECT {RAW_COLUMNS} FROM raw_posts ANTI JOIN landed USING (ingest_date)),
{model_ctes("refreshed")}, {_POST_CHECKS}
SELECT * FROM mart WHERE NOT {_HAS_FAILED_CHECKS}
"""

INCREMENTAL_MART_REFRESH = f"""
WITH history AS (
    SELECT * FROM raw_posts WHERE ingest_date < (SELECT max(ingest_date) FROM raw_posts)),
earlier AS (WITH {model_ctes("history")} SELECT * FROM mart),
later AS (WITH {MODEL_CTES} SELECT * FROM mart)
SELECT coalesce(l.ticker, e.ticker) AS ticker, coalesce(l.date, e.date) AS date,
    CASE WHEN e.ticker IS NULL THEN 'insert' WHEN l.ticker IS NULL THEN 'delete'
         ELSE 'update' END AS change,
    l.mentions, l.avg_sentiment, l.total_engagement
FROM earlier e FULL JOIN later l ON e.ticker = l.ticker AND e.date IS NOT DISTINCT FROM l.date
WHERE e.mentions IS DISTINCT FROM l.mentions OR e.avg_sentiment IS DISTINCT FROM l.avg_sentiment
    OR e.total_engagement IS DISTINCT FROM l.total_engagement
"""

UPSERT_STAGED_POSTS = f"""
WITH {LINES},
versions AS (
    SELECT {RAW_COLUMNS}, true AS is_stored FROM raw_posts
    UNION ALL
    SELECT {RAW_COLUMNS}, false FROM lines WHERE well_typed)
SELECT id AS post_id, * EXCLUDE (id, is_stored),
    CASE WHEN is_stored THEN 'unchanged'
         WHEN bool_or(is_stored) OVER (PARTITION BY id) THEN 'updated'
         ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER}, is_stored DESC) = 1
"""

PUBLISH_MODELS = f"""
WITH history AS (
    SELECT * FROM raw_posts WHERE ingest_date < (SELECT max(ingest_date) FROM raw_posts))
(WITH {model_ctes("history")} SELECT 'after_failure' AS moment, * FROM mart)
UNION ALL
(WITH {MODEL_CTES} SELECT 'after_retry', * FROM mart)
"""


def _catalog_rows_sql(
    target: str, layer: str, table: str, schema: StructType, date_col: str
) -> str:
    from_clause = {"shared": "raw_posts", "dev": f"{table} WHERE false", "prod": table}[
        target
    ]
    return " UNION ALL ".join(
        f"""SELECT '{target}' AS target, '{table}' AS table_name, '{field.name}' AS column_name,
            '{layer}' AS layer, '{field.dataType.simpleString()}' AS data_type,
            {field.name == date_col} AS is_partition, count(*) AS n_rows,
            count(*) - count({field.name}) AS n_nulls, count(DISTINCT [{date_col}]) AS n_days
        FROM {from_clause}"""
        for field in schema
    )


_MODEL_TABLES = [
    ("staging", "posts", schemas.POSTS, "created_date"),
    ("staging", "mentions", schemas.MENTIONS, "created_date"),
    ("marts", "mart", schemas.MART, "date"),
]

WAREHOUSE_CATALOG = f"WITH {MODEL_CTES} " + " UNION ALL ".join(
    [
        _catalog_rows_sql("shared", "raw", "raw", schemas.RAW_POSTS, "ingest_date"),
        *(
            _catalog_rows_sql(target, *table)
            for target in ("dev", "prod")
            for table in _MODEL_TABLES
        ),
    ]
)


def _row_dates_sql(lines_table: str, raw_table: str) -> str:
    return f"""WITH {model_ctes(raw_table)}
        SELECT 'landing' AS dataset, ingest_date AS date FROM {lines_table}
        UNION ALL SELECT 'raw', ingest_date FROM {raw_table}
        UNION ALL SELECT 'posts', created_date FROM posts
        UNION ALL SELECT 'mentions', created_date FROM mentions
        UNION ALL SELECT 'mart', date FROM mart"""


PURGE_REMOVED_POSTS = f"""
WITH {LINES},
removed AS (
    WITH {MODEL_CTES} SELECT post_id AS id FROM posts WHERE '[taken down]' IN (title, selftext)),
kept_lines AS (SELECT * FROM lines ANTI JOIN removed USING (id)),
kept_raw AS (SELECT * FROM raw_posts ANTI JOIN removed USING (id))
SELECT dataset, date,
    count(*) FILTER (NOT kept) AS rows_before, count(*) FILTER (kept) AS rows_after
FROM (
    SELECT *, false AS kept FROM ({_row_dates_sql("lines", "raw_posts")})
    UNION ALL
    SELECT *, true FROM ({_row_dates_sql("kept_lines", "kept_raw")}))
GROUP BY ALL
"""
