"""DuckDB batch queries that define the expected final output of each streaming job."""

from chattertape.plans.quality.sql import VALIDATE_BATCHES
from chattertape.plans.sql import (
    CAPTURES,
    FETCHES,
    LANDED,
    LINES,
    MODEL_CTES,
    RAW_COLUMNS,
    TEXT,
    model_ctes,
    tickers_in,
    utc,
)

STREAM_INGEST = f"""
WITH {LANDED}
SELECT ingest_date, ingest_hour, id, forum, title, ups, num_comments, engagement FROM landed
"""

STREAM_HOURLY_REFRESH = f"WITH {LANDED}, {model_ctes('landed')} SELECT * FROM mart"

STREAM_MART = f"WITH {MODEL_CTES} SELECT * FROM mart"

STREAM_PARSE_CAPTURES = f"""
WITH {CAPTURES}
SELECT date_trunc('hour', {utc("fetched_at")}) AS hour_start,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason IS NOT NULL AND NOT is_blank) AS rejected,
    count(*) FILTER (is_blank) AS blank
FROM captures GROUP BY 1
"""

STREAM_POST_TRACKER = f"""
WITH {FETCHES}
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT hour) AS hours_seen, max(engagement) AS peak_engagement,
    last(engagement ORDER BY fetched_at, fetch_seq) AS last_engagement,
    last(title ORDER BY fetched_at, fetch_seq) AS last_title
FROM fetches WHERE id IS NOT NULL GROUP BY id
"""

STREAM_TRENDING_SYMBOLS = f"""
WITH {FETCHES},
named AS (
    SELECT id, hour, engagement, unnest({tickers_in(TEXT)}) AS symbol
    FROM fetches WHERE id IS NOT NULL AND stickied IS NOT TRUE)
SELECT hour - to_hours(back) AS window_start, symbol, count(DISTINCT id) AS posts,
    max(engagement) AS peak_engagement
FROM (SELECT *, unnest(range(6)) AS back FROM named SEMI JOIN symbols USING (symbol))
GROUP BY 1, 2
"""

STREAM_FAILURE_ALERTS = f"""
WITH {LINES},
refused AS (
    SELECT 'validate' AS stage, file_name, check_name, failures
    FROM ({VALIDATE_BATCHES}) WHERE NOT passed),
stopped AS (
    SELECT * FROM refused
    UNION ALL
    SELECT 'load', file_name, 'line_valid', count(*) FROM lines ANTI JOIN refused USING (file_name)
    WHERE NOT is_blank AND NOT well_typed GROUP BY file_name),
loaded AS (SELECT {RAW_COLUMNS} FROM lines ANTI JOIN stopped USING (file_name) WHERE well_typed),
{model_ctes("loaded")},
counted AS (
    SELECT * FROM stopped
    UNION ALL SELECT 'build', NULL, 'post_id_not_null', count(*) - count(post_id) FROM posts
    UNION ALL SELECT 'build', NULL, 'created_ts_not_null', count(*) - count(created_ts) FROM posts
    UNION ALL
    SELECT 'build', NULL, 'created_date_not_null', count(*) - count(created_date) FROM posts)
SELECT * FROM counted WHERE failures > 0
UNION ALL
SELECT 'run', NULL, 'no_alerts', count(*) FROM counted WHERE failures > 0
"""
