"""DuckDB SQL for the data quality checks, profiles and reconciliations."""

from chattertape.plans.sql import (
    FETCHES,
    LANDED_IDS,
    LINES,
    MANIFEST_IDS,
    LATEST_FIRST_ORDER,
    TEXT,
    creation_time,
    json_kind,
    tickers_in,
    upper,
    utc,
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT fetch_seq, {utc("fetched_at")} AS fetched_at, forum, '{column}' AS column_name
    FROM listings WHERE {column} IS NULL"""
    for column in ("id", "created_utc")
)

CHECK_UNIQUE = f"""
WITH {FETCHES}
SELECT ingest_date, ingest_hour, id, sum(copies)::BIGINT AS copies, count(*) AS fetches
FROM fetches WHERE id IS NOT NULL GROUP BY ALL HAVING sum(copies) > 1
"""

CHECK_ENGAGEMENT_RANGE = """
SELECT id, ingest_date, ups, num_comments, engagement FROM raw_posts WHERE engagement < 0
"""

CHECK_FIELD_TYPES = f"""
WITH {LINES},
kinds AS (
    SELECT *, json_type(doc, '$.' || field_name) AS kind
    FROM (SELECT *, unnest(['id', 'forum', 'title']) AS field_name FROM lines WHERE is_object))
SELECT line_id, field_name, file_name,
    if(kind IN ('BOOLEAN', 'ARRAY', 'OBJECT'), lower(kind), 'number') AS found_type
FROM kinds WHERE kind NOT IN ('VARCHAR', 'NULL')
"""

CHECK_TICKER_FORMAT = """
SELECT * FROM (
    SELECT label_id, generate_subscripts(tickers, 1)::INTEGER AS position, post_id,
        unnest(tickers) AS ticker
    FROM post_labels)
WHERE NOT regexp_full_match(ticker, '[A-Z]{1,5}')
"""

CHECK_ACCEPTED_LABELS = """
SELECT label_id, post_id, sentiment, count(*) OVER (PARTITION BY sentiment) AS occurrences
FROM post_labels WHERE sentiment NOT IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL')
"""

VALIDATE_BATCHES = f"""
WITH {LINES},
files AS (
    SELECT file_name,
        count(*) FILTER (is_object AND {json_kind("id")} = 'NULL') AS id_not_null,
        count(DISTINCT id) FILTER (copies > 1) AS id_unique,
        count(*) FILTER ({json_kind("engagement")} IN ('BIGINT', 'DOUBLE')
            AND try_cast(json_extract_string(doc, '$.engagement') AS DOUBLE) < 0)
            AS engagement_not_negative,
        count(*) FILTER ({json_kind("id")} NOT IN ('VARCHAR', 'NULL')) AS id_is_string,
        count(*) FILTER ({json_kind("forum")} NOT IN ('VARCHAR', 'NULL')) AS forum_is_string,
        count(*) FILTER ({json_kind("title")} NOT IN ('VARCHAR', 'NULL')) AS title_is_string
    FROM (SELECT *, count(*) OVER (PARTITION BY file_name, id) AS copies FROM lines)
    GROUP BY file_name)
SELECT file_name, check_name, failures, failures = 0 AS passed,
    max(failures) OVER (PARTITION BY file_name) = 0 AS batch_passed
FROM (UNPIVOT files ON COLUMNS(* EXCLUDE (file_name)) INTO NAME check_name VALUE failures)
"""

_PROFILE_EXPRESSIONS = {
    **{name: f"length({name})" for name in ("id", "forum", "title", "selftext")},
    **{name: name for name in ("ups", "num_comments", "engagement")},
    "created_utc": "if(isnan(created_utc), NULL, created_utc)",
}

PROFILE_RAW_POSTS = " UNION ALL ".join(
    f"""SELECT ingest_date, '{name}' AS column_name, count(*) AS n_rows,
        count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct,
        min({expr})::DOUBLE AS lowest, max({expr})::DOUBLE AS highest
    FROM raw_posts GROUP BY ingest_date"""
    for name, expr in _PROFILE_EXPRESSIONS.items()
)

VOLUME_ANOMALIES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS day
    FROM raw_posts),
daily AS (
    SELECT day, count(ingest_date) AS "rows", count(DISTINCT id) AS posts,
        count(ingest_date) - count(selftext) AS null_selftext
    FROM calendar LEFT JOIN raw_posts ON ingest_date = day GROUP BY day),
compared AS (
    SELECT day AS ingest_date, metric, observed,
        if(count(*) OVER recent = 14, median(observed::DOUBLE) OVER recent, NULL) AS baseline
    FROM (UNPIVOT daily ON "rows", posts, null_selftext INTO NAME metric VALUE observed)
    WINDOW recent AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(observed < baseline / 2 OR observed > baseline * 2, false) AS anomaly
FROM compared
"""

ARRIVAL_DELAYS = f"""
WITH ids AS (
    SELECT min(ingest_date) AS arrived, max(created_utc) AS created
    FROM raw_posts WHERE id IS NOT NULL GROUP BY id),
histogram AS (
    SELECT (arrived - ({creation_time("created")})::DATE)::INTEGER AS delay_days, count(*) AS posts
    FROM ids WHERE delay_days IS NOT NULL GROUP BY ALL)
SELECT *, sum(posts) OVER (ORDER BY delay_days) / sum(posts) OVER () AS cumulative_share
FROM histogram
"""

MART_RESTATEMENTS = f"""
WITH versions AS (
    SELECT *, ({creation_time("created_utc")})::DATE AS date,
        len({tickers_in(upper(TEXT))}) AS tickers
    FROM raw_posts),
loads AS (SELECT DISTINCT ingest_date AS as_of FROM raw_posts),
snapshots AS (
    SELECT as_of, date,
        if(row_number() OVER (PARTITION BY as_of, id ORDER BY {LATEST_FIRST_ORDER}) = 1, tickers, 0)
            AS counted
    FROM versions JOIN loads ON ingest_date <= as_of),
totals AS (SELECT date, as_of, sum(counted)::BIGINT AS mentions FROM snapshots GROUP BY ALL)
SELECT date, as_of AS ingest_date,
    mentions - lag(mentions, 1, 0) OVER (PARTITION BY date ORDER BY as_of) AS change, mentions
FROM totals QUALIFY change <> 0
"""

FORUM_FETCH_GAPS = f"""
WITH {FETCHES},
expected AS (
    SELECT forum,
        unnest((SELECT generate_series(min(hour), max(hour), INTERVAL 1 HOUR) FROM fetches)) AS hour
    FROM (SELECT DISTINCT lower(forum) AS forum FROM forums)),
silent AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY forum ORDER BY hour)) AS gap
    FROM expected ANTI JOIN (SELECT lower(forum) AS forum, hour FROM fetches) USING (forum, hour))
SELECT forum, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
    max(hour) = (SELECT max(hour) FROM fetches) AS ongoing
FROM silent GROUP BY forum, gap
"""

RECONCILE_MANIFEST = f"""
WITH {LINES}, {MANIFEST_IDS}, {LANDED_IDS}
SELECT ingest_date, ingest_hour, id,
    CASE WHEN listed.id IS NULL THEN 'unlisted' WHEN copies IS NULL THEN 'not_landed'
         WHEN copies > 1 THEN 'landed_twice' END AS problem,
    coalesce(copies, 0) AS copies
FROM listed FULL JOIN landed_ids USING (ingest_date, ingest_hour, id)
WHERE problem IS NOT NULL
"""

RECONCILE_RAW_TABLE = f"""
WITH {LINES},
landed AS (SELECT DISTINCT ingest_date, id FROM lines),
loaded AS (SELECT DISTINCT ingest_date, id FROM raw_posts)
SELECT ingest_date, count(*) FILTER (landed.id = loaded.id) AS matched,
    count(landed.id) FILTER (loaded.id IS NULL) AS only_landed,
    count(loaded.id) FILTER (landed.id IS NULL) AS only_loaded,
    count(landed.id) FILTER (landed.id NOT IN (SELECT id FROM raw_posts WHERE id IS NOT NULL))
        AS never_loaded
FROM landed FULL JOIN loaded USING (ingest_date, id) GROUP BY ingest_date
"""
