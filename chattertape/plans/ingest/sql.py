"""DuckDB SQL equivalents of the ingest jobs, excluding raw Snappy input, which it cannot read."""

from chattertape.plans.sql import (
    CAPTURES,
    FETCHES,
    LANDED,
    LANDED_IDS,
    LINES,
    MANIFEST_IDS,
    RECORDS,
    json_kind,
    utc,
)

EXTRACT_POSTS = f"WITH {RECORDS} SELECT * FROM records"

INGEST_FUNNEL = f"""
WITH {RECORDS}
SELECT ingest_date, lower(forum) AS forum, sum(copies)::BIGINT AS fetched,
    sum(copies - 1)::BIGINT AS repeated,
    count(*) FILTER (fate = 'unlisted') AS unlisted,
    count(*) FILTER (fate = 'over_cap') AS over_cap,
    count(*) FILTER (fate = 'pinned') AS pinned,
    count(*) FILTER (fate = 'low_engagement') AS low_engagement,
    count(*) FILTER (fate = 'duplicate_id') AS duplicate_id,
    count(*) FILTER (fate = 'extracted') AS extracted
FROM fates GROUP BY 1, 2
"""

LAND_NEW_RECORDS = f"WITH {LANDED} SELECT * FROM landed"

INGEST_LISTINGS = f"""
WITH {LANDED},
hours AS (
    SELECT ingest_date, ingest_hour, count(*) FILTER (fate = 'extracted') AS extracted,
        bool_or(fate = 'extracted' AND id IS NULL) AS failed
    FROM fates GROUP BY ALL),
written AS (SELECT ingest_date, ingest_hour, count(*) AS n FROM landed GROUP BY ALL)
SELECT ingest_date, ingest_hour, extracted, coalesce(n, 0) AS landed,
    CASE WHEN failed THEN 'failed' WHEN extracted = 0 THEN 'empty'
         WHEN n IS NULL THEN 'known' ELSE 'landed' END AS status,
    (sum(coalesce(n, 0)) OVER (PARTITION BY ingest_date))::BIGINT AS day_rows
FROM hours LEFT JOIN written USING (ingest_date, ingest_hour)
"""

INGEST_RESTART = f"""
WITH {LANDED} SELECT ingest_date, id, forum, title, ups, num_comments, engagement FROM landed
"""

SCAN_CAPTURES = f"""
WITH {CAPTURES}
SELECT line_id, {utc("fetched_at")} AS fetched_at, id, forum, title, selftext, score, num_comments,
    stickied, permalink, created_utc
FROM captures WHERE reason IS NULL
"""

QUARANTINE_CAPTURES = f"""
WITH {CAPTURES}
SELECT line_id, polled_forum, reason, json_line FROM captures
WHERE reason IS NOT NULL AND NOT is_blank
"""

SOURCE_FAILURES = f"""
WITH {CAPTURES},
answers AS (
    SELECT polled_forum, {utc("fetched_at")}::DATE AS date, CASE
        WHEN NOT is_object THEN 'unreadable'
        WHEN {json_kind("error")} = 'NULL' THEN 'post'
        WHEN json_extract(doc, '$.error')::VARCHAR IN ('403', '404') THEN 'skipped'
        WHEN json_extract(doc, '$.error')::VARCHAR = '429' THEN 'throttled'
        ELSE 'other' END AS answer
    FROM captures WHERE NOT is_blank)
SELECT polled_forum, date, count(*) FILTER (answer = 'post') AS posts,
    count(*) FILTER (answer = 'skipped') AS skipped,
    count(*) FILTER (answer = 'throttled') AS throttled,
    count(*) FILTER (answer = 'other') AS other_errors,
    count(*) FILTER (answer = 'unreadable') AS unreadable
FROM answers GROUP BY ALL
"""

LOAD_LATEST_BATCH = f"""
WITH {LINES},
loaded AS (
    SELECT * FROM lines
    WHERE well_typed
        AND file_name NOT IN (SELECT file_name FROM lines WHERE NOT well_typed AND NOT is_blank)
    QUALIFY ingest_hour = max(ingest_hour) OVER (PARTITION BY ingest_date)),
afterwards AS (
    SELECT ingest_date, id, ingest_hour FROM loaded
    UNION ALL
    SELECT ingest_date, id, NULL FROM raw_posts ANTI JOIN loaded USING (ingest_date)),
lost AS (SELECT * FROM raw_posts ANTI JOIN afterwards USING (ingest_date, id))
SELECT ingest_date, max(ingest_hour) AS loaded_hour,
    (SELECT count(*) FROM raw_posts r WHERE r.ingest_date = a.ingest_date) AS rows_before,
    count(*) AS rows_after,
    (SELECT count(DISTINCT l.id) FROM lost l WHERE l.ingest_date = a.ingest_date) AS ids_lost
FROM afterwards a GROUP BY ingest_date
"""

MERGE_MANIFEST = f"""
WITH {LINES}, {MANIFEST_IDS}, {LANDED_IDS}
SELECT ingest_date, ingest_hour, id,
    row_number() OVER (PARTITION BY ingest_date, ingest_hour ORDER BY id) AS position,
    listed.id IS NULL AS added
FROM listed FULL JOIN landed_ids USING (ingest_date, ingest_hour, id)
"""

COMPACT_BATCHES = f"""
WITH {LINES}
SELECT ingest_date, ingest_hour, id, arg_min(json_line, line_id) AS json_line, count(*) AS copies
FROM lines WHERE id IS NOT NULL GROUP BY ALL
"""

STAGE_COUNTS = f"""
WITH {LANDED}
SELECT 'extracted' AS stage, count(*) AS n_rows FROM records
UNION ALL
SELECT 'validated', count(*) FROM records
    ANTI JOIN (FROM records WHERE id IS NULL) USING (ingest_date, ingest_hour)
UNION ALL
SELECT 'landed', count(*) FROM landed
"""

VALIDATE_LISTINGS = f"""
WITH {RECORDS},
hours AS (
    SELECT ingest_date, ingest_hour, count(*) - count(id) AS id_not_null,
        count(id) - count(DISTINCT id) AS id_unique,
        count(*) FILTER (engagement < 0) AS engagement_not_negative,
        0 AS id_is_string, 0 AS forum_is_string, 0 AS title_is_string
    FROM records GROUP BY ingest_date, ingest_hour)
SELECT *, failures = 0 AS passed,
    max(failures) OVER (PARTITION BY ingest_date, ingest_hour) = 0 AS batch_passed
FROM (UNPIVOT hours ON COLUMNS(* EXCLUDE (ingest_date, ingest_hour))
    INTO NAME check_name VALUE failures)
"""

CAP_COVERAGE = f"""
WITH {FETCHES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY hour, lower(forum) ORDER BY fetch_seq) AS place
    FROM fetches WHERE lower(forum) IN (SELECT lower(forum) FROM forums))
SELECT lower(forum) AS forum, cap, count(DISTINCT id) FILTER (place <= cap) AS posts,
    posts / count(DISTINCT id) AS coverage
FROM (SELECT *, unnest([10, 25, 50, 100, 200]) AS cap FROM placed)
WHERE id IS NOT NULL AND stickied IS NOT TRUE AND engagement >= 0 GROUP BY 1, 2
"""

_USABLE_CONDITION = " AND ".join(
    f"({name} IS NOT NULL OR {json_kind(name)} = 'NULL')"
    for name in (
        "selftext",
        "score",
        "num_comments",
        "stickied",
        "permalink",
        "created_utc",
    )
)

INGEST_CAPTURES = f"""
WITH {CAPTURES},
answers AS (SELECT *, date_trunc('hour', {utc("fetched_at")}) AS hour FROM captures),
capped AS (
    SELECT * FROM answers
    WHERE is_object AND reason IS DISTINCT FROM 'source_error'
        AND lower(polled_forum) IN (SELECT lower(forum) FROM forums)
    QUALIFY row_number() OVER (PARTITION BY hour, lower(polled_forum) ORDER BY line_id) <= 50),
kept AS (
    SELECT * FROM capped
    WHERE {_USABLE_CONDITION} AND stickied IS NOT TRUE
        AND coalesce(score, 0) + coalesce(num_comments, 0) >= 0
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY hour, id ORDER BY line_id) = 1)
SELECT hour::DATE AS ingest_date, strftime(hour, '%H') AS ingest_hour, count(line_id) AS extracted,
    count(line_id) FILTER ({json_kind("id")} = 'NULL') AS id_not_null,
    count(line_id) FILTER ({json_kind("id")} NOT IN ('VARCHAR', 'NULL')) AS id_is_string,
    count(line_id) FILTER ({json_kind("forum")} NOT IN ('VARCHAR', 'NULL')) AS forum_is_string,
    count(line_id) FILTER ({json_kind("title")} NOT IN ('VARCHAR', 'NULL')) AS title_is_string,
    if(id_not_null + id_is_string + forum_is_string + title_is_string = 0, extracted, 0) AS landed
FROM (SELECT DISTINCT hour FROM answers) LEFT JOIN kept USING (hour)
GROUP BY hour
"""
