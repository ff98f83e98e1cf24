"""DuckDB SQL queries for the output of each pipeline step."""

from chattertape.plans.sql import (
    CAPTURES,
    LINES,
    MANIFEST_IDS,
    MODEL_CTES,
    RECORDS,
    lower,
    tickers_in,
    upper,
    utc,
)

_POLLED_COLUMNS = (
    "id, forum, title, selftext, score, num_comments, stickied, permalink, created_utc"
)
_SELECT_FETCHES = f"WITH {RECORDS} SELECT fetch_seq, fetched_at, {_POLLED_COLUMNS}, ingest_date, ingest_hour"
_WITHIN_CAP = "fate NOT IN ('unlisted', 'over_cap')"
_URL = "'https://forum.example' || coalesce(permalink, '')"
_ROW_CTES = f"WITH {RECORDS}, copied AS (SELECT *, unnest(range(copies)) FROM fates)"
_SELECT_ROWS = f"{_ROW_CTES} SELECT fetch_seq, fetched_at, {_POLLED_COLUMNS}"

INGEST_PARTITION = f"{_SELECT_ROWS}, ingest_date, ingest_hour FROM copied"
SELECT_SOURCES = f"{INGEST_PARTITION} WHERE fate <> 'unlisted'"
LIMIT_PER_SOURCE = f"{_SELECT_FETCHES} FROM fates WHERE {_WITHIN_CAP}"
WITH_ENGAGEMENT = f"{_SELECT_ROWS}, engagement FROM copied"
DROP_STICKIED = f"{_SELECT_ROWS} FROM copied WHERE stickied IS NOT TRUE"
FILTER_ENGAGEMENT = f"{WITH_ENGAGEMENT} WHERE engagement >= 0"
DEDUP_FIRST = f"{_SELECT_FETCHES}, engagement FROM fates WHERE fate = 'extracted'"
PERMALINK_URL = f"SELECT fetch_seq, id, permalink, {_URL} AS url FROM listings"

SHAPE_RECORDS = f"""
{_ROW_CTES}
SELECT ingest_date, ingest_hour, id, forum, title, coalesce(selftext, '') AS selftext,
    coalesce(score, 0) AS ups, coalesce(num_comments, 0) AS num_comments, engagement,
    {_URL} AS permalink, coalesce(created_utc, epoch_us(fetched_at) / 1e6) AS created_utc
FROM copied
"""

EXCLUDE_LANDED = f"""
WITH {RECORDS}, {MANIFEST_IDS} SELECT * FROM records ANTI JOIN listed USING (ingest_date, ingest_hour, id)
"""

_SELECT_LATEST = f"WITH {MODEL_CTES} SELECT id AS post_id, created_utc, ingest_date, engagement, ups, forum"
_FILLED_COLUMNS = (
    "coalesce(title, '') AS title, coalesce(selftext, '') AS selftext, num_comments"
)
_SELECT_TEXT = f"WITH {MODEL_CTES} SELECT post_id, created_date, engagement, text"
_WORD_MATCH_COLUMNS = ", ".join(
    rf"regexp_matches({lower('text')}, '\b{word}\b') AS {word}"
    for word in (
        "bullish",
        "buy",
        "rally",
        "mooning",
        "bearish",
        "sell",
        "crash",
        "panic",
    )
)

CAST_POSTS = "SELECT id AS post_id, * EXCLUDE (id) FROM raw_posts"
DEDUP_LATEST = f"{_SELECT_LATEST}, title, selftext, num_comments FROM winners"
FILL_TEXT = f"{_SELECT_LATEST}, {_FILLED_COLUMNS} FROM winners"
EPOCH_TO_TIMESTAMP = f"{_SELECT_LATEST}, {_FILLED_COLUMNS}, created_ts FROM winners"
EPOCH_TO_DATE = f"{_SELECT_LATEST}, {_FILLED_COLUMNS}, created_ts, created_ts::DATE AS created_date FROM winners"
POST_TEXT = f"{_SELECT_TEXT} FROM posts"
FOLD_CASE = f"{_SELECT_TEXT}, {upper('text')} AS upper_text, {lower('text')} AS lower_text FROM posts"
CONTAINS_WORD = f"WITH {MODEL_CTES} SELECT post_id, {_WORD_MATCH_COLUMNS} FROM posts"
SENTIMENT_LABEL = f"{_SELECT_TEXT}, sentiment_label FROM posts"
SENTIMENT_SCORE = f"{_SELECT_TEXT}, sentiment_label, sentiment_score FROM posts"

EXTRACT_TICKERS = f"""
SELECT *, coalesce(array_to_string({tickers_in(upper("text"))}, ' '), '') AS tickers
FROM ({SENTIMENT_SCORE})
"""

EXPLODE_TICKERS = f"""
WITH {MODEL_CTES}
SELECT post_id, created_utc, ingest_date, m.engagement, ups, forum, num_comments, created_ts,
    created_date, sentiment_label, sentiment_score, ticker
FROM mentions m JOIN winners ON post_id IS NOT DISTINCT FROM id
"""

PROJECT_MODEL = f"WITH {MODEL_CTES} SELECT * FROM mentions"
MENTION_COUNT = f"WITH {MODEL_CTES} SELECT ticker, date, mentions FROM mart"
AVG_SENTIMENT = f"WITH {MODEL_CTES} SELECT ticker, date, avg_sentiment FROM mart"
TOTAL_ENGAGEMENT = f"WITH {MODEL_CTES} SELECT ticker, date, total_engagement FROM mart"

SCAN_TABLE = "SELECT * FROM raw_posts"
SCAN_LISTINGS = f"SELECT * REPLACE ({utc('fetched_at')} AS fetched_at) FROM listings"
ENSURE_RAW_TABLE = (
    "SELECT ingest_date, count(*) AS n_rows FROM raw_posts GROUP BY ingest_date"
)
READ_MANIFEST = f"WITH {MANIFEST_IDS} SELECT * FROM listed"
WRITE_MANIFEST = (
    f"WITH {MANIFEST_IDS} SELECT ingest_date, ingest_hour, id AS id_line FROM listed"
)

SORT_MANIFEST = f"""
WITH {MANIFEST_IDS}
SELECT *, row_number() OVER (PARTITION BY ingest_date, ingest_hour ORDER BY id) AS position
FROM listed
"""

UNION_SOURCES = f"""
WITH {CAPTURES}
{SCAN_LISTINGS}
UNION ALL BY NAME
SELECT line_id, {utc("fetched_at")} AS fetched_at, {_POLLED_COLUMNS} FROM captures WHERE reason IS NULL
"""

LOAD_JSON = f"""
WITH {LINES}
SELECT line_id, file_name, ingest_date, ingest_hour, id, forum, title, selftext, ups, num_comments,
    engagement, created_utc
FROM lines WHERE well_typed
"""
