"""Shared DuckDB SQL expressions and common table expressions (CTEs)."""

from functools import reduce

# Letters whose case mapping expands to multiple characters, some of them ASCII. DuckDB only does
# one-to-one case mapping, so these are expanded first.
_LONGER_IN_UPPER = "ßŉǰẖẗẘẙẚﬀﬁﬂﬃﬄﬅﬆ"
_LONGER_IN_LOWER = "İ"

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
}
_TEXT_FIELDS = dict.fromkeys(["id", "forum", "title", "selftext"], "VARCHAR")
_RECORD_FIELDS = {
    **_TEXT_FIELDS,
    **dict.fromkeys(["ups", "num_comments", "engagement"], "BIGINT"),
    "created_utc": "DOUBLE",
}
_CAPTURE_FIELDS = {
    **_TEXT_FIELDS,
    "score": "BIGINT",
    "num_comments": "BIGINT",
    "stickied": "BOOLEAN",
    "permalink": "VARCHAR",
    "created_utc": "DOUBLE",
}


def upper(text: str) -> str:
    expanded = reduce(
        lambda sql, c: f"replace({sql}, '{c}', '{c.upper()}')", _LONGER_IN_UPPER, text
    )
    return f"upper({expanded})"


def lower(text: str) -> str:
    return f"lower(replace({text}, '{_LONGER_IN_LOWER}', '{_LONGER_IN_LOWER.lower()}'))"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def utc(timestamp: str) -> str:
    """Return SQL converting a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def creation_time(epoch: str) -> str:
    return f"""CASE WHEN round({epoch}) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(round({epoch})::BIGINT * 1000000) END"""


def tickers_in(text: str) -> str:
    return rf"regexp_extract_all({text}, '\b[A-Z]{{1,5}}\b')"


def _parse_json_sql(table: str, fields: dict[str, str]) -> str:
    """Return a query that parses a table of JSON lines into ``fields``.

    The query also adds the ``doc``, ``is_object``, ``is_blank`` and ``well_typed`` columns.
    """
    field_exprs = ", ".join(
        f"""CASE WHEN json_type(doc, '$.{name}') IN ({_JSON_TYPES[sql_type]})
            THEN try_cast(json_extract_string(doc, '$.{name}') AS {sql_type}) END AS {name}"""
        for name, sql_type in fields.items()
    )
    type_checks = " AND ".join(
        f"({name} IS NOT NULL OR {json_kind(name)} = 'NULL')" for name in fields
    )
    return f"""
        SELECT *, is_object AND {type_checks} AS well_typed FROM (
            SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
                {strip_whitespace("json_line")} = '' AS is_blank, {field_exprs}
            FROM (SELECT *, if(json_valid(json_line), json_line, NULL) AS doc FROM {table}))"""


def json_kind(field: str) -> str:
    """Return SQL for the JSON type of a top-level field of ``doc``, or 'NULL' if it is absent."""
    return f"coalesce(json_type(doc, '$.{field}'), 'NULL')"


LINES = f"lines AS MATERIALIZED ({_parse_json_sql('batch_lines', _RECORD_FIELDS)})"

CAPTURES = f"""captures AS MATERIALIZED (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN NOT is_object THEN 'not_object'
                   WHEN {json_kind("error")} <> 'NULL' THEN 'source_error'
                   WHEN NOT well_typed THEN 'wrong_type' END AS reason
    FROM ({_parse_json_sql("capture_lines", _CAPTURE_FIELDS)}))"""

RAW_COLUMNS = "id, forum, title, selftext, ups, num_comments, engagement, created_utc, ingest_date"

LATEST_FIRST_ORDER = """created_utc DESC NULLS LAST, ingest_date DESC NULLS LAST,
    engagement DESC NULLS LAST, ups DESC NULLS LAST, forum DESC NULLS LAST, title DESC NULLS LAST,
    selftext DESC NULLS LAST, num_comments DESC NULLS LAST"""

TEXT = "coalesce(title, '') || ' ' || coalesce(selftext, '')"


def model_ctes(raw_table: str = "raw_posts") -> str:
    """Build the ``posts``, ``mentions`` and ``mart`` CTEs over ``raw_table``."""
    return rf"""
    winners AS MATERIALIZED (
        SELECT *, {TEXT} AS text, {creation_time("created_utc")} AS created_ts FROM {raw_table}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER}) = 1),
    posts AS MATERIALIZED (
        SELECT id AS post_id, forum, coalesce(title, '') AS title,
            coalesce(selftext, '') AS selftext, ups, num_comments, engagement, created_ts,
            created_ts::DATE AS created_date, text,
            regexp_matches({lower("text")}, '\b(bullish|buy|rally|mooning)\b') AS has_positive,
            regexp_matches({lower("text")}, '\b(bearish|sell|crash|panic)\b') AS has_negative,
            CASE WHEN has_positive THEN 'POSITIVE' WHEN has_negative THEN 'NEGATIVE'
                 ELSE 'NEUTRAL' END AS sentiment_label,
            (CASE WHEN has_positive THEN 1 WHEN has_negative THEN -1 ELSE 0 END)::DOUBLE
                AS sentiment_score
        FROM winners),
    mentions AS (
        SELECT post_id, created_date, unnest({tickers_in(upper("text"))}) AS ticker, engagement,
            sentiment_label, sentiment_score
        FROM posts),
    mart AS (
        SELECT ticker, created_date AS date, count(*) AS mentions,
            avg(sentiment_score) AS avg_sentiment, sum(engagement)::BIGINT AS total_engagement
        FROM mentions GROUP BY ALL)"""


MODEL_CTES = model_ctes()

SYMBOL_MENTIONS = f"""{MODEL_CTES},
    named AS MATERIALIZED (
        SELECT * FROM (SELECT *, unnest(list_distinct({tickers_in("text")})) AS symbol FROM posts)
        JOIN symbols USING (symbol))"""

FETCHES = f"""fetches AS MATERIALIZED (
    SELECT * REPLACE ({utc("fetched_at")} AS fetched_at),
        date_trunc('hour', {utc("fetched_at")}) AS hour, hour::DATE AS ingest_date,
        strftime(hour, '%H') AS ingest_hour,
        coalesce(score, 0) + coalesce(num_comments, 0) AS engagement
    FROM (SELECT *, count(*) AS copies FROM listings GROUP BY ALL))"""

RECORDS = f"""{FETCHES},
    screened AS (
        SELECT *, CASE
            WHEN forum IS NULL OR lower(forum) NOT IN (SELECT lower(forum) FROM forums)
                THEN 'unlisted'
            WHEN row_number() OVER (PARTITION BY hour, lower(forum) ORDER BY fetch_seq) > 50
                THEN 'over_cap'
            WHEN stickied THEN 'pinned'
            WHEN engagement < 0 THEN 'low_engagement' END AS removed
        FROM fetches),
    fates AS MATERIALIZED (
        SELECT *, coalesce(removed, CASE
            WHEN row_number() OVER (PARTITION BY hour, id, removed ORDER BY fetch_seq) > 1
            THEN 'duplicate_id' ELSE 'extracted' END) AS fate
        FROM screened),
    records AS (
        SELECT ingest_date, ingest_hour, id, forum, title, coalesce(selftext, '') AS selftext,
            coalesce(score, 0) AS ups, coalesce(num_comments, 0) AS num_comments, engagement,
            'https://forum.example' || coalesce(permalink, '') AS permalink,
            coalesce(created_utc, epoch_us(fetched_at) / 1e6) AS created_utc
        FROM fates WHERE fate = 'extracted')"""

MANIFEST_IDS = f"""listed AS (
    SELECT DISTINCT ingest_date, ingest_hour, {strip_whitespace("id_line")} AS id
    FROM manifest_lines WHERE id <> '')"""

LANDED = f"""{RECORDS}, {MANIFEST_IDS},
    landed AS MATERIALIZED (
        SELECT * FROM records
        ANTI JOIN (SELECT ingest_date, ingest_hour FROM records WHERE id IS NULL)
            USING (ingest_date, ingest_hour)
        ANTI JOIN listed USING (ingest_date, ingest_hour, id))"""

LANDED_IDS = f"""landed_ids AS (
    SELECT ingest_date, ingest_hour, {strip_whitespace("id")} AS id, count(*) AS copies
    FROM lines WHERE {strip_whitespace("id")} <> '' GROUP BY ALL)"""
