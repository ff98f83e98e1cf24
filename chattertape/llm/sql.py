"""DuckDB reference queries for the corpus job columns that plain SQL can express. They are
independent of the jobs' algorithms: every window and shingle is enumerated explicitly.
"""

_WORDS_EXPR = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR.format("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, count(*) OVER ahead = 50 AS whole, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS copied FROM windows
),
covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS lost
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (lost) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_EXPR.format(_LOWERCASE_EXPR)} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) = greatest(a.size, b.size) AS same
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE doc_id = d.doc_id) AS component_id,
    coalesce((SELECT min(other) FROM links WHERE doc_id = d.doc_id AND same), doc_id)
        AS representative_id
FROM documents d
"""
