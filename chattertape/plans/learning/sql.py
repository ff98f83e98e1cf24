"""DuckDB SQL for the two count-based learning jobs."""

from chattertape.plans.sql import MODEL_CTES, lower

_LABELS = "['POSITIVE', 'NEGATIVE', 'NEUTRAL']"

LEXICON_CONFUSION = f"""
WITH {MODEL_CTES},
leading_votes AS (
    SELECT post_id, sentiment FROM post_labels WHERE sentiment IN {_LABELS}
    GROUP BY post_id, sentiment
    QUALIFY rank() OVER (PARTITION BY post_id ORDER BY count(*) DESC) = 1),
judged AS (
    SELECT min(sentiment) AS reader_label, sentiment_label AS rule_label, post_id
    FROM leading_votes JOIN posts USING (post_id) GROUP BY ALL HAVING count(*) = 1),
cells AS (SELECT *, unnest({_LABELS}) AS rule_label FROM (SELECT unnest({_LABELS}) AS reader_label))
SELECT reader_label, rule_label, count(post_id) AS posts,
    count(post_id) / nullif(sum(count(post_id)) OVER (PARTITION BY reader_label), 0) AS share
FROM cells LEFT JOIN judged USING (reader_label, rule_label) GROUP BY reader_label, rule_label
"""

LEARN_SENTIMENT_WORDS = rf"""
WITH {MODEL_CTES},
examples AS (
    SELECT text, sentiment = 'POSITIVE' AS is_positive
    FROM post_labels JOIN posts USING (post_id) WHERE sentiment IN ('POSITIVE', 'NEGATIVE')),
words AS (
    SELECT word, count(*) FILTER (is_positive) AS positive,
        count(*) FILTER (NOT is_positive) AS negative
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all({lower("text")}, '\b[a-z]+\b'))) AS word
        FROM examples)
    GROUP BY word HAVING count(*) >= 5)
SELECT *, ln(((positive + 1) / (SELECT count(*) + 2 FROM examples WHERE is_positive))
    / ((negative + 1) / (SELECT count(*) + 2 FROM examples WHERE NOT is_positive))) AS weight
FROM words
"""
