"""DuckDB SQL for the reports, except sketch estimates and PageRank, which it cannot express."""

from chattertape.plans.sql import FETCHES, MODEL_CTES, SYMBOL_MENTIONS, lower, upper

_BY_ENGAGEMENT = "ORDER BY engagement DESC NULLS LAST, post_id NULLS LAST"

_CLOSES = """closes AS (
    SELECT symbol, price_date, max(close_price) AS close FROM symbol_prices
    WHERE close_price > 0 AND NOT isnan(close_price) GROUP BY ALL)"""

_PAIRS = f"""{SYMBOL_MENTIONS},
singles AS (SELECT symbol, count(*) AS posts FROM named GROUP BY symbol),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS posts,
        (SELECT posts FROM singles WHERE symbol = a.symbol) AS posts_a,
        (SELECT posts FROM singles WHERE symbol = b.symbol) AS posts_b
    FROM named a JOIN named b ON a.post_id IS NOT DISTINCT FROM b.post_id AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol)"""

_POSTS_WITH_SYMBOLS = "(SELECT count(*) FROM (SELECT DISTINCT post_id FROM named))"

DAILY_MENTIONS = f"""
WITH {MODEL_CTES} SELECT created_date AS date, count(*) AS mentions FROM mentions GROUP BY ALL
"""

TOP_TICKERS = f"""
WITH {MODEL_CTES},
leaders AS (
    SELECT ticker, row_number() OVER (ORDER BY count(*) DESC, ticker)::INTEGER AS rank,
        count(*) AS mentions
    FROM mentions GROUP BY ticker QUALIFY rank <= 10)
SELECT *, mentions / sum(mentions) OVER () AS share FROM leaders
"""

SENTIMENT_VS_PRICE = f"""
WITH {MODEL_CTES}
SELECT created_date AS date, avg(sentiment_score) AS avg_sentiment,
    (SELECT max(close_price) FROM coin_prices WHERE price_date = created_date) AS close
FROM mentions GROUP BY created_date
"""

TOP_POSTS = f"""
WITH {MODEL_CTES}
SELECT row_number() OVER ({_BY_ENGAGEMENT})::INTEGER AS rank, post_id, forum, title, engagement
FROM posts QUALIFY rank <= 10
"""

POST_SENTIMENT = f"""
WITH {MODEL_CTES}
SELECT post_id, has_positive, has_negative, sentiment_label, sentiment_score FROM posts
"""

FORUM_SENTIMENT_ROLLUP = f"""
WITH {MODEL_CTES}
SELECT ['forum_week', 'forum', 'week', 'all'][grouping(forum, week) + 1] AS level, forum, week,
    count(*) FILTER (sentiment_label = 'POSITIVE') AS positive,
    count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative,
    count(*) FILTER (sentiment_label = 'NEUTRAL') AS neutral,
    sum(engagement)::BIGINT AS total_engagement
FROM (SELECT lower(forum) AS forum, date_trunc('week', created_date)::DATE AS week,
        sentiment_label, engagement FROM posts)
GROUP BY CUBE (forum, week) HAVING count(*) > 0
"""

TOP_POSTS_PER_SYMBOL = f"""
WITH {SYMBOL_MENTIONS}
SELECT symbol, row_number() OVER (PARTITION BY symbol {_BY_ENGAGEMENT})::INTEGER AS rank,
    post_id, title, engagement
FROM named QUALIFY rank <= 3
"""

DAILY_SYMBOL_LEADERS = f"""
WITH {SYMBOL_MENTIONS},
ranked AS (
    SELECT created_date AS date, symbol,
        row_number() OVER (PARTITION BY created_date ORDER BY count(*) DESC, symbol)::INTEGER
            AS rank,
        count(*) AS posts
    FROM named WHERE created_date IS NOT NULL GROUP BY created_date, symbol)
SELECT today.*, earlier.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier ON earlier.symbol = today.symbol AND earlier.date = today.date - 1
WHERE today.rank <= 10
"""

COMPANY_NAME_MENTIONS = rf"""
WITH {MODEL_CTES},
names AS (
    SELECT symbol, company, {lower("company")} AS name,
        '(^|\W)' || regexp_escape(name) || '($|\W)' AS pattern
    FROM symbols WHERE regexp_matches(company, '[^\s\pZ]')),
candidates AS MATERIALIZED (
    SELECT * FROM (SELECT post_id, title, {lower("text")} AS text FROM posts)
    JOIN names ON contains(text, name))
SELECT post_id, symbol, company, regexp_matches({lower("title")}, pattern) AS in_title
FROM candidates WHERE regexp_matches(text, pattern)
"""

UNLISTED_CASHTAGS = rf"""
WITH {MODEL_CTES},
tags AS (
    SELECT *, unnest(list_distinct(regexp_extract_all({upper("text")}, '\$([A-Z]{{1,5}})\b', 1)))
        AS ticker
    FROM posts)
SELECT ticker, count(*) AS posts, count(DISTINCT lower(forum)) AS forums,
    min(created_date) AS first_date, max(created_date) AS last_date
FROM tags WHERE ticker NOT IN (SELECT symbol FROM symbols) GROUP BY ticker
"""

SECTOR_WEEKLY_SENTIMENT = f"""
WITH {SYMBOL_MENTIONS}
SELECT week, sector, count(*) AS posts, avg(sentiment_score) AS avg_sentiment,
    count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
FROM (SELECT DISTINCT post_id, date_trunc('week', created_date)::DATE AS week, sector,
        sentiment_score FROM named WHERE created_date IS NOT NULL)
GROUP BY week, sector
"""

MENTIONS_WITH_LAST_CLOSE = f"""
WITH {SYMBOL_MENTIONS}, {_CLOSES},
days AS (
    SELECT symbol, created_date AS date, count(*) AS posts
    FROM named WHERE created_date IS NOT NULL GROUP BY ALL)
SELECT days.*, price_date, close
FROM days ASOF LEFT JOIN closes ON days.symbol = closes.symbol AND date >= price_date
"""

SENTIMENT_RETURN_CORRELATION = f"""
WITH {SYMBOL_MENTIONS}, {_CLOSES},
moves AS (
    SELECT symbol, price_date AS created_date,
        lead(close) OVER (PARTITION BY symbol ORDER BY price_date) / close - 1 AS move
    FROM closes),
moods AS (SELECT symbol, created_date, avg(sentiment_score) AS mood FROM named GROUP BY ALL)
SELECT symbol, count(*) AS pairs,
    if(count(DISTINCT mood) > 1 AND count(DISTINCT move) > 1, corr(mood, move), NULL) AS correlation
FROM moods JOIN moves USING (symbol, created_date)
WHERE move IS NOT NULL GROUP BY symbol HAVING count(*) >= 3
"""

ROLLING_TICKER_SENTIMENT = f"""
WITH {MODEL_CTES}
SELECT ticker, created_date + age::INTEGER AS date, count(*) FILTER (age = 0) AS mentions,
    count(*) AS mentions_7d, avg(sentiment_score) AS sentiment_7d
FROM (SELECT *, unnest(range(7)) AS age FROM mentions)
WHERE created_date + age::INTEGER <= (SELECT max(created_date) FROM posts) GROUP BY 1, 2
"""

MENTION_SPIKES = f"""
WITH {MODEL_CTES},
days AS (
    SELECT ticker, date, mentions, coalesce(sum(mentions) OVER (PARTITION BY ticker ORDER BY date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS earlier
    FROM mart WHERE date IS NOT NULL)
SELECT ticker, date, mentions, earlier / 14 AS baseline, mentions / nullif(baseline, 0) AS ratio
FROM days WHERE mentions >= 5 AND mentions * 14 >= earlier * 4
"""

POST_EDIT_HISTORY = f"""
WITH {FETCHES},
texts AS (
    SELECT id, fetched_at, fetch_seq, [coalesce(title, ''), coalesce(selftext, '')] AS text,
        text IS DISTINCT FROM lag(text) OVER (PARTITION BY id ORDER BY fetched_at, fetch_seq)
            AS edited
    FROM fetches WHERE id IS NOT NULL),
numbered AS (
    SELECT *, (count_if(edited) OVER (PARTITION BY id ORDER BY fetched_at, fetch_seq))::INTEGER
        AS version
    FROM texts)
SELECT id, version, text[1] AS title, text[2] AS selftext, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY id, version, text
"""

ENGAGEMENT_VELOCITY = f"""
WITH {FETCHES}
SELECT fetch_seq, id, fetched_at, engagement, engagement - lag(engagement) OVER post AS gain,
    gain * 3600e6 / nullif(epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER post), 0)
        AS gain_per_hour
FROM fetches WHERE id IS NOT NULL
WINDOW post AS (PARTITION BY id ORDER BY fetched_at, fetch_seq)
QUALIFY gain IS NOT NULL
"""

LISTING_SPELLS = f"""
WITH {FETCHES},
placed AS (
    SELECT id, hour,
        row_number() OVER (PARTITION BY hour, lower(forum) ORDER BY fetch_seq) AS place,
        hour - to_hours(dense_rank() OVER (PARTITION BY id ORDER BY hour)) AS spell
    FROM fetches)
SELECT id, min(hour) AS first_hour, max(hour) AS last_hour, count(DISTINCT hour) AS hours,
    count(*) AS fetches, min(place) AS best_place
FROM placed WHERE id IS NOT NULL GROUP BY id, spell
"""

SYMBOL_COMENTIONS = f"""
WITH {_PAIRS} SELECT *, posts * {_POSTS_WITH_SYMBOLS} / (posts_a * posts_b) AS lift FROM pairs
"""

SYMBOL_BASKETS = f"""
WITH RECURSIVE {SYMBOL_MENTIONS},
subsets AS (
    SELECT post_id, [symbol] AS members FROM named
    UNION ALL
    SELECT s.post_id, list_append(members, symbol)
    FROM subsets s JOIN named n ON s.post_id IS NOT DISTINCT FROM n.post_id AND symbol > members[-1]
    WHERE len(members) < 4)
SELECT array_to_string(members, ',') AS basket, len(members)::INTEGER AS size, count(*) AS posts,
    count(*) / {_POSTS_WITH_SYMBOLS} AS support
FROM subsets WHERE len(members) > 1
GROUP BY members HAVING count(*) >= 3 AND count(*) * 2000 >= {_POSTS_WITH_SYMBOLS}
"""

SYMBOL_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS peer, unnest([symbol_b, symbol_a]) AS next_peer
    FROM pairs WHERE posts >= 2 AND posts * 20 >= posts_a + posts_b - posts),
reached AS (
    SELECT symbol, symbol AS peer FROM singles
    UNION
    SELECT symbol, next_peer FROM reached JOIN links USING (peer))
SELECT symbol, min(peer) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""
