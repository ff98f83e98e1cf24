"""Check approximate and iterative results against exact answers, within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from chattertape.plans import sql
from chattertape.plans.learning.segments import forum_segments
from chattertape.plans.reports import estimates
from chattertape.plans.reports.network import symbol_influence
from chattertape.plans.reports.sql import SYMBOL_COMENTIONS
from tests import by_hand
from tests.by_hand import assert_local_optimum, assert_page_rank
from tests.helpers import read_table, collect_sorted_rows, run_sql


def test_approx_reach_is_within_five_percent(spark, data_dir):
    post_ids = defaultdict(set)
    for row in read_table(data_dir, "raw_posts"):
        week_start = row["ingest_date"] - timedelta(days=row["ingest_date"].weekday())
        for ticker in by_hand.tickers(row) if row["id"] is not None else []:
            post_ids[ticker, week_start].add(row["id"])
            post_ids[ticker, None].add(row["id"])

    actual = collect_sorted_rows(estimates.approx_ticker_reach(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(post_ids.keys())
    for ticker, week, estimate in actual:
        exact = len(post_ids[ticker, week])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = f"""WITH {sql.MODEL_CTES} SELECT lower(forum), list(engagement ORDER BY engagement)
        FROM posts WHERE engagement IS NOT NULL GROUP BY 1"""
    engagement = dict(collect_sorted_rows(run_sql(data_dir, query)))
    actual = collect_sorted_rows(estimates.approx_engagement_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        forum: len(values) for forum, values in engagement.items()
    }
    for forum, n, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(engagement[forum], estimate) + 1
            max_rank = bisect_right(engagement[forum], estimate)
            tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_tickers_and_no_rare_ones(spark, data_dir):
    daily_counts = defaultdict(Counter)
    for row in read_table(data_dir, "listings"):
        daily_counts[row["fetched_at"].date()].update(by_hand.tickers(row))

    actual = collect_sorted_rows(estimates.approx_heavy_tickers(spark, data_dir))
    for day, ticker, estimate, total in actual:
        assert (
            total == daily_counts[day].total()
            and daily_counts[day][ticker] >= 0.004 * total
        )
        assert abs(estimate - daily_counts[day][ticker]) <= 0.001 * total
    for day, counts in daily_counts.items():
        threshold = 0.005 * counts.total()
        heavy_hitters = {
            ticker for ticker, count in counts.items() if count >= threshold
        }
        assert heavy_hitters <= {row[1] for row in actual if row[0] == day}


def test_influence_satisfies_page_rank_equations(spark, data_dir):
    edges = collect_sorted_rows(
        run_sql(data_dir, SYMBOL_COMENTIONS), "symbol_a", "symbol_b", "posts"
    )
    assert_page_rank(symbol_influence(spark, data_dir), edges)


def test_forum_segments_are_a_local_optimum(spark, data_dir):
    query = f"""WITH {sql.SYMBOL_MENTIONS} SELECT lower(forum), list(sector) FROM named
        WHERE forum IS NOT NULL AND sector IS NOT NULL GROUP BY 1"""
    sector_mentions = dict(collect_sorted_rows(run_sql(data_dir, query)))
    sectors = sorted(
        {sector for mentions in sector_mentions.values() for sector in mentions}
    )
    actual = collect_sorted_rows(forum_segments(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        forum: len(mentions) for forum, mentions in sector_mentions.items()
    }
    profiles = [
        [sector_mentions[forum].count(sector) / total for sector in sectors]
        for forum, total, *_ in actual
    ]
    assert_local_optimum(
        profiles, [row[2] for row in actual], [row[3] for row in actual], 12
    )
