"""Test the ML models using holdout metrics recomputed from their predictions."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA

from chattertape.functions.sentiment import LABELS
from chattertape.operators.lda import TopicModel
from chattertape.plans import sql
from chattertape.plans.inputs import scan_posts
from chattertape.plans.learning import engagement, sentiment, tickers, topics
from chattertape.sources.tables import scan_table
from tests.helpers import (
    assert_same_rows,
    at,
    raw_row,
    read_table,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)

TRAIN_TEST_SPLIT_SQL = (
    "if(created_utc < epoch(TIMESTAMP '2024-02-20'), 'train', 'test')"
)


@pytest.fixture(params=["odd_dir", "empty_dir"])
def scant_dir(request):
    return request.getfixturevalue(request.param)


def read_posts_and_labels(spark, data_dir):
    return scan_table(spark, data_dir, "raw_posts"), scan_table(
        spark, data_dir, "post_labels"
    )


def assert_every_post_is_labelled(predictions, data_dir):
    expected = run_sql(
        data_dir,
        f"WITH {sql.MODEL_CTES} SELECT id, {TRAIN_TEST_SPLIT_SQL} FROM winners",
    )
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(
        label in LABELS and 0 <= confidence <= 1
        for _, _, label, confidence in predictions
    )


def test_sentiment_model_outperforms_lexicon_baseline(spark, sample_dir, root):
    experiment = sentiment.run_sentiment_experiment(
        *read_posts_and_labels(spark, sample_dir), root
    )
    predictions = collect_sorted_rows(experiment.predictions)
    assert_every_post_is_labelled(predictions, sample_dir)

    holdout_predictions = {
        post_id: label for post_id, split, label, _ in predictions if split == "test"
    }
    accuracy = fmean(
        holdout_predictions[row["post_id"]] == row["sentiment"]
        for row in read_table(sample_dir, "post_labels")
        if row["post_id"] in holdout_predictions and row["sentiment"] in LABELS
    )
    assert experiment.scores["model_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 0.65 and accuracy > experiment.scores["word_list_accuracy"]
    assert PipelineModel.load(experiment.model_path).stages


def test_predicts_sentiment_with_few_or_no_labels(spark, scant_dir):
    assert_every_post_is_labelled(
        collect_sorted_rows(sentiment.learn_post_sentiment(spark, scant_dir)), scant_dir
    )


def test_holdout_labels_do_not_leak_into_training(spark, root):
    train = [(f"old{n}", "2024-01-01", "POSITIVE") for n in range(10)]
    holdout = [(f"new{n}", "2024-03-01", "NEGATIVE") for n in range(50)]
    raw_rows = [
        raw_row(post_id, "same words", created)
        for post_id, created, _ in train + holdout
    ]
    labels = [
        {"post_id": post_id, "sentiment": label}
        for post_id, _, label in train + holdout
    ]
    experiment = sentiment.run_sentiment_experiment(
        table(spark, "raw_posts", raw_rows), table(spark, "post_labels", labels), root
    )
    ((predicted_label, _),) = set(
        collect_sorted_rows(experiment.predictions, "predicted", "confidence")
    )
    assert predicted_label == "POSITIVE" and experiment.scores["model_accuracy"] == 0


def test_learned_mart_handles_negation_missed_by_lexicon(spark, tmp_path):
    label_by_title = {
        "AAA not buy": "NEGATIVE",
        "BBB must buy": "POSITIVE",
        "CCC CCC holding": "NEUTRAL",
    }
    raw_rows = [
        raw_row(f"{title}{n}", title) for title in label_by_title for n in range(12)
    ]
    labels = [
        {"post_id": row["id"], "sentiment": label_by_title[row["title"]]}
        for row in raw_rows[::2]
    ]
    raw_rows.append(raw_row(None, None, None, selftext="AAA not buy", engagement=None))
    mart_df = sentiment.learned_sentiment_mart(
        spark, write_tables(tmp_path, raw_posts=raw_rows, post_labels=labels)
    )
    stocks_df = mart_df.filter("ticker IN ('AAA', 'BBB', 'CCC')").drop("date")
    expected = [
        ("AAA", 12, -1.0, 12),
        ("AAA", 1, -1.0, None),
        ("BBB", 12, 1.0, 12),
        ("CCC", 24, 0.0, 24),
    ]
    assert_same_rows(stocks_df, expected)


def test_learned_mart_matches_baseline_mart_except_for_sentiment(spark, data_dir):
    expected = run_sql(
        data_dir, f"WITH {sql.MODEL_CTES} SELECT * EXCLUDE (avg_sentiment) FROM mart"
    )
    mart_df = sentiment.learned_sentiment_mart(spark, data_dir)
    assert_same_rows(mart_df.drop("avg_sentiment"), expected)


def assert_every_ticker_has_prediction(predictions, data_dir):
    query = f"""WITH {sql.MODEL_CTES}
        SELECT DISTINCT id, unnest({sql.tickers_in(sql.upper("text"))}), {TRAIN_TEST_SPLIT_SQL} FROM winners"""
    assert_same_rows([row[:3] for row in predictions], run_sql(data_dir, query))
    assert all(row[3] is not None for row in predictions)


def test_ticker_model_distinguishes_stocks_from_ordinary_words(spark, sample_dir, root):
    experiment = tickers.run_ticker_experiment(
        *read_posts_and_labels(spark, sample_dir), root
    )
    predictions = collect_sorted_rows(experiment.predictions)
    assert_every_ticker_has_prediction(predictions, sample_dir)

    true_tickers = defaultdict(set)
    for row in read_table(sample_dir, "post_labels"):
        if row["tickers"] is not None:
            true_tickers[row["post_id"]].update(row["tickers"])
    confusion = Counter(
        (is_stock, ticker in true_tickers[post_id])
        for post_id, ticker, split, is_stock in predictions
        if split == "test" and post_id in true_tickers
    )
    f1 = (
        2
        * confusion[True, True]
        / (2 * confusion[True, True] + confusion[True, False] + confusion[False, True])
    )
    assert experiment.scores["f1"] == pytest.approx(f1) and f1 >= 0.8


def test_classifies_tickers_with_few_or_no_labels(spark, scant_dir):
    assert_every_ticker_has_prediction(
        collect_sorted_rows(tickers.learn_ticker_recognition(spark, scant_dir)),
        scant_dir,
    )


def test_peak_engagement_model_outperforms_no_growth_baseline(
    spark, data_dir, sample_dir
):
    fetches_by_post = defaultdict(list)
    for row in read_table(data_dir, "listings"):
        log_engagement = math.log1p(
            max(0, (row["score"] or 0) + (row["num_comments"] or 0))
        )
        fetches_by_post[row["id"]].append(
            (row["fetched_at"], row["fetch_seq"], log_engagement)
        )
    expected = [
        (
            post_id,
            "train" if min(fetches)[0] < at("2024-03-10 18:00") else "test",
            min(fetches)[2],
            max(fetch[2] for fetch in fetches),
        )
        for post_id, fetches in fetches_by_post.items()
        if post_id is not None
    ]
    predictions = collect_sorted_rows(
        engagement.predict_peak_engagement(spark, data_dir)
    )
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(math.isfinite(row[4]) for row in predictions)
    if data_dir == sample_dir:
        initial, peak, predicted = zip(
            *(row[2:] for row in predictions if row[1] == "test")
        )
        assert math.dist(predicted, peak) <= 0.8 * math.dist(initial, peak)


def test_recovers_synthetic_topic_for_each_symbol(spark, tmp_path, root):
    topic_words = {
        "AAA": "dividend yield payout coupon income bond ladder".split(),
        "BBB": "strike expiry volatility spread premium gamma theta".split(),
    }
    rng = random.Random(4)
    raw_rows = [
        raw_row(
            f"{symbol}{n}",
            " ".join(rng.sample(words, 5)),
            selftext=f"{symbol} and the other",
        )
        for symbol, words in topic_words.items()
        for n in range(150)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_posts=raw_rows,
        symbols=[{"symbol": symbol} for symbol in topic_words],
    )
    topics_df = topics.compute_weekly_topics(
        scan_posts(spark, data_dir), scan_table(spark, data_dir, "symbols"), root, 2
    )
    dominant_topics = [
        row
        for row in collect_sorted_rows(
            topics_df, "symbol", "topic", "keywords", "share"
        )
        if row[3] > 0.9
    ]
    assert [row[0] for row in dominant_topics] == list(topic_words) and dominant_topics[
        0
    ][1] != dominant_topics[1][1]
    for symbol, _, keywords, _ in dominant_topics:
        assert set(topic_words[symbol]) <= set(keywords.split())


@pytest.mark.parametrize("posts", [2, 300])
def test_blockwise_topic_model_matches_spark_lda(spark, root, monkeypatch, posts):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(200)]
    rows = [
        (n, rng.sample(vocabulary[n % 3 * 50 :][:100], n * 7 % 60))
        for n in range(posts)
    ]
    tokenized_df = spark.createDataFrame(rows, "post int, words array<string>")
    features_df = topics.with_features(tokenized_df)
    estimator = LDA(k=4, maxIter=8, subsamplingRate=1.0, learningOffset=0.01, seed=0)
    expected = estimator.fit(features_df.filter("size(words) > 0"))

    spark_lda_iterations, original_fit = [], LDA._fit

    def spy_fit(self, documents_df):
        spark_lda_iterations.append(self.getMaxIter())
        return original_fit(self, documents_df)

    monkeypatch.setattr(LDA, "_fit", spy_fit)
    model = topics.fit_topic_model(tokenized_df, 4)
    assert sum(spark_lda_iterations) == 0
    model.save(spark, root)
    model = TopicModel.load(spark, root)
    np.testing.assert_allclose(
        model.weights, expected.topicsMatrix().toArray(), rtol=1e-5
    )
    np.testing.assert_allclose(
        model.prior, expected.estimatedDocConcentration(), rtol=1e-5
    )
    distributions = (
        expected.transform(features_df).select("post", "topicDistribution").collect()
    )
    dominant_topics = [
        (post_id, int(np.argmax(dist)) if dist.numNonzeros() else None)
        for post_id, dist in distributions
    ]
    assert_same_rows(
        topics.assign_topics(tokenized_df, model).select("post", "topic"),
        dominant_topics,
    )


def test_topics_cover_all_dated_posts_for_each_symbol(spark, data_dir):
    post_counts, shares = Counter(), Counter()
    for symbol, week, _, _, count, share in collect_sorted_rows(
        topics.discussion_topics(spark, data_dir)
    ):
        post_counts[symbol, week] += count
        shares[symbol, week] += share
    query = f"""WITH {sql.SYMBOL_MENTIONS} SELECT symbol, date_trunc('week', created_date)::DATE, count(*)
        FROM named WHERE created_date IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        [(*key, count) for key, count in post_counts.items()], run_sql(data_dir, query)
    )
    assert all(share == pytest.approx(1) for share in shares.values())
