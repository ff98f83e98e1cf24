"""Test column functions on fixed cases and against Python equivalents on generated text."""

import json
import re
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chattertape import schemas
from chattertape.functions import records, sentiment, text, times
from chattertape.sources.json_lines import load_json, parse_records
from tests import by_hand, odd_rows
from tests.helpers import at, epoch, record_line

INPUT_COLUMN = "x"
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
TEXT_FRAGMENTS = [
    *"aZ9_$.' \n\téßİıﬁK🚀",
    "buy",
    "BUY",
    "sell",
    "Panic",
    "mooning",
    "ABC",
    "abcde",
]


def evaluate(spark, function, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({INPUT_COLUMN: pa.array(values, data_type)}))
    return df.select(function(F.col(INPUT_COLUMN))).toArrow().column(0).to_pylist()


def assert_maps(spark, function, cases, data_type=pa.string()):
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


def test_extract_tickers_matches_short_whole_words(spark):
    cases = {
        "$gme BRK.B don't A1 x_y GOOGLE": ["GME", "BRK", "B", "DON", "T"],
        "café niño": ["CAF", "NI", "O"],
        "maß straße": ["MASS"],
        "abc ABC": ["ABC", "ABC"],
        "": [],
    }
    assert_maps(spark, text.extract_tickers, cases)


def test_sentiment_label_ignores_negation_and_does_not_stem(spark):
    cases = {
        "do not buy": "POSITIVE",
        "panic, then a rally": "POSITIVE",
        "SELL-off": "NEGATIVE",
        "sellé": "NEGATIVE",
        "buyer buy_limit": "NEUTRAL",
        None: "NEUTRAL",
    }
    assert_maps(spark, sentiment.sentiment_label, cases)


def test_sentiment_score_is_zero_unless_positive_or_negative(spark):
    cases = {
        "POSITIVE": 1.0,
        "NEGATIVE": -1.0,
        "NEUTRAL": 0.0,
        "positive": 0.0,
        None: 0.0,
    }
    assert_maps(spark, sentiment.sentiment_score, cases)


@HYPOTHESIS_SETTINGS
@given(st.randoms(use_true_random=True))
def test_word_patterns_match_ascii_word_boundaries(spark, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(500)
    ]

    def spark_expression(value):
        return F.struct(
            text.extract_tickers(value),
            text.extract_tickers(value, fold=False),
            text.extract_cashtags(value),
            text.extract_words(value),
            sentiment.has_positive_word(F.lower(value)),
            text.strip(value),
            text.is_blank(value),
        )

    def python_reference(value):
        return [
            re.findall(r"(?a)\b[A-Z]{1,5}\b", value.upper()),
            re.findall(r"(?a)\b[A-Z]{1,5}\b", value),
            re.findall(r"(?a)\$([A-Z]{1,5})\b", value.upper()),
            re.findall(r"(?a)\b[a-z]+\b", value.lower()),
            bool(re.search(r"(?a)\b(buy|mooning)\b", value.lower())),
            value.strip(),
            not value.strip(),
        ]

    actual = [list(row.values()) for row in evaluate(spark, spark_expression, texts)]
    assert actual == [python_reference(value) for value in texts]


def test_epoch_to_date_rounds_half_away_from_zero(spark):
    cases = {
        epoch("2024-01-01 23:59:59.5"): date(2024, 1, 2),
        epoch("2024-01-01 23:59:59.4"): date(2024, 1, 1),
        -0.4: date(1970, 1, 1),
        -0.5: date(1969, 12, 31),
        epoch("0001-01-01") - 0.25: date.min,
        epoch("0001-01-01") - 0.5: None,
        epoch("9999-12-31 23:59:59.25"): date.max,
        epoch("9999-12-31 23:59:59.5"): None,
        float("inf"): None,
        odd_rows.NAN: None,
        None: None,
    }
    assert_maps(spark, times.epoch_to_date, cases, pa.float64())


def test_ingest_partition_uses_utc_date_and_zero_padded_hour(spark):
    cases = {
        at("2024-03-10 00:59:59.999999"): "2024-03-10/00",
        at("2024-03-10 07:00"): "2024-03-10/07",
        at("1969-12-31 23:30"): "1969-12-31/23",
    }

    def partition_path(timestamp):
        return F.concat_ws("/", *times.ingest_partition(timestamp).values())

    assert_maps(spark, partition_path, cases, pa.timestamp("us", "UTC"))


def test_permalink_url_returns_base_url_for_null_path(spark):
    cases = {"/p/1": "https://a.example/p/1", None: "https://a.example"}
    assert_maps(
        spark, lambda path: records.permalink_url(path, "https://a.example"), cases
    )


def test_record_json_preserves_nulls_and_unicode(spark):
    df = spark.sql(
        "SELECT 'é🚀\\n\"' AS title, double('NaN') AS time, bigint(NULL) AS ups"
    )
    (line,) = df.select(records.to_json_record(df.schema)).first()
    assert line == '{"title":"é🚀\\n\\"","time":null,"ups":null}'


@HYPOTHESIS_SETTINGS
@given(st.randoms(use_true_random=True))
def test_strict_parsing_matches_python_json(spark, rng):
    def mutate_line(line):
        # Simulate corruption by replacing a short substring with a JSON fragment.
        start = rng.randrange(len(line) + 1)
        fragment = rng.choice([*'{}[]",: 7-.', "", "null", "true", "NaN", "\\"])
        return line[:start] + fragment + line[start + rng.randrange(3) :]

    seed_lines = [*odd_rows.GOOD_LINES, *odd_rows.BAD_LINES]
    lines = seed_lines + [mutate_line(rng.choice(seed_lines)) for _ in range(400)]
    parsed_df = parse_records(
        spark.createDataFrame(pa.table({"json_line": lines})), schemas.LANDED_RECORD
    )
    for row in parsed_df.toArrow().to_pylist():
        expected = by_hand.parse_record(row["json_line"])
        assert row["valid"] == (expected is not None), row["json_line"]
        # A lone surrogate is valid JSON, but has no UTF-8 encoding to compare.
        if expected and not re.search(
            "[\ud800-\udfff]", json.dumps(expected, ensure_ascii=False)
        ):
            assert {name: row[name] for name in expected} == expected


def test_load_json_drops_unknown_fields_and_fails_on_malformed_record(spark):
    def load(line):
        return load_json(
            spark.createDataFrame(pa.table({"json_line": [line]}))
        ).collect()

    assert (
        list(load(record_line("a", permalink="/p/a"))[0].asDict())
        == schemas.RAW_RECORD.names
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load(record_line("a", ups="many"))
