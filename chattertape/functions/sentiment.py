"""Lexicon-based sentiment, without stemming or negation handling: "do not buy" is positive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chattertape.functions.text import contains_word, convert_case

# Sentiment lexicon and the score for each label.
POSITIVE_WORDS = ("bullish", "buy", "rally", "mooning")
NEGATIVE_WORDS = ("bearish", "sell", "crash", "panic")
LABEL_SCORES = {"POSITIVE": 1.0, "NEGATIVE": -1.0, "NEUTRAL": 0.0}

LABELS = tuple(LABEL_SCORES)
POSITIVE, NEGATIVE, NEUTRAL = LABELS


def has_positive_word(lowercase_text: Column) -> Column:
    return contains_word(lowercase_text, POSITIVE_WORDS)


def has_negative_word(lowercase_text: Column) -> Column:
    return contains_word(lowercase_text, NEGATIVE_WORDS)


def label_from_matches(has_positive: Column, has_negative: Column) -> Column:
    """Map match flags to a label. Positive takes precedence over negative; no match is neutral."""
    return (
        F.when(has_positive, POSITIVE).when(has_negative, NEGATIVE).otherwise(NEUTRAL)
    )


def sentiment_label(text: Column) -> Column:
    """Return the sentiment label of the text; null text is neutral."""
    lowercase_text = convert_case(text, "lower")
    return label_from_matches(
        has_positive_word(lowercase_text), has_negative_word(lowercase_text)
    )


def sentiment_score(label: Column) -> Column:
    """Return the score for a label, or 0 if the label is null or unknown.

    Uses a map lookup rather than chained comparisons so that ``label`` is evaluated once.
    """
    score_map = F.create_map(
        *(F.lit(item) for entry in LABEL_SCORES.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(score_map, label), F.lit(0.0))
