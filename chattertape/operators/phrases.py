"""Match texts against a large phrase dictionary without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattertape.functions.text import contains_phrase
from chattertape.operators.joins import join_null_safe

# Broadcast threshold, measured as the size of the dictionary's rows serialized to JSON.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def _distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens: whole words and any other single non-whitespace characters.

    If a phrase matches a text, each of its tokens is also a token of that text.
    """
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"\w+|\P{IsWhite_Space}"), 0)
    )


def _with_anchor_token(dictionary: DataFrame) -> DataFrame:
    """Add each phrase's anchor token: the one shared with the fewest other phrases."""
    phrases = dictionary.select("phrase").distinct()
    tokens = phrases.withColumn("_anchor", F.explode(_distinct_tokens("phrase")))
    token_counts = tokens.join(tokens.groupBy("_anchor").count(), "_anchor")
    # Rank single characters last: they are common in any text, even if rare in the dictionary.
    length = F.length("_anchor")
    sort_key = F.struct(length == 1, "count", -length, "_anchor")
    anchors = token_counts.groupBy("phrase").agg(
        F.min_by("_anchor", sort_key).alias("_anchor")
    )
    return dictionary.join(anchors, "phrase")


def match_phrases(
    texts: DataFrame,
    key: str,
    dictionary: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each row of ``texts`` to the ``dictionary`` rows whose ``phrase`` is in its ``text``.

    Phrases match literally and as whole words; null and blank phrases never match. ``key`` must
    uniquely identify a text. Candidates come from an equi-join on one token per phrase and are
    then verified.
    """
    (size_bytes,) = dictionary.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    tokens = texts.withColumn("_anchor", F.explode(_distinct_tokens("text")))
    if (size_bytes or 0) <= max_broadcast_bytes:
        candidates = tokens.join(F.broadcast(_with_anchor_token(dictionary)), "_anchor")
    else:
        # Join the text back to the candidates afterwards to avoid shuffling it once per token.
        anchor_matches = tokens.select(key, "_anchor").join(
            _with_anchor_token(dictionary), "_anchor"
        )
        candidates = join_null_safe(texts, anchor_matches, [key])
    return candidates.filter(contains_phrase(F.col("text"), F.col("phrase"))).drop(
        "_anchor"
    )
