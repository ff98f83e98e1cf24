"""Extract and match tickers and words in post text.

Any character but an ASCII letter, digit or underscore ends a word, so ``café`` contains the
word ``caf``. The patterns use ``\\w`` for boundaries, as it is ASCII-only in Java, unlike ``\\b``.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticker is one to five uppercase letters.
TICKER_PATTERN = "[A-Z]{1,5}"


def _whole_word_pattern(prefix: str, suffix: str = "") -> str:
    """Build a regex that matches ``prefix`` followed by ``suffix`` as a whole word.

    The lookbehind runs only after ``prefix`` has matched. This lets the regex engine skip to
    candidate positions, which roughly halves the search time.
    """
    return rf"{prefix}(?<!\w{prefix}){suffix}(?!\w)"


def post_text(title: Column | str = "title", body: Column | str = "selftext") -> Column:
    """Concatenate title and body with a space, treating nulls as empty strings."""
    return F.concat(
        F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(body, F.lit(""))
    )


def convert_case(text: Column | str, target_case: Literal["upper", "lower"]) -> Column:
    """Convert case using full Unicode case mapping, so ``ß`` uppercases to ``SS``."""
    return {"upper": F.upper, "lower": F.lower}[target_case](text)


def extract_tickers(text: Column, fold: bool = True) -> Column:
    """Extract all whole words of one to five letters, preserving order and duplicates.

    ``$abc.b`` yields ``ABC`` and ``B``. If ``fold`` is false, only uppercase words match.
    """
    search_text = convert_case(text, "upper") if fold else text
    return F.regexp_extract_all(
        search_text, F.lit(_whole_word_pattern("[A-Z]", "[A-Z]{0,4}+")), 0
    )


def extract_cashtags(text: Column) -> Column:
    """Extract the tickers prefixed with a dollar sign, converted to uppercase."""
    pattern = rf"\$({TICKER_PATTERN}+)(?!\w)"
    return F.regexp_extract_all(convert_case(text, "upper"), F.lit(pattern), 1)


def extract_words(text: Column) -> Column:
    """Lowercase the text and extract all whole a-z words, preserving order and duplicates."""
    return F.regexp_extract_all(
        convert_case(text, "lower"), F.lit(_whole_word_pattern("[a-z]", "[a-z]*+")), 0
    )


def contains_word(text: Column, words: Sequence[str]) -> Column:
    """Check for a whole-word match of any of ``words``; ``buy`` does not match ``buying``."""
    return reduce(
        or_,
        (text.rlike(_whole_word_pattern(re.escape(word))) for word in words),
        F.lit(False),
    )


def contains_phrase(text: Column, phrase: Column) -> Column:
    """Check whether the text contains the row's ``phrase`` literally, on word boundaries."""
    escaped_phrase = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    pattern = F.format_string(_whole_word_pattern("%1$s"), escaped_phrase)
    # A non-constant regex is compiled for each row, so short-circuit with a substring check.
    return text.contains(phrase) & F.regexp_like(text, pattern)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, handles all Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~F.regexp_like(text, F.lit(r"(?U)\S"))
