"""Column expressions for extracting job terms, cities, URLs and words from free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
)

from jobsift.functions.lists import literal_array
from jobsift.vocabulary import FULL_VOCABULARY, STOP_WORDS, Vocabulary

_URL_PATTERN = r"(?i)http\S+"
_WORD_PATTERN = r"[a-z']+"
_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
_PIECE_PATTERN = r"(?U)\G\s*(http\S+|[@#]?\w+|\S)"
# The only non-ASCII letters that lowercase to ASCII: dotted capital I and the Kelvin sign.
_CHARS_LOWERCASING_TO_ASCII = "\u0130\u212a"


def build_alternation_regex(patterns: Sequence[str]) -> str:
    """Build a single regex that matches any of the patterns, ignoring ASCII case."""
    alternatives = "|".join(patterns)
    if all(re.fullmatch(r"[a-z]{2}[^|]*", pattern) for pattern in patterns):
        # Java tries every alternative at every position; a first-letter lookahead halves the cost.
        first_chars = "".join(sorted({pattern[0] for pattern in patterns}))
        return f"(?i)(?=[{first_chars}])(?:{alternatives})"
    return f"(?i)(?:{alternatives})"


def null_to_empty(value: Column | str) -> Column:
    """Replace null with ``''``."""
    return coalesce(value, lit(""))


def is_empty(value: Column | str) -> Column:
    """Return true for null and ``''``, but not for whitespace-only strings."""
    return null_to_empty(value) == ""


def is_blank(value: Column | str) -> Column:
    """Return true for null, ``''`` and strings containing only Unicode whitespace."""
    return ~null_to_empty(value).rlike(r"\P{IsWhite_Space}")


def fold(value: Column | str) -> Column:
    """Normalize a job or location for comparison: lowercase it and remove ASCII whitespace."""
    return lower(regexp_replace(value, r"\s+", ""))


def job_terms(text: Column | str, vocabulary: Vocabulary = FULL_VOCABULARY) -> Column:
    """Extract all job terms verbatim and in order, including duplicates; empty if none match."""
    return regexp_extract_all(
        null_to_empty(text), lit(build_alternation_regex(vocabulary.jobs)), 0
    )


def extract_distinct_jobs(
    text: Column | str, vocabulary: Vocabulary = FULL_VOCABULARY
) -> Column:
    """Extract the distinct job terms, normalized with ``fold``."""
    return array_distinct(transform(job_terms(text, vocabulary), fold))


def has_job_term(
    text: Column | str, vocabulary: Vocabulary = FULL_VOCABULARY
) -> Column:
    """Return whether the text contains a job term; never null."""
    return null_to_empty(text).rlike(build_alternation_regex(vocabulary.jobs))


def extract_first_city(
    text: Column | str, vocabulary: Vocabulary = FULL_VOCABULARY
) -> Column:
    """Extract the first known city verbatim, or null if none matches."""
    return regexp_substr(text, lit(build_alternation_regex(vocabulary.cities)))


def extract_first_url(text: Column | str) -> Column:
    """Extract the first URL (``http`` followed by non-whitespace characters), or ``''``."""
    return regexp_extract(null_to_empty(text), _URL_PATTERN, 0)


def words(text: Column | str) -> Column:
    """Extract lowercased sequences of ASCII letters and apostrophes, in text order."""
    text = null_to_empty(text)
    for char in _CHARS_LOWERCASING_TO_ASCII:
        text = replace(text, lit(char), lit(" "))
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def extract_distinct_words(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Extract the distinct words, excluding stop words."""
    return array_except(words(text), literal_array(stop_words))


def tokens(text: Column | str) -> Column:
    """Extract lowercased sequences of Unicode letters and digits, in text order."""
    # Tokenize first, since lowercasing can add a combining mark that would split a token.
    raw_tokens = regexp_extract_all(null_to_empty(text), lit(_TOKEN_PATTERN), 0)
    return transform(raw_tokens, lambda token: lower(token))


def split_into_pieces(text: Column | str, with_gaps: bool = False) -> Column:
    """Tokenize the text into URLs, mentions, hashtags, words and other single characters.

    ``with_gaps`` preserves each token's leading whitespace, so that concatenating consecutive
    tokens reproduces a span of the original text.
    """
    return regexp_extract_all(
        null_to_empty(text), lit(_PIECE_PATTERN), 0 if with_gaps else 1
    )
