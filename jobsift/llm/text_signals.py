"""Counts that describe a text, from built-in functions alone and within the row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

REPEAT_WINDOW = 8

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_signals(text: Column | str) -> Column:
    """A struct of counts over a whole text, all 0 for a null, empty or blank one.

    Words lie between ASCII white space, and only lines with a word count.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_non_letters`` in words
    - ``n_lines``, and ``n_dup_lines``, those equal to an earlier one
    - ``n_sentences``, the full stops, question and exclamation marks that directly end a word
    - ``n_stutters``, the words equal to the word before
    - ``n_repeat_words``, the words in any run of eight that occurs twice, its first time included
    """
    text = coalesce(text, lit(""))

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(array_join(words, "")),
            "n_symbols": matches("[#*$%&|<>]"),
            "n_capitals": matches(r"\p{Lu}"),
            "n_non_letters": matches(rf"[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_sentences": matches(rf"[.!?](?<=\p{{L}}.)(?![^{_WHITESPACE_CHARS}])"),
            "n_stutters": size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0).alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    return evaluate_once(parts, lambda cut: signals(cut.words, cut.lines))


def _count_repeated_words(words: Column) -> Column:
    """Hashes single out the windows that may repeat, and their words then decide."""

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def covered(starts: Column) -> Column:
        def own_words(start: Column, at: Column) -> Column:
            return least(get(starts, at + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, own_words), lit(0), lambda total, n: total + n
        )

    def hashed(start: Column) -> Column:
        return xxhash64(window(start))

    windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), windows)
    suspects = _filter_duplicate_key_starts(starts, hashed)
    repeated = _filter_duplicate_key_starts(
        suspects, lambda start: array_join(window(start), " ")
    )
    return (
        when(windows < 2, 0)
        .when(size(array_distinct(transform(starts, hashed))) == windows, 0)
        .otherwise(evaluate_once(sort_array(repeated), covered))
    )


def _filter_duplicate_key_starts(
    starts: Column, key: Callable[[Column], Column]
) -> Column:
    """The starts whose key another start has too, found by sorting."""

    def keyed(start: Column) -> Column:
        return struct(key(start).alias("key"), start.alias("start"))

    def repeated(ordered: Column) -> Column:
        def equals_neighbour(entry: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (entry.key == before.key) | (entry.key == after.key)

        return F.filter(ordered, equals_neighbour).start

    return evaluate_once(sort_array(transform(starts, keyed)), repeated)


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Named inside a lambda, it would be evaluated for every element."""
    return transform(array(value), use)[0]
