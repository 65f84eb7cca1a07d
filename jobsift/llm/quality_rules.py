"""Quality filtering by weak supervision, with built-in functions only.

Rules vote good or bad, or abstain. Rather than reject a document when any one rule objects, a
``LabelModel`` learns each rule's accuracy from the whole corpus and weighs the votes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, struct, when, xxhash64

from jobsift.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from jobsift.llm.text_signals import evaluate_once, text_signals
from jobsift.sources.scratch import stage_to_parquet

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_MAX_RULES = 16


@dataclass(frozen=True)
class LabelingRule:
    """Casts ``vote`` where ``applies`` holds for a text's signals, and abstains elsewhere."""

    name: str
    vote: int
    applies: Callable[[Column], Column]


def _is_short(s: Column) -> Column:
    return s.n_words < MIN_WORDS


def _has_repeated_passages(s: Column) -> Column:
    return 100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words


def _is_plain_text(s: Column) -> Column:
    return (10 * s.n_non_letters < s.word_chars) & (5 * s.n_capitals < s.word_chars)


def _has_sentences(s: Column) -> Column:
    return s.n_words.between(4 * s.n_sentences + 1, 50 * s.n_sentences)


RULES = (
    LabelingRule("short", BAD, _is_short),
    LabelingRule("repeated_passages", BAD, _has_repeated_passages),
    LabelingRule("repeated_lines", BAD, lambda s: 10 * s.n_dup_lines > 3 * s.n_lines),
    LabelingRule("stutters", BAD, lambda s: 4 * s.n_stutters > s.n_words),
    LabelingRule(
        "small_vocabulary", BAD, lambda s: s.n_distinct_words < F.pow(s.n_words, 0.75)
    ),
    LabelingRule("symbols", BAD, lambda s: 4 * s.n_symbols > s.n_words),
    LabelingRule("few_letters", BAD, lambda s: 4 * s.n_non_letters > s.word_chars),
    LabelingRule(
        "shouting", BAD, lambda s: 2 * s.n_capitals > s.word_chars - s.n_non_letters
    ),
    LabelingRule(
        "odd_word_length",
        BAD,
        lambda s: ~s.word_chars.between(2 * s.n_words, 15 * s.n_words),
    ),
    LabelingRule(
        "plain_words",
        GOOD,
        lambda s: _is_plain_text(s) & (10 * s.n_stutters < s.n_words),
    ),
    LabelingRule(
        "sentences", GOOD, lambda s: _has_sentences(s) & (10 * s.n_symbols < s.n_words)
    ),
)


def assess_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """For each row: ``doc_id``, the ``text_signals`` of its ``text``, and the verdict.

    ``votes`` has one entry per rule and ``quality`` is the posterior probability of being good.
    ``base_failed`` marks texts under 20 words, null ones included, or with over 30% of their words
    in repeated passages. They are never ``kept``; others are if they reach ``min_quality``. Every
    row is judged, but copies of a text count once when the accuracies are learned.
    """
    measured = stage_to_parquet(_compute_signals(docs))
    verdict = _build_verdict_column(
        col("signals"), fit_label_model(measured, rules), rules, min_quality
    )
    return measured.withColumn("verdict", verdict).select(
        "doc_id", "signals.*", "verdict.*"
    )


def keep_good(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """The rows that ``assess`` keeps, with all their columns.

    Texts are measured twice, to learn and to filter, so that they are neither copied nor shuffled.
    """
    model = fit_label_model(stage_to_parquet(_compute_signals(docs)), rules)
    verdict = evaluate_once(
        text_signals("text"),
        lambda s: _build_verdict_column(s, model, rules, min_quality),
    )
    return docs.filter(verdict.kept)


def fit_label_model(measured: DataFrame, rules: Sequence[LabelingRule]) -> LabelModel:
    """Fit the model to the votes on all ``signals``, counting each ``text_hash`` once.

    A rule has two outcomes, so at most ``2 ** len(rules)`` counts leave the cluster.
    """
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"give 1 to {_MAX_RULES} rules")
    patterns = measured.groupBy(array(*_build_vote_columns(col("signals"), rules)))
    counts = patterns.agg(count_distinct("text_hash")).collect()
    return LabelModel.fit(
        {tuple(votes): n for votes, n in counts}, [rule.vote for rule in rules]
    )


def _compute_signals(docs: DataFrame) -> DataFrame:
    signals = text_signals("text").alias("signals")
    return docs.select("doc_id", signals, xxhash64("text").alias("text_hash"))


def _build_vote_columns(signals: Column, rules: Sequence[LabelingRule]) -> list[Column]:
    return [when(rule.applies(signals), rule.vote).otherwise(ABSTAIN) for rule in rules]


def _build_verdict_column(
    signals: Column, model: LabelModel, rules: Sequence[LabelingRule], least: float
) -> Column:
    votes = _build_vote_columns(signals, rules)
    quality = model.posterior(votes)
    base_failed = _is_short(signals) | _has_repeated_passages(signals)
    return struct(
        array(*votes).alias("votes"),
        quality.alias("quality"),
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= least)).alias("kept"),
    )
