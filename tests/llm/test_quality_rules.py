"""Tests for text signals against a pure-Python reference, and for label model fitting."""

import math
from collections import Counter
from itertools import product

import pytest

from jobsift.llm import quality_rules, queries
from jobsift.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from jobsift.llm.text_signals import text_signals
from tests.helpers import collect_column, get_executed_plan, to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, documents, junk, prose


def compute_reference_counts(text):
    content = (text or "").encode()
    words = [word.decode() for word in content.split()]
    lines = [line for line in content.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(byte in b"#*$%&|<>" for byte in content),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_python_reference(spark, tmp_path):
    nine_words = "a b c d e f g h i"
    texts = [
        *ODD_TEXTS,
        *("x " * count for count in (7, 8, 9)),
        "one\n\n \none\none \n \none\r\none",
        *(
            f"{nine_words} {prose(1, filler_count)} {nine_words}"
            for filler_count in (41, 42)
        ),
        *(prose(2, count) for count in (19, 20, 20)),
        f"{nine_words} {prose(3, 60_000)} {nine_words}",
        "again " * 60_000,
        *(junk(seed, 90) for seed in range(4)),
    ]
    data_dir = write_dataset(
        tmp_path, documents=documents(spark, texts, "kept", "signals", "n_words")
    )
    results = to_sorted_tuples(queries.quality_verdicts(spark, data_dir))
    assert [row[1:7] for row in results] == [
        compute_reference_counts(text) for text in texts
    ]
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in results)


def test_drops_low_quality_documents_but_tolerates_single_bad_vote(spark):
    text_with_repeated_line = "\nChorus.\n".join(prose(seed, 40) for seed in range(8))
    good_texts = [
        text_with_repeated_line,
        *(prose(seed, 60 + seed) for seed in range(120)),
    ]
    bad_texts = [junk(seed, 120) for seed in range(20)] + [junk(2, 120)] * 200
    docs_df = documents(spark, good_texts + bad_texts, "row", "votes")
    assessed_df = quality_rules.assess_quality(docs_df)
    assert BAD in collect_column(assessed_df, "votes", "doc_id")[0]
    assert collect_column(assessed_df, "kept", "doc_id") == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)
    assert (
        to_sorted_tuples(quality_rules.keep_good(docs_df))
        == to_sorted_tuples(docs_df)[: len(good_texts)]
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [prose(seed, 80).replace(".", "." * (seed % 8 > 0)) for seed in range(400)]
    assert quality_rules.keep_good(documents(spark, texts)).count() == len(texts)


def test_label_model_recovers_accuracies_without_labels():
    rules = [
        (BAD, 0.8, 0.95),
        (BAD, 0.5, 0.9),
        (BAD, 0.3, 0.7),
        (GOOD, 0.7, 0.9),
        (GOOD, 0.9, 0.8),
    ]
    counts = Counter()
    for label, prior in ((GOOD, 0.6), (BAD, 0.4)):
        for votes in product(*((vote, ABSTAIN) for vote, _, _ in rules)):
            vote_probs = (
                sensitivity if vote == label else 1 - specificity
                for vote, sensitivity, specificity in rules
            )
            likelihood = math.prod(
                p if voted else 1 - p for voted, p in zip(votes, vote_probs)
            )
            counts[votes] += round(1e6 * prior * likelihood)
    model = LabelModel.fit(counts, [vote for vote, _, _ in rules])
    assert model.good_share == pytest.approx(0.6, abs=0.05)
    assert list(model.accuracies) == [pytest.approx(rule, abs=0.06) for rule in rules]


def test_signals_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        spark.range(3).selectExpr("string(id) AS text").select(text_signals("text"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_assessments(spark):
    assert quality_rules.assess_quality(documents(spark, [])).collect() == []
