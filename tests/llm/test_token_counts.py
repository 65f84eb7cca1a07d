"""Tests for BPE token counts against the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobsift.llm import inputs, queries
from jobsift.llm.tasks import BoundedCache
from jobsift.llm.token_counts import BpeTokenCounter
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, documents, prose


@pytest.fixture(scope="module")
def counter():
    return BpeTokenCounter(inputs.vocabulary_path(inputs.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(inputs.vocabulary_path(inputs.BYTE_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None, database=None)
@given(st.text() | st.text("ab 'stl\n\t1!é\x1c "))
def test_token_count_matches_reference_library(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_documents_are_counted_without_truncation(spark, tmp_path, library_count):
    texts = [*ODD_TEXTS, prose(1, 40_000), " a" * 512, " a" * 513, " a" * 513]
    data_dir = write_dataset(
        tmp_path, documents=documents(spark, texts, "n_tokens", "n_bytes")
    )
    assert to_sorted_tuples(queries.document_token_counts(spark, data_dir)) == [
        (
            doc_id,
            len((text or "").encode()),
            library_count(text),
            library_count(text) > 512,
        )
        for doc_id, text in enumerate(texts)
    ]


def test_empty_table_returns_no_counts(spark, tmp_path):
    data_dir = write_dataset(tmp_path, documents=documents(spark, []))
    assert queries.document_token_counts(spark, data_dir).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenCounter(inputs.vocabulary_path(inputs.WORD_VOCABULARY))


def test_bounded_cache_returns_correct_values_within_size_limits():
    cache = BoundedCache(len, capacity=4, longest_key=20)
    assert list(cache.each("x" * size for size in range(30))) == list(range(30))
    assert len(cache) <= 4 and max(map(len, cache)) <= 20
