"""Tests for sequence packing: token preservation, capacity limits and packing efficiency."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobsift.llm import inputs, packing, queries
from jobsift.llm.best_fit import BestFitPacker
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, documents, prose


def encode_with_reference_tokenizer(vocabulary, texts):
    tokenizer = Tokenizer.from_file(inputs.vocabulary_path(vocabulary))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def assert_contiguous_packing(packed_df, max_tokens):
    sequences = defaultdict(list)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= max_tokens
        )


@pytest.fixture(scope="module")
def encoders():
    path = inputs.vocabulary_path(inputs.WORD_VOCABULARY)
    return packing.CachedWordEncoder(path), Tokenizer.from_file(path)


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.text() | st.text(st.characters(max_codepoint=255)) | st.text("aSÉßÿ' .,!#\u0301")
)
def test_cached_word_encoder_matches_reference_tokenizer(encoders, text):
    cached_encoder, reference_tokenizer = encoders
    expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(cached_encoder.encode(text), "<u4").tolist() == expected


def test_piece_token_ids_match_reference_tokenizer(spark, tmp_path):
    texts = [*ODD_TEXTS, prose(1, 9_000, "de"), "a " * 4095, "a " * 4096, "a " * 4096]
    data_dir = write_dataset(
        tmp_path, documents=documents(spark, texts, "length", "offset", "group")
    )
    packed_df = queries.packed_pieces(spark, data_dir)
    assert to_sorted_tuples(packed_df.drop("sequence_id", "offset")) == [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
        for doc_id, token_ids in enumerate(
            encode_with_reference_tokenizer(inputs.WORD_VOCABULARY, texts)
        )
        for start in range(0, len(token_ids), 4096)
        for piece in [token_ids[start : start + 4096]]
    ]
    assert_contiguous_packing(packed_df, 4096)


@pytest.mark.parametrize("vocabulary", [inputs.WORD_VOCABULARY, inputs.BYTE_VOCABULARY])
def test_documents_round_trip_across_multiple_groups(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 20)
    texts = [prose(seed, seed % 40) for seed in range(100)]
    path = inputs.vocabulary_path(vocabulary)
    packed_df = packing.pack_documents(
        documents(spark, texts), path, 1, BestFitPacker(128, documents=4)
    )
    unpacked = {}
    for row in packing.assemble_sequences(packed_df).collect():
        assert len(row.doc_ids) <= 4 and len(row.ids) <= 128 * 4
        unpacked |= zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    for doc_id, token_ids in enumerate(
        encode_with_reference_tokenizer(vocabulary, texts)
    ):
        assert unpacked[doc_id].tolist() == token_ids.tolist()


def test_packs_duplicate_rows_and_null_ids_deterministically(spark):
    rows = [(doc_id, 0, 3, "extra") for doc_id in (1, 1, None, None, 2, 3)] + [
        (4, 0, None, None)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )
    packed_df = packing.pack_pieces(pieces_df, 2, BestFitPacker(7))
    assert len(to_sorted_tuples(packed_df)) == 7
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        packing.pack_pieces(pieces_df.repartition(3), 2, BestFitPacker(7))
    )
    assert_contiguous_packing(packed_df, 7)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    data_dir = write_dataset(tmp_path, documents=documents(spark, []))
    assert queries.packed_pieces(spark, data_dir).collect() == []


@pytest.mark.parametrize("rule", ["dot_product", "residual_norm"])
def test_respects_all_capacity_limits(rule):
    lengths = np.random.default_rng(0).integers(1, 51, 500)
    bins, _ = BestFitPacker(100, documents=5, attention=3_000, rule=rule).place(lengths)
    assert np.bincount(bins, lengths).max() <= 100
    assert np.bincount(bins).max() <= 5
    assert np.bincount(bins, lengths**2).max() <= 3_000


@pytest.mark.parametrize("rule", ["dot_product", "residual_norm"])
def test_bin_count_is_within_one_percent_of_lower_bound(rule):
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1, 5_000).clip(1, 4096).astype(np.int64)
    )
    bins, _ = BestFitPacker(rule=rule).place(lengths)
    assert bins.max() + 1 <= 1.01 * math.ceil(lengths.sum() / 4096)


@pytest.mark.parametrize("rule", ["dot_product", "residual_norm"])
def test_weights_select_between_feasible_bins(rule):
    # The first bin has less attention capacity left; the second has less token capacity left.
    lengths = np.array([75, 40, 40, 10])
    assert BestFitPacker(100, rule=rule, weights=(1, 0, 0)).place(lengths)[
        0
    ].tolist() == [0, 1, 1, 1]
    assert BestFitPacker(100, rule=rule, weights=(0, 0, 1)).place(lengths)[
        0
    ].tolist() == [0, 1, 1, 0]


def test_attention_capacity_limits_piece_length():
    assert BestFitPacker(4096, attention=1_000_000).longest_piece == 1_000
