"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from jobsift.llm import inputs, queries, sentence_pieces
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, documents, prose


@pytest.fixture(scope="module")
def model_path():
    return inputs.vocabulary_path(inputs.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return sentence_pieces.SentencePieceCodec(model_path)


@settings(max_examples=400, deadline=None, database=None)
@given(st.text() | st.text("the  ▁\n-=é"))
def test_token_ids_match_reference_library(codec, library, text):
    assert codec.encode_checked(["", text])[1].tolist() == library.encode(text)


def test_round_trip_digests_cover_full_documents(spark, tmp_path, library):
    texts = [*ODD_TEXTS, prose(1, 40_000, "fr"), "twice", "twice"]
    data_dir = write_dataset(tmp_path, documents=documents(spark, texts, "trip", "ids"))
    encoded = library.encode([text or "" for text in texts])
    assert to_sorted_tuples(queries.piece_round_trips(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in enumerate(encoded)
    ]


def test_encode_decode_round_trip(spark, model_path):
    texts = ["", "  two  spaces 😀\n", prose(2, 300, "de")]
    ids_col = sentence_pieces.encode("text", model_path)
    decoded_df = documents(spark, texts).select(
        "doc_id", sentence_pieces.decode(ids_col, model_path)
    )
    assert to_sorted_tuples(decoded_df) == list(enumerate(texts))


def test_decode_ignores_null_ids(spark, model_path, library):
    df = spark.createDataFrame(
        [(None,), ([None, *library.encode("yes")],)], "ids array<int>"
    )
    assert to_sorted_tuples(df.select(sentence_pieces.decode("ids", model_path))) == [
        ("",),
        ("yes",),
    ]


def test_incorrect_merge_anywhere_in_batch_raises_mismatch_error(model_path):
    faulty_codec = sentence_pieces.SentencePieceCodec(model_path)
    faulty_codec.merge = list
    with pytest.raises(sentence_pieces.EncodingMismatchError):
        faulty_codec.encode_checked(["", "merged words"])


def test_empty_table_returns_no_round_trips(spark, tmp_path):
    data_dir = write_dataset(tmp_path, documents=documents(spark, []))
    assert queries.piece_round_trips(spark, data_dir).collect() == []
