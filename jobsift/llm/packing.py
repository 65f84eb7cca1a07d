"""Sequence packing for tokenised training documents, avoiding unnecessary splits.

Documents are tokenised map-side. Their pieces are hash-partitioned into groups of bounded size with
similar length distributions, and each group is packed with vector best-fit. This takes one shuffle
and wastes at most about one sequence per group compared with packing all pieces globally.
"""

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from jobsift.llm.best_fit import BestFitPacker
from jobsift.llm.tasks import BoundedCache, as_strings, bounded_slices, prepare_workers
from jobsift.llm.token_counts import byte_alphabet

PIECES_PER_GROUP = 50_000
TEXT_BYTES_PER_GROUP = 16 << 20

_ID_BYTES = 4
_LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = b'.,;:!?")#*$%&'
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: BestFitPacker = BestFitPacker(),
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``) into pieces and assign each a sequence and offset."""
    pieces = split_documents(docs, tokenizer_path, end_id, packer.longest_piece)
    return pack_pieces(pieces, estimate_group_count(docs), packer)


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split only if it exceeds ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian 32-bit integers. Null or empty text yields one piece containing only ``end_id``.
    Each row is treated as a separate document, even if its id is null or duplicated.
    """
    prepare_workers(docs.sparkSession)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _load_encoder(tokenizer_path).encode
        end_bytes = _ids_to_bytes([end_id])
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                ids = [
                    encode(text) + end_bytes
                    for text in as_strings(batch["text"][row_slice])
                ]
                yield _build_piece_batch(batch["doc_id"][row_slice], ids, max_length)

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        split_partition, _PIECES
    )


def estimate_group_count(docs: DataFrame) -> int:
    """Estimate the group count at which each group's pieces and token ids fit in task memory."""
    num_rows, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return math.ceil(
        max(1, num_rows / PIECES_PER_GROUP, (total_bytes or 0) / TEXT_BYTES_PER_GROUP)
    )


def pack_pieces(
    pieces: DataFrame, num_groups: int, packer: BestFitPacker = BestFitPacker()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    Existing columns with those two names are replaced, and a null length is treated as 0. The
    assignment does not depend on input row order, so task retries are deterministic.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        # Reorder only the lengths, to avoid copying the token ids.
        payload = pa.Table.from_struct_array(rows["row"])
        order = np.argsort(rows["order"].to_numpy())
        lengths = payload["length"].fill_null(0).to_numpy().astype(np.int64)
        bins, offsets = np.array(packer.place(lengths[order]))[:, np.argsort(order)]
        return pa.table(
            [*payload.columns, (key[0].as_py() << 32) + bins, offsets],
            output_schema.names,
        )

    keyed = pieces.select(
        pmod(xxhash64("doc_id", "piece", "length"), lit(num_groups)).alias("group"),
        xxhash64("*").alias("order"),
        struct("*").alias("row"),
    )
    return (
        keyed.repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, output_schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda ids, next_ids: concat(ids, next_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class CachedWordEncoder:
    """A tokenizer wrapper that caches the token ids of frequent words.

    Caching is valid for tokenizers that ignore case and whitespace and split letters from
    punctuation. This is checked with a probe string; other tokenizers encode the full text instead.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {byte: char for char, byte in byte_alphabet().items()}
        self._word_ids = BoundedCache(self._encode_word)
        probe = " a Few\twords,  on\x0b\x0ctwo\r\nlines: Ärgerliché!! "
        self._by_word = self._encode_words(probe) == self._encode_whole(probe)

    def encode(self, text: str) -> bytes:
        """Return the token ids of a text as little-endian 32-bit integers."""
        return self._encode_words(text) if self._by_word else self._encode_whole(text)

    def _encode_whole(self, text: str) -> bytes:
        return _ids_to_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, text: str) -> bytes:
        return b"".join(self._word_ids.each(text.encode().split()))

    def _encode_word(self, word: bytes) -> bytes:
        """Encode one word.

        Alphabetic words skip the normaliser and pre-tokeniser, which cost more than the BPE merges.
        """
        stripped = word.rstrip(_PUNCTUATION)
        if stripped and stripped != word:
            if _LATIN_LETTERS.fullmatch(stripped.decode()):
                return self._word_ids[stripped] + self._word_ids[word[len(stripped) :]]
        elif word.isalpha():
            return self._merge(word.lower().decode())
        elif _LATIN_LETTERS.fullmatch(text := word.decode()):
            return self._merge(
                text.lower().encode().decode("latin-1").translate(self._spelling)
            )
        return self._encode_whole(word.decode())

    def _merge(self, byte_level_word: str) -> bytes:
        return _ids_to_bytes(
            [token.id for token in self._model.tokenize(byte_level_word)]
        )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_path: str) -> CachedWordEncoder:
    return CachedWordEncoder(tokenizer_path)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _build_piece_batch(
    doc_ids: pa.Array, ids: list[bytes], max_length: int
) -> pa.RecordBatch:
    max_bytes = max_length * _ID_BYTES
    splits = [
        (row, offset)
        for row, encoded in enumerate(ids)
        for offset in range(0, len(encoded), max_bytes)
    ]
    chunks = [ids[row][offset : offset + max_bytes] for row, offset in splits]
    row_indices, byte_offsets = np.array(splits).T
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": (byte_offsets // max_bytes).astype(np.int32),
            "start": byte_offsets // _ID_BYTES,
            "length": [len(chunk) // _ID_BYTES for chunk in chunks],
            "ids": chunks,
        }
    )
