"""Encode and decode text with a SentencePiece BPE vocabulary.

A text is first split into characters. A priority queue holds every adjacent pair that forms a
piece, ordered by highest score and then leftmost position, and the top pair is merged until the
queue is empty. The ``sentencepiece`` library loads the model, normalises and decodes text, and
validates each batch.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from jobsift.llm.tasks import BoundedCache, to_list_array, map_texts, prepare_workers

_SPACE_MARKER = "\u2581"
_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")


class EncodingMismatchError(RuntimeError):
    """Raised when this encoder and ``sentencepiece`` disagree, as they will for a non-BPE model."""


def encode(text: Column | str, model_path: str) -> Column:
    """Encode text as token ids without BOS or EOS. Null or empty text gives an empty array.

    ``model_path`` must be a ``.model`` file that every executor can read.
    """

    def encode_batch(texts: list[str]) -> pa.Array:
        return to_list_array(_load_codec(model_path).encode_checked(texts))

    return map_texts(text, encode_batch, "array<int>")


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode token ids to text. Null ids are skipped, and a null array decodes to ''."""
    prepare_workers(SparkSession.active())

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _load_codec(model_path)
        for batch in batches:
            yield pa.array(
                (codec.decode(row.values.to_numpy()) for row in batch), pa.string()
            )

    return decode_ids(coalesce(array_compact(ids), F.array()).cast("array<int>"))


def round_trip(text: Column | str, model_path: str) -> Column:
    """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

    def encode_and_decode(texts: list[str]) -> pa.Array:
        codec = _load_codec(model_path)
        ids = codec.encode_checked(texts)
        decoded = pa.array(map(codec.decode, ids), pa.string())
        return pa.StructArray.from_arrays(
            [to_list_array(ids), decoded], ["ids", "decoded"]
        )

    return map_texts(
        text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )


class SentencePieceCodec:
    """BPE encoder and decoder for one model, with a cache of token ids for frequent words."""

    def __init__(self, model_path: str) -> None:
        self._library = sp = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        self._ids = {
            sp.id_to_piece(piece_id): piece_id
            for piece_id in range(sp.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        scores = {
            piece: sp.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        sorted_scores = sorted(set(scores.values()), reverse=True)
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted_scores, start=1)
        }
        self._turns = {piece: rank_by_score[score] for piece, score in scores.items()}

        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(sp.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte pieces for unknown characters")
        self._byte_ids = byte_ids
        # Words can be encoded independently only if no piece spans a word boundary.
        self._by_word = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._ids
        )
        self._inner_pairs = {a + b for piece in self._ids for a, b in pairwise(piece)}
        self._symbol_ids = BoundedCache(self._look_up)
        self._word_ids = BoundedCache(self._merge_and_note)
        self._unchecked: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        normalised = self._library.normalize(text)
        words = _WORD_PATTERN.findall(normalised) if self._by_word else [normalised]
        return np.frombuffer(b"".join(self._word_ids.each(words)), np.int32)

    def encode_checked(self, texts: list[str]) -> list[np.ndarray]:
        """Encode a batch, validating newly merged words and the first text against the library.

        Raises ``EncodingMismatchError`` if ``sentencepiece`` produces different ids.
        """
        encoded = [self.encode(text) for text in texts]
        # Strip the leading space marker, because the library prepends its own.
        actual = {
            word[1:]: ids
            for word, ids in self._unchecked.items()
            if word[:1] == _SPACE_MARKER
        }
        actual.pop("", None)
        actual[texts[0]] = encoded[0].tobytes()
        self._unchecked = {}
        reference_ids = self._library.encode(list(actual), num_threads=1)
        for (text, ids), expected in zip(actual.items(), reference_ids):
            if ids != array("i", expected).tobytes():
                raise EncodingMismatchError(
                    f"sentencepiece gives other ids for {text[:80]!r}"
                )
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._library.decode(ids.tolist())

    def merge(self, word: str) -> list[str]:
        """Apply all BPE merges to a normalised word and return the resulting symbols."""
        get_rank, length = self._turns.get, len(word)
        # Symbols are indexed by start offset; ``ends`` is 0 for one merged into its predecessor.
        ends = list(range(1, length + 2))
        prev_starts = list(range(-1, length))
        heap = [
            (rank, start, start + 2)
            for start in range(length - 1)
            if (rank := get_rank(word[start : start + 2]))
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])):
                heappush(heap, (rank, prev_starts[start], end))
            if end < length and (rank := get_rank(word[start : ends[end]])):
                heappush(heap, (rank, start, ends[end]))
        return [word[start : ends[start]] for start in range(length) if ends[start]]

    def _merge_and_note(self, word: str) -> bytes:
        # Trailing punctuation rarely merges with a letter, and the word before it is often cached.
        if word[-2:] not in self._inner_pairs and word[-3:-1] in self._inner_pairs:
            return self._word_ids[word[:-1]] + self._symbol_ids[word[-1]]
        ids = self._unchecked[word] = b"".join(self._symbol_ids.each(self.merge(word)))
        return ids

    def _look_up(self, symbol: str) -> bytes:
        if symbol in self._ids:
            return array("i", [self._ids[symbol]]).tobytes()
        return array("i", [self._byte_ids[byte] for byte in symbol.encode()]).tobytes()


@lru_cache(maxsize=1)
def _load_codec(model_path: str) -> SentencePieceCodec:
    return SentencePieceCodec(model_path)
