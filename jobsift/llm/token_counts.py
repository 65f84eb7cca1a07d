"""Count byte-level BPE tokens without materializing them.

Each word starts as a linked list of its bytes, with adjacent pairs in a heap ordered by merge rank.
Every merge removes one symbol, so the token count is the byte count minus the number of merges.
"""

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from jobsift.llm.tasks import BoundedCache, map_texts

# Byte-level pre-tokenization pattern that splits text into words. Merges never cross these splits.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Return the number of tokens in the full text, matching the ``tokenizers`` library.

    ``tokenizer_path`` is a byte-level BPE ``.json`` file that every executor can open. Null or
    empty text has 0 tokens. A special token that appears literally in the text counts as one.
    """

    def count_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            map(_load_token_counter(tokenizer_path).count, texts), pa.int64()
        )

    return map_texts(text, count_batch, "bigint")


class BpeTokenCounter:
    """Token counter that holds a vocabulary's merge table and caches counts for frequent words."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]

        self._byte_of = byte_alphabet()
        chars_by_byte = sorted(self._byte_of, key=self._byte_of.get)
        self._byte_symbols = [vocab[char] for char in chars_by_byte]
        self._nothing = max(vocab.values()) + 1
        self._ranks: list[dict[int, int]] = [{} for _ in range(self._nothing + 1)]
        self._merged = [self._nothing]
        for rank, (left, right) in enumerate(merges, start=1):
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])

        special_tokens = [token["content"] for token in config["added_tokens"]]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._counts = BoundedCache(self.count_word)
        self._is_classed_alike = BoundedCache(self._classes_alike)

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        parts = self._special.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(self._counts.each(self._words(part))) for part in parts)
        )

    def count_word(self, word: str) -> int:
        """Count a word's tokens by repeatedly merging the lowest-rank pair, leftmost first."""
        ranks = self._ranks
        merged_symbols = self._merged
        sentinel = self._nothing
        symbols = [self._byte_symbols[byte] for byte in word.encode()]
        num_bytes = len(symbols)
        # One sentinel node terminates both ends of the list, since index -1 also points to it.
        symbols.append(sentinel)
        prev_links = list(range(-1, num_bytes))
        next_links = list(range(1, num_bytes + 1))
        heap = [
            (rank, left)
            for left in range(num_bytes - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1]))
        ]
        heapify(heap)

        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            num_merges += 1
            symbol = symbols[left] = merged_symbols[rank]
            symbols[right] = sentinel
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if rank := ranks[symbols[prev_index]].get(symbol):
                heappush(heap, (rank, prev_index))
            if rank := ranks[symbol].get(symbols[next_index]):
                heappush(heap, (rank, left))
        return num_bytes - num_merges

    def _words(self, text: str) -> list[str]:
        if text.isascii() or all(self._is_classed_alike.each(set(text))):
            return _PRETOKENIZE_PATTERN.findall(text)
        return self._library_words(text)

    def _library_words(self, text: str) -> list[str]:
        encoded_words = self._pre_tokenizer.pre_tokenize_str(text)
        return [
            bytes(map(self._byte_of.get, word)).decode() for word, _ in encoded_words
        ]

    def _classes_alike(self, character: str) -> bool:
        """Check that both regex engines, whose Unicode versions may differ, agree on a character."""
        probe = "a{0}a1{0}1!{0}!".format(character)
        return _PRETOKENIZE_PATTERN.findall(probe) == self._library_words(probe)


@lru_cache(maxsize=1)
def _load_token_counter(tokenizer_path: str) -> BpeTokenCounter:
    return BpeTokenCounter(tokenizer_path)


def byte_alphabet() -> dict[str, int]:
    """Map each vocabulary character to its byte. Printable non-space bytes map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(name) for name in model_options)
        or any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, prefix or suffix can be counted"
        )
