"""Detect and redact credentials, including those under nested layers of encoding.

The scan is a breadth-first search starting from the original text. Each layer is scanned, and
anything that can be decoded from it is queued, until no new layers appear. Only the regions changed
by a decoding step become layers. Matches are mapped back through the layers to code point offsets
in the original text. Each row is processed independently, so there is no shuffle.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from jobsift.llm.decoders import COMPRESSED, DecodedText, Span, decodings, size_in_bytes
from jobsift.llm.tasks import map_texts

_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind of secret to (pattern, capture group, minimum length of that group).
# Patterns must not match across the delimiters at which ``decoders`` ends a region.
_DETECTORS = {
    "assign": (re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*_DETECTORS, "opaque")

DECODED_BYTES = 16 << 20
_DECODED_BYTES_PER_CHARACTER = 32

_SECRETS = (
    "array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"
)
_SECRET = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)


class SecretMatch(NamedTuple):
    """A detected secret. ``layers`` lists its encodings, outermost first (empty for plaintext)."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def find_secrets(text: Column | str) -> Column:
    """Return an array of the ``SecretMatch`` results from ``scan``, empty for null text."""

    def scan_batch(texts: list[str]) -> pa.Array:
        return pa.array([scan(text) for text in texts], pa.list_(_SECRET))

    return map_texts(text, scan_batch, _SECRETS)


def redact_documents(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Return all rows, replacing each group of overlapping matches in ``text`` with ``mask``.

    Null text stays null. If there is an ``n_chars`` column, it is updated for redacted rows.
    """

    def redact_or_null(texts: list[str]) -> pa.Array:
        versions = ((text, redact(text, mask)) for text in texts)
        return pa.array(
            [new if new != old else None for old, new in versions], pa.string()
        )

    df = docs.select(struct("*"), map_texts("text", redact_or_null, "string")).toDF(
        "row", "new"
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def scan(text: str, decoded_bytes: int = DECODED_BYTES) -> list[SecretMatch]:
    """Return the secrets in a text, sorted by start, kind and end.

    Spans are in code points, end exclusive. A span covers the whole match, including the key of an
    assignment. Under base64 or compression it covers the whole encoded segment. A span found in
    several layers is reported for the shallowest one, and a decoded match contained in another
    match of the same kind is dropped.

    Escapes and base64 are decoded at any depth and length, but decompression is capped to protect
    the task from compression bombs. The budget per text is ``decoded_bytes`` plus 32 times its
    length. A segment that exceeds the remaining budget halves it and is reported as a match of kind
    ``opaque``, so it is never treated as clean.
    """
    budget = decoded_bytes + _DECODED_BYTES_PER_CHARACTER * len(text)
    matches: dict[tuple[str, int, int], tuple[str, ...]] = {}
    queue = deque([_Layer(text)])
    # Decoding the same text from the same span again means a cycle or a reordering of the steps.
    seen = {(_digest(text), (0, len(text)))}
    while queue:
        layer = queue.popleft()
        for kind, start, end in _matches(layer.text):
            matches.setdefault((kind, *layer.locate(start, end)), layer.encodings)
        for decoded in decodings(layer.text, budget):
            child = layer.below(decoded)
            if not child.text:
                continue
            source_span = child.locate(0, len(child.text))
            dedup_key = (_digest(child.text), source_span)
            if dedup_key in seen:
                continue
            size = size_in_bytes(child.text) if decoded.encoding == COMPRESSED else 0
            if size > budget:
                matches.setdefault(("opaque", *source_span), child.encodings)
                budget //= 2
            else:
                budget -= size
                seen.add(dedup_key)
                queue.append(child)
    secrets = _deduplicate_matches(
        SecretMatch(*span, layers) for span, layers in matches.items()
    )
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def redact(text: str, mask: str) -> str:
    """Replace each group of overlapping matches with a single mask."""
    parts, offset = [], 0
    for secret in scan(text):
        if secret.start >= offset:
            parts += [text[offset : secret.start], mask]
        offset = max(offset, secret.end)
    return "".join(parts) + text[offset:]


@dataclass(frozen=True)
class _Layer:
    """A text and the decoding steps that produced it. Intermediate texts are not retained."""

    text: str
    encodings: tuple[str, ...] = ()
    origins: tuple[Callable[[int, int], Span], ...] = ()

    def below(self, step: DecodedText) -> "_Layer":
        return _Layer(
            step.text, (*self.encodings, step.encoding), (*self.origins, step.origin)
        )

    def locate(self, start: int, end: int) -> Span:
        for to_parent_span in reversed(self.origins):
            start, end = to_parent_span(start, end)
        return start, end


def _digest(text: str) -> bytes:
    return sha256(text.encode(errors="surrogatepass")).digest()


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in _DETECTORS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span()


def _deduplicate_matches(secrets: Iterable[SecretMatch]) -> Iterator[SecretMatch]:
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for secret in sorted(secrets, key=lambda secret: (secret.start, -secret.end)):
        if not secret.layers or secret.end > max_end_by_kind[secret.kind]:
            yield secret
        max_end_by_kind[secret.kind] = max(max_end_by_kind[secret.kind], secret.end)
