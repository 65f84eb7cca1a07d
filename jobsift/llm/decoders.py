"""Decode one layer of URL, Unicode, base64 or compression encoding and map spans to the source.

Invalid UTF-8 bytes are stored as lone surrogates, so binary layers can also be handled as strings.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from math import ceil, floor

Span = tuple[int, int]

# The shortest secret, such as "token=" plus six characters, encodes to 16 base64 digits.
_FEWEST_DIGITS = 16
_DIGIT = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(rf"{_DIGIT}{{{_FEWEST_DIGITS},}}={{0,2}}")
_BASE64_LINE = re.compile(rf"({_DIGIT}+)=*")
_BASE64_LINES = re.compile(
    rf"(?<!{_DIGIT}){_DIGIT}++(?:[ \t]*+\r?\n[ \t]*+{_DIGIT}++)++={{0,2}}"
)
# Lines this long cannot be ordinary words, so they are grouped even if their widths differ.
_WIDE_LINE = 60
_URL_SAFE_DIGITS = str.maketrans("-_", "+/")
_LEGIBLE_RUN = re.compile(rb"[\x20-\x7e]{12}")
_BINARY = re.compile(r"[\x00-\x08\x0e-\x1f\x7f\udc80-\udcff]")

# Matches one character: a UTF-8 lead byte with its continuation bytes, or any single byte.
_PERCENT_ESCAPE = re.compile(
    r"%(?:[C-F][0-9A-F](?:%[89AB][0-9A-F]){1,3}|[0-9A-F]{2})", re.I | re.A
)
_BACKSLASH_ESCAPE = re.compile(
    r"\\(?:x([0-9A-Fa-f]{2})|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|u\{([0-9A-Fa-f]{1,6})\}|[\"'/])"
)
_CHARACTER_REFERENCE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
)
# Soft hyphen, zero-width space, non-joiner and joiner, word joiner, and byte order mark.
_INVISIBLES = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_INVISIBLE = re.compile(f"[{_INVISIBLES}]")
_NOT_ASCII = re.compile(r"[^\x00-\x7f]")
_VARIANTS_OF_ASCII = "".join(
    chr(code)
    for code in range(0x80, 0x10000)
    if unicodedata.normalize("NFKC", chr(code)).isascii()
)
_ESCAPE_STARTS = rf"%\\&{_INVISIBLES}{_VARIANTS_OF_ASCII}\U00010000-\U0010ffff"

# A break is a safe split point: no secret, escape or base64 block extends past its end, even after
# further decoding. It is a character none of them can contain, or a space between two plain words.
_BREAK = re.compile(
    rf"""[^A-Za-z0-9+/_.=:"'#;{{}} \t\r\n{_ESCAPE_STARTS}-]|\s[A-Za-z0-9.]++ (?=[A-Za-z0-9])""",
    re.ASCII,
)
_LAST_BREAK = re.compile(rf".*(?:{_BREAK.pattern})", re.ASCII | re.DOTALL)

# Magic bytes of gzip, zlib, bzip2 and xz streams, mapped to decompressor factories.
_COMPRESSIONS = {
    b"\x1f\x8b": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    b"\x78": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ\x00": lambda: lzma.LZMADecompressor(memlimit=128 << 20),
}
# Matches the start of a compressed stream, or of text that further decoding could turn into one.
_MAY_START_STREAM = re.compile(
    rf"[\x1f\udcfd]|x[\x01^\x80-\uffff]|BZh|(?:x|BZ?)?[{_ESCAPE_STARTS}]"
)
COMPRESSED = "compressed"


@dataclass(frozen=True)
class DecodedText:
    """The output of one decoder. ``origin`` maps a decoded span to its span in the source text."""

    encoding: str
    text: str
    origin: Callable[[int, int], Span]


def decodings(text: str, max_bytes: int) -> Iterator[DecodedText]:
    """Yield every single-layer decoding. Decompression stops once output exceeds ``max_bytes``."""
    yield from _decode_escaped_regions("url", text, _PERCENT_ESCAPE, _unquote)
    yield from _decode_escaped_regions(
        "unicode", text, _BACKSLASH_ESCAPE, _decode_backslash_escape
    )
    yield from _decode_escaped_regions(
        "unicode", text, _CHARACTER_REFERENCE, _decode_html_entity
    )
    if not text.isascii() and (
        _INVISIBLE.search(text) or not unicodedata.is_normalized("NFKC", text)
    ):
        yield from _decode_escaped_regions(
            "unicode", text, _NOT_ASCII, _normalize_unicode
        )
    yield from _decode_base64_runs(text)
    yield from _decompress_streams(text, max_bytes)


def _decode_escaped_regions(
    encoding: str, text: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
) -> Iterator[DecodedText]:
    """Decode escapes and yield the surrounding regions, as a secret may be only partly escaped."""
    parts = []
    decoded_starts = []
    edits = []
    consumed = 0
    decoded_length = 0
    for match in pattern.finditer(text):
        replacement = replace(match)
        if replacement != match[0]:
            parts += [text[consumed : match.start()], replacement]
            decoded_starts.append(decoded_length + match.start() - consumed)
            decoded_length = decoded_starts[-1] + len(replacement)
            consumed = match.end()
            edits.append((decoded_length, *match.span()))
    if not edits:
        return

    def map_position(position: int) -> Span:
        edit_index = bisect_right(decoded_starts, position) - 1
        decoded_end, start, end = edits[edit_index] if edit_index >= 0 else (0, 0, 0)
        if position < decoded_end:
            return start, end
        return end + position - decoded_end, end + position - decoded_end + 1

    def map_span(offset: int, start: int, end: int) -> Span:
        return map_position(offset + start)[0], map_position(offset + end - 1)[1]

    decoded = "".join(parts) + text[consumed:]
    for start, end in _regions(
        decoded, zip(decoded_starts, (edit[0] for edit in edits))
    ):
        yield DecodedText(encoding, decoded[start:end], partial(map_span, start))


def _regions(text: str, changed_spans: Iterable[Span]) -> Iterator[Span]:
    """Expand sorted spans to the nearest breaks. A possible compressed stream is never split."""
    if _MAY_START_STREAM.match(text):
        yield 0, len(text)
        return
    consumed = 0
    for start, end in changed_spans:
        if end < consumed:
            continue
        prev_break = _LAST_BREAK.match(text, consumed, start)
        next_break = _BREAK.search(text, end)
        yield prev_break.end() if prev_break else consumed, (
            next_break.end() if next_break else len(text)
        )
        if not next_break:
            return
        consumed = next_break.end()


def _unquote(match: re.Match) -> str:
    return _bytes_to_text(bytes.fromhex(match[0].replace("%", "")))


def _decode_backslash_escape(match: re.Match) -> str:
    if not match.lastindex:
        return match[0][1]
    code_point = int(match[match.lastindex], 16)
    return (
        match[0]
        if 0xD800 <= code_point <= 0xDFFF or code_point > 0x10FFFF
        else chr(code_point)
    )


def _decode_html_entity(match: re.Match) -> str:
    return html.unescape(match[0])


def _normalize_unicode(match: re.Match) -> str:
    """Drop invisible characters and normalise full-width and other variants to ASCII."""
    if _INVISIBLE.match(match[0]):
        return ""
    normalized = unicodedata.normalize("NFKC", match[0])
    return normalized if normalized.isascii() else match[0]


def _decode_base64_runs(text: str) -> Iterator[DecodedText]:
    for run in _BASE64.finditer(text):
        yield from _decode_base64_run(text, [run.span()])
    for block in _BASE64_LINES.finditer(text):
        if block.end() - block.start() > _FEWEST_DIGITS:
            for parts in _find_wrapped_runs(_BASE64_LINE.finditer(text, *block.span())):
                yield from _decode_base64_run(text, parts)


def _find_wrapped_runs(lines: Iterable[re.Match]) -> Iterator[list[Span]]:
    """Yield each group of consecutive equal-width lines, with and without its adjacent lines.

    Adjacent lines may be the run's shorter first and last lines, or unrelated words.
    """
    line_groups = []
    for _, group in groupby(lines, key=lambda line: min(len(line[1]), _WIDE_LINE)):
        spans = [line.span() for line in group]
        line_groups.append((spans[0], spans[-1]))
    for index, (first, last) in enumerate(line_groups):
        runs = [[(first[0], last[1])]]
        if index:
            runs.append([line_groups[index - 1][1], *runs[0]])
        if index + 1 < len(line_groups):
            runs += [[*run, line_groups[index + 1][0]] for run in runs]
        yield from runs[1:] if first == last else runs


def _decode_base64_run(text: str, parts: list[Span]) -> Iterator[DecodedText]:
    """Decode a run at all four alignments, since it may be prefixed by a path or a name."""
    segments = ["".join(text[start:end].rstrip("=").split()) for start, end in parts]
    digits = "".join(segments).translate(_URL_SAFE_DIGITS)
    if len(digits) < _FEWEST_DIGITS:
        return
    for offset in range(4):
        valid_end = len(digits) - ((len(digits) - offset) % 4 == 1)
        content, bits_per_char = binascii.a2b_base64(digits[offset:valid_end] + "=="), 8
        if content[1::2].count(0) == len(content) // 2:
            content, bits_per_char = content[::2], 16
        if _may_contain_text(content):
            boundaries = [
                max(0, n - offset) * 6 / bits_per_char
                for n in accumulate(map(len, segments))
            ]
            yield DecodedText(
                "base64",
                _bytes_to_text(content),
                _build_span_mapper(parts, content, boundaries),
            )


def _build_span_mapper(
    parts: list[Span], content: bytes, boundaries: list[float]
) -> Callable[[int, int], Span]:
    """Build a function that maps a decoded span to the whole base64 run in the source.

    ``boundaries`` holds the end offset in ``content`` of each of the ``parts``. A change from text
    to noise indicates an unrelated adjacent word, which is included only if the span overlaps it.
    """
    if len(parts) == 1:
        return lambda start, end: parts[0]
    text = _bytes_to_text(content)
    groups = []
    prev_is_noise = None
    for (start, end), (byte_start, byte_end) in zip(parts, pairwise([0, *boundaries])):
        # Bytes and characters that straddle a boundary belong to both parts.
        char_start, char_end = (
            _count_chars_in_byte_prefix(text, content[: floor(offset)])
            for offset in (byte_start, byte_end)
        )
        part_text = text[char_start + (byte_start % 1 > 0) : char_end]
        is_noise = bool(_BINARY.search(part_text)) if part_text else prev_is_noise
        if groups and is_noise == prev_is_noise:
            start, _, char_start, _ = groups.pop()
        groups.append(
            (start, end, char_start, len(_bytes_to_text(content[: ceil(byte_end)])))
        )
        prev_is_noise = is_noise

    def map_span(start: int, end: int) -> Span:
        overlapping = [
            span
            for *span, char_start, char_end in groups
            if char_start < end and start < char_end
        ]
        return overlapping[0][0], overlapping[-1][1]

    return map_span


def _may_contain_text(content: bytes) -> bool:
    """Check whether bytes look like real content rather than noise from decoding a long word."""
    return (
        content.startswith(tuple(_COMPRESSIONS))
        or _LEGIBLE_RUN.search(content) is not None
        or "\ufffd" not in content.decode(errors="replace")
    )


def _decompress_streams(text: str, max_bytes: int) -> Iterator[DecodedText]:
    """Decompress one or more concatenated streams, tolerating truncated input."""
    if not _text_to_bytes(text[:8]).startswith(tuple(_COMPRESSIONS)):
        return
    remaining, content = _text_to_bytes(text), bytearray()
    while len(content) <= max_bytes:
        make_decompressor = next(
            (
                factory
                for magic, factory in _COMPRESSIONS.items()
                if remaining.startswith(magic)
            ),
            None,
        )
        if make_decompressor is None:
            break
        decompressor = make_decompressor()
        try:
            content += decompressor.decompress(remaining, max_bytes + 1 - len(content))
        except (zlib.error, lzma.LZMAError, OSError):
            break
        remaining = decompressor.unused_data
    if content:
        yield DecodedText(
            COMPRESSED, _bytes_to_text(content), lambda start, end: (0, len(text))
        )


def size_in_bytes(text: str) -> int:
    """Return the byte length of a decoded text."""
    return len(_text_to_bytes(text))


def _bytes_to_text(content: bytes) -> str:
    return content.decode(errors="surrogateescape")


def _count_chars_in_byte_prefix(text: str, byte_prefix: bytes) -> int:
    """Count the characters of ``text`` that are fully contained in ``byte_prefix``."""
    text_prefix = _bytes_to_text(byte_prefix)
    while not text.startswith(text_prefix):
        text_prefix = text_prefix[:-1]
    return len(text_prefix)


def _text_to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")
