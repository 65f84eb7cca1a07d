"""Tests for secret detection in plain and encoded text. All credentials are fake."""

import base64
import bz2
import gzip
import lzma
import zlib
from hashlib import sha256
from itertools import pairwise, product
from unittest.mock import patch
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import decoders, queries, secret_scan
from jobsift.llm.decoders import DecodedText, decodings
from jobsift.llm.secret_scan import redact, scan
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, documents, prose

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
NESTED_ESCAPES = ["a%2520b", "&amp;lt;", r"\\\"", "c\u00a0d"]

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04X}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "gzip": lambda text: base64.urlsafe_b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib": lambda text: base64.b64encode(zlib.compress(text.encode()))
    .decode()
    .rstrip("="),
    "bzip2": lambda text: base64.encodebytes(bz2.compress(text.encode()))
    .decode()
    .strip(),
    "xz": lambda text: base64.b64encode(lzma.compress(text.encode())).decode(),
}


def scan_spans(text):
    return [secret[:3] for secret in scan(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 \"API_Key\" : 'abc.de'", [("assign", 3, 21)]),
        ("passwd=short", []),
        ("token=token = abcdefgh", []),
        (f"x{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]}", [("access", 1, 21)]),
        (
            f"{FAKE_HEX_SECRET[:23]} {FAKE_HEX_SECRET[:24]} {FAKE_HEX_SECRET.upper()}",
            [("hex", 24, 48)],
        ),
        (f"secret={FAKE_HEX_SECRET}", [("assign", 0, 39), ("hex", 7, 39)]),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert scan_spans(text) == expected


@pytest.mark.parametrize("outermost", ENCODERS)
def test_triple_encoded_secret_maps_to_encoded_span(outermost):
    for inner, middle in product(ENCODERS.values(), repeat=2):
        encoded = ENCODERS[outermost](middle(inner(FAKE_ACCESS_KEY)))
        assert ("access", 6, 6 + len(encoded)) in scan_spans(f"é see {encoded} here")


def test_partially_escaped_secrets_have_exact_spans():
    assert scan("a%20b password%3Dhunter22&c") == [("assign", 6, 25, ("url",))]
    assert scan("x ｔｏｋ​en=hunter22 y") == [("assign", 2, 17, ("unicode",))]
    assert scan_spans("token%" + "25" * 200 + "3Dhunter22") == [
        ("assign", 0, 416),
        ("hex", 6, 407),
    ]


def test_decodes_base64_after_path_prefix_and_as_utf16():
    assert scan(
        "host/v1/a" + base64.b64encode(f"key {FAKE_ACCESS_KEY}".encode()).decode()
    )
    assert scan(base64.b64encode(FAKE_ACCESS_KEY.encode("utf-16-le")).decode())


def encode_and_wrap_lines(content, width, separator, first_width=None):
    encoded = base64.b64encode(content).decode().rstrip("=")
    starts = [0, *range(first_width or width, len(encoded), width)]
    return separator.join(
        encoded[start:end] for start, end in pairwise([*starts, None])
    )


@pytest.mark.parametrize("gap", ["\n", "\n    ", " \r\n\t"])
@pytest.mark.parametrize("width", [1, 4, 7, 16, 30, 40, 64, 76])
def test_redacts_wrapped_base64_at_any_width_and_indentation(width, gap):
    for offset in range(60):
        plaintext = f"{'.' * offset} é {FAKE_ACCESS_KEY}"
        for content in (plaintext.encode(), gzip.compress(plaintext.encode(), mtime=0)):
            block = encode_and_wrap_lines(content, width, gap)
            assert (
                redact(f"data: |{gap}{block}\n\nkind: x", "#")
                == f"data: |{gap}#\n\nkind: x"
            )


def test_redacts_wrapped_base64_with_shorter_first_line():
    for content in (
        f"{FAKE_ACCESS_KEY} {prose(1, 30)}".encode(),
        gzip.compress(FAKE_ACCESS_KEY.encode(), mtime=0),
    ):
        assert (
            redact(
                "note:: " + encode_and_wrap_lines(content, 24, "\n ", first_width=10),
                "#",
            )
            == "note:: #"
        )


def test_redaction_preserves_lines_around_base64_block():
    for width in (8, 32):
        block = encode_and_wrap_lines(f"{FAKE_ACCESS_KEY} ...".encode(), width, "\n  ")
        assert (
            redact(f"some more\n  {block}\nnext: 1", "#") == "some more\n  #\nnext: 1"
        )


def test_deduplicates_plaintext_secret_across_decoded_layers():
    assert scan(f"%41 &amp; {FAKE_ACCESS_KEY}") == [("access", 10, 30, ())]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(text, _):
        yield DecodedText(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "decodings", decode_reversed)
    assert scan(FAKE_ACCESS_KEY[::-1]) == [("access", 0, 20, ("mirror",))]


def test_reports_compression_bomb_without_missing_other_secrets():
    bomb = ENCODERS["gzip"](" " * 3_000_000)
    encoded_key = ENCODERS["base64"](FAKE_ACCESS_KEY)
    findings = scan(f"{bomb} {encoded_key}", decoded_bytes=10_000)
    assert [secret.kind for secret in findings] == ["opaque", "access"]


@pytest.mark.parametrize("gap", [" ", "."])
def test_long_clean_text_with_nested_escapes_has_no_findings(gap):
    filler = prose(1, 50_000).replace(" ", gap)
    text = gap.join(filler + gap + escape for escape in NESTED_ESCAPES)
    assert len(text) > 1_000_000
    assert scan(text) == []


def test_nested_secret_and_compression_bomb_have_exact_spans_in_long_text():
    clean_text = " ".join([prose(1, 200_000), *NESTED_ESCAPES, "and so on"])
    nested_secret = "token%" + "25" * 200 + "3Dhunter22"
    bomb = ENCODERS["gzip"](" " * 60_000_000)
    text = f"{nested_secret}, {clean_text}, {bomb}."
    opaque_span = ("opaque", len(text) - len(bomb) - 1, len(text) - 1)
    assert scan_spans(text) == [("assign", 0, 416), ("hex", 6, 407), opaque_span]


def test_decodes_only_regions_around_escapes():
    text = " ".join(f"{prose(1, 500)} {escape}" for escape in NESTED_ESCAPES)
    sizes = [len(decoded.text) for decoded in decodings(text, 0)]
    assert len(sizes) == len(NESTED_ESCAPES) and max(sizes) < 50


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=:'\",.\n é%＝⑴\u200b",
                " ",
                " so on ",
                "token",
                "%74oken",
                "hunter22",
                FAKE_HEX_SECRET[:12],
            ]
            + [
                "%3D",
                "%20",
                "%2C",
                "25",
                "&#61;",
                r"\u{61}",
                FAKE_ACCESS_KEY,
                *NESTED_ESCAPES,
            ]
        )
    )
)
def test_region_scan_matches_full_text_scan(parts):
    text = "".join(["see ", *parts])
    with patch.object(decoders, "_regions", lambda full_text, _: [(0, len(full_text))]):
        expected = scan(text)
    assert scan(text) == expected


def test_detects_assignment_spanning_long_distance():
    text = "%74oken" + " " * 9_000 + "&#61;" + " " * 9_000 + "z." * 9_000 + "%257A"
    assert scan_spans(f"we use the {text} from now on") == [
        ("assign", 11, 11 + len(text))
    ]


@pytest.mark.parametrize("module", [gzip, zlib, bz2, lzma])
def test_url_encoded_compressed_stream_is_not_split(module):
    url_encoded = quote(
        module.compress(f"{prose(1, 500)} {FAKE_ACCESS_KEY}".encode()), safe="!*()"
    )
    for text in (url_encoded, quote(url_encoded, safe="!*()")):
        assert ("access", 0, len(text)) in scan_spans(text)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "%",
                "%C3",
                "\\u",
                "d800",
                "&#",
                "0;",
                "x",
                "=",
                "é",
                FAKE_HEX_SECRET,
                "\n",
            ]
        )
    )
)
def test_spans_stay_within_text_bounds(parts):
    text = "".join(parts)
    assert all(0 <= secret.start < secret.end <= len(text) for secret in scan(text))


def test_redaction_merges_overlapping_spans_and_preserves_clean_text():
    assert (
        redact(f"a token={FAKE_HEX_SECRET} b {ENCODERS['gzip'](FAKE_ACCESS_KEY)}.", "#")
        == "a # b #."
    )
    assert redact(prose(1, 2_000), "#") == prose(1, 2_000)


def test_scans_long_documents_without_truncation(spark, tmp_path):
    filler = prose(1, 50_000)
    # Uppercase the texts so the long run of "a" is not detected as a hex secret.
    edge_case_texts = [text and text.upper() for text in ODD_TEXTS]
    texts = [*edge_case_texts, *[f"{filler} {FAKE_HEX_SECRET} token%3Dhunter22"] * 2]
    data_dir = write_dataset(
        tmp_path, documents=documents(spark, texts, "secrets", "spans")
    )
    plain_span = f"hex:{len(filler) + 1}:{len(filler) + 33}"
    decoded_span = f"assign:{len(filler) + 34}:{len(filler) + 50}"
    clean_row = (0, 0, 0, sha256(b"").hexdigest(), "", 0)
    flagged_row = (
        0,
        0,
        1,
        sha256(plain_span.encode()).hexdigest(),
        f"{plain_span},{decoded_span}",
        1,
    )
    actual = [
        row[1:] for row in to_sorted_tuples(queries.document_secrets(spark, data_dir))
    ]
    assert actual == [clean_row] * len(ODD_TEXTS) + [flagged_row] * 2


def test_empty_input_returns_no_secrets(spark, tmp_path):
    data_dir = write_dataset(tmp_path, documents=documents(spark, []))
    assert queries.document_secrets(spark, data_dir).collect() == []
