"""Tests for writing WARC archives and reading them from arbitrary byte offsets."""

import gzip
import io
import random
from datetime import UTC, datetime
from hashlib import sha256

import pytest

from jobsift.llm import queries, warc
from jobsift.llm.warc_records import (
    CorruptArchiveError,
    build_gzip_member,
    read_records_in_range,
)
from tests.helpers import to_sorted_tuples
from tests.llm.corpus import ODD_TEXTS, write_dataset, prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2020, 1, 1, 12, tzinfo=UTC)


def read_blocks_by_split(archive, split_bytes):
    file = io.BytesIO(archive)
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in read_records_in_range(
            file, len(archive), start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split", [1, 2, 97, 4_096, 1 << 20])
def test_splits_read_each_record_once_without_parsing_nested_archives(split):
    nested = b"".join(
        build_gzip_member({"WARC-Type": "resource"}, b"%d" % n, 6) for n in range(5)
    )
    random_bytes = random.Random(0).randbytes(70_000)
    blocks = [
        b"",
        nested,
        b"\x1f\x8b\x08" * 9,
        random_bytes + nested,
        gzip.compress(b"plain"),
        nested,
    ]
    archive = b"".join(
        build_gzip_member({"WARC-Type": "resource"}, block, 0) for block in blocks
    )
    assert read_blocks_by_split(archive, split) == blocks


@pytest.mark.parametrize("split", [50, 333, 1 << 20])
def test_corrupt_archive_raises_error(split):
    archive = b"".join(
        build_gzip_member({}, prose(n, 20).encode(), 6) for n in range(20)
    )
    for corrupt_archive in (archive[:-3], archive[:900] + b"broken" + archive[900:]):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(corrupt_archive, split)


def test_round_trip_preserves_payloads_and_deduplicates_with_revisit_records(
    cluster_like, tmp_path
):
    repeated_bodies = ["x" * 99, "é" * 50, "a\r\n\r\nWARC/1.1\r\n\r\n"]
    bodies = [*ODD_TEXTS * 2, *repeated_bodies * 9, prose(1, 90_000)]
    rows = [
        (n, [None, "http://x.test/a b\r\nc: é"][n % 2], html)
        for n, html in enumerate(bodies)
    ]
    pages_df = cluster_like.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS n"
    )
    payloads = [(html or "").encode() for html in bodies]
    expected = []
    for page_id, payload in enumerate(payloads):
        original_id = payloads.index(payload) if len(payload) >= 100 else page_id
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), sha256(payload).hexdigest(), *record))
    assert (
        to_sorted_tuples(
            queries.archived_pages(
                cluster_like, write_dataset(tmp_path, pages=pages_df)
            )
        )
        == expected
    )


def test_archives_are_readable_with_small_splits_and_standard_gzip(spark, tmp_path):
    rows = [(n, f"http://x.test/{n}", prose(n, 80)) for n in [None, 0, *range(60)]]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    output_dir = tmp_path / "odd name 100%"
    assert warc.write_archives(pages_df, str(output_dir), NOON) == len(rows)
    records_df = warc.read_archives(spark, str(output_dir), split_bytes=300)
    actual_df = records_df.selectExpr(
        "bigint(fields['page-id'])", "url", "string(payload)"
    )
    assert to_sorted_tuples(actual_df) == rows
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert decompressed.count(b"WARC-Date: 2020-01-01T12:00:00Z\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir), NOON)


def test_empty_table_returns_no_records(spark, tmp_path):
    data_dir = write_dataset(tmp_path, pages=spark.createDataFrame([], PAGES_SCHEMA))
    assert queries.archived_pages(spark, data_dir).collect() == []
