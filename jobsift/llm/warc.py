"""Write pages to compressed WARC archives and read archives of any size in parallel.

Tasks open the files through PyArrow, so the directory must be on shared storage that both Spark
and PyArrow can access at the same URI.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    nullif,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobsift.llm.tasks import prepare_workers
from jobsift.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    build_gzip_member,
    read_records_in_range,
)
from jobsift.operators.joins import lookup_join
from jobsift.sources.files import StorageDirectory
from jobsift.sources.scratch import stage_to_parquet

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 4 << 20

_TASK_BYTES = 32 << 20
_BUFFER_BYTES = 1 << 20
_SUFFIX = ".warc.gz"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the smallest page id is written as a ``response`` and the rest as
    ``revisit`` records that refer to it. Non-null page ids are stored in the ``Page-ID`` field,
    and a null URL becomes ``about:blank``. Duplicate rows are each written. ``path`` must not
    already contain archives.

    Each task writes one archive to a hidden temporary file and renames it on completion, so failed
    or retried tasks leave no partial or duplicate archives.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    output_dir = StorageDirectory(spark, path)
    if output_dir.last(f"*{_SUFFIX}"):
        raise FileExistsError(f"{path} already holds archives")
    output_dir.make(".")
    output_uri = output_dir.path
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            build_gzip_member(*_build_record(warc_date, **row), compression_level)
            for row in rows
        )
        yield pa.record_batch({"records": [_write_archive_file(members, output_uri)]})

    record_counts = _add_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at ``path`` (one gzip member per record).

    Returns ``path``, ``offset``, ``record_type``, ``url``, all header ``fields`` keyed by lowercase
    name, and ``payload`` (empty for a revisit). Files are split into ranges of ``split_bytes`` that
    are read independently, without an index. A corrupt archive fails the job.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(path, pathGlobFilter=f"*{_SUFFIX}")
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    ranges = files.where(col("length") > 0).select(
        "path", "length", start.alias("start")
    )
    ranges = ranges.withColumn("end", least(col("start") + split_bytes, "length"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    return ranges.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _add_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each duplicate's ``original`` page id. Only digests are aggregated; hot keys are salted."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    digest_counts = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), count("*").alias("n"))
    )
    joined = lookup_join(
        pages,
        stage_to_parquet(digest_counts.where("n > 1")),
        ["digest"],
        "page_id",
        "left",
        "n",
    )
    return joined.select(*pages.columns, nullif("first", "page_id").alias("original"))


def _build_record(
    warc_date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict, bytes]:
    def build_record_id(target_page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{warc_date} {target_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None:
        return fields, http_header + payload
    return (
        fields
        | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
        },
        http_header,
    )


def _write_archive_file(members: Iterator[bytes], output_uri: str) -> int:
    first_member = next(members, None)
    if first_member is None:
        return 0
    filesystem, output_dir = _resolve_filesystem(output_uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}{_SUFFIX}"
    temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for member in chain([first_member], members):
            archive.write(member)
            record_count += 1
    filesystem.move(temp_path, f"{output_dir}/{file_name}")
    return record_count


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_range(**split):
            record_type, url = map(record.fields.get, ("warc-type", "warc-target-uri"))
            rows.append(
                (
                    split["path"],
                    record.start,
                    record_type,
                    url,
                    record.fields,
                    record.payload,
                )
            )
            batch_bytes += _ROW_BYTES + len(record.block)
            if batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch([*map(list, zip(*rows))], schema=_RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch([*map(list, zip(*rows))], schema=_RECORD_SCHEMA)


def _read_range(path: str, length: int, start: int, end: int) -> Iterator[WarcRecord]:
    filesystem, file_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_file(file_path), _BUFFER_BYTES
    ) as file:
        try:
            yield from read_records_in_range(file, length, start, end)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(
        f"{scheme}://{quote(location.removeprefix('//'), '/:@')}"
    )
