"""Replay stored tables through a streaming job, for backfills or testing."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.streaming import StreamingQuery

from jobsift.functions.lists import literal_array
from jobsift.session import estimate_size_bytes
from jobsift.sources.files import StorageDirectory
from jobsift.sources.landing import stream_lines, stream_parquet
from jobsift.sources.scratch import new_scratch_path
from jobsift.streaming.runner import StreamRun

_BYTES_PER_PART = 256 << 30
_MIN_PARTS, _MAX_PARTS = 2, 1_000
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class ReplayFeed:
    """A table replayed as Parquet files, ordered by a non-null timestamp or numeric column."""

    rows: DataFrame
    order_by: str

    def prepare(self, path: str, parts: int) -> None:
        """Split the rows by quantile into consecutive ``part=<n>`` directories, with no shuffle."""
        sort_key = col(self.order_by).cast("double")
        probabilities = [part / parts for part in range(1, parts + 1)]
        upper_bounds = self.rows.select(sort_key.alias("at")).approxQuantile(
            "at", probabilities, 0.1 / parts
        )
        part_index = size(
            F.filter(
                literal_array(upper_bounds[:-1], "double"),
                lambda bound: bound < sort_key,
            )
        )
        self.write(self.rows.withColumn("part", part_index), path)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` partitioned by its ``part`` column."""
        df.write.partitionBy("part").parquet(path)

    def follow(self, path: str) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive in ``path``."""
        return stream_parquet(self.rows.sparkSession, path, self.rows.schema.toDDL())


class StatusReplayFeed(ReplayFeed):
    """Statuses replayed as JSON Lines, in the format that a fetcher writes."""

    def write(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy("part").json(path, timestampFormat=_JSON_TIMESTAMP_FORMAT)

    def follow(self, path: str) -> DataFrame:
        return stream_lines(self.rows.sparkSession, path)


class LineReplayFeed(StatusReplayFeed):
    """Raw lines replayed verbatim, in text files whose names preserve the line order."""

    def write(self, df: DataFrame, path: str) -> None:
        sorted_df = df.orderBy("part", self.order_by)
        sorted_df.select("part", "raw_line").write.partitionBy("part").text(path)


def replay(
    start: Callable[..., StreamingQuery],
    *feeds: ReplayFeed,
    then: Callable[..., StreamingQuery] | None = None,
    parts: int | None = None,
) -> None:
    """Move the feeds into landing directories one part at a time, running the job after each.

    ``start`` takes one stream per feed and the keyword ``run``; ``then`` starts a downstream job
    after the first, and takes only ``run``. The jobs stop after every part and resume from their
    own checkpoints, just as they do when a scheduler launches them. By default, the number of
    parts is derived from the estimated size of the feeds.
    """
    spark = feeds[0].rows.sparkSession
    total_bytes = sum(estimate_size_bytes(feed.rows) for feed in feeds)
    parts = parts or min(max(total_bytes // _BYTES_PER_PART, _MIN_PARTS), _MAX_PARTS)
    replay_dir = StorageDirectory(spark, new_scratch_path(spark, "replay"))
    run = StreamRun(
        replay_dir / "checkpoint",
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    streams = []
    for index, feed in enumerate(feeds):
        feed.prepare(replay_dir / f"waiting/{index}", parts)
        replay_dir.make(f"landed/{index}")
        streams.append(feed.follow(replay_dir / f"landed/{index}"))

    for part in range(parts):
        now_ms = time.time_ns() // 1_000_000
        for file in replay_dir.glob(f"waiting/*/part={part}/part-*"):
            replay_dir.touch(file, now_ms)
        for staged_dir in replay_dir.glob(f"waiting/*/part={part}"):
            replay_dir.move(
                staged_dir, staged_dir.replace("waiting", "landed", 1).replace("=", "-")
            )
        start(*streams, run=run).awaitTermination()
        if then:
            then(
                run=replace(run, checkpoint=replay_dir / "second-checkpoint")
            ).awaitTermination()
