"""Start streaming queries that write their micro-batches to tables."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsift.session import session_settings
from jobsift.sources.files import StorageDirectory
from jobsift.sources.table import Batch, Table, empty_dataframe

BatchWriter = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming query.

    ``checkpoint`` is a directory on shared storage from which a restarted query resumes. ``every``
    is a trigger interval such as ``"17 minutes"``; without it the query processes the available
    data and stops. ``state_partitions`` overrides the session's shuffle partitions for a new
    stateful query.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, write_fn: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_fn``. The last batch may be retried after a restart."""
        spark = stream_df.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful query's own session has adaptive query execution disabled. The union
            # rebinds the batch to the caller's session, where skewed joins and partitions are split.
            rebound_df = empty_dataframe(spark, batch_df.schema).unionByName(batch_df)
            write_fn(rebound_df, Batch(self._stream_id(spark), batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(write_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        # No output depends on a watermark, so no-data micro-batches would only add empty commits.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def follow(
        self, source: Table, target: Table, write_fn: BatchWriter
    ) -> StreamingQuery:
        """Stream the ``changes`` of ``source`` to ``write_fn``, which commits them to ``target``.

        The target records the last source version it processed, so each change is applied exactly
        once, regardless of how far the stream lags or which jobs write to the source.
        """

        def process_new_versions(versions_df: DataFrame, batch: Batch) -> None:
            processed_version = target.progress(batch.writer) or 0
            latest_version = versions_df.agg(F.max("number")).first()[0] or 0
            if latest_version > processed_version:
                write_fn(
                    source.changes(processed_version, latest_version),
                    Batch(batch.writer, latest_version),
                )

        return self.start(source.follow_versions(), process_new_versions)

    def _stream_id(self, spark: SparkSession) -> str:
        """Return the query id from the checkpoint, which changes exactly when batch ids reset."""
        return json.loads(
            StorageDirectory(spark, self.checkpoint).read_text("metadata")
        )["id"]
