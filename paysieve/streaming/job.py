"""Shared settings, file and foreachBatch sinks, and the job handle for streaming jobs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Event, Thread
from time import monotonic

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysieve.session import (
    cached,
    create_empty_df,
    get_shuffle_partitions,
    temporary_settings,
)
from paysieve.sources import folders
from paysieve.sources.outputs import BatchLog, Snapshot

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

_RETAINED_VIEW_VERSIONS = 30


@dataclass(frozen=True)
class StreamSettings:
    """Output locations and latency versus state size settings for a streaming job.

    ``output`` and ``checkpoint`` must stay paired, because batches are stored under the checkpoint's batch IDs.
    ``disorder_seconds`` is how far a row's arrival time may lag behind that of a previously read row.
    ``idle_seconds`` is how often the job advances its clock while the source is idle; with None it waits for rows.
    ``window_block`` is the number of sliding windows closed together: 1 emits each immediately, while 60 needs
    a thirtieth of the state. The block size is fixed when the checkpoint is created.
    """

    output: str
    checkpoint: str
    trigger_seconds: int = 10
    disorder_seconds: int = 5
    idle_seconds: int | None = 5
    window_block: int = 1

    def pinned(self, spark: SparkSession, name: str, value: int) -> int:
        """Persist ``value`` in the checkpoint on the first start, and always return the persisted value."""
        pinned_dir = f"{self.checkpoint}/pinned"
        if not folders.list_partition_values(spark, pinned_dir, name):
            folders.make_dirs(spark, f"{pinned_dir}/{name}={value}")
        return folders.list_partition_values(spark, pinned_dir, name)[0]

    def log(self, spark: SparkSession, name: str) -> BatchLog:
        return BatchLog(spark, f"{self.output}/{name}")

    def view(
        self, spark: SparkSession, name: str, file_format: str = "json"
    ) -> Snapshot:
        return Snapshot(
            spark, f"{self.output}/{name}", file_format, keep=_RETAINED_VIEW_VERSIONS
        )


@dataclass(frozen=True)
class StreamJob:
    """Handle to a started job: its queries, upstream first, and a callable that reads its output so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]
    closers: Sequence[Callable[[], None]] = ()
    timers: Sequence[Thread] = ()

    def drain(self) -> None:
        """Block until every query has processed all currently available input."""
        for query in self.queries:
            query.processAllAvailable()

    def finish(self) -> None:
        """Signal the end of input and block until all buffered rows are written.

        Afterwards, a job that buffers rows accepts no further input under this checkpoint.
        """
        for close in self.closers:
            close()
        self.drain()

    def run_until(self, stop_event: Event) -> None:
        """Block until ``stop_event`` is set or any query terminates; a failed query raises its error."""
        while not stop_event.is_set():
            if any(query.awaitTermination(1) for query in self.queries):
                return

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        for timer in self.timers:
            timer.join()

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *_) -> None:
        self.stop()


def start_idle_monitor(
    query: StreamingQuery, settings: StreamSettings, on_idle: Callable[[float], None]
) -> list[Thread]:
    """Start a thread that periodically calls ``on_idle`` with the monotonic time the query has caught up to."""

    def monitor() -> None:
        while query.isActive:
            try:
                if not query.awaitTermination(settings.idle_seconds):
                    polled_at = monotonic()
                    query.processAllAvailable()
                    if query.isActive:
                        on_idle(polled_at)
            except StreamingQueryException:
                return
            except Exception:
                if query.isActive:
                    logger.exception(
                        "the work for an idle source failed and will be tried again"
                    )

    if settings.idle_seconds is None:
        return []
    thread = Thread(target=monitor, daemon=True)
    thread.start()
    return [thread]


def _create_stream_writer(
    stream: DataFrame, settings: StreamSettings, name: str
) -> DataStreamWriter:
    writer = stream.writeStream.trigger(
        processingTime=f"{settings.trigger_seconds} seconds"
    )
    return writer.option("checkpointLocation", f"{settings.checkpoint}/{name}")


def write_to_files(
    stream: DataFrame,
    settings: StreamSettings,
    name: str,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Append the stream to the Parquet table ``name`` through Spark's exactly-once file sink."""
    path = f"{settings.output}/{name}"
    query = (
        _create_stream_writer(stream, settings, name)
        .partitionBy(*partition_by)
        .start(path, "parquet", **folders.PARQUET_OPTIONS)
    )
    return StreamJob(
        [query], lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )


def for_each_batch(
    stream: DataFrame,
    settings: StreamSettings,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` for every non-empty micro-batch.

    The batch is cached so that state is updated only once. For a stateful stream, Spark fixes the number of shuffle
    partitions and disables adaptive query execution (AQE). The handler is stateless, so it can use all cores and
    runs with AQE re-enabled to split skewed joins.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stateless_conf = {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
            "spark.sql.shuffle.partitions": str(
                max(
                    get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
                )
            ),
        }
        with temporary_settings(spark, stateless_conf), cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return (
        _create_stream_writer(stream, settings, name)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def write_to_log(
    stream: DataFrame,
    settings: StreamSettings,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    on_stored: BatchHandler | None = None,
    output_mode: str = "append",
) -> StreamJob:
    """Transform each micro-batch, append it idempotently to the table ``name``, then call ``on_stored``."""
    batch_log = settings.log(stream.sparkSession, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = batch_log.append(transform(batch_df), batch_id)
        if on_stored:
            on_stored(stored_df, batch_id)

    query = for_each_batch(stream, settings, name, write_batch, output_mode)
    return StreamJob([query], lambda: read_stored_result(batch_log, stream, transform))


def read_stored_result(
    batch_log: BatchLog, stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read the transformed batches, or return an empty DataFrame with the same schema if there are none yet."""
    return (
        transform(create_empty_df(stream.sparkSession, stream.schema))
        if batch_log.last_batch() is None
        else batch_log.read()
    )
