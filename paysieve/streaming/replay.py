"""Replay a stored log through a streaming job to backfill its outputs or test a change.

The log is range-partitioned by offset into chunks (``portion=N``), which are moved into an inbox directory one at a
time. The job reads the inbox exactly like a live source, and is finished like any other job with bounded input.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import array_literal
from paysieve.functions.times import MICROS
from paysieve.operators.ordered import with_bin
from paysieve.operators.windows import BACKFILL_BLOCK_WINDOWS
from paysieve.session import (
    STATE_STORE_SETTINGS,
    get_shuffle_partitions,
    temporary_settings,
)
from paysieve.sources import folders
from paysieve.sources.topics import read_folder
from paysieve.streaming.job import StreamJob, StreamSettings

_BATCH_ROWS_PER_CORE = 250_000


class Replay:
    """A log chunked by ``order`` and staged under ``replay_dir``. Reusing the directory resumes the previous replay.

    Rows appended to the log since then become new chunks; the log is rejected if the count of its earlier rows has
    changed. ``time_col`` names the arrival time column, for jobs that wait on it. ``cuts`` are the offsets at which
    chunks start; by default there are two chunks, or as many as are needed to keep every task small.
    """

    def __init__(
        self,
        log_df: DataFrame,
        replay_dir: str,
        time_col: str | None = None,
        order: str = "seq",
        cuts: Sequence[int] | None = None,
    ):
        self.spark = log_df.sparkSession
        self._schema = log_df.schema
        self._clock = time_col
        self._folder = replay_dir
        self._waiting = f"{replay_dir}/waiting"
        self._inbox = f"{replay_dir}/inbox"
        folders.make_dirs(self.spark, self._inbox)
        chunk_ids = [
            *folders.list_partition_values(self.spark, self._inbox, "portion"),
            *self._waiting_portions(),
        ]
        if chunk_ids:
            staged_count, last_offset = (
                self._staged().agg(F.count("*"), F.max(order)).first()
            )
            if log_df.filter(F.col(order) <= last_offset).count() != staged_count:
                raise ValueError(
                    f"the log is not a continuation of the one that was replayed in {replay_dir}"
                )
            log_df = log_df.filter(F.col(order) > last_offset)
        cuts = self._even_cuts(log_df, order) if cuts is None else sorted(cuts)
        self._stage(log_df, order, cuts, first_portion=max(chunk_ids, default=-1) + 1)

    def _even_cuts(self, log_df: DataFrame, order: str) -> list[int]:
        max_chunk_rows = (
            _BATCH_ROWS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        num_chunks = max(2, math.ceil(log_df.count() / max_chunk_rows))
        fractions = array_literal(
            (index / num_chunks for index in range(1, num_chunks)), "double"
        )
        return (
            log_df.agg(F.percentile_approx(order, fractions, 100 * num_chunks)).first()[
                0
            ]
            or []
        )

    def _stage(
        self, log_df: DataFrame, order: str, cuts: Sequence[int], first_portion: int
    ) -> None:
        chunked_df = with_bin(
            log_df, "portion", order, array_literal(cuts, "bigint"), len(cuts)
        )
        staging = folders.OwnedDirectory(self.spark, self._folder, "_staging")
        # Cap the file size so that every core reads part of each chunk, without a shuffle.
        rows_per_file = math.ceil(
            log_df.count() / (len(cuts) + 1) / _get_state_partition_count(log_df)
        )
        try:
            writer = chunked_df.write.options(
                maxRecordsPerFile=rows_per_file, **folders.PARQUET_OPTIONS
            )
            writer.partitionBy("portion").parquet(staging.path)
            for index in folders.list_partition_values(
                self.spark, staging.path, "portion"
            ):
                target = f"{self._waiting}/portion={first_portion + index}"
                folders.move(self.spark, f"{staging.path}/portion={index}", target)
        finally:
            staging.remove()

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )

    def _waiting_portions(self) -> list[int]:
        return folders.list_partition_values(self.spark, self._waiting, "portion")

    @cached_property
    def disorder_seconds(self) -> int:
        """The maximum lag of an arrival time behind that of an earlier chunk, measured from the staged data."""
        if self._clock is None:
            return 0
        chunk_id = F.regexp_extract(
            "_metadata.file_path", r"portion=(\d+)/[^/]*$", 1
        ).cast("int")
        micros = F.unix_micros(self._clock)
        time_ranges_df = (
            self._staged().groupBy(chunk_id).agg(F.min(micros), F.max(micros))
        )
        max_seen, max_lag = -math.inf, 0
        for _, earliest, latest in sorted(time_ranges_df.collect()):
            max_lag = max(max_lag, max_seen - earliest)
            max_seen = max(max_seen, latest)
        return math.ceil(max_lag / MICROS)

    def stream(self) -> DataFrame:
        return read_folder(self.spark, self._inbox, self._schema)

    def has_released(self, chunk_id: int) -> bool:
        """Return whether the chunk has been moved into the inbox, by this run or an earlier one."""
        return folders.exists(self.spark, f"{self._inbox}/portion={chunk_id}")

    def release(self, max_chunk_id: float = math.inf) -> bool:
        """Move the next chunk into the inbox; return False if no pending chunk has an ID up to ``max_chunk_id``."""
        pending = [
            chunk_id
            for chunk_id in self._waiting_portions()
            if chunk_id <= max_chunk_id
        ]
        if pending:
            folders.move(
                self.spark,
                f"{self._waiting}/portion={pending[0]}",
                f"{self._inbox}/portion={pending[0]}",
            )
        return bool(pending)


def _get_state_partition_count(df: DataFrame) -> int:
    """Cap state partitions at one per core: each commits files in every batch, and Spark cannot coalesce them."""
    return min(
        get_shuffle_partitions(df.sparkSession),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def start_replay(
    start_job: Callable[..., StreamJob], replays: Sequence[Replay], job_dir: str
) -> StreamJob:
    """Call ``start_job(*streams, settings)`` with backfill settings, writing outputs under ``job_dir``."""
    streams = [replay.stream() for replay in replays]
    settings = StreamSettings(
        output=f"{job_dir}/output",
        checkpoint=f"{job_dir}/checkpoint",
        trigger_seconds=0,
        idle_seconds=None,
        disorder_seconds=max(replay.disorder_seconds for replay in replays),
        window_block=BACKFILL_BLOCK_WINDOWS,
    )
    state_conf = {
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(streams[0])),
    }
    with temporary_settings(replays[0].spark, state_conf):
        return start_job(*streams, settings)


def run_replay(
    start_job: Callable[..., StreamJob], replays: Sequence[Replay], job_dir: str
) -> DataFrame:
    """Replay the logs through a job to completion and return its result."""
    with start_replay(start_job, replays, job_dir) as job:
        job.drain()
        while any([replay.release() for replay in replays]):
            job.drain()
        job.finish()
    return job.result()
