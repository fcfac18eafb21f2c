"""A cache that holds decrypted payloads only until they are consumed, replaced or expired, and logs each eviction.

The job avoids streaming state, which would leave plaintext in checkpoints. Each micro-batch publishes a new snapshot
with the events that the next batch still needs, and deletes the previous version. The work per batch is therefore
bounded by the last five minutes of traffic, however long the job has run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import has_text, null_as_false
from paysieve.functions.times import MICROS, add_seconds
from paysieve.operators import hydration, messages
from paysieve.operators.messages import CACHE_TTL_SECONDS
from paysieve.operators.relational import union_all
from paysieve.session import cached, create_empty_df, create_literal_df
from paysieve.sources.outputs import Snapshot
from paysieve.streaming.clock import Intake, has_ended
from paysieve.streaming.job import StreamJob, StreamSettings, for_each_batch

_EVENT_SCHEMA = "seq bigint, cache_key string, arrived_at timestamp, is_notice boolean, payload string"
_CLOCK_SCHEMA = "is_notice boolean, clock bigint, has_ended boolean"
_REMOVAL_SCHEMA = "seq bigint, cache_key string, fate string, removed_at timestamp"


def start_payload_cache(
    writes: DataFrame, notices: DataFrame, settings: StreamSettings
) -> StreamJob:
    """Maintain the ``cache`` table and log every eviction, without its payload, in ``removals``.

    Each ``cache`` snapshot contains ``live``, with at most one payload per key as of the joint watermark of both
    streams; ``recent``, with events after the watermark and, without payloads, those shortly before; and ``clocks``.
    The job's result has one row per write, with its outcome in ``fate`` and, if that is ``live``, its payload.
    """
    spark = writes.sparkSession
    cache = Snapshot(spark, f"{settings.output}/cache", keep=1)
    removal_log = settings.log(spark, "removals")
    due_at = add_seconds("arrived_at", 1)
    intakes = {
        False: Intake(
            writes.withColumnRenamed("stored_at", "arrived_at"),
            settings,
            _select_payloads,
            due_at,
            suffix="_writes",
        ),
        True: Intake(
            notices, settings, _parse_valid_notices, due_at, suffix="_notices"
        ),
    }
    events_df = union_all(
        *(
            intake.with_ticks.withColumn("is_notice", F.lit(is_notice))
            for is_notice, intake in intakes.items()
        )
    )

    def read_cache_table(name: str, schema: str) -> DataFrame:
        if cache.version() is None:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(f"{cache.folder()}/{name}")

    def update_cache(batch_df: DataFrame, batch_id: int) -> None:
        if cache.version() == batch_id:
            return
        is_end_marker = has_ended(F.col("clock"))
        ticks_df = batch_df.filter("clock IS NOT NULL").select(
            "is_notice", F.when(~is_end_marker, F.col("clock")), is_end_marker
        )
        by_stream = (
            read_cache_table("clocks", _CLOCK_SCHEMA)
            .union(ticks_df)
            .groupBy("is_notice")
        )
        clocks = by_stream.agg(F.max("clock"), F.max("has_ended")).collect()
        watermark = F.timestamp_micros(F.lit(_get_joint_watermark(clocks, settings)))
        previous_df = read_cache_table("live", _EVENT_SCHEMA).union(
            read_cache_table("recent", _EVENT_SCHEMA)
        )
        combined_df = (
            batch_df.filter("clock IS NULL")
            .select(*previous_df.columns)
            .union(previous_df)
        )

        with cached(_with_write_outcomes(combined_df)) as outcomes_df:
            is_replaced_on_arrival = (F.col("fate") == "replaced") & (
                F.col("removed_at") == F.col("arrived_at")
            )
            is_evicted = null_as_false(
                (F.col("removed_at") <= watermark) | is_replaced_on_arrival
            )
            has_payload = F.col("payload").isNotNull()
            newly_evicted_df = outcomes_df.filter(is_evicted & has_payload)
            removal_log.append(
                newly_evicted_df.select("seq", "cache_key", "fate", "removed_at"),
                batch_id,
            )
            redacted_df = outcomes_df.withColumn(
                "payload", F.when(~is_evicted, F.col("payload"))
            ).select(*previous_df.columns)
            is_live = has_payload & (F.col("arrived_at") <= watermark)
            is_recent = add_seconds("arrived_at", CACHE_TTL_SECONDS) > watermark
            with cache.publishing(batch_id) as snapshot_dir:
                redacted_df.filter(is_live).write.parquet(f"{snapshot_dir}/live")
                redacted_df.filter(~is_live & is_recent).write.parquet(
                    f"{snapshot_dir}/recent"
                )
                create_literal_df(spark, clocks, _CLOCK_SCHEMA).write.parquet(
                    f"{snapshot_dir}/clocks"
                )

    def read_result() -> DataFrame:
        live_df = read_cache_table("live", _EVENT_SCHEMA).select(
            "seq", "cache_key", F.lit("live").alias("fate"), "payload"
        )
        return union_all(removal_log.read(_REMOVAL_SCHEMA), live_df)

    job = StreamJob(
        [
            for_each_batch(
                events_df, intakes[True].later_settings, "cache", update_cache
            )
        ],
        read_result,
    )
    return intakes[False].start(intakes[True].start(job))


def _select_payloads(writes: DataFrame) -> DataFrame:
    return writes.select(
        "seq",
        "cache_key",
        "arrived_at",
        F.coalesce("payload", F.lit("")).alias("payload"),
    )


def _parse_valid_notices(notices: DataFrame) -> DataFrame:
    return (
        messages.parse_notices(notices)
        .filter(has_text("transaction_id"))
        .drop("transaction_id")
    )


def _get_joint_watermark(
    clocks: list[tuple[bool, int | None, bool]], settings: StreamSettings
) -> int:
    """Return the minimum watermark of the active streams in microseconds, or the last event time once both end."""
    if len(clocks) < 2:
        return 0
    active_watermarks = [
        clock - (settings.disorder_seconds + 1) * MICROS
        for _, clock, ended in clocks
        if not ended
    ]
    return (
        min(active_watermarks)
        if active_watermarks
        else max(clock or 0 for _, clock, _ in clocks)
    )


def _with_write_outcomes(events_df: DataFrame) -> DataFrame:
    writes = events_df.filter("NOT is_notice")
    notices = events_df.filter("is_notice")
    evictions_df = hydration.compute_write_evictions(
        notices.select(
            "seq", "arrived_at", "cache_key", F.col("cache_key").alias("transaction_id")
        ),
        writes.withColumnRenamed("arrived_at", "stored_at"),
    )
    return union_all(writes.join(evictions_df, "seq"), notices)
