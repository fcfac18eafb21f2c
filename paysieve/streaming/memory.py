"""Per-key state across micro-batches, maintained by a streaming aggregation in the JVM.

In update mode, an aggregation emits a key's value after the batch, but jobs need the value from before it. Input rows
therefore contribute only nulls, which makes their keys emit without changing state. State updates are written to a
directory that the same query reads, and reach the aggregation in the next batch. Partial aggregation limits key skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import add_seconds, interval_number
from paysieve.operators.relational import last_per_key, union_all
from paysieve.streaming.handover import Handover
from paysieve.streaming.job import (
    StreamJob,
    StreamSettings,
    for_each_batch,
    read_stored_result,
)


def write_to_log_with_state(
    stream: DataFrame,
    settings: StreamSettings,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    key_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    ttl_seconds: int | None = None,
) -> StreamJob:
    """Transform each micro-batch, plus the latest earlier row for each of its keys, and append to the table ``name``.

    Rows restored from state are flagged with ``is_remembered`` and hold ``key_col``, ``order_cols`` and
    ``value_cols``. If ``ttl_seconds`` is set, a row may be evicted from state that long after its ``arrived_at``.
    """
    spark = stream.sparkSession
    columns = [key_col, *order_cols, *value_cols]
    state_handover = Handover(spark, settings, f"{name}-memory", keep=3)
    updates_df = state_handover.stream(stream.select(*columns).schema).withColumn(
        "last", F.struct(*order_cols, *value_cols)
    )
    # Lead with a grouping key that is later dropped, so batches report no sort order; Spark 4.1 fails to cache those that do.
    if ttl_seconds is None:
        by_key = union_all(updates_df, stream.select(key_col)).groupBy(
            F.xxhash64(key_col), key_col
        )
    else:
        by_key = _key_by_time_bucket(
            updates_df, stream.select(*columns), settings, ttl_seconds
        ).groupBy("forget_at", key_col)
    state_df = (
        by_key.agg(F.max("last").alias("last"))
        .filter(F.col("last").isNotNull())
        .select(key_col, "last.*")
    )
    combined_df = union_all(
        stream.withColumn("is_remembered", F.lit(False)),
        state_df.withColumn("is_remembered", F.lit(True)),
    )
    batch_log = settings.log(spark, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows_df = batch_df.filter(~F.col("is_remembered")).select(*columns)
        if not new_rows_df.isEmpty():
            batch_log.append(transform(batch_df), batch_id)
            state_handover.pass_on(
                last_per_key(new_rows_df, [key_col], order_cols), batch_id
            )

    query = for_each_batch(combined_df, settings, name, write_batch, "update")
    return StreamJob(
        [query], lambda: read_stored_result(batch_log, combined_df, transform)
    )


def _key_by_time_bucket(
    updates_df: DataFrame,
    input_df: DataFrame,
    settings: StreamSettings,
    ttl_seconds: int,
) -> DataFrame:
    """Bucket state by arrival time so the watermark can evict it. Each input row looks up every bucket in its range."""
    disorder_seconds = settings.disorder_seconds
    bucket_seconds = settings.pinned(
        input_df.sparkSession, "slot_seconds", ttl_seconds + 2 * disorder_seconds
    )
    bucket_bounds = (
        interval_number(add_seconds("arrived_at", offset), bucket_seconds)
        for offset in (-ttl_seconds - disorder_seconds, disorder_seconds)
    )
    # Keep `slot` non-nullable on both sides, or the state key schema would depend on which side a batch has rows from.
    bucketed_df = union_all(
        updates_df.withColumn(
            "slot", F.coalesce(interval_number("arrived_at", bucket_seconds), F.lit(0))
        ),
        input_df.withColumn("slot", F.explode(F.sequence(*bucket_bounds))),
    )
    watermarked_df = bucketed_df.withWatermark(
        "arrived_at", f"{ttl_seconds + 2 * disorder_seconds} seconds"
    )
    bucket_end = F.timestamp_seconds((F.col("slot") + 1) * bucket_seconds)
    other_cols = (column for column in watermarked_df.columns if column != "arrived_at")
    return watermarked_df.select(
        *other_cols,
        bucket_end.alias(
            "forget_at", metadata=watermarked_df.schema["arrived_at"].metadata
        ),
    )
