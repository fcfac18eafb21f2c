"""Streaming jobs for drift monitoring, verdict totals and verdict archiving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import sum_money, to_money_cents, is_finite, total
from paysieve.functions.times import floor_time, utc_date
from paysieve.operators.monitoring import (
    DriftPolicy,
    add_up_counts,
    running_verdict_totals,
    verdict_counts,
    with_drift,
)
from paysieve.streaming.job import (
    StreamJob,
    StreamSettings,
    write_to_files,
    write_to_log,
)


def start_drift_monitor(
    payments: DataFrame,
    settings: StreamSettings,
    policy: DriftPolicy = DriftPolicy(),
    interval_seconds: int = 10,
) -> StreamJob:
    """Measure drift in the mean amount per arrival interval, and publish the latest interval as ``latest_health``.

    Each micro-batch writes partial sums to ``amounts``, which are aggregated on read. The job therefore never waits
    for late data, and counts every row however late it is read.
    """
    spark = payments.sparkSession
    amounts_view = settings.view(spark, "latest_amounts", "parquet")
    health_view = settings.view(spark, "latest_health")

    def sum_by_interval(batch_df: DataFrame) -> DataFrame:
        by_interval = batch_df.groupBy(
            floor_time("arrived_at", interval_seconds).alias("batch_start")
        )
        return by_interval.agg(
            F.count("*").alias("tx_count"),
            sum_money(to_money_cents("amount")).alias("spend"),
        )

    def merge_latest_interval(partials_df: DataFrame) -> DataFrame:
        merged_df = partials_df.groupBy("batch_start").agg(
            F.sum("tx_count").alias("tx_count"), sum_money("spend").alias("spend")
        )
        return merged_df.orderBy(F.desc("batch_start")).limit(1)

    def compute_drift(partials_df: DataFrame) -> DataFrame:
        mean = (total("spend") / F.sum("tx_count")).alias("current_mean")
        return with_drift(
            partials_df.groupBy("batch_start").agg(
                F.sum("tx_count").alias("tx_count"), mean
            ),
            policy,
        )

    def publish_health(stored_df: DataFrame, batch_id: int) -> None:
        health_view.publish(
            compute_drift(
                amounts_view.merge(stored_df, merge_latest_interval, batch_id)
            ),
            batch_id,
        )

    sums_job = write_to_log(
        payments.filter(is_finite("amount")),
        settings,
        "amounts",
        sum_by_interval,
        publish_health,
    )
    return StreamJob(sums_job.queries, lambda: compute_drift(sums_job.result()))


def start_verdict_totals(verdicts: DataFrame, settings: StreamSettings) -> StreamJob:
    """Store verdict counts by batch ID, so that replayed batches are not double-counted, and publish ``totals``."""
    totals_view = settings.view(verdicts.sparkSession, "totals")
    counts_job = write_to_log(
        verdicts,
        settings,
        "counts",
        lambda batch_df: batch_df.groupBy("scored_at").agg(*verdict_counts()),
        lambda counts_df, batch_id: totals_view.merge(
            counts_df, add_up_counts, batch_id
        ),
    )
    return StreamJob(
        counts_job.queries, lambda: running_verdict_totals(counts_job.result())
    )


def start_archive(verdicts: DataFrame, settings: StreamSettings) -> StreamJob:
    """Append each verdict exactly once to the Parquet ``archive``, partitioned by the UTC date of ``scored_at``."""
    return write_to_files(
        verdicts.withColumn("archive_date", utc_date("scored_at")),
        settings,
        "archive",
        ["archive_date"],
    )
