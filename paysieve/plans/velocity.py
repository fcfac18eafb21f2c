"""Batch and streaming velocity metrics: per-user payment count and spend over trailing and sliding windows."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import windows
from paysieve.operators.look_back import (
    COUNT_1H,
    COUNT_24H,
    SPEND_1H,
    SPEND_24H,
    with_rolling_metrics,
)
from paysieve.plans.common import run_stream_replay
from paysieve.sources.tables import read_table
from paysieve.streaming.velocity import start_trailing_velocity, start_window_state


def trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, compute the user's payment count and spend over the trailing hour and 24 hours."""
    metrics = [COUNT_1H, COUNT_24H, SPEND_1H, SPEND_24H]
    payments = read_table(spark, data_dir, "card_transactions").select(
        "seq", "user_id", "event_time", "amount"
    )
    velocity = with_rolling_metrics(
        payments.dropna(subset=["user_id", "event_time"]), metrics
    )
    return velocity.select("seq", "user_id", *(metric.name for metric in metrics))


def sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's payment count and spend over one-hour windows that slide by one minute."""
    return windows.compute_sliding_velocity(
        read_table(spark, data_dir, "card_transactions")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that arrive behind a one-minute event-time watermark and count the windows they would miss."""
    deliveries = read_table(spark, data_dir, "card_transactions")
    return windows.find_late_arrivals(
        deliveries.select("seq", "transaction_id", "event_time")
    )


def trailing_velocity_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute trailing one-hour and 24-hour metrics for each on-time payment in the stream."""
    payments = read_table(spark, data_dir, "card_transactions")
    velocity = run_stream_replay(
        payments, start_trailing_velocity, out_dir, "arrived_at"
    )
    return velocity.select(
        "seq", "user_id", "event_time", "tx_count_1h", "tx_count_24h", "amount_last_1h"
    )


def window_state_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute payment count, spend and latest values per user and sliding window, allowing one minute of lateness."""
    payments = read_table(spark, data_dir, "card_transactions")
    return run_stream_replay(payments, start_window_state, out_dir, "arrived_at")
