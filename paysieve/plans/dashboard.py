"""Feeds, alerts, lookups, health and totals for the dashboard and for investigators."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.sealing import SealingKeys
from paysieve.operators import monitoring, views
from paysieve.operators.messages import decode_messages, filter_rejected_messages
from paysieve.plans.common import SAMPLE_KEYS, resolve_output_dir, run_stream_replay
from paysieve.sources.outputs import Snapshot
from paysieve.sources.tables import read_table
from paysieve.streaming.monitoring import start_drift_monitor, start_verdict_totals

_SEARCH_COLUMNS = (
    "seq",
    "transaction_id",
    "user_id",
    "amount",
    "merchant_id",
    "ip_address",
)


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 newest stored verdicts, with the row count of the underlying view."""
    feed = views.build_live_feed(read_table(spark, data_dir, "feedback_labels"))
    return feed.select(
        "feed_rank",
        "transaction_id",
        "amount",
        "is_fraud",
        "fraud_score",
        "time_label",
        "view_rows",
    )


def fraud_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest flagged verdicts among the 100 most recent verdicts."""
    feed = views.build_fraud_feed(read_table(spark, data_dir, "feedback_labels"))
    return feed.select(
        "feed_rank", "transaction_id", "amount", "fraud_score", "time_label"
    )


def priority_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the last 1000 flagged payments above 50,000."""
    verdicts = read_table(spark, data_dir, "feedback_labels").drop("features_json")
    snapshot = Snapshot(spark, f"{resolve_output_dir(spark, out_dir)}/alerts", "json")
    alerts = snapshot.merge(
        verdicts, partial(views.priority_alerts, arrival=["feedback_id"])
    )
    return alerts.select(
        "transaction_id", "alert_rank", "amount", "fraud_score", "scored_at"
    )


def system_summary(
    spark: SparkSession, data_dir: str, keys: SealingKeys = SAMPLE_KEYS
) -> DataFrame:
    """Return one row with the latest drift status, the verdict totals and the rejected message count."""
    decoded = decode_messages(
        read_table(spark, data_dir, "sealed_messages"), keys, ["transaction_id"]
    )
    return monitoring.system_summary(
        read_table(spark, data_dir, "feedback_labels"),
        filter_rejected_messages(decoded),
    )


def user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's payments, ranked newest first."""
    ranked = views.build_user_timelines(
        read_table(spark, data_dir, "card_transactions")
    )
    return ranked.select(
        "user_id",
        "timeline_rank",
        "seq",
        "transaction_id",
        "event_time",
        "amount",
        "merchant_id",
    )


def saved_searches() -> dict[str, Column]:
    """Return the default search conditions: one merchant, amounts just below 10,000, and two IP subnets."""
    return {
        "merchant": F.col("merchant_id") == "M_012",
        "amount_range": (F.col("amount") >= 9000) & (F.col("amount") < 10_000),
        "ip_pattern": F.col("ip_address").rlike(
            r"\A(192\.0\.2|198\.51\.100)\.\d{1,3}\z"
        ),
    }


def search_transactions(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, Column] | None = None,
    columns: Sequence[str] = _SEARCH_COLUMNS,
) -> DataFrame:
    """Return the payments that match each named condition. ``conditions`` defaults to :func:`saved_searches`."""
    return views.search(
        read_table(spark, data_dir, "card_transactions"),
        conditions or saved_searches(),
        columns,
    )


def trim_feature_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the feature log, trimmed to the latest version of the last 1000 transactions."""
    snapshot = Snapshot(
        spark, f"{resolve_output_dir(spark, out_dir)}/feature_log", "json"
    )
    return snapshot.merge(
        read_table(spark, data_dir, "feature_log"), views.trim_feature_log
    )


def flagged_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged features for each flagged transaction."""
    flagged = views.filter_flagged(read_table(spark, data_dir, "feedback_labels"))
    return views.look_up_features(flagged, read_table(spark, data_dir, "feature_log"))


def amount_drift_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the payment stream's mean amount and drift status per ten-second window."""
    log = read_table(spark, data_dir, "card_transactions").select(
        "seq", "amount", "arrived_at"
    )
    return run_stream_replay(log, start_drift_monitor, out_dir)


def verdict_totals_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the total, flagged and clean payment counts per scoring batch, with their running totals."""
    log = read_table(spark, data_dir, "feedback_labels").select(
        "feedback_id", "is_fraud", "scored_at"
    )
    return run_stream_replay(log, start_verdict_totals, out_dir, order="feedback_id")
