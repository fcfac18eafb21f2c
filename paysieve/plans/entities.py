"""Plans for shared device and IP detection, fraud rings, and impossible travel."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import entities, travel
from paysieve.plans.common import run_stream_replay
from paysieve.sources.tables import read_table
from paysieve.streaming import alerts


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def entity_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments with a high-risk merchant, or a device or IP address shared within the same time window."""
    flagged = entities.with_entity_risk(_read_payments(spark, data_dir))
    return flagged.select(
        "seq",
        "shared_device",
        "shared_ip",
        "risky_merchant",
        "is_ring_fraud",
        "ring_reason",
    )


def shared_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices and IP addresses used by more than one user across all payments."""
    return entities.shared_entities(_read_payments(spark, data_dir))


def shared_entities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count for each device and IP address."""
    return entities.approximate_entity_users(_read_payments(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users connected by shared devices or IP addresses to fraud rings."""
    return entities.find_fraud_rings(_read_payments(spark, data_dir))


def ring_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the total amount, device count, IP count and blocklist hits for each fraud ring."""
    return entities.ring_exposure(
        _read_payments(spark, data_dir), read_table(spark, data_dir, "ip_blocklist")
    )


def distance_from_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's distance from the center of the home market."""
    return travel.with_distance_from_center(
        _read_payments(spark, data_dir).select("seq", "lat", "lon")
    )


def travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and speed between each user's consecutive payments."""
    segments = travel.journeys(travel.locations(_read_payments(spark, data_dir)))
    return segments.select(
        "seq",
        "user_id",
        "previous_seq",
        "distance_km",
        "gap_seconds",
        "speed_kmh",
        "is_impossible",
    )


def shared_entity_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream alerts when multiple users share a device or IP address in the same ten-second window."""
    return run_stream_replay(
        _read_payments(spark, data_dir),
        alerts.start_shared_entity_alerts,
        out_dir,
        "arrived_at",
    )


def blocklisted_ip_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all payments, flagging those whose IP address is on the fraud ring blocklist."""
    start_query = partial(
        alerts.start_blocklist_marking,
        blocklist=read_table(spark, data_dir, "ip_blocklist"),
    )
    return run_stream_replay(_read_payments(spark, data_dir), start_query, out_dir)


def travel_alert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream alerts for payments that imply impossible travel from the user's last known location."""
    return run_stream_replay(
        _read_payments(spark, data_dir), alerts.start_travel_alerts, out_dir
    )
