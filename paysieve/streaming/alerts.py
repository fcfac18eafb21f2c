"""Streaming jobs for rule-based alerts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import to_flag
from paysieve.functions.times import is_high_risk_hour
from paysieve.operators import entities, travel, windows
from paysieve.operators.messages import parse_payloads
from paysieve.streaming.clock import DUE, Intake, due_at, is_timely
from paysieve.streaming.job import (
    StreamJob,
    StreamSettings,
    write_to_files,
    write_to_log,
)
from paysieve.streaming.memory import write_to_log_with_state
from paysieve.streaming.velocity import (
    closed_window_runs,
    first_window_closes,
    slot_is_final,
)

logger = logging.getLogger(__name__)

_MAX_LOGGED_ALERTS = 20


def start_heuristic_alerts(
    messages: DataFrame,
    settings: StreamSettings,
    huge_amount: float = 10_000,
    night_count: int = 5,
) -> StreamJob:
    """Read JSON messages ``(seq, payload, arrived_at)`` and write an alert for each suspicious window.

    A user's window is suspicious if its latest payment exceeds ``huge_amount``, or if that payment is made
    at night and the window has more than ``night_count`` payments.
    """
    latest_payment_columns = ["transaction_id", "amount", "event_time"]

    def parse_payments(batch: DataFrame) -> DataFrame:
        parsed = parse_payloads(
            batch, ["transaction_id", "user_id", "amount", "timestamp"]
        )
        return parsed.dropna(subset=["user_id", "event_time"]).select(
            "seq", "user_id", *latest_payment_columns, "arrived_at"
        )

    intake = Intake(messages, settings, parse_payments, first_window_closes())
    window_runs = closed_window_runs(intake.clocked(), settings, latest_payment_columns)

    def build_alerts(batch: DataFrame) -> DataFrame:
        is_night_burst = is_high_risk_hour("event_time") & (
            F.col("tx_count_1h") > night_count
        )
        flagged = windows.explode_runs(batch).filter(
            (F.col("amount") > huge_amount) | is_night_burst
        )
        return flagged.select(
            "window_start",
            "user_id",
            "transaction_id",
            "amount",
            "event_time",
            "tx_count_1h",
        )

    def log_alerts(alerts: DataFrame, batch_id: int) -> None:
        examples = alerts.select("transaction_id", "user_id", "amount").take(
            _MAX_LOGGED_ALERTS
        )
        batch_path = f"{settings.output}/alerts/batch_id={batch_id}"
        logger.info(
            "%d windows flagged; all are in %s, among them %s",
            alerts.count(),
            batch_path,
            examples,
        )

    return intake.start(
        write_to_log(
            window_runs, intake.later_settings, "alerts", build_alerts, log_alerts
        )
    )


def start_shared_entity_alerts(
    payments: DataFrame, settings: StreamSettings
) -> StreamJob:
    """Write an alert for each time slot in which multiple users pay from the same device or IP address.

    Until the slot closes, state is also keyed by user to avoid partition skew from hot keys such as a carrier IP.
    """
    projected = payments.select(
        "seq", "user_id", "event_time", "device_id", "ip_address", "arrived_at"
    )
    intake = Intake(
        projected, settings, lambda batch: batch.filter(is_timely()), slot_is_final()
    )
    entity_events = entities.with_entities(intake.clocked()).withColumn(
        "slot_start", entities.time_slot()
    )
    group_keys = ["slot_start", *entities.ENTITY_KEYS]
    closed_slot_counts = (
        due_at(entity_events, slot_is_final())
        .groupBy(DUE, *group_keys, "user_id")
        .count()
        .drop(DUE)
    )

    def build_alerts(batch: DataFrame) -> DataFrame:
        user_ids = F.sort_array(F.collect_list("user_id")).alias("user_ids")
        entity_stats = batch.groupBy(*group_keys).agg(
            F.count("*").alias("user_count"), user_ids, F.sum("count").alias("tx_count")
        )
        return entity_stats.filter(F.col("user_count") > 1)

    return intake.start(
        write_to_log(closed_slot_counts, intake.later_settings, "alerts", build_alerts)
    )


def start_blocklist_marking(
    payments: DataFrame, settings: StreamSettings, blocklist: DataFrame
) -> StreamJob:
    """Write each payment with ``is_ring_fraud`` and the fraud rings its IP address is blocklisted under."""
    enriched = entities.with_blocklist(payments, blocklist).withColumn(
        "is_ring_fraud", to_flag(F.col("is_blocklisted"))
    )
    columns = ["seq", "transaction_id", "ip_address", "is_ring_fraud", "ring_names"]
    return write_to_files(enriched.select(*columns), settings, "marked")


def start_travel_alerts(
    payments: DataFrame, settings: StreamSettings, max_kmh: float = travel.MAX_SPEED_KMH
) -> StreamJob:
    """Write an alert for each payment that implies impossible travel from the user's last known location.

    Late payments are also checked, but do not overwrite a newer location in state.
    """

    def build_alerts(batch: DataFrame) -> DataFrame:
        impossible_trips = travel.journeys(batch, ["seq"], max_kmh).filter(
            F.col("is_impossible") & ~F.col("is_remembered")
        )
        return impossible_trips.select(
            "seq", "user_id", "previous_seq", "distance_km", "gap_seconds"
        )

    locations = travel.locations(payments)
    return write_to_log_with_state(
        locations,
        settings,
        "alerts",
        build_alerts,
        "user_id",
        ["event_time", "seq"],
        ["lat", "lon"],
    )
