"""DuckDB SQL equivalents of the queries in :mod:`paysieve.plans.scoring`."""

from paysieve.plans.common_sql import (
    DELIVERIES,
    FEATURE_LIST,
    LATEST_MODEL_VERSION,
    ON_TIME_DELIVERIES,
    TREE_SCORE_CTES,
    to_exact_decimal,
    explode_open_windows,
    time_slot,
    to_double,
    to_utc,
)
from paysieve.plans.entities_sql import with_center_distance, with_entity_risks
from paysieve.plans.features_sql import payments_with_velocity, build_serving_inputs
from paysieve.plans.ingest_sql import HYDRATED_NOTICES, PARSED_PAYLOADS
from paysieve.plans.models_sql import CONTRIBUTION_CTES, LARGEST_CONTRIBUTIONS

_VERDICT_COLUMNS = "fraud_score, is_fraud, fraud_reason"


def _build_verdict_ctes(
    velocity_relation: str, scope_expr: str, case_id_expr: str, order_by: str = ""
) -> str:
    return f"""WITH RECURSIVE to_score AS MATERIALIZED (
        SELECT *, {case_id_expr} AS case_id, {LATEST_MODEL_VERSION} AS model_version
        FROM {with_center_distance(with_entity_risks(build_serving_inputs(velocity_relation), scope_expr, order_by))}
    ), {TREE_SCORE_CTES}, verdicts AS (
        SELECT *, concat_ws(', ',
            if(fraud_score > 0.5, 'Model Flagged', NULL),
            if(distance_km > 20000, 'Impossible Travel (' || CAST(floor(distance_km) AS BIGINT) || 'km)', NULL),
            if(ring_reason <> '', 'Entity Risk (' || ring_reason || ')', NULL),
            if(risky_merchant = 1, 'High Risk Merchant', NULL)) AS fraud_reason,
            CAST(fraud_reason <> '' AS INTEGER) AS is_fraud
        FROM to_score LEFT JOIN scores USING (case_id)
    )"""


def _build_payment_verdict_ctes(deliveries: str) -> str:
    return _build_verdict_ctes(
        payments_with_velocity(deliveries), time_slot("event_time"), "seq"
    )


HYBRID_VERDICTS = f"""
{_build_payment_verdict_ctes(DELIVERIES)}
SELECT transaction_id, user_id, amount, event_time, {_VERDICT_COLUMNS}, lat, lon, ip_address, distance_km FROM verdicts
"""

FLAGGED_PAYMENT_CONTRIBUTIONS = f"""
{_build_payment_verdict_ctes(DELIVERIES)},
to_explain AS (SELECT transaction_id, seq, {FEATURE_LIST} FROM verdicts WHERE fraud_score > 0.5),
{CONTRIBUTION_CTES}
{LARGEST_CONTRIBUTIONS}
"""

RECENT_VERDICTS = f"""
{_build_payment_verdict_ctes(DELIVERIES)}
SELECT transaction_id, CAST(row_number() OVER (ORDER BY event_time DESC, transaction_id) AS INTEGER) AS feed_rank,
    user_id, amount, event_time, is_fraud, fraud_reason, lat, lon, ip_address, distance_km
FROM verdicts QUALIFY feed_rank <= 100
"""

USER_SUMMARY = f"""
{_build_payment_verdict_ctes(DELIVERIES)}
SELECT user_id, count(*) AS total_transactions, {to_double(f"sum({to_exact_decimal('amount')})")} AS total_amount,
    total_amount / total_transactions AS avg_amount, count(*) FILTER (is_fraud = 1) AS fraud_count
FROM verdicts GROUP BY user_id
"""

ON_TIME_VERDICTS = f"""
{_build_payment_verdict_ctes(ON_TIME_DELIVERIES)}
SELECT transaction_id, user_id, amount, event_time, {_VERDICT_COLUMNS} FROM verdicts
"""

_POINT_IN_TIME_VELOCITY = f"""(
    WITH paid AS (SELECT * EXCLUDE (payments_1h, amount_last_1h) FROM {payments_with_velocity(ON_TIME_DELIVERIES)})
    SELECT paid.*, count(*) AS payments_1h, {to_double(f"sum({to_exact_decimal('past.amount')})")} AS amount_last_1h
    FROM paid JOIN paid AS past ON past.user_id = paid.user_id AND past.seq <= paid.seq
        AND epoch_us(paid.event_time) - epoch_us(past.event_time) BETWEEN 0 AND 3599999999
    GROUP BY ALL)"""

VERDICTS_ON_ARRIVAL = f"""
{_build_verdict_ctes(_POINT_IN_TIME_VELOCITY, time_slot("event_time"), "seq", "ORDER BY seq")}
SELECT transaction_id, seq, user_id, amount, payments_1h AS tx_count_1h, amount_last_1h, {_VERDICT_COLUMNS} FROM verdicts
"""

EDITED_TRANSACTION_LOOKUPS = f"""
SELECT transaction_id, user_id IS NOT NULL AS is_found, user_id, amount, event_time, {_VERDICT_COLUMNS},
    total_transactions, total_amount, avg_amount, fraud_count
FROM (SELECT DISTINCT transaction_id FROM feedback_edits WHERE transaction_id IS NOT NULL)
LEFT JOIN ({HYBRID_VERDICTS}) USING (transaction_id) LEFT JOIN ({USER_SUMMARY}) USING (user_id)
"""

SHADOW_VERDICTS = f"""
{_build_payment_verdict_ctes(ON_TIME_DELIVERIES)}
SELECT transaction_id, user_id, amount, fraud_score, 0 AS is_fraud, verdicts.is_fraud AS would_flag,
    concat('SHADOW', if(verdicts.is_fraud = 1, ':', ''), if(fraud_score > 0.5, 'Model', ''),
        if(distance_km > 20000, '|Travel', ''), if(ring_reason <> '', '|Ring', '')) AS fraud_reason
FROM verdicts
"""

_NOTICE_WINDOWS = f"""(
    WITH announced AS MATERIALIZED (
        SELECT notice.seq, {to_utc("arrived_at")} AS arrived_at, payload.transaction_id, user_id, amount, event_time,
            lat, lon, ip_address, device_id, merchant_id, {to_exact_decimal("amount")} AS money
        FROM ({HYDRATED_NOTICES}) notice
        JOIN ready_notices ON ready_notices.seq = notice.seq
        JOIN ({PARSED_PAYLOADS}) payload ON payload.seq = notice.payload_seq
        WHERE user_id IS NOT NULL AND amount IS NOT NULL AND event_time IS NOT NULL
    )
    SELECT * FROM (
        SELECT window_start, count(*) AS payments_1h, {to_double("sum(money)")} AS amount_last_1h, max(seq) AS seq
        FROM {explode_open_windows("announced")} GROUP BY window_start, user_id
    ) JOIN announced USING (seq))"""

WINDOW_VERDICTS = f"""
{_build_verdict_ctes(_NOTICE_WINDOWS, "window_start", "row_number() OVER (ORDER BY window_start, user_id)")}
SELECT window_start, user_id, transaction_id, amount, payments_1h AS tx_count_1h, amount_last_1h, {_VERDICT_COLUMNS}
FROM verdicts
"""
