"""DuckDB SQL reference queries for :mod:`paysieve.plans.features`."""

from paysieve.plans.common_sql import (
    CALENDAR_COLUMNS,
    DELIVERIES,
    FEATURE_LIST,
    HISTORY,
    SPLIT_HISTORY,
    to_exact_decimal,
    finite_or_null,
    look_back,
    spend,
    to_double,
)
from paysieve.schemas import FEATURES

_ZERO_FILLED_FEATURES = ", ".join(
    f"CAST(coalesce({name}, 0) AS DOUBLE) AS {name}" for name in FEATURES
)
_DEVIATION_COLUMNS = """(amount - user_amount_mean) / (user_amount_std + 1e-6) AS amount_z_score,
    amount / nullif(user_amount_mean + 1e-6, 0) AS avg_diff_ratio"""


def _build_user_profiles(relation: str) -> str:
    return f"""SELECT user_id, count({finite_or_null("amount")}) AS amount_count,
        {to_double(f"sum({to_exact_decimal('amount')})")} / amount_count AS user_amount_mean,
        stddev_samp({finite_or_null("amount")}) AS user_amount_std
    FROM {relation} WHERE user_id IS NOT NULL GROUP BY user_id"""


def _build_terminal_rates(relation: str) -> str:
    return f"""SELECT terminal_id, count(*) AS tx_count, count(target_fraud) AS labelled_count,
        coalesce(avg(target_fraud), 0) AS terminal_fraud_rate
    FROM {relation} WHERE terminal_id IS NOT NULL GROUP BY terminal_id"""


def _build_model_inputs(velocity_columns: str, fit_relation: str) -> str:
    return f"""WITH history AS {SPLIT_HISTORY}, described AS (
        SELECT *, {CALENDAR_COLUMNS}, {_DEVIATION_COLUMNS}, amount * tx_count_1h AS amount_x_tx_count
        FROM history
        LEFT JOIN (SELECT row_no, {velocity_columns} FROM history WHERE user_id IS NOT NULL) USING (row_no)
        LEFT JOIN ({_build_user_profiles(fit_relation)}) USING (user_id)
        LEFT JOIN ({_build_terminal_rates(fit_relation)}) USING (terminal_id))"""


def payments_with_velocity(deliveries: str) -> str:
    """Build a subquery that keeps the first valid delivery per transaction ID and adds one-hour velocity features."""
    return f"""(SELECT *, {look_back("count(*)", 1)} AS payments_1h, {spend(1)} AS amount_last_1h FROM (
        SELECT * FROM {deliveries}
        WHERE transaction_id <> '' AND user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount)
        QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)))"""


def build_serving_inputs(relation: str) -> str:
    """Build a subquery that adds serving features to a relation with ``payments_1h`` and ``amount_last_1h``."""
    return f"""(SELECT * EXCLUDE (usual), {CALENDAR_COLUMNS}, CAST(payments_1h AS DOUBLE) AS tx_count_1h,
        24 * tx_count_1h AS tx_count_24h, coalesce(usual, 100) AS user_amount_mean,
        user_amount_mean / 2 AS user_amount_std,
        (amount - user_amount_mean) / nullif(user_amount_std + 1e-6, 0) AS amount_z_score,
        amount / nullif(user_amount_mean, 0) AS avg_diff_ratio, CAST(0.05 AS DOUBLE) AS terminal_fraud_rate,
        amount * tx_count_1h AS amount_x_tx_count
    FROM {relation}
    LEFT JOIN (SELECT user_id, user_amount_mean AS usual FROM ({_build_user_profiles("labelled_history")})) USING (user_id))"""


CALENDAR_FEATURES = f"""
SELECT row_no, event_time, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
    CAST(day_of_week AS INTEGER) AS day_of_week, CAST(is_weekend AS INTEGER) AS is_weekend,
    CAST(hour_of_day BETWEEN 1 AND 5 AS INTEGER) AS is_high_risk_hr, hour_sin, hour_cos
FROM (SELECT *, {CALENDAR_COLUMNS} FROM {HISTORY})
"""

USER_PROFILES = _build_user_profiles("labelled_history")

TERMINAL_FRAUD_RATES = _build_terminal_rates("labelled_history")

DEVIATION_FEATURES = f"""
SELECT row_no, user_id, user_amount_mean, user_amount_std, {_DEVIATION_COLUMNS}
FROM (SELECT row_no, user_id, {finite_or_null("amount")} AS amount FROM labelled_history)
LEFT JOIN ({USER_PROFILES}) USING (user_id)
"""

_RUNNING_WINDOW = "OVER (PARTITION BY user_id ORDER BY event_time, row_no)"
_RUNNING_AMOUNT = f"CASE WHEN amount IS NOT NULL THEN {to_double(f'''sum({to_exact_decimal('amount')}) {_RUNNING_WINDOW}''')} END"

RUNNING_VELOCITY = f"""
SELECT row_no, user_id, count(*) {_RUNNING_WINDOW} AS running_count, {_RUNNING_AMOUNT} AS running_amount,
    amount * running_count AS amount_x_tx_count
FROM {SPLIT_HISTORY} WHERE user_id IS NOT NULL
"""

MERGED_FEATURE_TABLES = f"""
SELECT * FROM (SELECT row_no, transaction_id, user_id, amount, target_fraud FROM labelled_history)
LEFT JOIN ({CALENDAR_FEATURES}) USING (row_no)
LEFT JOIN (SELECT * EXCLUDE (user_id) FROM ({DEVIATION_FEATURES})) USING (row_no)
LEFT JOIN (SELECT * EXCLUDE (user_id) FROM ({RUNNING_VELOCITY})) USING (row_no)
"""

_RUNNING_VELOCITY_COLUMNS = f"count(*) {_RUNNING_WINDOW} AS tx_count_1h, tx_count_1h AS tx_count_24h, {_RUNNING_AMOUNT} AS amount_last_1h"

TRAINING_FEATURES = f"""
{_build_model_inputs(_RUNNING_VELOCITY_COLUMNS, "history")}
SELECT row_no, {_ZERO_FILLED_FEATURES}, coalesce(target_fraud, 0) AS target_fraud FROM described
"""

_TRAILING_VELOCITY_COLUMNS = f"""{look_back("count(*)", 1, tiebreak="row_no")} AS tx_count_1h,
    {look_back("count(*)", 24, tiebreak="row_no")} AS tx_count_24h, {spend(1, "row_no")} AS amount_last_1h"""

TRAILING_FEATURES = f"""
{_build_model_inputs(_TRAILING_VELOCITY_COLUMNS, "(SELECT * FROM history WHERE is_train)")}
SELECT row_no, is_train, {_ZERO_FILLED_FEATURES}, coalesce(target_fraud, 0) AS target_fraud FROM described
"""

SERVING_FEATURES = f"""
SELECT transaction_id, user_id, {FEATURE_LIST} FROM {build_serving_inputs(payments_with_velocity(DELIVERIES))}
"""
