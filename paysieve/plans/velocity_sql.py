"""DuckDB SQL equivalents of the queries in :mod:`paysieve.plans.velocity`."""

from paysieve.plans.common_sql import (
    DELIVERIES,
    ON_TIME_DELIVERIES,
    explode_all_windows,
    to_exact_decimal,
    look_back,
    explode_open_windows,
    spend,
    to_double,
)

_VALID_DELIVERIES = (
    f"(SELECT * FROM {DELIVERIES} WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"
)
_ROLLING_METRIC_COLUMNS = f"""{look_back("count(*)", 1)} AS tx_count_1h, {look_back("count(*)", 24)} AS tx_count_24h,
    {spend(1)} AS amount_last_1h"""
_WITH_DECIMAL_AMOUNT = (
    f"(SELECT *, {to_exact_decimal('amount')} AS money FROM {_VALID_DELIVERIES})"
)
_WINDOW_TOTALS = f"count(*) AS tx_count_1h, {to_double('sum(money)')} AS amount_last_1h"

TRAILING_VELOCITY = f"SELECT seq, user_id, {_ROLLING_METRIC_COLUMNS}, {spend(24)} AS amount_last_24h FROM {_VALID_DELIVERIES}"

ON_TIME_TRAILING_VELOCITY = f"SELECT seq, user_id, event_time, {_ROLLING_METRIC_COLUMNS} FROM {ON_TIME_DELIVERIES}"

SLIDING_VELOCITY = f"""
SELECT window_start, user_id, window_start + INTERVAL 1 HOUR AS window_end, {_WINDOW_TOTALS}
FROM {explode_all_windows(_WITH_DECIMAL_AMOUNT)} GROUP BY window_start, user_id
"""

WINDOW_STATE = f"""
SELECT totals.*, transaction_id, amount, event_time, device_id
FROM (
    SELECT window_start, user_id, {_WINDOW_TOTALS}, max(seq) AS last_seq
    FROM {explode_open_windows(_WITH_DECIMAL_AMOUNT)} GROUP BY window_start, user_id
) totals JOIN {DELIVERIES} ON seq = last_seq
"""

LATE_ARRIVALS = f"""
SELECT *, (epoch_us(watermark_at) - epoch_us(event_time)) / 1e6 AS behind_seconds,
    CAST(len(list_filter(range(1, 61), lambda ahead:
        date_trunc('minute', event_time) + to_minutes(ahead) <= watermark_at)) AS INTEGER) AS windows_lost
FROM (
    SELECT seq, transaction_id, event_time,
        max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE
            AS watermark_at
    FROM {DELIVERIES}
) WHERE event_time < watermark_at
"""
