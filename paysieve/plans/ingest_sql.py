"""DuckDB SQL reference queries for :mod:`paysieve.plans.ingest`. DuckDB cannot decode the encrypted messages."""

from paysieve.plans.common_sql import (
    DELIVERIES,
    HISTORY,
    json_field,
    parse_json_object,
    explode_open_windows,
    parse_timestamp,
    time_label,
    to_utc,
)
from paysieve.schemas import PAYLOAD_FIELDS

_PAYLOAD_COLUMNS = ", ".join(
    (
        f"{parse_timestamp(json_field('body', key, data_type))} AS event_time"
        if key == "timestamp"
        else f"{json_field('body', key, data_type)} AS {key.lower()}"
    )
    for key, data_type in PAYLOAD_FIELDS.items()
)

_NOTICES = f"""(SELECT seq, {to_utc("arrived_at")} AS arrived_at,
    nullif({json_field(parse_json_object("notice"), "transaction_id", "string")}, '') AS transaction_id FROM ready_notices)"""

_CACHE_WRITES = f"(SELECT seq AS write_seq, cache_key, payload, {to_utc('stored_at')} AS stored_at FROM cached_payloads)"

PARSED_PAYLOADS = f"""
SELECT seq, body IS NOT NULL AS is_valid, {_PAYLOAD_COLUMNS}
FROM (SELECT seq, {parse_json_object("payload")} AS body FROM cached_payloads)
"""

FIRST_AND_LAST_DELIVERIES = f"""
SELECT transaction_id, count(*) AS deliveries, min(seq) AS first_seq, first(user_id ORDER BY seq) AS user_id,
    first(event_time ORDER BY seq) AS event_time, first(amount ORDER BY seq) AS first_amount, max(seq) AS last_seq,
    last(amount ORDER BY seq) AS last_amount, last(arrived_at ORDER BY seq) AS last_arrived_at
FROM {DELIVERIES} WHERE transaction_id <> '' GROUP BY transaction_id
"""

HYDRATED_NOTICES = f"""
WITH found AS (
    SELECT *, arrived_at >= stored_at + INTERVAL 300 SECOND AS is_expired
    FROM {_NOTICES} LEFT JOIN {_CACHE_WRITES} ON cache_key = 'tx:' || transaction_id AND stored_at <= arrived_at
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY write_seq DESC) = 1
), judged AS (
    SELECT *, CASE WHEN transaction_id IS NULL THEN 'bad_notice' WHEN write_seq IS NULL THEN 'missing'
        WHEN is_expired THEN 'expired' WHEN seq > min(seq) OVER (PARTITION BY write_seq, is_expired) THEN 'purged'
        ELSE 'hydrated' END AS status
    FROM found
)
SELECT seq, transaction_id, status, if(status = 'hydrated', write_seq, NULL) AS payload_seq,
    if(status = 'hydrated', payload, NULL) AS payload
FROM judged
"""

WRITE_EVICTIONS = f"""
WITH used AS (
    SELECT payload_seq AS write_seq, arrived_at AS purged_at FROM ({HYDRATED_NOTICES}) JOIN {_NOTICES} USING (seq)
), followed AS (
    SELECT *, stored_at + INTERVAL 300 SECOND AS expired_at, min(stored_at) OVER (PARTITION BY cache_key
        ORDER BY write_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS successor_at
    FROM {_CACHE_WRITES}
), timed AS (
    SELECT *, least(purged_at, expired_at, if(successor_at < stored_at, stored_at, successor_at)) AS ends_at,
        ends_at > greatest((SELECT max(stored_at) FROM followed), (SELECT max(arrived_at) FROM {_NOTICES})) AS is_live
    FROM followed LEFT JOIN used USING (write_seq)
)
SELECT write_seq AS seq, cache_key, CASE WHEN is_live THEN 'live' WHEN ends_at = purged_at THEN 'purged'
    WHEN ends_at = expired_at THEN 'expired' ELSE 'replaced' END AS fate,
    if(is_live, NULL, ends_at) AS removed_at, if(is_live, payload, NULL) AS payload
FROM timed
"""

LIVE_PAYLOADS = f"""
SELECT seq, transaction_id, write_seq AS payload_seq, payload,
    (epoch_us(arrived_at) - epoch_us(stored_at)) / 1e6 AS wait_seconds
FROM {_NOTICES} JOIN {_CACHE_WRITES} ON cache_key = 'tx:' || transaction_id
WHERE stored_at <= arrived_at AND arrived_at < stored_at + INTERVAL 300 SECOND
QUALIFY write_seq = max(write_seq) OVER (PARTITION BY seq)
"""

PASSED_DELIVERIES = f"""
SELECT seq, transaction_id, user_id, amount, arrived_at FROM {DELIVERIES} WHERE transaction_id <> ''
QUALIFY coalesce(
    arrived_at >= lag(arrived_at) OVER (PARTITION BY transaction_id ORDER BY seq) + INTERVAL 300 SECOND, true)
"""

HEURISTIC_ALERTS = f"""
WITH messages AS MATERIALIZED (
    SELECT seq, user_id, transaction_id, amount, event_time, stored_at AS arrived_at
    FROM ({PARSED_PAYLOADS}) JOIN {_CACHE_WRITES} ON seq = write_seq WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start, user_id, transaction_id, amount, event_time, tx_count_1h
FROM (
    SELECT window_start, count(*) AS tx_count_1h, max(seq) AS seq
    FROM {explode_open_windows("messages")} GROUP BY window_start, user_id
) JOIN messages USING (seq)
WHERE amount > 10000 OR (hour(event_time) BETWEEN 1 AND 5 AND tx_count_1h > 5)
"""

LOADED_HISTORY = f"""
SELECT row_no, nullif(transaction_id, '') AS transaction_id, user_id, amount, terminal_id, target_fraud, event_time,
    date_trunc('hour', event_time) AS hour_bucket, {time_label("event_time")} AS time_label
FROM {HISTORY}
"""
