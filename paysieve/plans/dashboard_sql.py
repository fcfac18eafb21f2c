"""DuckDB reference SQL for :mod:`paysieve.plans.dashboard`."""

from paysieve.plans.common_sql import (
    DELIVERIES,
    FEATURE_LIST,
    FEEDBACK,
    LATEST_INPUTS,
    to_decimal,
    to_exact_decimal,
    finite_or_null,
    time_label,
    time_slot,
    to_double,
)

_RECENT_VIEW = f"""(SELECT row_number() OVER (ORDER BY scored_at DESC, feedback_id DESC) AS place, transaction_id,
    {finite_or_null("amount")} AS amount, is_fraud, {finite_or_null("fraud_score")} AS fraud_score,
    {time_label("scored_at")} AS time_label
FROM {FEEDBACK} QUALIFY place <= 100)"""

_SEARCH_PROJECTION = "seq, transaction_id, user_id, amount, merchant_id, ip_address FROM card_transactions"

LIVE_FEED = f"""
SELECT CAST(place AS INTEGER) AS feed_rank, * EXCLUDE (place), count(*) OVER () AS view_rows
FROM {_RECENT_VIEW} QUALIFY place <= 50
"""

FRAUD_FEED = f"""
SELECT CAST(row_number() OVER (ORDER BY place) AS INTEGER) AS feed_rank, * EXCLUDE (place, is_fraud)
FROM {_RECENT_VIEW} WHERE is_fraud = 1 QUALIFY feed_rank <= 50
"""

PRIORITY_ALERTS = f"""
SELECT transaction_id, CAST(row_number() OVER (ORDER BY feedback_id DESC) AS INTEGER) AS alert_rank,
    amount, fraud_score, scored_at
FROM {FEEDBACK} WHERE is_fraud = 1 AND isfinite(amount) AND amount > 50000 QUALIFY alert_rank <= 1000
"""

USER_TIMELINES = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, seq DESC) AS timeline_rank,
    seq, transaction_id, event_time, amount, merchant_id
FROM {DELIVERIES} WHERE user_id IS NOT NULL
"""

SAVED_SEARCHES = f"""
SELECT 'merchant' AS search_name, {_SEARCH_PROJECTION} WHERE merchant_id = 'M_012'
UNION ALL
SELECT 'amount_range', {_SEARCH_PROJECTION} WHERE amount >= 9000 AND amount < 10000
UNION ALL
SELECT 'ip_pattern', {_SEARCH_PROJECTION} WHERE regexp_full_match(ip_address, '(192[.]0[.]2|198[.]51[.]100)[.][0-9]{{1,3}}')
"""

TRIMMED_FEATURE_LOG = f"SELECT transaction_id, seq, {FEATURE_LIST} FROM {LATEST_INPUTS} ORDER BY seq DESC LIMIT 1000"

FLAGGED_FEATURES = f"""
SELECT transaction_id, seq IS NOT NULL AS is_found, seq AS log_seq, {FEATURE_LIST}
FROM (SELECT transaction_id FROM feedback_labels WHERE is_fraud = 1) LEFT JOIN {LATEST_INPUTS} USING (transaction_id)
"""

AMOUNT_DRIFT = f"""
SELECT {time_slot("arrived_at")} AS batch_start, count(*) AS tx_count,
    {to_double(f"sum({to_decimal(to_exact_decimal('amount'), 2)})")} / tx_count AS current_mean,
    abs(current_mean - 50) / 50 AS drift_score,
    CASE WHEN drift_score > 1 THEN 'DRIFT_CRITICAL' WHEN drift_score > 0.5 THEN 'DRIFT_WARNING' ELSE 'OK' END AS status
FROM {DELIVERIES} WHERE isfinite(amount) GROUP BY batch_start
"""

VERDICT_TOTALS = f"""
SELECT *, CAST(sum(total_count) OVER so_far AS BIGINT) AS running_total,
    CAST(sum(fraud_count) OVER so_far AS BIGINT) AS running_fraud,
    CAST(sum(clean_count) OVER so_far AS BIGINT) AS running_clean
FROM (
    SELECT scored_at, count(*) AS total_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
        total_count - fraud_count AS clean_count
    FROM {FEEDBACK} GROUP BY scored_at
) WINDOW so_far AS (ORDER BY scored_at)
"""
