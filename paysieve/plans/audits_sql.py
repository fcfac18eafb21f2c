"""DuckDB reference SQL for :mod:`paysieve.plans.audits`."""

from paysieve.plans.common_sql import (
    DELIVERIES,
    HISTORY,
    confusion_counts,
    to_decimal,
    to_exact_decimal,
    look_back,
    parse_timestamp,
    safe_divide,
    time_label,
    to_double,
)

_RULES = {
    "velocity": (
        "batch_velocity > 5",
        "'High velocity (Batch: ' || batch_velocity || ' tx/hr)'",
    ),
    "volume": (
        "hour_sum > 2000",
        "'High aggregate volume (Batch: $' || CAST(hour_sum AS DECIMAL(38, 2)) || '/hr)'",
    ),
    "card_testing": ("amount < 5 AND batch_velocity > 1", "'Possible card testing'"),
    "night": (
        "(hour(event_time) = 23 OR hour(event_time) <= 5) AND (amount > 1000 OR batch_velocity > 2)",
        "'Suspicious activity during high-risk hours'",
    ),
    "limit_avoidance": (
        "amount >= 900 AND amount < 1000",
        "'Max limit avoidance (Structuring)'",
    ),
    "high_value": ("amount > 4500", "'High-value transaction (>$4.5k)'"),
}
_REASONS = ", ".join(
    f"CASE WHEN {condition} THEN {reason} END" for condition, reason in _RULES.values()
)
_RULE_RESULTS = ", ".join(
    f"{{'rule_name': '{name}', 'fires': {condition}}}"
    for name, (condition, _) in _RULES.items()
)
_ROUNDED_AMOUNT = to_decimal(to_exact_decimal("amount"), 2)
_HIT_COLUMNS = "transaction_id, user_id, amount, event_time, batch_velocity, batch_sum, fraud_reason"


def _apply_audit_rules(relation: str, keys: str) -> str:
    return f"""(SELECT *, {to_double("hour_sum")} AS batch_sum, concat_ws(', ', {_REASONS}) AS fraud_reason FROM (
        SELECT *, count(transaction_id) OVER burst AS batch_velocity, coalesce(sum(money) OVER burst, 0) AS hour_sum
        FROM {relation} WHERE event_time IS NOT NULL
        WINDOW burst AS (PARTITION BY {keys}, date_trunc('hour', event_time))))"""


def _round_to_cents(relation: str) -> str:
    return f"(SELECT * REPLACE ({to_double(_ROUNDED_AMOUNT)} AS amount), {_ROUNDED_AMOUNT} AS money FROM {relation})"


def _get_cell(name: str) -> str:
    return f"nullif(cells[list_position(names, '{name}')], '')"


_MISSING_COLUMNS = """coalesce(array_to_string(list_filter(['transaction_id', 'user_id', 'amount', 'timestamp'],
    lambda name: NOT coalesce(list_contains(names, name), false)), ','), '')"""

_UPLOAD_CTES = f"""split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM upload_lines
), uploads AS (
    SELECT *, {_MISSING_COLUMNS} AS missing_columns
    FROM (SELECT upload_id, any_value(cells) FILTER (line_no = 0) AS names FROM split GROUP BY upload_id)
), lines AS (
    SELECT upload_id, line_no, missing_columns = '' AS is_accepted,
        {_get_cell("transaction_id")} AS transaction_id, {_get_cell("user_id")} AS user_id, {_get_cell("notes")} AS notes,
        if(list_contains(names, 'terminal_id'), {_get_cell("terminal_id")}, '0') AS terminal_id,
        CASE WHEN regexp_full_match({_get_cell("amount")}, '-?[0-9]+([.][0-9]+)?') THEN {_get_cell("amount")} END AS digits,
        CAST(digits AS DOUBLE) AS amount, {to_decimal("digits")} AS money, {parse_timestamp(_get_cell("timestamp"))} AS event_time
    FROM split JOIN uploads USING (upload_id) WHERE line_no <> 0 AND line_text <> ''
), cleaned AS (
    SELECT *, CAST(hour(event_time) BETWEEN 1 AND 5 AS INTEGER) AS is_high_risk_hr,
        {to_double("sum(money) OVER own")} / count(money) OVER own AS avg_amount,
        amount / nullif(avg_amount, 0) AS avg_diff_ratio
    FROM lines WHERE is_accepted AND event_time IS NOT NULL WINDOW own AS (PARTITION BY upload_id, user_id)
), hits AS (
    SELECT * FROM {_apply_audit_rules("cleaned", "upload_id, user_id")} WHERE fraud_reason <> ''
    QUALIFY row_number() OVER (PARTITION BY upload_id, transaction_id ORDER BY event_time, line_no) = 1
)"""

RULE_HITS = f"""
SELECT seq, {_HIT_COLUMNS} FROM {_apply_audit_rules(_round_to_cents(DELIVERIES), "user_id")} WHERE fraud_reason <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_time, seq) = 1
"""

HOURLY_BURSTS = f"""
SELECT user_id, date_trunc('hour', event_time) AS hour_bucket, count(transaction_id) AS batch_velocity,
    {to_double("coalesce(sum(money), 0)")} AS batch_sum
FROM {_round_to_cents(DELIVERIES)} WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

RULE_BACKTEST = f"""
WITH firings AS (
    SELECT target_fraud, unnest([{_RULE_RESULTS}, {{'rule_name': 'any', 'fires': fraud_reason <> ''}}], recursive := true)
    FROM {_apply_audit_rules(_round_to_cents(HISTORY), "user_id")}
)
SELECT rule_name, {confusion_counts("coalesce(fires, false)")}, {safe_divide("tp", "tp + fp")} AS precision_score,
    {safe_divide("tp", "tp + fn")} AS recall_score, 5 * fp + 100 * fn AS error_cost
FROM (SELECT unnest({[*_RULES, "any"]}) AS rule_name) LEFT JOIN firings USING (rule_name) GROUP BY rule_name
"""

UPLOAD_VALIDATION = f"""
WITH {_UPLOAD_CTES}
SELECT upload_id, missing_columns = '' AS is_accepted, missing_columns, count(line_no) AS data_lines,
    CASE WHEN missing_columns = '' THEN count(line_no) FILTER (event_time IS NULL) END AS bad_time_lines,
    CASE WHEN missing_columns = '' THEN count(event_time) FILTER (amount IS NULL) END AS bad_amount_lines
FROM uploads LEFT JOIN lines USING (upload_id) GROUP BY upload_id, missing_columns
"""

CLEAN_UPLOADS = f"""
WITH {_UPLOAD_CTES}
SELECT upload_id, line_no, transaction_id, user_id, amount, event_time, notes, is_high_risk_hr, avg_amount,
    avg_diff_ratio, {to_double(look_back("sum(money)", 1, "upload_id, user_id", "line_no"))} AS hourly_sum
FROM cleaned
"""

UPLOAD_HITS = f"WITH {_UPLOAD_CTES} SELECT upload_id, line_no, {_HIT_COLUMNS} FROM hits"

DETECTIONS = f"""
WITH {_UPLOAD_CTES}
SELECT upload_id, line_no, transaction_id, user_id, amount, terminal_id, {time_label("event_time")} AS time_label,
    batch_velocity AS tx_count_1h, avg_diff_ratio, is_high_risk_hr, 1 AS target_fraud
FROM hits
"""
