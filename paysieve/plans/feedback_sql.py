"""DuckDB SQL reference queries for :mod:`paysieve.plans.feedback`."""

from paysieve.plans.common_sql import (
    DELIVERIES,
    FEEDBACK,
    HISTORY,
    RECENT_FEEDBACK,
    json_field,
    parse_json_object,
    to_utc,
)
from paysieve.schemas import SNAPSHOT_KEYS

_SNAPSHOT_COLUMNS = ", ".join(
    f"{json_field('body', key, 'double')} AS {key.lower()}" for key in SNAPSHOT_KEYS[1:]
)

EXPANDED_RECENT_FEEDBACK = f"""
SELECT transaction_id, is_fraud AS target_fraud, amount, {_SNAPSHOT_COLUMNS}
FROM (SELECT *, {parse_json_object("features_json")} AS body FROM {RECENT_FEEDBACK})
"""

CONFIRMED_LABELS = f"""
WITH reviews AS (
    SELECT transaction_id, confirmed_fraud AS review, {to_utc("edited_at")} AS reviewed_at
    FROM feedback_edits WHERE edit_kind = 'confirm' AND confirmed_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, coalesce(confirmed_fraud, is_fraud) AS training_label, training_label <> is_fraud AS is_overturned
FROM (
    SELECT stored.transaction_id, is_fraud, coalesce(review, confirmed_fraud) AS confirmed_fraud,
        coalesce(reviewed_at, confirmed_at) AS confirmed_at
    FROM {FEEDBACK} stored LEFT JOIN reviews
        ON reviews.transaction_id = stored.transaction_id AND NOT coalesce(confirmed_at > reviewed_at, false))
"""

# Apply each transaction's edits in order. A null amount means the row does not exist at that step.
EDITED_FEEDBACK = """
WITH RECURSIVE edits AS MATERIALIZED (
    SELECT transaction_id, edit_kind, amount AS given,
        row_number() OVER (PARTITION BY transaction_id ORDER BY edited_at, edit_id) - 1 AS step
    FROM (SELECT DISTINCT * FROM feedback_edits)
    WHERE transaction_id IS NOT NULL
        AND (edit_kind = 'delete' OR (edit_kind IN ('insert', 'set', 'add') AND isfinite(amount)))
), states AS (
    SELECT transaction_id, CAST(0 AS BIGINT) AS step, amount, 'unchanged' AS outcome
    FROM feedback_labels FULL JOIN (SELECT DISTINCT transaction_id FROM edits) USING (transaction_id)
    UNION ALL
    SELECT transaction_id, step + 1,
        CASE WHEN edit_kind = 'insert' THEN coalesce(amount, given) WHEN amount IS NULL THEN NULL
            WHEN edit_kind = 'set' THEN given WHEN edit_kind = 'add' THEN amount + given END,
        CASE WHEN edit_kind = 'insert' AND amount IS NULL THEN 'inserted'
            WHEN edit_kind IN ('set', 'add') AND outcome = 'unchanged' THEN 'updated' ELSE outcome END
    FROM states JOIN edits USING (transaction_id, step)
)
SELECT transaction_id, amount, outcome FROM states
QUALIFY step = max(step) OVER (PARTITION BY transaction_id) AND amount IS NOT NULL
"""

UNSCORED_TRANSACTIONS = f"""
SELECT transaction_id, seq, user_id, amount, event_time
FROM {DELIVERIES} ANTI JOIN feedback_labels USING (transaction_id) WHERE transaction_id <> ''
QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)
"""

MERGED_HISTORY = f"""
SELECT transaction_id, 'history' AS origin, user_id, terminal_id, amount, event_time, target_fraud
FROM {HISTORY} WHERE transaction_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY transaction_id)
UNION ALL
SELECT transaction_id, 'feedback', NULL, NULL, amount, scored_at, is_fraud
FROM {RECENT_FEEDBACK} ANTI JOIN labelled_history USING (transaction_id)
"""

ARCHIVED_VERDICTS = f"""
SELECT transaction_id, CAST(scored_at AS DATE) AS archive_date, amount, is_fraud, fraud_score, features_json, scored_at
FROM {FEEDBACK}
"""
