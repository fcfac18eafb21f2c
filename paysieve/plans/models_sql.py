"""DuckDB SQL equivalents of the queries in :mod:`paysieve.plans.models`."""

from paysieve.plans.common_sql import (
    F2_SCORE,
    FEATURE_LIST,
    GOES_LEFT,
    LATEST_INPUTS,
    MODEL_INPUTS,
    MODEL_CTES,
    LATEST_MODEL_VERSION,
    TREE_SCORE_CTES,
    confusion_counts,
    safe_divide,
)
from paysieve.schemas import FEATURES

_REVIEWED_SCORES_CTE = """cases AS (
    SELECT fraud_score, confirmed_fraud AS target_fraud FROM feedback_labels
    WHERE isfinite(fraud_score) AND confirmed_fraud IN (0, 1))"""

_REVIEWED_INPUTS = f"""(SELECT * FROM {LATEST_INPUTS} JOIN (
    SELECT transaction_id, confirmed_fraud AS target_fraud FROM feedback_labels WHERE confirmed_fraud IN (0, 1)
) USING (transaction_id))"""

_SWEEP = f"""(SELECT *, row_number() OVER (ORDER BY f2_score DESC, threshold) = 1 AS is_best FROM (
    SELECT CAST(percent AS INTEGER) AS threshold_pct, percent / 100 AS threshold,
        {confusion_counts("fraud_score >= percent / 100")}, {F2_SCORE} AS f2_score
    FROM range(10, 70) grid(percent) LEFT JOIN cases ON true GROUP BY percent))"""

_METRIC_COLUMNS = f"""{safe_divide("tp + tn", "tp + fp + fn + tn")} AS accuracy, {safe_divide("tp", "tp + fp")} AS precision_score,
    {safe_divide("tp", "tp + fn")} AS recall_score, {safe_divide("2 * tp", "2 * tp + fn + fp")} AS f1_score,
    {F2_SCORE} AS f2_score"""

_QUALITY_GATE_COLUMNS = "5 * fp + 100 * fn AS error_cost, recall_score > 0.9 AND precision_score > 0.8 AS passes_gate"

_RANKING = """(SELECT count(*) FILTER (target_fraud = 1) AS positives, count(*) FILTER (target_fraud = 0) AS negatives,
    sum(others_not_above - others_tied / 2) FILTER (target_fraud = 1) / nullif(positives * negatives, 0) AS roc_auc,
    avg(precision_here) FILTER (target_fraud = 1) AS average_precision
FROM (
    SELECT target_fraud, sum(1 - target_fraud) OVER (ORDER BY fraud_score) AS others_not_above,
        sum(1 - target_fraud) OVER (PARTITION BY fraud_score) AS others_tied,
        avg(target_fraud) OVER (ORDER BY fraud_score DESC) AS precision_here
    FROM cases))"""


def _build_ensemble_ctes(relation: str) -> str:
    return f"""members AS (
        SELECT model_version, row_number() OVER (ORDER BY model_version DESC) AS place
        FROM tree_models QUALIFY place <= 3
    ), to_score AS (
        SELECT *, transaction_id AS case_id, unnest((SELECT list(model_version) FROM members)) AS model_version
        FROM {relation}
    ), {TREE_SCORE_CTES}, blended AS (
        SELECT case_id AS transaction_id, max(scores.fraud_score) FILTER (place = 1) AS score_a,
            coalesce(max(scores.fraud_score) FILTER (place = 2), score_a) AS score_b,
            coalesce(max(scores.fraud_score) FILTER (place = 3), score_a) AS score_c,
            0.4 * score_a + 0.35 * score_b + 0.25 * score_c AS fraud_score
        FROM scores JOIN members USING (model_version) GROUP BY case_id
    )"""


# Compute Shapley values per leaf over all subsets of the features on its path. Subsets are encoded as bit masks.
# Must follow the model CTEs and a ``to_explain`` CTE with ``transaction_id``, ``seq`` and the feature columns.
CONTRIBUTION_CTES = f"""paths AS (
    SELECT *, CAST([] AS STRUCT(
        feature BIGINT, split_value DOUBLE, default_left BOOLEAN, went_left BOOLEAN, cover_share DOUBLE)[]) AS steps
    FROM nodes WHERE node = 0 AND model_version = {LATEST_MODEL_VERSION}
    UNION ALL
    SELECT child.*, list_append(steps, struct_pack(parent.feature, parent.split_value, parent.default_left,
        went_left := child.node = parent.left_child, cover_share := child.cover / parent.cover))
    FROM paths parent JOIN nodes child USING (model_version, tree_no)
    WHERE child.node IN (parent.left_child, parent.right_child)
), steps AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY leaf ORDER BY feature) - 1 AS place FROM (
        SELECT tree_no * 1000000 + node AS leaf, split_value AS leaf_value, unnest(steps, recursive := true)
        FROM paths WHERE left_child < 0)
), leaf_inputs AS (
    SELECT leaf, leaf_value, feature, place, product(cover_share) AS cover_share FROM steps GROUP BY ALL
), subsets AS MATERIALIZED (
    SELECT leaf, known, len(shares) AS width, leaf_value
        * list_product(list_transform(shares, lambda part, i: if((known >> (i - 1)) & 1 = 1, 1, part))) AS worth
    FROM (
        SELECT *, unnest(range(1 << len(shares))) AS known
        FROM (SELECT leaf, leaf_value, list(cover_share ORDER BY place) AS shares FROM leaf_inputs GROUP BY ALL))
), explained AS MATERIALIZED (
    SELECT transaction_id, seq, [{FEATURE_LIST}] AS logged, {MODEL_INPUTS} AS inputs,
        base_margin + coalesce((SELECT sum(worth) FROM subsets WHERE known = 0), 0)
            + coalesce((SELECT sum(split_value) FROM paths WHERE node = 0 AND left_child < 0), 0) AS base_value
    FROM to_explain JOIN models ON model_version = {LATEST_MODEL_VERSION}
), failures AS MATERIALIZED (
    SELECT seq, leaf, bit_or(if({GOES_LEFT} = went_left, 0, 1 << place)) AS failed
    FROM explained JOIN steps ON true GROUP BY ALL
), gains AS (
    SELECT leaf, failed, feature, sum(if((known >> place) & 1 = 1, worth, -worth)
        * gamma(1 + bit_count(known & ~(1 << place))) * gamma(width - bit_count(known & ~(1 << place)))
        / gamma(width + 1)) AS gain
    FROM (SELECT DISTINCT leaf, failed FROM failures) JOIN subsets USING (leaf) JOIN leaf_inputs USING (leaf)
    WHERE known & failed = 0 GROUP BY ALL
), contributions AS (
    SELECT transaction_id, feature, {list(FEATURES)}[feature] AS feature_name, logged[feature] AS feature_value,
        coalesce(total, 0) AS contribution, base_value
    FROM (SELECT *, unnest(range(1, {len(FEATURES) + 1})) AS feature FROM explained)
    LEFT JOIN (
        SELECT seq, feature, sum(gain) AS total FROM failures JOIN gains USING (leaf, failed) GROUP BY ALL
    ) USING (seq, feature)
)"""

STORED_MODEL_SCORES = f"""
WITH RECURSIVE to_score AS (SELECT *, seq AS case_id, {LATEST_MODEL_VERSION} AS model_version FROM feature_log),
{TREE_SCORE_CTES}
SELECT seq, transaction_id, model_version, margin, fraud_score, CAST(fraud_score > 0.5 AS INTEGER) AS prediction
FROM feature_log JOIN scores ON seq = case_id
"""

SCHEDULED_MODEL_SCORES = f"""
WITH RECURSIVE to_score AS (
    SELECT *, seq AS case_id, (
        SELECT model_version FROM tree_models WHERE active_from <= logged_at
        ORDER BY active_from DESC, model_version DESC LIMIT 1) AS model_version
    FROM feature_log
), {TREE_SCORE_CTES}
SELECT seq, transaction_id, model_version, fraud_score, CAST(fraud_score >= threshold AS INTEGER) AS is_fraud
FROM feature_log LEFT JOIN scores ON seq = case_id
"""

ENSEMBLE_SCORES = (
    f"WITH RECURSIVE {_build_ensemble_ctes(LATEST_INPUTS)} SELECT * FROM blended"
)

LARGEST_CONTRIBUTIONS = """
SELECT transaction_id,
    CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY abs(contribution) DESC, feature) AS INTEGER)
        AS feature_rank,
    feature_name, feature_value, contribution, base_value
FROM contributions QUALIFY feature_rank <= 6
"""

_LOGGED_CONTRIBUTIONS = (
    f"WITH RECURSIVE {MODEL_CTES}, to_explain AS {LATEST_INPUTS}, {CONTRIBUTION_CTES}"
)

TOP_CONTRIBUTIONS = _LOGGED_CONTRIBUTIONS + LARGEST_CONTRIBUTIONS

FEATURE_IMPORTANCE = f"""
{_LOGGED_CONTRIBUTIONS}
SELECT feature_name,
    CAST(row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature) AS INTEGER) AS importance_rank,
    count(*) AS tx_count, avg(abs(contribution)) AS mean_abs_contribution, avg(contribution) AS mean_contribution
FROM contributions GROUP BY feature, feature_name
"""

THRESHOLD_SWEEP = f"WITH {_REVIEWED_SCORES_CTE} SELECT * FROM {_SWEEP}"

CLASSIFICATION_METRICS = f"""
WITH {_REVIEWED_SCORES_CTE} SELECT {confusion_counts("fraud_score >= 0.15")}, {_METRIC_COLUMNS}, {_QUALITY_GATE_COLUMNS} FROM cases
"""

RANKING_METRICS = f"WITH {_REVIEWED_SCORES_CTE} SELECT * FROM {_RANKING}"

ENSEMBLE_EVALUATION = f"""
WITH RECURSIVE {_build_ensemble_ctes(_REVIEWED_INPUTS)}, cases AS MATERIALIZED (
    SELECT fraud_score, target_fraud FROM blended JOIN {_REVIEWED_INPUTS} USING (transaction_id))
SELECT threshold, tp, fp, fn, tn, {_METRIC_COLUMNS}, roc_auc, average_precision, {_QUALITY_GATE_COLUMNS}
FROM {_SWEEP} JOIN {_RANKING} ON is_best
"""

CLASS_REPORT = f"""
WITH RECURSIVE to_score AS (SELECT *, seq AS case_id, {LATEST_MODEL_VERSION} AS model_version FROM {_REVIEWED_INPUTS}),
{TREE_SCORE_CTES}, cases AS (
    SELECT target_fraud, CAST(fraud_score > 0.5 AS INTEGER) AS prediction FROM to_score JOIN scores USING (case_id)
), classes AS MATERIALIZED (
    SELECT CAST(label AS VARCHAR) AS report_row, count(*) FILTER (target_fraud = label) AS support,
        count(*) FILTER (target_fraud = label AND prediction = 0) AS predicted_0,
        count(*) FILTER (target_fraud = label AND prediction = 1) AS predicted_1,
        {safe_divide("if(label = 0, predicted_0, predicted_1)", "count(*) FILTER (prediction = label)")} AS precision_score,
        {safe_divide("if(label = 0, predicted_0, predicted_1)", "support")} AS recall_score,
        {safe_divide("2 * precision_score * recall_score", "precision_score + recall_score")} AS f1_score
    FROM range(2) labels(label) LEFT JOIN cases ON true GROUP BY label
)
SELECT * FROM classes
UNION ALL
SELECT average, CAST(sum(support) AS BIGINT), CAST(sum(predicted_0) AS BIGINT), CAST(sum(predicted_1) AS BIGINT),
    {safe_divide("sum(weight * precision_score)", "sum(weight)")}, {safe_divide("sum(weight * recall_score)", "sum(weight)")},
    {safe_divide("sum(weight * f1_score)", "sum(weight)")}
FROM (SELECT *, unnest(['macro avg', 'weighted avg']) AS average, unnest([1, support]) AS weight FROM classes)
GROUP BY average
"""

MODEL_COMPARISON = f"""
WITH RECURSIVE to_score AS (
    SELECT *, seq AS case_id, unnest((SELECT list(model_version) FROM tree_models)) AS model_version
    FROM {_REVIEWED_INPUTS}
), {TREE_SCORE_CTES}, judged AS (
    SELECT model_version, {confusion_counts("fraud_score >= scores.threshold")}, {F2_SCORE} AS f2_score
    FROM tree_models LEFT JOIN to_score USING (model_version) LEFT JOIN scores USING (case_id, model_version)
    GROUP BY model_version
), promoted AS (
    SELECT *, coalesce(f2_score > max(f2_score) OVER (
        ORDER BY model_version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_promoted
    FROM judged
)
SELECT *, model_version = max(model_version) FILTER (is_promoted) OVER () AS is_champion FROM promoted
"""
