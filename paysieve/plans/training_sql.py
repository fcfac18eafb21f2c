"""DuckDB SQL equivalents of the :mod:`paysieve.plans.training` queries independent of randomness and model training."""

from paysieve.plans.common_sql import SPLIT_HISTORY
from paysieve.schemas import COMPONENTS


def _scale_amounts(amount_expr: str) -> str:
    q1, median, q3 = (
        f"quantile_cont({amount_expr}, {q}) FILTER (is_train) OVER ()"
        for q in (0.25, 0.5, 0.75)
    )
    return f"""(SELECT * EXCLUDE (spread), if(spread = 0, 1, spread) AS amount_iqr,
        ({amount_expr} - amount_median) / amount_iqr AS scaled_amount
    FROM (SELECT *, {median} AS amount_median, {q3} - {q1} AS spread FROM {SPLIT_HISTORY}))"""


TIME_SPLIT = f"SELECT row_no, event_time, time_rank, if(is_train, 'train', 'test') AS split_name FROM {SPLIT_HISTORY}"

CLASS_BALANCE = f"""
SELECT count(*) AS train_rows, count(*) FILTER (target_fraud = 1) AS positives, train_rows - positives AS negatives,
    coalesce(negatives / nullif(positives, 0), 1) AS positive_weight,
    train_rows / nullif(2 * negatives, 0) AS balanced_weight_0,
    train_rows / nullif(2 * positives, 0) AS balanced_weight_1
FROM {SPLIT_HISTORY} WHERE is_train
"""

SCALED_AMOUNTS = f"""
SELECT row_no, is_train, amount AS raw_amount, scaled_amount, amount_median, amount_iqr FROM {_scale_amounts("amount")}
"""

PREPARED_SET_SIZES = f"""
WITH scaled AS MATERIALIZED {_scale_amounts("coalesce(amount, 0)")}, sets AS (
    SELECT split_name, label, count(row_no) AS original_rows, avg(scaled_amount) AS mean_scaled_amount
    FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) sets(split_name, label)
    LEFT JOIN scaled ON is_train = (split_name = 'train') AND if(target_fraud = 1, 1, 0) = label
    GROUP BY split_name, label
)
SELECT split_name, label AS target_fraud, original_rows,
    if(split_name = 'train' AND min(original_rows) OVER side >= 2, max(original_rows) OVER side - original_rows, 0)
        AS synthetic_rows,
    mean_scaled_amount, (SELECT max(amount_median) FROM scaled) AS amount_median,
    (SELECT max(amount_iqr) FROM scaled) AS amount_iqr
FROM sets WINDOW side AS (PARTITION BY split_name)
"""

_IS_COMPLETE = " AND ".join(f"isfinite({name})" for name in COMPONENTS)
_SQUARED_DISTANCE = " + ".join(
    f"(fraud.{name} - other.{name}) * (fraud.{name} - other.{name})"
    for name in COMPONENTS
)

NEAREST_FRAUDS = f"""
WITH frauds AS (SELECT * FROM card_dataset WHERE class_label = 1 AND {_IS_COMPLETE})
SELECT row_no,
    CAST(row_number() OVER (PARTITION BY row_no ORDER BY pair_distance, neighbour_row_no) AS INTEGER) AS neighbour_rank,
    neighbour_row_no, pair_distance
FROM (
    SELECT fraud.row_no, other.row_no AS neighbour_row_no, sqrt({_SQUARED_DISTANCE}) AS pair_distance
    FROM frauds fraud JOIN frauds other ON fraud.row_no <> other.row_no
) QUALIFY neighbour_rank <= 5
"""
