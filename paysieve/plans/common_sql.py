"""DuckDB SQL fragments shared by the reference queries.

The SQL favours clarity over performance, since it exists to verify the Spark jobs.
Timestamps are timezone-naive and in UTC.
"""

from paysieve.schemas import FEATURES

FEATURE_LIST = ", ".join(FEATURES)


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def to_decimal(value: str, scale: int = 10) -> str:
    return f"TRY_CAST({value} AS DECIMAL(30, {scale}))"


def to_exact_decimal(amount: str) -> str:
    """Cast a double to a decimal via its string representation."""
    return to_decimal(f"CAST({finite_or_null(amount)} AS VARCHAR)")


def to_double(decimal_value: str) -> str:
    """Cast a decimal to the nearest double."""
    return f"CAST(CAST({decimal_value} AS VARCHAR) AS DOUBLE)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(CAST({numerator} AS DOUBLE) / nullif({denominator}, 0), 0)"


def parse_timestamp(text: str) -> str:
    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]{time_pattern}([.][0-9]{{1,6}})?')
            THEN TRY_CAST({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} {time_pattern}')
            THEN try_strptime({text}, '%m/%d/%Y %H:%M:%S') END"""


def time_label(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def time_slot(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 10 SECOND, {timestamp})"


def parse_json_object(text: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_field(body: str, key: str, sql_type: str) -> str:
    text = f"json_extract_string({body}, '$.{key}')"
    if sql_type == "string":
        return text
    json_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "double"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"CASE WHEN json_type({body}, '$.{key}') IN ({json_types}) THEN TRY_CAST({text} AS {sql_type}) END"


def distance_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {from_lon}) / 2), 2)))))"""


def look_back(
    aggregate: str, hours: int, keys: str = "user_id", tiebreak: str = "seq"
) -> str:
    """Build a rolling count or sum per key: earlier rows within ``hours``, plus timestamp ties up to the current row."""
    return f"""(coalesce({aggregate} OVER (PARTITION BY {keys} ORDER BY epoch_us(event_time)
            RANGE BETWEEN {hours * 3_600_000_000 - 1} PRECEDING AND 1 PRECEDING), 0)
        + coalesce({aggregate} OVER (PARTITION BY {keys}, event_time ORDER BY {tiebreak}), 0))"""


def spend(hours: int, tiebreak: str = "seq") -> str:
    return to_double(
        look_back(f"sum({to_exact_decimal('amount')})", hours, tiebreak=tiebreak)
    )


def explode_open_windows(relation: str) -> str:
    """Explode each row into one row per sliding window that was still open when it arrived."""
    return f"""(SELECT * FROM {explode_all_windows(relation)} WHERE arrived_at < window_start + INTERVAL 61 MINUTE)"""


def explode_all_windows(relation: str) -> str:
    return f"""(SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(60))) AS window_start
        FROM {relation})"""


def confusion_counts(prediction: str, label: str = "target_fraud") -> str:
    return f"""count(*) FILTER (({prediction}) AND {label} = 1) AS tp,
        count(*) FILTER (({prediction}) AND {label} = 0) AS fp,
        count(*) FILTER (NOT ({prediction}) AND {label} = 1) AS fn,
        count(*) FILTER (NOT ({prediction}) AND {label} = 0) AS tn"""


F2_SCORE = safe_divide("5 * tp", "5 * tp + 4 * fn + fp")

CALENDAR_COLUMNS = """sin(2 * pi() * hour(event_time) / 24) AS hour_sin, cos(2 * pi() * hour(event_time) / 24) AS hour_cos,
    CAST(isodow(event_time) - 1 AS DOUBLE) AS day_of_week, CAST(isodow(event_time) >= 6 AS DOUBLE) AS is_weekend"""

DELIVERIES = f"""(SELECT * REPLACE ({to_utc("event_time")} AS event_time, {to_utc("arrived_at")} AS arrived_at)
    FROM card_transactions)"""

ON_TIME_DELIVERIES = f"""(SELECT * FROM {DELIVERIES}
    WHERE user_id IS NOT NULL AND arrived_at <= event_time + INTERVAL 60 SECOND)"""

FEEDBACK = f"""(SELECT * REPLACE ({to_utc("scored_at")} AS scored_at, {to_utc("confirmed_at")} AS confirmed_at)
    FROM feedback_labels)"""

RECENT_FEEDBACK = f"""(SELECT * FROM {FEEDBACK} QUALIFY scored_at >= max(scored_at) OVER () - INTERVAL 168 HOUR)"""

HISTORY = (
    f"(SELECT *, {parse_timestamp('time_text')} AS event_time FROM labelled_history)"
)

SPLIT_HISTORY = f"""(SELECT *, time_rank <= count(*) OVER () * 4 // 5 AS is_train FROM (
    SELECT * REPLACE ({finite_or_null("amount")} AS amount), row_number() OVER (ORDER BY event_time, row_no) AS time_rank
    FROM {HISTORY} WHERE event_time IS NOT NULL))"""

LATEST_INPUTS = """(SELECT * FROM feature_log WHERE transaction_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id))"""

LATEST_MODEL_VERSION = "(SELECT max(model_version) FROM tree_models)"

# CTEs for the stored models: ``models`` has one row per model, ``nodes`` one per tree node.
MODEL_CTES = """models AS (
    SELECT * EXCLUDE (base), ln(base / (1 - base)) AS base_margin FROM (
        SELECT *, CAST(trim(model_json ->> '$.learner.learner_model_param.base_score', '[]') AS DOUBLE) AS base
        FROM tree_models)
), nodes AS MATERIALIZED (
    SELECT model_version, tree_no,
        unnest(range(CAST(json_array_length(tree -> 'left_children') AS BIGINT))) AS node,
        unnest(CAST(tree -> 'left_children' AS BIGINT[])) AS left_child,
        unnest(CAST(tree -> 'right_children' AS BIGINT[])) AS right_child,
        unnest(CAST(tree -> 'split_indices' AS BIGINT[])) + 1 AS feature,
        unnest(CAST(tree -> 'split_conditions' AS DOUBLE[])) AS split_value,
        unnest(CAST(tree -> 'default_left' AS BIGINT[])) = 1 AS default_left,
        unnest(CAST(tree -> 'sum_hessian' AS DOUBLE[])) AS cover
    FROM (
        SELECT model_version, unnest(trees) AS tree, generate_subscripts(trees, 1) AS tree_no
        FROM (SELECT model_version, json_extract(model_json, '$.learner.gradient_booster.model.trees[*]') AS trees
            FROM tree_models))
)"""

MODEL_INPUTS = f"CAST([(amount - amount_median) / if(amount_iqr = 0, 1, amount_iqr), {', '.join(FEATURES[1:])}] AS FLOAT[])"

GOES_LEFT = "if(inputs[feature] IS NULL OR isnan(inputs[feature]), default_left, inputs[feature] < split_value)"

# Requires ``WITH RECURSIVE`` and a preceding ``to_score`` CTE with ``case_id``, ``model_version`` and the features.
TREE_SCORE_CTES = f"""{MODEL_CTES}, model_inputs AS MATERIALIZED (
    SELECT case_id, model_version, {MODEL_INPUTS} AS inputs FROM to_score JOIN models USING (model_version)
), descent AS (
    SELECT case_id, model_version, tree_no, node FROM model_inputs JOIN nodes USING (model_version) WHERE node = 0
    UNION ALL
    SELECT case_id, model_version, tree_no, if({GOES_LEFT}, left_child, right_child)
    FROM descent JOIN nodes USING (model_version, tree_no, node) JOIN model_inputs USING (case_id, model_version)
    WHERE left_child >= 0
), scores AS (
    SELECT case_id, model_version, base_margin + leaves AS margin, 1 / (1 + exp(-margin)) AS fraud_score, threshold
    FROM (
        SELECT case_id, model_version, sum(split_value) AS leaves
        FROM descent JOIN nodes USING (model_version, tree_no, node) WHERE left_child < 0 GROUP BY ALL
    ) JOIN models USING (model_version)
)"""
