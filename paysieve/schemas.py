"""Column lists and message schemas shared across jobs."""

from collections.abc import Mapping

# Model features, in the order that stored models index them.
FEATURES = (
    "amount",
    "hour_sin",
    "hour_cos",
    "day_of_week",
    "is_weekend",
    "tx_count_1h",
    "tx_count_24h",
    "amount_last_1h",
    "user_amount_mean",
    "user_amount_std",
    "amount_z_score",
    "avg_diff_ratio",
    "terminal_fraud_rate",
    "amount_x_tx_count",
)
LABEL = "target_fraud"

# Anonymised components of the card dataset: lowercase as column names, uppercase as JSON keys.
COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
COMPONENT_KEYS = tuple(name.upper() for name in COMPONENTS)

# Keys of the feature snapshot that is stored with every verdict.
SNAPSHOT_KEYS = (
    "amount",
    "hour_sin",
    "hour_cos",
    "is_weekend",
    "tx_count_1h",
    "amount_last_1h",
    "tx_count_24h",
    "amount_z_score",
    "avg_diff_ratio",
    *COMPONENT_KEYS,
)

# Fields of a JSON payment payload and their types.
PAYLOAD_FIELDS = {
    "transaction_id": "string",
    "user_id": "bigint",
    "amount": "double",
    "terminal_id": "bigint",
    "timestamp": "string",
    "tx_count_1h": "int",
    "avg_diff_ratio": "double",
    "is_high_risk_hr": "int",
    "target_fraud": "int",
    "lat": "double",
    "lon": "double",
    "ip_address": "string",
    "device_id": "string",
    "merchant_id": "string",
    **dict.fromkeys(COMPONENT_KEYS, "double"),
}

# Payload fields that every producer is expected to populate.
PAYMENT_FIELDS = (
    "transaction_id",
    "user_id",
    "amount",
    "timestamp",
    "lat",
    "lon",
    "ip_address",
    "device_id",
    "merchant_id",
)

# Schemas of the logs used as streaming sources. ``seq`` is a row's unique offset in its log.
TRANSACTION_SCHEMA = (
    "seq bigint, transaction_id string, user_id bigint, amount double, event_time timestamp, "
    "lat double, lon double, ip_address string, device_id string, merchant_id string, arrived_at timestamp"
)
ENCRYPTED_MESSAGE_SCHEMA = (
    "seq bigint, msg_key string, token string, arrived_at timestamp"
)
CACHE_WRITE_SCHEMA = "seq bigint, cache_key string, payload string, stored_at timestamp"
NOTICE_SCHEMA = "seq bigint, notice string, arrived_at timestamp"
FEEDBACK_SCHEMA = (
    "feedback_id bigint, transaction_id string, amount double, is_fraud int, fraud_score double, "
    "features_json string, confirmed_fraud int, scored_at timestamp, confirmed_at timestamp"
)
FEATURE_LOG_SCHEMA = ", ".join(
    [
        "seq bigint",
        "transaction_id string",
        *(f"{name} double" for name in FEATURES),
        "logged_at timestamp",
    ]
)

# Columns of the labelled history and their types.
HISTORY_COLUMNS = {
    "row_no": "bigint",
    "transaction_id": "string",
    "user_id": "bigint",
    "amount": "double",
    "terminal_id": "bigint",
    "time_text": "string",
    "target_fraud": "int",
}

# Columns of the anonymised card data and their types.
CARD_COLUMNS = {
    "row_no": "bigint",
    "elapsed_seconds": "double",
    **dict.fromkeys(COMPONENTS, "double"),
    "amount": "double",
    "class_label": "int",
}


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
