"""Encode and decode payment messages: JSON payloads, encrypted tokens, and notices that reference cached payloads."""

import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import has_text
from paysieve.functions.json_text import parse_json_object, json_record
from paysieve.functions.numbers import finite_or_null
from paysieve.functions.sealing import (
    SealingKeys,
    seal,
    decode_token,
    verify_and_decrypt,
)
from paysieve.functions.times import add_seconds, format_iso_time, parse_time
from paysieve.operators.relational import last_per_key, with_column_evaluated_once
from paysieve.schemas import COMPONENTS, PAYLOAD_FIELDS, PAYMENT_FIELDS

CACHE_TTL_SECONDS = 300
ACCEPTED = "accepted"


def cache_key() -> Column:
    return F.concat(F.lit("tx:"), "transaction_id")


def parse_payloads(df: DataFrame, fields: Iterable[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Parse the given fields of the JSON ``payload`` into typed, lowercase columns and add ``is_valid``.

    The ``timestamp`` field becomes ``time_text`` and, if it can be parsed, ``event_time``.
    """
    field_types = {name: PAYLOAD_FIELDS[name] for name in fields}
    parsed = F.col("_parsed")
    columns = {
        "time_text" if name == "timestamp" else name.lower(): parsed[name]
        for name in field_types
    }
    typed_df = (
        with_column_evaluated_once(
            df, "_parsed", parse_json_object("payload", field_types)
        )
        .withColumns({"is_valid": parsed.isNotNull(), **columns})
        .drop("_parsed")
    )
    return (
        with_column_evaluated_once(typed_df, "event_time", parse_time("time_text"))
        if "timestamp" in field_types
        else typed_df
    )


def pack_components() -> Column:
    """Pack ``v1`` to ``v28`` into a ``components`` array, or null in the common case that a payload has none."""
    return F.when(F.coalesce(*COMPONENTS).isNotNull(), F.array(*COMPONENTS)).alias(
        "components"
    )


def to_messages(
    payments: DataFrame, keys: SealingKeys | None, issued_at: int | None = None
) -> DataFrame:
    """Serialize payments as ``(seq, msg_key, token)``, keyed by user. Without ``keys``, the token is plaintext JSON."""
    values = {
        name: finite_or_null(name) if PAYLOAD_FIELDS[name] == "double" else F.col(name)
        for name in PAYMENT_FIELDS
    }
    values["timestamp"] = format_iso_time("event_time")
    payload = json_record(*(value.alias(name) for name, value in values.items()))
    messages = payments.select(
        "seq", F.col("user_id").cast("string").alias("msg_key"), payload.alias("token")
    )
    if keys is None:
        return messages
    issued_at = int(time.time()) if issued_at is None else issued_at
    return messages.withColumn(
        "token", seal(F.col("token"), keys, issued_at, nonce=F.col("seq"))
    )


def with_decrypted_payload(messages: DataFrame, keys: SealingKeys) -> DataFrame:
    """Decrypt each ``token``, adding an ``is_opened`` success flag and the ``payload`` if it is valid UTF-8."""
    decoded = messages.withColumn("_raw", decode_token("token"))
    plaintext = F.col("_plain")
    output_cols = {
        "is_opened": plaintext.isNotNull(),
        "payload": F.try_validate_utf8(plaintext.cast("string")),
    }
    return (
        with_column_evaluated_once(
            decoded, "_plain", verify_and_decrypt(F.col("_raw"), keys)
        )
        .withColumns(output_cols)
        .drop("_raw", "_plain")
    )


def decode_messages(
    messages: DataFrame, keys: SealingKeys, fields: Iterable[str] = PAYMENT_FIELDS
) -> DataFrame:
    """Decrypt each ``token`` and add its ``payload``, the parsed fields and a ``status``.

    The status is ``bad_token``, ``bad_json``, ``missing_id`` or ``accepted``.
    """
    status = (
        F.when(~F.col("is_opened"), "bad_token")
        .when(~F.col("is_valid"), "bad_json")
        .when(~has_text("transaction_id"), "missing_id")
        .otherwise(ACCEPTED)
    )
    return (
        parse_payloads(with_decrypted_payload(messages, keys), fields)
        .withColumn("status", status)
        .drop("is_opened")
    )


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages in their original form, with the rejection reason as ``status``."""
    return decoded.filter(F.col("status") != ACCEPTED).select(
        "seq", "msg_key", "token", "arrived_at", "status"
    )


def to_cache_writes(
    decoded: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Build one payload cache write per accepted message. See :func:`get_cache_snapshot` for the resulting state."""
    return decoded.filter(F.col("status") == ACCEPTED).select(
        "seq",
        cache_key().alias("cache_key"),
        "payload",
        F.col("arrived_at").alias("stored_at"),
        add_seconds("arrived_at", ttl_seconds).alias("expires_at"),
    )


def get_cache_snapshot(writes: DataFrame, as_of: Column) -> DataFrame:
    """Return the payload cache contents at ``as_of``: the latest write per key, unless it has expired."""
    return last_per_key(
        writes.filter(F.col("stored_at") <= as_of), ["cache_key"], ["seq"]
    ).filter(F.col("expires_at") > as_of)


def ready_notices(decoded: DataFrame) -> DataFrame:
    """Build one notice per accepted message, identifying the payment but omitting its amount and location."""
    notice = json_record(
        "transaction_id",
        F.col("time_text").alias("timestamp"),
        "user_id",
        F.lit(True).alias("ready"),
    )
    return decoded.filter(F.col("status") == ACCEPTED).select(
        "seq", notice.alias("notice"), "arrived_at"
    )


def parse_notices(notices: DataFrame) -> DataFrame:
    """Parse notices into ``(seq, arrived_at, transaction_id, cache_key)``. The last two are null if the id is missing."""
    transaction_id = parse_json_object("notice", {"transaction_id": "string"})[
        "transaction_id"
    ]
    return (
        with_column_evaluated_once(notices, "_id", transaction_id)
        .select(
            "seq",
            "arrived_at",
            F.when(has_text("_id"), F.col("_id")).alias("transaction_id"),
        )
        .withColumn("cache_key", cache_key())
    )
