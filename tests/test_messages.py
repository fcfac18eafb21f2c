"""Tests for message encryption and decryption. All keys and tampered tokens are dummy values or public test vectors."""

import base64
import hmac
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paysieve.functions.sealing import (
    SealingKeys,
    seal,
    decode_token,
    verify_and_decrypt,
)
from paysieve.operators import messages
from paysieve.plans import dashboard, ingest
from paysieve.plans.common import SAMPLE_KEYS
from paysieve.schemas import FEEDBACK_SCHEMA, PAYMENT_FIELDS, ENCRYPTED_MESSAGE_SCHEMA
from paysieve.sources.tables import read_table
from paysieve.sources.topics import from_kafka_records
from tests.helpers import at, finite_or, collect_records, table, values, write_table

# Test vector from the public Fernet specification.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="


def sign_token(body: bytes, key: bytes = SAMPLE_KEYS.signing) -> str:
    return base64.urlsafe_b64encode(body + hmac.digest(key, body, "sha256")).decode()


def test_decrypts_fernet_spec_token(spark):
    plaintext = verify_and_decrypt(
        decode_token(F.lit(SPEC_TOKEN)), SealingKeys.from_fernet_key(SPEC_KEY)
    )
    assert spark.range(1).select(plaintext).first()[0] == b"hello"


def test_keys_are_not_exposed_in_query_plans_or_repr(spark, awkward_data, capsys):
    messages.decode_messages(
        read_table(spark, awkward_data, "sealed_messages"), SAMPLE_KEYS
    ).explain(True)
    assert SAMPLE_KEYS.encryption.hex().upper() not in capsys.readouterr().out
    assert "made-up" not in repr(SAMPLE_KEYS)


def test_published_messages_decrypt_to_source_rows(spark, awkward_data):
    published = collect_records(
        ingest.publish_sealed_messages(spark, awkward_data), "seq"
    )
    for row, message in zip(
        collect_records(read_table(spark, awkward_data, "card_transactions"), "seq"),
        published,
        strict=True,
    ):
        row["timestamp"] = (
            row["event_time"] and f"{row['event_time']:%Y-%m-%dT%H:%M:%S.%f}"
        )
        assert json.loads(message["payload"]) == {
            name: finite_or(row[name]) for name in PAYMENT_FIELDS
        }
        assert message["msg_key"] == (
            None if row["user_id"] is None else str(row["user_id"])
        )
        assert all(
            message[name] == finite_or(row[name])
            for name in ("transaction_id", "amount", "event_time")
        )
        assert message["token"] == sign_token(
            base64.urlsafe_b64decode(message["token"])[:-32]
        )
    assert len(
        {base64.urlsafe_b64decode(message["token"])[9:25] for message in published}
    ) == len(published)


def test_messages_are_plain_json_without_keys(spark, awkward_data):
    published_df = ingest.publish_sealed_messages(spark, awkward_data, keys=None)
    assert all(
        tuple(json.loads(token)) == PAYMENT_FIELDS
        for token in values(published_df, "token")
    )


@pytest.fixture
def sealed_data(spark, tmp_path):
    """Write a message log covering every failure mode; return its directory and each message's expected status."""
    status_by_payload = {
        b'{"transaction_id": "a", "user_id": 7, "timestamp": "soon"}': "accepted",
        b'{"transaction_id": "a", "user_id": "7"}': "accepted",
        b'{"transaction_id": "A"}': "accepted",
        b'{"transaction_id": ""}': "missing_id",
        b'{"Transaction_id": "a"}': "missing_id",
        b'{"transaction_id": "\xff"}': "bad_json",
        b'[{"transaction_id": "a"}]': "bad_json",
        b"": "bad_json",
    }
    plaintext_df = table(
        spark, list(enumerate(status_by_payload)), "n int, text binary"
    )
    tokens = values(
        plaintext_df.withColumn(
            "token", seal(F.col("text").cast("string"), SAMPLE_KEYS, 0, F.col("n"))
        ),
        "token",
        "n",
    )
    valid = tokens[0]
    body = base64.urlsafe_b64decode(tokens[0])[:-32]
    invalid_tokens = [
        *(
            None,
            "",
            '{"transaction_id": "a"}',
            valid[:-4],
            valid + "\n",
            valid[:40] + valid[40:60].swapcase() + valid[60:],
        ),
        *(
            sign_token(body, b"some-foreign-key"),
            sign_token(b"\x81" + body[1:]),
            sign_token(body[:-16]),
            sign_token(body[:25]),
        ),
    ]
    rows = [
        (seq, None, token, at(seconds=seq))
        for seq, token in enumerate(tokens + invalid_tokens)
    ]
    write_table(tmp_path, "sealed_messages", rows, ENCRYPTED_MESSAGE_SCHEMA)
    return tmp_path, [*status_by_payload.values(), *["bad_token"] * len(invalid_tokens)]


def test_gateway_rejects_invalid_messages_caches_payloads_and_emits_notices(
    spark, sealed_data
):
    data_dir, expected_statuses = sealed_data
    report_df = ingest.gateway_ingest_stream(
        spark, str(data_dir), str(data_dir / "run")
    )
    assert values(report_df, "status", "seq") == expected_statuses
    details = (
        report_df.orderBy("seq")
        .select("transaction_id", "user_id", "time_text", "is_stored")
        .collect()
    )
    assert details[:3] == [
        ("a", 7, "soon", False),
        ("a", None, None, True),
        ("A", None, None, True),
    ]
    assert set(details[3:]) == {(None,) * 4}

    cache_writes_df = spark.read.parquet(str(data_dir / "run/output/payloads"))
    for seconds, expected in {
        0: {"tx:a": 0},
        300: {"tx:a": 1, "tx:A": 2},
        301: {"tx:A": 2},
    }.items():
        cache_df = messages.get_cache_snapshot(
            cache_writes_df, F.lit(at(seconds=seconds))
        )
        assert dict(cache_df.select("cache_key", "seq").collect()) == expected
    notice = values(
        spark.read.parquet(str(data_dir / "run/output/notices")), "notice", "seq"
    )[0]
    assert json.loads(notice) == {
        "transaction_id": "a",
        "timestamp": "soon",
        "user_id": 7,
        "ready": True,
    }


def test_gateway_does_not_start_without_keys(spark, awkward_data):
    with pytest.raises(ValueError, match="without keys"):
        ingest.gateway_ingest_stream(spark, awkward_data, keys=None)


def test_system_summary(spark, sealed_data, empty_data):
    input_dir, statuses = sealed_data
    verdicts = [
        (at(), 9999.0, 1),
        (at(1), 100.004, 0),
        (at(1), 100.0, 1),
        (at(1), float("nan"), 0),
    ]
    rows = [
        dict(zip(("scored_at", "amount", "is_fraud"), verdict)) for verdict in verdicts
    ]
    write_table(input_dir, "feedback_labels", rows, FEEDBACK_SCHEMA)

    def get_summary(data_dir) -> list[str | float | datetime | None]:
        (row,) = collect_records(dashboard.system_summary(spark, str(data_dir)))
        return list(row.values())

    assert get_summary(input_dir) == [
        "DRIFT_WARNING",
        1.0,
        100.0,
        50.0,
        at(1),
        4,
        2,
        2,
        len(statuses) - 3,
    ]
    assert get_summary(empty_data) == ["UNKNOWN", 0.0, 0.0, 50.0, None, 0, 0, 0, 0]


def test_kafka_sequence_numbers_are_unique_and_increase_within_partition(spark):
    rows = [
        (b"7", b"x", partition, offset, at())
        for partition in (0, 1)
        for offset in (5, 6)
    ]
    kafka_df = table(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    seqs = values(from_kafka_records(kafka_df, "token"), "seq")
    assert len(set(seqs)) == 4 and seqs[0] < seqs[1] and seqs[2] < seqs[3]
