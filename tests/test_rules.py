"""Boundary tests for audit rules, verdicts and drift."""

import math

import pytest
from pyspark.sql import functions as F

from paysieve.ml.forest import Forest, Tree
from paysieve.ml.model import Model
from paysieve.operators.audit import (
    AuditLimits,
    Rule,
    audit,
    normalise_payment_amounts,
    standard_rules,
)
from paysieve.schemas import TRANSACTION_SCHEMA
from tests.helpers import at, collect_records, table, values

CARD_TESTING_REASON = "Possible card testing"
HIGH_RISK_HOURS_REASON = "Suspicious activity during high-risk hours"
STRUCTURING_REASON = "Max limit avoidance (Structuring)"
HIGH_VALUE_REASON = "High-value transaction (>$4.5k)"


def volume(total):
    return f"High aggregate volume (Batch: ${total}/hr)"


# Each scenario covers one user within one clock hour: (event time, amounts, expected reasons per payment).
SCENARIOS = [
    (
        at(10),
        [1, 1, 2501],
        [[volume("2503.00"), CARD_TESTING_REASON]] * 2 + [[volume("2503.00")]],
    ),
    (at(11), [980] * 3, [[volume("2940.00"), STRUCTURING_REASON]] * 3),
    (at(12), [10] * 5, [[]] * 5),
    (at(12), [10] * 6, [["High velocity (Batch: 6 tx/hr)"]] * 6),
    (at(12), [666.67, 666.67, 666.66], [[]] * 3),
    (at(12), [2000.01], [[volume("2000.01")]]),
    (at(12), [4500], [[volume("4500.00")]]),
    (at(12), [4500.01], [[volume("4500.01"), HIGH_VALUE_REASON]]),
    (at(12), [4.99, 5], [[CARD_TESTING_REASON], []]),
    (at(12), [4.5], [[]]),
    (at(12), [899.99, 900], [[], [STRUCTURING_REASON]]),
    (at(12), [999.99, 1000], [[STRUCTURING_REASON], []]),
    (at(12), [math.nan, None], [[], []]),
    (at(22, 59), [1001], [[]]),
    (at(23), [1001], [[HIGH_RISK_HOURS_REASON]]),
    (at(5, 59), [1001], [[HIGH_RISK_HOURS_REASON]]),
    (at(6), [1001], [[]]),
    (at(3), [10, 10, 10], [[HIGH_RISK_HOURS_REASON]] * 3),
]


@pytest.fixture
def payments(spark):
    rows = [
        (user_id, time, amount)
        for user_id, (time, amounts, _) in enumerate(SCENARIOS)
        for amount in amounts
    ]
    schema = "seq bigint, transaction_id string, user_id bigint, event_time timestamp, amount double"
    return normalise_payment_amounts(
        table(spark, [(seq, f"t{seq}", *row) for seq, row in enumerate(rows)], schema)
    )


def test_audit_scenarios(payments):
    expected_reasons = [
        ", ".join(reasons)
        for _, _, reasons_per_payment in SCENARIOS
        for reasons in reasons_per_payment
    ]
    reasons_by_seq = {
        row["seq"]: row["fraud_reason"] for row in collect_records(audit(payments))
    }
    assert reasons_by_seq == {
        seq: reason for seq, reason in enumerate(expected_reasons) if reason
    }


def test_audit_supports_custom_limits_and_rules(payments):
    lenient_limits = AuditLimits(
        99, 1e6, 0, night_starts=4, night_ends=4, structuring_below=0, high_value=2500
    )
    rules = [
        *standard_rules(lenient_limits),
        Rule("even", F.col("amount") == 4500, "Suspiciously even"),
    ]
    reason = "High-value transaction (>$2.5k)"
    assert values(audit(payments, rules), "fraud_reason", "seq") == [
        reason,
        f"{reason}, Suspiciously even",
        reason,
    ]


@pytest.fixture
def features(spark):
    rows = [
        {},
        {"amount": 500.0},
        {"lat": -39.8, "lon": 81.4},
        {"merchant_id": "M_009"},
        {"merchant_id": "MX00", "device_id": "a"},
        {
            "device_id": "a",
            "ip_address": "b",
            "amount": 500.0,
            "event_time": at(seconds=9.999999),
        },
        {"ip_address": "b", "event_time": at(seconds=10)},
    ]
    defaults = {"amount": 1.0, "event_time": at()}
    return table(
        spark,
        [{"seq": n, "user_id": n, **defaults, **row} for n, row in enumerate(rows)],
        TRANSACTION_SCHEMA,
    )


def make_large_amount_model(threshold=0.5):
    stump = {
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "split_indices": [0, 0, 0],
        "split_conditions": [100, -1, 1],
        "default_left": [0, 0, 0],
        "sum_hessian": [2, 1, 1],
    }
    return Model(
        (Forest((Tree.from_arrays(stump),), ("amount",)),), threshold=threshold
    )
