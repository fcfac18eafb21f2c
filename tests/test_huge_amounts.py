"""Tests that amounts that overflow the decimal type are flagged and aggregated like any other finite amount."""

import pytest

from paysieve.functions.numbers import to_money_exact, total
from paysieve.operators import audit, features, windows
from paysieve.operators.look_back import SPEND_1H, with_rolling_metrics
from tests.helpers import at, table, values

SCHEMA = "seq bigint, transaction_id string, user_id bigint, amount double, event_time timestamp, is_fraud int"


def payments(spark, *amounts_and_minutes):
    rows = [
        (seq, f"t{seq}", 7, amount, at(12, minute), 0)
        for seq, (amount, minute) in enumerate(amounts_and_minutes)
    ]
    return table(spark, rows, SCHEMA)


def test_audit_flags_huge_payment_and_preserves_amount(spark):
    hit = audit.audit(
        audit.normalise_payment_amounts(payments(spark, (1e18, 0)))
    ).first()
    assert (hit.amount, hit.batch_sum) == (1e18, 1e18)
    assert hit.fraud_reason == (
        "High aggregate volume (Batch: $1000000000000000000.00/hr), High-value transaction (>$4.5k)"
    )


def test_rolling_sum_is_exact_after_huge_amounts_leave_window(spark):
    payments_df = payments(spark, (1e300, 0), (1e18, 1), (0.1, 100), (0.2, 101))
    assert values(
        with_rolling_metrics(payments_df, [SPEND_1H]), "amount_last_1h", "seq"
    ) == [1e300, 1e300, 0.1, 0.3]


@pytest.mark.parametrize("huge", [1e18, 1.7e308])
def test_sum_preserves_cent_precision_when_huge_amounts_cancel(spark, huge):
    assert (
        payments(spark, (huge, 0), (0.01, 0), (-huge, 0))
        .agg(total(to_money_exact("amount")))
        .first()[0]
        == 0.01
    )
