"""Tests that existing verdicts are filtered out in the same shuffle that assigns feedback IDs."""

from pyspark.sql import functions as F

from paysieve.operators.feedback import to_feedback_rows
from tests.helpers import assert_same_rows, at, table


def test_drops_existing_ids_without_join_and_handles_nulls_and_duplicates(
    spark, capsys
):
    rows = [
        (tx_id, 1.0, 0, 0.5) for tx_id in [None, None, "3", "4", *map(str, range(900))]
    ]
    df = table(
        spark,
        rows,
        "transaction_id string, amount double, is_fraud int, fraud_score double",
    )
    existing_df = table(
        spark,
        [(tx_id,) for tx_id in [None, "3", *map(str, range(0, 1200, 3))]],
        "transaction_id string",
    )
    new_df = to_feedback_rows(df, 10, F.lit(at()), existing_df)
    new_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort "), "Join" in plan) == (
        1,
        1,
        False,
    )
    assert_same_rows(
        new_df,
        to_feedback_rows(
            df.join(existing_df, "transaction_id", "left_anti"), 10, F.lit(at())
        ),
    )
    assert new_df.count() == new_df.select("feedback_id").distinct().count() == 603
