"""Tests that joining user and terminal statistics does not shuffle payments."""

from paysieve.operators.features import build_trailing_features
from paysieve.session import temporary_settings
from tests.helpers import at, table, values


def test_history_is_shuffled_only_for_rolling_metrics(spark, capsys):
    rows = [
        (n, n % 2, [7, None][n // 2], 10.0 * n, at(n), n % 2, True) for n in range(4)
    ]
    keys = "row_no bigint, user_id bigint, terminal_id bigint"
    history_df = table(
        spark,
        rows,
        f"{keys}, amount double, event_time timestamp, target_fraud int, is_train boolean",
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = build_trailing_features(history_df)
        features_df.explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
    assert values(features_df, "terminal_fraud_rate", "row_no") == [0.5, 0.5, 0, 0]
    assert values(features_df, "user_amount_mean", "row_no") == [10, 20, 10, 20]
