"""Tests that point-in-time rolling metrics are exact and shuffle the rows of non-skewed users only once."""

import random
from datetime import timedelta

import pytest

from paysieve.operators import look_back
from paysieve.operators.look_back import (
    COUNT_1H,
    COUNT_24H,
    SPEND_1H,
    with_point_in_time_metrics,
)
from tests.helpers import at, table

SCHEMA = "seq bigint, user_id bigint, event_time timestamp, amount double"


def payments(count: int, users: list) -> list[tuple]:
    rng = random.Random(5)
    amounts = [None, 2e18, *(cents / 100 for cents in range(1, 200))]
    return [
        (
            seq,
            rng.choice(users),
            at(minutes=20 * rng.randrange(90)),
            rng.choice(amounts),
        )
        for seq in range(count)
    ]


def test_metrics_match_brute_force_for_skewed_and_non_skewed_users(spark):
    rows = payments(1100, [1] * 12 + [None] * 5 + [2, 3, 4])

    def get_window_amounts(seq, user_id, event_time, hours):
        window_start = event_time - timedelta(hours=hours)
        return [
            row[3] or 0
            for row in rows[: seq + 1]
            if row[1] == user_id and window_start < row[2] <= event_time
        ]

    new_df = table(spark, rows[200:], SCHEMA)
    history_df = table(spark, rows[:200], SCHEMA)
    results = (
        with_point_in_time_metrics(new_df, history_df, [COUNT_1H, COUNT_24H, SPEND_1H])
        .orderBy("seq")
        .collect()
    )
    for row, actual in zip(rows[200:], results, strict=True):
        amounts_1h, amounts_24h = (
            get_window_amounts(*row[:3], hours) for hours in (1, 24)
        )
        assert actual[-3:] == (
            len(amounts_1h),
            len(amounts_24h),
            pytest.approx(sum(amounts_1h), rel=1e-12),
        )


def test_non_skewed_users_need_one_shuffle_and_no_ledger_entries(
    spark, monkeypatch, capsys
):
    monkeypatch.delattr(look_back, "ledger_entries")
    df = table(spark, payments(100, [1, 2]), SCHEMA)
    with_point_in_time_metrics(
        df.filter("seq >= 10"), df.filter("seq < 10"), [COUNT_1H, SPEND_1H]
    ).explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
