"""Tests for order statistics, which should bin the full input only once."""

import math

import pytest

from paysieve.operators import ordered
from tests.helpers import table


@pytest.mark.parametrize("order", [["x"], ["x", "id"]])
def test_only_rows_near_target_rank_are_rebinned(
    spark, tiny_pieces, monkeypatch, order
):
    row_counts, with_bin = [], ordered.with_bin
    monkeypatch.setattr(
        ordered,
        "with_bin",
        lambda df, *args: row_counts.append(df.count()) or with_bin(df, *args),
    )
    input_df = spark.range(2000).selectExpr("id", "id * 7 % 2000 AS x")
    assert ordered.get_values_at_ranks(input_df, order, [1600], 2000)[1600][0] == 1599
    assert row_counts[0] == 2000 and row_counts[1] < 400


@pytest.mark.parametrize("order", [["x"], ["x", "id"]])
def test_nulls_sort_first_and_nan_last(spark, tiny_pieces, order):
    sorted_values = (
        [None] * 90
        + [-math.inf] * 5
        + [1.0] * 100
        + [float(n) for n in range(2, 57)]
        + [math.nan] * 50
    )
    rows = list(zip(sorted_values, range(300)))
    ranks = [1, 90, 91, 96, 195, 196, 250, 251, 300]
    actual = ordered.get_values_at_ranks(
        table(spark, rows[::-1], "x double, id int"), order, ranks, 300
    )
    assert [str(tuple(actual[rank])) for rank in ranks] == [
        str(rows[rank - 1][: len(order)]) for rank in ranks
    ]
