"""Check that evaluating spans of identical windows matches per-window evaluation while using far fewer rows."""

import random

import pytest
from pyspark.sql import functions as F

from paysieve.operators import entities, windows
from paysieve.schemas import TRANSACTION_SCHEMA
from paysieve.sources.folders import materialize
from tests.helpers import assert_same_rows, at, table


@pytest.fixture(scope="module")
def runs(spark):
    rng = random.Random(5)
    rows = [
        {
            "seq": seq,
            "user_id": rng.randrange(25),
            "event_time": at(rng.choice([0, -500_000]), rng.randrange(400)),
            "device_id": rng.choice([None, "", *"abcd"]),
            "ip_address": rng.choice([None, "", *"abc"]),
        }
        for seq in range(120)
    ]
    runs_df = windows.with_window_runs(
        table(spark, rows, TRANSACTION_SCHEMA), windows.BACKFILL_BLOCK_WINDOWS
    )
    aggregates = windows.build_run_aggregates(
        ["device_id", "ip_address", "merchant_id"]
    )
    return materialize(runs_df.groupBy(*windows.RUN_KEYS).agg(*aggregates))


def test_entity_risk_over_spans_matches_per_window_results(runs):
    spans_df = materialize(
        entities.with_entity_risk_by_window(windows.runs_to_spans(runs))
    )
    expected = entities.with_entity_risk(
        materialize(windows.explode_runs(runs)), F.col("window_start")
    ).toArrow()
    assert_same_rows(windows.explode_spans(spans_df), expected)
    assert (
        spans_df.select("ring_reason").distinct().count() == 4
        and spans_df.count() < expected.num_rows / 10
    )


def test_span_bounds_are_first_and_last_windows(spark):
    spans_df = table(
        spark,
        [(7, 1, 2**3 + 2**20 + 2**59)],
        "user_id bigint, span bigint, windows bigint",
    )
    minute = F.unix_seconds("window_start") / 60
    assert [
        df.select(minute).collect()
        for df in windows.get_first_and_last_windows(spans_df)
    ] == [[(63,)], [(119,)]]
