"""Tests that verdict store lookups by ID return the right rows while scanning little data."""

import re

import pytest

from paysieve.sources.verdict_store import VerdictStore
from tests.helpers import table


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [(f"t{n}", n % 100, float(n), n % 2) for n in range(400)]
    verdict_store = VerdictStore(spark, str(tmp_path_factory.mktemp("verdicts")))
    verdict_store.publish(
        table(
            spark,
            rows,
            "transaction_id string, user_id bigint, amount double, is_fraud int",
        )
    )
    return verdict_store


def test_lookups_include_user_totals_and_flag_missing_ids(store):
    assert sorted(store.transactions(["t7", "t7", "T7", None]).collect()) == [
        ("T7", False, *[None] * 7),
        ("t7", True, 7, 7.0, 1, 4, 628.0, 157.0, 4),
    ]
    assert sorted(store.users([8, -1]).collect()) == [
        (-1, False, *[None] * 4),
        (8, True, 4, 632.0, 158.0, 0),
    ]


def test_single_user_lookup_uses_partition_pruning_and_predicate_pushdown(
    store, capsys
):
    store.users([8]).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*\(bucket#\d+ = \d+\)", plan)
        and "EqualTo(user_id,8)" in plan
    )


def test_bulk_user_lookup_filters_with_broadcast_semi_join(store, capsys):
    users_df = store.users(range(50, 250))
    users_df.explain()
    assert re.search(r"BroadcastHashJoin .*LeftSemi", capsys.readouterr().out)
    assert sorted(users_df.select("user_id", "is_found").collect()) == [
        (user, user < 100) for user in range(50, 250)
    ]
