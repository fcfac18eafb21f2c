"""Data skew tests: a hot key with a third of all rows is distributed across tasks without changing results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysieve.operators.components import connected_components
from paysieve.operators.look_back import COUNT_1H, SPEND_1H, with_rolling_metrics
from paysieve.operators.ordered import (
    get_values_at_ranks,
    with_row_number,
    with_running_aggregates,
)
from paysieve.operators.relational import join_lookup
from paysieve.session import temporary_settings
from tests.helpers import assert_same_rows, at, collect_records, table, values

NUM_ROWS = 120_000
NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which user 0 has a third of the rows, all with the same event time."""
    is_hot_key = F.col("id") % 3 == 0
    return spark.range(NUM_ROWS).select(
        F.col("id").alias("seq"),
        F.when(is_hot_key, 0)
        .otherwise(F.nullif(F.col("id") % 997, F.lit(1)))
        .alias("user_id"),
        F.timestamp_seconds(
            F.when(is_hot_key, 0).otherwise(F.col("id") * 7919 % 100_000)
        ).alias("event_time"),
        (F.col("id") % 11).cast("double").alias("amount"),
    )


def largest_task_share(df, column):
    partition_stats = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count(column), F.max(column))
    )
    return max(row[1] for row in partition_stats.collect()) / NUM_ROWS


@pytest.mark.parametrize("keys", [["user_id"], []])
def test_row_number_splits_hot_key_across_tasks(spark, skewed, keys):
    order_by = ["event_time", "seq"]
    with temporary_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_row_number(skewed, keys, order_by, "rank")
        assert largest_task_share(ranked_df, "rank") < 0.15
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert ranked_df.exceptAll(expected_df).isEmpty()


def test_rolling_metrics_split_hot_key_across_tasks(spark, skewed):
    with temporary_settings(spark, NO_COALESCE_CONF):
        metrics_df = with_rolling_metrics(skewed, [COUNT_1H])
        assert largest_task_share(metrics_df, "tx_count_1h") < 0.15
    assert metrics_df.agg(F.max("tx_count_1h")).first()[0] >= NUM_ROWS // 3


def test_lookup_join_splits_hot_key_across_tasks(spark, skewed):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, NO_COALESCE_CONF | no_broadcast_conf):
        joined_df = join_lookup(skewed, skewed.groupBy("user_id").count(), ["user_id"])
        assert (
            largest_task_share(
                joined_df.withColumn("both", F.col("count") + F.col("seq")), "both"
            )
            < 0.15
        )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_native_window(spark, tiny_pieces, include_current):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, "a", "a", "b", str(n)]),
            rng.choice([None, 1, 2]),
            n,
            rng.choice([None, -n, n]),
        )
        for n in range(300)
    ]
    df = table(spark, rows, "key string, day int, seq int, value bigint")
    window = (
        Window.partitionBy("key")
        .orderBy("day", "seq")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    value = F.col("value")
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], ["day", "seq"], {"sum": value}, {"max": value}, include_current
        ),
        df.withColumns(
            {"sum": F.sum(value).over(window), "max": F.max(value).over(window)}
        ),
    )


def test_values_at_ranks_with_many_ties(spark, tiny_pieces):
    rng = random.Random(4)
    numbers = [rng.choice([5.0, rng.uniform(0, 10)]) for _ in range(500)]
    actual = get_values_at_ranks(
        table(spark, [(n,) for n in numbers], "x double"), ["x"], range(1, 501), 500
    )
    assert [actual[rank][0] for rank in range(1, 501)] == sorted(numbers)


def test_rolling_metrics_exclude_later_ties_and_window_lower_bound(spark):
    rows = [
        (1, 7, at(), 10.0),
        (3, 7, at(hours=1), 1.0),
        (2, 7, at(hours=1), None),
        (4, 7, at(2, seconds=-1e-6), 0.5),
    ]
    metrics_df = with_rolling_metrics(
        table(spark, rows, "seq int, user_id int, event_time timestamp, amount double"),
        [COUNT_1H, SPEND_1H],
    )
    assert values(metrics_df, "tx_count_1h", "seq") == [1, 1, 2, 3]
    assert values(metrics_df, "amount_last_1h", "seq") == [10.0, 0.0, 1.0, 1.5]


def test_connected_components_of_long_chains_and_star_across_partitions(spark):
    shuffled_nodes = random.Random(5).sample(range(10_000, 20_000), 1500)
    chains = [list(range(-700, 800)), shuffled_nodes, [2**62, -(2**62)]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    star_nodes = list(accumulate([30_000] + [3] * 1500))
    edges += (
        [(leaf, star_nodes[7]) for leaf in star_nodes] + edges[:50] + [(99_999, 99_999)]
    )

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components = connected_components(
            table(spark, edges, "src bigint, dst bigint").repartition(8)
        )
        actual = collect_records(
            components.groupBy("component").agg(
                F.sort_array(F.collect_list("node")).alias("nodes")
            )
        )
    assert sorted(row["nodes"] for row in actual) == sorted(
        sorted(nodes) for nodes in [*chains, star_nodes]
    )
