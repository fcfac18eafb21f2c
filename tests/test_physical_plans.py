"""Tests that physical plans scan only the required data and avoid Python UDFs and Cartesian products."""

import re

import pytest
from pyspark.sql import functions as F

from paysieve.operators.feedback import to_feedback_rows
from paysieve.plans import (
    audits,
    dashboard,
    entities,
    features,
    feedback,
    ingest,
    models,
    velocity,
)


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query) -> str:
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        audits.audit_transactions,
        audits.validate_uploads,
        dashboard.system_summary,
        entities.entity_risk_flags,
        features.serving_features,
        ingest.hydrate_notices,
        velocity.sliding_velocity,
    ],
)
def test_queries_avoid_python_udfs_and_use_only_equi_joins(plan_of, query):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan_of(query)
    )


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<user_id:bigint,amount:double>" in plan_of(
        features.user_profiles
    )
    assert (
        "ReadSchema: struct<user_id:bigint,amount:double,event_time:timestamp>"
        in plan_of(velocity.sliding_velocity)
    )
    assert "device_id" not in plan_of(audits.audit_transactions)


def test_seven_day_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(scored_at",
        plan_of(feedback.expand_recent_feedback),
    )


def test_messages_are_decrypted_once_when_filtering_on_status(plan_of):
    assert plan_of(dashboard.system_summary).count("aesDecrypt") == 1


def test_live_feed_uses_top_k_instead_of_global_sort(plan_of):
    plan = plan_of(dashboard.live_feed)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_small_input_is_not_repartitioned(plan_of):
    assert "Exchange" not in plan_of(ingest.parse_payloads)


def test_json_export_is_read_back_without_join_or_shuffle(plan_of):
    assert not re.search("Join|Exchange", plan_of(ingest.json_records_export))


def test_shared_subplans_are_materialized(plan_of):
    assert "feedback_labels" not in plan_of(models.ranking_metrics)
    assert "Window" not in plan_of(ingest.hydrate_notices)


def test_daily_score_binning_uses_salted_join_key(plan_of):
    assert re.search(
        r"Left keys .*score_date.*lane", plan_of(models.ranking_metrics_approx)
    )


def test_feature_snapshots_are_built_after_feedback_shuffle(spark, capsys):
    columns = [
        "string(id) AS transaction_id",
        "double(id) AS amount",
        "0 AS is_fraud",
        "0.5D AS fraud_score",
    ]
    to_feedback_rows(
        spark.range(9).selectExpr(*columns), 0, F.current_timestamp()
    ).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert (
        "features_json" in post_shuffle_plan and "features_json" not in pre_shuffle_plan
    )
