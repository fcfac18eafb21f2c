"""Tests that output writes are atomic and idempotent, and that stored results survive a failed write."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paysieve.operators import views
from paysieve.plans import feedback as feedback_plans
from paysieve.plans import scoring, scoring_sql
from paysieve.plans.features_sql import SERVING_FEATURES
from paysieve.schemas import SNAPSHOT_KEYS, TRANSACTION_SCHEMA
from paysieve.sources import folders
from paysieve.sources.outputs import BatchLog, Snapshot
from paysieve.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    finite_or,
    collect_records,
    run_sql,
    table,
    values,
)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.publish(spark.range(3))
    with pytest.raises(PySparkException):
        snapshot.publish(spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull()))
    assert values(snapshot.read(), "id", "id") == [0, 1, 2]
    assert values(snapshot.publish(spark.range(1)), "id") == [0]


def test_snapshot_retention_deletes_only_versions_from_same_instance(spark, tmp_path):
    Snapshot(spark, str(tmp_path)).publish(spark.range(1))
    snapshot = Snapshot(spark, str(tmp_path), keep=1)
    for _ in range(3):
        snapshot.publish(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=3",
    ]


def test_batch_log_append_is_idempotent_and_rejects_mismatched_checkpoint(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path / "log"))
    assert log.read("id bigint").isEmpty()
    for batch_id in (1, 3, 3):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(log.read(), "id", "id") == [1, 3]
    for batch_id in (1, 2):
        with pytest.raises(FileExistsError):
            log.append(spark.range(1), batch_id)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("paysieve-*"))
    with folders.scratch_scope(spark):
        materialized_df = folders.materialize(spark.range(3))
        (scratch_dir,) = set(checkpoint_dir.glob("paysieve-*")) - existing_dirs
        assert all(str(scratch_dir) in file for file in materialized_df.inputFiles())
    assert checkpoint_dir.exists() and not scratch_dir.exists()


@pytest.mark.parametrize(
    ("name", "order", "view"),
    [
        ("feature_log", "seq", partial(views.trim_feature_log, limit=20)),
        (
            "feedback_labels",
            "feedback_id",
            partial(views.priority_alerts, arrival=["feedback_id"], limit=20),
        ),
    ],
)
def test_incremental_view_merge_matches_full_recompute(
    spark, awkward_data, tmp_path, name, order, view
):
    log_df = read_table(spark, awkward_data, name)
    snapshot = Snapshot(spark, str(tmp_path), "json")
    for start in range(-500, 2000, 500):
        merged_df = snapshot.merge(
            log_df.filter(F.col(order).between(start, start + 499)), view
        )
    assert_same_rows(merged_df, view(log_df))


def test_rescoring_updates_recent_verdict_but_keeps_first_alert(spark, tmp_path):
    schema = (
        f"{TRANSACTION_SCHEMA}, is_fraud int, fraud_reason string, distance_km double"
    )
    for view, expected_reason in [
        (views.recent_verdicts, "third"),
        (views.priority_alerts, "first"),
    ]:
        snapshot = Snapshot(spark, str(tmp_path / expected_reason), "json")
        for reason in ("first", "second", "third"):
            verdict = {
                "seq": 1,
                "transaction_id": "x",
                "amount": 60_000.0,
                "is_fraud": 1,
                "fraud_reason": reason,
            }
            merged_df = snapshot.merge(table(spark, [verdict], schema), view)
        assert values(merged_df, "fraud_reason") == [expected_reason]


def test_write_feedback_inserts_only_new_ids_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    first_run_df = scoring.write_feedback(spark, awkward_data, str(tmp_path))
    existing_df = first_run_df.filter("NOT is_new").drop("is_new")
    assert_same_rows(
        existing_df,
        read_table(spark, awkward_data, "feedback_labels").select(*existing_df.columns),
    )

    inserted_df = first_run_df.filter("is_new")
    expected_sql = f"""SELECT transaction_id, amount, is_fraud, fraud_score
        FROM ({scoring_sql.HYBRID_VERDICTS}) ANTI JOIN feedback_labels USING (transaction_id)"""
    assert_same_rows(
        inserted_df.select("transaction_id", "amount", "is_fraud", "fraud_score"),
        run_sql(expected_sql, awkward_data),
    )
    features_by_id = {
        row["transaction_id"]: row
        for row in run_sql(SERVING_FEATURES, awkward_data).to_pylist()
    }
    for row in collect_records(inserted_df):
        snapshot = {
            key: features_by_id[row["transaction_id"]].get(key) or 0.0
            for key in SNAPSHOT_KEYS
        }
        assert json.loads(row["features_json"]) == pytest.approx(snapshot)
        assert row["confirmed_fraud"] is None and row["scored_at"] is not None
    assert first_run_df.select("feedback_id").distinct().count() == first_run_df.count()

    assert_same_rows(
        scoring.write_feedback(spark, awkward_data, str(tmp_path)), first_run_df
    )


def test_feature_snapshots_contain_37_finite_values(spark, awkward_data):
    feature_rows = collect_records(
        read_table(spark, awkward_data, "feature_log"), "seq"
    )
    for row, snapshot in zip(
        feature_rows,
        collect_records(feedback_plans.feature_snapshots(spark, awkward_data), "seq"),
        strict=True,
    ):
        expected = {key: finite_or(row.get(key), 0.0) for key in SNAPSHOT_KEYS}
        assert snapshot["snapshot_values"] == list(expected.values())
        assert json.loads(snapshot["features_json"]) == expected


def test_live_feed_returns_newest_or_oldest_rows_of_recent_view(spark, small_data):
    df = read_table(spark, small_data, "feedback_labels")
    ranks = [
        values(views.build_live_feed(df, 2, oldest), "feed_rank", "feed_rank")
        for oldest in (False, True)
    ]
    assert ranks == [[1, 2], [99, 100]]
