"""Tests for training jobs: holdout accuracy, data leakage from the test period, and model reloading."""

import math
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from paysieve.ml.boosting import WEIGHTED_TREES
from paysieve.ml.deployment import ModelStore
from paysieve.operators import features, history
from paysieve.plans import feedback, training
from paysieve.plans.feedback_sql import EXPANDED_RECENT_FEEDBACK, MERGED_HISTORY
from paysieve.plans.training_sql import TIME_SPLIT
from paysieve.schemas import (
    CARD_COLUMNS,
    COMPONENTS,
    FEEDBACK_SCHEMA,
    HISTORY_COLUMNS,
    LABEL,
    TRANSACTION_SCHEMA,
    to_ddl_schema,
)
from paysieve.sources.outputs import BatchLog, Snapshot
from paysieve.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    at,
    finite_or,
    collect_records,
    run_sql,
    table,
    values,
)

SMALL_FOREST_SETTINGS = replace(WEIGHTED_TREES, tree_count=4, max_depth=3)


def test_scored_rows_match_test_split(trained, medium_data):
    expected = run_sql(
        f"SELECT row_no FROM ({TIME_SPLIT}) WHERE split_name = 'test'", medium_data
    )
    assert_same_rows(trained(training.train_plain_trees)[0].select("row_no"), expected)


def test_daily_retraining_blends_scores_tunes_threshold_and_logs_metrics(
    spark, trained, medium_data
):
    scores_df, output_dir = trained(training.retrain_daily)
    test_ids_sql = f"""SELECT transaction_id FROM ({MERGED_HISTORY}) WHERE event_time IS NOT NULL
        QUALIFY row_number() OVER (ORDER BY event_time, transaction_id) > count(*) OVER () * 4 // 5"""
    assert_same_rows(
        scores_df.select("transaction_id"), run_sql(test_ids_sql, medium_data)
    )

    pdf = scores_df.toPandas()
    assert list(pdf.fraud_score) == pytest.approx(
        list(0.4 * pdf.score_a + 0.35 * pdf.score_b + 0.25 * pdf.score_c)
    )

    def compute_f2(threshold):
        flagged_pdf = pdf[pdf.fraud_score >= threshold]
        return (
            5
            * flagged_pdf.target_fraud.sum()
            / (4 * pdf.target_fraud.sum() + len(flagged_pdf))
        )

    best_threshold = max((percent / 100 for percent in range(10, 70)), key=compute_f2)
    assert (
        set(pdf.threshold)
        == {best_threshold}
        == {ModelStore(spark, f"{output_dir}/model").load().model.threshold}
    )
    assert (pdf.is_fraud == (pdf.fraud_score >= best_threshold)).all()
    assert values(BatchLog(spark, f"{output_dir}/metrics").read(), "f2_score") == [
        pytest.approx(compute_f2(best_threshold))
    ]
    assert (
        len(
            set(
                values(
                    Snapshot(spark, f"{output_dir}/train")
                    .read()
                    .groupBy(LABEL)
                    .count(),
                    "count",
                )
            )
        )
        == 1
    )


def test_completed_feedback_loop_is_idempotent(spark, trained, small_data):
    report_df, output_dir = trained(training.feedback_loop_cycle)
    assert_same_rows(
        training.feedback_loop_cycle(spark, small_data, output_dir), report_df
    )


def test_card_data_is_mapped_to_history_schema(spark, awkward_data, tiny_pieces):
    history_by_id = {
        row["transaction_id"]: row
        for row in collect_records(
            feedback.assemble_training_history(spark, awkward_data)
        )
    }
    assert all(
        1 <= int(row["terminal_id"].removeprefix("t_")) <= 1000
        for row in history_by_id.values()
    )

    for index, card_row in enumerate(
        collect_records(read_table(spark, awkward_data, "card_dataset"), "row_no")
    ):
        row, elapsed = history_by_id.pop(f"tx_{index}"), finite_or(
            card_row["elapsed_seconds"]
        )
        assert row["event_time"] == (
            None if elapsed is None else at(168 - 48) + timedelta(seconds=elapsed)
        )
        assert (row["origin"], row[LABEL]) == (
            "history",
            card_row["class_label"],
        ) and 1 <= row["user_id"] <= 100
        assert all(
            str(row[column]) == str(card_row[column])
            for column in ("amount", *COMPONENTS)
        )

    for feedback_row in run_sql(EXPANDED_RECENT_FEEDBACK, awkward_data).to_pylist():
        row = history_by_id.pop(feedback_row["transaction_id"])
        assert (row["origin"], row["user_id"], row["event_time"]) == (
            "feedback",
            None,
            None,
        )
        assert all(
            str(row[column]) == str(feedback_row[column])
            for column in ("amount", LABEL, *COMPONENTS)
        )
    assert not history_by_id


def test_card_data_takes_precedence_and_feedback_is_optional(spark, awkward_data):
    cards_df = read_table(spark, awkward_data, "card_dataset")
    conflicting_df = read_table(spark, awkward_data, "feedback_labels").withColumn(
        "transaction_id", F.lit("tx_3")
    )
    for feedback_df in (conflicting_df, None):
        assert (
            values(history.assemble_card_history(cards_df, feedback_df), "origin")
            == ["history"] * cards_df.count()
        )
