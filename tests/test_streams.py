"""Streaming tests: consistent results across batch boundaries, restarts and replays, plus state eviction."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paysieve.operators import messages
from paysieve.plans import entities_sql, ingest_sql, scoring_sql
from paysieve.plans.common import SAMPLE_KEYS
from paysieve.plans.entities import travel_alert_stream
from paysieve.plans.ingest import payload_cache_stream, suppress_redelivery_stream
from paysieve.plans.scoring import score_sealed_stream, shadow_score_stream
from paysieve.schemas import TRANSACTION_SCHEMA
from paysieve.sources.outputs import BatchLog, Snapshot
from paysieve.sources.tables import read_table
from paysieve.streaming import alerts, ingest
from paysieve.streaming.replay import Replay, run_replay, start_replay
from tests.helpers import assert_same_rows, at, run_sql, table, values


def delete_last_commits(job_dir: Path) -> None:
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoint/*/commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()),
            default=None,
        )
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def run_with_crashes(start_job, logs, job_dir: Path):
    """Replay the logs sequentially in uneven batches, simulating a crash and restart after each batch."""
    replays = [
        Replay(
            log_df,
            str(job_dir / f"source-{index}"),
            time_col,
            order=log_df.columns[0],
            cuts=[400, 1300],
        )
        for index, (log_df, time_col) in enumerate(logs)
    ]
    for replay in replays:
        while replay.release():
            with start_replay(start_job, replays, str(job_dir)) as job:
                job.drain()
            delete_last_commits(job_dir)
    return run_replay(start_job, replays, str(job_dir))


def with_one_minute_blocks(start_job):
    return lambda stream, settings: start_job(stream, replace(settings, window_block=1))


JOBS = (
    "scoring notice_scoring hydration look_back windows redeliveries travel heuristics sharing blocklist drift totals "
    "archive arrival_scoring cache"
).split()


def read_published_records(spark, job_dir: Path, name: str) -> list[dict]:
    return [
        json.loads(line)
        for line in values(
            Snapshot(spark, str(job_dir / "output" / name), "text").read(), "value"
        )
    ]


def test_inactive_ids_are_evicted_from_state(spark, small_data, tmp_path):
    transactions_df = read_table(spark, small_data, "card_transactions")
    replay = Replay(transactions_df, str(tmp_path / "source"), cuts=[])
    with start_replay(ingest.start_redelivery_filter, [replay], str(tmp_path)) as job:
        replay.release()
        job.drain()
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint/passed"))
    assert 0 < state_df.select("key.transaction_id").distinct().count() < 10


def test_shadow_mode_emits_no_alerts_or_feedback(
    spark, awkward_data, tmp_path, two_partitions
):
    scored_df = shadow_score_stream(spark, awkward_data, str(tmp_path))
    (totals,) = read_published_records(spark, tmp_path, "totals")
    assert (
        totals["suppressed_count"] == scored_df.filter("fraud_score > 0.5").count() > 0
    )
    assert (
        totals["fraud_count"] == 0
        and read_published_records(spark, tmp_path, "alerts") == []
    )
    assert not (tmp_path / "output/feedback").exists()


def test_encrypted_message_scores_match_plaintext_scores(
    spark, awkward_data, tmp_path, two_partitions
):
    payments_df = read_table(spark, awkward_data, "card_transactions")
    encrypted_df = messages.to_messages(payments_df, SAMPLE_KEYS).join(
        payments_df.select("seq", "arrived_at"), "seq"
    )
    # Truncate the tokens to simulate corrupt messages.
    corrupt_df = encrypted_df.withColumns(
        {"seq": 2 * F.col("seq") - 1, "token": F.substring("token", 1, 120)}
    )
    encrypted_df.withColumn("seq", 2 * F.col("seq")).union(corrupt_df).write.parquet(
        str(tmp_path / "sealed_messages.parquet")
    )
    for table_name in ("labelled_history", "tree_models"):
        read_table(spark, awkward_data, table_name).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )

    scored_df = score_sealed_stream(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(scored_df, run_sql(scoring_sql.ON_TIME_VERDICTS, awkward_data))
    ids = values(payments_df, "transaction_id")
    expected_reasons = ["bad_token"] * len(ids) + [
        "missing_id" for transaction_id in ids if not transaction_id
    ]
    assert (
        values(
            BatchLog(spark, str(tmp_path / "output/refused")).read(), "status", "status"
        )
        == expected_reasons
    )
    assert read_published_records(spark, tmp_path, "totals")[0]["failed_count"] == len(
        expected_reasons
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (travel_alert_stream, entities_sql.TRAVEL_ALERTS),
        (suppress_redelivery_stream, ingest_sql.PASSED_DELIVERIES),
    ],
    ids=["travel", "redeliveries"],
)
def test_resume_after_log_append_matches_clean_run(
    spark, awkward_data, tmp_path, two_partitions, query, sql
):
    transactions_df = read_table(spark, awkward_data, "card_transactions")
    transactions_df.filter("seq < 700").write.parquet(
        str(tmp_path / "card_transactions.parquet")
    )
    initial_count = query(spark, str(tmp_path), str(tmp_path / "job")).count()
    resumed_df = query(spark, awkward_data, str(tmp_path / "job"))
    assert 0 < initial_count < resumed_df.count()
    assert_same_rows(resumed_df, run_sql(sql, awkward_data))
    with pytest.raises(ValueError, match="not a continuation"):
        query(spark, str(tmp_path), str(tmp_path / "job"))


def test_cache_job_retains_only_live_payloads(
    spark, awkward_data, tmp_path, two_partitions
):
    status_df = payload_cache_stream(spark, awkward_data, str(tmp_path))
    store_paths = [
        str(path)
        for path in [tmp_path / "output", *tmp_path.glob("checkpoint/*-handover")]
    ]
    stored_df = (
        spark.read.schema("seq bigint, payload string")
        .parquet(*store_paths, recursiveFileLookup=True)
        .dropna()
    )
    assert set(values(status_df, "fate")) >= {"purged", "expired", "replaced"}
    assert_same_rows(
        stored_df, status_df.filter("fate = 'live'").select("seq", "payload")
    )
