"""Batch and streaming fraud scoring with the deployed model and rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.sealing import SealingKeys
from paysieve.ml.explain import explain_transactions
from paysieve.ml.model import require_model
from paysieve.operators import monitoring, verdicts, views
from paysieve.plans.common import (
    SAMPLE_KEYS,
    resolve_output_dir,
    publish,
    run_stream_replay,
    load_stored_deployment,
)
from paysieve.plans.features import serving_features
from paysieve.sources.feedback_table import FeedbackTable
from paysieve.sources.folders import materialize
from paysieve.sources.outputs import Snapshot
from paysieve.sources.tables import read_optional_table, read_table
from paysieve.sources.verdict_store import VerdictStore
from paysieve.streaming import scoring
from paysieve.streaming.arrival_scoring import start_arrival_scoring
from paysieve.streaming.scorer import Scorer

_PAYMENT_COLUMNS = ("transaction_id", "user_id", "amount")
_VERDICT_COLUMNS = ("fraud_score", "is_fraud", "fraud_reason")


def _compute_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    deployment = load_stored_deployment(spark, data_dir)
    deliveries = read_table(spark, data_dir, "card_transactions").drop("arrived_at")
    payments = materialize(verdicts.payments(deliveries), "payments")
    return verdicts.hybrid_verdicts(payments, deployment.profiles, deployment.model)


def _build_scorer(spark: SparkSession, data_dir: str, shadow: bool = False) -> Scorer:
    deployment = load_stored_deployment(spark, data_dir)
    return Scorer(lambda: deployment, shadow=shadow)


def hybrid_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's verdict, with reasons from the model and the distance, fraud ring and merchant rules."""
    location_columns = ["lat", "lon", "ip_address", "distance_km"]
    return _compute_verdicts(spark, data_dir).select(
        *_PAYMENT_COLUMNS, "event_time", *_VERDICT_COLUMNS, *location_columns
    )


def explain_flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six serving features by absolute contribution for each payment the model flags."""
    model = require_model(read_optional_table(spark, data_dir, "tree_models"))
    return explain_transactions(
        model.score(serving_features(spark, data_dir)).filter("prediction = 1"), model
    )


def recent_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all verdicts into the published snapshot of the 100 most recent, and return that snapshot."""
    snapshot = Snapshot(spark, f"{resolve_output_dir(spark, out_dir)}/recent", "json")
    latest_verdicts = snapshot.merge(
        _compute_verdicts(spark, data_dir), views.recent_verdicts
    )
    return latest_verdicts.select(
        "transaction_id", "feed_rank", *views.REPORT_COLUMNS[1:]
    )


def user_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a table of payment count, spend and flagged payment count per user."""
    summary = monitoring.user_summary(_compute_verdicts(spark, data_dir))
    return publish(summary.sortWithinPartitions("user_id"), out_dir, "user_summary")


def lookup_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all verdicts, then look up the verdict and user totals for each transaction ID in ``feedback_edits``."""
    store = VerdictStore(spark, f"{resolve_output_dir(spark, out_dir)}/verdicts")
    store.publish(hybrid_verdicts(spark, data_dir))
    lookup_results = store.transactions(read_table(spark, data_dir, "feedback_edits"))
    return lookup_results.drop("lat", "lon", "ip_address", "distance_km")


def write_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert missing verdicts into the feedback table and return it, with inserted rows marked ``is_new``."""
    table = FeedbackTable(spark, f"{resolve_output_dir(spark, out_dir)}/feedback")
    table.start_from(read_table(spark, data_dir, "feedback_labels"))
    table.insert(_compute_verdicts(spark, data_dir))
    feedback_columns = [
        "feedback_id",
        "amount",
        "is_fraud",
        "fraud_score",
        "features_json",
        "confirmed_fraud",
        "scored_at",
    ]
    return table.read().select(
        "transaction_id", *feedback_columns, (F.col("batch_id") > 0).alias("is_new")
    )


def score_transaction_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the transaction stream and return a verdict for each on-time payment."""
    start_query = partial(
        scoring.start_transaction_scoring, scorer=_build_scorer(spark, data_dir)
    )
    scored = run_stream_replay(
        read_table(spark, data_dir, "card_transactions"),
        start_query,
        out_dir,
        "arrived_at",
    )
    return scored.select(*_PAYMENT_COLUMNS, "event_time", *_VERDICT_COLUMNS)


def score_on_arrival_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each on-time payment in the micro-batch it arrives in, using only payments up to its log offset."""
    start_query = partial(start_arrival_scoring, scorer=_build_scorer(spark, data_dir))
    scored = run_stream_replay(
        read_table(spark, data_dir, "card_transactions"), start_query, out_dir
    )
    tx_count = F.col("tx_count_1h").cast("bigint")
    return scored.select(
        "transaction_id",
        "seq",
        "user_id",
        "amount",
        tx_count,
        "amount_last_1h",
        *_VERDICT_COLUMNS,
    )


def shadow_score_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the stream in shadow mode: allow every payment and report the signals that would have flagged it."""
    start_query = partial(
        scoring.start_transaction_scoring,
        scorer=_build_scorer(spark, data_dir, shadow=True),
    )
    scored = run_stream_replay(
        read_table(spark, data_dir, "card_transactions"),
        start_query,
        out_dir,
        "arrived_at",
    )
    return scored.select(
        *_PAYMENT_COLUMNS, "fraud_score", "is_fraud", "would_flag", "fraud_reason"
    )


def score_sealed_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: SealingKeys = SAMPLE_KEYS,
) -> DataFrame:
    """Decrypt and score a stream of encrypted payment messages."""
    start_query = partial(
        scoring.start_sealed_scoring, scorer=_build_scorer(spark, data_dir), keys=keys
    )
    scored = run_stream_replay(
        read_table(spark, data_dir, "sealed_messages"),
        start_query,
        out_dir,
        "arrived_at",
    )
    return scored.select(*_PAYMENT_COLUMNS, "event_time", *_VERDICT_COLUMNS)


def score_notice_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the latest payment referenced by the notice stream for each user and sliding window."""
    read_cache = partial(read_table, spark, data_dir, "cached_payloads")
    start_query = partial(
        scoring.start_notice_scoring,
        scorer=_build_scorer(spark, data_dir),
        read_cache=read_cache,
    )
    scored = run_stream_replay(
        read_table(spark, data_dir, "ready_notices"), start_query, out_dir, "arrived_at"
    )
    tx_count = F.col("tx_count_1h").cast("bigint")
    return scored.select(
        "window_start",
        "user_id",
        "transaction_id",
        "amount",
        tx_count,
        "amount_last_1h",
        *_VERDICT_COLUMNS,
    )
