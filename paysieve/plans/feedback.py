"""Plans that maintain the feedback table: snapshots, label reviews, edits, archiving and history merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.jobs.training import assemble_history
from paysieve.operators import deliveries, feedback, history
from paysieve.plans.common import resolve_output_dir, publish, run_stream_replay
from paysieve.schemas import LABEL, SNAPSHOT_KEYS
from paysieve.sources.tables import read_optional_table, read_table
from paysieve.streaming.monitoring import start_archive


def _read_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_labels")


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feature log row to the 37-value snapshot stored in the feedback table."""
    feature_log = read_table(spark, data_dir, "feature_log")
    values = F.array(*feedback.snapshot_values(feature_log)).alias("snapshot_values")
    return feedback.with_feature_snapshot(feature_log).select(
        "seq", "transaction_id", values, "features_json"
    )


def expand_recent_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the feature snapshots from the last seven days of feedback into training columns."""
    as_of = feedback.get_last_scored_at(_read_feedback(spark, data_dir))
    expanded = feedback.expand_snapshots(
        feedback.filter_recent_feedback(_read_feedback(spark, data_dir), as_of)
    )
    return expanded.select(
        "transaction_id", LABEL, *(key.lower() for key in SNAPSHOT_KEYS)
    )


def confirm_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply analyst reviews to the stored feedback and derive the training label."""
    confirmed = feedback.apply_label_reviews(
        _read_feedback(spark, data_dir), read_table(spark, data_dir, "feedback_edits")
    )
    label = feedback.training_label()
    return publish(confirmed, out_dir, "confirmed_feedback").select(
        "transaction_id",
        "is_fraud",
        "confirmed_fraud",
        "confirmed_at",
        label.alias("training_label"),
        (label != F.col("is_fraud")).alias("is_overturned"),
    )


def apply_feedback_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot of the edited feedback amounts, rebuilt from the original table so reruns are idempotent."""
    edited = feedback.apply_edits(
        _read_feedback(spark, data_dir), read_table(spark, data_dir, "feedback_edits")
    )
    return publish(edited, out_dir, "edited_feedback")


def unscored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that have no scoring result in the feedback table yet."""
    columns = ["transaction_id", "seq", "user_id", "amount", "event_time"]
    payments = read_table(spark, data_dir, "card_transactions").select(*columns)
    return deliveries.unscored_transactions(payments, _read_feedback(spark, data_dir))


def merge_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the last seven days of feedback into the labelled history, keeping the history row on ID conflicts."""
    merged = history.merge_feedback(
        read_table(spark, data_dir, "labelled_history"), _read_feedback(spark, data_dir)
    )
    return publish(merged, out_dir, "history")


def assemble_training_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a training history that combines the anonymised card data with the last seven days of feedback."""
    cards_df = read_table(spark, data_dir, "card_dataset")
    feedback_df = read_optional_table(spark, data_dir, "feedback_labels")
    return assemble_history(cards_df, feedback_df, resolve_output_dir(spark, out_dir))


def archive_scored_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the stream of scored transactions by date."""
    archived = run_stream_replay(
        _read_feedback(spark, data_dir), start_archive, out_dir, order="feedback_id"
    )
    return archived.select(
        "transaction_id",
        "archive_date",
        "amount",
        "is_fraud",
        "fraud_score",
        "features_json",
        "scored_at",
    )
