"""Plans that build feature tables from the labelled history and live payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.ml.splitting import with_train_flag
from paysieve.operators import features, verdicts
from paysieve.operators.history import with_event_time
from paysieve.plans.common import (
    resolve_output_dir,
    publish,
    load_timestamped_history,
    load_timestamped_payments,
)
from paysieve.schemas import FEATURES, LABEL
from paysieve.session import run_concurrently
from paysieve.sources.folders import materialize
from paysieve.sources.tables import read_table


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_history")


def calendar_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hour, weekday, weekend and night flags, and cyclical hour encoding for each historical payment."""
    event_times = with_event_time(
        _read_history(spark, data_dir).select("row_no", "time_text")
    )
    return publish(
        features.with_calendar_features(event_times), out_dir, "temporal_features"
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each user's payment amounts."""
    return features.compute_user_profiles(_read_history(spark, data_dir))


def terminal_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each terminal."""
    return features.compute_terminal_fraud_rates(_read_history(spark, data_dir))


def deviation_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each historical payment's amount z-score and ratio to the user's mean."""
    history = _read_history(spark, data_dir)
    features_df = features.with_deviation_features(
        history, features.compute_user_profiles(history)
    )
    columns = [
        "row_no",
        "user_id",
        "user_amount_mean",
        "user_amount_std",
        "amount_z_score",
        "avg_diff_ratio",
    ]
    return publish(features_df.select(*columns), out_dir, "statistical_features")


def running_velocity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the user's running payment count and cumulative spend at each historical payment."""
    payments = load_timestamped_history(spark, data_dir, "user_id", "amount").dropna(
        subset="user_id"
    )
    return publish(
        features.with_running_velocity(payments).drop("event_time", "amount"),
        out_dir,
        "velocity_features",
    )


def merge_stored_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the temporal, statistical and velocity feature tables concurrently, then join them to the history."""
    output_dir = resolve_output_dir(spark, out_dir)
    stages = (calendar_features, deviation_features, running_velocity)
    tables = run_concurrently(
        spark, [partial(stage, spark, data_dir, output_dir) for stage in stages]
    )
    base = _read_history(spark, data_dir).select(
        "row_no", "transaction_id", "user_id", "amount", LABEL
    )
    return features.merge_feature_tables(base, tables, "row_no")


def training_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the 14 features and label for each historical payment from running counts and full-table statistics."""
    features_df = features.build_running_features(
        load_timestamped_payments(spark, data_dir)
    ).fillna({LABEL: 0})
    return publish(features_df.select("row_no", *FEATURES, LABEL), out_dir, "features")


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 14 features using trailing time windows and statistics fitted on the training period only."""
    features_df = features.build_trailing_features(
        with_train_flag(load_timestamped_payments(spark, data_dir))
    ).fillna({LABEL: 0})
    return features_df.select("row_no", "is_train", *FEATURES, LABEL)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 14 features for each live payment using the serving-time definitions."""
    required_columns = ["seq", "transaction_id", "user_id", "amount", "event_time"]
    deliveries = read_table(spark, data_dir, "card_transactions").select(
        *required_columns
    )
    payments = materialize(verdicts.payments(deliveries), "payments")
    features_df = verdicts.with_serving_features(
        payments, user_profiles(spark, data_dir)
    )
    return features_df.select("transaction_id", "user_id", *FEATURES)
