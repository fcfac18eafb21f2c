"""Training data preparation and model training, tuning and retraining."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numbers import finite_or_null, is_finite
from paysieve.jobs import training, tuning
from paysieve.jobs.feedback_loop import FeedbackLoop
from paysieve.jobs.training import TrainingConfig
from paysieve.jobs.upload_audit import append_detections
from paysieve.ml import scaling, splitting
from paysieve.ml.boosting import (
    BALANCED_TREES,
    PLAIN_TREES,
    WEIGHTED_TREES,
    TreeSettings,
)
from paysieve.ml.model import require_model
from paysieve.ml.neighbours import nearest_neighbours
from paysieve.ml.oversampling import NEIGHBOURS, interpolate
from paysieve.operators.relational import union_all
from paysieve.plans.common import (
    resolve_output_dir,
    publish,
    run_stream_replay,
    load_timestamped_history,
    load_timestamped_payments,
)
from paysieve.schemas import COMPONENTS, LABEL
from paysieve.sources.outputs import BatchLog
from paysieve.sources.tables import read_optional_table, read_table
from paysieve.streaming.scorer import Scorer
from paysieve.streaming.scoring import start_transaction_scoring

# Target recall for the approximate nearest neighbour search.
NEIGHBOUR_RECALL = 0.96

# The daily ensemble with few trees and a high learning rate, so that one run can simulate many days.
SMOKE_TEST_CONFIG = TrainingConfig(
    members=tuple(
        replace(member, tree_count=10, learning_rate=0.3)
        for member in TrainingConfig().members
    )
)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank historical payments by time, assigning earlier ones to the training set and later ones to the test set."""
    return splitting.time_split(load_timestamped_history(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's class counts and the class weights that correct the imbalance."""
    return splitting.class_balance(
        splitting.with_train_flag(
            load_timestamped_history(spark, data_dir, LABEL)
        ).filter("is_train")
    )


def robust_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale historical amounts by the training set's median and interquartile range, and save the scaler."""
    history = splitting.with_train_flag(
        load_timestamped_history(spark, data_dir, "amount")
    )
    scaler = scaling.fit_scaler(history.filter("is_train"))
    publish(scaler.to_table(spark), out_dir, "scaler")
    amount = finite_or_null("amount")
    return history.select(
        "row_no",
        "is_train",
        amount.alias("raw_amount"),
        scaler.scale(amount).alias("scaled_amount"),
        *scaler.columns(),
    )


def robust_scale_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the amount scaler from approximate quartiles of the training set, then save and return it."""
    history = splitting.with_train_flag(
        load_timestamped_history(spark, data_dir, "amount")
    )
    return publish(
        scaling.approximate_quartiles(history.filter("is_train")), out_dir, "scaler"
    )


def _read_card_vectors(spark: SparkSession, data_dir: str, label: int) -> DataFrame:
    """Return ``(row_no, vector)`` for one class of the card dataset, dropping rows with null or non-finite components."""
    cards = read_table(spark, data_dir, "card_dataset").filter(
        F.col("class_label") == label
    )
    return cards.select("row_no", F.array(*COMPONENTS).alias("vector")).filter(
        F.forall("vector", is_finite)
    )


def _find_fraud_neighbours(
    spark: SparkSession, data_dir: str, recall: float | None
) -> DataFrame:
    pairs = nearest_neighbours(
        _read_card_vectors(spark, data_dir, 1).toDF("id", "vector"), NEIGHBOURS, recall
    )
    return pairs.toDF("row_no", "neighbour_rank", "neighbour_row_no", "pair_distance")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's five nearest neighbours within the fraud class of the card dataset."""
    return _find_fraud_neighbours(spark, data_dir, recall=None)


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's five approximate nearest neighbours within the fraud class, using a bounded number of comparisons."""
    return _find_fraud_neighbours(spark, data_dir, NEIGHBOUR_RECALL)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate enough synthetic fraud samples by interpolation (SMOTE) to balance the card dataset's classes."""
    fraud_vectors = _read_card_vectors(spark, data_dir, 1).toDF("key", "vector")
    samples = interpolate(
        fraud_vectors,
        _read_card_vectors(spark, data_dir, 0).count() - fraud_vectors.count(),
    )
    renamed_samples = samples.toDF(
        "sample_no", "base_row_no", "neighbour_row_no", "gap", "components"
    )
    return renamed_samples.withColumn("class_label", F.lit(1))


def prepare_training_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split, scale, balance and store the training and test sets; return summary statistics per split and class."""
    output_dir = resolve_output_dir(spark, out_dir)
    examples = training.running_examples(
        load_timestamped_payments(spark, data_dir), output_dir
    )
    train, test, scaler = training.prepare_sets(examples, output_dir)
    summaries = (
        training.describe_set(split_df).select(
            F.lit(name).alias("split_name"), "*", *scaler.columns()
        )
        for name, split_df in {"train": train, "test": test}.items()
    )
    return union_all(*summaries)


def _train_on_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: TreeSettings,
    oversample: bool = False,
) -> DataFrame:
    output_dir = resolve_output_dir(spark, out_dir)
    examples = training.trailing_examples(
        load_timestamped_payments(spark, data_dir), output_dir
    )
    return training.train_model(examples, settings, output_dir, oversample)


def train_weighted_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the main model, boosted trees with the fraud class upweighted, and return its test set scores."""
    return _train_on_history(spark, data_dir, out_dir, WEIGHTED_TREES)


def train_balanced_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train boosted trees with balanced class weights and return the test set scores."""
    return _train_on_history(spark, data_dir, out_dir, BALANCED_TREES)


def train_plain_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train unweighted boosted trees on oversampled data and return the test set scores."""
    return _train_on_history(spark, data_dir, out_dir, PLAIN_TREES, oversample=True)


def train_component_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model on the card dataset's anonymised components and return the test set scores."""
    output_dir = resolve_output_dir(spark, out_dir)
    examples = training.component_examples(
        read_table(spark, data_dir, "card_dataset"), output_dir
    )
    return training.train_model(examples, WEIGHTED_TREES, output_dir)


def tune_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate twenty hyperparameter configurations of the boosted trees on an out-of-time holdout set."""
    output_dir = resolve_output_dir(spark, out_dir)
    return tuning.tune(
        training.trailing_examples(
            load_timestamped_payments(spark, data_dir), output_dir
        ),
        output_dir,
    )


def retrain_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Run the daily training job on history and feedback, and return the published ensemble's test scores."""
    feedback = read_optional_table(spark, data_dir, "feedback_labels")
    history = read_table(spark, data_dir, "labelled_history")
    return training.retrain(
        history, feedback, resolve_output_dir(spark, out_dir), config
    )


def retrain_assembled_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Combine card data, feedback and audit detections, train on them as stored, and return the ensemble's test scores."""
    output_dir = resolve_output_dir(spark, out_dir)
    feedback, upload_lines = (
        read_optional_table(spark, data_dir, name)
        for name in ("feedback_labels", "upload_lines")
    )
    history = training.assemble_history(
        read_table(spark, data_dir, "card_dataset"), feedback, output_dir
    )
    detections = (
        None
        if upload_lines is None
        else append_detections(
            upload_lines, BatchLog(spark, f"{output_dir}/detections")
        )
    )
    return training.retrain_assembled(history, detections, output_dir, config)


def serve_retrained_model_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TreeSettings = WEIGHTED_TREES,
) -> DataFrame:
    """Train and publish a model, then score the transaction stream using only the published artifacts.

    A run that resumes in the same ``out_dir`` reuses the published model.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    store = training.model_store(spark, f"{output_dir}/training")
    if store.is_empty():
        training.train_live_model(
            read_table(spark, data_dir, "labelled_history"),
            f"{output_dir}/training",
            settings,
        )
    start_query = partial(start_transaction_scoring, scorer=Scorer(store.load))
    scored = run_stream_replay(
        read_table(spark, data_dir, "card_transactions"),
        start_query,
        output_dir,
        "arrived_at",
    )
    threshold = F.lit(store.load().model.threshold).alias("threshold")
    is_fraud = F.col("is_model_hit").cast("int").alias("is_fraud")
    return scored.select("transaction_id", "amount", "fraud_score", threshold, is_fraud)


def feedback_loop_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: TrainingConfig = SMOKE_TEST_CONFIG,
) -> DataFrame:
    """Run daily scoring, retraining and model promotion, and return one row of model metrics per day.

    Passing ``TrainingConfig()`` runs the full daily training job for every day in the log, which is expensive.
    """
    initial_model = require_model(read_optional_table(spark, data_dir, "tree_models"))
    deliveries = read_table(spark, data_dir, "card_transactions")
    loop = FeedbackLoop(
        read_table(spark, data_dir, "labelled_history"),
        resolve_output_dir(spark, out_dir),
        config,
    )
    return loop.run(
        deliveries, read_table(spark, data_dir, "feedback_labels"), initial_model
    )
