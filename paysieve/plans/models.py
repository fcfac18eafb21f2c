"""Plans for scoring with stored models, explaining their predictions, and evaluating them on reviewed labels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numbers import is_finite
from paysieve.functions.times import utc_date
from paysieve.jobs import evaluation
from paysieve.ml import explain, metrics
from paysieve.ml import model as models
from paysieve.ml.deployment import Deployment, ModelStore
from paysieve.ml.model import MEMBER_SCORES, Model
from paysieve.operators.feedback import filter_reviewed
from paysieve.operators.views import get_latest_features
from paysieve.plans.common import resolve_output_dir, publish, run_stream_replay
from paysieve.schemas import LABEL
from paysieve.sources.outputs import BatchLog
from paysieve.sources.tables import read_optional_table, read_table
from paysieve.streaming.scoring import start_feature_scoring

# Default decision threshold for evaluating stored scores.
OPERATING_THRESHOLD = 0.15


def _load_deployed_model(spark: SparkSession, data_dir: str) -> Model:
    return models.require_model(read_optional_table(spark, data_dir, "tree_models"))


def _load_ensemble(spark: SparkSession, data_dir: str) -> list[Model]:
    return models.load_models(
        read_table(spark, data_dir, "tree_models"), newest=len(MEMBER_SCORES)
    )


def _read_latest_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_features(read_table(spark, data_dir, "feature_log"))


def _read_reviewed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    feedback = read_table(spark, data_dir, "feedback_labels")
    return evaluation.reviewed_cases(
        feedback, read_table(spark, data_dir, "feature_log")
    )


def _read_reviewed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_reviewed(read_table(spark, data_dir, "feedback_labels")).filter(
        is_finite("fraud_score")
    )


def score_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature log row with the latest stored model, returning the margin, probability and prediction."""
    model = _load_deployed_model(spark, data_dir)
    feature_log = read_table(spark, data_dir, "feature_log")
    model.check_inputs(feature_log)
    version = F.lit(model.version).cast("bigint").alias("model_version")
    return (
        feature_log.select(
            "seq", "transaction_id", version, model.margin().alias("margin")
        )
        .withColumn("fraud_score", models.sigmoid(F.col("margin")))
        .withColumn("prediction", models.prediction())
    )


def ensemble_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each transaction with the three latest models and publish the per-member and blended scores."""
    output_dir = resolve_output_dir(spark, out_dir)
    scored = models.with_member_scores(
        _read_latest_inputs(spark, data_dir), _load_ensemble(spark, data_dir)
    )
    member_scores = publish(
        scored.unpivot("transaction_id", list(MEMBER_SCORES), "member", "score"),
        output_dir,
        "member_scores",
    )
    return publish(
        models.with_blended_score(models.align_scores(member_scores, "transaction_id")),
        output_dir,
        "scores",
    )


def explain_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six features that contribute most to each logged transaction's score."""
    return explain.explain_transactions(
        _read_latest_inputs(spark, data_dir), _load_deployed_model(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the size of their contribution to the deployed model's scores."""
    return explain.feature_importance(
        _read_latest_inputs(spark, data_dir), _load_deployed_model(spark, data_dir)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each candidate threshold on the reviewed transactions and publish the best one as JSON."""
    output_dir = resolve_output_dir(spark, out_dir)
    sweep = publish(
        metrics.threshold_sweep(_read_reviewed_scores(spark, data_dir)),
        output_dir,
        "sweep",
    )
    publish(
        sweep.filter("is_best").select("threshold"), output_dir, "threshold", "json"
    )
    return sweep


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, derived metrics, error cost and quality gate result for reviewed transactions."""
    return metrics.classification_metrics(
        _read_reviewed_scores(spark, data_dir), threshold
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision from the stored scores of reviewed transactions."""
    return metrics.ranking_metrics(_read_reviewed_scores(spark, data_dir))


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily ROC AUC and average precision from score histograms."""
    scores_with_date = _read_reviewed_scores(spark, data_dir).withColumn(
        "score_date", utc_date("scored_at")
    )
    return metrics.approximate_ranking_metrics(scores_with_date, ["score_date"])


def validate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's classification report and confusion matrix on the reviewed transactions."""
    return evaluation.validate_model(
        _load_deployed_model(spark, data_dir), _read_reviewed_inputs(spark, data_dir)
    )


def evaluate_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute metrics and the quality gate result for the ensemble of the three latest models at its best threshold."""
    output_dir = resolve_output_dir(spark, out_dir)
    scored = models.with_member_scores(
        _read_reviewed_inputs(spark, data_dir), _load_ensemble(spark, data_dir)
    )
    scores = publish(
        models.with_blended_score(scored).select(
            "transaction_id", LABEL, "fraud_score"
        ),
        output_dir,
        "scores",
    )
    metric_columns = [
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "f2_score",
        "roc_auc",
        "average_precision",
    ]
    metrics_df = evaluation.evaluate(scores, output_dir)
    return metrics_df.select(
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        *metric_columns,
        "error_cost",
        "passes_gate",
    )


def promote_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each stored model on the reviewed transactions and publish the champion."""
    output_dir = resolve_output_dir(spark, out_dir)
    challengers = [
        Deployment(model)
        for model in models.load_models(read_table(spark, data_dir, "tree_models"))
    ]
    model_store = ModelStore(spark, f"{output_dir}/model")
    run_log = BatchLog(spark, f"{output_dir}/runs")
    return evaluation.promote(
        challengers, _read_reviewed_inputs(spark, data_dir), model_store, run_log
    )


def model_swap_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feature log as a stream, scoring each row with the model that was active at its timestamp."""
    start_query = partial(
        start_feature_scoring,
        read_models=partial(read_table, spark, data_dir, "tree_models"),
    )
    return run_stream_replay(
        read_table(spark, data_dir, "feature_log"), start_query, out_dir
    )
