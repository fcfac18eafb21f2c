"""Hyperparameter tuning for gradient-boosted trees, using out-of-time validation."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.jobs.training import Examples, model_store
from paysieve.ml import metrics
from paysieve.ml.boosting import WEIGHTED_TREES, TreeSettings, fit_forests
from paysieve.ml.deployment import Deployment
from paysieve.ml.model import Model, predict_probabilities
from paysieve.schemas import LABEL
from paysieve.session import create_literal_df
from paysieve.sources.outputs import BatchLog, Snapshot

DEFAULT_TRIALS = tuple(
    replace(WEIGHTED_TREES, max_depth=depth, learning_rate=rate, tree_count=num_trees)
    for depth, rate, num_trees in product((3, 5), (0.05, 0.2), (10, 20, 40, 60, 80))
)


def fit_trials(examples: Examples, trials: Sequence[TreeSettings]) -> list[Model]:
    """Return one fitted model per trial.

    Boosting is additive, so trials that differ only in ``tree_count`` share a single fit of the largest ensemble.
    """
    largest_trials: dict[TreeSettings, TreeSettings] = {}
    for trial in sorted(trials, key=lambda trial: trial.tree_count):
        largest_trials[replace(trial, tree_count=0)] = trial
    forests = dict(
        zip(
            largest_trials,
            fit_forests(
                examples.train, examples.features, list(largest_trials.values())
            ),
        )
    )

    def build_truncated_model(trial: TreeSettings) -> Model:
        forest = forests[replace(trial, tree_count=0)]
        return Model((replace(forest, trees=forest.trees[: trial.tree_count]),))

    return [build_truncated_model(trial) for trial in trials]


def tune(
    examples: Examples, out_dir: str, trials: Sequence[TreeSettings] = DEFAULT_TRIALS
) -> DataFrame:
    """Evaluate each trial at its best threshold, then publish the best model and its hyperparameters.

    The results of all trials are appended to ``trials`` under ``out_dir`` and returned.
    """
    spark = examples.table.sparkSession
    models = fit_trials(examples, trials)
    scores_df = examples.test.select(
        LABEL, predict_probabilities(models).alias("scores")
    )
    predictions_df = scores_df.select(
        LABEL, F.posexplode_outer("scores").alias("trial", "fraud_score")
    )
    params_df = create_literal_df(
        spark,
        [
            (index, trial.tree_count, trial.max_depth, trial.learning_rate)
            for index, trial in enumerate(trials)
        ],
        "trial int, tree_count int, max_depth int, learning_rate double",
    )
    results_df = params_df.join(
        metrics.best_threshold(predictions_df, ["trial"]), "trial"
    ).select(
        (F.col("trial") + 1).alias("trial_no"),
        *params_df.columns[1:],
        F.lit(examples.train.count()).cast("bigint").alias("train_rows"),
        F.expr("tp + fp + fn + tn AS validation_rows"),
        F.expr("tp + fn AS validation_frauds"),
        *("threshold", "tp", "fp", "fn", "tn"),
        metrics.f_score(2).alias("f2_score"),
    )
    is_best = F.row_number().over(Window.orderBy(F.desc("f2_score"), "trial_no")) == 1
    trials_df = BatchLog(spark, f"{out_dir}/trials").append(
        results_df.withColumn("is_best", is_best)
    )

    best_trial = (
        Snapshot(spark, f"{out_dir}/best_settings", "json")
        .publish(trials_df.filter("is_best"))
        .first()
    )
    if best_trial is not None:
        best_model = replace(
            models[best_trial.trial_no - 1], threshold=best_trial.threshold
        )
        model_store(spark, out_dir).publish(
            Deployment(best_model, examples.profiles, "trailing")
        )
    return trials_df
