"""A deployable model: one or more weighted forests with their scaler and threshold.

A model table has one row per forest: ``model_version``, ``active_from``, ``amount_median``, ``amount_iqr``,
``threshold``, ``model_json`` and, for ensembles, ``member_no`` and ``weight``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.ml.forest import Forest, predict_margins
from paysieve.ml.scaling import AmountScaler
from paysieve.operators.relational import require_columns, union_all
from paysieve.schemas import FEATURES
from paysieve.session import create_literal_df

# The weights of an ensemble's first, second and third member.
ENSEMBLE_WEIGHTS = (0.4, 0.35, 0.25)
MEMBER_SCORES = ("score_a", "score_b", "score_c")

# Models are collected to the driver, so limit the number of forests loaded at once.
MAX_LOADED_FORESTS = 512


class NoModelError(LookupError):
    """Raised when a job requires a model but none is available."""


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert float columns to a column-major matrix, with nulls as NaN."""
    return np.stack([values.to_numpy(zero_copy_only=False) for values in columns]).T


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def blend_scores(
    scores: Sequence[Column], weights: Sequence[float] = ENSEMBLE_WEIGHTS
) -> Column:
    return sum(
        (weight * score for weight, score in zip(weights, scores, strict=True)),
        start=F.lit(0.0),
    )


@dataclass(frozen=True, eq=False)
class Model:
    forests: tuple[Forest, ...]
    weights: tuple[float, ...] = (1.0,)
    scaler: AmountScaler = AmountScaler()
    threshold: float = 0.5
    version: int = 0

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.forests[0].feature_names

    def check_inputs(self, df: DataFrame) -> None:
        require_columns(df, self.feature_names, f"the input of model {self.version}")

    def inputs(self) -> list[Column]:
        """Return the feature columns in model order as 32-bit floats, with the amount scaled."""
        features = (
            self.scaler.scale(name) if name == "amount" else F.col(name)
            for name in self.feature_names
        )
        return [feature.cast("float") for feature in features]

    def margin(self, member_index: int = 0) -> Column:
        """Return the log-odds of fraud predicted by one forest.

        Trees are evaluated on Arrow batches because ``CASE`` expressions would exceed the JVM's compilation limits.
        """
        forest = self.forests[member_index]

        @F.arrow_udf("double")
        def forest_margin(*columns: pa.Array) -> pa.Array:
            return pa.array(forest.margins(to_feature_matrix(columns)))

        return forest_margin(*self.inputs())

    def member_probabilities(self) -> list[Column]:
        return [
            sigmoid(self.margin(member_index))
            for member_index in range(len(self.forests))
        ]

    def probability(self) -> Column:
        return blend_scores(self.member_probabilities(), self.weights)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_score`` and ``prediction``, which is 1 when the score exceeds 0.5."""
        self.check_inputs(df)
        return df.withColumn("fraud_score", self.probability()).withColumn(
            "prediction", prediction()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to model table rows, with ``active_from`` set to the current time."""
        rows = [
            (
                self.version,
                member_no,
                weight,
                self.scaler.median,
                self.scaler.iqr,
                self.threshold,
                forest.to_json(),
            )
            for member_no, (forest, weight) in enumerate(
                zip(self.forests, self.weights, strict=True)
            )
        ]
        schema = (
            "model_version bigint, member_no int, weight double, amount_median double, amount_iqr double, "
            "threshold double, model_json string"
        )
        return create_literal_df(spark, rows, schema).withColumn(
            "active_from", F.current_timestamp()
        )


def predict_probabilities(models: Sequence[Model]) -> Column:
    """Return an array with one probability per model. Models must have one forest each and identical inputs."""
    forests = [model.forests[0] for model in models]

    @F.arrow_udf("array<double>")
    def forest_margins(*columns: pa.Array) -> pa.Array:
        margins = predict_margins(forests, to_feature_matrix(columns)).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(margins) + 1, len(forests), np.int32), margins
        )

    return F.transform(forest_margins(*models[0].inputs()), sigmoid)


def prediction() -> Column:
    return (F.col("fraud_score") > 0.5).cast("int")


def load_models(
    table: DataFrame, newest: int | None = None, feature_names: Sequence[str] = FEATURES
) -> list[Model]:
    """Load models from a model table in descending version order, limited to ``newest`` versions if given."""
    if newest is not None:
        versions = (
            table.select("model_version")
            .distinct()
            .orderBy(F.desc("model_version"))
            .limit(newest)
        )
        table = table.join(versions, "model_version", "left_semi")
    rows = [row.asDict() for row in table.take(MAX_LOADED_FORESTS + 1)]
    if len(rows) > MAX_LOADED_FORESTS:
        raise ValueError(
            f"more than {MAX_LOADED_FORESTS} forests; select the model versions that you need"
        )
    rows.sort(key=lambda row: (-row["model_version"], row.get("member_no", 0)))

    models = []
    for version, group in groupby(rows, key=lambda row: row["model_version"]):
        members = list(group)
        models.append(
            Model(
                forests=tuple(
                    Forest.from_json(member["model_json"], feature_names)
                    for member in members
                ),
                weights=tuple(member.get("weight", 1.0) for member in members),
                scaler=AmountScaler.from_row(members[0]),
                threshold=members[0]["threshold"],
                version=version,
            )
        )
    return models


def load_latest_model(table: DataFrame | None) -> Model | None:
    """Load the model with the highest version, or return None if there are no models."""
    return None if table is None else next(iter(load_models(table, newest=1)), None)


def require_model(table: DataFrame | None) -> Model:
    model = load_latest_model(table)
    if model is None:
        raise NoModelError(
            "no model has been published; train one or load one into the model table"
        )
    return model


def read_model_file(spark: SparkSession, path: str) -> Model:
    """Read an externally trained JSON model, using no scaling and the default threshold of 0.5."""
    return Model(
        (
            Forest.from_json(
                spark.read.text(path, wholetext=True).first().value, FEATURES
            ),
        )
    )


def with_member_scores(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add the scores of three stored models in one pass. Missing members default to the first model's score."""
    if not models:
        raise NoModelError("an ensemble needs at least one model")
    for model in models:
        model.check_inputs(df)
    scored = df.withColumns(
        {name: model.probability() for name, model in zip(MEMBER_SCORES, models)}
    )
    return scored.withColumns(
        {name: F.col(MEMBER_SCORES[0]) for name in MEMBER_SCORES[len(models) :]}
    )


def align_scores(scores: DataFrame, key: str) -> DataFrame:
    """Pivot ``(key, member, score)`` rows to one row per key, dropping keys that lack any member's score."""
    score_cols = (
        F.max(F.when(F.col("member") == name, F.col("score"))).alias(name)
        for name in MEMBER_SCORES
    )
    return scores.groupBy(key).agg(*score_cols).dropna()


def with_blended_score(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "fraud_score", blend_scores([F.col(name) for name in MEMBER_SCORES])
    )


def score_by_schedule(df: DataFrame, table: DataFrame, time_col: str) -> DataFrame:
    """Score each row with the model that was active at its ``time_col``, and flag it by that model's threshold.

    Ties on activation time go to the highest version. Rows that predate the first model get nulls.
    ``df`` is scanned once per model that was active during its time range.
    """
    time_micros = F.unix_micros(time_col)
    min_time, max_time = df.agg(F.min(time_micros), F.max(time_micros)).first()
    activation_window = Window.orderBy("start", "model_version")
    active_periods = (
        table.select("model_version", F.unix_micros("active_from").alias("start"))
        .distinct()
        .withColumn("stop", F.lead("start", default=2**63 - 1).over(activation_window))
        .filter(
            (F.col("start") <= F.lit(max_time))
            & (F.col("stop") > F.greatest("start", F.lit(min_time)))
        )
        .collect()
    )
    periods_by_version = {period.model_version: period for period in active_periods}

    unscored = (
        df.filter(time_micros < min(period.start for period in active_periods))
        if active_periods
        else df
    )
    output_types = {
        "model_version": "bigint",
        "fraud_score": "double",
        "is_fraud": "int",
    }
    result_dfs = [
        unscored.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
    ]
    for model in load_models(
        table.filter(F.col("model_version").isin(list(periods_by_version)))
    ):
        period = periods_by_version[model.version]
        scored = model.score(
            df.filter((time_micros >= period.start) & (time_micros < period.stop))
        ).drop("prediction")
        is_fraud = (F.col("fraud_score") >= model.threshold).cast("int")
        result_dfs.append(
            scored.withColumns(
                {"model_version": F.lit(model.version), "is_fraud": is_fraud}
            )
        )
    return union_all(*result_dfs)
