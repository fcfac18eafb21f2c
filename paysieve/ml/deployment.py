"""Publish and load a model together with the artifacts needed for scoring."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.ml.model import Model, NoModelError, require_model
from paysieve.operators import features
from paysieve.operators.look_back import RollingMetric
from paysieve.operators.relational import require_columns
from paysieve.schemas import COMPONENTS
from paysieve.sources.folders import exists
from paysieve.sources.outputs import Snapshot

_LOOKUP_TABLES = ("profiles", "terminal_rates")


@dataclass(frozen=True, eq=False)
class Deployment:
    """A model, its feature lookup tables, and the feature definition it was trained with.

    ``is_published`` marks a deployment loaded from a :class:`ModelStore`; scorers then use its tuned threshold.
    """

    model: Model | None
    profiles: DataFrame | None = None
    definition: Literal["serving", "trailing"] = "serving"
    terminal_rates: DataFrame | None = None
    is_published: bool = False

    @property
    def look_back(self) -> tuple[RollingMetric, ...]:
        return (
            features.TRAILING_ROLLING_METRICS
            if self.definition == "trailing"
            else features.SERVING_ROLLING_METRICS
        )

    def with_features(self, velocity_df: DataFrame) -> DataFrame:
        """Add the model's features to payments that already have the :attr:`look_back` columns.

        A stream's rolling metrics are fixed at startup, so changing the feature definition requires a new stream.
        """
        require_columns(
            velocity_df,
            [metric.name for metric in self.look_back],
            f"the input of {self.definition} features",
        )
        if self.profiles is None:
            raise ValueError(
                "scoring payments needs user profiles, and this model was published without any"
            )
        if self.definition == "serving":
            return features.build_serving_features(velocity_df, self.profiles)
        enriched_df = features.join_terminal_rates(velocity_df, self.terminal_rates)
        features_df = features.finalize_features(enriched_df, self.profiles)
        uses_components = (
            self.model is not None and COMPONENTS[0] in self.model.feature_names
        )
        return features.with_components(features_df) if uses_components else features_df


class ModelStore:
    """Stores the active deployment. Forests, scaler, feature names, threshold and lookup tables update atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._snapshot = Snapshot(spark, path)
        self._loaded: tuple[str, Deployment] | None = None

    def is_empty(self) -> bool:
        return self._snapshot.version() is None

    def publish(self, deployment: Deployment) -> Deployment:
        """Publish the deployment as the active version and return it reloaded from storage."""
        with self._snapshot.publishing() as folder:
            model_df = deployment.model.to_table(self._spark).withColumn(
                "definition", F.lit(deployment.definition)
            )
            model_df.write.parquet(f"{folder}/model")
            for name in _LOOKUP_TABLES:
                if (lookup_df := getattr(deployment, name)) is not None:
                    lookup_df.write.parquet(f"{folder}/{name}")
        return self.load()

    def load(self) -> Deployment:
        """Return the active deployment. It is cached until it changes, so this can be called in every micro-batch."""
        if self.is_empty():
            raise NoModelError(f"no model has been published at {self._snapshot.path}")
        folder = self._snapshot.folder()
        if self._loaded is None or self._loaded[0] != folder:
            model_df = self._spark.read.parquet(f"{folder}/model")
            lookup_names = (
                name
                for name in _LOOKUP_TABLES
                if exists(self._spark, f"{folder}/{name}")
            )
            lookups = {
                name: self._spark.read.parquet(f"{folder}/{name}")
                for name in lookup_names
            }
            definition = model_df.select("definition").first()[0]
            self._loaded = folder, Deployment(
                require_model(model_df),
                definition=definition,
                is_published=True,
                **lookups,
            )
        return self._loaded[1]
