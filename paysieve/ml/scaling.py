"""Outlier-robust scaling of amounts using the median and interquartile range (IQR)."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import ColumnLike, column
from paysieve.functions.numbers import is_finite
from paysieve.operators.ordered import get_values_at_ranks

_QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class AmountScaler:
    """Robust scaler, a no-op by default. If fitted on no amounts, both fields are None and results are null."""

    median: float | None = 0.0
    iqr: float | None = 1.0

    @classmethod
    def from_row(cls, row: Row | Mapping[str, float | None]) -> "AmountScaler":
        """Build a scaler from a saved scaler row or model table row. A zero or null IQR is replaced with 1."""
        return cls(row["amount_median"], row["amount_iqr"] or 1.0)

    def columns(self) -> list[Column]:
        return [
            F.lit(self.median).cast("double").alias("amount_median"),
            F.lit(self.iqr).cast("double").alias("amount_iqr"),
        ]

    def scale(self, amount: ColumnLike = "amount") -> Column:
        median, iqr = self.columns()
        return (column(amount) - median) / iqr

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.range(0, 1, numPartitions=1).select(*self.columns())


def fit_scaler(train_df: DataFrame) -> AmountScaler:
    """Fit a scaler on the exact, linearly interpolated quartiles of the finite amounts.

    Spark's ``percentile`` collects all distinct values in one task, so the quartiles are selected by rank instead.
    """
    amounts = train_df.select("amount").filter(is_finite("amount"))
    count = amounts.count()
    if count == 0:
        return AmountScaler(None, None)

    ranks = [1 + quantile * (count - 1) for quantile in _QUARTILES]
    values_by_rank = get_values_at_ranks(
        amounts, ["amount"], [*map(math.floor, ranks), *map(math.ceil, ranks)], count
    )

    def interpolate(rank: float) -> float:
        (lower,), (upper,) = (
            values_by_rank[math.floor(rank)],
            values_by_rank[math.ceil(rank)],
        )
        return lower + (upper - lower) * (rank % 1)

    q1, median, q3 = map(interpolate, ranks)
    return AmountScaler(median, q3 - q1 or 1.0)


def approximate_quartiles(train_df: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Return one row with the quartiles and IQR of the finite amounts, estimated by a single-pass sketch."""
    quartiles = F.percentile_approx(
        "amount", list(_QUARTILES), math.ceil(1 / rank_error)
    )
    iqr = F.col("amount_q3") - F.col("amount_q1")
    return (
        train_df.filter(is_finite("amount"))
        .agg(
            F.count("*").alias("fitted_count"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(
                    ("amount_q1", "amount_median", "amount_q3")
                )
            ),
        )
        .withColumn("amount_iqr", F.when(iqr == 0, 1.0).otherwise(iqr))
    )
