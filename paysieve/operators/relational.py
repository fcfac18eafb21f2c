"""Skew-resistant joins, unions and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import ColumnLike


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    required = list(required)
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks {', '.join(missing)}; required are {', '.join(required)}"
        )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` using null-safe equality. ``lookup`` must have at most one row per join key.

    The null-safe condition also forces a separate shuffle of ``lookup`` when it is aggregated by the same
    keys. Adaptive query execution needs that shuffle to split a skewed partition, and it broadcasts ``lookup``
    instead if its runtime size is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], agg_fn
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(values, F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*df.columns)


def get_top_rows(
    df: DataFrame, order: Sequence[ColumnLike], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, ranked from 1. Each task keeps only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst inlines a regular column's expression into every filter that references it. A generator acts as
    an optimization barrier, so expensive parsing or decryption is not repeated.
    """
    return df.withColumn(name, F.explode(F.array(value)))
