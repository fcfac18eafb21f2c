"""Skew-resistant running aggregates, ranks and order statistics.

A standard window sends all rows of a key to one task. These operators detect hot keys from a small sample and
range-partition their rows into *buckets* of similar size (the ``_piece`` column). The window runs within each
bucket, and the aggregate of the preceding buckets is joined from a table with one row per bucket. Other keys
are not split, and the rows are shuffled once. Without keys, the whole table is treated as one hot key.

Sampling affects only the partitioning, never the result. The input is read several times, so it
should be a scan, a cached table or a materialized one.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysieve.functions.columns import ColumnLike, column, null_as_false
from paysieve.operators.relational import join_lookup, with_column_evaluated_once
from paysieve.session import get_shuffle_partitions

# Session config for the minimum row count that justifies a separate bucket.
MIN_BUCKET_ROWS_SETTING = "spark.paysieve.minPieceRows"

_MIN_BUCKET_ROWS = 2_000
_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 32_768
_SAMPLES_PER_BUCKET = 16
_BOUNDARY_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def sort_key(order: Sequence[ColumnLike]) -> Column:
    """Combine the order columns into a struct that sorts ascending, nulls first."""
    return F.struct(
        *(column(order_col).alias(f"_{index}") for index, order_col in enumerate(order))
    )


def with_bin(
    df: DataFrame, name: str, value: ColumnLike, edges: Column, max_edges: int
) -> DataFrame:
    """Add a bin index: the number of ascending ``edges`` at or below ``value``, or 0 if either is null.

    Each binary search step is a separate projection, which keeps the search in generated code.
    """
    bin_index = F.col("_passed")
    df = df.withColumns({"_searched": column(value), "_passed": F.lit(0)})
    for step in (2**power for power in reversed(range(max_edges.bit_length()))):
        should_advance = F.get(edges, bin_index + (step - 1)) <= F.col("_searched")
        df = df.withColumn(
            "_passed", F.when(should_advance, bin_index + step).otherwise(bin_index)
        )
    return with_column_evaluated_once(df, name, bin_index).drop("_searched", "_passed")


@dataclass(frozen=True, eq=False)
class _RangeBoundaries:
    """Ascending split ``points`` for hot keys, compared with a row's ``position`` to find its bucket."""

    points: Column
    count: int
    position: Column
    is_heavy: Column

    def number_pieces(self, df: DataFrame) -> DataFrame:
        return with_bin(
            df, "_piece", F.when(self.is_heavy, self.position), self.points, self.count
        )

    def number_by_value(self, df: DataFrame, value: Column) -> DataFrame:
        """Assign buckets by comparing scalars, which is much cheaper. Requires one order column and no keys."""
        return with_bin(df, "_piece", value, self.points["_1"], self.count)

    def may_hold(self, piece: int, leading_col: Column) -> Column:
        """Return a filter excluding rows whose first order column puts them outside the bucket. Only valid without keys."""
        lower_bound, upper_bound = (
            F.get(self.points, index)["_1"] for index in (piece - 1, piece)
        )
        return ~null_as_false((leading_col < lower_bound) | (leading_col > upper_bound))


def _find_range_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], row_count: int
) -> _RangeBoundaries | None:
    """Return boundaries for the keys that span a full stride of a sorted sample, or None if no key does."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(_MIN_BUCKET_ROWS)))
    num_buckets = min(
        row_count // min_rows,
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
        _MAX_BUCKETS,
    )
    if num_buckets < 2:
        return None

    stride = min(_SAMPLES_PER_BUCKET, row_count // num_buckets)
    key_hash = F.xxhash64(F.lit(0), *keys)
    position = sort_key([key_hash, *order])
    sample = df.select(position.alias("position")).sample(
        fraction=num_buckets * stride / row_count, seed=0
    )

    def is_boundary(point: Column, index: Column) -> Column:
        return (index % stride == 0) & (
            F.get("sorted", index - stride)["_0"] == point["_0"]
        )

    boundary_row = (
        sample.agg(F.sort_array(F.collect_list("position")).alias("sorted"))
        .select(F.filter("sorted", is_boundary).alias("points"))
        .select(
            F.to_json("points", _BOUNDARY_FORMAT_OPTIONS).alias("text"),
            F.col("points._0").alias("key_hashes"),
        )
        .first()
    )
    if not boundary_row.key_hashes:
        return None
    points = F.from_json(
        F.lit(boundary_row.text),
        ArrayType(sample.schema[0].dataType),
        _BOUNDARY_FORMAT_OPTIONS,
    )
    return _RangeBoundaries(
        points,
        len(boundary_row.key_hashes),
        position,
        key_hash.isin(sorted(set(boundary_row.key_hashes))),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    include_current: bool = True,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and running maxima over each key's rows in ascending ``order``.

    Null values are skipped, and an aggregate is null until the first non-null value. Null keys form their own group.
    ``outline`` is an optional DataFrame with a similar distribution of keys and order values that is cheaper to sample.
    """
    agg_specs = {
        name: (F.sum, value, _null_safe_add) for name, value in (sums or {}).items()
    }
    agg_specs |= {
        name: (F.max, value, F.greatest) for name, value in (maxima or {}).items()
    }
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )

    outline = df if outline is None else outline
    boundaries = _find_range_boundaries(outline, keys, order, outline.count())
    if boundaries is None:
        key_window = running_window.partitionBy(*keys)
        return df.withColumns(
            {
                name: agg_fn(value).over(key_window)
                for name, (agg_fn, value, _) in agg_specs.items()
            }
        )

    bucket_keys = [*keys, "_piece"]
    bucket_window = running_window.partitionBy(*bucket_keys)
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_aggs = []
    prefix_aggs = []
    local_aggs = {}
    merged_aggs = {}
    for name, (agg_fn, value, merge_fn) in agg_specs.items():
        bucket_aggs.append(agg_fn(value).alias(name))
        prefix_aggs.append(
            agg_fn(name).over(prior_buckets_window).alias(f"_carried_{name}")
        )
        local_aggs[f"_own_{name}"] = agg_fn(value).over(bucket_window)
        merged_aggs[name] = merge_fn(F.col(f"_carried_{name}"), F.col(f"_own_{name}"))

    # Safe to broadcast: at most two rows per boundary, so about 2 * _MAX_BUCKETS at most, regardless of input size.
    bucket_totals = (
        boundaries.number_pieces(df.filter(boundaries.is_heavy))
        .groupBy(*bucket_keys)
        .agg(*bucket_aggs)
    )
    prefix_totals = F.broadcast(bucket_totals.select(*bucket_keys, *prefix_aggs))
    joined = join_lookup(
        boundaries.number_pieces(df).withColumns(local_aggs), prefix_totals, bucket_keys
    )
    return joined.withColumns(merged_aggs).drop(
        "_piece", *local_aggs, *(f"_carried_{name}" for name in agg_specs)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Number each key's rows from 1, without gaps, in ascending ``order``."""
    return with_running_aggregates(df, keys, order, sums={name: F.lit(1)})


def get_values_at_ranks(
    df: DataFrame, order: Sequence[ColumnLike], ranks: Iterable[int], row_count: int
) -> dict[int, Row]:
    """Return the ``order`` values at a few 1-based ranks of a DataFrame with ``row_count`` rows.

    Only the buckets containing these ranks are shuffled and sorted.
    """
    ranks, leading_col, is_single_column = (
        sorted(set(ranks)),
        column(order[0]),
        len(order) == 1,
    )
    boundaries = _find_range_boundaries(
        df.filter(leading_col.isNotNull()) if is_single_column else df,
        [],
        order,
        row_count,
    )

    def assign_buckets(input_df: DataFrame) -> DataFrame:
        if boundaries is None:
            return input_df.withColumn("_piece", F.lit(0))
        return (
            boundaries.number_by_value(input_df, leading_col)
            if is_single_column
            else boundaries.number_pieces(input_df)
        )

    bucket_sizes = (
        sorted(assign_buckets(df).groupBy("_piece").count().collect())
        if boundaries
        else [(0, row_count)]
    )

    bucket_offsets, cumulative_rows = {}, 0
    for bucket, size in bucket_sizes:
        if any(cumulative_rows < rank <= cumulative_rows + size for rank in ranks):
            bucket_offsets[bucket] = cumulative_rows
        cumulative_rows += size

    candidates = (
        df.filter(
            reduce(
                or_,
                (boundaries.may_hold(bucket, leading_col) for bucket in bucket_offsets),
            )
        )
        if boundaries
        else df
    )
    rank_offset = F.coalesce(
        *(
            F.when(F.col("_piece") == bucket, offset)
            for bucket, offset in bucket_offsets.items()
        )
    )
    last_rank = rank_offset + F.sum("count").over(
        Window.partitionBy("_piece").orderBy("value")
    )
    contains_rank = F.col("rank").between(
        F.col("last_rank") - F.col("count") + 1, F.col("last_rank")
    )
    ranked_values = (
        assign_buckets(candidates)
        .filter(F.col("_piece").isin(list(bucket_offsets)))
        .groupBy("_piece", sort_key(order).alias("value"))
        .count()
        .withColumn("last_rank", last_rank)
        .withColumn("rank", F.explode(F.lit(ranks)))
        .filter(contains_rank)
    )
    return {row["rank"]: row["value"] for row in ranked_values.collect()}
