"""Rolling counts and sums over a time window ending at each row.

A range window recomputes its whole frame for every row, which is quadratic for a hot key. Instead, each row
emits *deltas*: a positive one at its event time and a negative one when it leaves the window. The rolling
metric is then the running sum of the deltas, which can be split across tasks and micro-batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numbers import combine_money_parts, to_money_exact
from paysieve.functions.times import DAY, HOUR, MICROS, add_seconds
from paysieve.operators.ordered import with_row_number, with_running_aggregates
from paysieve.operators.relational import join_lookup, union_all
from paysieve.sources.folders import materialize, materialize_lookup

_DELTA_ORDER = ("entry_time", "enters", "entry_order")

# Maximum number of a user's consecutive rows that are compared pairwise.
_CHUNK_ROWS = 128


@dataclass(frozen=True)
class RollingMetric:
    """An output column holding the row count, or the sum of column ``summed``, over the last ``seconds``."""

    name: str
    seconds: int
    summed: str | None = None

    @property
    def accounts(self) -> tuple[str, ...]:
        """The accumulator column names. Very large amounts are summed and counted separately from regular ones."""
        return (
            (self.name, f"{self.name}_huge", f"{self.name}_huge_count")
            if self.summed
            else (self.name,)
        )

    @property
    def balance_types(self) -> tuple[str, ...]:
        """The data type of each accumulator, chosen so that adding a delta does not reduce its scale."""
        return ("decimal(37,12)", "double", "bigint") if self.summed else ("bigint",)

    def bookings(self) -> dict[str, Column]:
        """Return a row's increment for each accumulator."""
        if not self.summed:
            return {self.name: F.lit(1).cast("bigint")}
        money = to_money_exact(self.summed)
        values = (
            money["regular"],
            money["huge"],
            F.when(money["huge"].isNotNull(), 1).cast("bigint"),
        )
        return dict(zip(self.accounts, values, strict=True))

    def result(self) -> Column:
        """Compute the metric from its accumulators.

        Rounding error from very large amounts is discarded once they have all left the window.
        """
        if not self.summed:
            return F.col(self.name)
        regular_sum, huge_sum, huge_count = map(F.col, self.accounts)
        return F.coalesce(
            combine_money_parts(regular_sum, F.when(huge_count > 0, huge_sum)),
            F.lit(0.0),
        )


COUNT_1H = RollingMetric("tx_count_1h", HOUR)
COUNT_24H = RollingMetric("tx_count_24h", DAY)
SPEND_1H = RollingMetric("amount_last_1h", HOUR, "amount")
SPEND_24H = RollingMetric("amount_last_24h", DAY, "amount")


def get_accumulator_columns(metrics: Sequence[RollingMetric]) -> list[str]:
    return [accumulator for metric in metrics for accumulator in metric.accounts]


def with_rolling_metrics(
    df: DataFrame,
    metrics: Sequence[RollingMetric],
    keys: Sequence[str] = ("user_id",),
    tiebreak: str = "seq",
) -> DataFrame:
    """Add rolling metrics to rows that have an ``event_time``.

    A row's window includes itself and the key's preceding rows, ordered by ``(event_time, tiebreak)``, that are less
    than one window length older. Sums skip non-finite values and default to 0.
    """
    return accumulate_deltas(ledger_entries(df, metrics, keys, tiebreak), metrics, keys)


def with_point_in_time_metrics(
    df: DataFrame, history: DataFrame, metrics: Sequence[RollingMetric]
) -> DataFrame:
    """Like :func:`with_rolling_metrics` per user, but each row uses only ``history`` and rows up to its own ``seq``.

    This constrains both event time and ``seq``, so a user's rows are split by ``seq`` into small chunks and compared
    pairwise within each. Most users fit in one chunk, history included, so their rows are shuffled only once.
    """
    required_cols = [
        "seq",
        "user_id",
        "event_time",
        *{metric.summed for metric in metrics} - {None},
    ]
    combined = union_all(
        df.withColumn("_is_new", F.lit(True)),
        history.selectExpr(*required_cols, "false AS _is_new"),
    )
    user_counts = combined.groupBy("user_id").agg(
        F.count("*").alias("size"), F.count_if("_is_new").alias("new")
    )
    last_chunks = user_counts.filter(F.col("size") > _CHUNK_ROWS).select(
        "user_id", _chunk_index("new").alias("last")
    )
    hot_users = materialize_lookup(last_chunks, "busy")
    chunked = join_lookup(combined, hot_users, ["user_id"], "left_anti").withColumn(
        "_chunk", F.lit(0)
    )
    if not hot_users.isEmpty():
        hot_batch, hot_history = (
            join_lookup(source.select(*required_cols), hot_users, ["user_id"], "inner")
            for source in (df, history)
        )
        hot_user_rows = join_lookup(
            combined.filter("_is_new"), hot_users, ["user_id"], "left_semi"
        )
        chunked = union_all(
            chunked,
            hot_user_rows.join(
                _compute_prior_chunk_totals(hot_batch, hot_history, metrics), "seq"
            ),
        )
    metric_cols = (metric.result().alias(metric.name) for metric in metrics)
    return _with_intra_chunk_totals(chunked, metrics).select(
        "seq", *df.drop("seq").columns, *metric_cols
    )


def _chunk_index(rank: str) -> Column:
    return F.floor((F.col(rank) - 1) / _CHUNK_ROWS)


def _with_intra_chunk_totals(
    chunked: DataFrame, metrics: Sequence[RollingMetric]
) -> DataFrame:
    """Return the new rows, with the visible rows of their own chunk added to any existing totals."""
    event_micros = F.col("_time")
    durations = sorted({metric.seconds for metric in metrics})
    increments = (
        value.alias(name)
        for metric in metrics
        for name, value in metric.bookings().items()
    )
    with_micros = chunked.withColumn("_time", F.unix_micros("event_time"))
    with_increments = with_micros.withColumn(
        "_booked", F.struct("seq", "_time", "_is_new", *increments)
    )
    chunk_window = Window.partitionBy("user_id", "_chunk").orderBy(event_micros)

    def is_visible(other: Column) -> Column:
        return (other["seq"] <= F.col("seq")) | (
            ~other["_is_new"] & (other["_time"] < event_micros)
        )

    def collect_visible_rows(seconds: int) -> Column:
        return F.filter(
            F.collect_list("_booked").over(
                chunk_window.rangeBetween(1 - seconds * MICROS, 0)
            ),
            is_visible,
        )

    def compute_total(seconds: int, accumulator: str, data_type: str) -> Column:
        initial_value = (
            F.coalesce(accumulator, F.lit(0))
            if accumulator in chunked.columns
            else F.lit(0)
        )
        values = F.array_compact(f"_seen_{seconds}.{accumulator}")
        return F.aggregate(
            values,
            initial_value.cast(data_type),
            lambda acc, value: (acc + value).cast(data_type),
        )

    totals = {
        accumulator: compute_total(metric.seconds, accumulator, data_type)
        for metric in metrics
        for accumulator, data_type in zip(
            metric.accounts, metric.balance_types, strict=True
        )
    }
    return (
        with_increments.withColumns(
            {
                f"_seen_{duration}": collect_visible_rows(duration)
                for duration in durations
            }
        )
        .filter("_is_new")
        .withColumns(totals)
    )


def _compute_prior_chunk_totals(
    df: DataFrame, history: DataFrame, metrics: Sequence[RollingMetric]
) -> DataFrame:
    """For each ``seq``, return the row's chunk and its totals from ``history`` and the user's prior chunks.

    As in a binary indexed tree, the chunks up to the user's ``last`` are halved recursively. At each level, rows in
    the upper half query the totals of the lower half, which reduces the problem to a running sum over time. A user
    with n rows produces O(n log n) deltas and needs no pairwise comparisons.
    """
    required_cols = df.drop("last").columns
    ranked = with_row_number(df, ["user_id"], ["seq"], "rank").withColumn(
        "_chunk", _chunk_index("rank")
    )
    levels = ranked.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.length(F.bin("last"))))
    )
    # `asks` marks the query rows. At level 0, all of a user's rows query the history.
    halves = levels.filter(
        "level = 0 OR shiftleft(shiftright(_chunk, level - 1) | 1, level - 1) <= last"
    ).selectExpr(
        *required_cols,
        "level",
        "if(level = 0, 0L, shiftright(_chunk, level)) AS node",
        "if(level = 0, true, getbit(_chunk, level - 1) = 1) AS asks",
        "if(level = 0, _chunk, null) AS own_chunk",
    )
    tree_rows = union_all(
        halves,
        history.selectExpr(*required_cols, "0 AS level", "0L AS node", "false AS asks"),
    )
    keys = ["user_id", "level", "node"]
    accumulators = get_accumulator_columns(metrics)

    deltas = (
        ledger_entries(tree_rows, metrics, [*keys, "asks", "own_chunk"])
        .filter("enters OR NOT asks")
        .drop("entered")
    )
    contributions = {
        accumulator: F.when(~F.col("asks"), F.col(accumulator))
        for accumulator in accumulators
    }
    running_totals = with_running_aggregates(
        materialize(deltas, "entries"), keys, _DELTA_ORDER, sums=contributions
    )
    grouped = running_totals.filter("asks").groupBy(F.col("entry_order").alias("seq"))
    return grouped.agg(
        F.max("own_chunk").alias("_chunk"),
        *(F.sum(accumulator).alias(accumulator) for accumulator in accumulators),
    )


def ledger_entries(
    df: DataFrame,
    metrics: Sequence[RollingMetric],
    keys: Sequence[str] = ("user_id",),
    tiebreak: str = "seq",
) -> DataFrame:
    """Explode each row into metric deltas: one addition at its event time and one retraction per window length.

    Only the addition carries the row's other columns.
    """
    offset = F.col("_age")
    is_addition = offset == 0
    increments, delta_cols = {}, []
    for metric in metrics:
        for accumulator, increment in metric.bookings().items():
            increments[f"_{accumulator}"], value = increment, F.col(f"_{accumulator}")
            delta_cols.append(
                F.when(is_addition, value)
                .when(offset == metric.seconds, -value)
                .alias(accumulator)
            )
    offsets = sorted({0, *(metric.seconds for metric in metrics)})
    exploded = df.withColumns(increments).withColumn("_age", F.explode(F.lit(offsets)))
    return exploded.select(
        *keys,
        add_seconds("event_time", offset).alias("entry_time"),
        is_addition.alias("enters"),
        F.col(tiebreak).alias("entry_order"),
        F.when(
            is_addition, F.struct(*(name for name in df.columns if name not in keys))
        ).alias("entered"),
        *delta_cols,
    )


def accumulate_deltas(
    deltas: DataFrame,
    metrics: Sequence[RollingMetric],
    keys: Sequence[str] = ("user_id",),
    outline: DataFrame | None = None,
) -> DataFrame:
    """Sum the deltas and return the original rows with their metrics. At equal times, retractions precede additions."""
    delta_cols = {
        accumulator: F.col(accumulator)
        for accumulator in get_accumulator_columns(metrics)
    }
    running_totals = with_running_aggregates(
        deltas, keys, _DELTA_ORDER, sums=delta_cols, outline=outline
    )
    return running_totals.filter("enters").select(
        *keys, "entered.*", *(metric.result().alias(metric.name) for metric in metrics)
    )
