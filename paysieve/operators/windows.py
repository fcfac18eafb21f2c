"""Per-user count, spend and last-seen values over one-hour windows that slide by one minute.

Each payment belongs to 60 windows, but nothing here is aggregated or shuffled 60 times. Windows are numbered by
their first minute and grouped into *blocks* of consecutive windows. Payments are pre-aggregated by *run*: the
consecutive windows they contribute to within a block. Runs are then summed once per range of windows with
identical totals, and only those aggregated ranges are exploded into individual windows.

For further processing before the explode, a *span* represents the identical windows that start within one clock
hour. ``span`` is the hour number, and ``windows`` is a bitmask with one bit per minute of that hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numbers import sum_money, money_to_double, to_money_exact
from paysieve.functions.times import (
    MINUTE,
    add_seconds,
    interval_number,
    seconds_between,
)
from paysieve.operators.ordered import with_running_aggregates
from paysieve.session import get_shuffle_partitions

WINDOW_MINUTES = 60
LATENESS_SECONDS = 60

# Backfills are not latency-sensitive, so blocks are large enough that few payments cross a block boundary.
BACKFILL_BLOCK_WINDOWS = 240

_SPAN_WINDOWS = 60

RUN_KEYS = ("user_id", "block", "first_window", "last_window")


def first_window_after(timestamp: Column) -> Column:
    """Return the number of the earliest window that ends after ``timestamp``."""
    return interval_number(timestamp, MINUTE) - WINDOW_MINUTES + 1


def window_end(window_number: Column) -> Column:
    return F.timestamp_seconds((window_number + WINDOW_MINUTES) * MINUTE)


def with_window_runs(
    payments: DataFrame, windows_per_block: int, watermark: Column | None = None
) -> DataFrame:
    """Return one row per payment and block, with the run of windows the payment contributes to in that block.

    Windows that end at or before ``watermark`` are excluded.
    """
    event_time = F.col("event_time")
    first = first_window_after(
        event_time if watermark is None else F.greatest(event_time, watermark)
    )
    last = interval_number(event_time, MINUTE)
    blocks = F.when(
        first <= last,
        F.sequence(
            F.floor(first / windows_per_block), F.floor(last / windows_per_block)
        ),
    )
    block_start = F.col("block") * windows_per_block
    return payments.withColumn("block", F.explode(blocks)).withColumns(
        {
            "first_window": F.greatest(first, block_start),
            "last_window": F.least(last, block_start + windows_per_block - 1),
        }
    )


def build_run_aggregates(last_seen: Sequence[str] = ()) -> list[Column]:
    """Build the aggregate expressions for a run. ``last_seen`` columns come from the row with the highest ``seq``."""
    aggregates = [
        F.count("*").alias("tx_count_1h"),
        sum_money(to_money_exact("amount")).alias("amount_last_1h"),
    ]
    if last_seen:
        aggregates.append(F.max(F.struct("seq", *last_seen)).alias("last_seen"))
    return aggregates


def _aggregate_window_ranges(runs: DataFrame) -> DataFrame:
    """Aggregate each user's runs by window range ``[start, stop)``. The run count per user and block is bounded."""
    block_keys = ["user_id", "block"]
    block_window = Window.partitionBy(*block_keys)
    starts = F.collect_set("first_window")
    stops = F.collect_set(F.col("last_window") + 1)
    edges = F.sort_array(
        F.array_union(starts.over(block_window), stops.over(block_window))
    )
    first_edge = F.array_position("edges", F.col("first_window")).cast("int")
    stop_edge = F.array_position("edges", F.col("last_window") + 1).cast("int")

    aggregates = [
        F.sum("tx_count_1h").alias("tx_count_1h"),
        money_to_double(sum_money("amount_last_1h")).alias("amount_last_1h"),
    ]
    value_columns = ["tx_count_1h", "amount_last_1h"]
    if "last_seen" in runs.columns:
        aggregates.append(F.max("last_seen").alias("last_seen"))
        value_columns.append("last_seen.*")

    # Use a fixed partition count, because AQE would size the partitions before the explode multiplies the rows.
    return (
        runs.repartition(get_shuffle_partitions(runs.sparkSession), *block_keys)
        .withColumn("edges", edges)
        .withColumn("edge", F.explode(F.sequence(first_edge, stop_edge - 1)))
        .groupBy(
            *block_keys,
            F.expr("edges[edge - 1] AS start"),
            F.expr("edges[edge] AS stop"),
        )
        .agg(*aggregates)
        .select("user_id", "start", "stop", *value_columns)
    )


def _with_window_bounds(df: DataFrame, *drop_columns: str) -> DataFrame:
    """Replace the window ``number`` with ``window_start`` and ``window_end``, and remove ``drop_columns``."""
    window_number = F.col("number")
    return df.select(
        F.timestamp_seconds(window_number * MINUTE).alias("window_start"),
        "user_id",
        window_end(window_number).alias("window_end"),
        *(
            name
            for name in df.columns
            if name not in ("user_id", "number", *drop_columns)
        ),
    )


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode aggregated runs into one row per window and user."""
    window_numbers = F.explode(F.sequence("start", F.col("stop") - 1))
    return _with_window_bounds(
        _aggregate_window_ranges(runs).withColumn("number", window_numbers),
        "start",
        "stop",
    )


def pack_runs(runs: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_runs`, run-length encoded as a first window and a ``window_count``."""
    packed_columns = {
        "number": F.col("start"),
        "window_count": (F.col("stop") - F.col("start")).cast("int"),
    }
    return _with_window_bounds(
        _aggregate_window_ranges(runs).withColumns(packed_columns), "start", "stop"
    ).drop("window_end")


def unpack_windows(packed: DataFrame) -> DataFrame:
    """Explode :func:`pack_runs` output into one row per window and user. A null ``window_count`` means one window."""
    offsets = F.explode(F.sequence(F.lit(0), F.coalesce("window_count", F.lit(1)) - 1))
    start = add_seconds("window_start", F.col("_step") * MINUTE)
    return (
        packed.withColumn("_step", offsets)
        .withColumn("window_start", start)
        .drop("_step", "window_count")
    )


def runs_to_spans(runs: DataFrame) -> DataFrame:
    """Convert aggregated runs to spans. Each of a user's windows belongs to exactly one span."""
    start = F.col("start")
    stop = F.col("stop")
    span_start = F.col("span") * _SPAN_WINDOWS
    hours = F.sequence(
        F.floor(start / _SPAN_WINDOWS), F.floor((stop - 1) / _SPAN_WINDOWS)
    )
    relative_bounds = {
        "start": F.greatest(start - span_start, F.lit(0)),
        "stop": F.least(stop - span_start, F.lit(_SPAN_WINDOWS)),
    }
    bitmask = F.expr("shiftleft(1L, int(stop)) - shiftleft(1L, int(start))")
    spans = (
        _aggregate_window_ranges(runs)
        .withColumn("span", F.explode(hours))
        .withColumns(relative_bounds)
    )
    return spans.withColumn("windows", bitmask).drop("start", "stop")


def _span_bounds() -> tuple[Column, Column]:
    """Return the minute offsets of a span's first and last windows."""
    return F.expr("bit_count((windows & -windows) - 1)"), F.length(F.bin("windows")) - 1


def _select_window_at_minute(spans: DataFrame, minute: Column) -> DataFrame:
    matched = spans.withColumn("_minute", minute).filter("getbit(windows, _minute) = 1")
    numbered = matched.withColumn(
        "number", F.col("span") * _SPAN_WINDOWS + F.col("_minute")
    )
    return _with_window_bounds(numbered, "span", "windows", "_minute")


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per window."""
    return _select_window_at_minute(spans, F.explode(F.sequence(*_span_bounds())))


def get_first_and_last_windows(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each span's first and last window as two DataFrames with the schema of :func:`explode_spans`."""
    first_minute, last_minute = _span_bounds()
    return _select_window_at_minute(spans, first_minute), _select_window_at_minute(
        spans, last_minute
    )


def compute_sliding_velocity(
    payments: DataFrame, last_seen: Sequence[str] = ()
) -> DataFrame:
    """Compute all sliding windows for payments with a user ID and an event time, including late arrivals."""
    runs = with_window_runs(
        payments.dropna(subset=["user_id", "event_time"]), BACKFILL_BLOCK_WINDOWS
    )
    return explode_runs(runs.groupBy(*RUN_KEYS).agg(*build_run_aggregates(last_seen)))


def find_late_arrivals(
    payments: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Return the rows behind an event-time watermark that advances per row, and how many windows each misses."""
    timestamped = payments.filter(F.col("event_time").isNotNull())
    with_prior_max = with_running_aggregates(
        timestamped,
        [],
        ["seq"],
        maxima={"newest": F.col("event_time")},
        include_current=False,
    )
    event_time = F.col("event_time")
    watermark = F.col("watermark_at")
    closed_window_count = first_window_after(watermark) - first_window_after(event_time)
    return (
        with_prior_max.withColumn(
            "watermark_at", add_seconds("newest", -lateness_seconds)
        )
        .filter(event_time < watermark)
        .withColumn("behind_seconds", seconds_between(event_time, watermark))
        .withColumn(
            "windows_lost",
            F.least(closed_window_count, F.lit(WINDOW_MINUTES)).cast("int"),
        )
        .drop("newest")
    )
