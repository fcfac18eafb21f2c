"""Parse and validate CSV uploads for audit, given as rows of ``(upload_id, line_no, line_text)``.

Line 0 is an upload's header. Each upload is parsed using its own header, which is joined to its lines, so a
large upload is parsed in parallel with one task per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import to_flag, concat_reasons
from paysieve.functions.csv_text import cell_text, numeric_text_or_null, split_cells
from paysieve.functions.numbers import to_money_exact, mean
from paysieve.functions.times import HOUR, is_high_risk_hour, parse_time, time_label
from paysieve.operators.look_back import RollingMetric, with_rolling_metrics
from paysieve.operators.relational import join_lookup, with_column_evaluated_once
from paysieve.schemas import LABEL

REQUIRED_COLUMNS = ("transaction_id", "user_id", "amount", "timestamp")

_REQUIRED_COLUMNS_CSV = ",".join(REQUIRED_COLUMNS)
_UPLOAD_USER_KEYS = ("upload_id", "user_id")


def _with_header(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each upload's header columns (``names``), ``missing_columns`` and ``is_accepted`` to its rows.

    If an upload has no header, all required columns are reported as missing.
    """
    header_names = F.transform(
        split_cells("line_text"), lambda name: F.coalesce(cell_text(name), F.lit(""))
    )
    missing_columns = concat_reasons(
        [(~F.array_contains("names", name), name) for name in REQUIRED_COLUMNS], ","
    )
    headers = lines.filter(F.col("line_no") == 0).select(
        "upload_id", header_names.alias("names")
    )
    return (
        join_lookup(
            df, headers.withColumn("missing_columns", missing_columns), ["upload_id"]
        )
        .fillna({"missing_columns": _REQUIRED_COLUMNS_CSV})
        .withColumn("is_accepted", F.col("missing_columns") == "")
    )


def _is_data_line() -> Column:
    return (F.col("line_no") != 0) & (F.col("line_text") != "")


def _get_raw_cell(name: Column | str) -> Column:
    """Return the raw cell, quotes included, for the first header column matching ``name``."""
    return F.get("cells", F.array_position("names", name).cast("int") - 1)


def _with_cells(
    lines_with_header: DataFrame, optional: Sequence[str] = ()
) -> DataFrame:
    """Extract the required and ``optional`` cells as text and parse ``event_time``. Invalid amounts become null."""
    columns = [*REQUIRED_COLUMNS, *optional]
    extracted = (
        with_column_evaluated_once(lines_with_header, "cells", split_cells("line_text"))
        .withColumns({name: _get_raw_cell(name) for name in columns})
        .withColumns({name: cell_text(F.col(name)) for name in columns})
        .withColumn("amount", numeric_text_or_null(F.col("amount")))
    )
    return with_column_evaluated_once(extracted, "event_time", parse_time("timestamp"))


def get_rejected_uploads(lines: DataFrame) -> DataFrame:
    """Return the uploads that are missing required columns, each with an error message for the sender."""
    message = F.format_string(
        f"Missing columns: %s. Required: {_REQUIRED_COLUMNS_CSV}", "missing_columns"
    )
    rejected = _with_header(lines.select("upload_id").distinct(), lines).filter(
        ~F.col("is_accepted")
    )
    return rejected.select("upload_id", "missing_columns", message.alias("message"))


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Validate each upload's header, and count its data lines and those with an invalid timestamp or amount."""
    is_data = _is_data_line()
    has_time = F.col("event_time").isNotNull()
    is_accepted = F.col("is_accepted")
    return (
        _with_cells(_with_header(lines, lines))
        .groupBy("upload_id", "is_accepted", "missing_columns")
        .agg(
            F.count_if(is_data).alias("data_lines"),
            F.when(is_accepted, F.count_if(is_data & ~has_time)).alias(
                "bad_time_lines"
            ),
            F.when(
                is_accepted, F.count_if(is_data & has_time & F.col("amount").isNull())
            ).alias("bad_amount_lines"),
        )
    )


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse accepted uploads into typed rows, dropping lines without a valid timestamp.

    ``extra_cells`` maps the non-required header columns to their values. ``terminal_id`` defaults to ``'0'``
    if the header has no such column.
    """
    extra_names = F.array_except("names", F.lit([*REQUIRED_COLUMNS, ""]))
    extra_cells = F.map_from_entries(
        F.transform(extra_names, lambda name: F.struct(name, _get_raw_cell(name)))
    )
    has_terminal = F.array_contains("names", "terminal_id")
    accepted = _with_header(lines.filter(_is_data_line()), lines).filter("is_accepted")
    return (
        _with_cells(accepted, optional=("terminal_id", "notes"))
        .filter(F.col("event_time").isNotNull())
        .select(
            "upload_id",
            "line_no",
            "transaction_id",
            "user_id",
            F.col("amount").cast("double"),
            to_money_exact("amount").alias("exact_amount"),
            "event_time",
            F.when(has_terminal, F.col("terminal_id"))
            .otherwise("0")
            .alias("terminal_id"),
            "notes",
            F.transform_values(extra_cells, lambda _, cell: cell_text(cell)).alias(
                "extra_cells"
            ),
        )
    )


def with_upload_average(df: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add ``avg_amount``, the mean per upload and user in ``parsed``, and the ratio of each amount to that mean."""
    averages = parsed.groupBy(*_UPLOAD_USER_KEYS).agg(
        mean("exact_amount").alias("avg_amount")
    )
    return join_lookup(df, averages, _UPLOAD_USER_KEYS).withColumn(
        "avg_diff_ratio", F.try_divide("amount", "avg_amount")
    )


def with_upload_features(parsed: DataFrame) -> DataFrame:
    """Add the high-risk hour flag and each user's average amount and rolling hourly spend within the upload."""
    hourly_sum = RollingMetric("hourly_sum", HOUR, "amount")
    rolling = with_rolling_metrics(
        parsed, [hourly_sum], _UPLOAD_USER_KEYS, tiebreak="line_no"
    )
    return with_upload_average(rolling, parsed).withColumn(
        "is_high_risk_hr", to_flag(is_high_risk_hour("event_time"))
    )


def to_detections(hits: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add the training schema's columns to audit hits. A sender-supplied transaction count is not trusted."""
    training_columns = {
        "time_label": time_label("event_time"),
        "tx_count_1h": F.col("batch_velocity"),
        "is_high_risk_hr": to_flag(is_high_risk_hour("event_time")),
        LABEL: F.lit(1),
    }
    return (
        with_upload_average(hits, parsed)
        .drop("avg_amount")
        .withColumns(training_columns)
    )
