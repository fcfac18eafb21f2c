"""Build the labelled transaction history used for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import hash_to_index
from paysieve.functions.times import DAY, MICROS, add_seconds, parse_time
from paysieve.operators.feedback import (
    FEEDBACK_DAYS,
    expand_snapshots,
    get_last_scored_at,
    filter_recent_feedback,
)
from paysieve.operators.ordered import with_row_number
from paysieve.operators.relational import (
    first_per_key,
    union_all,
    with_column_evaluated_once,
)
from paysieve.schemas import COMPONENT_KEYS, COMPONENTS, LABEL

# The anonymised card dataset covers two days. Its rows are hashed to synthetic users and terminals.
CARD_DATA_DAYS = 2
SYNTHETIC_USER_COUNT = 100
SYNTHETIC_TERMINAL_COUNT = 1000


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def with_event_time(history: DataFrame) -> DataFrame:
    """Replace ``time_text`` with a parsed ``event_time``, which is null if parsing fails."""
    return with_column_evaluated_once(
        history, "event_time", parse_time("time_text")
    ).drop("time_text")


def filter_valid_event_time(history: DataFrame) -> DataFrame:
    """Parse ``event_time`` and drop rows without a valid timestamp."""
    return with_event_time(history).filter(F.col("event_time").isNotNull())


def merge_feedback(
    history: DataFrame, feedback: DataFrame | None, days: int = FEEDBACK_DAYS
) -> DataFrame:
    """Union history with recent feedback and deduplicate by transaction id, preferring the first history row."""
    value_cols = ["user_id", "terminal_id", "amount", "event_time", LABEL]
    combined = with_event_time(history).select(
        "transaction_id", F.lit("history").alias("origin"), *value_cols, "row_no"
    )
    if feedback is not None:
        recent_feedback = filter_recent_feedback(feedback, days=days).selectExpr(
            "transaction_id",
            "'feedback' AS origin",
            "amount",
            "scored_at AS event_time",
            f"is_fraud AS {LABEL}",
        )
        combined = union_all(combined, recent_feedback)
    valid_rows = combined.filter(F.col("transaction_id").isNotNull())
    return first_per_key(
        valid_rows, ["transaction_id"], [F.col("origin") != "history", "row_no"]
    ).drop("row_no")


def add_detections(history: DataFrame, detections: DataFrame | None) -> DataFrame:
    """Append the first detection of each transaction missing from a merged or assembled history, with origin ``audit``.

    Uploads use string user and terminal ids, so the history's ids are cast to match.
    """
    if detections is None:
        return history
    valid_detections = detections.filter(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "user_id",
        "terminal_id",
        "amount",
        "time_label",
        LABEL,
        "upload_id",
        "line_no",
    )
    first_detections = first_per_key(
        valid_detections, ["transaction_id"], ["upload_id", "line_no"]
    ).drop("upload_id", "line_no")
    new_detections = first_detections.join(
        history, "transaction_id", "left_anti"
    ).withColumnRenamed("time_label", "time_text")
    aligned_history = history.withColumns(
        {name: F.col(name).cast("string") for name in ("user_id", "terminal_id")}
    )
    return union_all(
        aligned_history,
        with_event_time(new_detections).withColumn("origin", F.lit("audit")),
    )


def adapt_card_dataset(cards: DataFrame, start_time: Column) -> DataFrame:
    """Assign each anonymised card payment a sequential id, a time relative to ``start_time`` and a synthetic user."""
    numbered = with_row_number(lower_case_columns(cards), [], ["row_no"], "position")
    elapsed_micros = F.rint(F.col("elapsed_seconds") * MICROS).try_cast("bigint")
    return numbered.select(
        F.concat(F.lit("tx_"), F.col("position") - 1).alias("transaction_id"),
        (1 + hash_to_index(SYNTHETIC_USER_COUNT, "row_no")).alias("user_id"),
        F.timestamp_micros(F.try_add(F.unix_micros(start_time), elapsed_micros)).alias(
            "event_time"
        ),
        "amount",
        F.col("class_label").alias(LABEL),
        *COMPONENTS,
    )


def assemble_card_history(
    cards: DataFrame, feedback: DataFrame | None, days: int = FEEDBACK_DAYS
) -> DataFrame:
    """Align the card dataset to end at the latest ``scored_at`` and append recent feedback for new transaction ids."""
    feedback = None if feedback is None else lower_case_columns(feedback)
    as_of = get_last_scored_at(feedback)
    history = adapt_card_dataset(
        cards, add_seconds(as_of, -CARD_DATA_DAYS * DAY)
    ).withColumn("origin", F.lit("history"))
    if feedback is not None:
        new_feedback = filter_recent_feedback(feedback, as_of, days).join(
            history, "transaction_id", "left_anti"
        )
        expanded = expand_snapshots(new_feedback, COMPONENT_KEYS).select(
            "transaction_id", "amount", LABEL, *COMPONENTS
        )
        history = union_all(history, expanded.withColumn("origin", F.lit("feedback")))
    terminal_id = F.concat(
        F.lit("t_"), 1 + hash_to_index(SYNTHETIC_TERMINAL_COUNT, "transaction_id")
    ).alias("terminal_id")
    return history.select(
        "transaction_id",
        "origin",
        "user_id",
        terminal_id,
        "event_time",
        "amount",
        LABEL,
        *COMPONENTS,
    )
