"""Views for the dashboard and for investigators.

Streams update the bounded views incrementally by reapplying them to their previous output plus new rows.
``arrival`` names the columns that order the versions of a transaction.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numbers import finite_or_null
from paysieve.functions.times import time_label
from paysieve.operators.ordered import with_row_number
from paysieve.operators.relational import first_per_key, last_per_key, get_top_rows
from paysieve.schemas import FEATURES

RECENT_ROWS = 100
FEED_ROWS = 50
ALERT_ROWS = 1000
FEATURE_LOG_ROWS = 1000
PRIORITY_AMOUNT = 50_000

REPORT_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "event_time",
    "is_fraud",
    "fraud_reason",
    "lat",
    "lon",
    "ip_address",
    "distance_km",
)


def _get_version_order(df: DataFrame, arrival: Sequence[str]) -> list[str]:
    """Return the version sort columns. On an arrival tie, e.g. a rescored payment, the row being merged sorts last."""
    return [*arrival, "is_new"] if "is_new" in df.columns else [*arrival]


def filter_flagged(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("is_fraud") == 1)


def recent_verdicts(
    verdicts: DataFrame, arrival: Sequence[str] = ("seq",), limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the report columns of the newest verdicts by event time, keeping each transaction's latest version."""
    version_order = _get_version_order(verdicts, arrival)
    latest = last_per_key(
        verdicts.select(*REPORT_COLUMNS, *version_order),
        ["transaction_id"],
        version_order,
    )
    return get_top_rows(
        latest, [F.desc("event_time"), "transaction_id"], limit, "feed_rank"
    )


def newest(verdicts: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Prefilter to the rows :func:`recent_verdicts` can return, to avoid shuffling the rest. Requires unique IDs."""
    return verdicts.orderBy(F.desc("event_time"), "transaction_id").limit(limit)


def get_log_tail(log: DataFrame, limit: int = FEATURE_LOG_ROWS) -> DataFrame:
    """Prefilter to the rows :func:`trim_feature_log` can keep. Requires unique, non-null transaction IDs."""
    return log.orderBy(F.desc("seq")).limit(limit)


def priority_alerts(
    verdicts: DataFrame,
    arrival: Sequence[str] = ("seq",),
    above: float = PRIORITY_AMOUNT,
    limit: int = ALERT_ROWS,
) -> DataFrame:
    """Return the most recently arrived flagged payments above an amount, keeping each transaction's first version."""
    high_value = filter_flagged(verdicts).filter(finite_or_null("amount") > above)
    deduplicated = first_per_key(
        high_value, ["transaction_id"], _get_version_order(high_value, arrival)
    )
    return get_top_rows(
        deduplicated, [F.desc(name) for name in arrival], limit, "alert_rank"
    )


def get_latest_features(log: DataFrame, arrival: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the latest logged features for each transaction."""
    version_order = _get_version_order(log, arrival)
    features = log.select(
        "transaction_id",
        *version_order,
        *(name for name in FEATURES if name in log.columns),
    )
    return last_per_key(
        features.filter(F.col("transaction_id").isNotNull()),
        ["transaction_id"],
        version_order,
    )


def trim_feature_log(
    log: DataFrame, arrival: Sequence[str] = ("seq",), limit: int = FEATURE_LOG_ROWS
) -> DataFrame:
    """Limit the result of :func:`get_latest_features` to the most recently logged transactions."""
    return (
        get_latest_features(log, arrival)
        .orderBy(*(F.desc(name) for name in arrival))
        .limit(limit)
    )


def look_up_features(transactions: DataFrame, log: DataFrame) -> DataFrame:
    """Left join ``transactions``, assumed distinct, to their latest logged features and add ``is_found``."""
    joined = transactions.select("transaction_id").join(
        get_latest_features(log), "transaction_id", "left"
    )
    seq = F.col("seq")
    return joined.select(
        "transaction_id",
        seq.isNotNull().alias("is_found"),
        seq.alias("log_seq"),
        *FEATURES,
    )


def _build_feedback_view(feedback: DataFrame) -> DataFrame:
    view = get_top_rows(
        feedback, [F.desc("scored_at"), F.desc("feedback_id")], RECENT_ROWS, "feed_rank"
    )
    return view.withColumns(
        {
            "amount": finite_or_null("amount"),
            "fraud_score": finite_or_null("fraud_score"),
            "time_label": time_label("scored_at"),
        }
    )


def build_live_feed(
    feedback: DataFrame, limit: int = FEED_ROWS, oldest: bool = False
) -> DataFrame:
    """Return the newest (or ``oldest``) verdicts in the recent view, with the view's row count as ``view_rows``."""
    view = _build_feedback_view(feedback).withColumn(
        "view_rows", F.count("*").over(Window.partitionBy())
    )
    return view.filter(
        F.col("feed_rank") > F.col("view_rows") - limit
        if oldest
        else F.col("feed_rank") <= limit
    )


def build_fraud_feed(feedback: DataFrame, limit: int = FEED_ROWS) -> DataFrame:
    """Return the newest flagged verdicts in the recent view."""
    return get_top_rows(
        filter_flagged(_build_feedback_view(feedback)),
        ["feed_rank"],
        limit,
        "feed_rank",
    )


def build_user_timelines(payments: DataFrame) -> DataFrame:
    """Rank each user's payments as ``timeline_rank``: newest first, null event times last."""
    newest_first = [
        F.col("event_time").isNull(),
        F.bitwise_not(F.unix_micros("event_time")),
        F.bitwise_not("seq"),
    ]
    return with_row_number(
        payments.filter(F.col("user_id").isNotNull()),
        ["user_id"],
        newest_first,
        "timeline_rank",
    )


def search(
    payments: DataFrame, conditions: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Run named searches in one scan, returning ``search_name`` and ``columns`` for each match of each search."""
    matches_any = F.lit(False)
    for condition in conditions.values():
        matches_any = matches_any | condition
    matched_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return payments.filter(matches_any).select(
        F.explode(matched_names).alias("search_name"), *columns
    )
