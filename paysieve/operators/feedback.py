"""Operators for the feedback table: stored predictions, their feature snapshots, and analyst reviews and edits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import null_as_false
from paysieve.functions.json_text import parse_json_object
from paysieve.functions.numbers import (
    hash_to_index,
    to_money_exact,
    finite_or_default,
    is_finite,
    total,
)
from paysieve.functions.times import DAY, add_seconds, utc_date
from paysieve.operators import features
from paysieve.operators.relational import (
    join_lookup,
    last_per_key,
    union_all,
    with_column_evaluated_once,
)
from paysieve.schemas import COMPONENTS, FEATURES, LABEL, SNAPSHOT_KEYS
from paysieve.session import get_shuffle_partitions

FEEDBACK_DAYS = 7

_ID_BUCKETS_PER_PARTITION = 16


def snapshot_values(df: DataFrame) -> list[Column]:
    """Return one column per snapshot key, defaulting to 0 if it is null, non-finite or missing from ``df``.

    The card components may be separate columns or packed in a ``components`` array.
    """
    source_cols = {name: F.col(name) for name in df.columns}
    if "components" in source_cols:
        source_cols |= {
            name: source_cols["components"][index]
            for index, name in enumerate(COMPONENTS)
        }
    values = (
        finite_or_default(source_cols[key], 0.0) if key in source_cols else F.lit(0.0)
        for key in map(str.lower, SNAPSHOT_KEYS)
    )
    return [value.alias(key) for key, value in zip(SNAPSHOT_KEYS, values)]


def with_feature_snapshot(df: DataFrame) -> DataFrame:
    """Add the feature snapshot as ``features_json``."""
    return df.withColumn("features_json", F.to_json(F.struct(*snapshot_values(df))))


def expand_snapshots(
    feedback: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    """Flatten the feature snapshots into lowercase columns and use the prediction as the label.

    A key that already exists as a column, such as ``amount``, keeps the table's value.
    """
    keys = [key for key in keys if key.lower() not in feedback.columns]
    parsed = with_column_evaluated_once(
        feedback,
        "_snapshot",
        parse_json_object("features_json", dict.fromkeys(keys, "double")),
    )
    feature_exprs = (f"_snapshot.`{key}` AS `{key.lower()}`" for key in keys)
    return parsed.selectExpr("*", f"is_fraud AS {LABEL}", *feature_exprs).drop(
        "_snapshot"
    )


def rebuild_features_from_snapshots(feedback: DataFrame) -> DataFrame:
    """Rebuild all ``serving`` features: read the nine stored, derive the other five and fill missing values with 0."""
    expanded = expand_snapshots(
        feedback, [key for key in SNAPSHOT_KEYS if key in FEATURES]
    )
    user_mean = F.coalesce(
        F.try_divide("amount", "avg_diff_ratio"), F.lit(features.DEFAULT_USER_MEAN)
    )
    derived_features = {
        "day_of_week": F.weekday(utc_date("scored_at")),
        "user_amount_mean": user_mean,
        "user_amount_std": user_mean * features.DEFAULT_STD_TO_MEAN_RATIO,
        "terminal_fraud_rate": F.lit(features.DEFAULT_TERMINAL_FRAUD_RATE),
        "amount_x_tx_count": F.col("amount") * F.col("tx_count_1h"),
    }
    return features.fill_invalid_with_zero(expanded.withColumns(derived_features))


def get_last_scored_at(feedback: DataFrame | None) -> Column:
    """Return the latest ``scored_at`` as a literal to allow predicate pushdown, or the current time if there is none."""
    latest_micros = (
        None
        if feedback is None
        else feedback.agg(F.unix_micros(F.max("scored_at"))).first()[0]
    )
    return (
        F.current_timestamp()
        if latest_micros is None
        else F.timestamp_micros(F.lit(latest_micros))
    )


def filter_recent_feedback(
    feedback: DataFrame, as_of: Column | None = None, days: int = FEEDBACK_DAYS
) -> DataFrame:
    """Keep rows scored at most ``days`` before ``as_of``, which defaults to the latest ``scored_at``."""
    as_of = get_last_scored_at(feedback) if as_of is None else as_of
    return feedback.filter(F.col("scored_at") >= add_seconds(as_of, -days * DAY))


def filter_reviewed(feedback: DataFrame) -> DataFrame:
    """Keep manually reviewed rows and use the confirmed label as ``target_fraud``."""
    return feedback.filter(F.col("confirmed_fraud").isin(0, 1)).withColumn(
        LABEL, F.col("confirmed_fraud")
    )


def to_feedback_rows(
    predictions: DataFrame,
    last_id: int,
    scored_at: Column,
    existing_ids: DataFrame | None = None,
) -> DataFrame:
    """Convert predictions to unreviewed feedback rows, skipping transactions in ``existing_ids``.

    Feedback ids above ``last_id`` are interleaved across hash buckets to avoid numbering all rows in one task.
    An existing id hashes to the same bucket as its prediction and sorts just before it, which avoids an anti join.
    The large feature snapshot is built after the shuffle.
    """
    num_buckets = _ID_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        predictions.sparkSession
    )
    transaction_id = F.col("transaction_id")
    candidates = predictions.withColumn("_is_new", F.lit(True))
    if existing_ids is not None:
        candidates = union_all(
            candidates,
            existing_ids.select(transaction_id, F.lit(False).alias("_is_new")),
        )
    bucket_window = (
        Window.partitionBy("_lane")
        .orderBy(transaction_id, "_is_new")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_rows = (
        candidates.withColumn("_lane", hash_to_index(num_buckets, transaction_id))
        .withColumn(
            "_last_known",
            F.max(F.when(~F.col("_is_new"), transaction_id)).over(bucket_window),
        )
        .filter(
            F.col("_is_new") & ~null_as_false(F.col("_last_known") == transaction_id)
        )
    )
    row_number = F.row_number().over(bucket_window).cast("bigint")
    return with_feature_snapshot(
        new_rows.withColumn(
            "feedback_id", last_id + row_number * num_buckets + F.col("_lane")
        )
    ).select(
        "feedback_id",
        "transaction_id",
        "amount",
        "is_fraud",
        "fraud_score",
        "features_json",
        F.lit(None).cast("int").alias("confirmed_fraud"),
        scored_at.alias("scored_at"),
        F.lit(None).cast("timestamp").alias("confirmed_at"),
    )


def apply_label_reviews(feedback: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each transaction's latest review to the feedback table, unless the stored label is newer."""
    reviews = edits.filter(
        (F.col("edit_kind") == "confirm") & F.col("confirmed_fraud").isin(0, 1)
    ).select(
        "transaction_id",
        "edited_at",
        "edit_id",
        F.col("confirmed_fraud").alias("review"),
    )
    latest_reviews = last_per_key(reviews, ["transaction_id"], ["edited_at", "edit_id"])
    should_update = F.col("review").isNotNull() & ~null_as_false(
        F.col("confirmed_at") > F.col("edited_at")
    )
    updates = {
        "confirmed_fraud": F.when(should_update, F.col("review")).otherwise(
            F.col("confirmed_fraud")
        ),
        "confirmed_at": F.when(should_update, F.col("edited_at")).otherwise(
            F.col("confirmed_at")
        ),
    }
    return (
        feedback.join(latest_reviews, "transaction_id", "left")
        .withColumns(updates)
        .select(*feedback.columns)
    )


def training_label() -> Column:
    """Return the manually confirmed label, falling back to the stored prediction."""
    return F.coalesce("confirmed_fraud", "is_fraud")


def apply_edits(feedback: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply insert, set, add and delete edits, returning each remaining transaction's amount and ``outcome``.

    Edits are aggregated rather than replayed, so a transaction may have any number of them. Three aggregates determine
    the result: the last delete, the first insert after it, and the last set after that. Only later adds are applied.
    """
    edit_kind = F.col("edit_kind")
    edit = F.col("turn")
    is_valid = (edit_kind == "delete") | (
        edit_kind.isin("insert", "set", "add") & is_finite("amount")
    )
    valid_edits = edits.filter(F.col("transaction_id").isNotNull() & is_valid).select(
        "transaction_id",
        "edit_kind",
        F.struct("edited_at", "edit_id", "amount").alias("turn"),
    )

    def is_after(later: str, earlier: str) -> Column:
        return F.coalesce(F.col(later) > F.col(earlier), F.col(later).isNotNull())

    latest_edits = valid_edits.groupBy("transaction_id").agg(
        F.max(F.when(edit_kind == "delete", edit)).alias("deleted"),
        F.max(F.when(edit_kind == "set", edit)).alias("set"),
    )
    inserts = (
        join_lookup(
            valid_edits.filter(edit_kind == "insert"), latest_edits, ["transaction_id"]
        )
        .filter(is_after("turn", "deleted"))
        .groupBy("transaction_id")
        .agg(F.min("turn").alias("inserted"))
    )
    is_retained = F.col("amount").isNotNull() & F.col("deleted").isNull()
    active_rows = (
        feedback.select("transaction_id", "amount")
        .join(
            latest_edits.join(inserts, "transaction_id", "left"),
            "transaction_id",
            "full",
        )
        .filter(is_retained | F.col("inserted").isNotNull())
        .withColumn("inserted", F.when(~is_retained, F.col("inserted")))
        .withColumn("assigned", F.greatest("inserted", "set"))
    )
    increments = (
        join_lookup(
            valid_edits.filter(edit_kind == "add").distinct(),
            active_rows,
            ["transaction_id"],
            "inner",
        )
        .filter(is_after("turn", "assigned"))
        .groupBy("transaction_id")
        .agg(total(to_money_exact("turn.amount")).alias("added"))
    )
    outcome = (
        F.when(F.col("inserted").isNotNull(), "inserted")
        .when(F.col("set").isNotNull() | F.col("added").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    amount = F.coalesce("assigned.amount", "amount") + F.coalesce("added", F.lit(0.0))
    return active_rows.join(increments, "transaction_id", "left").select(
        "transaction_id", amount.alias("amount"), outcome.alias("outcome")
    )
