"""Three definitions of the 14 model features, built from shared transformations.

``running``   Cumulative counts, with statistics from the whole table. Test labels leak into the terminal fraud rate.
``trailing``  True look-back windows, with statistics from the training period only. Use this for new models.
``serving``   Features used by the live scorer for a model that was published without its own profiles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import (
    combine_money_parts,
    to_money_exact,
    finite_or_null,
    finite_or_default,
    mean,
)
from paysieve.functions.times import is_high_risk_hour, utc_date, utc_hour
from paysieve.operators.look_back import (
    COUNT_1H,
    COUNT_24H,
    SPEND_1H,
    with_rolling_metrics,
)
from paysieve.operators.ordered import with_running_aggregates
from paysieve.operators.relational import join_lookup
from paysieve.schemas import COMPONENTS, FEATURES, LABEL
from paysieve.sources.folders import materialize_lookup

# Added to the denominators of the deviation features to avoid division by zero.
EPSILON = 1e-6

# Defaults used by the serving definition when a value is unavailable for a live payment.
DEFAULT_USER_MEAN = 100.0
DEFAULT_STD_TO_MEAN_RATIO = 0.5
DEFAULT_TERMINAL_FRAUD_RATE = 0.05

SERVING_ROLLING_METRICS = (COUNT_1H, SPEND_1H)
TRAILING_ROLLING_METRICS = (COUNT_1H, COUNT_24H, SPEND_1H)

# User profiles and optional terminal fraud rates.
FeatureStatistics = tuple[DataFrame, DataFrame | None]


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add hour, weekday (Monday is 0), weekend and night flags, and a cyclical sin/cos encoding of the hour."""
    hour = F.col("hour_of_day")
    weekday = F.col("day_of_week")
    angle = 2 * math.pi * hour / 24
    enriched = df.withColumns(
        {
            "hour_of_day": utc_hour("event_time"),
            "day_of_week": F.weekday(utc_date("event_time")),
        }
    )
    return enriched.withColumns(
        {
            "is_weekend": (weekday >= 5).cast("int"),
            "is_high_risk_hr": is_high_risk_hour("event_time").cast("int"),
            "hour_sin": F.sin(angle),
            "hour_cos": F.cos(angle),
        }
    )


def compute_user_profiles(history: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each user's finite amounts."""
    amount = finite_or_null("amount")
    # If all amounts are equal, use that value: the z-score would amplify rounding error in the mean by 1 / EPSILON.
    user_mean = F.when(F.min(amount) == F.max(amount), F.min(amount)).otherwise(
        mean(to_money_exact("amount"))
    )
    return (
        history.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(amount).alias("amount_count"),
            user_mean.alias("user_amount_mean"),
            F.stddev_samp(amount).alias("user_amount_std"),
        )
    )


def compute_terminal_fraud_rates(history: DataFrame) -> DataFrame:
    """Compute each terminal's payment count, labelled count and fraud rate among labelled payments."""
    return (
        history.filter(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(
            F.count("*").alias("tx_count"),
            F.count(LABEL).alias("labelled_count"),
            F.coalesce(F.avg(LABEL), F.lit(0.0)).alias("terminal_fraud_rate"),
        )
    )


def with_deviation_features(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join user profiles and add the amount's z-score and ratio to the user mean, or null where undefined."""
    amount = finite_or_null("amount")
    user_mean = F.col("user_amount_mean")
    return join_lookup(
        df,
        profiles.select("user_id", "user_amount_mean", "user_amount_std"),
        ["user_id"],
    ).withColumns(
        {
            "amount_z_score": F.try_divide(
                amount - user_mean, F.col("user_amount_std") + EPSILON
            ),
            "avg_diff_ratio": F.try_divide(amount, user_mean + EPSILON),
        }
    )


def with_terminal_rate(df: DataFrame, history: DataFrame) -> DataFrame:
    rates = (
        _prepare_lookup_table(compute_terminal_fraud_rates(history))
        if "terminal_id" in history.columns
        else None
    )
    return join_terminal_rates(df, rates)


def _prepare_lookup_table(statistics: DataFrame) -> DataFrame:
    """Materialize a narrow per-key table so its size is known and joins shuffle payments only if it is large."""
    return materialize_lookup(statistics, "statistics")


def join_terminal_rates(df: DataFrame, rates: DataFrame | None) -> DataFrame:
    """Join :func:`compute_terminal_fraud_rates` output, or use the default rate if it or ``terminal_id`` is absent."""
    if rates is None or "terminal_id" not in df.columns:
        return df.withColumn("terminal_fraud_rate", F.lit(DEFAULT_TERMINAL_FRAUD_RATE))
    return join_lookup(
        df, rates.select("terminal_id", "terminal_fraud_rate"), ["terminal_id"]
    )


def with_running_velocity(df: DataFrame, tiebreak: str = "row_no") -> DataFrame:
    """Add each user's running payment count and running spend, and the amount multiplied by that count."""
    amount = finite_or_null("amount")
    exact_amount = to_money_exact("amount")
    sums = {
        "running_count": F.lit(1),
        "running_amount": exact_amount["regular"],
        "_huge": exact_amount["huge"],
    }
    derived_cols = {
        "running_amount": F.when(
            amount.isNotNull(), combine_money_parts("running_amount", "_huge")
        ),
        "amount_x_tx_count": amount * F.col("running_count"),
    }
    return (
        with_running_aggregates(df, ["user_id"], ["event_time", tiebreak], sums=sums)
        .withColumns(derived_cols)
        .drop("_huge")
    )


def build_running_features(history: DataFrame, tiebreak: str = "row_no") -> DataFrame:
    """Build the ``running`` features for labelled payments that have an ``event_time``."""
    velocity_df = with_running_velocity(history, tiebreak).withColumnsRenamed(
        {"running_count": "tx_count_1h", "running_amount": "amount_last_1h"}
    )
    velocity_df = velocity_df.withColumn("tx_count_24h", F.col("tx_count_1h"))
    return finalize_features(
        with_terminal_rate(velocity_df, history), compute_user_profiles(history)
    )


def materialize_statistics(history: DataFrame) -> FeatureStatistics:
    """Compute and materialize user profiles and, if ``terminal_id`` is present, terminal fraud rates."""
    rates = (
        _prepare_lookup_table(compute_terminal_fraud_rates(history))
        if "terminal_id" in history.columns
        else None
    )
    return _prepare_lookup_table(compute_user_profiles(history)), rates


def build_trailing_features(
    history: DataFrame,
    tiebreak: str = "row_no",
    statistics: FeatureStatistics | None = None,
) -> DataFrame:
    """Build the ``trailing`` features for labelled payments that have an ``event_time`` and ``is_train``.

    Pass ``statistics`` to reuse the result of :func:`materialize_statistics` on the training rows.
    """
    profiles, rates = statistics or materialize_statistics(history.filter("is_train"))
    velocity_df = with_rolling_metrics(
        history, TRAILING_ROLLING_METRICS, tiebreak=tiebreak
    )
    return finalize_features(join_terminal_rates(velocity_df, rates), profiles)


def finalize_features(velocity_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the remaining features to payments that already have velocity metrics, filling undefined values with 0.

    Training and the live scorer share this final step to avoid training-serving skew.
    """
    has_user = F.col("user_id").isNotNull()
    masked = velocity_df.withColumns(
        {
            metric.name: F.when(has_user, F.col(metric.name))
            for metric in TRAILING_ROLLING_METRICS
        }
    )
    enriched = with_deviation_features(with_calendar_features(masked), profiles)
    return fill_invalid_with_zero(
        enriched.withColumn("amount_x_tx_count", F.col("amount") * F.col("tx_count_1h"))
    )


def build_serving_features(velocity_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the ``serving`` features for payments that have ``tx_count_1h`` and ``amount_last_1h``."""
    amount = F.col("amount")
    count = F.col("tx_count_1h").cast("double")
    user_mean = F.coalesce("user_amount_mean", F.lit(DEFAULT_USER_MEAN))
    user_std = user_mean * DEFAULT_STD_TO_MEAN_RATIO
    enriched = join_lookup(
        velocity_df, profiles.select("user_id", "user_amount_mean"), ["user_id"]
    )
    return with_calendar_features(enriched).withColumns(
        {
            "day_of_week": F.col("day_of_week").cast("double"),
            "is_weekend": F.col("is_weekend").cast("double"),
            "tx_count_1h": count,
            "tx_count_24h": count * 24,
            "user_amount_mean": user_mean,
            "user_amount_std": user_std,
            "amount_z_score": F.try_divide(amount - user_mean, user_std + EPSILON),
            "avg_diff_ratio": F.try_divide(amount, user_mean),
            "terminal_fraud_rate": F.lit(DEFAULT_TERMINAL_FRAUD_RATE),
            "amount_x_tx_count": amount * count,
        }
    )


def add_missing_columns_as_zero(
    df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Add any of ``columns`` missing from ``df``, filled with 0."""
    return df.withColumns(
        {name: F.lit(0.0) for name in columns if name not in df.columns}
    )


def fill_invalid_with_zero(
    df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Cast ``columns`` to double, filling nulls, non-finite values and missing columns with 0."""
    filled_cols = {
        name: finite_or_default(F.col(name).cast("double"), 0.0) for name in columns
    }
    return add_missing_columns_as_zero(df, columns).withColumns(filled_cols)


def with_components(df: DataFrame) -> DataFrame:
    """Add the card component columns, expanding the ``components`` array if present and filling gaps with 0."""
    if "components" in df.columns:
        df = df.withColumns(
            {name: F.get("components", index) for index, name in enumerate(COMPONENTS)}
        )
    return fill_invalid_with_zero(df, COMPONENTS)


def merge_feature_tables(
    df: DataFrame, tables: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left-join the new columns of each feature table onto ``df``. Tables must have one row per ``join_key``."""
    for table in tables:
        df = df.join(
            table.select(
                join_key, *(name for name in table.columns if name not in df.columns)
            ),
            join_key,
            "left",
        )
    return df
