"""Explainable audit rules over payments and their hourly aggregates.

The rules read ``amount``, ``event_time`` and two aggregates per user and clock hour: ``batch_velocity``, the
number of payments with an id, and ``batch_sum``, the exact total amount. Both cover the whole hour, including
later payments, so the first payment of a burst is also flagged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import null_as_false, concat_reasons
from paysieve.functions.numbers import sum_money, money_to_double, to_money_cents
from paysieve.functions.times import HOUR, floor_time, utc_hour
from paysieve.ml.metrics import confusion_counts, error_cost, precision, recall
from paysieve.operators.relational import join_lookup, first_per_key
from paysieve.schemas import LABEL


@dataclass(frozen=True)
class AuditLimits:
    """Thresholds for the standard rules. Counts are per user and clock hour; amounts are in dollars."""

    hourly_count: int = 5
    hourly_sum: float = 2000
    card_test_amount: float = 5
    night_starts: int = 23
    night_ends: int = 5
    night_amount: float = 1000
    night_count: int = 2
    structuring_from: float = 900
    structuring_below: float = 1000
    high_value: float = 4500


@dataclass(frozen=True, eq=False)
class Rule:
    name: str
    fires: Column
    reason: Column | str


def standard_rules(limits: AuditLimits = AuditLimits()) -> list[Rule]:
    """Return the six standard rules, in the order their reasons are reported."""
    amount = F.col("amount")
    count = F.col("batch_velocity")
    hour = utc_hour("event_time")
    is_night = (
        F.pmod(hour - limits.night_starts, F.lit(24))
        <= (limits.night_ends - limits.night_starts) % 24
    )
    decimal_str = (
        F.coalesce("exact_sum.regular", F.lit(0)).cast("decimal(38,2)").cast("string")
    )
    sum_str = F.when(F.col("exact_sum.huge").isNull(), decimal_str).otherwise(
        F.format_string("%.2f", "batch_sum")
    )
    return [
        Rule(
            "velocity",
            count > limits.hourly_count,
            F.format_string("High velocity (Batch: %d tx/hr)", count),
        ),
        Rule(
            "volume",
            F.col("batch_sum") > limits.hourly_sum,
            F.format_string("High aggregate volume (Batch: $%s/hr)", sum_str),
        ),
        Rule(
            "card_testing",
            (amount < limits.card_test_amount) & (count > 1),
            "Possible card testing",
        ),
        Rule(
            "night",
            is_night & ((amount > limits.night_amount) | (count > limits.night_count)),
            "Suspicious activity during high-risk hours",
        ),
        Rule(
            "limit_avoidance",
            (amount >= limits.structuring_from) & (amount < limits.structuring_below),
            "Max limit avoidance (Structuring)",
        ),
        Rule(
            "high_value",
            amount > limits.high_value,
            f"High-value transaction (>${limits.high_value / 1000:g}k)",
        ),
    ]


def any_fires(rules: Sequence[Rule]) -> Column:
    return reduce(or_, (null_as_false(rule.fires) for rule in rules), F.lit(False))


def normalise_payment_amounts(payments: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_time``, round ``amount`` to cents and add the money struct ``exact_amount``."""
    rounded = payments.filter(F.col("event_time").isNotNull()).withColumn(
        "exact_amount", to_money_cents("amount")
    )
    return rounded.withColumn("amount", money_to_double("exact_amount"))


def aggregate_hourly_velocity(
    payments: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Compute ``batch_velocity`` and spend (``exact_sum``, ``batch_sum`` as a double) per key and ``hour_bucket``."""
    hourly_totals = payments.groupBy(
        *keys, floor_time("event_time", HOUR).alias("hour_bucket")
    ).agg(
        F.count("transaction_id").alias("batch_velocity"),
        sum_money("exact_amount").alias("exact_sum"),
    )
    return hourly_totals.withColumn(
        "batch_sum", F.coalesce(money_to_double("exact_sum"), F.lit(0.0))
    )


def with_hourly_velocity(
    payments: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    bucketed = payments.withColumn("hour_bucket", floor_time("event_time", HOUR))
    return join_lookup(
        bucketed, aggregate_hourly_velocity(payments, keys), [*keys, "hour_bucket"]
    )


def audit(
    payments: DataFrame,
    rules: Sequence[Rule] | None = None,
    scope: Sequence[str] = (),
    tiebreak: str = "seq",
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return payments that violate a rule, with ``fraud_reason``, keeping the earliest violation per transaction id.

    ``payments`` must have ``exact_amount`` (see :func:`normalise_payment_amounts`). Rows with different ``scope``
    values, such as rows from two uploads, are audited separately. Duplicates count towards the hourly aggregates.
    Rules may read any column, but only the returned ``columns`` are carried through the final shuffle.
    """
    rules = standard_rules() if rules is None else rules
    violations = (
        with_hourly_velocity(payments, [*scope, "user_id"])
        .filter(any_fires(rules))
        .withColumn(
            "fraud_reason",
            concat_reasons([(rule.fires, rule.reason) for rule in rules], ", "),
        )
        .drop("exact_amount", "exact_sum", "hour_bucket")
    )
    return first_per_key(
        violations.select(*columns),
        [*scope, "transaction_id"],
        ["event_time", tiebreak],
    )


def backtest(history: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Evaluate each rule, and the combined ``any`` rule, against labelled payments in a single pass."""
    rules = standard_rules() if rules is None else rules
    conditions = {rule.name: null_as_false(rule.fires) for rule in rules} | {
        "any": any_fires(rules)
    }
    predictions = (
        with_hourly_velocity(history)
        .filter(F.col(LABEL).isin(0, 1))
        .select(
            LABEL, *(condition.alias(name) for name, condition in conditions.items())
        )
    )
    rule_counts = [
        F.struct(F.lit(name).alias("rule_name"), *confusion_counts(F.col(name)))
        for name in conditions
    ]
    return (
        predictions.agg(F.array(*rule_counts).alias("rules"))
        .select(F.inline("rules"))
        .withColumns(
            {
                "precision_score": precision(),
                "recall_score": recall(),
                "error_cost": error_cost(),
            }
        )
    )
