"""Arithmetic on monetary amounts.

Amounts are summed as decimals. Floating-point sums are order-dependent, so whether a rule fires at its threshold
could otherwise depend on partitioning. The decimal types hold amounts below 10**18, leaving headroom for sums up
to 10**26. Larger amounts are summed separately as doubles, so a *money* value is a struct with a decimal
``regular`` field and a double ``huge`` field, either of which may be null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.columns import ColumnLike, column


def is_finite(value: ColumnLike) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), column(value))


def finite_or_default(value: ColumnLike, default: float) -> Column:
    """Replace null, NaN and infinities with ``default``."""
    return F.when(is_finite(value), column(value)).otherwise(default)


def _to_money(value: ColumnLike, decimal_type: str) -> Column:
    decimal_value = column(value).try_cast(decimal_type)
    double_value = column(value).try_cast("double")
    overflow = F.when(
        (F.abs(double_value) >= 1e18)
        & is_finite(double_value)
        & decimal_value.isNull(),
        double_value,
    )
    return F.struct(decimal_value.alias("regular"), overflow.alias("huge"))


def to_money_cents(value: ColumnLike) -> Column:
    """Convert to a money struct rounded to cents. Both fields are null unless the value is finite."""
    return _to_money(value, "decimal(20,2)")


def to_money_exact(value: ColumnLike) -> Column:
    """Convert to a money struct with 12 decimal places. Both fields are null unless the value is finite."""
    return _to_money(value, "decimal(30,12)")


def combine_money_parts(regular: ColumnLike, overflow: ColumnLike) -> Column:
    """Combine the two fields of a money struct into a double, or null if both are null."""
    regular = column(regular).cast("double")
    return F.coalesce(column(overflow) + regular, regular, overflow)


def money_to_double(money: ColumnLike) -> Column:
    return combine_money_parts(column(money)["regular"], column(money)["huge"])


def sum_money(money: ColumnLike) -> Column:
    """Aggregate function: return the sum of money values as a money struct."""
    return F.struct(
        *(F.sum(column(money)[field]).alias(field) for field in ("regular", "huge"))
    )


def total(money: ColumnLike) -> Column:
    """Aggregate function: return the sum of money values as a double, or 0 if there are none."""
    return F.coalesce(money_to_double(sum_money(money)), F.lit(0.0))


def mean(money: ColumnLike) -> Column:
    """Aggregate function: return the mean of unaggregated money values as a double, or null if there are none."""
    return F.try_divide(
        money_to_double(sum_money(money)),
        F.count(column(money)["regular"]) + F.count(column(money)["huge"]),
    )


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def hash_to_index(num_buckets: int | Column, *seeds: ColumnLike) -> Column:
    """Hash the seeds to an index in ``[0, num_buckets)``. Unlike ``rand``, this is stable across task retries."""
    return F.pmod(F.xxhash64(*seeds), F.lit(num_buckets))


def hash_to_fraction(*seeds: ColumnLike) -> Column:
    """Hash the seeds to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)
