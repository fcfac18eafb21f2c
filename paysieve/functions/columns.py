"""Conversion of column names to Columns, and common column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal, passing the values to the JVM in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return null_as_false(condition).cast("int")


def has_text(value: ColumnLike) -> Column:
    """Return true if the string is neither null nor empty."""
    return column(value).isNotNull() & (column(value) != "")


def concat_reasons(
    reasons: Iterable[tuple[Column, Column | str]], separator: str
) -> Column:
    """Concatenate, in order, the text of each ``(condition, text)`` pair whose condition is true.

    Returns an empty string if no condition is true.
    """
    return F.concat_ws(
        separator, *(F.when(condition, text) for condition, text in reasons)
    )
