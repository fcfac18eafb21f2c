"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def _to_arrow_table(rows, schema: str) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(data_dir: Path, name: str, rows, schema: str) -> None:
    pq.write_table(_to_arrow_table(rows, schema), data_dir / f"{name}.parquet")


def collect_records(df: DataFrame, *order_cols: str) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_cols) if order_cols else df).toArrow().to_pylist()


def values(df: DataFrame, column: str, *order_cols: str) -> list:
    return [row[column] for row in collect_records(df, *order_cols)]


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).arrow().read_all()


def _sorted_rows(result: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    sort_key_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [str(row[index]) for index in sort_key_indices])


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def finite_or(value, default=None):
    """Return ``value``, or ``default`` if it is None, NaN or infinite."""
    return (
        default
        if value is None or (isinstance(value, float) and not math.isfinite(value))
        else value
    )
