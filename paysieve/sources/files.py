"""CSV and JSON I/O for labelled payments, audit uploads and exported records."""

import csv
import re
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from paysieve.functions.json_text import json_record
from paysieve.functions.numbers import finite_or_null
from paysieve.operators.ordered import with_row_number
from paysieve.operators.relational import union_all
from paysieve.schemas import CARD_COLUMNS, HISTORY_COLUMNS, to_ddl_schema
from paysieve.session import create_empty_df, temporary_settings
from paysieve.sources.folders import materialize

# Default terminal ID for payments in legacy files that predate the terminal_id column.
LEGACY_TERMINAL_ID = 0

# Maps header names exported by other systems to our column names.
_HEADER_ALIASES = {
    "timestamp": "time_text",
    "time": "elapsed_seconds",
    "class": "class_label",
}

# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
JSON_ARRAY_FILE_BYTES = 32 << 20


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_CSV_DIALECT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    defaults: Mapping[str, Any] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, mapping each file's header to the lower-case column names in ``column_types``.

    Header matching is case-insensitive. Missing columns are filled with their default, or null. Empty and
    malformed values become null. ``multi_line`` allows line breaks inside fields, but each file is then
    read by a single task.
    """
    default_cols = {name: F.lit((defaults or {}).get(name)) for name in column_types}
    dfs = [create_empty_df(spark, to_ddl_schema(column_types))]
    for header, files in _group_files_by_header(spark, path):
        names = [
            _HEADER_ALIASES.get(name.lower(), name.lower())
            for name in next(csv.reader([header]))
        ]
        schema = to_ddl_schema(
            {
                f"_{index}": column_types.get(name, "string")
                for index, name in enumerate(names)
            }
        )
        reader = spark.read.options(multiLine=multi_line, **_CSV_DIALECT).schema(schema)
        cols = default_cols | {name: F.col(f"_{names.index(name)}") for name in names}
        raw_df = reader.csv([_escape_glob(file) for file in files])
        dfs.append(
            raw_df.select(
                *(
                    cols[name].cast(dtype).alias(name)
                    for name, dtype in column_types.items()
                )
            )
        )
    return union_all(*dfs)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Group the files under ``path`` by header line. Each task reads one file and stops after its header."""

    def take_first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.slice(0, 1) for batch in islice(batches, 1))

    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = (
        spark.read.text(path)
        .filter("value != ''")
        .select("value", file_path.alias("file"))
    )
    with temporary_settings(spark, _ONE_FILE_PER_TASK):
        headers = lines.mapInArrow(take_first_line, lines.schema).toArrow()
    grouped = headers.group_by("value").aggregate([("file", "list")])
    return sorted(
        zip(grouped["value"].to_pylist(), grouped["file_list"].to_pylist(), strict=True)
    )


def read_history_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read labelled payments. The time column may be named ``time_text`` or ``timestamp``."""
    return _fill_missing_row_numbers(
        read_csv(
            spark,
            path,
            HISTORY_COLUMNS,
            {"terminal_id": LEGACY_TERMINAL_ID},
            multi_line,
        )
    )


def read_card_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read anonymised card data with the standard columns: ``Time``, ``V1`` to ``V28``, ``Amount`` and ``Class``."""
    return _fill_missing_row_numbers(
        read_csv(spark, path, CARD_COLUMNS, {"amount": 0.0})
    )


def _fill_missing_row_numbers(df: DataFrame) -> DataFrame:
    """Fill null ``row_no`` values in file order, using large negative numbers that sort before explicit ones."""
    return df.withColumn(
        "row_no", F.coalesce("row_no", F.monotonically_increasing_id() - 2**62)
    )


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(upload_id, line_no, line_text)``, where ``upload_id`` is a hash of the file path."""
    lines = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("upload_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered = with_row_number(
        materialize(lines, "lines"), ["upload_id"], ["block", "position"], "rank"
    )
    return materialize(
        numbered.select("upload_id", (F.col("rank") - 1).alias("line_no"), "line_text"),
        "uploads",
    )


def json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to single-line strict JSON in ``json_record``. Null, NaN and infinities become null."""
    fields = (
        (
            finite_or_null(field.name).alias(field.name)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else field.name
        )
        for field in df.schema
    )
    return df.select(json_record(*fields).alias("json_record"))


def write_json_records(
    df: DataFrame,
    path: str,
    as_arrays: bool = False,
    file_bytes: int = JSON_ARRAY_FILE_BYTES,
) -> None:
    """Write JSON Lines, or one JSON array per file, rolling over after the batch that reaches ``file_bytes``."""
    if as_arrays:
        arrays = json_records(df).mapInArrow(
            lambda batches: _batches_to_json_arrays(batches, file_bytes), "value string"
        )
        arrays.write.option("maxRecordsPerFile", 1).text(path)
    else:
        json_records(df).write.text(path)


def _batches_to_json_arrays(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = []
    for batch in chain(batches, [None]):
        if chunks and (batch is None or sum(map(len, chunks)) >= file_bytes):
            yield pa.record_batch({"value": [f"[{','.join(chunks)}]"]})
            chunks = []
        if batch is not None:
            chunks.append(",".join(batch.column(0).to_pylist()))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Parse JSON Lines with the given schema, keeping each raw line in ``json_record``."""
    lines = spark.read.text(path).toDF("json_record")
    return lines.select(
        "json_record", F.inline(F.array(F.from_json("json_record", schema)))
    )


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, as_arrays: bool = False
) -> DataFrame:
    """Read JSON Lines or JSON array files with the given schema."""
    return spark.read.schema(schema).json(path, multiLine=as_arrays)
