"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.relational import with_column_evaluated_once
from paysieve.session import temporary_settings
from paysieve.sources.folders import OwnedDirectory, new_scratch_path, get_shared_dir

Store = Callable[[DataFrame, str], DataFrame]

BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Clean up upstream shuffle files, which are no longer needed once the table is written.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# A row can be several megabytes, so check page sizes from the first row and keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def tune_session(spark: SparkSession) -> None:
    """Set two session configs that must remain in effect during lazy evaluation. Neither affects results.

    Skew join optimisation is forced even if it adds a shuffle. Arrow batches are capped at ``BATCH_BYTES`` because
    the UDFs need several times the batch size in memory.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    current_limit = spark.conf.get(_BATCH_BYTES_SETTING).removesuffix("b")
    if not (current_limit.isdigit() and int(current_limit) <= BATCH_BYTES):
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_arrow_udf(func: Callable, return_type: str, *inputs: Column | str) -> Column:
    """Apply ``func`` to the input columns as an Arrow UDF."""
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*inputs)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_fields(
    df: DataFrame,
    value: Column,
    build_fields: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns from ``build_fields``, or its struct fields by default."""
    tune_session(df.sparkSession)
    temp_col = unique_column_name(df, "_value")
    df = with_column_evaluated_once(df, temp_col, value)
    if build_fields is None:
        return df.withColumns(
            {
                field: F.col(temp_col)[field]
                for field in df.schema[temp_col].dataType.names
            }
        ).drop(temp_col)
    return df.withColumns(build_fields(F.col(temp_col))).drop(temp_col)


def with_lookup(
    df: DataFrame,
    key: Column | str,
    lookup: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join ``df`` to ``lookup``, matching ``key`` to the lookup's first column, then apply ``transform``.

    ``transform`` receives the joined DataFrame and the lookup row as a struct (null if unmatched), so column names
    cannot collide. ``lookup`` should be materialised, so that Spark can split skewed partitions caused by hot keys.
    """
    if isinstance(key, Column):
        temp_col = unique_column_name(df, "_key")
        return with_lookup(
            df.withColumn(temp_col, key), temp_col, lookup, transform
        ).drop(temp_col)
    tune_session(df.sparkSession)
    temp_col = unique_column_name(df, "_row")
    rows = lookup.select(F.struct(*lookup.columns).alias(temp_col))
    return transform(
        df.join(rows, F.col(key) == F.col(temp_col)[lookup.columns[0]], "left"),
        F.col(temp_col),
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise re-evaluate it inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_as_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(null_as_empty(text), 256))


def _materialise_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    tune_session(spark)
    with temporary_settings(spark, _WRITE_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as compressed Parquet in the shared directory, so that it survives executor loss."""
    return _materialise_parquet(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the ``with`` block exits."""
    workspace_dir = OwnedDirectory(spark, get_shared_dir(spark), "workspace")
    try:
        yield lambda df, label: _materialise_parquet(
            df, OwnedDirectory(spark, workspace_dir.path, label).path
        )
    finally:
        workspace_dir.remove()
