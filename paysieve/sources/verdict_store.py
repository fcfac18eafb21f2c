"""Storage for verdicts and per-user totals, optimised for point lookups by ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numbers import hash_to_index
from paysieve.operators.monitoring import user_summary
from paysieve.session import run_concurrently, create_literal_df
from paysieve.sources.folders import PARQUET_OPTIONS, materialize, materialize_lookup
from paysieve.sources.outputs import Snapshot

_MIN_BUCKETS = 16
_MAX_BUCKETS = 65_536
_BUCKET_ROWS = 2_000_000
# Lookups of up to this many IDs also use predicate pushdown to skip row groups within each bucket.
_MAX_PUSHDOWN_IDS = 100


class VerdictStore:
    """Verdict and user tables, each hash-partitioned by its ID and sorted by that ID within partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._snapshot = Snapshot(spark, path)

    def publish(self, verdicts: DataFrame) -> None:
        """Overwrite the store with ``verdicts`` (one row per ``transaction_id``) and their per-user totals."""
        verdicts = materialize(verdicts, "verdicts")
        num_buckets = min(_MIN_BUCKETS + verdicts.count() // _BUCKET_ROWS, _MAX_BUCKETS)

        with self._snapshot.publishing() as staging_path:

            def write_table(df: DataFrame, key: str) -> None:
                bucketed = df.withColumn(
                    "bucket", _bucket(key, num_buckets)
                ).repartition("bucket")
                writer = bucketed.sortWithinPartitions("bucket", key).write.partitionBy(
                    "bucket"
                )
                writer.parquet(f"{staging_path}/{key}/rows", **PARQUET_OPTIONS)
                layout = create_literal_df(
                    self._spark,
                    [(num_buckets, bucketed.schema.toDDL())],
                    "buckets int, columns string",
                )
                layout.write.parquet(f"{staging_path}/{key}/layout")

            write_tasks = [
                lambda: write_table(verdicts, "transaction_id"),
                lambda: write_table(user_summary(verdicts), "user_id"),
            ]
            run_concurrently(self._spark, write_tasks)

    def users(self, ids: DataFrame | Sequence[int]) -> DataFrame:
        """Return one row per distinct non-null ``user_id``, with ``is_found`` and the user's totals."""
        return self._look_up(ids, "user_id", "bigint")

    def transactions(self, ids: DataFrame | Sequence[str]) -> DataFrame:
        """Return one row per distinct non-null ``transaction_id``, with ``is_found``, its verdict and user totals."""
        verdicts = materialize(self._look_up(ids, "transaction_id", "string"), "found")
        totals = self.users(verdicts).drop("is_found")
        return verdicts.join(totals, "user_id", "left").select(
            *verdicts.columns, *totals.columns[1:]
        )

    def _look_up(self, ids: DataFrame | Sequence, key: str, key_type: str) -> DataFrame:
        if not isinstance(ids, DataFrame):
            ids = create_literal_df(
                self._spark, [(id_value,) for id_value in ids], f"{key} {key_type}"
            )
        requested_ids = ids.select(key).dropna().distinct()
        table_path = f"{self._snapshot.folder()}/{key}"
        num_buckets, schema = self._spark.read.parquet(f"{table_path}/layout").first()
        bucket_ids = [
            bucket
            for (bucket,) in requested_ids.select(_bucket(key, num_buckets))
            .distinct()
            .collect()
        ]
        records = (
            self._spark.read.schema(schema)
            .parquet(f"{table_path}/rows")
            .filter(F.col("bucket").isin(bucket_ids))
        )
        if (
            len(id_rows := requested_ids.take(_MAX_PUSHDOWN_IDS + 1))
            <= _MAX_PUSHDOWN_IDS
        ):
            records = records.filter(
                F.col(key).isin([id_value for (id_value,) in id_rows])
            )
        else:
            records = records.join(
                materialize_lookup(requested_ids, "requests"), key, "left_semi"
            )
        joined = requested_ids.join(records, key, "left")
        value_columns = (
            name for name in records.columns if name not in (key, "bucket")
        )
        return joined.select(
            key, F.col("bucket").isNotNull().alias("is_found"), *value_columns
        )


def _bucket(key: str, num_buckets: int) -> Column:
    return hash_to_index(num_buckets, key).cast("int")
