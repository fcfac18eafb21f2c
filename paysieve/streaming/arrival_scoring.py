"""Score each payment in the micro-batch it arrives in, using the payments that precede it in the log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import HOUR, interval_number
from paysieve.operators.look_back import with_point_in_time_metrics
from paysieve.operators.relational import union_all
from paysieve.operators.verdicts import is_payment
from paysieve.session import cached, create_empty_df
from paysieve.sources import folders
from paysieve.streaming.clock import is_timely
from paysieve.streaming.job import (
    StreamJob,
    StreamSettings,
    for_each_batch,
    read_stored_result,
)
from paysieve.streaming.scorer import Scorer
from paysieve.streaming.sinks import VerdictSinks

_HISTORY_SCHEMA = "seq bigint, user_id bigint, amount double, event_time timestamp, device_id string, ip_address string"


class _PaymentHistory:
    """Scored payments, partitioned by event hour. Each batch reads only the partitions in its lookback window."""

    def __init__(self, spark: SparkSession, path: str, seconds: int):
        self._spark = spark
        self._path = path
        self._hours = -(-seconds // HOUR)
        self._empty = create_empty_df(spark, _HISTORY_SCHEMA)

    def add(self, payments: DataFrame, batch_id: int) -> None:
        records = payments.select(
            *self._empty.columns,
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            self._hour(),
        )
        writer = (
            records.hint("rebalance", "hour").write.mode("append").partitionBy("hour")
        )
        writer.parquet(self._path, **folders.PARQUET_OPTIONS)

    def before(self, payments: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches from the payments' lookback partitions. Replayed batches can leave duplicate rows."""
        hours = (
            payments.select(
                F.explode(F.sequence(self._hour() - self._hours, self._hour()))
            )
            .distinct()
            .collect()
        )
        paths = [
            path
            for (hour,) in hours
            if folders.exists(self._spark, path := f"{self._path}/hour={hour}")
        ]
        if not paths:
            return self._empty
        records = self._spark.read.schema(
            f"{_HISTORY_SCHEMA}, batch_id bigint"
        ).parquet(*paths)
        return records.filter(F.col("batch_id") < batch_id).drop("batch_id")

    @staticmethod
    def _hour() -> Column:
        return interval_number("event_time", HOUR).alias("hour")


def start_arrival_scoring(
    deliveries: DataFrame, settings: StreamSettings, scorer: Scorer
) -> StreamJob:
    """Score each on-time payment on arrival, without waiting for later rows or revising its verdict.

    The state store tracks the minimum ``seq`` per transaction ID for deduplication. There is no watermark,
    so Spark never drops a row as late data.
    """
    spark = deliveries.sparkSession
    lookback_metrics = scorer.deployment().look_back
    valid_payments = deliveries.filter(is_payment() & is_timely())
    combined_stream = union_all(
        valid_payments,
        valid_payments.groupBy("transaction_id").agg(F.min("seq").alias("first_seq")),
    )
    history = _PaymentHistory(
        spark,
        f"{settings.output}/past",
        max(metric.seconds for metric in lookback_metrics),
    )
    sinks = VerdictSinks(spark, settings, scorer)

    def deduplicate(batch: DataFrame) -> DataFrame:
        first_seqs = batch.select(F.col("first_seq").alias("seq")).dropna()
        batch_deliveries = batch.drop("first_seq").dropna(subset="seq")
        duplicates = folders.materialize_lookup(
            batch_deliveries.select("seq").join(first_seqs, "seq", "left_anti"),
            "repeats",
        )
        return batch_deliveries.join(duplicates, "seq", "left_anti")

    def score_payments(payments: DataFrame, batch_id: int) -> DataFrame:
        prior_payments = history.before(payments, batch_id)
        user_history = prior_payments.join(
            payments.select("user_id"), "user_id", "left_semi"
        ).distinct()
        features = with_point_in_time_metrics(payments, user_history, lookback_metrics)
        return scorer.judge(
            features, peers=union_all(payments, prior_payments), known_by="seq"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with folders.scratch_scope(batch.sparkSession), cached(
            deduplicate(batch)
        ) as payments:
            if not payments.isEmpty():
                sinks.write(batch_id, score_payments(payments, batch_id))
                history.add(payments, batch_id)

    query = for_each_batch(
        combined_stream, settings, "scoring", process_batch, "update"
    )
    return StreamJob(
        [query],
        lambda: read_stored_result(
            sinks.scored, valid_payments, lambda empty_df: score_payments(empty_df, 0)
        ),
    )
