"""Streaming sources and sinks for message logs, backed by Kafka topics or Parquet directories.

Kafka requires Spark's ``spark-sql-kafka`` package on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators.messages import parse_payloads
from paysieve.schemas import PAYMENT_FIELDS, TRANSACTION_SCHEMA
from paysieve.sources.outputs import BatchLog

_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka topic settings. ``options`` are passed through to Spark's connector, e.g. ``kafka.ssl.*`` for TLS.

    ``batch_records`` limits the size of each micro-batch, so a backlog is processed incrementally.
    """

    servers: str
    topic: str
    starting_offsets: str = "earliest"
    batch_records: int = 2_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame, value_column: str) -> DataFrame:
    """Convert Kafka records to ``(seq, msg_key, <value_column>, arrived_at)``.

    ``seq`` is unique within the topic and increases within a partition. All of a user's messages share a partition.
    """
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias(value_column),
        F.col("timestamp").alias("arrived_at"),
    )


def read_topic(spark: SparkSession, source: KafkaTopic, value_column: str) -> DataFrame:
    offset_options = {
        "startingOffsets": source.starting_offsets,
        "maxOffsetsPerTrigger": source.batch_records,
    }
    options = {"subscribe": source.topic, **offset_options, **source.connection()}
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load(), value_column
    )


def parse_deliveries(messages: DataFrame) -> DataFrame:
    """Parse each message's plaintext JSON ``payload`` into the transaction schema."""
    return parse_payloads(messages, PAYMENT_FIELDS).select(
        *StructType.fromDDL(TRANSACTION_SCHEMA).names
    )


def get_stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of the Parquet files under ``path``, or None if there are no files yet."""
    if (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("path")
        .isEmpty()
    ):
        return None
    return spark.read.parquet(path, recursiveFileLookup=True).columns


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files with a fixed schema, oldest first, optionally limited to ``batch_bytes`` per trigger."""
    rate_limit = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(path)
    )


def write_folder(messages: DataFrame, path: str) -> DataFrame:
    """Append messages to a directory with a broker-style ``arrived_at`` timestamp and return the written batch."""
    return BatchLog(messages.sparkSession, path).append(
        messages.withColumn("arrived_at", F.current_timestamp())
    )


def write_topic(
    messages: DataFrame, target: KafkaTopic, value_column: str = "token"
) -> None:
    records = messages.select(
        F.col("msg_key").alias("key"), F.col(value_column).alias("value")
    )
    records.write.format("kafka").options(
        topic=target.topic, **target.connection()
    ).save()
