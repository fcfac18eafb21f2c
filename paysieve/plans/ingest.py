"""Plans for payment ingestion and export: encrypted messages, payloads, notices, deduplication, CSV and JSON."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.sealing import SealingKeys
from paysieve.functions.times import HOUR, floor_time, time_label
from paysieve.operators import deliveries, hydration, messages
from paysieve.operators.history import with_event_time
from paysieve.operators.relational import union_all
from paysieve.plans.common import SAMPLE_KEYS, resolve_output_dir, run_stream_replay
from paysieve.schemas import PAYLOAD_FIELDS
from paysieve.sources import files, topics
from paysieve.sources.folders import materialize
from paysieve.sources.outputs import Snapshot
from paysieve.sources.tables import read_table
from paysieve.streaming import ingest
from paysieve.streaming.alerts import start_heuristic_alerts
from paysieve.streaming.payload_cache import start_payload_cache
from paysieve.streaming.replay import Replay, run_replay


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cached JSON payloads into typed columns."""
    columns = (
        "event_time" if name == "timestamp" else name.lower() for name in PAYLOAD_FIELDS
    )
    parsed = messages.parse_payloads(read_table(spark, data_dir, "cached_payloads"))
    return parsed.select("seq", "is_valid", *columns)


def publish_sealed_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: SealingKeys | None = SAMPLE_KEYS,
) -> DataFrame:
    """Write each payment as a message, encrypted unless ``keys`` is None, and return the decoded messages."""
    payments = read_table(spark, data_dir, "card_transactions")
    messages_df = topics.write_folder(
        messages.to_messages(payments, keys),
        f"{resolve_output_dir(spark, out_dir)}/messages",
    )
    fields = ["transaction_id", "amount", "timestamp"]
    if keys is None:
        decoded = messages.parse_payloads(
            messages_df.withColumn("payload", F.col("token")), fields
        )
    else:
        decoded = messages.decode_messages(messages_df, keys, fields)
    return decoded.select(
        "seq", "msg_key", "token", "payload", "transaction_id", "amount", "event_time"
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per transaction, with details of its first and last delivery."""
    return deliveries.dedupe_transactions(
        read_table(spark, data_dir, "card_transactions")
    )


def hydrate_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each notice with its cached payload, or with the reason the lookup failed."""
    notices = materialize(
        messages.parse_notices(read_table(spark, data_dir, "ready_notices")), "notices"
    )
    return hydration.hydrate_notices(
        notices, read_table(spark, data_dir, "cached_payloads")
    )


def load_history_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled history as CSV with headers and read it back with typed columns and normalised timestamps.

    Multiline records are written to separate files so that the remaining files stay splittable.
    """
    history = read_table(spark, data_dir, "labelled_history")
    has_newline = F.concat_ws("", "transaction_id", "time_text").rlike(r"[\r\n]")
    snapshot = Snapshot(spark, f"{resolve_output_dir(spark, out_dir)}/history_csv")
    multi_line_by_dir = {"plain": False, "broken": True}
    with snapshot.publishing() as snapshot_dir:
        for subdir, multi_line in multi_line_by_dir.items():
            files.write_csv(
                history.filter(has_newline == multi_line), f"{snapshot_dir}/{subdir}"
            )
    csv_dfs = (
        files.read_history_csv(
            spark, f"{snapshot.folder()}/{subdir}", multi_line_by_dir[subdir]
        )
        for subdir in multi_line_by_dir
    )
    loaded = with_event_time(union_all(*csv_dfs))
    return loaded.withColumns(
        {
            "hour_bucket": floor_time("event_time", HOUR),
            "time_label": time_label("event_time"),
        }
    )


def json_records_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_bytes: int = files.JSON_ARRAY_FILE_BYTES,
) -> DataFrame:
    """Export payments as JSON Lines and JSON arrays, verify that they match, and return the JSON Lines records."""
    payments = read_table(spark, data_dir, "card_transactions").drop("arrived_at")
    records = payments.withColumn(
        "event_time", time_label("event_time")
    ).withColumnRenamed("event_time", "time_label")
    export = Snapshot(spark, f"{resolve_output_dir(spark, out_dir)}/json_records")
    with export.publishing() as snapshot_dir:
        files.write_json_records(records, f"{snapshot_dir}/lines")
        files.write_json_records(
            records, f"{snapshot_dir}/arrays", as_arrays=True, file_bytes=file_bytes
        )
    lines = files.read_json_lines(spark, f"{export.folder()}/lines", records.schema)
    arrays = files.read_json_records(
        spark, f"{export.folder()}/arrays", records.schema, as_arrays=True
    )
    fingerprint = F.count("*"), F.bit_xor(F.xxhash64(*records.columns))
    if lines.agg(*fingerprint).first() != arrays.agg(*fingerprint).first():
        raise ValueError(f"the two layouts in {export.folder()} hold different records")
    return lines.select("seq", "json_record", *records.drop("seq").columns)


def gateway_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: SealingKeys = SAMPLE_KEYS,
) -> DataFrame:
    """Return the gateway outcome for each encrypted message: rejected with a reason, or stored with a notice sent."""
    encrypted_messages = read_table(spark, data_dir, "sealed_messages")
    return run_stream_replay(
        encrypted_messages, partial(ingest.start_gateway, keys=keys), out_dir
    )


def hydrate_notices_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a stream-stream join of notices and cache writes within the payload TTL."""
    output_dir = resolve_output_dir(spark, out_dir)
    notices = Replay(
        read_table(spark, data_dir, "ready_notices"),
        f"{output_dir}/notices",
        "arrived_at",
    )
    cache_writes = Replay(
        read_table(spark, data_dir, "cached_payloads"),
        f"{output_dir}/writes",
        "stored_at",
    )
    return run_replay(ingest.start_hydration, [notices, cache_writes], output_dir)


def payload_cache_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each cache write's status: purged by its notice, expired, replaced, or live with its payload retained."""
    output_dir = resolve_output_dir(spark, out_dir)
    cache_writes = Replay(
        read_table(spark, data_dir, "cached_payloads"),
        f"{output_dir}/writes",
        "stored_at",
    )
    notices = Replay(
        read_table(spark, data_dir, "ready_notices"),
        f"{output_dir}/notices",
        "arrived_at",
    )
    return run_replay(start_payload_cache, [cache_writes, notices], output_dir)


def suppress_redelivery_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate streaming deliveries by transaction ID within the redelivery window."""
    payments = read_table(spark, data_dir, "card_transactions")
    delivery_log = payments.select(
        "seq", "transaction_id", "user_id", "amount", "arrived_at"
    )
    return run_stream_replay(
        delivery_log, ingest.start_redelivery_filter, out_dir, "arrived_at"
    )


def heuristic_alert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream rule-based alerts for high amounts or high nighttime velocity in sliding windows of raw JSON messages."""
    raw_messages = read_table(spark, data_dir, "cached_payloads").withColumnRenamed(
        "stored_at", "arrived_at"
    )
    return run_stream_replay(
        raw_messages, start_heuristic_alerts, out_dir, "arrived_at"
    )
