"""Streaming ingestion jobs: the gateway, payload hydration and redelivery deduplication."""

from functools import partial
from threading import Lock
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import has_text
from paysieve.functions.json_text import parse_json_object
from paysieve.functions.sealing import SealingKeys
from paysieve.functions.times import MICROS, add_seconds, floor_time
from paysieve.operators import hydration, messages
from paysieve.operators.deliveries import suppress_redeliveries
from paysieve.operators.messages import CACHE_TTL_SECONDS
from paysieve.operators.relational import join_lookup, first_per_key, union_all
from paysieve.schemas import (
    CACHE_WRITE_SCHEMA,
    NOTICE_SCHEMA,
    PAYLOAD_FIELDS,
    ENCRYPTED_MESSAGE_SCHEMA,
)
from paysieve.session import run_concurrently, create_empty_df
from paysieve.sources import folders
from paysieve.streaming.clock import Intake, hold_until
from paysieve.streaming.job import (
    StreamJob,
    StreamSettings,
    for_each_batch,
    write_to_log,
    start_idle_monitor,
)
from paysieve.streaming.memory import write_to_log_with_state

_NOTICE_FIELDS = ("transaction_id", "user_id", "timestamp")


class _PayloadStore:
    """The gateway's plaintext payload table. A batch is deleted ``grace_seconds`` after its last payload expires."""

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, grace_seconds: int
    ):
        self._log = settings.log(spark, "payloads")
        self._lifetime = (CACHE_TTL_SECONDS + grace_seconds) * MICROS
        self._lock = Lock()
        self._clock = 0
        self._clock_read_at = monotonic()

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        max_arrival_micros = (
            decoded.agg(F.max(F.unix_micros("arrived_at"))).first()[0] or 0
        )
        with self._lock:
            self._clock, self._clock_read_at = (
                max(self._clock, max_arrival_micros),
                monotonic(),
            )
            self._log.append(
                messages.to_cache_writes(decoded),
                batch_id,
                expiry=max_arrival_micros + self._lifetime,
            )
            self._log.expire(self._clock)

    def expire_while_idle(self, idle_at: float) -> None:
        with self._lock:
            self._log.expire(
                self._clock + int((idle_at - self._clock_read_at) * MICROS)
            )


def start_gateway(
    sealed: DataFrame,
    settings: StreamSettings,
    keys: SealingKeys,
    grace_seconds: int = 600,
) -> StreamJob:
    """Decrypt messages into ``payloads`` and ``notices``, archiving the ciphertext in ``accepted`` or ``refused``.

    Each batch writes payloads before notices, so a notice is never visible before its payload. Expired payloads
    are deleted; consumers may lag the gateway by up to ``grace_seconds`` of arrival time.
    """
    if keys is None:
        raise ValueError("the gateway does not start without keys")
    spark = sealed.sparkSession
    payload_store = _PayloadStore(spark, settings, grace_seconds)
    notices, accepted, rejected = (
        settings.log(spark, name) for name in ("notices", "accepted", "refused")
    )

    def write_batch(decoded: DataFrame, batch_id: int) -> None:
        payload_store.write(decoded, batch_id)
        raw_messages = decoded.filter(F.col("status") == messages.ACCEPTED).select(
            "seq", "msg_key", "token", "arrived_at"
        )
        writes = [
            lambda: notices.append(messages.ready_notices(decoded), batch_id),
            lambda: accepted.append(raw_messages, batch_id),
            lambda: rejected.append(
                messages.filter_rejected_messages(decoded), batch_id
            ),
        ]
        run_concurrently(spark, writes)

    def read_result() -> DataFrame:
        return build_gateway_report(
            messages.with_decrypted_payload(
                accepted.read(ENCRYPTED_MESSAGE_SCHEMA), keys
            ),
            notices.read(NOTICE_SCHEMA),
            rejected.read(f"{ENCRYPTED_MESSAGE_SCHEMA}, status string"),
        )

    query = for_each_batch(
        messages.decode_messages(sealed, keys, _NOTICE_FIELDS),
        settings,
        "gateway",
        write_batch,
    )
    return StreamJob(
        [query],
        read_result,
        timers=start_idle_monitor(query, settings, payload_store.expire_while_idle),
    )


def build_gateway_report(
    payloads: DataFrame, notices: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return each message's status from the gateway tables. ``is_stored`` flags the latest write per transaction."""
    notice = parse_json_object(
        "notice", {name: PAYLOAD_FIELDS[name] for name in _NOTICE_FIELDS}
    )
    parsed_notices = notices.select("seq", F.inline(F.array(notice))).withColumnRenamed(
        "timestamp", "time_text"
    )
    latest_seqs = parsed_notices.groupBy("transaction_id").agg(
        F.max("seq").alias("stored_seq")
    )
    accepted = (
        join_lookup(parsed_notices, latest_seqs, ["transaction_id"])
        .join(payloads.select("seq", "payload"), "seq")
        .withColumns(
            {
                "status": F.lit(messages.ACCEPTED),
                "is_stored": F.col("seq") == F.col("stored_seq"),
            }
        )
        .select(
            "seq",
            "status",
            "transaction_id",
            "user_id",
            "time_text",
            "payload",
            "is_stored",
        )
    )
    return union_all(accepted, rejected.select("seq", "status"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read a running gateway's current cache writes, ignoring expired files that it deletes during the read."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, CACHE_WRITE_SCHEMA)
    options = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
    return spark.read.schema(CACHE_WRITE_SCHEMA).options(**options).parquet(path)


def start_hydration(
    notices: DataFrame,
    writes: DataFrame,
    settings: StreamSettings,
    slot_seconds: int = 100,
) -> StreamJob:
    """Join the notice stream to the cache write stream within the payload TTL.

    An interval join would match each notice to every unexpired write for its key. Instead, both streams are
    buffered in time slots. Once the slower stream passes a slot's end, the slot is matched and evicted from state.
    """

    def parse_valid_notices(batch: DataFrame) -> DataFrame:
        return messages.parse_notices(batch).filter(has_text("transaction_id"))

    slot_end = add_seconds(floor_time("arrived_at", slot_seconds), slot_seconds)
    notice_intake = Intake(
        notices, settings, parse_valid_notices, slot_end, suffix="_notices"
    )
    timestamped_writes = writes.withColumn("arrived_at", F.col("stored_at"))
    write_intake = Intake(
        timestamped_writes, settings, lambda batch: batch, slot_end, suffix="_writes"
    )
    events = hydration.union_notices_and_writes(
        notice_intake.clocked(), write_intake.clocked().drop("arrived_at")
    )
    slotted_events = hydration.with_time_slots(events, slot_seconds)
    closed_slots = hold_until(
        slotted_events, F.timestamp_seconds((F.col("slot") + 1) * slot_seconds)
    )
    match_writes = partial(hydration.match_live_writes, slot_seconds=slot_seconds)
    return notice_intake.start(
        write_intake.start(
            write_to_log(
                closed_slots, notice_intake.later_settings, "hydrated", match_writes
            )
        )
    )


def fetch_payloads(notices: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the unexpired payloads referenced by a batch of notices, each with its first notice.

    The cache scan is limited to the range from the batch's first potentially unexpired write to its last notice.
    """
    arrival_bounds = notices.agg(
        *(agg_fn(F.unix_micros("arrived_at")) for agg_fn in (F.min, F.max))
    ).first()
    min_arrival, max_arrival = (
        F.timestamp_micros(F.lit(micros or 0)) for micros in arrival_bounds
    )
    visible_writes = cache.filter(F.col("stored_at") <= max_arrival)
    unexpired_writes = visible_writes.filter(
        F.col("stored_at") > add_seconds(min_arrival, -CACHE_TTL_SECONDS)
    )
    writes = visible_writes.filter(
        F.col("seq") >= F.lit(unexpired_writes.agg(F.min("seq")).first()[0])
    )
    valid_notices = messages.parse_notices(notices).filter(has_text("transaction_id"))
    matched = first_per_key(
        hydration.match_notices_to_writes(valid_notices, writes).filter(
            ~F.col("is_expired")
        ),
        ["payload_seq"],
        ["seq"],
    )
    return hydration.with_payloads(matched, writes).select(
        "seq", "arrived_at", "payload_seq", "expires_at", "payload"
    )


def start_redelivery_filter(
    deliveries: DataFrame,
    settings: StreamSettings,
    quiet_seconds: int = CACHE_TTL_SECONDS,
) -> StreamJob:
    """Deduplicate deliveries by transaction ID and write the result to ``passed``.

    A delivery is kept if its ID was not seen in the preceding ``quiet_seconds``, which is also the state TTL.
    """
    deliveries_with_id = deliveries.filter(has_text("transaction_id"))

    def deduplicate(batch: DataFrame) -> DataFrame:
        return (
            suppress_redeliveries(batch, quiet_seconds)
            .filter(~F.col("is_remembered"))
            .drop("is_remembered")
        )

    return write_to_log_with_state(
        deliveries_with_id,
        settings,
        "passed",
        deduplicate,
        "transaction_id",
        ["seq"],
        ["arrived_at"],
        quiet_seconds,
    )
