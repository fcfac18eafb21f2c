"""Hydrate notices with the cached payloads they reference.

Notices and cache writes are unioned and ordered by time per key, and a running maximum forward-fills the latest
write onto each notice. This avoids joining a notice to every write of its key, so the cost of a hot key
is proportional to its row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import add_seconds, interval_number, seconds_between
from paysieve.operators.messages import CACHE_TTL_SECONDS
from paysieve.operators.ordered import with_running_aggregates
from paysieve.operators.relational import join_lookup, union_all
from paysieve.sources.folders import materialize


def _cache_write_struct() -> Column:
    return F.when(~F.col("is_notice"), F.struct("seq", "time"))


def union_notices_and_writes(notices: DataFrame, writes: DataFrame) -> DataFrame:
    """Union parsed notices and cache writes, with a shared ``time`` column and an ``is_notice`` flag."""
    return union_all(
        notices.withColumnRenamed("arrived_at", "time").withColumn(
            "is_notice", F.lit(True)
        ),
        writes.withColumnRenamed("stored_at", "time").withColumn(
            "is_notice", F.lit(False)
        ),
    )


def match_notices_to_writes(
    notices: DataFrame, writes: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """As-of join parsed notices to cache writes, returning ``payload_seq`` and ``is_expired`` at arrival time."""
    events = union_notices_and_writes(
        notices, writes.select("seq", "cache_key", "stored_at")
    )
    matched = with_running_aggregates(
        events,
        ["cache_key"],
        ["time", "is_notice", "seq"],
        maxima={"write": _cache_write_struct()},
    )
    return matched.filter("is_notice").select(
        "seq",
        F.col("time").alias("arrived_at"),
        "transaction_id",
        F.col("write.seq").alias("payload_seq"),
        add_seconds("write.time", ttl_seconds).alias("expires_at"),
        (F.col("time") >= add_seconds("write.time", ttl_seconds)).alias("is_expired"),
    )


def with_payloads(matched: DataFrame, writes: DataFrame) -> DataFrame:
    return join_lookup(
        matched,
        writes.select(F.col("seq").alias("payload_seq"), "payload"),
        ["payload_seq"],
    )


def hydrate_notices(
    notices: DataFrame, writes: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Attach the payload to each parsed notice, or a ``status`` explaining why it is unavailable.

    A write is purged after use, so it hydrates only the first matching notice.
    """
    matched = materialize(
        match_notices_to_writes(notices, writes, ttl_seconds), "found"
    )
    first_reads = (
        matched.filter(~F.col("is_expired"))
        .groupBy("payload_seq")
        .agg(F.min("seq").alias("used_by"))
    )
    status = (
        F.when(F.col("transaction_id").isNull(), "bad_notice")
        .when(F.col("payload_seq").isNull(), "missing")
        .when(F.col("is_expired"), "expired")
        .when(F.col("used_by") < F.col("seq"), "purged")
        .otherwise("hydrated")
    )
    classified = (
        join_lookup(matched, first_reads, ["payload_seq"])
        .withColumn("status", status)
        .withColumn(
            "payload_seq", F.when(F.col("status") == "hydrated", F.col("payload_seq"))
        )
    )
    return with_payloads(classified, writes).select(
        "seq", "transaction_id", "status", "payload_seq", "payload"
    )


def compute_write_evictions(
    notices: DataFrame, writes: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Return each write's eviction reason and time as ``(seq, fate, removed_at)``.

    The reason is the earliest of ``purged``, ``expired`` and ``replaced``, with ties broken in that order. A write is
    replaced on arrival if another write to its key has a higher ``seq`` but an earlier timestamp.
    """
    cache_hits = match_notices_to_writes(notices, writes, ttl_seconds).filter(
        ~F.col("is_expired")
    )
    first_reads = cache_hits.groupBy(F.col("payload_seq").alias("seq")).agg(
        F.min_by("arrived_at", "seq").alias("used_at")
    )
    negated_time = {"negated": -F.unix_micros("stored_at")}
    write_metadata = writes.select("seq", "cache_key", "stored_at")
    with_next_write = with_running_aggregates(
        write_metadata,
        ["cache_key"],
        [F.bitwise_not("seq")],
        maxima=negated_time,
        include_current=False,
    )
    next_write_at = F.timestamp_micros(-F.col("negated"))
    eviction_times = {
        "purged": F.col("used_at"),
        "expired": add_seconds("stored_at", ttl_seconds),
        "replaced": F.when(
            next_write_at.isNotNull(), F.greatest(next_write_at, "stored_at")
        ),
    }
    removed_at = F.least(*eviction_times.values())
    eviction_reason = F.coalesce(
        *(F.when(time == removed_at, reason) for reason, time in eviction_times.items())
    )
    return with_next_write.join(first_reads, "seq", "left").select(
        "seq", eviction_reason.alias("fate"), removed_at.alias("removed_at")
    )


def with_time_slots(
    events: DataFrame, slot_seconds: int, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Assign time slots to the output of :func:`union_notices_and_writes`.

    A notice belongs to its arrival slot. A write is replicated to every slot that its TTL overlaps.
    """
    if slot_seconds > ttl_seconds:
        raise ValueError("a slot must not be longer than a payload's lifetime")
    end_time = F.when(F.col("is_notice"), F.col("time")).otherwise(
        add_seconds("time", ttl_seconds)
    )
    slots = F.sequence(
        interval_number("time", slot_seconds), interval_number(end_time, slot_seconds)
    )
    return events.withColumn("slot", F.explode(slots))


def match_live_writes(
    slotted: DataFrame, slot_seconds: int, ttl_seconds: int = CACHE_TTL_SECONDS
) -> DataFrame:
    """Match each notice to the payload with the highest ``seq`` that is live on arrival. Slots must be complete.

    A write stored during a slot is live until the slot ends, while one from an earlier slot is live from the slot's
    start until it expires. A forward scan finds the best match among the former, and a backward scan among the latter.
    """
    keys = ["cache_key", "slot"]
    is_notice = F.col("is_notice")
    is_from_prior_slot = interval_number("time", slot_seconds) < F.col("slot")
    events = slotted.drop("payload")
    forward = with_running_aggregates(
        events.filter(~is_from_prior_slot),
        keys,
        ["time", "is_notice", "seq"],
        maxima={"write": _cache_write_struct()},
    )
    end_micros = F.unix_micros(
        F.when(is_notice, F.col("time")).otherwise(add_seconds("time", ttl_seconds))
    )
    backward = with_running_aggregates(
        events.filter(is_from_prior_slot | is_notice),
        keys,
        [-end_micros, ~is_notice, "seq"],
        maxima={"write": _cache_write_struct()},
    )
    matched = (
        union_all(forward, backward)
        .filter(is_notice & F.col("write").isNotNull())
        .groupBy("seq", "transaction_id", "time", "slot")
        .agg(F.max("write").alias("write"))
        .withColumns(
            {
                "payload_seq": F.col("write.seq"),
                "wait_seconds": seconds_between("write.time", "time"),
            }
        )
    )
    payloads = slotted.filter(~is_notice).select(
        "slot", F.col("seq").alias("payload_seq"), "payload"
    )
    hydrated = join_lookup(matched, payloads, ["slot", "payload_seq"])
    return hydrated.select(
        "seq", "transaction_id", "payload_seq", "payload", "wait_seconds"
    )
