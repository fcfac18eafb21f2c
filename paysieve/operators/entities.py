"""Detection of devices and IP addresses shared by multiple users, and the fraud rings they connect.

An *entity* is a non-empty ``device_id`` or ``ip_address``. Values are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import to_flag, has_text, concat_reasons
from paysieve.functions.numbers import sum_money, to_money_exact, total
from paysieve.functions.times import floor_time
from paysieve.operators.components import connected_components
from paysieve.operators.relational import join_lookup, union_all
from paysieve.sources.folders import materialize_lookup

# Payments in the same epoch-aligned slot of this length are treated as simultaneous.
SLOT_SECONDS = 10
RISKY_MERCHANT_PREFIX = "M_00"

ENTITY_KEYS = ("entity_kind", "entity_value")

_ENTITY_COLUMNS = {"device": "device_id", "ip": "ip_address"}

# A HyperLogLog sketch with 2**14 registers has about 0.8% relative error and is exact for small sets.
_SKETCH_BITS = 14


def time_slot() -> Column:
    return floor_time("event_time", SLOT_SECONDS)


def with_entities(payments: DataFrame) -> DataFrame:
    """Unpivot to one row per payment and entity, adding ``entity_kind`` and ``entity_value``."""
    stack_expr = (
        "stack(2, 'device', device_id, 'ip', ip_address) AS (entity_kind, entity_value)"
    )
    return payments.selectExpr("*", stack_expr).filter(has_text("entity_value"))


def _user_entity_rows(payments: DataFrame) -> DataFrame:
    return with_entities(payments.filter(F.col("user_id").isNotNull()))


def shared_entities(payments: DataFrame) -> DataFrame:
    """Return entities with multiple users, with exact user and payment counts and first and last seen times."""
    return (
        _user_entity_rows(payments)
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.count_distinct("user_id").alias("user_count"),
            F.count("*").alias("tx_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter(F.col("user_count") > 1)
    )


def approximate_entity_users(payments: DataFrame) -> DataFrame:
    """Estimate distinct users per entity in a single shuffle, using mergeable HyperLogLog sketches."""
    user_count = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS))
    return (
        _user_entity_rows(payments)
        .groupBy(*ENTITY_KEYS)
        .agg(F.count("*").alias("tx_count"), user_count.alias("approx_users"))
    )


def with_entity_risk(
    payments: DataFrame,
    scope: Column | None = None,
    peers: DataFrame | None = None,
    merchant_prefix: str = RISKY_MERCHANT_PREFIX,
    known_by: str | None = None,
) -> DataFrame:
    """Flag payments whose device or IP address has multiple users within their scope, or whose merchant is risky.

    ``scope`` defaults to the payment's time slot; a payment with a null scope is never flagged as shared. ``peers``
    can supply the same payments from a cheaper source, or a superset of them. ``known_by`` makes the check
    point-in-time: a payment is compared only with peers whose value in that column is at most its own.
    """
    scope = time_slot() if scope is None else scope
    peers = (
        (payments if peers is None else peers)
        .withColumn("_scope", scope)
        .dropna(subset="_scope")
    )
    entity_rows = with_entities(peers)
    keys = ["_scope", *ENTITY_KEYS]
    has_multiple_users = (F.min("user_id") != F.max("user_id")).alias("shared")
    shared = materialize_lookup(
        entity_rows.groupBy(*keys).agg(has_multiple_users).filter("shared"), "shared"
    )
    flags = {name: F.col(name) for name in ("shared_device", "shared_ip")}
    if known_by is not None:
        entity_rows = entity_rows.join(shared, keys, "left_semi")
        first_users = entity_rows.groupBy(*keys).agg(
            F.min_by("user_id", known_by).alias("_first_user")
        )
        other_user_rows = join_lookup(entity_rows, first_users, keys).filter(
            "user_id != _first_user"
        )
        shared = materialize_lookup(
            other_user_rows.groupBy(*keys).agg(F.min(known_by).alias("shared")),
            "shared",
        )
        flags = {
            name: shared_since <= F.col(known_by)
            for name, shared_since in flags.items()
        }
    enriched = _attach_shared(payments.withColumn("_scope", scope), shared, "_scope")
    flagged = enriched.withColumns(
        {name: to_flag(is_shared) for name, is_shared in flags.items()}
    )
    return _with_ring_signals(flagged.drop("_scope"), merchant_prefix)


def with_entity_risk_by_window(
    spans: DataFrame, merchant_prefix: str = RISKY_MERCHANT_PREFIX
) -> DataFrame:
    """Add the :func:`with_entity_risk` flags per window to spans from :mod:`paysieve.operators.windows`.

    Each span is split into at most four rows, one per combination of the shared device and IP flags. Input spans are
    contiguous ranges within an hour, so an entity has at most 1,830 distinct spans per hour, regardless of user count.
    """
    shared_windows_mask = F.expr("""aggregate(
            collect_list(struct(windows, count)),
            struct(0L AS once, 0L AS twice),
            (seen, used) -> struct(
                seen.once | used.windows AS once,
                seen.twice | if(used.count > 1, used.windows, seen.once & used.windows) AS twice
            )
        ).twice""")
    keys = ["span", *ENTITY_KEYS]
    usage_counts = with_entities(spans).groupBy(*keys, "windows").count()
    shared = (
        usage_counts.groupBy(*keys)
        .agg(shared_windows_mask.alias("shared"))
        .filter("shared != 0")
    )
    enriched = _attach_shared(spans, materialize_lookup(shared, "shared"), "span")
    enriched = enriched.fillna(0, ["shared_device", "shared_ip"])

    def mask_span(device: int, ip: int) -> Column:
        flags = {"shared_device": device, "shared_ip": ip}
        mask = " & ".join(
            name if is_shared else f"~{name}" for name, is_shared in flags.items()
        )
        return F.struct(
            F.expr(f"windows & {mask} AS windows"),
            *(F.lit(flags[name]).alias(name) for name in flags),
        )

    exploded = enriched.withColumn(
        "_part",
        F.explode(
            F.array(*(mask_span(device, ip) for device in (0, 1) for ip in (0, 1)))
        ),
    )
    subspans = exploded.select(
        *(name for name in spans.columns if name != "windows"), "_part.*"
    ).filter("windows != 0")
    return _with_ring_signals(subspans, merchant_prefix)


def _attach_shared(
    payments: DataFrame, entities: DataFrame, scope_col: str
) -> DataFrame:
    """Join the ``shared`` column of ``entities`` onto each payment as ``shared_device`` and ``shared_ip``."""
    for kind, entity_col in _ENTITY_COLUMNS.items():
        lookup = entities.filter(F.col("entity_kind") == kind).select(
            scope_col, "entity_value", "shared"
        )
        payments = join_lookup(
            payments,
            lookup.toDF(scope_col, entity_col, f"shared_{kind}"),
            [scope_col, entity_col],
        )
    return payments


def _with_ring_signals(flagged: DataFrame, merchant_prefix: str) -> DataFrame:
    reasons = {
        "shared_device": "Shared Device",
        "shared_ip": "Shared IP",
        "risky_merchant": "High Risk Merchant",
    }
    return (
        flagged.withColumn(
            "risky_merchant", to_flag(F.col("merchant_id").startswith(merchant_prefix))
        )
        .withColumn("is_ring_fraud", F.greatest(*reasons))
        .withColumn(
            "ring_reason",
            concat_reasons(
                [(F.col(name) == 1, text) for name, text in reasons.items()], "; "
            ),
        )
    )


def with_blocklist(payments: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add ``is_blocklisted`` and the ``ring_names`` that the payment's IP address is listed under."""
    ring_names = F.array_join(F.sort_array(F.collect_set("ring_name")), ",")
    blocklisted_ips = (
        blocklist.filter(has_text("ip_address"))
        .groupBy("ip_address")
        .agg(ring_names.alias("ring_names"))
    )
    return join_lookup(payments, blocklisted_ips, ["ip_address"]).withColumns(
        {
            "is_blocklisted": F.col("ring_names").isNotNull(),
            "ring_names": F.coalesce("ring_names", F.lit("")),
        }
    )


def _min_user_per_entity(payments: DataFrame) -> DataFrame:
    """Return the minimum ``user_id`` per entity as ``anchor``."""
    return (
        _user_entity_rows(payments)
        .groupBy(*ENTITY_KEYS)
        .agg(F.min("user_id").alias("anchor"))
    )


def find_fraud_rings(payments: DataFrame) -> DataFrame:
    """Return users linked directly or transitively by shared entities, with ``ring_id`` and ``ring_size``.

    Each user is linked only to the entity's minimum ``user_id``, so a widely shared IP adds just one edge per user.
    """
    entity_users = (
        _user_entity_rows(payments).select(*ENTITY_KEYS, "user_id").distinct()
    )
    min_users = entity_users.groupBy(*ENTITY_KEYS).agg(F.min("user_id").alias("dst"))
    edges = join_lookup(entity_users, min_users, ENTITY_KEYS).select(
        F.col("user_id").alias("src"), "dst"
    )
    members = connected_components(edges)
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return join_lookup(members, rings, ["component"]).select(
        F.col("node").alias("user_id"), "ring_id", "ring_size"
    )


def ring_exposure(payments: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Compute each ring's total amount and its payment, device, IP address and blocklisted payment counts.

    All users of an entity are in the same ring, so the entity is counted once, under its minimum ``user_id``.
    """
    user_totals = (
        with_blocklist(payments, blocklist)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("payments"),
            sum_money(to_money_exact("amount")).alias("spend"),
            F.count_if("is_blocklisted").alias("listed"),
        )
    )
    is_device = F.col("entity_kind") == "device"
    entity_counts = (
        _min_user_per_entity(payments)
        .groupBy(F.col("anchor").alias("user_id"))
        .agg(
            F.count_if(is_device).alias("devices"),
            F.count_if(~is_device).alias("addresses"),
        )
    )
    return (
        union_all(user_totals, entity_counts)
        .join(find_fraud_rings(payments), "user_id")
        .groupBy("ring_id", "ring_size")
        .agg(
            F.sum("payments").alias("tx_count"),
            total("spend").alias("total_amount"),
            F.sum("devices").alias("device_count"),
            F.sum("addresses").alias("ip_count"),
            F.sum("listed").alias("blocklisted_count"),
        )
    )
