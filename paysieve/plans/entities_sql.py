"""DuckDB SQL reference queries for :mod:`paysieve.plans.entities`."""

from paysieve.plans.common_sql import (
    DELIVERIES,
    ON_TIME_DELIVERIES,
    distance_km,
    to_exact_decimal,
    finite_or_null,
    time_slot,
    to_double,
)


def _explode_entities(relation: str) -> str:
    return f"""(SELECT * FROM (
        SELECT *, unnest(['device', 'ip']) AS entity_kind, unnest([device_id, ip_address]) AS entity_value FROM {relation}
    ) WHERE user_id IS NOT NULL AND entity_value <> '')"""


def with_entity_risks(relation: str, partition_key: str, order_clause: str = "") -> str:
    """Build a subquery that adds the shared device, shared IP and risky merchant flags, plus ``ring_reason``."""
    shared_device, shared_ip = (
        f"""CAST(coalesce({entity} <> '' AND {partition_key} IS NOT NULL, false)
            AND count(DISTINCT user_id) OVER (PARTITION BY {partition_key}, {entity} {order_clause}) > 1 AS INTEGER)"""
        for entity in ("device_id", "ip_address")
    )
    return f"""(SELECT *, concat_ws('; ', if(shared_device = 1, 'Shared Device', NULL),
            if(shared_ip = 1, 'Shared IP', NULL), if(risky_merchant = 1, 'High Risk Merchant', NULL)) AS ring_reason
        FROM (SELECT *, {shared_device} AS shared_device, {shared_ip} AS shared_ip,
            CAST(coalesce(starts_with(merchant_id, 'M_00'), false) AS INTEGER) AS risky_merchant FROM {relation}))"""


def with_center_distance(relation: str) -> str:
    """Build a subquery that defaults missing coordinates to the market center and adds ``distance_km`` from it."""
    return f"""(SELECT *, {distance_km("lat", "lon", "39.8", "(-98.6)")} AS distance_km FROM (
        SELECT * REPLACE (coalesce({finite_or_null("lat")}, 39.8) AS lat, coalesce({finite_or_null("lon")}, -98.6) AS lon)
        FROM {relation}))"""


def _build_travel_segments(origin_expr: str) -> str:
    return f"""(SELECT seq, user_id, origin.seq AS previous_seq,
        {distance_km("origin.lat", "origin.lon", "lat", "lon")} AS distance_km,
        abs(epoch_us(event_time) - epoch_us(origin.event_time)) / 1e6 AS gap_seconds
    FROM (
        SELECT *, {origin_expr} AS origin
        FROM (SELECT *, struct_pack(event_time, seq, lat, lon) AS place FROM {DELIVERIES})
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    ) WHERE origin IS NOT NULL)"""


# Find connected components by label propagation: each user ends up with the minimum user ID in its ring.
_RING_CTES = f"""links AS MATERIALIZED (
    SELECT DISTINCT unnest([user_id, anchor]) AS user_id, unnest([anchor, user_id]) AS other
    FROM (SELECT user_id, min(user_id) OVER (PARTITION BY entity_kind, entity_value) AS anchor
        FROM {_explode_entities("card_transactions")})
    WHERE user_id <> anchor
), reach AS (
    SELECT user_id, user_id AS label FROM links GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, label FROM reach JOIN links USING (user_id) WHERE label < other
), rings AS (
    SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size
    FROM (SELECT user_id, min(label) AS ring_id FROM reach GROUP BY user_id)
)"""

ENTITY_RISK_FLAGS = f"""
SELECT seq, shared_device, shared_ip, risky_merchant, CAST(ring_reason <> '' AS INTEGER) AS is_ring_fraud, ring_reason
FROM {with_entity_risks(DELIVERIES, time_slot("event_time"))}
"""

SHARED_ENTITIES = f"""
SELECT entity_kind, entity_value, count(DISTINCT user_id) AS user_count, count(*) AS tx_count,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {_explode_entities(DELIVERIES)} GROUP BY ALL HAVING user_count > 1
"""

SHARED_ENTITY_ALERTS = f"""
SELECT {time_slot("event_time")} AS slot_start, entity_kind, entity_value, count(DISTINCT user_id) AS user_count,
    list_sort(list(DISTINCT user_id)) AS user_ids, count(*) AS tx_count
FROM {_explode_entities(ON_TIME_DELIVERIES)} GROUP BY ALL HAVING user_count > 1
"""

FRAUD_RINGS = f"WITH RECURSIVE {_RING_CTES} SELECT * FROM rings"

RING_EXPOSURE = f"""
WITH RECURSIVE {_RING_CTES}
SELECT ring_id, ring_size, count(*) AS tx_count, {to_double(f"coalesce(sum({to_exact_decimal('amount')}), 0)")} AS total_amount,
    count(DISTINCT nullif(device_id, '')) AS device_count, count(DISTINCT nullif(ip_address, '')) AS ip_count,
    count(*) FILTER (ip_address <> '' AND ip_address IN (SELECT ip_address FROM ip_blocklist)) AS blocklisted_count
FROM card_transactions JOIN rings USING (user_id) GROUP BY ring_id, ring_size
"""

BLOCKLIST_MARKS = """
SELECT seq, transaction_id, ip_address, CAST(entries IS NOT NULL AS INTEGER) AS is_ring_fraud,
    coalesce(names, '') AS ring_names
FROM card_transactions LEFT JOIN (
    SELECT ip_address, count(*) AS entries, string_agg(DISTINCT ring_name, ',' ORDER BY ring_name) AS names
    FROM ip_blocklist WHERE ip_address <> '' GROUP BY ip_address
) USING (ip_address)
"""

CENTER_DISTANCES = f"""
SELECT seq, lat, lon, distance_km, distance_km > 20000 AS is_impossible_travel
FROM {with_center_distance("card_transactions")}
"""

TRAVEL_SPEEDS = f"""
SELECT *, distance_km / nullif(gap_seconds / 3600, 0) AS speed_kmh,
    distance_km > 900 * (gap_seconds / 3600) AS is_impossible
FROM {_build_travel_segments("lag(place) OVER (PARTITION BY user_id ORDER BY event_time, seq)")}
"""

_LAST_KNOWN_LOCATION = "max(place) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

TRAVEL_ALERTS = f"SELECT * FROM {_build_travel_segments(_LAST_KNOWN_LOCATION)} WHERE distance_km > 900 * (gap_seconds / 3600)"
