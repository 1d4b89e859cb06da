"""DuckDB reference SQL for cleaning and enrichment, used by the tests as an independent oracle.

The tables are DuckDB views named like the input tables. ``CLEAN_CTE`` and ``FEATURES_CTE`` are
the common table expressions the other reference queries build on.
"""

from freightlens.sources.schemas import SHIPMENTS

_FILLED = {
    "weight": "coalesce(weight, 0.0) AS weight",
    "dimensions": "coalesce(dimensions, '0x0x0') AS dimensions",
    "customer_id": "coalesce(customer_id, 'UNKNOWN') AS customer_id",
    "shipment_date": "coalesce(shipment_date, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS shipment_date",
}
SHIPMENT_COLUMN_LIST = ", ".join(f.name for f in SHIPMENTS.fields)

# Cleaned shipments: latest ship date, then delivery date, then weight wins; basics filled.
CLEAN_CTE = (
    "clean AS (SELECT "
    + ", ".join(_FILLED.get(f.name, f.name) for f in SHIPMENTS.fields)
    + """ FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY shipment_date DESC NULLS LAST,
          delivery_date DESC NULLS LAST, weight DESC NULLS LAST) AS _pick FROM shipments) WHERE _pick = 1)"""
)

FEATURE_SELECT = """
    trim(string_split(origin_address, ',')[1]) AS origin_city,
    trim(string_split(origin_address, ',')[2]) AS origin_state,
    trim(string_split(origin_address, ',')[3]) AS origin_country,
    trim(string_split(destination_address, ',')[1]) AS destination_city,
    trim(string_split(destination_address, ',')[2]) AS destination_state,
    trim(string_split(destination_address, ',')[3]) AS destination_country,
    (floor(epoch(delivery_date)) - floor(epoch(shipment_date))) / 3600.0 AS transit_time_hours,
    CASE WHEN contains(service_level, 'Express') THEN 1 ELSE 0 END AS is_express,
    CASE WHEN contains(service_level, 'Priority') THEN 1 ELSE 0 END AS is_priority,
    CASE WHEN contains(service_level, 'Standard') THEN 1 ELSE 0 END AS is_standard,
    CAST(year(timezone('UTC', shipment_date)) AS INTEGER) AS shipment_year,
    CAST(month(timezone('UTC', shipment_date)) AS INTEGER) AS shipment_month,
    CAST(day(timezone('UTC', shipment_date)) AS INTEGER) AS shipment_day,
    CAST(dayofweek(timezone('UTC', shipment_date)) + 1 AS INTEGER) AS shipment_day_of_week,
    CAST(hour(timezone('UTC', shipment_date)) AS INTEGER) AS shipment_hour,
    CASE WHEN distance_miles < 100 THEN 'Local' WHEN distance_miles < 500 THEN 'Regional'
         WHEN distance_miles < 1000 THEN 'National' ELSE 'International' END AS distance_bin,
    CASE WHEN delivery_date <= promised_delivery_date THEN 1 ELSE 0 END AS is_on_time,
    (floor(epoch(delivery_date)) - floor(epoch(promised_delivery_date))) / 3600.0 AS delivery_delay_hours,
    length * width * height / 1728.0 AS volume_cubic_feet,
    weight / nullif(vehicle_max_weight, 0) AS weight_utilization,
    (length * width * height / 1728.0) / nullif(vehicle_max_volume, 0) AS volume_utilization"""

FEATURE_COLUMN_LIST = (
    "origin_city, origin_state, origin_country, destination_city, destination_state, destination_country, "
    "transit_time_hours, is_express, is_priority, is_standard, shipment_year, shipment_month, shipment_day, "
    "shipment_day_of_week, shipment_hour, distance_bin, is_on_time, delivery_delay_hours, volume_cubic_feet, "
    "weight_utilization, volume_utilization"
)

# Cleaned shipments with every feature column.
FEATURES_CTE = f"features AS (SELECT *, {FEATURE_SELECT} FROM clean)"

# Cleaned and enriched shipments with their city pair's statistics.
ROUTED_CTE = """routed AS (
    SELECT f.*, p.total_shipments_route, p.avg_weight_route, p.avg_transit_time_route
    FROM features f JOIN (
        SELECT origin_city, destination_city, count(*) AS total_shipments_route,
               avg(weight) AS avg_weight_route, avg(transit_time_hours) AS avg_transit_time_route
        FROM features GROUP BY ALL) p
    ON f.origin_city IS NOT DISTINCT FROM p.origin_city
   AND f.destination_city IS NOT DISTINCT FROM p.destination_city)"""

BASE = f"WITH {CLEAN_CTE}, {FEATURES_CTE}"

CLEAN_SHIPMENTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

SHIPMENT_FEATURES_SQL = f"{BASE} SELECT shipment_id, {FEATURE_COLUMN_LIST} FROM features"

ROUTE_CONTEXT_SQL = f"""{BASE}, {ROUTED_CTE}
SELECT shipment_id, origin_city, destination_city, total_shipments_route, avg_weight_route, avg_transit_time_route
FROM routed"""

SHIPMENT_ENRICHMENT_SQL = f"""{BASE}, {ROUTED_CTE}
SELECT {SHIPMENT_COLUMN_LIST}, {FEATURE_COLUMN_LIST},
       total_shipments_route, avg_weight_route, avg_transit_time_route
FROM routed"""

# Weather per shipment: the alphabetically first normalized report of the origin city and day.
WEATHER_CTE = """wj AS (
    SELECT f.*, CAST(timezone('UTC', f.shipment_date) AS DATE) AS weather_day,
           w.cond AS _w_cond
    FROM features f LEFT JOIN (
        SELECT lower(trim(city)) AS city_key, date, min(lower(trim(weather_condition))) AS cond
        FROM weather GROUP BY ALL) w
    ON lower(trim(f.origin_city)) = w.city_key AND CAST(timezone('UTC', f.shipment_date) AS DATE) = w.date)"""

WEATHER_JOIN_SQL = f"""{BASE}, {WEATHER_CTE}
SELECT shipment_id, origin_city, weather_day AS shipment_day,
       coalesce(_w_cond, weather_condition) AS weather_condition,
       CASE WHEN _w_cond IS NOT NULL THEN 'weather' ELSE 'shipment' END AS weather_source
FROM wj"""

QUALITY_REPORT_SQL = """
SELECT 'null_check' AS check_type, 'shipment_id' AS check_parameter, count(*) FILTER (WHERE shipment_id IS NULL) AS issue_count FROM shipments
UNION ALL SELECT 'null_check', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shipments
UNION ALL SELECT 'null_check', 'weight', count(*) FILTER (WHERE weight IS NULL) FROM shipments
UNION ALL SELECT 'null_check', 'shipment_date', count(*) FILTER (WHERE shipment_date IS NULL) FROM shipments
UNION ALL SELECT 'value_range', 'weight', count(*) FILTER (WHERE weight < 0 OR weight > 1000) FROM shipments
UNION ALL SELECT 'value_range', 'distance_miles', count(*) FILTER (WHERE distance_miles < 0 OR distance_miles > 10000) FROM shipments
UNION ALL SELECT 'duplicate_check', 'shipment_id', count(*) - count(DISTINCT shipment_id) FROM shipments
"""

DATE_CHECKS_SQL = """
SELECT 'shipment_date' AS check_parameter, count(*) FILTER (WHERE shipment_date IS NULL OR shipment_date < TIMESTAMPTZ '1970-01-01 00:00:00+00') AS issue_count FROM shipments
UNION ALL SELECT 'delivery_date', count(*) FILTER (WHERE delivery_date IS NULL OR delivery_date < TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM shipments
UNION ALL SELECT 'promised_delivery_date', count(*) FILTER (WHERE promised_delivery_date IS NULL OR promised_delivery_date < TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM shipments
UNION ALL SELECT 'delivery_before_shipment', count(*) FILTER (WHERE delivery_date < shipment_date) FROM shipments
"""

ORPHAN_SCANS_SQL = """
SELECT count(*) FILTER (WHERE s.shipment_id IS NULL) AS orphan_events,
       count(DISTINCT t.shipment_id) FILTER (WHERE s.shipment_id IS NULL) AS orphan_shipment_ids,
       count(*) AS total_events
FROM tracking_events t LEFT JOIN (SELECT DISTINCT shipment_id FROM shipments) s ON t.shipment_id = s.shipment_id
"""
