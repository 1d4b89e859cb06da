"""DuckDB reference SQL for tracking, demand, inventory, risk, the network, the status monitor
and transit metrics."""

from freightlens import params
from freightlens.operators.cleaning_sql import BASE, ROUTED_CTE

TIMELINE_CTE = """u AS (SELECT DISTINCT ON (event_id) * FROM tracking_events),
tl AS (
    SELECT event_id, shipment_id, event_timestamp, status, location_id,
           lag(status) OVER w AS prev_status, lag(location_id) OVER w AS prev_location,
           (floor(epoch(event_timestamp)) - floor(epoch(lag(event_timestamp) OVER w))) / 3600.0 AS time_since_last_event
    FROM u WINDOW w AS (PARTITION BY shipment_id ORDER BY event_timestamp, event_id))"""

TRACKING_TIMELINE_SQL = f"WITH {TIMELINE_CTE} SELECT * FROM tl"
TRACKING_STALLS_SQL = f"WITH {TIMELINE_CTE} SELECT * FROM tl WHERE time_since_last_event > 24"
STATUS_REGRESSIONS_SQL = f"""WITH {TIMELINE_CTE}
SELECT * FROM tl WHERE prev_status = 'Out for delivery' AND status IN ('In transit', 'At facility')"""

ILLEGAL_MOVES_IN_NETWORK_SQL = f"""WITH {TIMELINE_CTE}
SELECT tl.* FROM tl
LEFT JOIN facilities p ON tl.prev_location = p.facility_id
LEFT JOIN facilities c ON tl.location_id = c.facility_id
WHERE tl.time_since_last_event IS NOT NULL AND NOT coalesce(
    tl.status IN ('At facility', 'In transit', 'Out for delivery', 'Delivered')
    AND p.facility_id IS NOT NULL AND c.facility_id IS NOT NULL
    AND (p.facility_id = c.facility_id OR p.region = c.region OR p.facility_type = 'hub' OR c.facility_type = 'hub'),
    false)"""

_BOUNDS = " ".join(f"WHEN '{k}' THEN {lo}" for k, (lo, _) in params.ETA_BOUNDS.items())
_BOUNDS_HI = " ".join(f"WHEN '{k}' THEN {hi}" for k, (_, hi) in params.ETA_BOUNDS.items())
ETA_CTE = f"""last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
                   FROM tracking_events) WHERE rn = 1),
eta AS (
    SELECT *, (eta_min_hours + eta_max_hours) / 2 AS estimated_hours_remaining FROM (
        SELECT shipment_id, status, location_id, event_timestamp,
               CAST(CASE status {_BOUNDS} ELSE {params.ETA_DEFAULT_BOUNDS[0]} END AS DOUBLE) AS eta_min_hours,
               CAST(CASE status {_BOUNDS_HI} ELSE {params.ETA_DEFAULT_BOUNDS[1]} END AS DOUBLE) AS eta_max_hours,
               promised_delivery_hours, elapsed_hours, promised_delivery_time
        FROM last))"""

DELIVERY_ETA_SQL = f"""WITH {ETA_CTE}
SELECT shipment_id, status, location_id, event_timestamp, eta_min_hours, eta_max_hours, estimated_hours_remaining FROM eta"""

ACTIVE_SHIPMENTS_SQL = f"""WITH {ETA_CTE}
SELECT shipment_id, status, location_id, event_timestamp, eta_min_hours, eta_max_hours, estimated_hours_remaining,
       promised_delivery_hours - elapsed_hours AS remaining_hours,
       estimated_hours_remaining <= promised_delivery_hours - elapsed_hours AS on_time,
       estimated_hours_remaining > promised_delivery_hours - elapsed_hours AS at_risk,
       event_timestamp > promised_delivery_time AS delayed
FROM eta WHERE status IS DISTINCT FROM 'Delivered'"""

TRACKING_MESSAGES_SQL = f"""{BASE}, {ETA_CTE}
SELECT e.shipment_id, c.customer_id,
       'Your shipment is ' || lower(e.status) || ' at ' || e.location_id || '. About '
       || printf('%.1f', round(e.estimated_hours_remaining, 1)) || ' hours to go.' AS customer_message
FROM eta e JOIN clean c ON e.shipment_id = c.shipment_id"""

DAILY_CTE = """cnt AS (
    SELECT origin_region, CAST(timezone('UTC', shipment_date) AS DATE) AS day, count(*) AS n FROM clean
    WHERE origin_region IS NOT NULL AND shipment_date >= TIMESTAMPTZ '1970-01-01 00:00:00+00' GROUP BY ALL),
bounds AS (SELECT min(day) AS f, max(day) AS l FROM cnt),
grid AS (SELECT r.origin_region, CAST(unnest(generate_series(b.f, b.l, INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT DISTINCT origin_region FROM cnt) r, bounds b),
dd AS (
    SELECT g.origin_region, g.day, coalesce(c.n, 0) AS daily_shipments,
           CAST(dayofweek(g.day) + 1 AS INTEGER) AS day_of_week, CAST(month(g.day) AS INTEGER) AS month,
           CAST(year(g.day) AS INTEGER) AS year, CASE WHEN dayofweek(g.day) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
    FROM grid g LEFT JOIN cnt c ON g.origin_region = c.origin_region AND g.day = c.day)"""

DAILY_DEMAND_SQL = f"{BASE}, {DAILY_CTE} SELECT * FROM dd"

DEMAND_LAGS_SQL = f"""{BASE}, {DAILY_CTE}
SELECT d.origin_region, d.day, d.daily_shipments,
       coalesce(l1.daily_shipments, 0) AS shipments_lag_1, coalesce(l7.daily_shipments, 0) AS shipments_lag_7,
       coalesce(l30.daily_shipments, 0) AS shipments_lag_30
FROM dd d
LEFT JOIN dd l1 ON l1.origin_region = d.origin_region AND l1.day = d.day - 1
LEFT JOIN dd l7 ON l7.origin_region = d.origin_region AND l7.day = d.day - 7
LEFT JOIN dd l30 ON l30.origin_region = d.origin_region AND l30.day = d.day - 30"""

DEMAND_HORIZON_SQL = f"""{BASE}, {DAILY_CTE},
means AS (SELECT origin_region, avg(daily_shipments) AS m FROM dd GROUP BY ALL),
fut AS (SELECT origin_region, m, CAST((SELECT max(day) FROM dd) + CAST(unnest(range(1, 31)) AS INTEGER) AS DATE) AS day FROM means)
SELECT f.origin_region, f.day, CAST(dayofweek(f.day) + 1 AS INTEGER) AS day_of_week, CAST(month(f.day) AS INTEGER) AS month,
       CAST(year(f.day) AS INTEGER) AS year, CASE WHEN dayofweek(f.day) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       coalesce(CAST(l1.daily_shipments AS DOUBLE), f.m) AS shipments_lag_1,
       coalesce(CAST(l7.daily_shipments AS DOUBLE), f.m) AS shipments_lag_7,
       coalesce(CAST(l30.daily_shipments AS DOUBLE), f.m) AS shipments_lag_30
FROM fut f
LEFT JOIN dd l1 ON l1.origin_region = f.origin_region AND l1.day = f.day - 1
LEFT JOIN dd l7 ON l7.origin_region = f.origin_region AND l7.day = f.day - 7
LEFT JOIN dd l30 ON l30.origin_region = f.origin_region AND l30.day = f.day - 30"""

INVENTORY_USAGE_SQL = """WITH inv AS (SELECT DISTINCT * FROM inventory)
SELECT product_id, warehouse_id, avg(daily_usage) AS avg_daily_usage, stddev_samp(daily_usage) AS usage_stddev,
       count(DISTINCT date) AS days_recorded FROM inv GROUP BY ALL"""

REPLENISHMENT_ORDERS_SQL = """WITH inv AS (SELECT DISTINCT * FROM inventory),
dates AS (SELECT product_id, warehouse_id, date,
                 row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC) AS r
          FROM (SELECT DISTINCT product_id, warehouse_id, date FROM inv)),
fc AS (SELECT i.product_id, i.warehouse_id, avg(i.daily_usage) AS u FROM inv i
       JOIN dates d ON i.product_id = d.product_id AND i.warehouse_id = d.warehouse_id AND i.date = d.date AND d.r <= 7
       GROUP BY ALL),
cur AS (SELECT product_id, warehouse_id, on_hand_quantity AS q FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY date DESC, on_hand_quantity) AS r
            FROM inv WHERE on_hand_quantity IS NOT NULL) WHERE r = 1)
SELECT * FROM (
    SELECT fc.product_id, fc.warehouse_id, fc.u * 7 * 1.5 AS safety_stock, cur.q AS current_quantity,
           fc.u * 7 * 1.5 - cur.q AS order_quantity
    FROM fc JOIN cur ON fc.product_id = cur.product_id AND fc.warehouse_id = cur.warehouse_id)
WHERE order_quantity > 0"""

RISK_FACTORS_SQL = f"""{BASE}
SELECT shipment_id, declared_value / nullif(weight, 0) AS value_density,
       CASE WHEN fragile THEN 1 ELSE 0 END AS fragility_risk, CASE WHEN declared_value > 1000 THEN 1 ELSE 0 END AS high_value_risk,
       CASE WHEN weather_condition IN ('storm', 'snow') THEN 1.0 WHEN weather_condition = 'rain' THEN 0.5 ELSE 0.0 END AS weather_risk
FROM clean"""

INCIDENTS_CTE = """inc AS (SELECT incident_id, shipment_id, incident_type, region, origin_region, destination_region, severity,
                CASE WHEN cost >= 0 THEN cost END AS cost FROM (SELECT DISTINCT ON (incident_id) * FROM incidents))"""

INCIDENT_TRENDS_SQL = f"""WITH {INCIDENTS_CTE}
SELECT incident_type, region, count(*) AS incident_count, avg(severity) AS avg_severity,
       coalesce(sum(cost), 0.0) AS total_cost FROM inc GROUP BY ALL"""

INCIDENT_REPORT_SQL = f"""WITH {INCIDENTS_CTE}
SELECT count(*) AS total_incidents, avg(severity) AS avg_severity, coalesce(sum(cost), 0.0) AS total_cost FROM inc"""

INCIDENT_TRAINING_SET_SQL = f"""{BASE}, {INCIDENTS_CTE},
lanes AS (SELECT origin_region, destination_region, count(*) AS n FROM inc GROUP BY ALL)
SELECT c.shipment_id, c.service_level, c.distance_miles, coalesce(l.n, 0) AS historical_incidents,
       CASE WHEN c.weather_condition IN ('storm', 'snow') THEN 1.0 WHEN c.weather_condition = 'rain' THEN 0.5 ELSE 0.0 END AS weather_risk,
       c.declared_value / nullif(c.weight, 0) AS value_density,
       CASE WHEN c.shipment_id IN (SELECT shipment_id FROM inc WHERE shipment_id IS NOT NULL) THEN 1 ELSE 0 END AS had_incident
FROM clean c LEFT JOIN lanes l ON c.origin_region = l.origin_region AND c.destination_region = l.destination_region"""

CLAIM_PATTERNS_SQL = """WITH cl AS (SELECT DISTINCT ON (claim_id) * FROM claims)
SELECT claim_type, root_cause, count(*) AS claim_count, avg(claim_amount) AS avg_amount,
       coalesce(sum(claim_amount), 0.0) AS total_amount FROM cl GROUP BY ALL"""

LANE_FLOWS_SQL = f"""{BASE}
SELECT origin_region, destination_region, count(*) AS shipment_count, avg(distance_miles) AS avg_distance,
       sum(weight) AS total_weight FROM clean GROUP BY ALL"""

STOP_SEQUENCE_SQL = f"""{BASE},
s AS (SELECT destination_city AS zone, shipment_id, destination_lat, destination_lon, destination_address FROM features
      WHERE destination_city IS NOT NULL AND destination_lat IS NOT NULL AND destination_lon IS NOT NULL),
c AS (SELECT zone, avg(destination_lat) AS clat, avg(destination_lon) AS clon FROM s GROUP BY zone)
SELECT s.zone, s.shipment_id, s.destination_lat, s.destination_lon, s.destination_address,
       CAST(row_number() OVER (PARTITION BY s.zone ORDER BY atan2(s.destination_lat - c.clat, s.destination_lon - c.clon),
                               s.shipment_id) - 1 AS INTEGER) AS sequence_num
FROM s JOIN c ON s.zone = c.zone"""

_CLASSES = params.VEHICLE_CLASSES
_FILL = params.VEHICLE_FILL_TARGET
_CHOICE = " ".join(
    f"WHEN avg_weight <= {_FILL * v.max_weight_lb} AND avg_volume <= {_FILL * v.max_volume_cuft} THEN '{v.name}'"
    for v in _CLASSES
)
_PER_DAY = " ".join(
    f"WHEN avg_weight <= {_FILL * v.max_weight_lb} AND avg_volume <= {_FILL * v.max_volume_cuft} THEN {v.stops_per_day}"
    for v in _CLASSES
)
VEHICLE_ALLOCATION_SQL = f"""{BASE},
z AS (SELECT destination_city AS zone, avg(weight) AS avg_weight, avg(volume_cubic_feet) AS avg_volume, count(*) AS shipment_count
      FROM features WHERE destination_city IS NOT NULL GROUP BY 1)
SELECT zone, avg_weight, avg_volume, shipment_count,
       CASE {_CHOICE} ELSE '{_CLASSES[-1].name}' END AS recommended_vehicle,
       CAST(greatest(1, round_even(shipment_count / (CASE {_PER_DAY} ELSE {_CLASSES[-1].stops_per_day} END), 0)) AS INTEGER)
       AS vehicles_needed
FROM z"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * {params.EARTH_RADIUS_MILES} * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


NEAREST_CTE = f"""hubs AS (SELECT facility_id AS hub_id, facility_lat AS hub_lat, facility_lon AS hub_lon FROM facilities
             WHERE facility_type = 'hub' AND facility_lat IS NOT NULL AND facility_lon IS NOT NULL),
pairs AS (SELECT c.shipment_id, c.distance_miles, c.destination_lat, c.destination_lon, h.hub_id, h.hub_lat, h.hub_lon,
                 {_haversine("c.origin_lat", "c.origin_lon", "h.hub_lat", "h.hub_lon")} AS d
          FROM clean c, hubs h WHERE c.origin_lat IS NOT NULL AND c.origin_lon IS NOT NULL),
nh AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY d, hub_id) AS r FROM pairs) WHERE r = 1),
hs AS (SELECT shipment_id, hub_id AS nearest_hub_id,
              d + {_haversine("hub_lat", "hub_lon", "destination_lat", "destination_lon")} AS hub_distance, distance_miles
       FROM nh)"""

NEAREST_HUB_SQL = f"{BASE}, {NEAREST_CTE} SELECT shipment_id, hub_id AS nearest_hub_id, d AS distance_to_hub FROM nh"

HUB_SAVINGS_SQL = f"""{BASE}, {NEAREST_CTE}
SELECT shipment_id, nearest_hub_id, hub_distance, distance_miles - hub_distance AS distance_savings,
       0.15 * (distance_miles - hub_distance) AS cost_savings FROM hs"""

HUB_RECOMMENDATIONS_SQL = f"""{BASE}, {NEAREST_CTE}
SELECT nearest_hub_id, coalesce(sum(distance_miles - hub_distance), 0.0) AS total_distance_savings,
       coalesce(sum(0.15 * (distance_miles - hub_distance)), 0.0) AS total_cost_savings, count(*) AS shipments_affected
FROM hs GROUP BY 1 HAVING coalesce(sum(0.15 * (distance_miles - hub_distance)), 0.0) >= 100000"""

TRANSIT_METRICS_SQL = f"""{BASE}, {ROUTED_CTE}
SELECT count(*) AS n, sqrt(avg(pow(avg_transit_time_route - transit_time_hours, 2))) AS rmse,
       CASE WHEN var_pop(transit_time_hours) > 0
            THEN 1 - sum(pow(avg_transit_time_route - transit_time_hours, 2)) / (var_pop(transit_time_hours) * count(*)) END AS r2,
       avg(abs(avg_transit_time_route - transit_time_hours)) AS mae
FROM routed WHERE transit_time_hours IS NOT NULL AND avg_transit_time_route IS NOT NULL"""

_LEVELS = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in params.SERVICE_LEVEL_IDS.items())
ENRICHED_CTE = f"""dec AS (
    SELECT kafka_partition, kafka_offset, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract_string(payload, '$.vehicle_id') END AS vehicle_id,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract_string(payload, '$.service_level_id') END AS service_level_id,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(payload, '$.current_status_time') AS TIMESTAMPTZ) END AS current_status_time,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(payload, '$.expected_status_time') AS TIMESTAMPTZ) END AS expected_status_time
    FROM status_events),
ev AS (
    SELECT *, CASE WHEN current_delay > 1 THEN 1 ELSE 0 END AS is_delayed FROM (
        SELECT *, CASE service_level_id {_LEVELS} END AS service_level,
               (floor(epoch(current_status_time)) - floor(epoch(expected_status_time))) / 3600.0 AS current_delay
        FROM dec WHERE vehicle_id IS NOT NULL AND current_status_time IS NOT NULL AND expected_status_time IS NOT NULL))"""

STREAM_ENRICH_SQL = f"""WITH {ENRICHED_CTE}
SELECT kafka_partition, kafka_offset, vehicle_id, service_level_id, service_level, current_status_time,
       expected_status_time, current_delay, is_delayed FROM ev"""

ROLLING_KPIS_SQL = f"""WITH {ENRICHED_CTE},
s AS (SELECT *, floor(epoch(current_status_time)) AS sec FROM ev WHERE service_level IS NOT NULL)
SELECT kafka_partition, kafka_offset, service_level, current_status_time,
       CAST(sum(is_delayed) OVER w AS BIGINT) AS delayed_count, count(*) OVER w AS total_shipments,
       1 - sum(is_delayed) OVER w / count(*) OVER w AS on_time_percentage, avg(current_delay) OVER w AS avg_delay
FROM s WINDOW w AS (PARTITION BY service_level ORDER BY sec RANGE BETWEEN 300 PRECEDING AND CURRENT ROW)"""

_BASE_ON = " ".join(f"WHEN '{k}' THEN {v[0]}" for k, v in params.KPI_BASELINES.items())
_BASE_DELAY = " ".join(f"WHEN '{k}' THEN {v[1]}" for k, v in params.KPI_BASELINES.items())
KPI_CTE = f"""{ENRICHED_CTE},
uniq AS (SELECT DISTINCT ON (payload) * FROM ev WHERE service_level IS NOT NULL),
win AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, current_status_time) - k * INTERVAL 1 MINUTE + INTERVAL 5 MINUTE AS w_end
        FROM uniq, (SELECT unnest(range(0, 5)) AS k)),
kpi AS (
    SELECT w_end AS timestamp, service_level, 1 - sum(is_delayed) / count(*) AS on_time_percentage,
           CAST(CASE service_level {_BASE_ON} END AS DOUBLE) AS baseline_on_time, avg(current_delay) AS avg_delay,
           CAST(CASE service_level {_BASE_DELAY} END AS DOUBLE) AS baseline_avg_delay,
           CAST(sum(is_delayed) AS INTEGER) AS delayed_count, CAST(count(*) AS INTEGER) AS total_shipments
    FROM win GROUP BY w_end, service_level)"""

STREAM_MONITOR_SQL = f"WITH {KPI_CTE} SELECT * FROM kpi"

STREAM_ALERTS_SQL = f"""WITH {KPI_CTE}
SELECT timestamp, service_level, on_time_percentage, baseline_on_time, avg_delay, baseline_avg_delay,
       'Service ' || service_level || ': on-time ' || printf('%.1f', round(on_time_percentage * 100, 1))
       || '% (baseline ' || printf('%.1f', round(baseline_on_time * 100, 1)) || '%), average delay '
       || printf('%.1f', round(avg_delay, 1)) || ' h (baseline ' || printf('%.1f', round(baseline_avg_delay, 1)) || ' h)'
       AS alert_message
FROM kpi WHERE on_time_percentage < baseline_on_time - 0.1 OR avg_delay > baseline_avg_delay + 0.5"""


DELIVERY_RECONCILIATION_SQL = f"""{BASE}, ids AS (SELECT shipment_id FROM clean UNION SELECT shipment_id FROM tracking_events),
r AS (
    SELECT i.shipment_id, c.delivery_date AS order_delivered, c.shipment_id IS NULL AS no_order,
           (SELECT min(event_timestamp) FROM tracking_events t WHERE t.shipment_id = i.shipment_id AND status = 'Delivered') AS scan_delivered,
           i.shipment_id NOT IN (SELECT shipment_id FROM tracking_events) AS no_scan
    FROM ids i LEFT JOIN clean c USING (shipment_id)),
g AS (SELECT *, (floor(epoch(scan_delivered)) - floor(epoch(order_delivered))) / 3600.0 AS gap_hours FROM r)
SELECT shipment_id, order_delivered, scan_delivered, gap_hours,
       CASE WHEN no_order THEN 'no_shipment' WHEN no_scan THEN 'no_scans'
            WHEN coalesce(order_delivered, scan_delivered) IS NULL THEN 'undelivered'
            WHEN scan_delivered IS NULL THEN 'scan_missing' WHEN order_delivered IS NULL THEN 'order_missing'
            WHEN abs(gap_hours) > 1 THEN 'time_differs' ELSE 'match' END AS finding
FROM g"""

# The backlog is counted anew for every day, as the stays begun but not ended by its end.
FACILITY_BACKLOG_SQL = """WITH u AS (SELECT DISTINCT ON (event_id) * FROM tracking_events),
s AS (
    SELECT * FROM (
        SELECT location_id, status, event_timestamp AS came, lead(event_timestamp) OVER (PARTITION BY shipment_id ORDER BY event_timestamp, event_id) AS went
        FROM u) WHERE status = 'At facility' AND location_id IS NOT NULL),
d AS (SELECT location_id, CAST(timezone('UTC', came) AS DATE) AS a, CAST(timezone('UTC', went) AS DATE) AS b,
             (floor(epoch(went)) - floor(epoch(came))) / 3600.0 AS hours FROM s),
days AS (SELECT location_id, a AS day FROM d UNION SELECT location_id, b FROM d WHERE b IS NOT NULL)
SELECT g.location_id, g.day, count(*) FILTER (WHERE a = day) AS arrivals, count(*) FILTER (WHERE b = day) AS departures,
       count(*) FILTER (WHERE a <= day AND (b IS NULL OR b > day)) AS backlog, avg(hours) FILTER (WHERE b = day) AS avg_stay_hours
FROM days g JOIN d USING (location_id) GROUP BY 1, 2"""

DELAY_BREAKDOWN_SQL = f"""{BASE}, {TIMELINE_CTE},
w AS (
    SELECT *, (floor(epoch(lead(event_timestamp) OVER o)) - floor(epoch(event_timestamp))) / 3600.0 AS wait
    FROM tl WINDOW o AS (PARTITION BY shipment_id ORDER BY event_timestamp, event_id)),
longest AS (
    SELECT shipment_id, wait, location_id FROM w WHERE wait IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY wait DESC, event_timestamp, event_id) = 1),
sums AS (
    SELECT shipment_id, sum(wait) FILTER (WHERE status = 'At facility') AS f, sum(wait) FILTER (WHERE status = 'In transit') AS t,
           sum(wait) FILTER (WHERE status = 'Out for delivery') AS l, sum(wait) AS total
    FROM w GROUP BY 1)
SELECT shipment_id, delivery_delay_hours AS delay_hours, coalesce(f, 0.0) AS facility_hours, coalesce(t, 0.0) AS transit_hours,
       coalesce(l, 0.0) AS last_mile_hours, coalesce(total, 0.0) - coalesce(f, 0.0) - coalesce(t, 0.0) - coalesce(l, 0.0) AS other_hours,
       wait AS longest_wait_hours, location_id AS longest_wait_location
FROM features LEFT JOIN sums USING (shipment_id) LEFT JOIN longest USING (shipment_id)
WHERE delivery_date > promised_delivery_date"""

TRACKING_LOAD_SQL = """WITH u AS (SELECT DISTINCT ON (event_id) * FROM tracking_events),
s AS (SELECT *, CASE lower(trim(status)) WHEN 'at facility' THEN 'At facility' WHEN 'in transit' THEN 'In transit'
                WHEN 'out for delivery' THEN 'Out for delivery' WHEN 'delivered' THEN 'Delivered' END AS known FROM u)
SELECT event_id, shipment_id, event_timestamp, coalesce(known, status) AS status, location_id, promised_delivery_hours, elapsed_hours,
       promised_delivery_time, CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS scan_month,
       CASE WHEN shipment_id NOT IN (SELECT shipment_id FROM shipments) THEN 'unknown_shipment'
            WHEN location_id IS NULL OR location_id NOT IN (SELECT facility_id FROM facilities) THEN 'unknown_location'
            WHEN known IS NULL THEN 'unknown_status' END AS problem
FROM s"""

HUB_SAVINGS_BY_REGION_SQL = f"""{BASE}, {NEAREST_CTE}
SELECT c.origin_region, count(*) AS shipment_count, coalesce(sum(hs.distance_miles - hub_distance), 0.0) AS total_distance_savings,
       coalesce(sum(0.15 * (hs.distance_miles - hub_distance)), 0.0) AS total_cost_savings
FROM hs JOIN clean c USING (shipment_id) GROUP BY 1 ORDER BY 4 DESC"""

# Every trip against all earlier readings of its vehicle.
TRIP_READINESS_SQL = """WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, vehicle_id, trip_start, miles, CAST(timezone('UTC', trip_start) AS DATE) AS day FROM trips)
SELECT trip_id, t.vehicle_id, trip_start, r.date AS reading_date, t.day - r.date AS reading_age_days, r.miles_until_next_service,
       r.miles_until_next_service < t.miles AS service_due
FROM t LEFT JOIN vehicle_readings r ON r.vehicle_id = t.vehicle_id AND r.date < t.day
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY r.date DESC NULLS LAST, r.current_mileage DESC, r.miles_until_next_service NULLS LAST) = 1"""
