"""DuckDB reference SQL for the delivery performance queries."""

from freightlens.operators.cleaning_sql import BASE, WEATHER_CTE

ON_TIME_RATE_SQL = f"""{BASE}
SELECT sum(is_on_time) / count(*) AS on_time_delivery_rate, count(*) AS shipment_count FROM features"""

SERVICE_PERFORMANCE_SQL = f"""{BASE}
SELECT service_level, avg(transit_time_hours) AS avg_transit_time, avg(is_on_time) AS on_time_rate,
       count(*) AS total_shipments
FROM features GROUP BY service_level ORDER BY on_time_rate DESC, service_level NULLS FIRST"""

_ROUTE_STATS = """route_stats AS (
    SELECT origin_city, destination_city, count(*) AS shipment_count,
           avg(transit_time_hours) AS avg_transit_time, avg(is_on_time) AS on_time_rate,
           avg(delivery_delay_hours) AS avg_delay_hours
    FROM features GROUP BY origin_city, destination_city)"""

BUSIEST_ROUTES_SQL = f"""{BASE}, {_ROUTE_STATS}
SELECT * FROM route_stats
ORDER BY shipment_count DESC, origin_city NULLS FIRST, destination_city NULLS FIRST LIMIT 10"""

WORST_ROUTES_SQL = f"""{BASE}, {_ROUTE_STATS}
SELECT * FROM route_stats WHERE shipment_count >= 0.001 * (SELECT count(*) FROM features)
ORDER BY on_time_rate"""

TOP_ROUTES_BY_ON_TIME_RATE_SQL = f"""{BASE}, {_ROUTE_STATS}
SELECT coalesce(origin_city, 'unknown') || ' to ' || coalesce(destination_city, 'unknown') AS label,
       origin_city, destination_city, CAST(on_time_rate AS DOUBLE) AS metric_value
FROM route_stats
ORDER BY metric_value DESC NULLS LAST, origin_city NULLS FIRST, destination_city NULLS FIRST LIMIT 10"""

MONTHLY_TREND_SQL = f"""{BASE}
SELECT strftime(timezone('UTC', shipment_date), '%Y-%m') AS period, count(*) AS shipment_volume,
       avg(transit_time_hours) AS avg_transit_time, avg(is_on_time) AS on_time_rate,
       avg(delivery_delay_hours) AS avg_delay_hours
FROM features GROUP BY period ORDER BY period"""

WEEKLY_TREND_SQL = f"""{BASE}
SELECT strftime(timezone('UTC', shipment_date), '%G-%V') AS period, count(*) AS shipment_volume,
       avg(transit_time_hours) AS avg_transit_time, avg(is_on_time) AS on_time_rate,
       avg(delivery_delay_hours) AS avg_delay_hours
FROM features GROUP BY period ORDER BY period"""

VEHICLE_UTILIZATION_SQL = f"""{BASE}
SELECT vehicle_type, avg(weight_utilization) AS avg_weight_utilization,
       avg(volume_utilization) AS avg_volume_utilization, count(*) AS trips_count
FROM features GROUP BY vehicle_type ORDER BY avg_weight_utilization DESC NULLS LAST"""

WEATHER_PERFORMANCE_SQL = f"""{BASE}, {WEATHER_CTE}
SELECT coalesce(_w_cond, weather_condition) AS weather_condition, count(*) AS shipment_count,
       avg(is_on_time) AS on_time_rate, avg(delivery_delay_hours) AS avg_delay_hours,
       avg(transit_time_hours) AS avg_transit_time
FROM wj GROUP BY 1 ORDER BY on_time_rate"""

_CORR_COLUMNS = ["distance_miles", "weight", "declared_value", "transit_time_hours", "delivery_delay_hours"]

CORRELATION_MATRIX_SQL = f"""{BASE}
SELECT a AS column_a, b AS column_b,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN CASE WHEN a = b THEN 1.0 ELSE greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END
       END AS correlation,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs
FROM (
    {" UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, CAST({a} AS DOUBLE) AS y, CAST({b} AS DOUBLE) AS x FROM features"
        for a in _CORR_COLUMNS for b in _CORR_COLUMNS)}
) GROUP BY a, b"""

PERFORMANCE_REPORT_SQL = " UNION ALL BY NAME ".join(f"(SELECT '{name}' AS section, * FROM ({sql}))" for name, sql in {
    "on_time_rate": ON_TIME_RATE_SQL,
    "service_performance": SERVICE_PERFORMANCE_SQL,
    "busiest_routes": BUSIEST_ROUTES_SQL,
    "worst_routes": WORST_ROUTES_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "vehicle_utilization": VEHICLE_UTILIZATION_SQL,
    "weather_impact": WEATHER_PERFORMANCE_SQL,
}.items())
