"""DuckDB reference SQL for tariff costs, carbon, revenue and pricing ratios."""

from freightlens import params
from freightlens.operators.cleaning_sql import BASE

_SERVICE = " ".join(f"WHEN '{k}' THEN {v}" for k, v in params.TARIFF.service.items())
_WEATHER = " ".join(f"WHEN '{k}' THEN {v}" for k, v in params.TARIFF.weather.items())

# Shipments with the five tariff parts and their total.
COSTS_CTE = f"""costs AS (
    SELECT *, 5.0 + distance_cost + weight_cost + service_cost + weather_cost AS total_cost FROM (
        SELECT *, 5.0 AS base_cost, distance_miles * 0.15 AS distance_cost,
               greatest(weight - 10.0, 0.0) * 0.02 AS weight_cost,
               CAST(CASE service_level {_SERVICE} ELSE 0 END AS DOUBLE) AS service_cost,
               CAST(CASE lower(weather_condition) {_WEATHER} ELSE 0 END AS DOUBLE) AS weather_cost
        FROM features))"""

CBASE = f"{BASE}, {COSTS_CTE}"

SHIPMENT_COSTS_SQL = f"""{CBASE}
SELECT shipment_id, service_level, origin_city, destination_city, vehicle_type, distance_miles, weight_utilization,
       volume_utilization, delivery_delay_hours, base_cost, distance_cost, weight_cost, service_cost, weather_cost,
       total_cost
FROM costs"""

COST_BY_SERVICE_SQL = f"""{CBASE}
SELECT service_level, avg(total_cost) AS avg_cost, count(*) AS shipment_count,
       coalesce(sum(total_cost), 0.0) AS total_cost
FROM costs GROUP BY service_level"""

COST_BY_ROUTE_SQL = f"""{CBASE}
SELECT origin_city, destination_city, avg(total_cost) AS avg_cost, avg(distance_miles) AS avg_distance,
       count(*) AS shipment_count, coalesce(sum(total_cost), 0.0) AS total_cost
FROM costs GROUP BY origin_city, destination_city"""

COST_BY_VEHICLE_SQL = f"""{CBASE}
SELECT vehicle_type, avg(total_cost) AS avg_cost, avg(weight_utilization) AS avg_utilization,
       count(*) AS shipment_count, coalesce(sum(total_cost), 0.0) AS total_cost
FROM costs GROUP BY vehicle_type"""

DOWNGRADE_CANDIDATES_SQL = f"""{CBASE}
SELECT shipment_id, service_level, delivery_delay_hours, service_cost, total_cost FROM costs
WHERE service_level IN ('Express', 'Priority') AND delivery_delay_hours < 2"""

UNDERUTILIZED_LOADS_SQL = f"""{CBASE}
SELECT shipment_id, vehicle_type, weight_utilization, volume_utilization, total_cost FROM costs
WHERE weight_utilization < 0.5 OR volume_utilization < 0.5"""

_SAVINGS = """(coalesce(sum(service_cost) FILTER (WHERE service_level IN ('Express', 'Priority') AND delivery_delay_hours < 2), 0.0)
       + 0.15 * coalesce(sum(total_cost) FILTER (WHERE weight_utilization < 0.5 OR volume_utilization < 0.5), 0.0))"""

COST_SAVINGS_SQL = f"""{CBASE}
SELECT coalesce(sum(total_cost), 0.0) AS current_total_cost, {_SAVINGS} AS potential_savings,
       100.0 * {_SAVINGS} / nullif(coalesce(sum(total_cost), 0.0), 0) AS savings_percentage,
       count(*) FILTER (WHERE service_level IN ('Express', 'Priority') AND delivery_delay_hours < 2) AS downgrade_count,
       count(*) FILTER (WHERE weight_utilization < 0.5 OR volume_utilization < 0.5) AS underutilized_count
FROM costs"""

COST_REPORT_SQL = f"""{CBASE}
SELECT count(*) AS shipment_count, sum(total_cost) AS total_cost, avg(total_cost) AS avg_cost,
       sum(base_cost) AS total_base_cost, sum(distance_cost) AS total_distance_cost,
       sum(weight_cost) AS total_weight_cost, sum(service_cost) AS total_service_cost,
       sum(weather_cost) AS total_weather_cost, {_SAVINGS} AS potential_savings,
       100.0 * {_SAVINGS} / nullif(coalesce(sum(total_cost), 0.0), 0) AS savings_percentage
FROM costs"""

COST_DISTRIBUTION_SQL = f"""{CBASE}, q AS (
    SELECT service_level, count(*) AS n, min(total_cost) AS min_cost,
           quantile_cont(total_cost, 0.25) AS q1, quantile_cont(total_cost, 0.5) AS median,
           quantile_cont(total_cost, 0.75) AS q3, max(total_cost) AS max_cost
    FROM costs WHERE total_cost IS NOT NULL GROUP BY service_level)
SELECT q.service_level, n, min_cost, q1, median, q3, q3 - q1 AS iqr,
       min(c.total_cost) FILTER (WHERE c.total_cost >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(c.total_cost) FILTER (WHERE c.total_cost <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE c.total_cost < q1 - 1.5 * (q3 - q1) OR c.total_cost > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       max_cost
FROM q JOIN costs c ON c.service_level IS NOT DISTINCT FROM q.service_level AND c.total_cost IS NOT NULL
GROUP BY ALL"""

COST_ACTIONS_SQL = f"""{CBASE},
bs AS (SELECT service_level, avg(total_cost) AS avg_cost, count(*) AS n FROM costs GROUP BY service_level),
bv AS (SELECT vehicle_type, avg(weight_utilization) AS u, count(*) AS n FROM costs GROUP BY vehicle_type),
br AS (SELECT origin_city, destination_city, avg(total_cost) AS avg_cost, count(*) AS n,
              coalesce(sum(total_cost), 0.0) AS total FROM costs GROUP BY ALL
       ORDER BY total DESC, origin_city NULLS FIRST, destination_city NULLS FIRST LIMIT 5)
SELECT 'service_level' AS type, service_level AS subject, avg_cost - (SELECT min(avg_cost) FROM bs) AS impact_value,
       n AS affected_shipments, 'Move eligible ' || service_level || ' shipments to a cheaper service level' AS action
FROM bs WHERE service_level IN ('Express', 'Priority')
UNION ALL SELECT 'vehicle_utilization', vehicle_type, u, n,
       'Consolidate loads on ' || coalesce(vehicle_type, 'unknown') || ' vehicles to raise utilization' FROM bv WHERE u < 0.6
UNION ALL SELECT 'route_optimization', coalesce(origin_city, 'unknown') || ' to ' || coalesce(destination_city, 'unknown'),
       avg_cost, n, 'Review routing and carriers between ' || coalesce(origin_city, 'unknown') || ' to '
       || coalesce(destination_city, 'unknown') FROM br"""

_FACTORS = " ".join(f"WHEN '{k}' THEN {v}" for k, v in params.EMISSION_FACTORS.items())
EMISSIONS_CTE = f"""em AS (
    SELECT *, distance_miles * weight / 2000.0 * emission_factor AS co2_emissions_kg FROM (
        SELECT *, CAST(CASE vehicle_type {_FACTORS} ELSE {params.DEFAULT_EMISSION_FACTOR} END AS DOUBLE) AS emission_factor
        FROM clean))"""
EBASE = f"{BASE}, {EMISSIONS_CTE}"

EMISSIONS_SQL = f"""{EBASE}
SELECT shipment_id, origin_region, destination_region, vehicle_type, emission_factor, co2_emissions_kg FROM em"""

_BY_LANE = """SELECT origin_region, destination_region, coalesce(sum(co2_emissions_kg), 0.0) AS total_emissions,
       avg(co2_emissions_kg) AS avg_emissions_per_shipment, count(*) AS shipment_count
FROM em GROUP BY origin_region, destination_region"""
EMISSIONS_BY_LANE_SQL = f"{EBASE} {_BY_LANE}"

_BY_VEHICLE = "SELECT vehicle_type, avg(co2_emissions_kg) AS avg_emissions, count(*) AS shipment_count FROM em GROUP BY vehicle_type"
EMISSIONS_BY_VEHICLE_SQL = f"{EBASE} {_BY_VEHICLE}"

_SHIFT = """SELECT vehicle_type AS from_vehicle, 'Medium Truck' AS to_vehicle, count(*) AS shipments,
       sum((emission_factor - 0.18) * distance_miles * weight / 2000.0) AS co2_savings_kg
FROM em WHERE distance_miles IS NOT NULL AND ((vehicle_type = 'Air Freight' AND distance_miles < 500)
      OR (vehicle_type IN ('Large Truck', 'Trailer') AND weight < 1000))
GROUP BY vehicle_type"""
MODE_SHIFT_SAVINGS_SQL = f"{EBASE} {_SHIFT}"

CARBON_REPORT_SQL = f"""{EBASE}
SELECT count(*) AS shipment_count, sum(co2_emissions_kg) AS total_emissions_kg,
       avg(co2_emissions_kg) AS avg_emissions_per_shipment_kg FROM em"""

CARBON_ACTIONS_SQL = f"""{EBASE},
lanes AS ({_BY_LANE} ORDER BY total_emissions DESC, origin_region NULLS FIRST, destination_region NULLS FIRST LIMIT 10),
vehicles AS ({_BY_VEHICLE} ORDER BY avg_emissions DESC NULLS LAST, vehicle_type NULLS FIRST LIMIT 3),
shift AS ({_SHIFT})
SELECT 'route' AS type, coalesce(origin_region, 'unknown') || ' to ' || coalesce(destination_region, 'unknown') AS subject,
       0.15 * total_emissions AS potential_impact_kg, 'High' AS priority,
       'Optimize loads and routing on the ' || coalesce(origin_region, 'unknown') || ' to '
       || coalesce(destination_region, 'unknown') || ' lane' AS action FROM lanes
UNION ALL SELECT 'vehicle', coalesce(vehicle_type, 'unknown'), 0.10 * avg_emissions * shipment_count, 'Medium',
       'Upgrade or retrofit the ' || coalesce(vehicle_type, 'unknown') || ' fleet' FROM vehicles
UNION ALL SELECT 'mode_shift', 'Medium Truck', coalesce((SELECT sum(co2_savings_kg) FROM shift), 0.0), 'High',
       'Move short air legs and light heavy-truck loads to medium trucks'"""

REVENUE_BY_SERVICE_SQL = f"""{BASE}
SELECT service_level, coalesce(sum(revenue), 0.0) AS total_revenue, avg(revenue) AS avg_revenue, count(*) AS shipment_count
FROM clean GROUP BY service_level"""

REVENUE_BY_LANE_SQL = f"""{BASE}
SELECT origin_region, destination_region, coalesce(sum(revenue), 0.0) AS total_revenue, avg(revenue) AS avg_revenue,
       count(*) AS shipment_count
FROM clean GROUP BY origin_region, destination_region"""

REVENUE_BY_MONTH_SQL = f"""{BASE}
SELECT CAST(year(timezone('UTC', shipment_date)) AS INTEGER) AS year, CAST(month(timezone('UTC', shipment_date)) AS INTEGER) AS month,
       coalesce(sum(revenue), 0.0) AS monthly_revenue, count(*) AS shipment_count
FROM clean GROUP BY ALL ORDER BY year, month"""

PROFIT_CTE = """profit AS (
    SELECT shipment_id, origin_region, destination_region, revenue, total_cost, revenue - total_cost AS profit,
           (revenue - total_cost) / nullif(revenue, 0) AS profit_margin FROM costs)"""

PROFITABILITY_SQL = f"{CBASE}, {PROFIT_CTE} SELECT * FROM profit"

HIGH_VALUE_LANES_SQL = f"""{CBASE}, {PROFIT_CTE}
SELECT origin_region, destination_region, avg(profit_margin) AS avg_profit_margin,
       coalesce(sum(revenue), 0.0) AS total_revenue, count(*) AS shipment_count
FROM profit GROUP BY ALL HAVING avg(profit_margin) >= 0.3"""

REVENUE_REPORT_SQL = f"""{CBASE}, {PROFIT_CTE}
SELECT count(*) AS shipment_count, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
       avg(profit_margin) AS overall_profit_margin FROM profit"""

PRICE_ELASTICITY_SQL = f"""{BASE}
SELECT origin_region, destination_region, service_level, avg(price) AS avg_price, count(*) AS shipment_count,
       count(*) / nullif(avg(price), 0) AS elasticity
FROM clean GROUP BY ALL"""


_MONTHLY = "SELECT *, CAST(date_trunc('month', timezone('UTC', shipment_date)) AS DATE) AS month FROM clean"
_KEYS = ("origin_region", "service_level", "month")
_TOTALS = [(r, s, m) for r in (True, False) for s in (True, False) for m in (True, False)]

# One plain grouping for every choice of columns that are totalled over.
REVENUE_SUBTOTALS_SQL = f"{BASE}, monthly AS ({_MONTHLY}) " + " UNION ALL ".join(
    "SELECT " + ", ".join(f"{'NULL' if over else 'any_value(' + key + ')'} AS {key}" for key, over in zip(_KEYS, total))
    + f", {total[0]} AS all_regions, {total[1]} AS all_services, {total[2]} AS all_months, count(*) AS shipment_count, "
    + "coalesce(sum(revenue), 0.0) AS total_revenue, count(DISTINCT customer_id) AS customer_count FROM monthly GROUP BY "
    + (", ".join(key for key, over in zip(_KEYS, total) if not over) or "()")
    for total in _TOTALS)

LANE_CUSTOMERS_EXACT_SQL = f"""{BASE}
SELECT origin_region, destination_region, count(*) AS shipment_count, count(DISTINCT customer_id) AS customer_count
FROM clean WHERE CAST(timezone('UTC', shipment_date) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2"""
