"""DuckDB reference SQL for customers, contracts, satisfaction, fleet and compliance."""

from freightlens import params
from freightlens.operators.cleaning_sql import BASE
from freightlens.operators.cost_sql import CBASE

CUSTOMER_METRICS_CTE = """cm AS (
    SELECT customer_id, count(*) AS shipment_count, coalesce(sum(revenue), 0.0) AS total_revenue,
           avg(revenue) AS avg_revenue, avg(weight) AS avg_weight, count(DISTINCT service_level) AS service_levels_used,
           avg(is_on_time) AS on_time_rate
    FROM features GROUP BY customer_id)"""

CUSTOMER_METRICS_SQL = f"{BASE}, {CUSTOMER_METRICS_CTE} SELECT * FROM cm"

_METRICS = ["shipment_count", "total_revenue", "avg_revenue", "avg_weight", "service_levels_used", "on_time_rate"]

CUSTOMER_SCALING_SQL = f"""{BASE}, {CUSTOMER_METRICS_CTE},
st AS (SELECT {", ".join(f"avg({m}) AS m_{m}, stddev_samp({m}) AS s_{m}" for m in _METRICS)} FROM cm)
SELECT customer_id, {", ".join(
    f"CASE WHEN {m} IS NULL THEN NULL WHEN s_{m} IS NULL OR s_{m} = 0 THEN 0.0 ELSE ({m} - m_{m}) / s_{m} END AS z_{m}"
    for m in _METRICS)}
FROM cm, st"""

SEGMENT_PROFILES_SQL = f"""{BASE}, {CUSTOMER_METRICS_CTE}
SELECT CAST(least(service_levels_used, 3) AS INTEGER) AS cluster, avg(shipment_count) AS avg_shipments,
       avg(total_revenue) AS avg_revenue, avg(avg_weight) AS avg_weight, avg(service_levels_used) AS avg_service_levels,
       avg(on_time_rate) AS avg_on_time_rate, count(*) AS customer_count
FROM cm GROUP BY 1"""

CONTRACT_PERFORMANCE_CTE = """perf AS (
    SELECT *, coalesce(actual_shipments >= min_shipments, false) AS met_minimum FROM (
        SELECT c.customer_id, c.contract_id, count(*) AS actual_shipments, any_value(c.min_shipments) AS min_shipments,
               any_value(c.target_discount) AS target_discount, avg(f.is_on_time) AS on_time_rate,
               count(*) FILTER (WHERE f.service_level = c.preferred_service) / count(*) AS preferred_service_usage,
               coalesce(sum(f.revenue), 0.0) AS total_revenue
        FROM features f JOIN contracts c ON f.customer_id = c.customer_id
        GROUP BY c.customer_id, c.contract_id)),
perf2 AS (
    SELECT *, CASE WHEN met_minimum AND on_time_rate >= 0.9 AND preferred_service_usage >= 0.7
                   THEN coalesce(target_discount, 0.0) ELSE 0.0 END AS earned_discount FROM perf)"""

CONTRACT_PERFORMANCE_SQL = f"""{BASE}, {CONTRACT_PERFORMANCE_CTE}
SELECT customer_id, contract_id, actual_shipments, min_shipments, target_discount, on_time_rate,
       preferred_service_usage, total_revenue, met_minimum, earned_discount FROM perf2"""

WEAK_CONTRACTS_SQL = f"""{BASE}, {CONTRACT_PERFORMANCE_CTE}
SELECT customer_id, contract_id, actual_shipments, min_shipments, on_time_rate, preferred_service_usage, total_revenue,
       CASE WHEN NOT met_minimum THEN 'renegotiate_minimum' WHEN on_time_rate < 0.8 THEN 'adjust_service_expectations'
            WHEN preferred_service_usage < 0.5 THEN 'revise_pricing' ELSE 'general_review' END AS recommendation
FROM perf2 WHERE NOT met_minimum OR on_time_rate < 0.8 OR preferred_service_usage < 0.5"""

CONTRACT_REPORT_SQL = f"""{BASE}, {CONTRACT_PERFORMANCE_CTE}
SELECT (SELECT count(*) FROM contracts) AS total_contracts,
       count(*) FILTER (WHERE earned_discount > 0) AS contracts_meeting_goals,
       coalesce(sum(earned_discount), 0.0) AS total_discount_value
FROM perf2"""

FEEDBACK_BY_SERVICE_SQL = """
SELECT service_level, avg(rating) AS avg_rating, avg(delivery_time_vs_expected) AS avg_time_vs_expected,
       count(*) FILTER (WHERE complaint) AS complaint_count, count(*) AS feedback_count
FROM feedback GROUP BY service_level"""

DISSATISFACTION_FACTORS_SQL = f"""{BASE}
SELECT *, CASE WHEN avg_delay > 24 THEN 'improve_punctuality' WHEN damage_rate > 0.1 THEN 'improve_handling'
               WHEN avg_contacts > 2 THEN 'improve_communication' ELSE 'general_review' END AS recommendation
FROM (SELECT f.service_level, f.origin_region, avg(f.delivery_delay_hours) AS avg_delay, avg(b.is_damaged) AS damage_rate,
             avg(b.contact_count) AS avg_contacts, count(*) AS response_count
      FROM feedback b JOIN features f ON b.shipment_id = f.shipment_id WHERE b.rating < 3 GROUP BY ALL)"""

SATISFACTION_REPORT_SQL = """
SELECT count(*) AS feedback_count, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE complaint) / count(*) AS complaint_rate FROM feedback"""

UNIQUE_TRIPS_CTE = "t AS (SELECT DISTINCT ON (trip_id) * FROM trips)"

DRIVER_SAFETY_SQL = f"""WITH {UNIQUE_TRIPS_CTE}
SELECT driver_id, avg(hard_brakes) AS avg_hard_brakes, avg(hard_accels) AS avg_hard_accels,
       avg(speeding_events) AS avg_speeding_events, avg(mpg) AS avg_mpg, count(*) AS trips_count
FROM t GROUP BY driver_id"""

DRIVER_EFFICIENCY_SQL = f"""WITH {UNIQUE_TRIPS_CTE}
SELECT driver_id, avg(route_efficiency) AS avg_route_efficiency, avg(idle_time) AS avg_idle_time,
       avg(delivery_time_vs_estimate) AS avg_time_vs_estimate
FROM t GROUP BY driver_id"""

_RANKED = f"""WITH {UNIQUE_TRIPS_CTE},
p AS (SELECT driver_id, avg(hard_brakes) AS b, avg(hard_accels) AS a, avg(speeding_events) AS s,
             avg(route_efficiency) AS e, avg(idle_time) AS i, avg(delivery_time_vs_estimate) AS v FROM t GROUP BY driver_id),
sc AS (SELECT driver_id, 0.4 * (1 - b / 10) + 0.3 * (1 - a / 10) + 0.3 * (1 - s / 5) AS safety_score,
              0.5 * e + 0.3 * (1 - i / 60) + 0.2 * (1 - v / 60) AS efficiency_score FROM p),
ranked AS (SELECT *, 0.6 * safety_score + 0.4 * efficiency_score AS composite_score FROM sc)"""

DRIVER_RANKING_SQL = f"""{_RANKED}
SELECT driver_id, safety_score, efficiency_score, composite_score,
       CAST(rank() OVER (ORDER BY round(composite_score, 9) DESC NULLS LAST) AS INTEGER) AS rank
FROM ranked"""

DRIVER_TRAINING_SQL = f"""{_RANKED}
SELECT driver_id, safety_score, efficiency_score, composite_score FROM ranked
WHERE safety_score < 0.7 OR efficiency_score < 0.7"""

FUEL_METRICS_SQL = f"""WITH {UNIQUE_TRIPS_CTE}
SELECT trip_id, driver_id, vehicle_type, route_type, miles / nullif(fuel_used, 0) AS computed_mpg,
       fuel_used * fuel_price_per_gallon AS fuel_cost FROM t"""

FUEL_FACTORS_SQL = f"""WITH {UNIQUE_TRIPS_CTE}, fm AS (SELECT *, miles / nullif(fuel_used, 0) AS computed_mpg FROM t)
SELECT vehicle_type, route_type, driver_id, avg(computed_mpg) AS avg_mpg, stddev_samp(computed_mpg) AS mpg_stddev,
       count(*) AS trip_count FROM fm GROUP BY ALL"""

USAGE_CTE = """r AS (SELECT DISTINCT * FROM vehicle_readings),
usage AS (
    SELECT *, CASE WHEN days_since_last_maintenance <> 0 THEN miles_since_last_maintenance / days_since_last_maintenance END
              AS avg_daily_mileage
    FROM (SELECT *, odometer - lag(odometer) OVER w AS miles_since_last_maintenance,
                 CAST(date - lag(date) OVER w AS INTEGER) AS days_since_last_maintenance
          FROM r WINDOW w AS (PARTITION BY vehicle_id ORDER BY date, odometer NULLS FIRST)))"""

VEHICLE_USAGE_SQL = f"""WITH {USAGE_CTE}
SELECT vehicle_id, vehicle_type, date, odometer, current_mileage, miles_since_last_maintenance,
       days_since_last_maintenance, avg_daily_mileage FROM usage"""

_SCHEDULE = f"""WITH {USAGE_CTE},
sched AS (
    SELECT *, CASE WHEN abs(miles_until_next_service / nullif(avg_daily_mileage, 0)) <= 36500
                   THEN date + CAST(trunc(miles_until_next_service / nullif(avg_daily_mileage, 0)) AS INTEGER) END
              AS recommended_service_date
    FROM usage)"""

MAINTENANCE_SCHEDULE_SQL = f"""{_SCHEDULE}
SELECT vehicle_id, vehicle_type, date, current_mileage, last_service_date, CAST(recommended_service_date AS DATE)
       AS recommended_service_date, miles_until_next_service AS prediction, avg_daily_mileage FROM sched"""

URGENT_MAINTENANCE_SQL = f"""{_SCHEDULE}
SELECT vehicle_id, vehicle_type, date, current_mileage, CAST(recommended_service_date AS DATE) AS recommended_service_date,
       miles_until_next_service AS prediction
FROM sched WHERE recommended_service_date <= DATE '{params.DEFAULT_AS_OF_DATE.isoformat()}' + 7"""

HOURS_CTE = f"""WITH {UNIQUE_TRIPS_CTE},
logs AS (SELECT driver_id, CAST(timezone('UTC', trip_start) AS DATE) AS log_date, min(trip_start) AS drive_start_time,
                max(trip_end) AS drive_end_time FROM t GROUP BY ALL),
h AS (SELECT *, (epoch_us(drive_end_time) - epoch_us(drive_start_time)) / 3.6e9 AS daily_drive_hours FROM logs),
w AS (SELECT *, lag(drive_end_time) OVER (PARTITION BY driver_id ORDER BY log_date) AS prev_drive_end,
             sum(daily_drive_hours) OVER (PARTITION BY driver_id ORDER BY log_date
                                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS weekly_drive_hours
      FROM h),
hos AS (SELECT driver_id, log_date, drive_start_time, drive_end_time, prev_drive_end, daily_drive_hours, weekly_drive_hours,
               CASE WHEN daily_drive_hours > 11 THEN 'daily_limit' WHEN weekly_drive_hours > 60 THEN 'weekly_limit'
                    WHEN (epoch_us(drive_start_time) - epoch_us(prev_drive_end)) / 3.6e9 < 10 THEN 'insufficient_rest'
               END AS violation FROM w)"""

HOURS_OF_SERVICE_SQL = f"{HOURS_CTE} SELECT * FROM hos"

WEIGHT_CTE = """wv AS (
    SELECT shipment_id, vehicle_type, weight, vehicle_max_weight, CAST(trunc(weight - vehicle_max_weight) AS BIGINT) AS excess_lb,
           'overweight by ' || CAST(CAST(trunc(weight - vehicle_max_weight) AS BIGINT) AS VARCHAR) || ' lb' AS weight_violation
    FROM clean WHERE weight > vehicle_max_weight)"""

WEIGHT_VIOLATIONS_SQL = f"{BASE}, {WEIGHT_CTE} SELECT * FROM wv"


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


_HAZMAT_RULES = " UNION ALL ".join(
    f"SELECT '{k}' AS class, {_list(v)} AS allowed_vehicles, {_list(r)} AS allowed_routes"
    for k, (v, r) in params.HAZMAT_RULES.items()
)
HAZMAT_CTE = f"""hz AS (
    SELECT c.shipment_id, c.hazmat_class, c.vehicle_type, c.route,
           CASE WHEN r.class IS NULL THEN NULL
                WHEN NOT coalesce(list_contains(r.allowed_vehicles, c.vehicle_type), false) THEN 'vehicle_not_allowed'
                WHEN NOT coalesce(list_contains(r.allowed_routes, c.route), false) THEN 'route_not_allowed' END
           AS hazmat_violation
    FROM clean c LEFT JOIN ({_HAZMAT_RULES}) r ON c.hazmat_class = r.class WHERE c.hazmat_class IS NOT NULL)"""

HAZMAT_VIOLATIONS_SQL = f"{BASE}, {HAZMAT_CTE} SELECT * FROM hz"

_TRADE_RULES = " UNION ALL ".join(
    f"SELECT '{o}' AS o, '{d}' AS d, {str(lic).lower()} AS lic, "
    f"{'NULL' if imp is None else repr(imp)} AS imp, CAST({_list(codes)} AS VARCHAR[]) AS codes"
    for (o, d), (lic, imp, codes) in params.TRADE_RULES.items()
)
TRADE_CTE = f"""tv AS (
    SELECT f.shipment_id, f.origin_country, f.destination_country, f.commodity_code,
           coalesce(r.lic, false) AND NOT coalesce(f.has_export_license, false) AS export_violation,
           coalesce(r.imp IS NOT NULL AND list_contains(r.codes, f.commodity_code), false) AS import_violation
    FROM features f LEFT JOIN ({_TRADE_RULES}) r ON f.origin_country = r.o AND f.destination_country = r.d
    WHERE f.origin_country IS NOT NULL AND f.destination_country IS NOT NULL AND f.origin_country <> f.destination_country)"""

TRADE_VIOLATIONS_SQL = f"{BASE}, {TRADE_CTE} SELECT * FROM tv"

COMPLIANCE_REPORT_SQL = f"""{HOURS_CTE}, {BASE.removeprefix('WITH ')}, {WEIGHT_CTE}, {HAZMAT_CTE}, {TRADE_CTE}
SELECT 'hours_of_service' AS area, violation, count(*) AS violation_count FROM hos WHERE violation IS NOT NULL GROUP BY violation
UNION ALL SELECT 'weight', weight_violation, count(*) FROM wv GROUP BY weight_violation
UNION ALL SELECT 'hazmat', hazmat_violation, count(*) FROM hz WHERE hazmat_violation IS NOT NULL GROUP BY hazmat_violation
UNION ALL SELECT 'export', 'export_violation', count(*) FILTER (WHERE export_violation) FROM tv
UNION ALL SELECT 'import', 'import_violation', count(*) FILTER (WHERE import_violation) FROM tv"""


CUSTOMER_SCORECARD_SQL = f"""{CBASE}, mine AS (SELECT shipment_id, customer_id FROM clean),
f AS (SELECT customer_id, count(*) AS n, avg(rating) AS rating, count(*) FILTER (WHERE complaint) AS complaints
      FROM feedback JOIN mine USING (shipment_id) GROUP BY 1),
i AS (SELECT customer_id, count(DISTINCT incident_id) AS n FROM incidents JOIN mine USING (shipment_id) GROUP BY 1),
a AS (SELECT customer_id, sum(claim_amount) AS amount FROM (SELECT DISTINCT ON (claim_id) * FROM claims) JOIN mine USING (shipment_id) GROUP BY 1),
k AS (SELECT customer_id, count(*) AS n FROM contracts WHERE DATE '2026-01-01' BETWEEN start_date AND end_date GROUP BY 1),
s AS (SELECT customer_id, count(*) AS shipment_count, coalesce(sum(revenue), 0.0) AS total_revenue,
             coalesce(sum(revenue - total_cost), 0.0) AS total_profit, avg(is_on_time) AS on_time_rate FROM costs GROUP BY 1)
SELECT s.*, coalesce(f.n, 0) AS response_count, f.rating AS avg_rating, coalesce(f.complaints, 0) AS complaint_count,
       coalesce(i.n, 0) AS incident_count, coalesce(a.amount, 0.0) AS claimed_amount, coalesce(k.n, 0) AS active_contracts
FROM s LEFT JOIN f USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN a USING (customer_id) LEFT JOIN k USING (customer_id)"""

# Every shipment against all contracts of its customer.
CONTRACT_STATEMENTS_SQL = f"""{BASE}, d AS (SELECT *, CAST(timezone('UTC', shipment_date) AS DATE) AS day FROM clean),
j AS (
    SELECT d.customer_id, c.contract_id, CAST(date_trunc('month', d.day) AS DATE) AS month, d.revenue, c.min_shipments
    FROM d LEFT JOIN contracts c ON c.customer_id = d.customer_id AND d.day BETWEEN c.start_date AND c.end_date
    QUALIFY row_number() OVER (PARTITION BY d.shipment_id ORDER BY c.start_date DESC, c.contract_id DESC) = 1),
m AS (SELECT customer_id, contract_id, month, count(*) AS shipment_count, coalesce(sum(revenue), 0.0) AS total_revenue, any_value(min_shipments) AS least
      FROM j GROUP BY 1, 2, 3)
SELECT customer_id, contract_id, month, shipment_count, total_revenue,
       CASE WHEN contract_id IS NOT NULL THEN CAST(sum(shipment_count) OVER w AS BIGINT) END AS shipments_to_date, least AS min_shipments,
       CASE WHEN contract_id IS NOT NULL THEN coalesce(sum(shipment_count) OVER w >= least, false) END AS met_minimum
FROM m WINDOW w AS (PARTITION BY customer_id, contract_id ORDER BY month)"""
