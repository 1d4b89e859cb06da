"""Declared schemas of the input tables, in stored column order."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, DT, I, L, B = (
    T.StringType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
)


def _struct(fields: list[tuple[str, T.DataType]], required: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


SHIPMENTS = _struct(
    [
        ("shipment_id", S), ("customer_id", S), ("service_level", S), ("weight", D), ("dimensions", S),
        ("origin_address", S), ("destination_address", S), ("shipment_date", TS), ("delivery_date", TS),
        ("promised_delivery_date", TS), ("distance_miles", D), ("vehicle_type", S), ("vehicle_max_weight", D),
        ("vehicle_max_volume", D), ("length", D), ("width", D), ("height", D), ("weather_condition", S),
        ("destination_lat", D), ("destination_lon", D), ("declared_value", D), ("fragile", B),
        ("hazmat_class", S), ("revenue", D), ("cost", D), ("origin_region", S), ("destination_region", S),
        ("origin_lat", D), ("origin_lon", D), ("route_id", S), ("route", S), ("price", D),
        ("current_price", D), ("commodity_code", S), ("has_export_license", B), ("had_incident", I),
    ],
    required=("shipment_id",),
)

TRACKING_EVENTS = _struct(
    [
        ("event_id", L), ("shipment_id", S), ("event_timestamp", TS), ("status", S), ("location_id", S),
        ("promised_delivery_hours", D), ("elapsed_hours", D), ("promised_delivery_time", TS),
    ]
)

STATUS_EVENTS = _struct(
    [("kafka_partition", I), ("kafka_offset", L), ("ingest_time", TS), ("record_key", S), ("payload", S)]
)

WEATHER = _struct(
    [("city", S), ("date", DT), ("weather_condition", S), ("temperature_c", D), ("precipitation_mm", D)]
)

FACILITIES = _struct(
    [
        ("facility_id", S), ("facility_name", S), ("facility_type", S), ("city", S), ("region", S),
        ("facility_lat", D), ("facility_lon", D), ("dock_doors", I), ("opened_date", DT),
    ]
)

CONTRACTS = _struct(
    [
        ("contract_id", S), ("customer_id", S), ("min_shipments", I), ("target_discount", D),
        ("preferred_service", S), ("start_date", DT), ("end_date", DT), ("terms", S),
    ]
)

FEEDBACK = _struct(
    [
        ("response_id", L), ("shipment_id", S), ("service_level", S), ("rating", D),
        ("delivery_time_vs_expected", D), ("complaint", B), ("is_damaged", I), ("contact_count", I),
        ("responded_at", TS), ("comment", S),
    ]
)

INCIDENTS = _struct(
    [
        ("incident_id", L), ("shipment_id", S), ("incident_type", S), ("region", S), ("origin_region", S),
        ("destination_region", S), ("severity", D), ("cost", D), ("reported_at", TS),
    ]
)

CLAIMS = _struct(
    [
        ("claim_id", S), ("shipment_id", S), ("route_id", S), ("claim_type", S), ("root_cause", S),
        ("claim_amount", D), ("filed_at", TS), ("status", S),
    ]
)

TRIPS = _struct(
    [
        ("trip_id", L), ("driver_id", S), ("vehicle_id", S), ("vehicle_type", S), ("route_type", S),
        ("depot_id", S), ("trip_start", TS), ("trip_end", TS), ("miles", D), ("fuel_used", D),
        ("fuel_price_per_gallon", D), ("total_weight", D), ("avg_speed", D), ("route_elevation_change", D),
        ("hard_brakes", I), ("hard_accels", I), ("speeding_events", I), ("mpg", D), ("route_efficiency", D),
        ("idle_time", D), ("delivery_time_vs_estimate", D),
    ]
)

VEHICLE_READINGS = _struct(
    [
        ("vehicle_id", S), ("vehicle_type", S), ("date", DT), ("odometer", D), ("current_mileage", D),
        ("days_since_last_service", I), ("vehicle_age", D), ("last_service_type", S),
        ("last_service_date", DT), ("miles_until_next_service", D),
    ]
)

INVENTORY = _struct(
    [
        ("product_id", S), ("warehouse_id", S), ("date", DT), ("day_of_week", I), ("daily_usage", D),
        ("on_hand_quantity", D),
    ]
)

TABLES: dict[str, T.StructType] = {
    "shipments": SHIPMENTS,
    "tracking_events": TRACKING_EVENTS,
    "status_events": STATUS_EVENTS,
    "weather": WEATHER,
    "facilities": FACILITIES,
    "contracts": CONTRACTS,
    "feedback": FEEDBACK,
    "incidents": INCIDENTS,
    "claims": CLAIMS,
    "trips": TRIPS,
    "vehicle_readings": VEHICLE_READINGS,
    "inventory": INVENTORY,
}

# Schema of a vehicle status message carried in status_events.payload.
STATUS_PAYLOAD = _struct(
    [("vehicle_id", S), ("service_level_id", S), ("current_status_time", S), ("expected_status_time", S)]
)

# The KPI dashboard store: one row per service level and finished window.
DASHBOARD = _struct(
    [
        ("timestamp", TS), ("service_level", S), ("on_time_percentage", D), ("baseline_on_time", D),
        ("avg_delay", D), ("baseline_avg_delay", D), ("delayed_count", I), ("total_shipments", I),
    ]
)


def simple_type_name(dt: T.DataType) -> str:
    """Short SQL-style type name, e.g. ``double`` or ``array<string>``."""
    return dt.simpleString()
