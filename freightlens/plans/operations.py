"""Jobs for drivers, fuel, maintenance, compliance, tracking, demand, inventory, risk and the network.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators import compliance, demand, fleet, loads, network, risk, tracking
from freightlens.plans.common import clean, features, table
from freightlens.session import reuse, stored_path
from freightlens.sources import io


def driver_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_safety(table(spark, data_dir, "trips"))


def driver_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_efficiency(table(spark, data_dir, "trips"))


def driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_ranking(table(spark, data_dir, "trips"))


def driver_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_training(fleet.driver_ranking(table(spark, data_dir, "trips")))


def fuel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fuel_metrics(table(spark, data_dir, "trips"))


def fuel_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fuel_factors(fleet.fuel_metrics(table(spark, data_dir, "trips")))


def vehicle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.vehicle_usage(table(spark, data_dir, "vehicle_readings")).select(*fleet.VEHICLE_USAGE_COLUMNS)


def maintenance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next service date per reading; the miles-remaining estimate is the reading's own figure."""
    usage = fleet.vehicle_usage(table(spark, data_dir, "vehicle_readings"))
    return fleet.maintenance_schedule(usage.withColumn("prediction", F.col("miles_until_next_service")))


def urgent_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.urgent_maintenance(maintenance_schedule(spark, data_dir))


def hours_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.hours_of_service(table(spark, data_dir, "trips"))


def weight_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.weight_violations(clean(spark, data_dir))


def hazmat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.hazmat_violations(clean(spark, data_dir), compliance.default_hazmat_rules(spark))


def trade_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.trade_violations(features(spark, data_dir), compliance.default_trade_rules(spark))


def compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach counts by area; the weight, hazmat and trade checks share one checkpointed projection."""
    f = reuse(features(spark, data_dir).select(
        "shipment_id", "vehicle_type", "weight", "vehicle_max_weight", "hazmat_class", "route",
        "origin_country", "destination_country", "commodity_code", "has_export_license",
    ))
    return compliance.compliance_report(
        fleet.hours_of_service(table(spark, data_dir, "trips")),
        compliance.weight_violations(f),
        compliance.hazmat_violations(f, compliance.default_hazmat_rules(spark)),
        compliance.trade_violations(f, compliance.default_trade_rules(spark)),
    )


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.tracking_timeline(table(spark, data_dir, "tracking_events"))


def tracking_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timeline(spark, data_dir).select(*tracking.TIMELINE_COLUMNS)


def tracking_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.tracking_stalls(_timeline(spark, data_dir))


def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.status_regressions(_timeline(spark, data_dir))


def illegal_moves(spark: SparkSession, data_dir: str, rules: DataFrame | None = None, include_first: bool = False) -> DataFrame:
    """Scans whose move isn't among the ``rules`` (from_location, to_location, status).

    Without rules the facility network's default applies (see ``tracking.illegal_moves_in_network``). A package's first
    scan has no previous place; ``include_first`` reports it too.
    """
    scans = _timeline(spark, data_dir)
    if rules is not None:
        return tracking.illegal_moves(scans, rules, include_first)
    return tracking.illegal_moves_in_network(scans, table(spark, data_dir, "facilities"), include_first)


def delivery_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.delivery_eta(table(spark, data_dir, "tracking_events")).select(*tracking.ETA_COLUMNS)


def active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.active_shipments(tracking.delivery_eta(table(spark, data_dir, "tracking_events")))


def tracking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.tracking_messages(
        tracking.delivery_eta(table(spark, data_dir, "tracking_events")), clean(spark, data_dir)
    )


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_demand(clean(spark, data_dir))


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_lags(demand.daily_demand(clean(spark, data_dir)))


def demand_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_horizon(demand.daily_demand(clean(spark, data_dir)))


def inventory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.inventory_usage(table(spark, data_dir, "inventory"))


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders from a recent-usage forecast (mean usage over each pair's latest 7 dates)."""
    inv = table(spark, data_dir, "inventory")
    return demand.replenishment_orders(inv, demand.recent_usage_forecast(inv))


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_factors(clean(spark, data_dir))


def incident_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.incident_trends(table(spark, data_dir, "incidents"))


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.incident_report(table(spark, data_dir, "incidents"))


def incident_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.incident_training_set(clean(spark, data_dir), table(spark, data_dir, "incidents"))


def claim_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.claim_patterns(table(spark, data_dir, "claims"))


def lane_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.lane_flows(clean(spark, data_dir))


def stop_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep order of stops, using each stop's destination city as its zone."""
    f = features(spark, data_dir)
    return network.stop_sequence(f.withColumn("zone", F.col("destination_city")))


def vehicle_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle class and count per zone, using destination cities as zones."""
    f = features(spark, data_dir)
    return network.vehicle_allocation(f.withColumn("zone", F.col("destination_city")))


def nearest_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest hub facility to each shipment's origin."""
    hubs = network.hubs_from_facilities(table(spark, data_dir, "facilities"))
    return network.nearest_hub(clean(spark, data_dir), hubs).select("shipment_id", "nearest_hub_id", "distance_to_hub")


def _hub_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    hubs = network.hubs_from_facilities(table(spark, data_dir, "facilities"))
    return network.hub_savings(network.nearest_hub(clean(spark, data_dir), hubs))


def hub_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hub_savings(spark, data_dir)


def hub_recommendations(spark: SparkSession, data_dir: str, min_savings: float = 100000.0) -> DataFrame:
    return network.hub_recommendations(_hub_savings(spark, data_dir), min_savings)


def delivery_reconciliation(spark: SparkSession, data_dir: str, max_gap_hours: float = 1.0) -> DataFrame:
    """Deliveries in the order system against delivery scans, with every disagreement named."""
    return tracking.delivery_reconciliation(clean(spark, data_dir), table(spark, data_dir, "tracking_events"), max_gap_hours)


def facility_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, departures and packages left behind per facility and day."""
    return tracking.facility_backlog(table(spark, data_dir, "tracking_events"))


def delay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each late shipment lost its time."""
    return tracking.delay_breakdown(features(spark, data_dir), table(spark, data_dir, "tracking_events"))


def tracking_load(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Nightly load of package scans: good ones stored by month, faulty ones set aside in a table of their own.

    Returns the rows of both stored tables. A rerun replaces both.
    """
    events, shipments, facilities = (table(spark, data_dir, name) for name in ("tracking_events", "shipments", "facilities"))
    checked = reuse(tracking.checked_scans(events, shipments, facilities))
    path = output_path or stored_path(spark, "tracking")
    io.replace_table(checked.filter(F.col("problem").isNull()).drop("problem"), f"{path}/scans", "scan_month")
    io.replace_table(checked.filter(F.col("problem").isNotNull()), f"{path}/quarantine")
    both = spark.read.parquet(f"{path}/scans").unionByName(spark.read.parquet(f"{path}/quarantine"), allowMissingColumns=True)
    return both.select(*checked.columns)


def hub_savings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and cost saved, or lost, per origin region by the way through the nearest hub."""
    hubs = network.hubs_from_facilities(table(spark, data_dir, "facilities"))
    return network.hub_savings_by_region(network.nearest_hub(clean(spark, data_dir), hubs))


def trip_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with its vehicle's last service reading before it set out."""
    return fleet.trip_readiness(table(spark, data_dir, "trips"), table(spark, data_dir, "vehicle_readings"))


def network_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest way between any two facilities by past scans, and the time of the direct leg."""
    return network.network_paths(_timeline(spark, data_dir))


def load_plan(spark: SparkSession, data_dir: str, max_weight: float = 2000.0, max_volume: float = 500.0) -> DataFrame:
    """Which shipments of a day and lane share a vehicle (by default a small van)."""
    return loads.load_plan(features(spark, data_dir), max_weight, max_volume)
