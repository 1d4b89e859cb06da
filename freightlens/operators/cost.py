"""Tariff costs, cost breakdowns, saving opportunities and cost distributions.

Tariff lookups are literal maps evaluated natively (no Python UDF), so pricing stays in
whole-stage codegen. Breakdowns are hash aggregates; recommendations are small projections
of those aggregates combined with ``unionByName``, never driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import params
from freightlens.functions.columns import lookup, pair_label
from freightlens.functions.frames import attach_row, join_small, rank_within
from freightlens.session import reuse

COST_COLUMNS = [
    "shipment_id", "service_level", "origin_city", "destination_city", "vehicle_type", "distance_miles",
    "weight_utilization", "volume_utilization", "delivery_delay_hours", "base_cost", "distance_cost",
    "weight_cost", "service_cost", "weather_cost", "total_cost",
]


def add_costs(features: DataFrame, tariff: params.Tariff = params.TARIFF) -> DataFrame:
    """Price each shipment: base + distance + weight above the free allowance + service + weather."""
    parts = {
        "base_cost": F.lit(float(tariff.base)),
        "distance_cost": F.col("distance_miles") * F.lit(tariff.per_mile),
        "weight_cost": F.greatest(F.col("weight") - F.lit(tariff.free_lb), F.lit(0.0)) * F.lit(tariff.per_lb),
        "service_cost": lookup("service_level", tariff.service, 0.0),
        "weather_cost": lookup(F.lower("weather_condition"), tariff.weather, 0.0),
    }
    with_parts = features.withColumns(parts)
    total = sum((F.col(c) for c in parts), F.lit(0.0))
    return with_parts.withColumn("total_cost", total)


def shipment_costs(features: DataFrame, tariff: params.Tariff = params.TARIFF) -> DataFrame:
    return add_costs(features, tariff).select(*COST_COLUMNS)


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def cost_by_service(costs: DataFrame) -> DataFrame:
    return (
        costs.groupBy("service_level")
        .agg(
            F.avg("total_cost").alias("avg_cost"),
            F.count(F.lit(1)).alias("shipment_count"),
            _sum0("total_cost").alias("total_cost"),
        )
        .orderBy(F.col("avg_cost").desc_nulls_last())
    )


def cost_by_route(costs: DataFrame) -> DataFrame:
    return (
        costs.groupBy("origin_city", "destination_city")
        .agg(
            F.avg("total_cost").alias("avg_cost"),
            F.avg("distance_miles").alias("avg_distance"),
            F.count(F.lit(1)).alias("shipment_count"),
            _sum0("total_cost").alias("total_cost"),
        )
        .orderBy(F.col("total_cost").desc(), F.col("origin_city").asc_nulls_first(),
                 F.col("destination_city").asc_nulls_first())
    )


def cost_by_vehicle(costs: DataFrame) -> DataFrame:
    return (
        costs.groupBy("vehicle_type")
        .agg(
            F.avg("total_cost").alias("avg_cost"),
            F.avg("weight_utilization").alias("avg_utilization"),
            F.count(F.lit(1)).alias("shipment_count"),
            _sum0("total_cost").alias("total_cost"),
        )
        .orderBy(F.col("avg_cost").desc_nulls_last())
    )


def _is_downgrade(max_delay_h: float = 2.0):
    return F.col("service_level").isin("Express", "Priority") & (F.col("delivery_delay_hours") < max_delay_h)


def _is_underused(threshold: float = 0.5):
    return (F.col("weight_utilization") < threshold) | (F.col("volume_utilization") < threshold)


def downgrade_candidates(costs: DataFrame) -> DataFrame:
    """Premium shipments delivered less than two hours late (or early): cheaper service would do."""
    return costs.filter(_is_downgrade()).select(
        "shipment_id", "service_level", "delivery_delay_hours", "service_cost", "total_cost"
    )


def underutilized_loads(costs: DataFrame) -> DataFrame:
    """Shipments whose vehicle runs less than half full by weight or by volume."""
    return costs.filter(_is_underused()).select(
        "shipment_id", "vehicle_type", "weight_utilization", "volume_utilization", "total_cost"
    )


def _savings_aggs():
    down, under = _is_downgrade(), _is_underused()
    savings = F.coalesce(F.sum(F.when(down, F.col("service_cost"))), F.lit(0.0)) + F.lit(
        params.CONSOLIDATION_SAVING
    ) * F.coalesce(F.sum(F.when(under, F.col("total_cost"))), F.lit(0.0))
    return savings, down, under


def cost_savings(costs: DataFrame) -> DataFrame:
    """What-if savings of downgrading early premium shipments and consolidating underused loads,
    all in one aggregate pass."""
    savings, down, under = _savings_aggs()
    current = _sum0("total_cost")
    return costs.agg(
        current.alias("current_total_cost"),
        savings.alias("potential_savings"),
        F.try_divide(F.lit(100.0) * savings, F.when(current != 0, current)).alias("savings_percentage"),
        F.count_if(down).alias("downgrade_count"),
        F.count_if(under).alias("underutilized_count"),
    )


def cost_report(costs: DataFrame) -> DataFrame:
    """Headline cost figures and the savings what-if, as one row from one aggregate."""
    savings, _, _ = _savings_aggs()
    total = F.sum("total_cost")
    return costs.agg(
        F.count(F.lit(1)).alias("shipment_count"),
        total.alias("total_cost"),
        F.avg("total_cost").alias("avg_cost"),
        F.sum("base_cost").alias("total_base_cost"),
        F.sum("distance_cost").alias("total_distance_cost"),
        F.sum("weight_cost").alias("total_weight_cost"),
        F.sum("service_cost").alias("total_service_cost"),
        F.sum("weather_cost").alias("total_weather_cost"),
        savings.alias("potential_savings"),
        F.try_divide(F.lit(100.0) * savings, F.when(F.coalesce(total, F.lit(0.0)) != 0, total)).alias(
            "savings_percentage"
        ),
    )


def cost_actions(costs: DataFrame, route_limit: int = 5, utilization_floor: float = 0.6) -> DataFrame:
    """Recommendations: downgrade premium services, fill underused vehicle types, review costly pairs.

    The three breakdowns read one checkpointed projection of the costs instead of each
    re-scanning and re-cleaning the shipments.
    """
    costs = reuse(costs.select("service_level", "vehicle_type", "origin_city", "destination_city",
                               "distance_miles", "weight_utilization", "total_cost"))
    by_service = cost_by_service(costs)
    cheapest = by_service.agg(F.min("avg_cost").alias("_cheapest"))
    service = (
        by_service.filter(F.col("service_level").isin("Express", "Priority"))
        .transform(lambda d: attach_row(d, cheapest))
        .select(
            F.lit("service_level").alias("type"),
            F.col("service_level").alias("subject"),
            (F.col("avg_cost") - F.col("_cheapest")).alias("impact_value"),
            F.col("shipment_count").alias("affected_shipments"),
            F.format_string("Move eligible %s shipments to a cheaper service level", "service_level").alias("action"),
        )
    )
    vehicle = cost_by_vehicle(costs).filter(F.col("avg_utilization") < utilization_floor).select(
        F.lit("vehicle_utilization").alias("type"),
        F.col("vehicle_type").alias("subject"),
        F.col("avg_utilization").alias("impact_value"),
        F.col("shipment_count").alias("affected_shipments"),
        F.concat(F.lit("Consolidate loads on "), F.coalesce("vehicle_type", F.lit("unknown")),
                 F.lit(" vehicles to raise utilization")).alias("action"),
    )
    routes = cost_by_route(costs).limit(route_limit).select(
        F.lit("route_optimization").alias("type"),
        pair_label("origin_city", "destination_city").alias("subject"),
        F.col("avg_cost").alias("impact_value"),
        F.col("shipment_count").alias("affected_shipments"),
        F.concat(F.lit("Review routing and carriers between "),
                 pair_label("origin_city", "destination_city")).alias("action"),
    )
    return service.unionByName(vehicle).unionByName(routes)


def cost_distribution(costs: DataFrame) -> DataFrame:
    """Exact box-plot statistics of total_cost per service level, quartiles interpolated linearly.

    There are few levels, so no task may hold a whole one: the costs of a level are ordered in
    ranges that many tasks share, and the quartiles are read at their positions.
    """
    valued = reuse(costs.filter(F.col("total_cost").isNotNull()).select(F.struct("service_level").alias("level"), "total_cost"))
    ranked = rank_within(valued, ["level"], F.col("total_cost"), "position")
    sizes = valued.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"), F.min("total_cost").alias("min_cost"), F.max("total_cost").alias("max_cost")
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}

    def cost_at(place: Column) -> Column:
        return F.max(F.when(F.col("position") == place, F.col("total_cost")))

    places = {name: (F.col("n") - 1) * share for name, share in quartiles.items()}
    around = join_small(ranked, sizes, ["level"], "inner").groupBy("level", "n", "min_cost", "max_cost").agg(
        *[cost_at(F.floor(place)).alias(f"{name}_below") for name, place in places.items()],
        *[cost_at(F.ceil(place)).alias(f"{name}_above") for name, place in places.items()],
    )
    q = reuse(around.select(
        "level.service_level", "n", "min_cost", "max_cost",
        *[(F.col(f"{name}_below") + (F.col(f"{name}_above") - F.col(f"{name}_below")) * (place - F.floor(place))).alias(name)
          for name, place in places.items()],
    ).withColumn("iqr", F.col("q3") - F.col("q1")))
    fences = q.select(
        F.col("service_level").alias("_lvl"),
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"),
    )
    flagged = valued.select("level.service_level", "total_cost").join(F.broadcast(fences), F.col("service_level").eqNullSafe(F.col("_lvl")))
    whiskers = flagged.groupBy("_lvl").agg(
        F.min(F.when(F.col("total_cost") >= F.col("_lo"), F.col("total_cost"))).alias("lower_whisker"),
        F.max(F.when(F.col("total_cost") <= F.col("_hi"), F.col("total_cost"))).alias("upper_whisker"),
        F.count_if((F.col("total_cost") < F.col("_lo")) | (F.col("total_cost") > F.col("_hi"))).alias(
            "outlier_count"
        ),
    )
    return q.join(whiskers, q["service_level"].eqNullSafe(whiskers["_lvl"])).select(
        "service_level", "n", "min_cost", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        "outlier_count", "max_cost",
    )


def cost_quantiles_approx(costs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate cost percentiles per service level in bounded memory (Greenwald-Khanna sketch)."""
    ps = [0.25, 0.5, 0.75, 0.9, 0.99]
    return (
        costs.filter(F.col("total_cost").isNotNull())
        .groupBy("service_level")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("total_cost", ps, accuracy).alias("_q"))
        .select(
            "service_level", "n",
            *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)],
        )
    )

