"""Cleaning and enrichment of raw shipment records.

``clean_shipments`` collapses repeats and late corrections to one row per shipment;
``add_features`` derives the per-shipment columns almost every report uses; ``route_context``
attaches city-pair statistics without a window over the pair (a hot pair would otherwise land
in one task): the pairs are aggregated with map-side combine and joined back, leaving the join
strategy (broadcast when the pair table is small, skew-split sort-merge otherwise) to AQE.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens import params
from freightlens.functions.columns import hours_between, instant, safe_div
from freightlens.session import reuse, sized
from freightlens.sources.schemas import SHIPMENTS

SHIPMENT_COLUMNS = [f.name for f in SHIPMENTS.fields]

FEATURE_COLUMNS = [
    "origin_city", "origin_state", "origin_country", "destination_city", "destination_state",
    "destination_country", "transit_time_hours", "is_express", "is_priority", "is_standard",
    "shipment_year", "shipment_month", "shipment_day", "shipment_day_of_week", "shipment_hour",
    "distance_bin", "is_on_time", "delivery_delay_hours", "volume_cubic_feet", "weight_utilization",
    "volume_utilization",
]

ROUTE_CONTEXT_COLUMNS = ["total_shipments_route", "avg_weight_route", "avg_transit_time_route"]


def clean_shipments(shipments: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """One row per shipment_id with missing basics filled.

    Among records of one id the latest ship date wins, then the latest delivery date, then the
    largest weight (NULL lowest). Records still tied are repeats of one record, so any of them
    may be kept; ordering by nothing else keeps the scan pruned to the columns a query uses
    (ordering by every column would force all 36 to be read). The filter on ``row_number() = 1`` lets Spark insert a
    per-partition group limit before the shuffle on shipment_id, so repeats are dropped map-side.
    """
    latest_first = Window.partitionBy("shipment_id").orderBy(
        F.col("shipment_date").desc_nulls_last(),
        F.col("delivery_date").desc_nulls_last(),
        F.col("weight").desc_nulls_last(),
    )
    return (
        shipments.withColumn("_pick", F.row_number().over(latest_first))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
        .withColumns(
            {
                "weight": F.coalesce(F.col("weight"), F.lit(0.0)),
                "dimensions": F.coalesce(F.col("dimensions"), F.lit("0x0x0")),
                "customer_id": F.coalesce(F.col("customer_id"), F.lit("UNKNOWN")),
                "shipment_date": F.coalesce(F.col("shipment_date"), instant(as_of)),
            }
        )
    )


def _address_part(address: str, i: int) -> Column:
    return F.trim(F.get(F.split(F.col(address), ","), i))


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def add_features(clean: DataFrame) -> DataFrame:
    """Add parsed addresses, transit time, service flags, calendar parts, distance band,
    punctuality and load utilization to cleaned shipments (all native expressions)."""
    ship = F.col("shipment_date")
    volume = F.col("length") * F.col("width") * F.col("height") / F.lit(1728.0)
    dist = F.col("distance_miles")
    return clean.withColumns(
        {
            "origin_city": _address_part("origin_address", 0),
            "origin_state": _address_part("origin_address", 1),
            "origin_country": _address_part("origin_address", 2),
            "destination_city": _address_part("destination_address", 0),
            "destination_state": _address_part("destination_address", 1),
            "destination_country": _address_part("destination_address", 2),
            "transit_time_hours": hours_between("delivery_date", "shipment_date"),
            "is_express": _flag(F.col("service_level").contains("Express")),
            "is_priority": _flag(F.col("service_level").contains("Priority")),
            "is_standard": _flag(F.col("service_level").contains("Standard")),
            "shipment_year": F.year(ship),
            "shipment_month": F.month(ship),
            "shipment_day": F.dayofmonth(ship),
            "shipment_day_of_week": F.dayofweek(ship),
            "shipment_hour": F.hour(ship),
            "distance_bin": F.when(dist < 100, "Local")
            .when(dist < 500, "Regional")
            .when(dist < 1000, "National")
            .otherwise("International"),
            "is_on_time": _flag(F.col("delivery_date") <= F.col("promised_delivery_date")),
            "delivery_delay_hours": hours_between("delivery_date", "promised_delivery_date"),
            "volume_cubic_feet": volume,
            "weight_utilization": safe_div("weight", "vehicle_max_weight"),
            "volume_utilization": safe_div(volume, F.col("vehicle_max_volume")),
        }
    )


def shipment_features(shipments: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The derived columns of each cleaned shipment, keyed by shipment_id."""
    return add_features(clean_shipments(shipments, as_of)).select("shipment_id", *FEATURE_COLUMNS)


def enriched(shipments: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """Cleaned shipments with every feature column; the common input of the reports."""
    return add_features(clean_shipments(shipments, as_of))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left",
                   small_right: bool = False) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the right side's key columns are dropped.

    With ``small_right`` the right side is an aggregate whose keys may be hot on the left; it is joined as in
    ``frames.join_small``.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    if small_right:
        renamed = sized(renamed)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def add_route_context(features: DataFrame) -> DataFrame:
    """Attach each city pair's shipment count, mean weight and mean transit time to its rows.

    NULL cities form pairs of their own. The pair statistics are a pre-aggregated table joined
    back null-safely, so a pair holding a large share of all shipments is still aggregated in
    parallel, and the join broadcasts the pair table when its size allows.
    """
    pairs = features.groupBy("origin_city", "destination_city").agg(
        F.count(F.lit(1)).alias("total_shipments_route"),
        F.avg("weight").alias("avg_weight_route"),
        F.avg("transit_time_hours").alias("avg_transit_time_route"),
    )
    return null_safe_join(features, pairs, ["origin_city", "destination_city"], small_right=True)


def route_context(shipments: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    return add_route_context(enriched(shipments, as_of)).select(
        "shipment_id", "origin_city", "destination_city", *ROUTE_CONTEXT_COLUMNS
    )


def enrich_shipments(shipments: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    """The stored enriched table: cleaned columns, features and route context."""
    return add_route_context(enriched(shipments, as_of)).select(
        *SHIPMENT_COLUMNS, *FEATURE_COLUMNS, *ROUTE_CONTEXT_COLUMNS
    )


def attach_weather(features: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach the day's reported weather at the origin city, falling back to the shipment's own.

    Adds ``weather_day`` (UTC ship date) and ``weather_source``; replaces ``weather_condition``.

    Weather reports are first reduced to one value per (city key, day): the alphabetically
    first normalized condition. That reduction is an aggregate, so repeated reports can never
    multiply shipments, and the join is a plain equi-join on (city key, day).
    """
    reports = (
        weather.select(
            F.lower(F.trim("city")).alias("_w_city"),
            F.col("date").alias("_w_day"),
            F.lower(F.trim("weather_condition")).alias("_w_cond"),
        )
        .groupBy("_w_city", "_w_day")
        .agg(F.min("_w_cond").alias("_w_cond"))
    )
    keyed = features.withColumns(
        {"weather_day": F.to_date("shipment_date"), "_s_city": F.lower(F.trim("origin_city"))}
    )
    joined = keyed.join(
        reports,
        (keyed["_s_city"] == reports["_w_city"]) & (keyed["weather_day"] == reports["_w_day"]),
        "left",
    )
    return joined.withColumns(
        {
            "weather_source": F.when(F.col("_w_cond").isNotNull(), "weather").otherwise("shipment"),
            "weather_condition": F.coalesce(F.col("_w_cond"), F.col("weather_condition")),
        }
    ).drop("_s_city", "_w_city", "_w_day", "_w_cond")


def weather_join(shipments: DataFrame, weather: DataFrame, as_of: datetime = params.DEFAULT_AS_OF) -> DataFrame:
    return attach_weather(enriched(shipments, as_of), weather).select(
        "shipment_id", "origin_city", F.col("weather_day").alias("shipment_day"), "weather_condition",
        "weather_source",
    )


def address_book(clean: DataFrame) -> DataFrame:
    """One place for every spelling of an address, with how often each spelling is used.

    Parts of an address compare without regard to case and spaces. The last three parts name the place, which is written
    the way that most of its full addresses are. An address that lacks its country, or state and country, belongs to
    the only place that it can mean, if there is just one. Spellings are counted first, so all joins are among them.
    """
    named = clean.select(F.explode(F.array("origin_address", "destination_address")).alias("address"))
    used = named.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("use_count"))
    tidy = F.filter(F.transform(F.split("address", ","), lambda p: F.trim(F.regexp_replace(p, " +", " "))), lambda p: p != "")
    parts = used.withColumn("parts", tidy).withColumn("parts", F.slice("parts", F.greatest(F.size("parts") - 2, F.lit(1)), 3))
    # Upper case first: some letters have two lower-case forms.
    keyed = reuse(parts.withColumn("key", F.transform("parts", lambda p: F.lower(F.upper(p)))))
    spelled = keyed.filter(F.size("key") == 3).groupBy("key", F.array_join("parts", ", ").alias("place")).agg(F.sum("use_count").alias("n"))
    places = spelled.groupBy("key").agg(F.min(F.struct(-F.col("n"), "place")).getField("place").alias("place"))
    meant = places.select(F.explode(F.transform(F.array(*map(F.lit, (1, 2, 3))), lambda n: F.slice("key", F.lit(1), n))).alias("key"), "place")
    only = meant.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.first("place").alias("place")).filter(F.col("n") == 1).drop("n")
    return keyed.join(only, "key", "left").select("address", "place", "use_count")
