"""Drivers, fuel, vehicle usage and maintenance schedules from telematics and readings.

Telematics rows can be replayed; replays are removed by key before any aggregate. Per-driver
and per-vehicle windows are keyed by one driver or vehicle, whose history is bounded by time
(a driver logs at most a few trips a day; a vehicle reports once per day), so no window
partition grows with the fleet.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens import params
from freightlens.functions.columns import safe_div
from freightlens.functions.frames import rank_within
from freightlens.session import reuse


def unique_trips(trips: DataFrame) -> DataFrame:
    """Trips with replayed rows removed (rows equal in trip_id are copies)."""
    return trips.dropDuplicates(["trip_id"])


def driver_safety(trips: DataFrame) -> DataFrame:
    return unique_trips(trips).groupBy("driver_id").agg(
        F.avg("hard_brakes").alias("avg_hard_brakes"),
        F.avg("hard_accels").alias("avg_hard_accels"),
        F.avg("speeding_events").alias("avg_speeding_events"),
        F.avg("mpg").alias("avg_mpg"),
        F.count(F.lit(1)).alias("trips_count"),
    )


def driver_efficiency(trips: DataFrame) -> DataFrame:
    return unique_trips(trips).groupBy("driver_id").agg(
        F.avg("route_efficiency").alias("avg_route_efficiency"),
        F.avg("idle_time").alias("avg_idle_time"),
        F.avg("delivery_time_vs_estimate").alias("avg_time_vs_estimate"),
    )


def driver_ranking(trips: DataFrame) -> DataFrame:
    """Safety, efficiency and composite scores, ranked with gaps for ties.

    Both profiles come from one aggregate per driver, which is checkpointed once. The rank over
    all drivers uses ``rank_within`` (quantile ranges, ranks within a range plus the sizes of
    the higher-scoring ranges) instead of one window over every driver in a single task.
    """
    t = unique_trips(trips)
    prof = t.groupBy("driver_id").agg(
        F.avg("hard_brakes").alias("b"), F.avg("hard_accels").alias("a"), F.avg("speeding_events").alias("s"),
        F.avg("route_efficiency").alias("e"), F.avg("idle_time").alias("i"),
        F.avg("delivery_time_vs_estimate").alias("v"),
    )
    safety = 0.4 * (1 - F.col("b") / 10) + 0.3 * (1 - F.col("a") / 10) + 0.3 * (1 - F.col("s") / 5)
    efficiency = 0.5 * F.col("e") + 0.3 * (1 - F.col("i") / 60) + 0.2 * (1 - F.col("v") / 60)
    scored = prof.select(
        "driver_id",
        safety.alias("safety_score"),
        efficiency.alias("efficiency_score"),
    ).withColumn("composite_score", 0.6 * F.col("safety_score") + 0.4 * F.col("efficiency_score"))
    scored = reuse(scored)
    return rank_within(scored, [], -F.round("composite_score", 9), "rank", method="rank").select(
        "driver_id", "safety_score", "efficiency_score", "composite_score", "rank"
    )


def driver_training(ranked: DataFrame, safety_threshold: float = 0.7, efficiency_threshold: float = 0.7) -> DataFrame:
    needs = (F.col("safety_score") < safety_threshold) | (F.col("efficiency_score") < efficiency_threshold)
    return ranked.filter(needs).select("driver_id", "safety_score", "efficiency_score", "composite_score").orderBy(
        F.col("composite_score").asc_nulls_first()
    )


def fuel_metrics(trips: DataFrame) -> DataFrame:
    return unique_trips(trips).select(
        "trip_id", "driver_id", "vehicle_type", "route_type",
        safe_div("miles", "fuel_used").alias("computed_mpg"),
        (F.col("fuel_used") * F.col("fuel_price_per_gallon")).alias("fuel_cost"),
    )


def fuel_factors(metrics: DataFrame) -> DataFrame:
    return (
        metrics.groupBy("vehicle_type", "route_type", "driver_id")
        .agg(F.avg("computed_mpg").alias("avg_mpg"), F.stddev_samp("computed_mpg").alias("mpg_stddev"),
             F.count(F.lit(1)).alias("trip_count"))
        .withColumn("mpg_stddev", F.when(~F.isnan("mpg_stddev"), F.col("mpg_stddev")))
        .orderBy(F.col("avg_mpg").desc_nulls_last())
    )


def unique_readings(readings: DataFrame) -> DataFrame:
    return readings.dropDuplicates()


def vehicle_usage(readings: DataFrame) -> DataFrame:
    """Miles and days since each vehicle's previous reading, and daily mileage between them."""
    w = Window.partitionBy("vehicle_id").orderBy(F.col("date").asc(), F.col("odometer").asc_nulls_first())
    r = unique_readings(readings)
    miles = F.col("odometer") - F.lag("odometer").over(w)
    days = F.datediff(F.col("date"), F.lag("date").over(w))
    return r.withColumns(
        {"miles_since_last_maintenance": miles, "days_since_last_maintenance": days}
    ).withColumn(
        "avg_daily_mileage", safe_div("miles_since_last_maintenance", F.col("days_since_last_maintenance").cast("double"))
    )


VEHICLE_USAGE_COLUMNS = [
    "vehicle_id", "vehicle_type", "date", "odometer", "current_mileage", "miles_since_last_maintenance",
    "days_since_last_maintenance", "avg_daily_mileage",
]


def maintenance_schedule(usage_with_prediction: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Recommended service date = reading date + trunc(predicted miles / daily mileage) days."""
    days = F.try_divide(F.col(prediction_col), F.col("avg_daily_mileage"))
    whole = F.when(F.abs(days) <= 36500, days.cast("int"))
    return usage_with_prediction.withColumn("recommended_service_date", F.date_add(F.col("date"), whole)).select(
        "vehicle_id", "vehicle_type", "date", "current_mileage", "last_service_date", "recommended_service_date",
        F.col(prediction_col).alias("prediction"), "avg_daily_mileage",
    )


def urgent_maintenance(schedule: DataFrame, as_of: date = params.DEFAULT_AS_OF_DATE, threshold_days: int = 7) -> DataFrame:
    due_by = F.date_add(F.lit(as_of), threshold_days)
    return (
        schedule.filter(F.col("recommended_service_date") <= due_by)
        .select("vehicle_id", "vehicle_type", "date", "current_mileage", "recommended_service_date", "prediction")
        .orderBy("recommended_service_date")
    )


def driver_day_logs(trips: DataFrame) -> DataFrame:
    """One duty log per driver and UTC day: first start and last non-NULL end."""
    return (
        unique_trips(trips)
        .groupBy("driver_id", F.to_date("trip_start").alias("log_date"))
        .agg(F.min("trip_start").alias("drive_start_time"), F.max("trip_end").alias("drive_end_time"))
    )


def hours_of_service(trips: DataFrame) -> DataFrame:
    """Daily and 7-day driving hours and rest between duty days against the legal limits."""
    logs = driver_day_logs(trips).withColumn(
        "daily_drive_hours",
        (F.unix_micros("drive_end_time") - F.unix_micros("drive_start_time")) / F.lit(3.6e9),
    )
    by_day = Window.partitionBy("driver_id").orderBy("log_date")
    week = Window.partitionBy("driver_id").orderBy(F.unix_date("log_date")).rangeBetween(-6, 0)
    out = logs.withColumns(
        {
            "prev_drive_end": F.lag("drive_end_time").over(by_day),
            "weekly_drive_hours": F.sum("daily_drive_hours").over(week),
        }
    )
    rest_h = (F.unix_micros("drive_start_time") - F.unix_micros("prev_drive_end")) / F.lit(3.6e9)
    violation = (
        F.when(F.col("daily_drive_hours") > params.DAILY_DRIVE_LIMIT_H, "daily_limit")
        .when(F.col("weekly_drive_hours") > params.WEEKLY_DRIVE_LIMIT_H, "weekly_limit")
        .when(rest_h < params.MIN_REST_H, "insufficient_rest")
    )
    return out.withColumn("violation", violation).select(
        "driver_id", "log_date", "drive_start_time", "drive_end_time", "prev_drive_end", "daily_drive_hours",
        "weekly_drive_hours", "violation",
    )


def trip_readiness(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Each trip with its vehicle's last service reading from an earlier day, and whether maintenance fell due on the way.

    Trips and readings of a vehicle are put in one line by day, trips first, and each trip looks back at the last
    reading. So no trip is compared with more than one reading.
    """
    # Of several readings on a day the highest mileage counts, then the least distance to the next service.
    daily = readings.groupBy("vehicle_id", F.col("date").alias("day")).agg(
        F.max(F.struct("current_mileage", (-F.col("miles_until_next_service")).alias("due"))).alias("r"))
    noted = daily.select("vehicle_id", "day", F.struct(F.col("day").alias("date"), (-F.col("r.due")).alias("miles")).alias("reading"))
    begun = trips.select("trip_id", "vehicle_id", "trip_start", "miles", F.to_date("trip_start").alias("day")).distinct()
    line = Window.partitionBy("vehicle_id").orderBy("day", F.col("trip_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = begun.unionByName(noted, allowMissingColumns=True).withColumn("reading", F.last("reading", ignorenulls=True).over(line))
    return both.filter(F.col("trip_id").isNotNull()).select(
        "trip_id", "vehicle_id", "trip_start", F.col("reading.date").alias("reading_date"),
        F.date_diff("day", "reading.date").alias("reading_age_days"), F.col("reading.miles").alias("miles_until_next_service"),
        (F.col("reading.miles") < F.col("miles")).alias("service_due"),
    )
