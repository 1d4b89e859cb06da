"""Workforce planning: who carries the load, how many people each site needs, who works when, and who is at risk of overtime.

The inputs are tables of
- work done: employee_id, facility_id, date, hours (one row per job),
- volumes: facility_id, date, units (past days), and a forecast of the same form for the days to plan,
- availability: employee_id, facility_id, weekday (1 is Sunday) and preference (0 to 1, higher is keener).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.frames import attach_row
from freightlens.session import reuse

SHIFT_HOURS = 8.0
FULL_WEEK, LONGEST_WEEK = 40.0, 48.0


def workload_distribution(work: DataFrame) -> DataFrame:
    """Jobs, days and hours per employee, and the hours of their longest day; heaviest workloads first."""
    days = work.groupBy("employee_id", "date").agg(F.count(F.lit(1)).alias("jobs"), F.sum("hours").alias("hours"))
    return days.groupBy("employee_id").agg(
        F.sum("jobs").alias("jobs"), F.count("date").alias("days_worked"),
        F.sum("hours").alias("total_hours"), F.max("hours").alias("longest_day_hours"),
    ).orderBy(F.col("total_hours").desc_nulls_last(), "employee_id")


def labor_requirements(work: DataFrame, volumes: DataFrame, forecast: DataFrame) -> DataFrame:
    """Hours and people that each forecast facility-day needs.

    A site's hours per unit are all its hours over all its units, whether or not both fell on the same
    days. A site that lacks either takes the rate of all sites together.
    """
    effort = work.select("facility_id", "hours", F.lit(0).alias("units")).unionByName(
        volumes.select("facility_id", F.lit(0.0).alias("hours"), "units"))
    site = effort.groupBy("facility_id").agg(F.sum("hours").alias("hours"), F.sum("units").alias("units"))
    both = (F.col("hours") > 0) & (F.col("units") > 0)
    rates = site.select("facility_id", F.when(both, F.col("hours") / F.col("units")).alias("site_rate"))
    overall = site.where(both).agg(F.try_divide(F.sum("hours"), F.sum("units")).alias("overall_rate"))
    needs = attach_row(forecast.join(rates, "facility_id", "left"), overall).select(
        "facility_id", "date", "units", (F.col("units") * F.coalesce("site_rate", "overall_rate")).alias("hours_needed"))
    return needs.withColumn("staff_needed", F.ceil(F.col("hours_needed") / SHIFT_HOURS).cast("int"))


def shift_schedule(needs: DataFrame, availability: DataFrame) -> DataFrame:
    """The employees placed at each facility-day, with the hours that fall to each.

    Everybody is offered to the site they prefer most on that day, and those whom a site has no place
    for to their next one. A site takes the keenest first, up to its need, so nobody works at two
    sites on a day. The site's hours are shared equally, also where too few people could be placed.
    """
    favourites = Window.partitionBy("employee_id", "date").orderBy(F.col("preference").desc_nulls_last(), "facility_id")
    offers = reuse(
        needs.where("staff_needed > 0").withColumn("weekday", F.dayofweek("date"))
        .join(availability, ["facility_id", "weekday"])
        .select("employee_id", "facility_id", "date", "preference", "staff_needed", "hours_needed")
        .withColumn("choice", F.row_number().over(favourites))
    )
    keenest = Window.partitionBy("facility_id", "date").orderBy(F.col("preference").desc_nulls_last(), "employee_id")
    placed = []
    for choice in range(1, (offers.agg(F.max("choice")).first()[0] or 1) + 1):
        open_offers = offers.where(F.col("choice") == choice).withColumn("taken", F.lit(0))
        if placed:
            so_far = reduce(DataFrame.unionByName, placed)
            taken = so_far.groupBy("facility_id", "date").agg(F.count(F.lit(1)).alias("taken"))
            open_offers = (
                open_offers.drop("taken").join(so_far.select("employee_id", "date"), ["employee_id", "date"], "left_anti")
                .join(taken, ["facility_id", "date"], "left").fillna(0, ["taken"])
            )
        fits = F.row_number().over(keenest) <= F.col("staff_needed") - F.col("taken")
        placed.append(reuse(open_offers.withColumn("fits", fits).where("fits").select(*offers.columns)))
    team = Window.partitionBy("facility_id", "date")
    return reduce(DataFrame.unionByName, placed).select(
        "facility_id", "date", "employee_id", "preference", (F.col("hours_needed") / F.count(F.lit(1)).over(team)).alias("hours"))


def overtime_risk(schedule: DataFrame) -> DataFrame:
    """Shifts, preference total and the fullest week of every scheduled employee.

    The risk is High if that week exceeds the longest week allowed, Medium if it exceeds a full week.
    """
    weeks = schedule.groupBy("employee_id", F.date_trunc("week", "date").alias("week")).agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("preference").alias("preference"), F.sum("hours").alias("hours"))
    people = weeks.groupBy("employee_id").agg(
        F.sum("shifts").alias("shifts"), F.sum("preference").alias("preference_total"), F.max("hours").alias("fullest_week_hours"))
    hours = F.col("fullest_week_hours")
    return people.withColumn("risk", F.when(hours > LONGEST_WEEK, "High").when(hours > FULL_WEEK, "Medium").otherwise("Low"))


def workforce_report(workloads: DataFrame, needs: DataFrame, schedule: DataFrame, risks: DataFrame, heaviest: int = 10) -> DataFrame:
    """One table of three sections: people and hours needed per facility-day, with the people placed;
    the ``heaviest`` workloads; and the employees at risk of overtime."""
    placed = schedule.groupBy("facility_id", "date").agg(F.count(F.lit(1)).alias("staff_placed"))
    staffing = needs.join(placed, ["facility_id", "date"], "left").select(
        F.lit("staffing").alias("section"), "facility_id", "date", "staff_needed",
        F.coalesce("staff_placed", F.lit(0)).alias("staff_placed"), F.col("hours_needed").alias("hours"))
    top = workloads.limit(heaviest).select(F.lit("workload").alias("section"), "employee_id", F.col("total_hours").alias("hours"))
    overtime = risks.where("risk != 'Low'").select(
        F.lit("overtime").alias("section"), "employee_id", F.col("fullest_week_hours").alias("hours"), "risk")
    return staffing.unionByName(top, allowMissingColumns=True).unionByName(overtime, allowMissingColumns=True)
