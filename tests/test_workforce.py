"""Workforce rules on small rosters that are made up for the tests."""

from datetime import date, timedelta

import pytest

from freightlens.operators import workforce

MONDAY = date(2025, 3, 3)
WORK = "employee_id string, facility_id string, date date, hours double"
VOLUME = "facility_id string, date date, units double"
NEEDS = "facility_id string, date date, units double, hours_needed double, staff_needed int"
AVAILABLE = "employee_id string, facility_id string, weekday int, preference double"


def test_workload_counts_jobs_days_and_longest_day(spark):
    rows = [("a", "X", MONDAY, 3.0), ("a", "X", MONDAY, 4.0), ("a", "Y", MONDAY + timedelta(1), 5.0), ("b", "X", MONDAY, 20.0)]
    found = workforce.workload_distribution(spark.createDataFrame(rows, WORK)).collect()
    assert [tuple(r) for r in found] == [("b", 1, 1, 20.0, 20.0), ("a", 3, 2, 12.0, 7.0)]


def test_sites_without_hours_or_units_take_the_overall_rate(spark):
    work = spark.createDataFrame([("a", "X", MONDAY, 10.0), ("b", "no_units", MONDAY, 99.0)], WORK)
    past = spark.createDataFrame([("X", MONDAY + timedelta(1), 5.0), ("no_hours", MONDAY, 7.0)], VOLUME)
    ahead = spark.createDataFrame([(s, MONDAY + timedelta(7), 9.0) for s in ("X", "no_units", "no_hours", "new")], VOLUME)
    found = workforce.labor_requirements(work, past, ahead).collect()
    assert {(r.facility_id, r.hours_needed, r.staff_needed) for r in found} == {
        (s, 18.0, 3) for s in ("X", "no_units", "no_hours", "new")}


def test_nobody_works_at_two_sites_and_second_choices_fill_gaps(spark):
    needs = spark.createDataFrame([("X", MONDAY, 1.0, 8.0, 1), ("Y", MONDAY, 1.0, 24.0, 3), ("Z", MONDAY, 0.0, 0.0, 0)], NEEDS)
    people = [("a", "X", 2, 0.9), ("a", "Y", 2, 0.5), ("b", "X", 2, 0.8), ("b", "Y", 2, 0.1), ("c", "Y", 2, 0.4), ("d", "Y", 3, 1.0),
              ("e", "Z", 2, 1.0)]
    found = workforce.shift_schedule(needs, spark.createDataFrame(people, AVAILABLE)).collect()
    assert {(r.employee_id, r.facility_id, r.hours) for r in found} == {("a", "X", 8.0), ("b", "Y", 12.0), ("c", "Y", 12.0)}


def test_schedule_of_nothing_is_empty(spark):
    assert workforce.shift_schedule(spark.createDataFrame([], NEEDS), spark.createDataFrame([], AVAILABLE)).count() == 0


def test_overtime_is_judged_by_the_fullest_week(spark):
    hours = {"high": [10.0] * 5, "medium": [9.0] * 5, "low": [8.0] * 5, "spread": [8.0] * 10}
    rows = [("X", MONDAY + timedelta(i // 5 * 7 + i % 5), who, 0.5, h) for who, days in hours.items() for i, h in enumerate(days)]
    frame = spark.createDataFrame(rows, "facility_id string, date date, employee_id string, preference double, hours double")
    found = {r.employee_id: (r.shifts, r.preference_total, r.fullest_week_hours, r.risk) for r in workforce.overtime_risk(frame).collect()}
    assert found == {"high": (5, 2.5, 50.0, "High"), "medium": (5, 2.5, 45.0, "Medium"), "low": (5, 2.5, 40.0, "Low"),
                     "spread": (10, pytest.approx(5.0), 40.0, "Low")}
