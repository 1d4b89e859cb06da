"""Column helpers that stay inside Spark's native expressions (and whole-stage codegen).

ANSI mode is on in current Spark, so arithmetic that may divide by zero uses ``try_divide``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens import params


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either side is NULL or den is 0."""
    return F.try_divide(col_or(num), col_or(den))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (sub-second part dropped)."""
    return F.unix_timestamp(col_or(ts))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in hours, each truncated to whole seconds; signed; NULL if either is NULL."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(3600.0)


def instant(ts: datetime) -> Column:
    """A timestamp literal for an absolute instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(int(round(ts.timestamp() * 1_000_000))))


def lookup(key: str | Column, table: Mapping[str, float], default: float | None = None) -> Column:
    """Exact-match lookup of ``key`` in a small literal map; ``default`` when absent or NULL."""
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
    found = F.try_element_at(m, col_or(key))
    return found if default is None else F.coalesce(found, F.lit(float(default)))


def label_or_unknown(c: str | Column) -> Column:
    return F.coalesce(col_or(c), F.lit("unknown"))


def pair_label(a: str | Column, b: str | Column) -> Column:
    """'<a> to <b>' with a NULL side written 'unknown'."""
    return F.concat(label_or_unknown(a), F.lit(" to "), label_or_unknown(b))


def fixed1(c: str | Column) -> Column:
    """Render a number rounded half away from zero to one decimal, without grouping separators."""
    return F.format_string("%.1f", F.round(col_or(c), 1))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = params.EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_miles_py(lat1: float, lon1: float, lat2: float, lon2: float,
                       radius: float = params.EARTH_RADIUS_MILES) -> float:
    """Same formula in plain Python, used by tests as a brute-force check."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * radius * math.asin(min(1.0, math.sqrt(a)))
