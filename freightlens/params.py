"""Business constants: tariffs, emission factors, vehicle classes, thresholds and default rules.

Each value is part of a rule the jobs must reproduce; operators take them as parameters with
these defaults so a caller can price, score or regulate differently without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Reference date for filling missing ship dates and for "due soon" checks.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF_DATE = date(2026, 1, 1)

# Seed used by every random split and model.
SEED = 42


@dataclass(frozen=True)
class Tariff:
    """Shipment tariff: base charge, per-mile, per-pound above a free weight, and surcharges."""

    base: float = 5.0
    per_mile: float = 0.15
    per_lb: float = 0.02
    free_lb: float = 10.0
    # Service surcharges, matched exactly on service_level.
    service: dict[str, float] = field(default_factory=lambda: {"Express": 10.0, "Priority": 5.0})
    # Weather surcharges, matched on the lower-cased weather_condition.
    weather: dict[str, float] = field(
        default_factory=lambda: {"rain": 3.0, "snow": 7.0, "fog": 2.0, "storm": 10.0}
    )


TARIFF = Tariff()

# Share of a route's cost saved by consolidating an underused load, in the savings what-if.
CONSOLIDATION_SAVING = 0.15

# Emission factors in kg CO2 per ton-mile by vehicle type; other types use the default.
EMISSION_FACTORS = {
    "Small Van": 0.25,
    "Medium Truck": 0.18,
    "Large Truck": 0.15,
    "Trailer": 0.12,
    "Air Freight": 0.60,
}
DEFAULT_EMISSION_FACTOR = 0.2


@dataclass(frozen=True)
class VehicleClass:
    name: str
    max_weight_lb: float
    max_volume_cuft: float
    stops_per_day: int


# Delivery vehicle classes, smallest first: capacity in lb and cubic feet, stops per day.
VEHICLE_CLASSES = (
    VehicleClass("Small Van", 2000, 500, 50),
    VehicleClass("Medium Truck", 10000, 2000, 30),
    VehicleClass("Large Truck", 25000, 5000, 20),
    VehicleClass("Trailer", 50000, 10000, 10),
)
# A class is chosen when the zone's average load fits within this share of its capacity.
VEHICLE_FILL_TARGET = 0.7

# Mean Earth radius in miles for great-circle distances.
EARTH_RADIUS_MILES = 3958.7613
# Cost per mile used by the hub what-if.
HUB_COST_PER_MILE = 0.15

# Service level ids on the vehicle status bus.
SERVICE_LEVEL_IDS = {"SL-1": "Express", "SL-2": "Priority", "SL-3": "Standard"}

# KPI baselines per service level: (on-time share, average delay in hours).
KPI_BASELINES = {"Express": (0.95, 0.5), "Priority": (0.92, 0.8), "Standard": (0.90, 1.0)}

# Hours-to-delivery bounds by the latest tracking status; anything else gets the last pair.
ETA_BOUNDS = {"Delivered": (0.0, 0.0), "Out for delivery": (1.0, 5.0), "At facility": (12.0, 24.0)}
ETA_DEFAULT_BOUNDS = (24.0, 72.0)

# Legal driving limits: hours per day, hours per 7 days, minimum rest between duty days.
DAILY_DRIVE_LIMIT_H = 11.0
WEEKLY_DRIVE_LIMIT_H = 60.0
MIN_REST_H = 10.0

# Default hazardous-material rules by hazard class: (allowed vehicle types, allowed road classes).
# Explosive and flammable classes keep off tunnels and urban roads; the mildest class goes anywhere.
HAZMAT_RULES = {
    "2.1": (["Medium Truck", "Large Truck", "Trailer"], ["interstate", "rural"]),
    "3": (["Medium Truck", "Large Truck", "Trailer"], ["interstate", "rural", "bridge"]),
    "4.1": (["Large Truck", "Trailer"], ["interstate", "rural", "bridge"]),
    "5.1": (["Large Truck", "Trailer"], ["interstate", "rural"]),
    "8": (["Medium Truck", "Large Truck", "Trailer"], ["interstate", "rural", "urban", "bridge"]),
    "9": (["Small Van", "Medium Truck", "Large Truck", "Trailer"], ["interstate", "rural", "urban", "bridge", "tunnel"]),
}

# Default cross-border rules: (origin country, destination country) ->
# (export licence required, import restriction note or None, restricted commodity codes).
TRADE_RULES = {
    ("USA", "CAN"): (False, None, []),
    ("USA", "MEX"): (False, "controlled goods", ["9301.10", "9302.00", "3601.00"]),
    ("USA", "JPN"): (True, None, []),
    ("USA", "IND"): (True, "dual-use goods", ["2844.10", "8401.10", "9301.10"]),
    ("USA", "DEU"): (True, None, []),
    ("USA", "BRA"): (True, "controlled goods", ["9301.10", "3601.00"]),
    ("CAN", "USA"): (False, None, []),
    ("MEX", "USA"): (False, "agricultural inspection", ["0201.10", "0701.90"]),
    ("JPN", "USA"): (True, None, []),
    ("IND", "USA"): (True, "agricultural inspection", ["1006.30", "0904.11"]),
    ("DEU", "USA"): (True, None, []),
    ("BRA", "USA"): (True, "agricultural inspection", ["0901.11", "0201.10"]),
}

