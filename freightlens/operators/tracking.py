"""Package tracking: scan timelines, anomalies, latest state and customer messages.

Tracking scans are the largest table. Replayed scans are exact copies sharing an event id, and
one replayed scan may repeat a very large number of times. Replays are therefore dropped by an
aggregate on the event id, whose map-side partial step collapses copies before anything is
shuffled, so no task ever receives a whole copy group. The timeline is then one window per
shipment in (event time, event id) order; a shipment has a handful of scans, and a hot
location does not matter because partitions are keyed by shipment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens import params
from freightlens.functions.columns import fixed1, hours_between
from freightlens.functions.frames import join_small

SCAN_COLUMNS = ["event_id", "shipment_id", "event_timestamp", "status", "location_id"]
TIMELINE_COLUMNS = [*SCAN_COLUMNS, "prev_status", "prev_location", "time_since_last_event"]


def _scan_order():
    return Window.partitionBy("shipment_id").orderBy("event_timestamp", "event_id")


def unique_scans(events: DataFrame) -> DataFrame:
    """Scans with replays removed. Rows equal in event_id are copies, so whole rows can be compared, which a hash
    aggregate does without sorting."""
    return events.distinct()


def tracking_timeline(events: DataFrame) -> DataFrame:
    """Each scan with the previous scan's status and location and the hours since it."""
    scans = unique_scans(events.select(*SCAN_COLUMNS))
    return scans.withColumns(
        {
            "prev_status": F.lag("status").over(_scan_order()),
            "prev_location": F.lag("location_id").over(_scan_order()),
            "time_since_last_event": hours_between("event_timestamp", F.lag("event_timestamp").over(_scan_order())),
        }
    )


def tracking_stalls(timeline: DataFrame, max_gap_hours: float = 24.0) -> DataFrame:
    return timeline.filter(F.col("time_since_last_event") > max_gap_hours).select(*TIMELINE_COLUMNS)


def status_regressions(timeline: DataFrame) -> DataFrame:
    return timeline.filter(
        (F.col("prev_status") == "Out for delivery") & F.col("status").isin("In transit", "At facility")
    ).select(*TIMELINE_COLUMNS)


def illegal_moves(timeline: DataFrame, rules: DataFrame, include_first: bool = False) -> DataFrame:
    """Scans whose (previous location, location, status) is not an allowed move.

    ``rules`` has columns from_location, to_location, status. It is de-duplicated and joined as
    a left anti join on all three keys; a NULL key never matches, so such scans are kept.
    """
    r = rules.select(
        F.col("from_location").alias("_from"), F.col("to_location").alias("_to"), F.col("status").alias("_st")
    ).distinct()
    # Scan times are never NULL, so only a shipment's first scan lacks a time since the previous one.
    scans = timeline if include_first else timeline.filter(F.col("time_since_last_event").isNotNull())
    cond = (
        (scans["prev_location"] == r["_from"]) & (scans["location_id"] == r["_to"]) & (scans["status"] == r["_st"])
    )
    return scans.join(r, cond, "left_anti").select(*TIMELINE_COLUMNS)


TRACKING_STATUSES = ("At facility", "In transit", "Out for delivery", "Delivered")


def illegal_moves_in_network(timeline: DataFrame, facilities: DataFrame, include_first: bool = False) -> DataFrame:
    """Scans whose move breaks the facility network's default rule.

    A move is allowed when its status is one of the four tracking statuses (exact) and the two
    locations are the same facility, lie in the same region, or one of them is a hub. Instead
    of materializing every allowed (from, to, status) triple, each scan looks up the two
    facilities' region and type with two equi-joins, so nothing grows with the square of the
    network. Unknown or NULL locations and statuses never match, so such scans are kept.
    """
    fac = facilities.select("facility_id", "region", (F.col("facility_type") == "hub").alias("is_hub"))
    prev = fac.select(F.col("facility_id").alias("prev_location"), F.col("facility_id").alias("_pf"),
                      F.col("region").alias("_pr"), F.col("is_hub").alias("_ph"))
    cur = fac.select(F.col("facility_id").alias("location_id"), F.col("facility_id").alias("_cf"),
                     F.col("region").alias("_cr"), F.col("is_hub").alias("_ch"))
    scans = timeline if include_first else timeline.filter(F.col("time_since_last_event").isNotNull())
    # A hub location holds a large share of scans: the facility side is size-checked and broadcast.
    joined = join_small(join_small(scans, prev, ["prev_location"]), cur, ["location_id"])
    allowed = (
        F.col("status").isin(*TRACKING_STATUSES)
        & F.col("_pf").isNotNull()
        & F.col("_cf").isNotNull()
        & ((F.col("_pf") == F.col("_cf")) | (F.col("_pr") == F.col("_cr")) | F.col("_ph") | F.col("_ch"))
    )
    return joined.filter(~F.coalesce(allowed, F.lit(False))).select(*TIMELINE_COLUMNS)


def _eta_bounds(status: str):
    lo = F.lit(params.ETA_DEFAULT_BOUNDS[0])
    hi = F.lit(params.ETA_DEFAULT_BOUNDS[1])
    for name, (a, b) in params.ETA_BOUNDS.items():
        lo = F.when(F.col(status) == name, F.lit(a)).otherwise(lo)
        hi = F.when(F.col(status) == name, F.lit(b)).otherwise(hi)
    return lo, hi


def latest_scans(events: DataFrame) -> DataFrame:
    """The last scan of each shipment in (event time, event id) order.

    Replays are identical rows, so the last scan is the same whether or not they are removed;
    the maximum of a (time, id, ...) struct is an aggregate with map-side partial combine, so a
    shipment's scans are reduced before the shuffle and no window sort is needed.
    """
    keyed = events.select(
        "shipment_id",
        F.struct("event_timestamp", "event_id", "status", "location_id", "promised_delivery_hours", "elapsed_hours",
                 "promised_delivery_time").alias("s"),
    )
    last = keyed.groupBy("shipment_id").agg(F.max("s").alias("s"))
    return last.select("shipment_id", "s.*")


def delivery_eta(events: DataFrame) -> DataFrame:
    lo, hi = _eta_bounds("status")
    return latest_scans(events).select(
        "shipment_id", "status", "location_id", "event_timestamp",
        lo.alias("eta_min_hours"), hi.alias("eta_max_hours"), ((lo + hi) / 2).alias("estimated_hours_remaining"),
        "promised_delivery_hours", "elapsed_hours", "promised_delivery_time",
    )


ETA_COLUMNS = [
    "shipment_id", "status", "location_id", "event_timestamp", "eta_min_hours", "eta_max_hours",
    "estimated_hours_remaining",
]


def active_shipments(eta: DataFrame) -> DataFrame:
    remaining = F.col("promised_delivery_hours") - F.col("elapsed_hours")
    return (
        eta.filter(~F.col("status").eqNullSafe("Delivered"))
        .withColumn("remaining_hours", remaining)
        .select(
            *ETA_COLUMNS, "remaining_hours",
            (F.col("estimated_hours_remaining") <= F.col("remaining_hours")).alias("on_time"),
            (F.col("estimated_hours_remaining") > F.col("remaining_hours")).alias("at_risk"),
            (F.col("event_timestamp") > F.col("promised_delivery_time")).alias("delayed"),
        )
    )


def tracking_messages(eta: DataFrame, clean: DataFrame) -> DataFrame:
    customers = clean.select("shipment_id", "customer_id")
    msg = F.concat(
        F.lit("Your shipment is "), F.lower("status"), F.lit(" at "), F.col("location_id"),
        F.lit(". About "), fixed1("estimated_hours_remaining"), F.lit(" hours to go."),
    )
    return eta.join(customers, "shipment_id").select("shipment_id", "customer_id", msg.alias("customer_message"))


def delivery_reconciliation(clean: DataFrame, events: DataFrame, max_gap_hours: float = 1.0) -> DataFrame:
    """Each shipment's delivery in the order system beside its delivery scan, with what is wrong between them.

    Scans are reduced to one row per shipment before the join. A minimum doesn't change with replays, so they
    needn't be removed first.
    """
    orders = clean.select("shipment_id", F.col("delivery_date").alias("order_delivered"), F.lit(True).alias("_ordered"))
    scans = events.groupBy("shipment_id").agg(
        F.min(F.when(F.col("status") == "Delivered", F.col("event_timestamp"))).alias("scan_delivered"),
        F.lit(True).alias("_scanned"),
    )
    gap = hours_between("scan_delivered", "order_delivered")
    finding = (
        F.when(F.col("_ordered").isNull(), "no_shipment")
        .when(F.col("_scanned").isNull(), "no_scans")
        .when(F.col("order_delivered").isNull() & F.col("scan_delivered").isNull(), "undelivered")
        .when(F.col("scan_delivered").isNull(), "scan_missing")
        .when(F.col("order_delivered").isNull(), "order_missing")
        .when(F.abs(gap) > max_gap_hours, "time_differs")
        .otherwise("match")
    )
    return orders.join(scans, "shipment_id", "full_outer").select(
        "shipment_id", "order_delivered", "scan_delivered", gap.alias("gap_hours"), finding.alias("finding")
    )


def facility_backlog(events: DataFrame) -> DataFrame:
    """Packages that arrived at, left and remained at each facility per day, and how long the leaving ones stayed.

    A stay runs from an 'At facility' scan to the package's next scan. Each stay gives an arrival and, once it has
    ended, a departure. They are counted per facility and day first, so the running balance sees one row a day,
    however many packages a hub handles.
    """
    left_at = F.lead("event_timestamp").over(_scan_order())
    scans = unique_scans(events.select(*SCAN_COLUMNS))
    stays = scans.withColumn("_left", left_at).filter(
        (F.col("status") == "At facility") & F.col("location_id").isNotNull()
    )
    none = F.lit(None).cast("double")
    arrival = F.struct(F.col("event_timestamp").alias("at"), F.lit(1).alias("came"), F.lit(0).alias("went"), none.alias("hours"))
    departure = F.struct(F.col("_left").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("went"),
                         hours_between("_left", "event_timestamp").alias("hours"))
    moves = stays.select("location_id", F.explode(F.array(arrival, departure)).alias("m")).filter(F.col("m.at").isNotNull())
    daily = moves.groupBy("location_id", F.to_date("m.at").alias("day")).agg(
        F.sum("m.came").alias("arrivals"), F.sum("m.went").alias("departures"), F.avg("m.hours").alias("avg_stay_hours")
    )
    so_far = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "location_id", "day", "arrivals", "departures",
        F.sum(F.col("arrivals") - F.col("departures")).over(so_far).alias("backlog"), "avg_stay_hours",
    )


WAITS = {"facility_hours": "At facility", "transit_hours": "In transit", "last_mile_hours": "Out for delivery"}


def delay_breakdown(features: DataFrame, events: DataFrame) -> DataFrame:
    """Where late shipments lost their time: hours by the state they waited in, and the longest wait.

    The time between two scans counts for the state and place of the earlier one.
    """
    late = features.filter(F.col("delivery_date") > F.col("promised_delivery_date")).select(
        "shipment_id", F.col("delivery_delay_hours").alias("delay_hours")
    )
    wait = hours_between(F.lead("event_timestamp").over(_scan_order()), "event_timestamp")
    scans = unique_scans(events.select(*SCAN_COLUMNS))
    waits = scans.withColumn("wait", wait).filter(F.col("wait").isNotNull())
    known = F.coalesce(F.col("status").isin(*WAITS.values()), F.lit(False))
    # The largest wait; of equal ones that of the earliest scan.
    longest = F.max(F.struct("wait", -F.unix_micros("event_timestamp"), -F.col("event_id"), "location_id"))
    per_shipment = waits.groupBy("shipment_id").agg(
        *[F.sum(F.when(F.col("status") == status, F.col("wait"))).alias(name) for name, status in WAITS.items()],
        F.sum(F.when(~known, F.col("wait"))).alias("other_hours"), longest.alias("longest"),
    )
    return late.join(per_shipment, "shipment_id", "left").select(
        "shipment_id", "delay_hours", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in (*WAITS, "other_hours")],
        F.col("longest.wait").alias("longest_wait_hours"), F.col("longest.location_id").alias("longest_wait_location"),
    )


def checked_scans(events: DataFrame, shipments: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per scan with its month, the usual spelling of its status, and what is wrong with it (NULL: nothing)."""
    spelling = F.create_map(*[F.lit(x) for status in TRACKING_STATUSES for x in (status.lower(), status)])
    known = F.try_element_at(spelling, F.lower(F.trim("status")))
    problem = (
        F.when(F.col("_shipment").isNull(), "unknown_shipment")
        .when(F.col("_facility").isNull(), "unknown_location")
        .when(F.col("_known").isNull(), "unknown_status")
    )
    shipped = shipments.select("shipment_id", F.lit(True).alias("_shipment")).distinct()
    placed = facilities.select(F.col("facility_id").alias("location_id"), F.lit(True).alias("_facility"))
    joined = unique_scans(events).join(shipped, "shipment_id", "left").join(placed, "location_id", "left").withColumn("_known", known)
    return joined.select(*[F.coalesce("_known", "status").alias(c) if c == "status" else F.col(c) for c in events.columns],
                         F.to_date(F.date_trunc("month", "event_timestamp")).alias("scan_month"), problem.alias("problem"))
