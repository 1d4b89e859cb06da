"""Vehicle loads: shipments of one day and lane that ride together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.cleaning import null_safe_join
from freightlens.session import reuse

LANE_DAY = ["depart_day", "origin_region", "destination_region"]
# Shipments of a day and lane that one task packs at once.
PACKED_AT_ONCE = 50_000


def first_fit(weights: np.ndarray, volumes: np.ndarray, max_weight: float, max_volume: float) -> np.ndarray:
    """The load of each item, from 0: the first one with room for it, else a new one.

    What opened a load had no room in any earlier one, and loads only grow, so no two loads fit into one vehicle.
    """
    heavy, bulky, used, loads = np.zeros(len(weights)), np.zeros(len(weights)), 0, np.zeros(len(weights), np.int32)
    for i, (weight, volume) in enumerate(zip(weights, volumes)):
        room = (heavy[:used] + weight <= max_weight) & (bulky[:used] + volume <= max_volume)
        at = int(room.argmax()) if room.any() else used
        used = max(used, at + 1)
        heavy[at] += weight
        bulky[at] += volume
        loads[i] = at
    return loads


def load_plan(features: DataFrame, max_weight: float = 2000.0, max_volume: float = 500.0) -> DataFrame:
    """The number of the vehicle that each shipment rides in, within its day and lane.

    Shipments without a usable weight or volume, or too large for the vehicle, get none. A busy lane's day is packed in
    parts; then the loads of all parts are packed once more as wholes, which keeps two half-empty ones from staying.
    """
    def packed(numbered: str):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["weight", "volume", group.columns[0]], ascending=False)
            return group.assign(**{numbered: first_fit(group["weight"].to_numpy(), group["volume"].to_numpy(), max_weight, max_volume)})
        return run

    rows = features.select("shipment_id", F.to_date("shipment_date").alias("depart_day"), "origin_region", "destination_region",
                           "weight", F.col("volume_cubic_feet").alias("volume"))
    fits = F.coalesce((F.col("weight") > 0) & (F.col("volume") > 0) & (F.col("weight") <= max_weight) & (F.col("volume") <= max_volume), F.lit(False))
    rows = reuse(rows.withColumn("fits", fits))
    usable = rows.filter("fits").drop("fits")
    parts = usable.groupBy(*LANE_DAY).agg(F.ceil(F.count(F.lit(1)) / PACKED_AT_ONCE).alias("parts"))
    dealt = null_safe_join(usable, parts, LANE_DAY, "inner", small_right=True).withColumn(
        "part", F.pmod(F.xxhash64("shipment_id"), F.col("parts")).cast("int")).drop("parts")
    keys = "depart_day date, origin_region string, destination_region string"
    schema = f"shipment_id string, {keys}, weight double, volume double, part int, load int"
    first = reuse(dealt.groupBy(*LANE_DAY, "part").applyInPandas(packed("load"), schema))
    loads = first.groupBy("load", *LANE_DAY, "part").agg(F.sum("weight").alias("weight"), F.sum("volume").alias("volume"))
    whole = loads.groupBy(*LANE_DAY).applyInPandas(packed("load_no"), f"load int, {keys}, part int, weight double, volume double, load_no int")
    placed = null_safe_join(first.drop("weight", "volume"), whole.drop("weight", "volume"), [*LANE_DAY, "part", "load"], "inner").select(
        "shipment_id", *LANE_DAY, (F.col("load_no") + 1).alias("load_no"))
    return placed.unionByName(rows.filter("NOT fits").select("shipment_id", *LANE_DAY, F.lit(None).cast("int").alias("load_no"))).select(
        "shipment_id", *LANE_DAY, "load_no")
