"""Compliance checks: overweight loads, hazardous materials and cross-border trade rules.

Rule tables are small, bounded reference data (one row per hazard class or country pair),
so they are broadcast explicitly; the shipment side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens import params

HAZMAT_RULE_SCHEMA = T.StructType(
    [
        T.StructField("class", T.StringType()),
        T.StructField("allowed_vehicles", T.ArrayType(T.StringType())),
        T.StructField("allowed_routes", T.ArrayType(T.StringType())),
    ]
)

TRADE_RULE_SCHEMA = T.StructType(
    [
        T.StructField("origin_country", T.StringType()),
        T.StructField("destination_country", T.StringType()),
        T.StructField("export_license_required", T.BooleanType()),
        T.StructField("import_restrictions", T.StringType()),
        T.StructField("restricted_commodities", T.ArrayType(T.StringType())),
    ]
)


def default_hazmat_rules(spark: SparkSession) -> DataFrame:
    rows = [(k, v, r) for k, (v, r) in params.HAZMAT_RULES.items()]
    return spark.createDataFrame(rows, HAZMAT_RULE_SCHEMA)


def default_trade_rules(spark: SparkSession) -> DataFrame:
    rows = [(o, d, lic, imp, codes) for (o, d), (lic, imp, codes) in params.TRADE_RULES.items()]
    return spark.createDataFrame(rows, TRADE_RULE_SCHEMA)


def weight_violations(clean: DataFrame) -> DataFrame:
    excess = (F.col("weight") - F.col("vehicle_max_weight")).cast("bigint")
    return (
        clean.filter(F.col("weight") > F.col("vehicle_max_weight"))
        .withColumn("excess_lb", excess)
        .select(
            "shipment_id", "vehicle_type", "weight", "vehicle_max_weight", "excess_lb",
            F.format_string("overweight by %d lb", F.col("excess_lb")).alias("weight_violation"),
        )
    )


def _not_in(value: str, array: str):
    return F.coalesce(~F.array_contains(F.col(array), F.col(value)), F.lit(True))


def hazmat_violations(clean: DataFrame, rules: DataFrame) -> DataFrame:
    r = F.broadcast(rules.select(F.col("class").alias("_class"), "allowed_vehicles", "allowed_routes"))
    hz = clean.filter(F.col("hazmat_class").isNotNull()).select("shipment_id", "hazmat_class", "vehicle_type", "route")
    joined = hz.join(r, hz["hazmat_class"] == r["_class"], "left")
    violation = (
        F.when(F.col("_class").isNull(), F.lit(None).cast("string"))
        .when(_not_in("vehicle_type", "allowed_vehicles"), "vehicle_not_allowed")
        .when(_not_in("route", "allowed_routes"), "route_not_allowed")
    )
    return joined.select("shipment_id", "hazmat_class", "vehicle_type", "route", violation.alias("hazmat_violation"))


def trade_violations(features: DataFrame, rules: DataFrame) -> DataFrame:
    r = F.broadcast(
        rules.select(
            F.col("origin_country").alias("_o"), F.col("destination_country").alias("_d"),
            "export_license_required", "import_restrictions", "restricted_commodities",
        )
    )
    intl = features.filter(
        F.col("origin_country").isNotNull()
        & F.col("destination_country").isNotNull()
        & (F.col("origin_country") != F.col("destination_country"))
    ).select("shipment_id", "origin_country", "destination_country", "commodity_code", "has_export_license")
    joined = intl.join(r, (intl["origin_country"] == r["_o"]) & (intl["destination_country"] == r["_d"]), "left")
    export = F.coalesce(F.col("export_license_required"), F.lit(False)) & ~F.coalesce(
        F.col("has_export_license"), F.lit(False)
    )
    imported = F.coalesce(
        F.col("import_restrictions").isNotNull()
        & F.array_contains(F.col("restricted_commodities"), F.col("commodity_code")),
        F.lit(False),
    )
    return joined.select(
        "shipment_id", "origin_country", "destination_country", "commodity_code",
        export.alias("export_violation"), imported.alias("import_violation"),
    )


def compliance_report(hours: DataFrame, weight: DataFrame, hazmat: DataFrame, trade: DataFrame) -> DataFrame:
    """Breach counts by area and kind, as one long table."""
    def counts(df: DataFrame, area: str, col: str) -> DataFrame:
        return (
            df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("violation"))
            .agg(F.count(F.lit(1)).alias("violation_count"))
            .select(F.lit(area).alias("area"), "violation", "violation_count")
        )

    trade_totals = trade.agg(
        F.count_if("export_violation").alias("e"), F.count_if("import_violation").alias("i")
    ).selectExpr(
        "stack(2, 'export', 'export_violation', e, 'import', 'import_violation', i) AS (area, violation, violation_count)"
    )
    return (
        counts(hours, "hours_of_service", "violation")
        .unionByName(counts(weight, "weight", "weight_violation"))
        .unionByName(counts(hazmat, "hazmat", "hazmat_violation"))
        .unionByName(trade_totals)
    )
