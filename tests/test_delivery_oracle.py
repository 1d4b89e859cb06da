"""Delivery jobs against the DuckDB reference SQL, on the standard and the odd test tables."""

import pytest

from freightlens.operators import cleaning_sql as C
from freightlens.operators import performance_sql as P
from freightlens.plans import delivery
from tests.oracle import assert_matches

CASES = [
    (delivery.clean_shipments, C.CLEAN_SHIPMENTS_SQL),
    (delivery.shipment_features, C.SHIPMENT_FEATURES_SQL),
    (delivery.route_context, C.ROUTE_CONTEXT_SQL),
    (delivery.weather_join, C.WEATHER_JOIN_SQL),
    (delivery.quality_report, C.QUALITY_REPORT_SQL),
    (delivery.date_checks, C.DATE_CHECKS_SQL),
    (delivery.orphan_scans, C.ORPHAN_SCANS_SQL),
    (delivery.on_time_rate, P.ON_TIME_RATE_SQL),
    (delivery.service_performance, P.SERVICE_PERFORMANCE_SQL),
    (delivery.busiest_routes, P.BUSIEST_ROUTES_SQL),
    (delivery.worst_routes, P.WORST_ROUTES_SQL),
    (delivery.top_routes_by_metric, P.TOP_ROUTES_BY_ON_TIME_RATE_SQL),
    (delivery.performance_trend, P.MONTHLY_TREND_SQL),
    (lambda s, d: delivery.performance_trend(s, d, "week"), P.WEEKLY_TREND_SQL),
    (delivery.vehicle_utilization, P.VEHICLE_UTILIZATION_SQL),
    (delivery.weather_performance, P.WEATHER_PERFORMANCE_SQL),
    (delivery.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (delivery.performance_report, P.PERFORMANCE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "__name__", "trend_week") for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_enrichment_writes_and_matches(spark, sf_dir, tmp_path):
    out = str(tmp_path / "enriched")
    df = delivery.shipment_enrichment(spark, sf_dir, output_path=out)
    assert_matches(df, C.SHIPMENT_ENRICHMENT_SQL, sf_dir)
    first_count = df.count()
    again = delivery.shipment_enrichment(spark, sf_dir, output_path=out)
    assert again.count() == again.select("shipment_id").distinct().count() == first_count
    assert_matches(again, C.SHIPMENT_ENRICHMENT_SQL, sf_dir)
