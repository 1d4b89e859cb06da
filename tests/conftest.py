import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("freightlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freightlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """The odd tables, with each shipment's records that tie on every ranking column but differ
    elsewhere reduced to the first one stored: cleaning may keep any of them, so the expected
    output for those shipments is not unique (a separate test checks that one of them is kept)."""
    import duckdb

    src = os.path.join(data_root, "odd")
    out = tmp_path_factory.mktemp("odd")
    for name in os.listdir(src):
        if name != "shipments.parquet":
            os.symlink(os.path.join(src, name), out / name)
    duckdb.sql(f"""
        COPY (
            SELECT * EXCLUDE (rn, rk, first_rn) FROM (
                SELECT *, min(rn) FILTER (WHERE rk = 1) OVER (PARTITION BY shipment_id) AS first_rn FROM (
                    SELECT *, rank() OVER (PARTITION BY shipment_id ORDER BY shipment_date DESC NULLS LAST,
                                           delivery_date DESC NULLS LAST, weight DESC NULLS LAST) AS rk
                    FROM (SELECT *, row_number() OVER () AS rn FROM read_parquet('{src}/shipments.parquet'))))
            WHERE rk > 1 OR rn = first_rn
        ) TO '{out}/shipments.parquet' (FORMAT parquet)""")
    return str(out)
