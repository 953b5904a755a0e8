"""Fixtures for a shared Spark session and a per-test workspace and input folder."""

import pytest

from millrace import Workspace, build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Test data is too small to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset and daylight saving time expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("millrace tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def inputs(tmp_path):
    """Provide a function that appends DataFrames to input tables and returns the data folder."""
    folder = tmp_path / "data"

    def append_to_tables(**tables):
        for name, df in tables.items():
            df.coalesce(1).write.mode("append").parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return append_to_tables
