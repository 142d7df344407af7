import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tetralens.operators import skew
from tetralens.session import build_session, settings
from tetralens.sources.catalog import scratch_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Without native Hadoop libraries, each local file spawns a chmod; vfork does that cheapest.
        # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork "
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # AQE would coalesce small inputs into one partition and hide partition boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session time zone, so use one with daylight saving time.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("tetralens-tests", **config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def database(spark: SparkSession) -> str:
    return scratch_database(spark)


@pytest.fixture
def large_scale(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-scale code paths on small inputs: disable broadcast joins and split hot keys."""
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
