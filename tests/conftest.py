import os
import warnings
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farspan.limits import SETTING_PREFIX
from tests import made_up_tables

# Low enough that a few hundred rows trigger the execution plans intended for billions.
TIGHT_LIMITS = {
    "task_values": 120,
    "broadcast_values": 24,
    "tile_rows": 8,
    "shortlist_rows": 2,
    "fan_in": 6,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("farspan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", tmp_path_factory.mktemp("warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def set_limits(configure):
    """Override size limits for one test."""
    return lambda **limits: configure(
        {SETTING_PREFIX + key: n for key, n in limits.items()}
    )


@pytest.fixture(params=["default", "tight"])
def either_plan(request, set_limits):
    """Run a test with both the small-input and large-input execution plans."""
    if request.param == "tight":
        set_limits(**TIGHT_LIMITS)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return directories of realistic data and of small edge-case, degenerate and empty datasets.

    The realistic dataset is omitted, with a warning, if TEST_DATA_DIR is not set.
    """
    root = tmp_path_factory.mktemp("tables")
    synthetic_dirs = [
        made_up_tables.write(root / kind, kind) for kind in made_up_tables.DATASET_KINDS
    ]
    if "TEST_DATA_DIR" not in os.environ:
        warnings.warn(
            "TEST_DATA_DIR is not set; only made-up tables are tested", stacklevel=1
        )
        return synthetic_dirs
    return [str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"), *synthetic_dirs]
