"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rowcompare import duck_for, sf_dir


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    return duck_for(sf_dir("sf0.01"))


