"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from barlytics.schemas import BAR_SCHEMA, SECTOR_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("barlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="barlytics-checkpoints-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="barlytics-test-")


def day(d: str, time: str = "05:30:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{d} {time}")


def bars_frame(spark, rows):
    """Bars from (ticker, date, open, close[, high, low, volume, month]) tuples."""
    full = []
    for r in rows:
        ticker, date, o, c = r[:4]
        rest = list(r[4:]) + [None] * (4 - len(r[4:]))
        high, low, volume, month = rest
        if month is None and date is not None:
            month = date.strftime("%Y-%m")
        full.append((ticker, date, o, c, high, low, volume, month))
    return spark.createDataFrame(full, BAR_SCHEMA)


def sectors_frame(spark, rows):
    return spark.createDataFrame(rows, SECTOR_SCHEMA)
