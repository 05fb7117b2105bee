"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views over it."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from testpaths import data_root, sf_dir
from tidewater.session import build_session

TABLES = ["envelopes", "purchases", "app_users", "user_updates", "products", "recordings", "patients",
          "customer_files", "sales_orders", "pings", "pipeline_events", "events", "orders", "customer",
          "lineitem", "part", "supplier", "nation", "region"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _data_dirs() -> list[str]:
    dirs = [sf_dir("sf0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="session", params=_data_dirs(), ids=lambda d: os.path.basename(d))
def data_dir(request) -> str:
    return request.param


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
