"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB helper."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

STORE_TABLES = ("products", "categories", "product_categories", "new_products")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("catalink-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="catalink-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="catalink-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_store(store: Path | str, products: str | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per catalog table of ``store``.

    ``products`` optionally rebinds the ``products`` view to a query over the
    stored tables, named ``stored_<table>``.
    """
    con = duckdb.connect()
    for table in STORE_TABLES:
        con.execute(f"CREATE VIEW stored_{table} AS SELECT * FROM read_parquet('{store}/{table}.parquet')")
        if table != "products" or products is None:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM stored_{table}")
    if products is not None:
        con.execute(f"CREATE VIEW products AS {products}")
    return con


def duck_frames(**frames) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per given pandas frame."""
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(f"{name}_frame", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    return con
