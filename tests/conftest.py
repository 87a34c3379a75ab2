"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from sluice.session import OUTPUT_ROOT_CONF

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLE_NAMES = [
    "server_envs", "descriptors", "landing_lines", "landing_files", "control", "lake_rows", "lake_files",
    "master_rows", "partners", "purchases", "purchase_requests", "purchase_history",
    "control_history",
]


def tables_dir(name: str) -> str:
    """Folder of one table set: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="sluice-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sluice-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(OUTPUT_ROOT_CONF, os.path.join(scratch, "out"))
    yield session


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised(rows) -> list:
    """Rows as sortable tuples with floats rounded to 9 significant digits."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list]:
    """Run ``sql`` in DuckDB over views named as the tables of ``folder``."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> None:
    """The DataFrame equals the DuckDB result as a multiset, with the same column names."""
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    actual = df.collect()
    assert normalised(actual) == normalised(expected)
