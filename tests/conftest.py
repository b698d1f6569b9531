"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "food_products",
    "published_labels",
    "label_runs",
    "run_centres",
    "feature_sets",
    "product_deltas",
    "export_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("foodseg-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


def odd_dir() -> str | None:
    """The small copy of the tables with NULLs and repeated rows, beside the scale folders."""
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    return None


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def canonical(rows, digits: int = 6) -> list[tuple]:
    """Rows with doubles rounded, sorted, for order-free comparison."""
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, sql: str, folder: str, digits: int = 6) -> None:
    got = canonical([tuple(r) for r in df.collect()], digits)
    exp = canonical(duck(folder).execute(sql).fetchall(), digits)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"first differences: {bad[:3]}"
