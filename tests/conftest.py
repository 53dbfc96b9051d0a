"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("ad_pages", "crawl_runs", "raw_ads", "districts", "ward_info", "house_served", "summary_log",
          "ads_archive")
SQL_DIR = Path(__file__).resolve().parent.parent / "parcelframe" / "plans" / "sql"


def data_dir(name: str) -> str:
    """A folder of the test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("parcelframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="parcelframe-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture
def scratch(tmp_path) -> str:
    """A fresh folder for tables a test writes."""
    return str(tmp_path)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if v != v else round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def oracle_rows(base: str, sql_file: str) -> list[tuple]:
    sql = (SQL_DIR / sql_file).read_text()
    return sorted((tuple(_norm(x) for x in r) for r in duck(base).sql(sql).fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple], float_tol: float = 2e-6) -> None:
    """Multiset equality, tolerant to the last printed digit of floats."""
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        if a != e:
            assert len(a) == len(e), (a, e)
            for x, y in zip(a, e):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, e)
                else:
                    assert x == y, (a, e)
