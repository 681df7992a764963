"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is read from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from subledger.plans import jobs

SOURCE_TABLES = ("feed_a_payloads", "feed_b_records", "fx_rate_rows")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="subledger-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


@functools.cache
def _bronze_tables(tables_dir: str) -> dict[str, str]:
    """The built bronze tables as Parquet folders, so that SQL can start from them."""
    spark, root = SparkSession.getActiveSession(), tempfile.mkdtemp(prefix="subledger-bronze-")
    built = {"bronze_events": jobs.bronze_events(spark, tables_dir), "bronze_rates": jobs.bronze_rates(spark, tables_dir)}
    for name, df in built.items():
        df.write.parquet(f"{root}/{name}")
    return {name: f"{root}/{name}" for name in built}


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    if "bronze_" in sql:
        for t, folder in _bronze_tables(tables_dir).items():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, duck, label=""):
    left, right = normalized(spark_rows), normalized(duck)
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} expected"
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y), f"{label}: width {len(x)} vs {len(y)}"
        assert all(close(p, q) for p, q in zip(x, y)), f"{label} row {i}: {x} != {y}"


def assert_matches_sql(df, sql: str, tables_dir: str, label: str = ""):
    assert_same_rows([tuple(r) for r in df.collect()], duck_rows(sql, tables_dir), label)
