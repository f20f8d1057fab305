"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = (
    "plays",
    "play_lines",
    "session_series",
    "series_files",
    "raw_forecasts",
    "events",
    "orders",
)


def data_dir(name: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="sessioncast-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sessioncast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str):
    """A DuckDB connection with every test table of ``tables_dir`` as a view, in UTC."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, con, sql: str) -> None:
    """Spark result and DuckDB result hold the same rows (as multisets), columns by position."""
    got = normalise(tuple(r) for r in spark_df.collect())
    cur = con.execute(sql)
    expected = normalise(cur.fetchall())
    names = [d[0] for d in cur.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
