"""Shared fixtures: one local Spark session, the test data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from wattline.session import build_session

TABLES = ["meter_readings", "substations", "grid_lines", "grid_joints", "tag_dictionary",
          "mapping_patches", "site_gazetteer", "mine_readings", "weather_stations",
          "station_records", "weather_payloads", "weather_drops"]


def data_dir(name: str) -> str:
    """A folder of input tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="wattline-tests")
    yield session
    session.stop()


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}") if f != 0 else 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, normalised([tuple(r) for r in df.collect()])


def duck_rows(sf_dir: str, sql: str, columns: list[str]) -> list:
    con = duck(sf_dir)
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    rows = rel.fetchall()
    return normalised([tuple(r[i] for i in idx) for r in rows])


def assert_same(actual: list, expected: list, label: str = "") -> None:
    if actual == expected:
        return
    have, want = set(actual), set(expected)
    missing = [r for r in expected if r not in have][:5]
    extra = [r for r in actual if r not in want][:5]
    raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
                         f"missing (first 5): {missing}\nextra (first 5): {extra}")
