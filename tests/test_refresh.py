"""Refreshing stored tables: only what changed is made again, and every change is noticed."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from pyspark.sql import functions as F

from wattline.plans import demand, regions
from wattline.sources.tables import Tables

from .conftest import data_dir, normalised


def _rows(df):
    return normalised([tuple(r) for r in df.collect()])


@pytest.fixture
def folders(tmp_path):
    """Two folders with the same tables, one of them a folder of two files."""
    for name in ("a", "b"):
        os.makedirs(tmp_path / name)
        for table in regions.COMPILED_INPUTS:
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), tmp_path / name / f"{table}.parquet")
    lines = tmp_path / "a" / "grid_lines.parquet"
    data = lines.read_bytes()
    lines.unlink()
    lines.mkdir()
    for part in ("1", "2"):
        (lines / f"{part}.parquet").write_bytes(data)
    return str(tmp_path / "a"), str(tmp_path / "b")


def test_the_weekly_chain_runs_again_when_its_files_differ(spark, folders, monkeypatch):
    runs = []

    def run(spark, root, base, inputs):
        runs.append(root)
        if len(runs) == 5:  # an input changes while the run is reading
            os.utime(f"{root}/substations.parquet", (1, 1))
        for name in ("inputs", "capital_mapping", "label_fanout", "regionalised", "regionalised_mines", "mine_quarantine",
                     "station_extract", "station_matrix", "compiled"):
            (inputs if name == "inputs" else spark.range(len(runs))).write.parquet(f"{base}/{name}")
        return base

    monkeypatch.setattr(regions, "_weekly_run", run)
    a, b = folders

    def rows(root):
        return {r.rows for r in regions.weekly_demand_refresh(spark, root).collect()}

    assert [rows(a), rows(a), rows(b), rows(a), rows(b)] == [{1}, {1}, {2}, {1}, {2}]
    os.unlink(f"{a}/grid_lines.parquet/2.parquet")
    assert [rows(a), rows(a)] == [{3}, {3}]
    os.utime(f"{a}/tag_dictionary.parquet")
    assert [rows(a), rows(a)] == [{4}, {4}]
    os.utime(f"{a}/tag_dictionary.parquet", (5, 5))
    assert [rows(a), rows(a), rows(a)] == [{5}, {6}, {6}] and runs == [a, b, a, a, a, a]


def test_outdated_feeds_follow_the_log(spark):
    at = [dt.datetime(2024, 1, day) for day in range(1, 6)]
    log = [("new", "input", at[3]), ("new", "input", at[1]), ("new", "output", at[2]), ("same", "input", at[1]), ("same", "output", at[1]),
           ("fresh", "input", at[1]), ("fresh", "output", at[2]), ("never", "input", at[0]), ("untimed", "input", None), ("only", "output", at[1])]
    files = spark.createDataFrame([("p", *row) for row in log * 2], "path string, feed string, role string, modified_at timestamp_ntz")
    got = {r.feed: (r.newest_input, r.newest_output) for r in regions.outdated_feeds(files).collect()}
    assert got == {"new": (at[3], at[2]), "same": (at[1], at[1]), "never": (at[0], None)}


def test_only_outdated_feeds_are_located_again(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    store = demand.located_store(spark, str(tmp_path / "located"))
    old, _ = demand.located_readings(t.meter_readings, t.previous_substations, t.previous_tag_dictionary)
    new, _ = demand.located_readings(t.meter_readings, t.substations, t.tag_dictionary)
    old, new = old.cache(), new.cache()
    feeds = old.select("feed").distinct()
    store.replace(feeds, old, 1)
    assert _rows(demand.refresh_located(store, t, feeds.limit(0))) == _rows(old)
    some = F.col("feed").isin("harbor", "delta")
    got = _rows(demand.refresh_located(store, t, feeds.where(some)))
    assert got == _rows(old.where(~some).unionByName(new.where(some))) != _rows(old)
    assert _rows(demand.refresh_located(store, t, feeds)) == _rows(new)


def test_reports_read_the_published_table_while_its_inputs_are_the_same(spark, folders, monkeypatch):
    made = []
    compile_rows = regions.compiled_demand
    monkeypatch.setattr(regions, "compiled_demand", lambda t: made.append(t.root) or compile_rows(t))
    first = _rows(regions.published_demand(spark, folders[1]))
    assert _rows(regions.published_demand(spark, folders[1])) == first != [] and len(made) == 1
