"""Generic shaping operators on made-up rows and on the station records."""

from __future__ import annotations

import datetime as dt

from wattline.operators.reshape import conform, scan_station_history, to_long, union_distinct, union_sources

from .conftest import data_dir


def test_conform_long_and_unions(spark):
    # Made-up wide rows.
    df = spark.createDataFrame([(1, 10.0, None, "x")], "ID int, temp double, rhum double, junk string")
    c = conform(df, rename={"ID": "Station"}, lower=True, drop=["junk", "absent"])
    assert c.columns == ["station", "temp", "rhum"]
    long = to_long(c, ["station"], ["temp", "rhum"]).collect()
    assert sorted((r["weather_variable"], r["nominal"]) for r in long) == [("rhum", None), ("temp", 10.0)]
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(1,), (1,)], "k int")
    assert union_sources(a, b).count() == 3
    assert union_distinct(a, b, a).count() == 2


def test_scan_station_history(spark):
    root = data_dir("sf0.01")
    records = spark.read.parquet(root + "/station_records.parquet")
    stations = spark.read.parquet(root + "/weather_stations.parquet").where("kind = 'HOURLY'")
    ids = {r["id"] for r in stations.collect()}
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    out = scan_station_history(records, stations, start, end, "hourly", exclude_modelled=True)
    rows = out.collect()
    assert rows and all(r["station"] in ids and start <= r["time"] < end and r["modelled"] is not True
                        for r in rows)
    want = records.where((records.time >= start) & (records.time < end) & (records.granularity == "hourly")
                         & ~records.modelled.eqNullSafe(True) & records.station.isin(list(ids))).count()
    assert len(rows) == want
