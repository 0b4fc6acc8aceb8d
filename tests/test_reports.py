"""Jobs for analysts and planners, against plain recomputation on small or made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import fmean

from wattline.plans import demand, regions, weather
from wattline.sources.tables import Tables

from .conftest import data_dir, duck_rows, normalised, spark_rows


def test_analysts_codes_go_before_matches(spark):
    rows = [("delta", "s", "x TPP", "A", "fuzzy", 90), ("delta", "s", "x TPP", "B", "fuzzy", 90), ("delta", "s", "x tpp", "A", "fuzzy", 80),
            ("delta", None, "TPP (aux)", None, None, None), ("lakes", "s", "x TPP", "A", "tag", None), ("delta", "s", None, None, None, None)]
    resolved = spark.createDataFrame(rows, "feed string, excel_sheet string, variables string, nombrecorto string, method string, score int")
    got = demand.override_codes(resolved, [("delta", "TPP", "T1"), ("delta", "(aux)", "T2")])
    assert normalised(map(tuple, got.collect())) == normalised([
        ("delta", "s", "x TPP", "T1", "override", None), ("delta", None, "TPP (aux)", "T2", "override", None), *[rows[i] for i in (2, 4, 5)]])
    assert normalised(map(tuple, demand.override_codes(resolved, []).collect())) == normalised(rows)


def test_normal_demand_takes_off_what_the_weather_added(spark):
    # Made up: demand rises by two for each degree; a region with one temperature, one without any, and days without one.
    rows = [("r", dt.date(year, month, day), 100.0 + 2 * t, t) for year, month, day, t in
            [(2023, 1, 1, 5.0), (2023, 1, 2, 7.0), (2024, 1, 1, 12.0), (2024, 2, 1, 20.0)]]
    rows += [("r", dt.date(2024, 1, 9), 50.0, None), ("r", dt.date(2024, 1, 8), 1.0, math.nan)]
    rows += [("one", dt.date(2024, 1, d), 10.0 * d, 3.0) for d in (1, 2)] + [("none", dt.date(2024, 1, 1), 7.0, None)]
    daily = spark.createDataFrame(rows, "region_code string, day date, demand double, temp_mean double")
    got = {(r.region_code, str(r.month)): (round(r.demand, 6), round(r.normal_demand, 6), round(r.per_degree, 6))
           for r in regions.normalised_demand(daily).collect()}
    assert got == {("r", "2023-01-01"): (224.0, 232.0, 2.0), ("r", "2024-01-01"): (175.0, 167.0, 2.0), ("r", "2024-02-01"): (140.0, 140.0, 2.0),
                   ("one", "2024-01-01"): (30.0, 30.0, 0.0), ("none", "2024-01-01"): (7.0, 7.0, 0.0)}


def test_day_ahead_forecasts_know_nothing_of_the_day(spark):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    issued = defaultdict(lambda: defaultdict(set))
    for r in weather.forecast_rows(t.weather_drops, t.weather_stations).collect():
        if None not in (r.datetime, r.file_datetime, r.nominal) and not math.isnan(r.nominal) and r.file_datetime.date() < r.datetime.date():
            issued[r.weather_station, r.weather_variable, r.type, r.datetime][r.file_datetime].add(r.nominal)
    want = [(*key, fmean(issues[max(issues)]), max(issues)) for key, issues in issued.items()]
    assert normalised(map(tuple, weather.day_ahead_weather(spark, root).collect())) == normalised(want) != []


MEASURED = """
    WITH picked AS (
        SELECT * FROM weather_stations
        WHERE country = 'KX' AND station_id IS NOT NULL AND name IS NOT NULL AND wmo IS NOT NULL AND icao IS NOT NULL AND kind IS NOT NULL
          AND longitude IS NOT NULL AND latitude IS NOT NULL AND monthly_start IS NOT NULL AND monthly_end IS NOT NULL),
    kept AS (
        SELECT r.*, p.name, p.station_id FROM station_records r JOIN picked p ON r.station = p.id
        WHERE r.time BETWEEN '2023-02-01' AND '2023-03-01' AND r.modelled IS DISTINCT FROM TRUE)
    SELECT time AS datetime, name AS weather_station, station_id, 'temperature' AS weather_variable, temp AS nominal, granularity
    FROM kept WHERE granularity = 'hourly'
    UNION ALL SELECT time, name, station_id, 'humidity', rhum, granularity FROM kept WHERE granularity = 'hourly'
    UNION ALL SELECT time, name, station_id, 'wind_speed', wspd, granularity FROM kept WHERE granularity = 'hourly'
    UNION ALL SELECT time, name, station_id, 'rain', prcp, granularity FROM kept WHERE granularity = 'daily'
"""


def test_measured_history_leaves_out_modelled_values(spark):
    root = data_dir("sf0.01")
    got = weather.measured_weather_history(spark, root, start=dt.datetime(2023, 2, 1), end=dt.datetime(2023, 3, 1))
    columns, rows = spark_rows(got)
    assert rows == duck_rows(root, MEASURED, columns) != []
