"""Stored tables: fixed places, empty results, unnamed feeds, odd times and the shared folder."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import uuid

import pytest

from pyspark.sql import functions as F

from wattline.functions.timeparts import parse_iso
from wattline.operators.graph import connected_components
from wattline.operators.stations import strict_station_lookup
from wattline.plans import demand
from wattline.plans.regions import storable_names
from wattline.session import latest_output, output_dir
from wattline.sources.sinks import publish, write_table


def test_partitioned_tables_come_back_as_written(spark, tmp_path):
    rows = [("", 1), ("007", 2), ("a b", 3)]
    df = spark.createDataFrame(rows, "feed string, n int")
    assert sorted(map(tuple, publish(df, str(tmp_path / "a"), ["feed"]).collect())) == rows
    empty = publish(df.limit(0), str(tmp_path / "b"), ["feed"])
    assert empty.columns == ["feed", "n"] and empty.count() == 0


def test_each_run_takes_the_place_of_the_last(spark):
    name = f"table-{uuid.uuid4().hex}"
    assert latest_output(spark, name) is None
    for n in (1, 2):
        publish(spark.range(n), output_dir(spark, name))
    assert spark.read.parquet(latest_output(spark, name)).count() == 2


def test_times_may_lack_seconds_or_be_wrong(spark):
    texts = ["2024-01-01T12:00", "2024-01-01T12:00:05", "2024-13-01T12:00", "soon", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 12, 0, 5), None, None, None]


def test_a_long_line_is_one_island(spark):
    line = spark.range(1000).select((1000 - F.col("id")).alias("source"), (999 - F.col("id")).alias("destination"))
    got = connected_components(line).agg(F.count("*"), F.min("component"), F.max("component"), F.min("size")).first()
    assert tuple(got) == (1001, 0, 0, 1001)


def test_an_ambiguous_alias_fails_even_when_only_counted(spark):
    stations = spark.createDataFrame([("a", 1, "A", ["x"]), ("b", 2, "B", ["x"])],
                                     "id string, station_id long, name string, aliases array<string>")
    drops = spark.createDataFrame([("x",)], "weather_station string")
    with pytest.raises(Exception, match="several stations"):
        strict_station_lookup(drops, stations).count()


def test_matrix_columns_stay_distinct_without_case(spark):
    names = storable_names(spark.range(1).select(*[F.lit(1).alias(c) for c in ("a", "A", "a #2", "B")])).columns
    assert names[0] == "a" and names[2:] == ["a #2", "B"]
    assert len({n.lower() for n in names}) == 4


def test_suspect_readings_use_the_exact_median(spark):
    time = dt.datetime(2024, 1, 1)
    values = [1.0, -2.0, 3.0, 4.0, 250.0, -249.0, None, float("nan")]
    rows = [(time, None, v, "s", "f", "north_2024_01.parquet") for v in values] + [(time, "zero", 0.0, "s", "f", "x.parquet")] * 3
    readings = spark.createDataFrame(rows, "date_time timestamp_ntz, variables string, nominal double, excel_sheet string, "
                                           "excel_file string, source_file string")
    got = demand.suspect_readings(readings, factor=71.3).collect()
    assert [(r.nominal, r.typical, r.feed) for r in got] == [(250.0, 3.5, "north")]


def test_a_session_without_a_shared_folder_gets_one_of_its_own():
    code = ("from pyspark.sql import SparkSession\n"
            "from wattline.session import cut_lineage\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "print('rows', cut_lineage(s.range(3)).count())\n")
    env = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"}
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120, env=env,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert "rows 3" in out.stdout, out.stderr[-500:]


def test_csv_tables_are_compressed(spark, tmp_path):
    # Made-up rows.
    rows = spark.createDataFrame([("a,b", 1), ("ñ", 2)], "name string, n int")
    write_table(rows, str(tmp_path / "t"), fmt="csv")
    assert list((tmp_path / "t").glob("*.csv.gz")) and not list((tmp_path / "t").glob("*.csv"))
    stored = spark.read.option("header", True).schema(rows.schema).csv(str(tmp_path / "t"))
    assert sorted(stored.collect()) == sorted(rows.collect())
