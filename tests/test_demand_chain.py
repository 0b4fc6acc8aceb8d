"""Regionalised and compiled demand checked against plain pandas statements of the rules."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline.plans import demand, regions, weather
from wattline.sources.tables import Tables

from . import plain_rules as ref
from .conftest import assert_same, data_dir, normalised, spark_rows

KEY = regions.MERGE_KEY


@pytest.fixture(scope="module")
def chain(spark):
    """The union of regionalised feeds and mines at sf0.01, materialised once."""
    t = Tables(spark, data_dir("sf0.01"))
    rows = regions.all_regionalised(t).toPandas()
    return t, rows


def _merge(rows: pd.DataFrame) -> list:
    out = []
    rows = rows.assign(_p=(rows["demanda_stream"] != "valley"))
    rows = rows.sort_values(["_p", "demanda_stream", "excel_file", "excel_sheet"], kind="stable")
    for key, g in rows.groupby(KEY, dropna=False, sort=False):
        def mean(c):
            v = [x for x in g[c] if x is not None and not (isinstance(x, float) and math.isnan(x))]
            return sum(v) / len(v) if v else None
        out.append(tuple(None if pd.isna(k) else k for k in key)
                   + (mean("nominal"), mean("x"), mean("y"), "|".join(g["demanda_stream"]),
                      "|".join(g["excel_sheet"]), "|".join(g["excel_file"])))
    return normalised(out)


def test_merge_priority_and_horizon(spark, chain):
    t, rows = chain
    merged = regions.merge_sources(spark.createDataFrame(rows, regions.all_regionalised(t).schema))
    cols, got = spark_rows(merged.select(*regions.COMPILED_COLUMNS))
    want = _merge(rows)
    assert_same(got, want, "merge_overlapping_sources")
    prioritised = regions.first_source(merged)
    streams = [r[0] for r in prioritised.select("demanda_stream").collect()]
    assert all("|" not in s for s in streams)
    stated = regions.clip_horizon(prioritised).select(*regions.COMPILED_COLUMNS)
    cols, got = spark_rows(regions.compiled_demand(t))
    assert_same(got, normalised([tuple(r) for r in stated.collect()]), "clip_to_horizon")


def test_extracts_and_hourly(spark):
    root = data_dir("sf0.01")
    compiled = regions.compiled_demand(Tables(spark, root)).toPandas()
    key = ["date_time", "nombrecorto", "nombreestacion", "region", "region_code", "region_name", "demanda_stream"]
    full = compiled.dropna(subset=key)
    want = normalised(full.groupby(key)["nominal"].sum(min_count=0).reset_index().itertuples(index=False))
    cols, got = spark_rows(regions.station_extract(spark.createDataFrame(compiled)))
    assert_same(got, want, "demand_station_extract")
    hourly = compiled[compiled["region_code"].notna()].copy()
    hourly["hour"] = hourly["date_time"].dt.floor("h")
    g = hourly.groupby(["region_code", "hour"])
    want = normalised(pd.DataFrame({"demand": g["nominal"].sum(min_count=0), "readings": g.size(),
                                    "labels": g["variables"].nunique()}).reset_index().itertuples(index=False))
    cols, got = spark_rows(regions.regional_demand_hourly(spark, root))
    assert_same(got, want, "regional_demand_hourly")


def test_percentiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    compiled = regions.compiled_demand(Tables(spark, root)).toPandas()
    compiled = compiled[compiled["region_code"].notna() & compiled["nominal"].notna()]
    compiled["month"] = compiled["date_time"].dt.to_period("M")
    groups = {(k[0], k[1].start_time.date()): g["nominal"].to_numpy() for k, g in compiled.groupby(["region_code", "month"])}
    for r in regions.demand_percentiles_by_region(spark, root).collect():
        values = groups[(r["region_code"], r["month"])]
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            share = (values <= v).mean()
            assert abs(share - q) <= 0.01 + 1 / len(values)


def test_approx_distinct_within_error(spark):
    root = data_dir("sf0.01")
    r = spark.read.parquet(root + "/meter_readings.parquet").toPandas()
    r["feed"] = [("_".join(s.split("_")[:-2]) if len(s.split("_")) > 2 else "") for s in r["source_file"]]
    exact = r.groupby("feed").agg(rows=("feed", "size"), labels=("variables", "nunique"),
                                  times=("date_time", "nunique"))
    for row in demand.approx_distinct_labels_by_feed(spark, root).collect():
        e = exact.loc[row["feed"]]
        assert row["rows"] == e["rows"]
        for c in ("labels", "times"):
            if e[c] < 100:
                assert row[c] == e[c]
            else:
                assert abs(row[c] - e[c]) <= 0.05 * e[c]


def test_bias_correction_acceptance(spark):
    root = data_dir("sf0.1")
    out = weather.forecast_bias_correction(spark, root)
    t = Tables(spark, root)
    act = (weather._reconcile(weather.actual_rows(t.weather_drops, t.weather_stations))
           .groupBy("station_id", "weather_variable", "datetime").agg(F.avg("nominal").alias("actual")))
    scored = out.join(act, ["station_id", "weather_variable", "datetime"]).where("actual is not null")
    stats = scored.groupBy("weather_variable").agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("corrected") - F.col("actual"))).alias("c"),
        F.avg(F.abs(F.col("nominal") - F.col("actual"))).alias("o")).collect()
    assert stats
    for s in stats:
        if s["n"] >= 100:
            assert s["c"] <= s["o"], s


def test_locate_demand_keeps_every_reading(spark):
    root = data_dir("odd")
    located = demand.locate_demand(spark, root)
    readings = spark.read.parquet(root + "/meter_readings.parquet")
    assert located.select(*demand.READING_COLUMNS).distinct().count() == readings.distinct().count()
    assert located.count() >= readings.count()


def test_clean_meter_labels_brute_force(spark):
    root = data_dir("odd")

    def clean(s, part):
        pieces = s.split("|")
        if part >= len(pieces):
            return None
        x = pieces[part].strip()
        for w in (["Import", "Export"] if part == 0 else ["Fase"]):
            x = x.replace(w, "")
        x = x.strip().replace("at ", "").strip()
        x = " ".join(x.split()).strip()
        import re
        x = re.sub(r"\([^()]*\)", "", x).strip()
        return ref.dedupe_tokens(x).strip()

    cols, got = spark_rows(demand.clean_meter_labels(spark, root))
    want = normalised([(f, v, clean(v, p)) for f, v, _ in got for p in [demand.CLEANING_PARTS[f]]])
    assert_same(got, want, "clean_meter_labels")


def _nearest(points, cands, px, py, cx, cy):
    """All candidates at the minimum squared distance of each point (brute force)."""
    out = {}
    for key, x, y in points:
        d = [((x - c[cx]) ** 2 + (y - c[cy]) ** 2, c) for c in cands]
        if d:
            m = min(v for v, _ in d)
            out[key] = (m, [c for v, c in d if v == m])
    return out


def test_fill_region_by_proximity_brute_force(spark):
    from wattline.plans import grid
    root = data_dir("sf0.01")
    mapping = grid.map_regions_capital(spark, root).toPandas()
    subs = spark.read.parquet(root + "/substations.parquet").toPandas()
    regions_ = {(p, " ".join(f.strip().split(" ")[:-1]) if " " in f.strip() else "")
                for p, f in mapping[["parent", "fullname"]].itertuples(index=False)}
    locs = subs.groupby("nombrecorto")[["x", "y"]].mean()
    cands = [{"code": c, "name": n, "x": locs.loc[c, "x"], "y": locs.loc[c, "y"]}
             for c, n in regions_ if c in locs.index and not pd.isna(locs.loc[c, "x"]) and not pd.isna(locs.loc[c, "y"])]
    codes = demand.consolidate_substations(spark, root).toPandas()
    codes = codes[codes["x"].notna() & codes["y"].notna() & ~codes["nombrecorto"].isin(set(mapping["target"]))]
    near = _nearest([(r.nombrecorto, r.x, r.y) for r in codes.itertuples()], cands, "x", "y", "x", "y")
    want = []
    for code, (d2, hits) in near.items():
        h = sorted(hits, key=lambda c: (c["code"], c["name"]))[0]
        want.append((code, h["code"], h["name"], math.sqrt(d2)))
    cols, got = spark_rows(regions.fill_region_by_proximity(spark, root))
    assert_same(got, normalised(want), "fill_region_by_proximity")


def test_resolve_feed_labels_tags_brute_force(spark):
    root = data_dir("sf0.001")
    got = regions.demand.resolve_feed_labels(spark, root).toPandas()
    tags = spark.read.parquet(root + "/tag_dictionary.parquet").toPandas()
    fuzzy = got[got["feed"].isin(["harbor", "valley"]) & (got["method"] == "fuzzy") & got["variables"].notna()]
    for (feed, label), g in fuzzy.groupby(["feed", "variables"]):
        cands = sorted({t for t in tags.loc[tags["feed"] == feed, "outstation_tag"] if t is not None})
        scores = [(ref.partial_score(label, c), c) for c in cands]
        top = max(s for s, _ in scores)
        best = [c for s, c in scores if s == top][0]
        codes = set(tags.loc[(tags["feed"] == feed) & (tags["outstation_tag"] == best), "ss_code"])
        assert set(g["nombrecorto"]) == codes, (feed, label)


def test_merge_shuffles_readings_without_their_texts(spark):
    kinds = ", ".join(f"{c} {'timestamp_ntz' if c == 'date_time' else 'double' if c in ('nominal', 'x', 'y') else 'string'}"
                      for c in regions.MINE_COLUMNS)
    noon = pd.Timestamp("2024-01-01 12:00").to_pydatetime()
    base = dict.fromkeys(regions.MINE_COLUMNS) | {"date_time": noon, "excel_sheet": "s", "excel_file": "f"}
    readings = [{"variables": "a", "demanda_stream": "harbor", "nominal": 1.0}, {"variables": "a", "demanda_stream": "valley", "nominal": 4.0},
                {"nombrecorto": "a", "demanda_stream": "lakes", "nominal": 7.0}]
    merged = regions.merge_sources(spark.createDataFrame([tuple((base | r).values()) for r in readings], kinds))
    assert sorted(merged.select("nominal", "demanda_stream", "variables", "nombrecorto").collect()) == [
        (2.5, "valley|harbor", "a", None), (7.0, "lakes", None, "a")]
    shuffles = [line for line in merged._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange " in line and "partitioning(" in line]
    assert shuffles and not any("nombreestacion" in line for line in shuffles)


def test_readings_are_merged_once_for_all_stations_of_a_name(spark):
    # Made-up readings of two feeds; their label fits 40 stations, at one of which the feeds tell different places.
    noon = pd.Timestamp("2024-01-01 12:00").to_pydatetime()
    readings = spark.createDataFrame([(noon, "a", 1.0, "s", "f", "harbor", "s"), (noon, "a", 4.0, "t", "g", "valley", "t"), (noon, "b", 7.0, "s", "f", "harbor", "s")],
                                     "date_time timestamp_ntz, variables string, nominal double, excel_sheet string, excel_file string, demanda_stream string, _part string")
    rows = [(feed, part, "a", f"S{i}", float(i), 3.0 if (feed, i) == ("valley", 0) else None) for i in range(40) for feed, part in (("harbor", "s"), ("valley", "t"))]
    places = spark.createDataFrame(rows + [("harbor", "s", "b", None, None, None)], "demanda_stream string, _part string, variables string, nombrecorto string, x double, y double")
    places = places.select("*", *[F.lit(None).cast("string").alias(c) for c in regions.PLACE_KEY[2:]])
    links, _ = regions.place_groups(places)
    assert links.count() == 5
    merged = regions.merge_readings(readings, places)
    each = readings.join(places, regions.LABEL)
    assert sorted(map(str, merged.collect())) == sorted(map(str, regions.merge_sources(each).select(*merged.columns).collect()))
    assert merged.where("nombrecorto = 'S0'").select("nominal", "y", "demanda_stream").collect() == [(2.5, 3.0, "valley|harbor")]


def test_reports_count_readings_at_all_stations_without_a_row_for_each(spark, tmp_path, monkeypatch):
    # Made-up readings of two feeds; one label fits 40 stations in two regions, the other one station.
    noon = pd.Timestamp("2024-01-01 12:00").to_pydatetime()
    later = pd.Timestamp("2024-01-01 12:30").to_pydatetime()
    readings = spark.createDataFrame(
        [(noon, "a", 1.0, "s", "f", "harbor", "s"), (noon, "a", 4.0, "t", "g", "valley", "t"), (later, "a", None, "s", "f", "harbor", "s"),
         (later, "b", 7.0, "s", "f", "harbor", "s")],
        "date_time timestamp_ntz, variables string, nominal double, excel_sheet string, excel_file string, demanda_stream string, _part string")
    rows = [(feed, part, "a", f"S{i}", f"R{i % 4 // 3}") for i in range(40) for feed, part in (("harbor", "s"), ("valley", "t"))]
    places = spark.createDataFrame(rows + [("harbor", "s", "b", "S1", "R0")], "demanda_stream string, _part string, variables string, nombrecorto string, region_code string")
    other = [c for c in regions.PLACE_KEY if c not in places.columns]
    places = places.select("*", *[F.lit(None).cast("string").alias(c) for c in other], F.lit(1.0).alias("x"), F.lit(2.0).alias("y"))
    monkeypatch.setattr(regions, "compiled_readings", lambda t, until: (readings, places))
    monkeypatch.setattr(regions, "horizon", lambda t: None)
    stored = regions.StoredGroups(spark, "", str(tmp_path / "compiled"))
    assert regions.compiled_demand(stored).count() == 81
    merged, located = stored.groups()
    assert merged.count() == 3
    hour = pd.Timestamp("2024-01-01 12:00").to_pydatetime()
    hourly = regions.hourly_demand(merged, located)
    assert sorted(map(tuple, hourly.select("region_code", "hour", "demand", "readings", "labels").collect())) == [
        ("R0", hour, 82.0, 61, 2), ("R1", hour, 25.0, 20, 1)]
    assert hourly._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(hour") == 1


def test_matrix_deals_out_readings_once(spark):
    noon = pd.Timestamp("2024-01-01 12:00").to_pydatetime()
    compiled = spark.createDataFrame([(noon, "a", 1.0), (noon, "a", 2.0), (noon, "b", None)], "date_time timestamp_ntz, variables string, nominal double")
    matrix = regions.time_matrix(compiled)
    assert [tuple(r) for r in matrix.collect()] == [(noon, 3.0, None)]
    assert matrix._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
