"""Further jobs checked against plain pandas statements of their rules."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from wattline.plans import demand, grid, regions, weather

from . import plain_rules as ref
from .conftest import assert_same, data_dir, normalised, spark_rows


def test_alias_dictionary_ranks(spark):
    root = data_dir("odd")
    cons = demand.consolidate_substations(spark, root).toPandas()
    rows = []
    for r in cons.itertuples():
        for kind, alias in ((0, r.nombrecorto), (1, r.nombreestacion), (2, r.ubicacionid)):
            if alias is not None:
                rows.append((alias, r.nombrecorto, kind))
    df = pd.DataFrame(rows, columns=["alias", "code", "kind"]).drop_duplicates()
    first = df.sort_values(["kind", "code"]).drop_duplicates("alias")
    rank = {a: i + 1 for i, a in enumerate(first["alias"])}
    want = normalised({(a, c, rank[a]) for a, c in df[["alias", "code"]].itertuples(index=False)})
    cols, got = spark_rows(demand.build_alias_dictionary(spark, root))
    assert_same(got, want, "build_alias_dictionary")


def test_unmatched_label_report(spark):
    root = data_dir("sf0.001")
    matches = demand.fuzzy_label_match(spark, root).toPandas()
    readings = spark.read.parquet(root + "/meter_readings.parquet").toPandas()
    counts = readings["variables"].value_counts()
    weak = matches[matches["score"] < 60]
    want = [(v, g["alias"].iloc[0], int(g["score"].iloc[0]), g["nombrecorto"].nunique(), int(counts.get(v, 0)))
            for v, g in weak.groupby("variables")]
    cols, got = spark_rows(demand.unmatched_label_report(spark, root))
    assert_same(got, normalised(want), "unmatched_label_report")


def test_map_regions_province(spark):
    root = data_dir("sf0.01")
    edges = [(r["source"], r["destination"]) for r in grid.build_grid_edges(spark, root).collect()
             if r["source"] is not None and r["destination"] is not None]
    roots = grid.select_region_roots(spark, root, mode="province").toPandas()
    scores = ref.neighbourhood_scores(edges, list(roots["nombrecorto"]))
    subs = spark.read.parquet(root + "/substations.parquet").toPandas()
    own = {}
    for code, reg in subs[["nombrecorto", "region"]].itertuples(index=False):
        if code is not None and reg is not None:
            own.setdefault(code.strip(), set()).add(reg.strip())
    by_target = {}
    for (r, t), s in scores.items():
        by_target.setdefault(t, set()).add(r)
    want = []
    for t, rs in by_target.items():
        regs = set(roots.loc[roots["nombrecorto"].isin(rs), "region"])
        want.append((t, " | ".join(sorted(rs)), " | ".join(sorted(regs)),
                     " | ".join(sorted(own[t])) if t in own else None))
    cols, got = spark_rows(grid.map_regions_province(spark, root))
    assert_same(got, normalised(want), "map_regions_province")


def test_fill_station_id_by_name_law(spark):
    root = data_dir("odd")
    out = weather.fill_station_id_by_name(spark, root).toPandas()
    drops = spark.read.parquet(root + "/weather_drops.parquet").toPandas()
    assert len(out) == len(drops)
    per_name = out.groupby("weather_station", dropna=False)["station_id"].nunique(dropna=False)
    assert (per_name <= 1).all()
    ids = drops.dropna(subset=["station_id"]).groupby("weather_station")["station_id"].agg(set)
    for name, got in out.groupby("weather_station")["station_id"].first().items():
        if name in ids.index:
            assert got in ids[name]
        else:
            assert pd.isna(got)


NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def test_regionalise_mine_sites_brute_force(spark):
    root = data_dir("sf0.01")
    mapping = grid.map_regions_capital(spark, root).toPandas()
    lookup = {}
    for p, t, f in mapping[["parent", "target", "fullname"]].itertuples(index=False):
        f = f.strip()
        lookup.setdefault(t, set()).add((p, " ".join(f.split(" ")[:-1]) if " " in f else ""))
    gaz = spark.read.parquet(root + "/site_gazetteer.parquet").toPandas()
    subs = spark.read.parquet(root + "/substations.parquet").toPandas()
    key = ["nombrecorto", "idubicacion", "estadoplanificacion", "region", "nombreestacion"]
    cands = subs.dropna(subset=key).groupby(key)[["x", "y"]].mean().dropna().reset_index()
    mines = spark.read.parquet(root + "/mine_readings.parquet").toPandas()
    mines = mines[mines["hacienda"].notna()]
    hits = {}
    for h in mines["hacienda"].unique():
        n = h.lower()
        found = [(s.site_id, s.x, s.y) for s in gaz.itertuples()
                 if any(isinstance(v, str) and n in v.lower() for v in (s.site_name, s.district, s.province, s.notes))]
        hits[h] = found or [(None, None, None)]
    nearest = {}
    want = set()
    for m in mines.itertuples():
        text = m.nominal
        if text is not None and not NUMBER.match(text.strip()):
            continue
        value = None if text is None else float(text.strip()) * -1000
        for _, x, y in hits[m.hacienda]:
            x = None if x is None or (isinstance(x, float) and math.isnan(x)) else x
            y = None if y is None or (isinstance(y, float) and math.isnan(y)) else y
            if x is None or y is None or (isinstance(x, float) and math.isnan(x)) or (isinstance(y, float) and math.isnan(y)):
                near = [None]
            else:
                if (x, y) not in nearest:
                    d = ((cands["x"] - x) ** 2 + (cands["y"] - y) ** 2)
                    nearest[(x, y)] = [c for c in cands[d == d.min()].itertuples(index=False)]
                near = nearest[(x, y)]
            for c in near:
                code = None if c is None else c.nombrecorto
                attrs = (None,) * 5 if c is None else (c.nombrecorto, c.idubicacion, c.nombreestacion,
                                                       c.estadoplanificacion, c.region)
                for rc, rn in (lookup.get(code) or {(None, None)}):
                    want.add((m.datetime.to_pydatetime(), f"{m.variable_symb}:{m.hacienda}", value, m.excel_sheet,
                              m.excel_filename) + attrs + (x, y, rc, rn, "small_mines"))
    cols, got = spark_rows(regions.regionalise_mine_sites(spark, root).select(
        "date_time", "variables", "nominal", "excel_sheet", "excel_file", "nombrecorto", "ubicacionid",
        "nombreestacion", "planningstatus", "region", "x", "y", "region_code", "region_name", "demanda_stream"))
    assert_same(got, normalised(want), "regionalise_mine_sites")


def test_demand_weather_daily_brute_force(spark):
    from wattline.sources.tables import Tables
    root = data_dir("sf0.01")
    compiled = regions.compiled_demand(Tables(spark, root)).toPandas()
    compiled = compiled[compiled["region_code"].notna()]
    subs = spark.read.parquet(root + "/substations.parquet").toPandas()
    locs = subs.dropna(subset=["nombrecorto"]).groupby("nombrecorto")[["x", "y"]].mean().dropna()
    stations = spark.read.parquet(root + "/weather_stations.parquet").toPandas()
    temps = {(r["station"], r["day"]): r["temp_mean"] for r in weather.station_daily_summary(spark, root).collect()}
    compiled["day"] = compiled["date_time"].dt.date
    want = []
    for (code, day), g in compiled.groupby(["region_code", "day"]):
        if code not in locs.index:
            continue
        x, y = locs.loc[code, "x"], locs.loc[code, "y"]
        d = (stations["longitude"] - x) ** 2 + (stations["latitude"] - y) ** 2
        station = sorted(stations.loc[d == d.min(), "id"])[0]
        want.append((code, day, g["nominal"].sum(min_count=0), station, temps.get((station, day))))
    cols, got = spark_rows(regions.demand_weather_daily(spark, root))
    assert_same(got, normalised(want), "demand_weather_daily")


def test_regionalise_demand_rules(spark):
    root = data_dir("sf0.01")
    out = regions.regionalise_demand(spark, root).toPandas()
    readings = spark.read.parquet(root + "/meter_readings.parquet").toPandas()
    readings["feed"] = ["_".join(s.split("_")[:-2]) if len(s.split("_")) > 2 else "" for s in readings["source_file"]]
    mining = readings[readings["feed"] == "mining"]
    exports = mining[mining["variables"].fillna("").str.startswith("Export")
                     & ~mining["variables"].fillna("").str.contains("Billed by") & mining["variables"].notna()]
    assert (out["feed"] == "mining").sum() == len(exports)
    assert (out["demanda_stream"] == out["feed"]).all()
    assert out.loc[out["feed"] == "canyon", "region_code"].isna().all()
    for feed, (code, name) in regions.CONSTANT_REGIONS.items():
        part = out[out["feed"] == feed]
        assert (part["region_code"] == code).all() and (part["region_name"] == name).all()
    mapping = grid.map_regions_capital(spark, root).toPandas()
    parents = mapping.groupby("target")["parent"].agg(set)
    valley = out[(out["feed"] == "valley") & out["region_code"].notna()]
    assert all(rc in parents.get(c, set()) for c, rc in valley[["nombrecorto", "region_code"]].itertuples(index=False))
    located = demand.locate_demand(spark, root)
    non_mining = located.where(F.col("feed") != "mining")
    fan = mapping.groupby("target").size()
    mapped = non_mining.toPandas()
    expected = sum(fan.get(c, 1) if f in ("harbor", "valley", "lakes") else 1
                   for f, c in mapped[["feed", "nombrecorto"]].itertuples(index=False))
    assert (out["feed"] != "mining").sum() == expected


def test_mine_site_monthly(spark):
    root = data_dir("sf0.01")
    rows = regions.regionalise_mine_sites(spark, root).toPandas()
    # A site name may fit several places; a reading counts once however many there are.
    rows = rows.drop_duplicates(["date_time", "variables", "nominal", "excel_sheet", "excel_file"])
    rows["month"] = rows["date_time"].dt.to_period("M").dt.start_time.dt.date
    g = rows.groupby(["variables", "month"], dropna=False)
    want = pd.DataFrame({"nominal": g["nominal"].sum(min_count=0), "readings": g.size(),
                         "missing": g["nominal"].apply(lambda s: int(s.isna().sum()))}).reset_index()
    want = want.astype(object).where(want.notna(), None)
    out = regions.mine_site_monthly(spark, root)
    cols, got = spark_rows(out.select(*want.columns))
    assert_same(got, normalised(want[cols].itertuples(index=False)), "mine_site_monthly")
    assert out.groupBy("variables").agg(F.count_distinct("nombrecorto").alias("n")).where("n > 1").isEmpty()


def test_region_peak_hours(spark):
    from wattline.sources.tables import Tables
    root = data_dir("sf0.01")
    compiled = regions.compiled_demand(Tables(spark, root)).toPandas()
    compiled = compiled[compiled["region_code"].notna()].copy()
    compiled["hour"] = compiled["date_time"].dt.floor("h")
    hourly = compiled.groupby(["region_code", "hour"])["nominal"].sum(min_count=0).fillna(0.0).reset_index()
    hourly["day"] = hourly["hour"].dt.date
    want = []
    for (code, day), g in hourly.groupby(["region_code", "day"]):
        top = g["nominal"].max()
        want.append((code, day, g.loc[g["nominal"] == top, "hour"].min().to_pydatetime(), top,
                     g["nominal"].sum(), len(g)))
    cols, got = spark_rows(regions.region_peak_hours(spark, root))
    assert_same(got, normalised(want), "region_peak_hours")


def test_regionalise_overrides(spark):
    from wattline.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    mapping = grid.capital_mapping(t)
    base = regions.regionalised_readings(t, mapping).where("feed = 'valley' and nombrecorto is not null")
    code = base.select("nombrecorto").first()[0]
    # Made-up corrections: a new station name for one code, and a pattern rule on one feed.
    fixes = spark.createDataFrame([(code, "Renamed Yard", "RX")], "nombrecorto string, nombreestacion string, region_code string")
    out = regions.regionalised_readings(t, mapping, overrides=fixes,
                                        pattern_overrides=[("valley", "Export", {"nombrecorto": "TRPP"})])
    fixed = out.where(F.col("feed") == "valley")
    assert fixed.where(F.col("variables").contains("Export") & (F.col("nombrecorto") != "TRPP")).count() == 0
    renamed = fixed.where(F.col("nombrecorto") == code)
    assert renamed.count() == 0 or renamed.where("nombreestacion != 'Renamed Yard' or region_code != 'RX'").count() == 0
    assert out.count() == regions.regionalised_readings(t, mapping).count()


def test_feed_label_drift(spark):
    root = data_dir("odd")
    r = spark.read.parquet(root + "/meter_readings.parquet").toPandas()
    r = r[r["date_time"].notna() & r["variables"].notna()].copy()
    r["feed"] = ["_".join(s.split("_")[:-2]) if len(s.split("_")) > 2 else "" for s in r["source_file"]]
    r["month"] = r["date_time"].dt.to_period("M")
    counts = r.groupby(["feed", "month", "variables"]).size()
    labels = {}
    for (f, m, v), n in counts.items():
        labels.setdefault(f, {}).setdefault(m, {})[v] = n
    want = []
    for f, months in labels.items():
        reported = sorted(months)
        for before, m in zip(reported, reported[1:], strict=False):
            want += [(f, m.start_time.date(), "new", v, n) for v, n in months[m].items() if v not in months[before]]
            want += [(f, m.start_time.date(), "gone", v, n) for v, n in months[before].items() if v not in months[m]]
    cols, got = spark_rows(demand.feed_label_drift(spark, root))
    assert_same(got, normalised(want), "feed_label_drift")
