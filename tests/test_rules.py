"""Text, matching, grid and incremental jobs checked against plain-Python statements."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline.functions.text import dedupe_tokens, dedupe_words, feed_from_file, strip_parenthetical
from wattline.operators import fuzzy, similarity
from wattline.operators.graph import neighbourhood_scores as graph_scores
from wattline.operators.similarity import PartialScorer
from wattline.plans import demand, grid, weather
from wattline.plans.reference_sql import DECODE_FORECAST_PAYLOADS, DECODE_OBSERVATION_PAYLOADS

from . import plain_rules as ref
from .conftest import assert_same, data_dir, duck, normalised, spark_rows


def _labels(spark, folder):
    return [r[0] for r in spark.read.parquet(data_dir(folder) + "/meter_readings.parquet")
            .select("variables").where("variables is not null").distinct().collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_dedupe_and_parentheses(spark, folder):
    cols, got = spark_rows(demand.dedupe_label_words(spark, data_dir(folder)))
    want = normalised([(v, ref.dedupe_words(v)) for v in _labels(spark, folder)])
    assert_same(got, want, "dedupe_label_words")
    cols, got = spark_rows(demand.dedupe_label_tokens(spark, data_dir(folder)))
    want = normalised([(v, ref.dedupe_tokens(v)) for v in _labels(spark, folder)])
    assert_same(got, want, "dedupe_label_tokens")


def test_text_examples(spark):
    # Made-up labels exercising the documented cases.
    rows = [("North north NORTH Yard",), ("Ica ICA sur ica.",), ("a (b (c) d) e",), (" x X y ",)]
    df = spark.createDataFrame(rows, "s string").select(
        dedupe_words("s").alias("w"), dedupe_tokens("s").alias("t"), strip_parenthetical("s").alias("p"))
    got = [tuple(r) for r in df.collect()]
    assert got[0][0] == "North Yard"
    assert got[1][1] == "Ica sur "
    assert got[2][2] == "a (b  d) e"
    assert got[3][0] == " x y"


def test_clean_label_example(spark):
    from wattline.functions.text import clean_label
    # Made-up labels in the shape of the prefixed feeds.
    df = spark.createDataFrame([("Import at North  North (T1) | MW",), ("Fase | Great Lake",), ("x",)], "s string")
    got = [r[0] for r in df.select(clean_label("s", 0)).collect()]
    assert got[0] == "North"
    got1 = [r[0] for r in df.select(clean_label("s", 1)).collect()]
    assert got1[1] == "GreLake" and got1[2] is None


def test_partial_scorer_examples():
    assert round(ref.partial_score("abcd", "xbcy")) == 57
    assert round(ref.partial_score("ab", "ba")) == 67
    cands = ["xbcy", "ba", "north yard", "", "yard north yard extra long candidate text"]
    for label in ["abcd", "ab", "north", "the north yard substation", "n"]:
        got = PartialScorer(cands).scores(label)
        for c, g in zip(cands, got):
            assert abs(g - ref.partial_score(label, c)) < 1e-9, (label, c)


def test_best_candidate_needs_few_scores(monkeypatch):
    # Made-up names; the best one must be that of scoring every candidate, ties to the first.
    draw = random.Random(3)
    names = ["".join(draw.choice("abcdefghij ") for _ in range(draw.choice([4, 9, 20, 70]))) for _ in range(3000)]
    scorer, scored = PartialScorer(names), []
    plain = PartialScorer.scores
    for label in ["abcd efgh xyz", "jihg", "q", "", names[5][::-1], "north abba cab"]:
        want = plain(scorer, label)
        monkeypatch.setattr(PartialScorer, "scores", lambda self, text, rows=None: scored.append(len(rows)) or plain(self, text, rows))
        assert scorer.best(label) == (int(want.argmax()), float(want.max())), label
    assert sum(scored) < 3000


def test_long_texts_are_compared_as_a_whole_first(monkeypatch):
    # Made-up labels with long tails of junk; few of them may be compared window by window.
    draw = random.Random(5)
    junk = lambda n: "".join(draw.choice("abcdefghij") for _ in range(n))
    names = ["north yard " + junk(draw.randint(90, 110)) for _ in range(300)]
    label = names[7][:60] + junk(50)
    scorer = PartialScorer(names)
    want = scorer.scores(label)
    assert [round(x, 9) for x in want[6:9]] == [round(ref.partial_score(label, name), 9) for name in names[6:9]]
    compared, plain = [], similarity._partial_big
    monkeypatch.setattr(similarity, "_partial_big", lambda s, l: compared.append(s) or plain(s, l))
    assert scorer.best(label) == (int(want.argmax()), float(want.max()))
    assert len(compared) < 100


def test_best_match_is_the_same_over_many_tiles(spark, monkeypatch):
    # Made-up labels and names.
    draw = random.Random(4)
    text = lambda: "".join(draw.choice("abcde ") for _ in range(draw.randint(1, 12)))
    labels = spark.createDataFrame([(text(),) for _ in range(40)], "label string")
    names = spark.createDataFrame([(text(), i) for i in range(90)], "candidate string, tie int")
    one = sorted(fuzzy.best_matches(labels, names, ["tie"]).collect())
    monkeypatch.setattr(fuzzy, "CANDIDATES_PER_TILE", 20)
    monkeypatch.setattr(fuzzy, "SHARED_CANDIDATES", 15)
    assert sorted(fuzzy.best_matches(labels, names, ["tie"]).collect()) == one


def test_labels_with_a_whole_name_are_matched_without_scoring(spark):
    # Made-up labels and names.
    draw = random.Random(7)
    text = lambda n: "".join(draw.choice("abc ñ") for _ in range(draw.randint(1, n)))
    lab = spark.createDataFrame([(draw.choice(["x", None]), t, t.strip()) for t in {text(9) for _ in range(60)}], "dom string, label string, norm string")
    cand = spark.createDataFrame([(draw.choice(["x", None]), t, t.strip(), i) for i, t in enumerate({text(6) for _ in range(25)})],
                                 "dom string, candidate string, cnorm string, tie int")
    names, want = cand.orderBy("tie").collect(), []
    for dom, label, norm in lab.collect():
        own = [r for r in names if r["dom"] == dom]
        best, score = PartialScorer([r["cnorm"] for r in own]).best(norm)
        if score == 100:
            want.append((dom, label, own[best]["candidate"], own[best]["tie"], 100.0))
    got = [tuple(r) for r in fuzzy.contained_matches(lab, cand, ["tie"], ["dom"]).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and 0 < len(got) < lab.count()


def test_labels_of_a_small_domain_are_scored_once(spark, monkeypatch):
    # Made-up names: one domain has many, the other two.
    monkeypatch.setattr(fuzzy, "CANDIDATES_PER_TILE", 20)
    monkeypatch.setattr(fuzzy, "SHARED_CANDIDATES", 0)
    names = spark.createDataFrame([("big", f"name {i}", i) for i in range(90)] + [("tiny", "yard", 0), ("tiny", "mill", 1)], "dom string, candidate string, tie int")
    labels = spark.createDataFrame([("big", "name 70"), ("tiny", "old yard"), ("none", "yard")], "dom string, label string")
    most, chunks = fuzzy._chunk_counts(names, ["dom"])
    assert most == 5 and sorted(labels.select("dom", chunks).collect()) == [("big", 5), ("none", 1), ("tiny", 1)]
    got = fuzzy.best_matches(labels, names, ["tie"], domain="dom").select("label", "candidate", "score").collect()
    assert sorted(got) == [("name 70", "name 7", 100.0), ("old yard", "yard", 100.0)]


def test_labels_are_scored_once(spark):
    found = demand.resolve_feed_labels(spark, data_dir("sf0.001"))
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().executedPlan().toString()


def test_feed_names(spark):
    # Made-up file names.
    files = ["harbor_2024_12.parquet", "old_mill_2024_01.parquet", "a_b", "plain", "", "_x_y", "__", "é_ü_1_2", None]
    got = spark.createDataFrame([(f,) for f in files], "f string").select(feed_from_file("f")).collect()
    assert [r[0] for r in got] == ["harbor", "old_mill", "", "", "", "", "", "é_ü", None]


def test_fuzzy_label_match_brute_force(spark):
    root = data_dir("sf0.001")
    aliases = demand.build_alias_dictionary(spark, root).toPandas()
    order = aliases.drop_duplicates("alias").sort_values("rank")
    expected = []
    for label in _labels(spark, "sf0.001"):
        best, best_alias = -1.0, None
        for a in order["alias"]:
            s = ref.partial_score(label, a)
            if s > best:
                best, best_alias = s, a
        for code in aliases.loc[aliases["alias"] == best_alias, "nombrecorto"]:
            expected.append((label, best_alias, code, round(best + 0.0) if abs(best % 1 - 0.5) > 1e-12
                             else 2 * round(best / 2)))
    cols, got = spark_rows(demand.fuzzy_label_match(spark, root))
    assert_same(got, normalised(expected), "fuzzy_label_match")


def test_fuzzy_match_blocked_error_bounds(spark):
    root = data_dir("sf0.01")
    exact = {r["variables"]: r["score"] for r in demand.fuzzy_label_match(spark, root).collect()}
    blocked = demand.fuzzy_match_blocked(spark, root).collect()
    labels = {r["variables"] for r in blocked}
    assert labels == set(exact)
    agree = sum(1 for r in blocked if r["score"] == exact[r["variables"]])
    assert agree >= 0.95 * len(blocked)
    for r in blocked[:50]:
        if r["alias"] is not None:
            assert abs(r["score"] - ref.partial_score(r["variables"], r["alias"])) <= 0.5


def test_consolidate_substations(spark):
    root = data_dir("odd")
    subs = spark.read.parquet(root + "/substations.parquet").toPandas()
    subs = subs[subs["nombrecorto"].notna()].sort_values("objectid")
    expected = []
    for code, g in subs.groupby("nombrecorto"):
        def text(c):
            vals = [v for v in g[c] if v is not None and v == v]
            return ref.dedupe_words(" ".join(vals)) if vals else None

        def mean(c):
            vals = [v for v in g[c] if v == v and v is not None]
            return sum(vals) / len(vals) if vals else None

        def first(c):
            vals = [v for v in g[c] if not pd.isna(v)]
            return min(vals).to_pydatetime() if vals else None

        expected.append((code, first("fechacreada"), first("fechamodifcjaa"), first("fechadecomisionamiento"),
                         text("idequipo"), text("idubicacion"), text("nombreestacion"),
                         text("estadoplanificacion"), text("region"), text("ubicacionmx"), text("estadomx"),
                         mean("x"), mean("y")))
    cols, got = spark_rows(demand.consolidate_substations(spark, root))
    assert_same(got, normalised(expected), "consolidate_substations")


def test_neighbourhood_example(spark):
    # The worked example: edges R>A, A>B, C>A, B>D, S>D scored from root R.
    edges = spark.createDataFrame([("R", "A"), ("A", "B"), ("C", "A"), ("B", "D"), ("S", "D")],
                                  "source string, destination string")
    roots = spark.createDataFrame([("R",)], "root string")
    got = {(r["target"]): r["score"] for r in graph_scores(edges, roots).collect()}
    assert got == {"A": 13, "B": 5, "C": 4, "D": 1, "R": 4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbourhood_scores_brute_force(spark, folder):
    root = data_dir(folder)
    edges = [(r["source"], r["destination"]) for r in grid.build_grid_edges(spark, root).collect()
             if r["source"] is not None and r["destination"] is not None and r["voltage"] != "400 kV"]
    roots = [r["nombrecorto"] for r in grid.select_region_roots(spark, root).collect()]
    want = normalised([(r, t, s) for (r, t), s in ref.neighbourhood_scores(edges, roots).items()])
    cols, got = spark_rows(grid.neighbourhood_scores(spark, root))
    assert_same(got, want, "neighbourhood_scores")


def test_assign_and_capital_mapping(spark):
    root = data_dir("sf0.01")
    scores = grid.neighbourhood_scores(spark, root).toPandas()
    attrs = grid.select_region_roots(spark, root).toPandas()
    attrs = attrs[attrs["attributed"]]
    top = scores[scores["score"] == scores.groupby("target")["score"].transform("max")].copy()
    top["ties"] = top.groupby("target")["target"].transform("count")
    m = top.merge(attrs, left_on="root", right_on="nombrecorto")
    want = normalised(m[["root", "target", "score", "ties", "region", "fullname"]]
                      .drop_duplicates().itertuples(index=False))
    cols, got = spark_rows(grid.assign_regions_by_score(spark, root))
    assert_same(got, want, "assign_regions_by_score")

    patches = spark.read.parquet(root + "/mapping_patches.parquet").toPandas()
    for c in ("parent", "target"):
        patches[c] = patches[c].str.strip()
    removes = set(patches.loc[patches["action"] == "remove", ["parent", "target"]].itertuples(index=False, name=None))
    kept = {(p, t, r, f) for p, t, r, f in m[["root", "target", "region", "fullname"]].itertuples(index=False)
            if (p, t) not in removes}
    adds = {tuple(x.strip() if isinstance(x, str) else x for x in row) for row in
            patches.loc[patches["action"] == "add", ["parent", "target", "region", "fullname"]].itertuples(index=False)}
    cols, got = spark_rows(grid.map_regions_capital(spark, root))
    assert_same(got, normalised(kept | adds), "map_regions_capital")


def _replay(rows: pd.DataFrame, key: list[str], drop_null_values: bool) -> pd.DataFrame:
    """Apply daily runs in order to an empty history, as the incremental jobs describe."""
    rows = rows.copy()
    rows["date"] = [None if pd.isna(d) else d.date() for d in pd.to_datetime(rows["date"])]
    rows = rows.astype(object).where(rows.notna(), None)
    rows["fetched_at"] = pd.to_datetime(rows["fetched_at"])
    rows["run"] = rows["fetched_at"].dt.date
    history = rows.iloc[0:0]
    for _, batch in sorted(rows.groupby("run"), key=lambda kv: kv[0]):
        stored = {tuple(None if pd.isna(v) else v for v in t) for t in history[key].itertuples(index=False)}
        new = batch[[tuple(None if pd.isna(v) else v for v in t) not in stored
                     for t in batch[key].itertuples(index=False)]]
        history = pd.concat([history, new])
        if drop_null_values:
            history = history[history["nominal"].notna()]
    return history


COLS = ["datetime", "date", "hour", "type", "weather_station", "station_id", "weather_variable",
        "nominal", "file_datetime"]


def test_update_weather_actuals_replay(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    rows = con.sql(f"WITH d AS ({DECODE_OBSERVATION_PAYLOADS}) SELECT d.*, p.fetched_at FROM d "
                   "JOIN weather_payloads p USING (payload_id)").df()
    want = _replay(rows, ["station_id", "weather_variable", "datetime"], True)
    cols, got = spark_rows(weather.update_weather_actuals(spark, root))
    assert_same(got, normalised(want[cols].itertuples(index=False)), "update_weather_actuals")


def test_update_weather_forecasts_replay(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    rows = con.sql(f"WITH d AS ({DECODE_FORECAST_PAYLOADS}) SELECT d.*, p.fetched_at FROM d "
                   "JOIN weather_payloads p USING (payload_id)").df()
    fixed = rows["hour"].str.replace(":03", ":30")
    hh = fixed.str.extract(r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$")
    rows["datetime"] = (pd.to_datetime(rows["date"]) + pd.to_timedelta(hh[0].astype(float), unit="h")
                        + pd.to_timedelta(hh[1].astype(float), unit="m"))
    rows["hour"] = fixed
    want = _replay(rows, ["station_id", "weather_variable", "datetime", "nominal"], False)
    cols, got = spark_rows(weather.update_weather_forecasts(spark, root).select(*COLS))
    assert_same(got, normalised(want[COLS].itertuples(index=False)), "update_weather_forecasts")


def test_strict_lookup_fails_on_unknown(spark):
    from wattline.operators.stations import strict_station_lookup
    stations = spark.read.parquet(data_dir("sf0.001") + "/weather_stations.parquet")
    # A made-up spelling that no catalogue lists.
    drops = spark.createDataFrame([("Nowhere Field",)], "weather_station string")
    with pytest.raises(Exception, match="unknown station spelling"):
        strict_station_lookup(drops, stations).collect()


def test_daily_runs_append_and_rerun(spark, tmp_path):
    from pyspark.sql import functions as F
    root = data_dir("sf0.01")
    payloads = spark.read.parquet(root + "/weather_payloads.parquet")
    stations = spark.read.parquet(root + "/weather_stations.parquet")
    days = sorted(r[0] for r in payloads.select(F.to_date("fetched_at")).distinct().collect())[:6]
    for name, load, key, drop in (
            ("actuals", weather.load_actuals_run, ["station_id", "weather_variable", "datetime"], True),
            ("forecasts", weather.load_forecasts_run, ["station_id", "weather_variable", "datetime", "nominal"], False)):
        table = str(tmp_path / name)
        for d in days:
            load(spark, table, payloads.where(F.to_date("fetched_at") == d), stations)
        before = spark.read.parquet(table).count()
        load(spark, table, payloads.where(F.to_date("fetched_at") == days[2]), stations)
        assert spark.read.parquet(table).count() == before
        stored = spark.read.parquet(table).drop("batch")
        keys = stored.select(*key).distinct().count()
        if drop:
            assert stored.where("nominal is null").count() == 0
        assert keys <= stored.count()
        subset = payloads.where(F.to_date("fetched_at").isin(days))
        at_once = (weather.updated_actuals if drop else weather.updated_forecasts)(subset, stations)
        cols, got = spark_rows(stored.select(*COLS))
        assert_same(got, normalised([tuple(r) for r in at_once.select(*COLS).collect()]), name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordered_scores_follow_file_order(spark, folder):
    root = data_dir(folder)
    lines = spark.read.parquet(root + "/grid_lines.parquet").toPandas()
    joints = spark.read.parquet(root + "/grid_joints.parquet").toPandas()
    rows = [(r.idubicacion, r.ubicacionmx, r.fuenteconeccion, r.destinoconeccion, r.nominalvoltage)
            for r in lines.itertuples()]
    for r in joints.itertuples():
        parts = r.idubicacion.split("-") if isinstance(r.idubicacion, str) else []
        part = (lambda i: parts[i] if len(parts) > i else None)
        rows.append((r.idubicacion, r.ubicacionmx, part(2), part(3), part(1) + " kV" if part(1) is not None else None))
    seen, edges = set(), []
    for row in rows:
        key = tuple(None if (isinstance(v, float)) else v for v in row)
        if key in seen:
            continue
        seen.add(key)
        s, d, v = (x.strip() if isinstance(x, str) else None for x in key[2:])
        if s is not None and d is not None and v != "400 kV":
            edges.append((s, d))
    roots = [r["nombrecorto"] for r in grid.select_region_roots(spark, root).collect()]
    want = normalised([(r, t, s) for (r, t), s in ref.ordered_scores(edges, roots).items()])
    cols, got = spark_rows(grid.neighbourhood_scores_ordered(spark, root))
    assert_same(got, want, "neighbourhood_scores_ordered")
