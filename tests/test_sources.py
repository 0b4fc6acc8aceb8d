"""File sources round-trip through a fresh folder; override operators on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from wattline.operators.reconcile import override_by_key, override_by_pattern
from wattline.sources import files, tables
from wattline.sources.payloads import decode_observations

SCHEMA = ("source_file string, file_datetime timestamp_ntz, weather_station string, "
          "weather_variable string, nominal double, id string")


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_scans(spark, tmp_path):
    # Made-up drops: two header layouts, one with a leading index column, one with columns swapped.
    d = tmp_path / "drops"
    (d / "sub").mkdir(parents=True)
    _write(d / "FC_a_2024_01.csv", ",source_file,file_datetime,weather_station,weather_variable,nominal\n"
           "0,a,2024-01-01 06:00:00,Padiol,temp,12.5\n1,a,2024-01-01 06:00:00,Padiol,rh,bad\n")
    _write(d / "sub" / "FC_b_2024_02.csv", "nominal,weather_variable,weather_station,file_datetime,source_file\n"
           "7,ws,Grinor,2024-02-01 06:00:00,b\n")
    _write(d / "notes.txt", "not a drop\n")
    paths = [str(p) for p in sorted(d.rglob("FC_*.csv"))]
    out = files.scan_drifting_csv(spark, paths, SCHEMA).orderBy("source_file", "weather_variable")
    rows = [tuple(r) for r in out.select("source_file", "weather_station", "weather_variable", "nominal").collect()]
    assert rows == [("a", "Padiol", "rh", None), ("a", "Padiol", "temp", 12.5), ("b", "Grinor", "ws", 7.0)]
    listed = files.list_files(spark, str(d), prefix="FC_", suffix=".csv")
    assert sorted(r["name"] for r in listed.collect()) == ["FC_a_2024_01.csv", "FC_b_2024_02.csv"]
    single = files.scan_csv(spark, paths[0], SCHEMA)
    assert single.count() == 2 and "_c0" not in single.columns


def test_source_tag_and_matching(spark, tmp_path):
    root = tmp_path / "facts"
    for name, n in (("harbor_2024_03", 3), ("lakes_north_2024_04", 2)):
        spark.range(n).write.parquet(str(root / f"{name}.parquet"))
    tagged = files.with_source_tag(files.scan_matching(spark, str(root), "*.parquet"))
    feeds = sorted({r["feed"] for r in tagged.collect()})
    assert feeds == ["harbor", "lakes_north"]
    assert tagged.count() == 5
    assert os.path.isdir(root)


def test_overrides(spark):
    # Made-up codes and names.
    df = spark.createDataFrame([("A1", "old", "r1"), ("B2", "keep", "r2"), (None, "none", "r3")],
                               "code string, name string, region string")
    fixes = spark.createDataFrame([("A1", "new", None)], "code string, name string, region string")
    got = {r["code"]: (r["name"], r["region"]) for r in override_by_key(df, "code", fixes).collect()}
    assert got == {"A1": ("new", "r1"), "B2": ("keep", "r2"), None: ("none", "r3")}
    pat = override_by_pattern(df, "name", "ee", {"code": "TRPP"}).collect()
    assert [r["code"] for r in pat] == ["A1", "TRPP", None]


def test_csv_timestamp_format(spark, tmp_path):
    # Made-up drop with day-first times, one of them not a time.
    path = tmp_path / "d.csv"
    _write(path, "file_datetime,nominal\n10/03/2024 02:30,1\nsoon,2\n")
    rows = files.scan_csv(spark, str(path), "file_datetime timestamp_ntz, nominal double",
                          timestamp_format="dd/MM/yyyy HH:mm").collect()
    assert [r["file_datetime"] for r in rows] == [dt.datetime(2024, 3, 10, 2, 30), None]


def test_payload_syntax_is_judged_apart_from_its_shape(spark):
    # Made-up bodies: text after the JSON, an empty field in place of a part, a cut-off body, odd members and plain numbers.
    record = '{"DATE_TIME":"2024-01-03 10:00:00","TEMPERATURE":"4","HUMIDITY":7}'
    good = '{"RESPONSE":{"AIRPORT":{"DATA":[%s]},"HOURLY":%s}}'
    bodies = [good % (record, '""'), good % (record, '""') + " trailing <html>", good % (record, '""') + ",{}", good % (record, "{"),
              good % (f'null,"x",{record}', '{"DATA":[{"DATE_TIME":"2024-01-03 11:00:00"}]}'), "[]", '""', "", "  "]
    rows = [(i, "1", "airport", dt.datetime(2024, 1, 4), body) for i, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, tables.SCHEMAS["weather_payloads"])
    stations = spark.createDataFrame([], tables.SCHEMAS["weather_stations"])
    got, bad = decode_observations(payloads, stations)
    assert sorted(((r.payload_id, r.weather_variable, r.nominal, r.hour) for r in got.collect()), key=repr) == [
        (0, "humidity", 7.0, "10:00"), (0, "temperature", 4.0, "10:00"), (4, "humidity", 7.0, "10:00"), (4, "humidity", None, "11:00"),
        (4, "temperature", 4.0, "10:00"), (4, "temperature", None, "11:00")]
    assert sorted(r.payload_id for r in bad.collect()) == [1, 2, 3, 7, 8]


def test_files_with_any_header_give_one_typed_table(spark, tmp_path):
    # Made-up drops: swapped columns, a row number, a missing column, odd text, wrong values and a broken row.
    (tmp_path / "a" / "b").mkdir(parents=True)
    _write(tmp_path / "a" / "1.csv", ',id,at,text,n\n0,x,2024-01-02T03:04:05.000006,"say ""hi"", \n\\ bye ",1.5\n1,,,"",NaN\n2,x,,t,n/a\n')
    _write(tmp_path / "a" / "b" / "2.csv", "n,text\n7, é \n8\n9,a,b\n")
    _write(tmp_path / "a" / "3.csv", "n,text\n")
    _write(tmp_path / "a" / "4.csv.old", "n,text\n1,old\n")
    rows, rejected = files.load_csv_files(spark, str(tmp_path), "text string, n double, at timestamp_ntz, missing int")
    got = sorted((tuple(r) for r in rows.collect()), key=repr)
    assert repr(got) == repr(sorted([('say "hi", \n\\ bye ', 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 6), None), ("", float("nan"), None, None),
                                     (" é ", 7.0, None, None)], key=repr))
    assert sorted((r.file.rsplit("/", 1)[1], r.fields.n, r.reason) for r in rejected.collect()) == [
        ("1.csv", "n/a", "n: n/a"), ("2.csv", "8", "number of fields"), ("2.csv", "9", "number of fields")]
    assert rows.count() == 3 and rejected.count() == 3
    (tmp_path / "none").mkdir()
    assert [part.count() for part in files.load_csv_files(spark, str(tmp_path / "none"), "n int")] == [0, 0]
