"""File sources: typed CSV drops, name-filtered recursive scans, drifting headers and feed tags.

Spreadsheet extracts and daily drops arrive as many files whose headers drift over time. All
readers take a declared schema, so types never depend on inference, and bind columns by header
name rather than position.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.text import feed_from_file

INDEX_COLUMNS = ("_c0", "", "Unnamed: 0", "index")


def _schema(schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def scan_csv(spark: SparkSession, paths, schema, columns: list[str] | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """Header CSV files with one header layout, read with the declared types of ``schema``.

    Columns are bound by header name. A leading unnamed index column written by spreadsheet
    tools is dropped, declared columns missing from the header are null, and ``columns``
    keeps a subset. Text that does not fit its type becomes null. Files with different headers
    need ``scan_drifting_csv``: one multi-file CSV scan binds columns by position.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    declared = _schema(schema)
    raw = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    typed = {f.name: f.dataType for f in declared.fields}

    def typed_col(c: str):
        t = typed.get(c)
        col = F.col(f"`{c}`")
        if t is None:
            return col
        if timestamp_format and t.simpleString() == "timestamp_ntz":
            # Whether text parses does not depend on the zone; the naive parse never sees one.
            fmt = F.lit(timestamp_format)
            return F.when(F.try_to_timestamp(col, fmt).isNotNull(),
                          F.to_timestamp_ntz(col, fmt)).alias(c)
        return col.try_cast(t).alias(c)

    out = raw.select(*[typed_col(c) for c in raw.columns if c not in INDEX_COLUMNS])
    for f in declared.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*(columns or [f.name for f in declared.fields]))


def list_files(spark: SparkSession, root: str, contains: str | None = None,
               prefix: str | None = None, suffix: str | None = None) -> DataFrame:
    """Files below ``root`` (recursively) whose name contains, starts or ends with the given
    text, with their modification time: ``(path, name, modification_time)``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    cond = F.lit(True)
    if contains:
        cond = cond & name.contains(contains)
    if prefix:
        cond = cond & name.startswith(prefix)
    if suffix:
        cond = cond & name.endswith(suffix)
    return files.where(cond).select("path", name.alias("name"),
                                    F.col("modificationTime").alias("modification_time"))


def scan_matching(spark: SparkSession, root: str, pattern: str, fmt: str = "parquet",
                  schema=None) -> DataFrame:
    """One table from every file below ``root`` whose name matches the glob ``pattern``."""
    reader = spark.read.format(fmt).option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    if schema is not None:
        reader = reader.schema(_schema(schema))
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(root)


def scan_drifting_csv(spark: SparkSession, paths: list[str], schema,
                      optional: tuple[str, ...] = ("id", "weather_station_api")) -> DataFrame:
    """Union of CSV drops whose headers differ.

    Files are grouped by their header line (each file's first line: line positions increase
    through a file, so the smallest position per file is its header; one row per file reaches
    the driver), each group is read in one scan with the declared types, and the groups are
    unioned by name; columns a group lacks are null. Columns listed in ``optional`` are kept
    only when declared.
    """
    declared = _schema(schema)
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("path"),
                                          F.monotonically_increasing_id().alias("_pos"))
    firsts = lines.groupBy("path").agg(F.min_by("value", "_pos").alias("header")).collect()
    groups: dict[str, list[str]] = defaultdict(list)
    for row in firsts:
        groups[row["header"]].append(row["path"])
    frames = [scan_csv(spark, group, declared) for group in groups.values()]
    if not frames:
        return spark.createDataFrame([], declared)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    keep = [c for c in out.columns if c not in optional or c in declared.fieldNames()]
    return out.select(*keep)


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """The first line of each file. Only the start of a file is read, many files at a time."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def first(path: str) -> str:
        place = jvm.org.apache.hadoop.fs.Path(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(place.getFileSystem(conf).open(place), "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    with ThreadPoolExecutor(32) as pool:
        return list(pool.map(first, paths))


def load_csv_files(spark: SparkSession, root: str, schema, suffix: str = ".csv") -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of all CSV files below ``root`` whose name ends in ``suffix``, whatever their headers.

    Columns are bound by header name: files with the same header are read in one scan. Declared
    columns that a file lacks are null and others are left out, a leading row number among them.
    A row is rejected if it has too many or too few fields, or text that does not fit a declared
    type; ``rejected`` holds its file, its fields as text and the reason. Text may hold anything,
    line breaks included; quotes within it are doubled. An unquoted empty field is null.
    """
    declared = _schema(schema)
    paths = [r["path"] for r in list_files(spark, root, suffix=suffix).collect()]
    groups: dict[str, list[str]] = defaultdict(list)
    for path, header in zip(paths, first_lines(spark, paths), strict=True):
        groups[header].append(path)
    raw = None
    for header, files in groups.items():
        names = next(csv.reader([header.removeprefix("\ufeff")]), [])
        text = StructType([StructField(f"_{at}", StringType()) for at in range(len(names))] + [StructField("_broken", StringType())])
        scan = (spark.read.schema(text).option("header", True).option("multiLine", True).option("escape", '"').option("lineSep", "\n")
                # What stands for an unquoted empty field; by default a quoted one would be null as well.
                .option("nullValue", "\0").option("columnNameOfCorruptRecord", "_broken").csv(files))
        at = {name: f"_{i}" for i, name in reversed([*enumerate(names)])}
        fields = [F.col(at[f.name]) if f.name in at else F.lit(None).cast("string") for f in declared.fields]
        part = scan.select(F.col("_metadata.file_path").alias("file"), F.struct(*[c.alias(f.name) for c, f in zip(fields, declared.fields, strict=True)])
                           .alias("fields"), "_broken")
        raw = part if raw is None else raw.unionByName(part)
    if raw is None:
        rows = spark.createDataFrame([], declared)
        text = ", ".join(f"`{name}`: string" for name in declared.fieldNames())
        return rows, spark.createDataFrame([], f"file string, fields struct<{text}>, reason string")
    typed = {f.name: F.col("fields")[f.name].try_cast(f.dataType) for f in declared.fields}
    misfit = [F.when(F.col("fields")[name].isNotNull() & value.isNull(), F.concat(F.lit(f"{name}: "), F.col("fields")[name]))
              for name, value in typed.items()]
    judged = raw.withColumn("reason", F.coalesce(F.when(F.col("_broken").isNotNull(), F.lit("number of fields")), *misfit))
    return (judged.where("reason is null").select(*[value.alias(name) for name, value in typed.items()]),
            judged.where("reason is not null").select("file", "fields", "reason"))


def with_source_tag(df: DataFrame, name: str = "source", feed: str = "feed") -> DataFrame:
    """Tag every row with the name of the file it came from and the feed that name encodes
    (the name without its last two ``_``-separated parts). For a table written by Spark (a
    folder of ``part-`` files) the folder's name is the file name."""
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/part-[^/]+$", 1)
    file_name = F.when(folder != "", folder).otherwise(F.col("_metadata.file_name"))
    return df.withColumn(name, file_name).withColumn(feed, feed_from_file(F.col(name)))
