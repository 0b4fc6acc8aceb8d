"""Weather jobs: forecast vintages, observed actuals, payload ingestion and vendor history.

Forecast and actual rows arrive from three places: flat drops of earlier files, landed
service payloads, and the vendor's station history. The jobs here rebuild the whole tables
from drops, apply daily increments from payloads, and summarise and score the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import StringType, StructType
from pyspark.sql import functions as F

from ..functions.measures import recode_variable
from ..functions.timeparts import hours_between, ntz, repair_half_hour as _repair, trunc_hour
from ..operators import incremental, stations as st, vintages
from ..operators.reconcile import reconcile_observations as _reconcile
from ..session import output_dir, written
from ..sources.files import load_csv_files
from ..sources.payloads import decode_forecasts, decode_observations
from ..sources.sinks import publish, write_batch_delta, write_table
from ..sources.store import path_exists
from ..sources.tables import Tables

CUTOFF = dt.datetime(2024, 7, 1)
FORECAST_COLUMNS = ["datetime", "date", "hour", "type", "weather_station", "station_id",
                    "weather_variable", "nominal", "file_datetime"]
ACTUAL_COLUMNS = ["datetime", "date", "hour", "type", "weather_station", "station_id",
                  "weather_variable", "nominal"]
VINTAGE_COLUMNS = FORECAST_COLUMNS + ["last_fc", "forecast_recency", "forecast_days_ap"]


# ---------------------------------------------------------------- drops: variables and stations

def recode_weather_variables(spark: SparkSession, root: str) -> DataFrame:
    """Every raw variable code in the drops, its canonical name (null if unmapped) and row count."""
    drops = Tables(spark, root).weather_drops
    return (drops.where(F.col("weather_variable").isNotNull())
            .groupBy("weather_variable").agg(F.count("*").alias("rows"))
            .select("weather_variable", recode_variable("weather_variable").alias("canonical"), "rows"))


def lookup_station_strict(spark: SparkSession, root: str) -> DataFrame:
    """Each raw station spelling in the drops with its canonical name and id; fails on unknowns."""
    t = Tables(spark, root)
    return st.strict_station_lookup(t.weather_drops, t.weather_stations)


def select_stations(spark: SparkSession, root: str, country: str | None = "KX",
                    kind: str | None = None) -> DataFrame:
    """Catalogue stations of a country with complete records, or of one service kind."""
    return st.select_stations(Tables(spark, root).weather_stations, country=country, kind=kind)


def profile_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Per (kind, type) of the drops: rows, stations, newest target and issue, raw variables."""
    drops = Tables(spark, root).weather_drops
    return drops.groupBy("kind", "type").agg(
        F.count("*").alias("rows"),
        F.count_distinct("weather_station").alias("stations"),
        F.max("datetime").alias("newest_datetime"),
        F.max("file_datetime").alias("newest_file_datetime"),
        F.array_sort(F.collect_set("weather_variable")).alias("variables"))


# ---------------------------------------------------------------- forecasts from drops

def _forecast_drops(drops: DataFrame) -> DataFrame:
    return drops.where(F.col("kind") == "forecast")


def repair_half_hour(spark: SparkSession, root: str) -> DataFrame:
    """Forecast drop rows with ':03' hours rewritten as ':30' and the target time rebuilt."""
    rows = _forecast_drops(Tables(spark, root).weather_drops)
    return _repair(rows).select("source_file", "origin", "file_datetime", "datetime", "date", "hour",
                                "type", "weather_station", "station_id", "weather_variable", "nominal")


def backfill_rows(drops: DataFrame) -> DataFrame:
    """Archived forecasts whose issue date is wholly absent from the current drops."""
    fc = _forecast_drops(drops)
    current_dates = (fc.where(F.col("origin").isin("legacy", "drop"))
                     .select(F.to_date("file_datetime").alias("_issue_date"))
                     .where(F.col("_issue_date").isNotNull()).distinct())
    archive = (fc.where((F.col("origin") == "archive") & F.col("nominal").isNotNull())
               .withColumn("_issue_date", F.to_date("file_datetime")))
    return (archive.join(current_dates, "_issue_date", "left_anti")
            .select("source_file", "file_datetime", "datetime", "date", "hour", "type",
                    "weather_station", "station_id", "weather_variable", "nominal"))


def backfill_missing_issues(spark: SparkSession, root: str) -> DataFrame:
    """Archive forecasts added only for issue dates the current drops lack entirely."""
    return backfill_rows(Tables(spark, root).weather_drops)


def flag_latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast drop rows with latest-vintage flag, recency rank and lead days."""
    rows = _forecast_drops(Tables(spark, root).weather_drops).select(
        "source_file", "origin", "file_datetime", "datetime", "date", "hour", "type",
        "weather_station", "station_id", "weather_variable", "nominal")
    return vintages.annotate_vintages(rows)


def fill_station_id_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Drop rows where every row of a raw station spelling carries the same service id."""
    drops = Tables(spark, root).weather_drops.select(
        "source_file", "origin", "kind", "file_datetime", "datetime", "weather_station",
        "weather_variable", "nominal", "station_id")
    return vintages.fill_id_by_name(drops)


def collapse_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows collapsed to one per target, value and latest flag, with the newest issue."""
    flagged = flag_latest_forecasts(spark, root)
    return vintages.collapse_vintages(flagged).select(
        "datetime", "date", "hour", "type", "weather_station", "weather_variable", "nominal",
        "station_id", "last_fc", "file_datetime")


def forecast_rows(drops: DataFrame, stations: DataFrame) -> DataFrame:
    """Forecast rows of the current files and of backfilled archive issues, recoded, resolved and repaired."""
    current = (_forecast_drops(drops).where(F.col("origin").isin("legacy", "drop"))
               .select("source_file", "file_datetime", "datetime", "date", "hour", "type",
                       "weather_station", "station_id", "weather_variable", "nominal"))
    rows = current.unionByName(backfill_rows(drops))
    rows = (rows.withColumn("weather_variable", recode_variable("weather_variable"))
            .where(F.col("weather_variable").isNotNull()))
    return _repair(st.resolve_station_names(rows, stations)).select(*FORECAST_COLUMNS)


def rebuilt_forecasts(drops: DataFrame, stations: DataFrame) -> DataFrame:
    """The whole forecast table from ``forecast_rows``: de-duplicated, flagged, id-filled, collapsed and ranked."""
    rows = forecast_rows(drops, stations)
    # The id fill does not read the latest flag and the flag does not read the id, so the
    # fill runs first, from ids taken off the rows before de-duplication (same pairs). One
    # hash partitioning on the vintage key then serves the de-duplication, both windows and
    # the collapse, whose keys all contain it: a single shuffle of the forecast rows.
    ids = vintages.ids_by_name(rows)
    keyed = rows.repartition(*vintages.LATEST_KEY).distinct()
    filled = vintages.fill_id_by_name(keyed, ids=ids)
    collapsed = vintages.collapse_vintages(vintages.flag_latest(filled))
    ranked = vintages.lead_days(vintages.rank_recency(collapsed))
    return ranked.select(*VINTAGE_COLUMNS)


def rebuild_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the forecast table from all drops; the new version takes the place of the last."""
    t = Tables(spark, root)
    return publish(rebuilt_forecasts(t.weather_drops, t.weather_stations), output_dir(spark, "forecasts"))


def latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The latest forecast per station, variable and target time, with its lead in days."""
    t = Tables(spark, root)
    fc = rebuilt_forecasts(t.weather_drops, t.weather_stations)
    return fc.where(F.col("last_fc")).select(
        "weather_station", "station_id", "weather_variable", "type", "datetime", "nominal",
        "file_datetime", "forecast_days_ap")


def day_ahead_weather(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """What was forecast for every target time at the end of the day ``days`` before it.

    Only forecasts issued so many days ahead count, so a demand forecast tested with them knows
    no more than it would have known. Where the newest of them disagree, their mean is taken.
    """
    t = Tables(spark, root)
    rows = forecast_rows(t.weather_drops, t.weather_stations).where(F.col("nominal").isNotNull() & ~F.isnan("nominal"))
    ahead = rows.where(F.datediff(F.to_date("datetime"), F.to_date("file_datetime")) >= days)
    key = ["weather_station", "weather_variable", "type", "datetime"]
    issues = ahead.groupBy(*key, "file_datetime").agg(F.expr("avg(DISTINCT nominal)").alias("nominal"))
    return issues.groupBy(*key).agg(F.max_by("nominal", "file_datetime").alias("nominal"), F.max("file_datetime").alias("file_datetime"))


# ---------------------------------------------------------------- raw weather files

RAW_COLUMNS = ("source_file string, origin string, kind string, file_datetime timestamp_ntz, datetime timestamp_ntz, date date, "
               "hour string, type string, weather_station string, station_id bigint, weather_variable string, nominal double")


def load_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """One typed table from all CSV files below ``folder``, whatever their headers; rows that don't
    fit go to a table of rejected rows with their file and reason."""
    rows, rejected = load_csv_files(spark, folder, RAW_COLUMNS)
    path = output_dir(spark, "weather-rows")
    write_table(rejected, path + "/rejected")
    return publish(rows, path + "/rows")


# ---------------------------------------------------------------- actuals from drops

def actual_rows(drops: DataFrame, stations: DataFrame) -> DataFrame:
    """Actual drop rows with hours cut to 'HH:MM', variables recoded and stations resolved."""
    rows = (drops.where(F.col("kind") == "actual")
            .withColumn("hour", F.substring("hour", 1, 5))
            .withColumn("weather_variable", recode_variable("weather_variable"))
            .where(F.col("weather_variable").isNotNull()))
    rows = st.resolve_station_names(rows, stations)
    return rows.select(*ACTUAL_COLUMNS)


def reconcile_observations(spark: SparkSession, root: str) -> DataFrame:
    """One mean value per observation key over the distinct values of all actual drops."""
    t = Tables(spark, root)
    return _reconcile(actual_rows(t.weather_drops, t.weather_stations))


def rebuild_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the actuals table from all drops; the new version takes the place of the last."""
    return publish(reconcile_observations(spark, root), output_dir(spark, "actuals"))


# ---------------------------------------------------------------- forecast skill

def forecast_pairs(drops: DataFrame, stations: DataFrame) -> DataFrame:
    """Rebuilt forecasts beside the mean rebuilt actual of their (station, variable, target)."""
    fc = rebuilt_forecasts(drops, stations)
    act = (_reconcile(actual_rows(drops, stations))
           .groupBy("station_id", "weather_variable", "datetime")
           .agg(F.avg("nominal").alias("actual")))
    return fc.join(act, ["station_id", "weather_variable", "datetime"], "left")


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Pair count, mean absolute error and bias per station, variable and lead days."""
    t = Tables(spark, root)
    pairs = forecast_pairs(t.weather_drops, t.weather_stations).where(F.col("actual").isNotNull())
    err = F.col("nominal") - F.col("actual")
    return pairs.groupBy("station_id", "weather_variable", "forecast_days_ap").agg(
        F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


def _bias_levels(train: DataFrame, shrink: float):
    """Median training error at three levels: variable, (variable, lead), (station, variable,
    lead). Medians minimise absolute error; ``percentile_approx`` keeps a bounded sketch per
    group, so a station holding a third of the rows costs no more memory than a small one."""
    med = F.percentile_approx("err", 0.5, 10000)
    return (train.groupBy("weather_variable").agg(med.alias("m1"), F.count("*").alias("n1")),
            train.groupBy("weather_variable", "forecast_days_ap").agg(med.alias("m2"), F.count("*").alias("n2")),
            train.groupBy("station_id", "weather_variable", "forecast_days_ap").agg(
                med.alias("m3"), F.count("*").alias("n3")))


def _with_corrections(rows: DataFrame, levels, shrink: float) -> DataFrame:
    """Rows with c0..c3: no correction, then each level's median shrunk towards the coarser
    level by n / (n + shrink)."""
    by_var, by_lead, by_station = levels
    joined = (rows.join(by_var, "weather_variable", "left")
              .join(by_lead, ["weather_variable", "forecast_days_ap"], "left")
              .join(by_station, ["station_id", "weather_variable", "forecast_days_ap"], "left"))

    def blend(m, n, base):
        w = F.col(n) / (F.col(n) + F.lit(shrink))
        return F.when(F.col(m).isNull(), base).otherwise(w * F.col(m) + (1 - w) * base)

    c1 = blend("m1", "n1", F.lit(0.0))
    c2 = blend("m2", "n2", c1)
    c3 = blend("m3", "n3", c2)
    return joined.withColumns({"c0": F.lit(0.0), "c1": c1, "c2": c2, "c3": c3})


def forecast_coverage(spark: SparkSession, root: str, min_lead_days: int = 1) -> DataFrame:
    """Per station and variable: distinct target times in the rebuilt forecast table, those
    with a latest forecast issued at least ``min_lead_days`` calendar days ahead, and their
    share."""
    t = Tables(spark, root)
    fc = rebuilt_forecasts(t.weather_drops, t.weather_stations).where(F.col("last_fc"))
    ahead = F.when(F.col("forecast_days_ap") >= min_lead_days, F.col("datetime"))
    return (fc.groupBy("weather_station", "station_id", "weather_variable")
            .agg(F.count_distinct("datetime").alias("targets"),
                 F.count_distinct(ahead).alias("ahead"))
            .withColumn("share", F.col("ahead") / F.col("targets")))


def forecast_bias_correction(spark: SparkSession, root: str, split: dt.datetime = CUTOFF,
                             shrink: float = 20.0, validation_days: int = 91, z: float = 2.0) -> DataFrame:
    """Corrected forecasts for targets from ``split`` on, learned from earlier pairs.

    A correction is a median training error (the value minimising absolute error) at one of
    four levels: none, per variable, per (variable, lead) or per (station, variable, lead),
    each finer median shrunk towards the coarser one. The level is chosen per variable by
    fitting on training pairs older than ``validation_days`` before ``split`` and scoring on
    the rest of the training period: a level is used only when its mean gain in absolute error
    there exceeds ``z`` standard errors, otherwise forecasts pass unchanged. The chosen level
    is then refitted on all training pairs. Everything is grouped aggregation and
    joins; nothing reaches the driver.
    """
    t = Tables(spark, root)
    pairs = forecast_pairs(t.weather_drops, t.weather_stations)
    split_lit = ntz(split)
    valid_lit = ntz(split - dt.timedelta(days=validation_days))
    train = (pairs.where((F.col("datetime") < split_lit) & F.col("actual").isNotNull())
             .withColumn("err", F.col("nominal") - F.col("actual")))
    early, late = train.where(F.col("datetime") < valid_lit), train.where(F.col("datetime") >= valid_lit)
    scored = _with_corrections(late, _bias_levels(early, shrink), shrink)
    # Per validation row, how much level k lowers the absolute error; a level counts only when
    # its mean gain exceeds z standard errors, so noise is never mistaken for bias.
    gains = [(F.abs(F.col("err")) - F.abs(F.col("err") - F.col(f"c{k}"))) for k in range(1, 4)]
    maes = scored.groupBy("weather_variable").agg(
        F.count("*").alias("n"),
        *[F.avg(g).alias(f"g{k}") for k, g in enumerate(gains, start=1)],
        *[F.stddev(g).alias(f"s{k}") for k, g in enumerate(gains, start=1)])
    best = F.lit(0)
    best_gain = F.lit(0.0)
    for k in range(1, 4):
        significant = F.col(f"g{k}") > F.lit(z) * F.coalesce(F.col(f"s{k}"), F.lit(0.0)) / F.sqrt("n")
        better = significant & (F.col(f"g{k}") > best_gain)
        best = F.when(better, F.lit(k)).otherwise(best)
        best_gain = F.when(better, F.col(f"g{k}")).otherwise(best_gain)
    chosen = maes.select("weather_variable", best.alias("level"))
    test = _with_corrections(pairs.where(F.col("datetime") >= split_lit), _bias_levels(train, shrink), shrink)
    test = test.join(chosen, "weather_variable", "left")
    correction = F.coalesce(F.when(F.col("level") == 1, F.col("c1")).when(F.col("level") == 2, F.col("c2"))
                            .when(F.col("level") == 3, F.col("c3")), F.lit(0.0))
    return test.select("station_id", "weather_variable", "datetime", "file_datetime", "nominal",
                       (F.col("nominal") - correction).alias("corrected"))


# ---------------------------------------------------------------- landed payloads

def decode_observation_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Long temperature and humidity rows from landed airport and station responses; bodies that
    are not valid JSON go to a quarantine table."""
    t = Tables(spark, root)
    rows, rejected = decode_observations(t.weather_payloads, t.weather_stations)
    write_table(rejected, output_dir(spark, "observation-quarantine"))
    return rows


def decode_observation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Observation payloads whose body is not valid JSON."""
    t = Tables(spark, root)
    return decode_observations(t.weather_payloads, t.weather_stations)[1]


def decode_forecast_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Long forecast rows per station, variable and target from landed service responses; bodies
    that are not valid JSON or name an unknown service go to a quarantine table."""
    t = Tables(spark, root)
    rows, rejected = decode_forecasts(t.weather_payloads, t.weather_stations)
    write_table(rejected, output_dir(spark, "forecast-quarantine"))
    return rows


def decode_forecast_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Forecast payloads that are not valid JSON or name an unknown service."""
    t = Tables(spark, root)
    return decode_forecasts(t.weather_payloads, t.weather_stations)[1]


def observation_batch_rows(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    rows, _ = decode_observations(payloads, stations)
    return rows.select(*FORECAST_COLUMNS)


def forecast_batch_rows(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    rows, _ = decode_forecasts(payloads, stations)
    return _repair(rows).select(*FORECAST_COLUMNS)


def _split(rows: DataFrame, cutoff: dt.datetime):
    c = ntz(cutoff)
    return rows.where(F.col("file_datetime") < c), rows.where(~(F.col("file_datetime") < c))


def append_new_observations(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Observations issued before ``cutoff`` as history, later ones appended by key novelty."""
    t = Tables(spark, root)
    history, batch = _split(observation_batch_rows(t.weather_payloads, t.weather_stations), cutoff)
    return incremental.append_new_observations(history, batch)


def append_changed_forecasts(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Forecasts issued before ``cutoff`` as history, later ones appended when the value is new."""
    t = Tables(spark, root)
    history, batch = _split(forecast_batch_rows(t.weather_payloads, t.weather_stations), cutoff)
    return incremental.append_changed_forecasts(history, batch)


def _with_runs(rows: DataFrame) -> DataFrame:
    """Tag rows with their daily run (date of issue) and the run's time (its newest issue).

    The run table has one row per day and is stored, so Spark knows that it is small and
    tagging does not shuffle the rows.
    """
    rows = rows.withColumn("_run", F.to_date("file_datetime"))
    runs = written(rows.groupBy("_run").agg(F.max("file_datetime").alias("_run_time")), "weather-runs")
    return rows.join(runs, "_run", "left")


def run_actuals_update(history: DataFrame, batch: DataFrame) -> DataFrame:
    """One daily run over stored actuals: the new rows it adds (for an append or a delta file)."""
    added = incremental.anti_join_null_safe(batch, history, incremental.OBSERVATION_KEY)
    return added.where(F.col("nominal").isNotNull())


def run_forecasts_update(history: DataFrame, batch: DataFrame) -> DataFrame:
    """One daily run over stored forecasts: the changed values it adds."""
    return incremental.anti_join_null_safe(batch, history, incremental.FORECAST_VALUE_KEY)


def updated_actuals(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Final actuals history after applying every daily run in order, tagged with ``_run_time``.

    Equal to replaying ``run_actuals_update`` run by run: each key keeps the non-null rows of
    the first run that delivered a non-null value for it. Computed in one pass with a per-key
    window instead of a driver loop over runs.
    """
    rows = _with_runs(observation_batch_rows(payloads, stations))
    kept = incremental.first_valued_run_rows(rows, "_run", incremental.OBSERVATION_KEY)
    return kept.drop("_run")


def updated_forecasts(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Final forecast vintage store after every daily run, tagged with ``_run_time``."""
    rows = _with_runs(forecast_batch_rows(payloads, stations))
    kept = incremental.first_run_rows(rows, "_run", incremental.FORECAST_VALUE_KEY)
    return kept.drop("_run")


def _stored_runs(spark: SparkSession, table: str, label: str, schema) -> DataFrame | None:
    if not path_exists(spark, table):
        return None
    stored = spark.read.schema(schema.add("batch", StringType())).parquet(table)
    return stored.where(F.col("batch") != label).select(*schema.fieldNames()[:-1])


def _append_run(spark: SparkSession, table: str, rows: DataFrame, rule, columns: list[str]) -> str:
    """Apply one run's rows to the batch-labelled ``table`` with ``rule(history, rows)``.

    The history excludes the run's own label, and the run's new rows replace that label's
    partition (dynamic overwrite), so rerunning a run adds nothing. Returns the label.
    """
    from ..functions.timeparts import batch_label
    label = rows.select(batch_label(F.max("file_datetime"))).first()[0]
    if label is None:
        return label
    schema = rows.select(*columns).schema
    history = _stored_runs(spark, table, label, StructType.fromJson(schema.jsonValue()))
    empty = spark.createDataFrame([], schema)
    new = rule(history if history is not None else empty, rows.select(*columns))
    (new.select(*columns).withColumn("batch", F.lit(label)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))
    return label


def load_actuals_run(spark: SparkSession, table: str, payloads: DataFrame, stations: DataFrame) -> str:
    """One daily run of the actuals load: decode the run's payloads and append the rows whose
    observation key was never stored (null values dropped) under the run's batch label."""
    return _append_run(spark, table, observation_batch_rows(payloads, stations), run_actuals_update,
                       FORECAST_COLUMNS)


def load_forecasts_run(spark: SparkSession, table: str, payloads: DataFrame, stations: DataFrame) -> str:
    """One daily run of the forecast load: decode and repair the run's payloads and append the
    values never stored for their target under the run's batch label (append-only vintages)."""
    return _append_run(spark, table, forecast_batch_rows(payloads, stations), run_forecasts_update,
                       FORECAST_COLUMNS)


def update_weather_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Daily incremental actuals: each run's new rows are written under its batch label."""
    t = Tables(spark, root)
    path = output_dir(spark, "actuals-batches")
    write_table(decode_observations(t.weather_payloads, t.weather_stations)[1], output_dir(spark, "observation-quarantine"))
    rows = updated_actuals(t.weather_payloads, t.weather_stations)
    write_batch_delta(rows, path, "_run_time")
    return spark.read.schema(rows.select(*FORECAST_COLUMNS).schema).parquet(path).select(*FORECAST_COLUMNS)


def update_weather_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Daily incremental forecasts: append-only vintage store, flags computed on read."""
    t = Tables(spark, root)
    path = output_dir(spark, "forecast-batches")
    write_table(decode_forecasts(t.weather_payloads, t.weather_stations)[1], output_dir(spark, "forecast-quarantine"))
    rows = updated_forecasts(t.weather_payloads, t.weather_stations)
    write_batch_delta(rows, path, "_run_time")
    stored = spark.read.schema(rows.select(*FORECAST_COLUMNS).schema).parquet(path).select(*FORECAST_COLUMNS)
    return vintages.annotate_vintages(stored).select(*VINTAGE_COLUMNS)


# ---------------------------------------------------------------- vendor station history

def history_long(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Vendor records in long form: hourly temp, rhum, wspd rows and daily prcp rows, with the
    catalogue name and service id. A station missing from the catalogue fails the job."""
    hourly = F.array(*[F.struct(F.lit(v).alias("weather_variable"), F.col(v).alias("nominal"))
                       for v in ("temp", "rhum", "wspd")])
    daily = F.array(F.struct(F.lit("prcp").alias("weather_variable"), F.col("prcp").alias("nominal")))
    values = (F.when(F.col("granularity") == "hourly", hourly)
              .when(F.col("granularity") == "daily", daily))
    catalogue = stations.select(F.col("id").alias("station"), F.col("name").alias("_name"),
                                F.col("station_id"), F.lit(True).alias("_known"))
    joined = records.join(catalogue, "station", "left")
    name = F.when(F.col("_known").isNull(),
                  F.raise_error(F.concat(F.lit("station missing from catalogue: "),
                                         F.coalesce(F.col("station"), F.lit("null"))))
                  ).otherwise(F.col("_name")).cast("string")
    return (joined.select(F.col("time").alias("datetime"), name.alias("weather_station"),
                          "station_id", "granularity", F.inline(values))
            .select("datetime", "weather_station", "station_id", "weather_variable", "nominal",
                    "granularity"))


def weather_history_long(spark: SparkSession, root: str) -> DataFrame:
    """Vendor station records reshaped into long rows with canonical station name and id."""
    t = Tables(spark, root)
    return history_long(t.station_records, t.weather_stations)


#: Names under which the measured history publishes the vendor's variables.
MEASURED_NAMES = {"temp": "temperature", "rhum": "humidity", "wspd": "wind_speed", "prcp": "rain"}


def measured_weather_history(spark: SparkSession, root: str, country: str = "KX", start: dt.datetime = incremental.DEFAULT_START,
                             end: dt.datetime | None = None) -> DataFrame:
    """What the stations of one country have measured from ``start`` to ``end``, both included.

    Values that the vendor modelled are left out; a record that doesn't say so counts as measured.
    """
    t = Tables(spark, root)
    picked = st.select_stations(t.weather_stations, country=country).select(F.col("id").alias("station"))
    records = t.station_records.where((F.col("time") >= ntz(start)) & ~F.coalesce("modelled", F.lit(False)))
    if end is not None:
        records = records.where(F.col("time") <= ntz(end))
    names = F.create_map(*[F.lit(text) for pair in MEASURED_NAMES.items() for text in pair])
    return (history_long(records.join(F.broadcast(picked), "station", "left_semi"), t.weather_stations)
            .withColumn("weather_variable", names[F.col("weather_variable")]))


def _cut(cutoff: dt.datetime):
    c = ntz(cutoff)
    return c, ntz(cutoff - dt.timedelta(days=2))


def extraction_window(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF,
                      now: dt.datetime | None = None) -> DataFrame:
    """Per granularity, the time range the next vendor fetch must cover."""
    t = Tables(spark, root)
    c, _ = _cut(cutoff)
    stored = history_long(t.station_records.where(F.col("time") < c), t.weather_stations)
    return incremental.extraction_window(stored, now or cutoff + dt.timedelta(hours=1))


def append_after_high_water(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Records before ``cutoff`` as history plus later records newer than each granularity's mark."""
    records = Tables(spark, root).station_records
    c, c2 = _cut(cutoff)
    return incremental.append_after_high_water(
        records.where(F.col("time") < c), records.where(F.col("time") >= c2), "time", ["granularity"])


def updated_history(records: DataFrame, stations: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Stored history (records before ``cutoff``) and what the next fetch adds to it: the records
    from the start of each granularity's extraction window on, newer than its stored maximum."""
    c, _ = _cut(cutoff)
    history = history_long(records.where(F.col("time") < c), stations)
    window = incremental.extraction_window(history, cutoff)
    fetched = (records.join(window.select(F.col("granularity").alias("_g"), F.col(window.columns[1]).alias("_from")),
                            F.col("granularity").eqNullSafe(F.col("_g")), "left")
               .where(F.col("_from").isNull() | (F.col("time") >= F.col("_from"))).select(*records.columns))
    batch = history_long(fetched, stations)
    return incremental.append_after_high_water(history, batch, "datetime", ["granularity"])


def update_weather_history(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Append vendor history after the stored high-water mark; writes hourly, daily and all."""
    t = Tables(spark, root)
    out = updated_history(t.station_records, t.weather_stations, cutoff)
    return publish(out, output_dir(spark, "weather-history"), ["granularity"])


def daily_summary(records: DataFrame) -> DataFrame:
    """Per station and day: temperature range and mean, mean humidity and wind, hours with a
    temperature (from de-duplicated hourly records) and the day's rainfall."""
    hourly = (records.where(F.col("granularity") == "hourly").distinct()
              .groupBy("station", F.to_date("time").alias("day")).agg(
                  F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
                  F.avg("temp").alias("temp_mean"), F.avg("rhum").alias("rhum_mean"),
                  F.avg("wspd").alias("wspd_mean"),
                  F.count_distinct(F.when(F.col("temp").isNotNull(), trunc_hour("time"))).alias("hours")))
    daily = (records.where(F.col("granularity") == "daily")
             .groupBy("station", F.to_date("time").alias("day")).agg(F.max("prcp").alias("prcp")))
    return (hourly.join(daily, ["station", "day"], "full")
            .select("station", "day", "temp_min", "temp_max", "temp_mean", "rhum_mean", "wspd_mean",
                    F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"), "prcp"))


def station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature range and mean, mean humidity and wind, observed hours and rainfall."""
    return daily_summary(Tables(spark, root).station_records)


def observation_gaps(spark: SparkSession, root: str, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` missing hours between observed hours of each station.

    Hours are first reduced to the distinct observed hours per station (bounded by the time
    span, not by the number of records), then consecutive hours are compared with ``lag``.
    """
    records = Tables(spark, root).station_records
    hours = (records.where((F.col("granularity") == "hourly") & F.col("temp").isNotNull())
             .select("station", trunc_hour("time").alias("h")).distinct())
    prev = F.lag("h").over(Window.partitionBy("station").orderBy("h"))
    gaps = hours.withColumn("prev", prev).where(F.col("prev").isNotNull())
    missing = hours_between("prev", "h").cast("bigint") - 1
    return (gaps.withColumn("missing_hours", missing)
            .where(F.col("missing_hours") >= min_hours)
            .select("station",
                    (F.col("prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("h") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    "missing_hours"))


# ---------------------------------------------------------------- the daily chain

def daily_weather_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily chain: decode payloads, update actuals and forecasts and vendor history,
    publish every table. Returns one row per published table with its location and row count."""
    t = Tables(spark, root)
    tables = {
        "observation-quarantine": decode_observations(t.weather_payloads, t.weather_stations)[1],
        "forecast-quarantine": decode_forecasts(t.weather_payloads, t.weather_stations)[1],
        "actuals": updated_actuals(t.weather_payloads, t.weather_stations).select(*FORECAST_COLUMNS),
        "forecasts": vintages.annotate_vintages(
            updated_forecasts(t.weather_payloads, t.weather_stations).select(*FORECAST_COLUMNS)).select(*VINTAGE_COLUMNS),
        "weather-history": updated_history(t.station_records, t.weather_stations, CUTOFF),
    }
    out = None
    for name, df in tables.items():
        path = output_dir(spark, name)
        stored = publish(df, path, ["granularity"] if name == "weather-history" else None)
        row = stored.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def best_weather_series(spark: SparkSession, root: str) -> DataFrame:
    """One value per station, variable and time from the best store that has it: observations,
    then the vendor's history, then the latest forecast. Written as a table.

    The value is the mean of the chosen store's distinct values, so 10, 10 and 40 give 25. All
    three stores are grouped in one pass; a time that the best store has needs no join.
    """
    t = Tables(spark, root)
    key = ["weather_station", "weather_variable", "datetime"]
    canonical = F.create_map(*[F.lit(x) for pair in (
        ("temp", "temperature"), ("rhum", "humidity"), ("wspd", "wind_speed"), ("prcp", "rain")) for x in pair])
    sources = [("observed", reconcile_observations(spark, root)),
               ("history", history_long(t.station_records, t.weather_stations)
                .withColumn("weather_variable", canonical[F.col("weather_variable")])),
               ("forecast", latest_forecasts(spark, root))]
    rows = None
    for rank, (name, df) in enumerate(sources):
        one = (df.where("datetime is not null and nominal is not null and not isnan(nominal)")
               .select(*key, "nominal", F.lit(rank).alias("rank"), F.lit(name).alias("source")).distinct())
        rows = one if rows is None else rows.unionByName(one)
    means = rows.groupBy(*key, "rank", "source").agg(F.avg("nominal").alias("nominal"))
    best = means.groupBy(*key).agg(F.min_by(F.struct("nominal", "source"), "rank").alias("b"))
    return publish(best.select(*key, "b.nominal", "b.source"), output_dir(spark, "weather-series"))
