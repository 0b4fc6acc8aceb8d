"""Decoding of landed weather-service responses into long observation and forecast rows.

Bodies are JSON envelopes ``{"RESPONSE": {"AIRPORT" | "HOURLY" | "FC": {"DATA": [...]}}}``
with every value as text. Syntax and shape are judged apart: a body that is not valid JSON as a
whole (cut off, followed by other text, or with a repeated name) is routed to quarantine, while a
valid one gives all records found in the places they belong, whatever stands in other places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import parse_number
from ..functions.timeparts import at_hour, hour_text, parse_day_first, parse_iso, trunc_minute
from ..operators.stations import forecast_services, station_names_by_id

AIRPORT_FIELDS = ["DATE_TIME", "TEMPERATURE", "HUMIDITY"]
HOURLY_FIELDS = ["DATE_TIME", "DRY_TEMPERATURE", "RELATIVE_HUMIDITY"]
SERVICE_FIELDS = ["DATE", "HOUR", "RAIN", "TEMP", "RH", "WS"]

LONG_COLUMNS = ["payload_id", "datetime", "date", "hour", "type", "weather_station", "station_id",
                "weather_variable", "nominal", "file_datetime"]


def _parsed(payloads: DataFrame, feeds: list[str]) -> DataFrame:
    """Payloads of ``feeds`` with their body in ``_json``, as the only member of a list.

    The parser stops at the end of the first value; in a list, any text after it breaks the syntax.
    """
    return (payloads.where(F.col("feed").isin(feeds))
            .withColumn("_json", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))))


def _invalid() -> F.Column:
    return F.coalesce(F.size(F.try_variant_get("_json", "$", "array<variant>")) != 1, F.lit(True))


def _records(part: str, fields: list[str]) -> F.Column:
    """The objects listed under ``RESPONSE.<part>.DATA`` with ``fields`` as text; none where something else stands."""
    kind = ", ".join(f"{field}: string" for field in fields)
    found = F.try_variant_get("_json", f"$[0].RESPONSE.{part}.DATA", f"array<struct<{kind}>>")
    return F.filter(F.coalesce(found, F.array().cast(f"array<struct<{kind}>>")), lambda r: r.isNotNull())


def decode_observations(payloads: DataFrame, stations: DataFrame,
                        keep_fetched: bool = False) -> tuple[DataFrame, DataFrame]:
    """Airport and station observation responses as long temperature and humidity rows.

    Returns ``(rows, quarantine)``; quarantine holds the payloads whose body is not valid JSON.
    With ``keep_fetched`` the rows also carry the payload's exact ``fetched_at``.
    """
    parsed = _parsed(payloads, ["airport", "station"])
    quarantine = parsed.where(_invalid()).select(
        "payload_id", "request_key", "feed", "fetched_at", "body",
        F.lit("invalid_json").alias("reason"))
    airport = F.transform(
        _records("AIRPORT", AIRPORT_FIELDS),
        lambda r: F.struct(F.lit("airport").alias("type"), r["DATE_TIME"].alias("dt"),
                           r["TEMPERATURE"].alias("temperature"), r["HUMIDITY"].alias("humidity")))
    hourly = F.transform(
        _records("HOURLY", HOURLY_FIELDS),
        lambda r: F.struct(F.lit("hourly").alias("type"), r["DATE_TIME"].alias("dt"),
                           r["DRY_TEMPERATURE"].alias("temperature"),
                           r["RELATIVE_HUMIDITY"].alias("humidity")))
    records = (parsed.where(~_invalid())
               .select("payload_id", "request_key", "fetched_at",
                       F.inline(F.concat(airport, hourly))))
    long = records.select(
        "payload_id", "request_key", "fetched_at", "type", "dt",
        F.inline(F.array(
            F.struct(F.lit("temperature").alias("weather_variable"), F.col("temperature").alias("raw")),
            F.struct(F.lit("humidity").alias("weather_variable"), F.col("humidity").alias("raw")))))
    names = station_names_by_id(stations)
    rows = (long.withColumn("station_id", F.col("request_key").try_cast("bigint"))
            .join(names, "station_id", "left")
            .withColumn("datetime", parse_iso("dt"))
            .select("payload_id", "datetime",
                    F.to_date("datetime").alias("date"), hour_text("datetime").alias("hour"),
                    "type", "weather_station", "station_id", "weather_variable",
                    parse_number("raw").alias("nominal"),
                    trunc_minute("fetched_at").alias("file_datetime"),
                    *(["fetched_at"] if keep_fetched else [])))
    return rows, quarantine


FORECAST_FIELDS = {
    "daily": [("rain", "RAIN")],
    "hourly": [("temperature", "TEMP"), ("humidity", "RH"), ("wind_speed", "WS")],
}


def decode_forecasts(payloads: DataFrame, stations: DataFrame,
                     keep_fetched: bool = False) -> tuple[DataFrame, DataFrame]:
    """Forecast service responses as long rows per station, variable and target time.

    ``request_key`` names a service; the catalogue tells whether it is an hourly or a daily
    service and which station it forecasts. Returns ``(rows, quarantine)``; quarantine holds
    invalid JSON bodies and payloads naming an unknown service.
    """
    parsed = _parsed(payloads, ["forecast"])
    services = forecast_services(stations)
    tagged = parsed.join(services, parsed["request_key"] == services["service"], "left")
    reason = (F.when(_invalid(), F.lit("invalid_json"))
              .when(F.col("service").isNull(), F.lit("unknown_service")))
    tagged = tagged.withColumn("_reason", reason)
    quarantine = (tagged.where(F.col("_reason").isNotNull())
                  .select("payload_id", "request_key", "feed", "fetched_at", "body",
                          F.col("_reason").alias("reason"))
                  .dropDuplicates(["payload_id", "reason"]))
    values = F.when(F.col("type") == "daily", F.array(*[
        F.struct(F.lit(v).alias("weather_variable"), F.col(f"_r.{f}").alias("raw"))
        for v, f in FORECAST_FIELDS["daily"]])).otherwise(F.array(*[
            F.struct(F.lit(v).alias("weather_variable"), F.col(f"_r.{f}").alias("raw"))
            for v, f in FORECAST_FIELDS["hourly"]]))
    records = (tagged.where(F.col("_reason").isNull())
               .select("payload_id", "fetched_at", "type", "station_id", "weather_station",
                       F.explode(_records("FC", SERVICE_FIELDS)).alias("_r")))
    rows = (records.select("*", F.inline(values))
            .withColumn("date", parse_day_first(F.col("_r.DATE")))
            .withColumn("hour", F.col("_r.HOUR"))
            .select("payload_id", at_hour("date", "hour").alias("datetime"), "date", "hour", "type",
                    "weather_station", "station_id", "weather_variable",
                    parse_number("raw").alias("nominal"),
                    trunc_minute("fetched_at").alias("file_datetime"),
                    *(["fetched_at"] if keep_fetched else [])))
    return rows, quarantine
