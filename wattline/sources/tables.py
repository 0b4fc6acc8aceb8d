"""Declared schemas of the input tables and a reader that applies them.

Every input is read with its declared schema rather than an inferred one, so a drifting
file fails loudly or is conformed at the edge instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "meter_readings": (
        "date_time timestamp_ntz, variables string, nominal double, excel_sheet string, "
        "excel_file string, source_file string"),
    "substations": (
        "objectid bigint, nombrecorto string, nombreestacion string, fullname string, idequipo string, "
        "idubicacion string, ubicacionmx string, region string, v1level string, "
        "estadoplanificacion string, estadomx string, fechacreada timestamp_ntz, "
        "fechamodifcjaa timestamp_ntz, fechadecomisionamiento timestamp_ntz, x double, y double"),
    "grid_lines": (
        "idubicacion string, ubicacionmx string, fuenteconeccion string, destinoconeccion string, "
        "nominalvoltage string, estadoplanificacion string, region string, owner string"),
    "grid_joints": "idubicacion string, ubicacionmx string",
    "tag_dictionary": "feed string, outstation_tag string, ss_code string",
    "previous_tag_dictionary": "feed string, outstation_tag string, ss_code string",
    "feed_files": "path string, feed string, role string, modified_at timestamp_ntz",
    "mapping_patches": "action string, parent string, target string, region string, fullname string",
    "site_gazetteer": (
        "site_id bigint, site_name string, district string, province string, notes string, "
        "x double, y double"),
    "mine_readings": (
        "datetime timestamp_ntz, hacienda string, variable_symb string, nominal string, "
        "excel_filename string, excel_sheet string"),
    "weather_stations": (
        "id string, station_id bigint, name string, aliases array<string>, country string, "
        "wmo string, icao string, kind string, hourly_service string, daily_service string, "
        "longitude double, latitude double, monthly_start date, monthly_end date"),
    "station_records": (
        "station string, time timestamp_ntz, granularity string, temp double, rhum double, "
        "wspd double, prcp double, modelled boolean"),
    "weather_payloads": (
        "payload_id bigint, request_key string, feed string, fetched_at timestamp_ntz, body string"),
    "weather_drops": (
        "source_file string, origin string, kind string, file_datetime timestamp_ntz, "
        "datetime timestamp_ntz, date date, hour string, type string, weather_station string, "
        "station_id bigint, weather_variable string, nominal double, id string, "
        "weather_station_api string"),
}


SCHEMAS["previous_substations"] = SCHEMAS["substations"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
