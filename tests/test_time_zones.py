"""Results do not depend on the session time zone: all times are naive."""

from __future__ import annotations

import pytest

from wattline.plans import weather

from .conftest import data_dir, normalised

JOBS = ["observation_gaps", "extraction_window", "append_after_high_water", "latest_forecasts",
        "decode_forecast_payloads", "decode_observation_payloads", "append_new_observations",
        "station_daily_summary", "update_weather_actuals", "rebuild_actuals"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_in_any_session_zone(spark, name):
    root = data_dir("sf0.01")
    job = getattr(weather, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalised([tuple(r) for r in job(spark, root).collect()])
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = normalised([tuple(r) for r in job(spark, root).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
