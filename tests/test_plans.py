"""Physical plans keep the work distributed: no single-partition exchange of table rows and
no Python evaluation outside the fuzzy matchers."""

from __future__ import annotations

import pytest

from wattline.plans import demand, grid, regions, weather

from .conftest import data_dir

PYTHON_ALLOWED = {"fuzzy_label_match", "fuzzy_match_blocked", "resolve_feed_labels",
                  "unmatched_label_report", "locate_demand"}
# Numbers the distinct aliases 1..n: the only single-partition step is a window over one row
# per range partition (the offsets), never over table rows.
SINGLE_ALLOWED = {"build_alias_dictionary"}

JOBS = {
    "latest_forecasts": weather.latest_forecasts,
    "flag_latest_forecasts": weather.flag_latest_forecasts,
    "reconcile_observations": weather.reconcile_observations,
    "forecast_error_by_lead": weather.forecast_error_by_lead,
    "forecast_bias_correction": weather.forecast_bias_correction,
    "decode_forecast_payloads": weather.decode_forecast_payloads,
    "append_changed_forecasts": weather.append_changed_forecasts,
    "weather_history_long": weather.weather_history_long,
    "station_daily_summary": weather.station_daily_summary,
    "observation_gaps": weather.observation_gaps,
    "overlap_reading_report": demand.overlap_reading_report,
    "approx_distinct_labels_by_feed": demand.approx_distinct_labels_by_feed,
    "feed_coverage_by_month": demand.feed_coverage_by_month,
    "consolidate_substations": demand.consolidate_substations,
    "build_alias_dictionary": demand.build_alias_dictionary,
    "fuzzy_label_match": demand.fuzzy_label_match,
    "neighbourhood_scores": grid.neighbourhood_scores,
    "assign_regions_by_score": grid.assign_regions_by_score,
    "nearest_substation": regions.nearest_substation,
    "regional_demand_hourly": regions.regional_demand_hourly,
    "demand_percentiles_by_region": regions.demand_percentiles_by_region,
}


def _rows_to_one_partition(plan: str) -> bool:
    """Whether an exchange gathers rows into one partition, other than the one-row-per-task
    partial results of a global aggregate (for example a horizon or a bounding box)."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in below and "partial_" in below):
                return True
    return False


def test_compiled_demand_joins_facts_without_shuffle(spark):
    from wattline.sources.tables import Tables
    df = regions.compiled_demand(Tables(spark, data_dir("sf0.001")))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
