"""Plan checks: every window is partitioned, no row-at-a-time Python UDF, scans are pruned and filtered."""

import datetime
import os
import re

import pytest

from gridspark.plans import analytics, ingest, outlook
from gridspark.plans.common import demand_hourly

LAZY_JOBS = {
    "resample_hourly": analytics.resample_hourly,
    "fill_missing": analytics.fill_missing,
    "flag_outliers": analytics.flag_outliers,
    "validate_demand": analytics.validate_demand,
    "demand_lags": analytics.demand_lags,
    "weather_rolling": analytics.weather_rolling,
    "forecast_metrics": analytics.forecast_metrics,
    "carbon_impact": analytics.carbon_impact,
    "ensemble_weights": outlook.ensemble_weights,
    "daily_forecast_rollup": outlook.daily_forecast_rollup,
    "heuristic_forecast": outlook.heuristic_forecast,
    "all_features": ingest.all_features,
    "sliding_sequences": analytics.sliding_sequences,
    "select_best_iteration": outlook.select_best_iteration,
}


def plan_text(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_single_partition_and_no_row_udf(spark, data_root, name):
    plan = plan_text(LAZY_JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan, "a window or sort without partitioning gathers all rows in one task"
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF in the plan"


def test_demand_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(demand_hourly(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("source" not in s for s in schemas)
    assert "IsNotNull(ts)" in plan


def test_time_range_reaches_the_scan(spark, data_root):
    plan = plan_text(ingest.time_range_filter(spark, os.path.join(data_root, "sf0.001")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(ts" in p and "LessThanOrEqual(ts" in p for p in pushed)


def test_readings_shuffled_once_before_the_hourly_window(spark, data_root):
    plan = plan_text(demand_hourly(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= 2


@pytest.mark.parametrize("job", [analytics.daily_weather_rollup, analytics.default_weather_fill])
def test_date_range_reaches_the_weather_scan(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001"), datetime.date(2023, 1, 1), datetime.date(2023, 2, 1)))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(ts,2023-01-01T00:00)" in p and "LessThan(ts,2023-02-02T00:00)" in p for p in pushed)


def test_climate_years_reach_the_weather_scan(spark, data_root):
    plan = plan_text(analytics.monthly_climatology(spark, os.path.join(data_root, "sf0.001"), datetime.date(2024, 5, 1)))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(ts,2019-01-01T00:00)" in p and "LessThan(ts,2024-01-01T00:00)" in p for p in pushed)
