"""Incremental merges: stopped runs, reruns and untouched series."""

import datetime as dt
import itertools
import json
import tempfile

import pytest

from gridspark.operators.clean import clean_hourly_demand
from gridspark.session import full_path
from gridspark.tables import SCHEMAS

DAY = dt.datetime(2024, 1, 1)


class Stopped(Exception):
    pass


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def payload(key, day, value, status=200):
    body = {"properties": {"parameter": {"ALLSKY_SFC_SW_DWN": {f"202401{day:02d}": value}}}}
    return key, "daily_weather", "S1", None, None, None, DAY + dt.timedelta(hours=key), status, json.dumps(body)


def test_one_location_has_one_full_path(spark, monkeypatch):
    before = full_path(spark, "file:///data/x")
    monkeypatch.chdir(tempfile.gettempdir())
    assert full_path(spark, "file:/data/x/") == full_path(spark, "/data/x") == before
