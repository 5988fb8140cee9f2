"""Shared loading steps for the jobs: landed tables, the clean hourly demand and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.align import weather_hours
from gridspark.operators.clean import clean_hourly_demand
from gridspark.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def demand_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, gap-filled hourly demand per series (lazy)."""
    return clean_hourly_demand(table(spark, data_dir, "demand_readings"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "site_weather")


def weather_one_per_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site weather with each obs_id once."""
    return weather(spark, data_dir).dropDuplicates(["obs_id"])


def weather_first_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_hours(weather(spark, data_dir))


def scalar(df: DataFrame):
    """The single value of a one-row aggregate."""
    return df.first()[0]


def latest_reading_date(spark: SparkSession, data_dir: str):
    """Default forecast origin: the date of the latest demand reading."""
    return scalar(table(spark, data_dir, "demand_readings").agg(F.max(F.to_date("ts"))))


def latest_reading_time(spark: SparkSession, data_dir: str):
    return scalar(table(spark, data_dir, "demand_readings").agg(F.max("ts")))


def latest_weather_time(spark: SparkSession, data_dir: str):
    return scalar(weather(spark, data_dir).agg(F.max("ts")))


def weather_date_range(spark: SparkSession, data_dir: str):
    row = weather(spark, data_dir).agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    return row[0], row[1]
