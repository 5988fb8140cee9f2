"""Row-wise features: calendar, holidays, cyclical encodings, weather-energy terms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import calendar as cal
from gridspark.functions import weather as wx
from gridspark.functions.core import nan_to_null


def calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Calendar parts (Monday 0, ISO week) and 0/1 weekend, peak and night flags."""
    hour = F.hour(ts)
    dow = cal.day_of_week(ts)
    return df.withColumns({
        "hour": hour,
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(ts),
        "month": F.month(ts),
        "day_of_year": F.dayofyear(ts),
        "week_of_year": F.weekofyear(ts),
        "is_weekend": (dow >= 5).cast("int"),
        "is_peak_hour": cal.is_peak_hour(hour),
        "is_night": cal.is_night(hour),
    })


def holiday_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Fixed-date holiday flag and festival-season flag, as 0/1."""
    return df.withColumns({"is_holiday": cal.is_holiday(ts), "is_festival_season": cal.is_festival_season(ts)})


CYCLES = {"hour": 24, "day_of_week": 7, "month": 12, "day_of_year": 365}


def cyclical_features(df: DataFrame) -> DataFrame:
    """Sine and cosine of 2*pi*x/period for the calendar parts (365 days also in leap years)."""
    cols = {}
    for name, period in CYCLES.items():
        angle = F.col(name) * (2.0 * math.pi / period)
        cols[f"{name}_sin"] = F.sin(angle)
        cols[f"{name}_cos"] = F.cos(angle)
    return df.withColumns(cols)


def _present(df: DataFrame, name: str):
    return nan_to_null(name) if name in df.columns else None


def energy_features(df: DataFrame) -> DataFrame:
    """Degree values, simple heat index, humidity stress, wind and solar potential.

    A feature whose input column is absent is skipped; the heat index falls back
    to the temperature when there is no humidity column.
    """
    t, rh = _present(df, "temperature_2m"), _present(df, "relative_humidity")
    v, r = _present(df, "wind_speed_10m"), _present(df, "solar_radiation")
    cols = {}
    if t is not None:
        cols.update({
            "heating_degree": wx.heating_degree(t),
            "cooling_degree": wx.cooling_degree(t),
            "temp_deviation": F.abs(t - 19.5),
            "heat_index": t + 0.5 * (rh - 50.0) if rh is not None else t,
        })
    if rh is not None:
        cols.update({"humidity_deficit": 100.0 - rh, "humidity_stress": F.coalesce((rh > 70).cast("int"), F.lit(0))})
    if v is not None:
        cols["wind_power_potential"] = F.when(v.between(3, 25), F.pow((v - 3.0) / 22.0, 3)).otherwise(F.lit(0.0))
    if r is not None:
        cols["solar_potential"] = r / 12.0 * 100.0
    if t is not None and rh is not None:
        cols["temp_humidity_interaction"] = t * rh / 100.0
    return df.withColumns(cols)


def interaction_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Temperature crossed with hour and peak flag; wind crossed with clear sky."""
    t = _present(df, "temperature_2m")
    v, cc = _present(df, "wind_speed_10m"), _present(df, "cloud_cover")
    hour = F.hour(ts)
    cols = {}
    if t is not None:
        cols["temp_hour_interaction"] = t * hour
        cols["temp_peak_interaction"] = t * cal.is_peak_hour(hour)
    if v is not None and cc is not None:
        cols["wind_cloud_interaction"] = v * (100.0 - cc) / 100.0
    return df.withColumns(cols)


def apparent_temperature(df: DataFrame) -> DataFrame:
    """Heat index (short and full regression) and wind chill (wind in m/s)."""
    t = nan_to_null("temperature_2m")
    rh = nan_to_null("relative_humidity")
    v = nan_to_null("wind_speed_10m")
    return df.withColumns({
        "heat_index": wx.heat_index(t, rh),
        "heat_index_full": wx.heat_index(t, rh, full=True),
        "wind_chill": wx.wind_chill(t, v),
    })


def weather_condition_label(df: DataFrame, wind_ms: str = "wind_speed_10m") -> DataFrame:
    """Condition label from humidity and wind; wind in m/s is converted to km/h."""
    return df.withColumn(
        "weather_condition",
        wx.weather_condition(nan_to_null("relative_humidity"), nan_to_null(wind_ms) * 3.6),
    )


def season_labels(df: DataFrame, ts: str = "ts") -> DataFrame:
    m = F.month(ts)
    return df.withColumns({
        "season_pipeline": cal.season(m, "pipeline"),
        "season_regional": cal.season(m, "regional"),
        "season_general": cal.season(m, "general"),
    })
