"""Source scoring, consumer advisories, peak alerts and efficiency tips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.core import hours_between, nan_to_null, round_half_even

# Supply sources in tie-break order.
SOURCES = ["Solar", "Wind", "Hydro", "Thermal", "Nuclear"]


def _clamp(c):
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), c))


def source_score_columns(df: DataFrame) -> dict:
    """Unrounded 0..100 scores of the five sources from a daily forecast row.

    Reads temperature, humidity, wind_speed (km/h), weather_condition and demand_mw.
    """
    t, rh, v = F.col("temperature"), F.col("humidity"), F.col("wind_speed")
    cond, mw = F.col("weather_condition"), F.col("demand_mw")

    def add(flag, pts):
        return F.when(flag, F.lit(float(pts))).otherwise(F.lit(0.0))

    solar = (F.lit(50.0) + add(cond == "sunny", 35) + add(cond == "cloudy", -15) + add(cond.isin("rainy", "stormy"), -30)
             + add(t.between(25, 40), 10) + add(t < 20, -10) + add(rh < 40, 5) + add(rh >= 80, -20))
    wind = F.lit(30.0) + F.least(F.lit(55.0), F.greatest(F.lit(0.0), 2.5 * v)) + add(cond == "windy", 15) + add(cond == "stormy", 10)
    hydro = F.lit(40.0) + add(cond == "rainy", 35) + add(cond == "stormy", 20) + add(rh > 80, 15)
    thermal = F.lit(55.0) + F.when(mw > 4000, 20.0).when(mw > 3000, 10.0).otherwise(0.0)
    nuclear = F.lit(50.0) + F.when(mw > 4000, 15.0).when(mw > 3000, 8.0).otherwise(0.0)
    return {s: _clamp(c) for s, c in zip(SOURCES, [solar, wind, hydro, thermal, nuclear])}


def source_scores(forecast: DataFrame) -> DataFrame:
    """Long form: one row per (series_id, date, source) with its score."""
    wide = forecast.select("series_id", "date", *[c.alias(s) for s, c in source_score_columns(forecast).items()])
    return wide.unpivot(["series_id", "date"], SOURCES, "source", "score")


def with_best_source(forecast: DataFrame) -> DataFrame:
    """Add best_source, best_score and ranking to daily forecast rows (no shuffle).

    Best is the highest unrounded score, ties to the earlier source; the ranking
    orders by score rounded half to even, descending, ties in source order.
    """
    scores = source_score_columns(forecast)
    items = F.array(*[F.struct(c.alias("score"), F.lit(i).alias("idx"), F.lit(s).alias("source"))
                      for i, (s, c) in enumerate(scores.items())])
    best = F.aggregate(items, F.element_at(items, 1),
                       lambda acc, x: F.when(x["score"] > acc["score"], x).otherwise(acc))
    ranked = F.array_sort(F.transform(items, lambda x: F.struct(
        (-round_half_even(x["score"], 0)).alias("neg"), x["idx"].alias("idx"), x["source"].alias("source"))))
    return forecast.withColumns({
        "best_source": best["source"],
        "best_score": best["score"],
        "ranking": F.transform(ranked, lambda x: x["source"]),
    })


def best_source_daily(forecast: DataFrame) -> DataFrame:
    out = with_best_source(forecast)
    return out.select("series_id", "date", "best_source", "best_score", "ranking")


def best_source_overall(daily: DataFrame) -> DataFrame:
    """The source that wins most days per series, ties in source order."""
    order = F.array_position(F.array(*[F.lit(s) for s in SOURCES]), F.col("best_source"))
    wins = daily.groupBy("series_id", "best_source").agg(F.count(F.lit(1)).alias("n")).withColumn("_o", order)
    return wins.groupBy("series_id").agg(
        F.max_by("best_source", F.struct(F.col("n"), -F.col("_o"))).alias("best_source"),
        F.max("n").alias("days_won"),
        F.sum("n").alias("days"),
    )


# Advisory rules in output order: (rule_id, priority).
ADVISORY_RULES = [
    ("extreme_heat", "High"),
    ("evening_peak", "High"),
    ("wind_available", "Medium"),
    ("overcast", "Medium"),
    ("humid_heat", "Medium"),
    ("cold", "Medium"),
    ("calm", "Low"),
    ("night_off_peak", "Low"),
]

# Values that stand in for missing advisory inputs.
ADVISORY_DEFAULTS = {"temperature_2m": 20.0, "relative_humidity": 50.0, "wind_speed_10m": 5.0, "cloud_cover": 50.0}


def advisories_array(t, rh, v, cc, hour):
    """Array of fired (rule_id, priority) structs, in rule order."""
    conditions = {
        "extreme_heat": t > 35,
        "evening_peak": hour.between(18, 21),
        "wind_available": v.between(3, 12),
        "overcast": cc > 70,
        "humid_heat": (rh > 80) & (t > 30),
        "cold": t < 10,
        "calm": v < 3,
        "night_off_peak": (hour >= 22) | (hour <= 5),
    }
    return F.array_compact(F.array(*[
        F.when(conditions[rid], F.struct(F.lit(rid).alias("rule_id"), F.lit(pr).alias("priority")))
        for rid, pr in ADVISORY_RULES
    ]))


def consumer_advisories(weather: DataFrame) -> DataFrame:
    """One row per (obs_id, fired rule), numbered 1.. in rule order."""
    vals = {k: F.coalesce(nan_to_null(k), F.lit(d)) for k, d in ADVISORY_DEFAULTS.items()}
    arr = advisories_array(vals["temperature_2m"], vals["relative_humidity"], vals["wind_speed_10m"],
                           vals["cloud_cover"], F.hour("ts"))
    return weather.select("obs_id", F.posexplode(arr).alias("pos", "rule")).select(
        "obs_id", (F.col("pos") + 1).cast("int").alias("position"), "rule.rule_id", "rule.priority")


def peak_alert(summary: DataFrame, as_of) -> DataFrame:
    """Alert level from the hours left until each forecast peak."""
    s = summary.where(F.col("peak_ts").isNotNull())
    h = hours_between("peak_ts", F.lit(as_of).cast("timestamp_ntz"))
    s = s.withColumn("hours_to_peak", h)
    return s.select(
        "series_id", "model", "peak_ts", "peak_mw", "hours_to_peak",
        round_half_even("hours_to_peak", 1).alias("hours_display"),
        F.when(F.col("hours_to_peak") < 2, "Critical").when(F.col("hours_to_peak") < 6, "Warning").otherwise("Info").alias("level"),
    )


APPLIANCE_TIPS = ["ac", "refrigerator", "water_heater", "ev"]
SEASON_TIPS = ["summer", "winter", "monsoon"]


def attach_tips(accounts: DataFrame, season: str) -> DataFrame:
    """Appliance and season tip keys per account, by case-insensitive lookup."""
    appliance = F.lower("appliance")
    s = season.lower() if season is not None else None
    return accounts.select(
        "account_id",
        F.when(appliance.isin(APPLIANCE_TIPS), appliance).alias("appliance_tip"),
        (F.lit(s) if s in SEASON_TIPS else F.lit(None).cast("string")).alias("season_tip"),
    )
