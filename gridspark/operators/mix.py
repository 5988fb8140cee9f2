"""Generation mix: weather-based estimates, constraints, projections and reported shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import latest_per_key, nan_to_null, round_half_even
from gridspark.functions.mix import (
    EMISSION_FACTORS,
    HYDRO_CAP,
    MIX_SOURCES,
    SOLAR_CAP,
    THERMAL_FLOOR,
    WIND_CAP,
    raw_mix,
)
from gridspark.operators.clean import latest_generation

# Values that stand in for a missing cloud cover (%) and wind speed (m/s).
MIX_DEFAULTS = {"cloud_cover": 50.0, "wind_speed_10m": 5.0}
DEFAULT_WATER = 75.0


def weather_energy_mix(weather: DataFrame, water: float = DEFAULT_WATER) -> DataFrame:
    """Solar, wind, hydro and thermal shares per observation, rescaled to 100 and rounded to 2 dp."""
    cc = F.coalesce(nan_to_null("cloud_cover"), F.lit(MIX_DEFAULTS["cloud_cover"]))
    v = F.coalesce(nan_to_null("wind_speed_10m"), F.lit(MIX_DEFAULTS["wind_speed_10m"]))
    raw = raw_mix(cc, v, F.hour("ts"), F.month("ts"), F.lit(float(water)))
    df = weather.select("obs_id", "site_id", "ts", *[c.alias(f"_{k}") for k, c in raw.items()])
    total = sum(F.col(f"_{k}") for k in MIX_SOURCES)
    df = df.withColumns({k: F.col(f"_{k}") * 100.0 / total for k in MIX_SOURCES})
    df = df.withColumn("renewable", F.col("solar") + F.col("wind") + F.col("hydro"))
    return df.select("obs_id", "site_id", "ts", *[round_half_even(k, 2).alias(k) for k in MIX_SOURCES + ["renewable"]])


def hourly_mix(weather: DataFrame, water: float = DEFAULT_WATER) -> DataFrame:
    """The mix of each site hour, from its first-arriving observation."""
    from gridspark.operators.align import weather_hours

    return weather_energy_mix(weather_hours(weather), water)


def grid_constraints(mix: DataFrame) -> DataFrame:
    """Cap solar, wind and hydro and raise thermal to its floor, without rescaling."""
    out = mix.select(
        "obs_id",
        F.least("solar", F.lit(SOLAR_CAP)).alias("solar"),
        F.least("wind", F.lit(WIND_CAP)).alias("wind"),
        F.least("hydro", F.lit(HYDRO_CAP)).alias("hydro"),
        F.greatest("thermal", F.lit(THERMAL_FLOOR)).alias("thermal"),
    )
    return out.withColumn("total", F.col("solar") + F.col("wind") + F.col("hydro") + F.col("thermal"))


def generation_mw(demand: DataFrame, mix: DataFrame) -> DataFrame:
    """Hourly demand split into MW per source with the mix of that hour."""
    m = mix.select(F.col("site_id").alias("series_id"), "ts", *MIX_SOURCES)
    j = demand.select("series_id", "ts", "demand_mw").join(m, ["series_id", "ts"], "inner")
    cols = {f"{s}_mw": F.col("demand_mw") * F.col(s) / 100.0 for s in MIX_SOURCES}
    j = j.withColumns(cols)
    return j.select("series_id", "ts", "demand_mw", *cols.keys(),
                    sum(F.col(c) for c in cols).alias("total_mw"))


def explain_mix(weather: DataFrame, water: float = DEFAULT_WATER) -> DataFrame:
    """Stable reason codes behind each estimated mix, in a fixed order."""
    cc = F.coalesce(nan_to_null("cloud_cover"), F.lit(MIX_DEFAULTS["cloud_cover"]))
    v = F.coalesce(nan_to_null("wind_speed_10m"), F.lit(MIX_DEFAULTS["wind_speed_10m"]))
    w = F.lit(float(water))
    reasons = F.array_compact(F.array(
        F.when(cc < 30, "clear_sky").when(cc > 70, "overcast"),
        F.when(v.between(3, 12), "good_wind").when(v < 3, "low_wind"),
        F.when(w < 40, "low_water"),
    ))
    return weather.select("obs_id", F.when(F.size(reasons) == 0, F.array(F.lit("normal"))).otherwise(reasons).alias("reasons"))


def carbon_intensity(mix: DataFrame) -> DataFrame:
    """Percent-weighted emission factor and renewable share of each mix."""
    ci = sum(F.col(s) * f for s, f in EMISSION_FACTORS.items())
    return mix.select("obs_id", ci.alias("carbon_intensity"),
                      (F.col("solar") + F.col("wind") + F.col("hydro")).alias("renewable_share"))


def mix_breakdown(mix: DataFrame) -> DataFrame:
    """Long form: one row per source and percentage."""
    sources = MIX_SOURCES + ["renewable"]
    return mix.unpivot("obs_id", sources, "source", "percentage")


def mix_2030(mix: DataFrame) -> DataFrame:
    """Project a mix to 2030: doubled solar and 1.5x wind (capped), thermal floor 25."""
    s, w, h = F.col("solar"), F.col("wind"), F.col("hydro")
    return mix.select(
        "obs_id",
        F.least(2 * s, F.lit(30.0)).alias("solar_2030"),
        F.least(1.5 * w, F.lit(25.0)).alias("wind_2030"),
        h.alias("hydro_2030"),
        F.greatest(100.0 - 2 * s - 1.5 * w - h, F.lit(25.0)).alias("thermal_2030"),
    )


def latest_generation_mix(generation: DataFrame) -> DataFrame:
    """Fuel shares of each entity's latest reported month, ranked by share."""
    g = latest_generation(generation)
    latest = g.groupBy("entity_code").agg(F.max("date").alias("date"))
    kept = g.join(latest, ["entity_code", "date"]).where(~F.col("is_aggregate_series"))
    w = Window.partitionBy("entity_code", F.col("share_of_generation_pct").isNull()).orderBy(
        F.col("share_of_generation_pct").desc(), F.col("series").asc())
    return kept.select("entity_code", "date", "series", "share_of_generation_pct",
                       F.when(F.col("share_of_generation_pct").isNotNull(), F.row_number().over(w)).alias("rank"))


# The six main fuels shown in trends and projections, and the fallback shares
# used when an entity reports no positive total.
MAIN_FUELS = ["Coal", "Solar", "Wind", "Hydro", "Nuclear", "Gas"]
FALLBACK_SHARES = {"Coal": 70.0, "Solar": 10.0, "Wind": 5.0, "Hydro": 10.0, "Nuclear": 3.0, "Gas": 2.0}


def fuel_trend(generation: DataFrame, start) -> DataFrame:
    """Monthly TWh of the six main fuels from a start date."""
    g = latest_generation(generation)
    return g.where(~F.col("is_aggregate_series") & F.col("series").isin(MAIN_FUELS)
                   & (F.col("date") >= F.lit(start).cast("date"))).select("entity_code", "date", "series", "generation_twh")


def projected_mix(generation: DataFrame, days: DataFrame) -> DataFrame:
    """Per entity and forecast day, the latest six-fuel mix adjusted by that day's weather.

    ``days`` holds entity_code, date, weather_condition and wind_speed (km/h).
    Shares are normalised to 100, solar scaled by 1.2 on sunny and 0.7 on cloudy
    days, wind by 1.3 above 15 km/h, then normalised to 100 again.
    """
    mix = latest_generation_mix(generation).where(F.col("series").isin(MAIN_FUELS))
    wide = mix.groupBy("entity_code").pivot("series", MAIN_FUELS).agg(F.first("share_of_generation_pct"))
    wide = wide.select("entity_code", *[F.greatest(F.coalesce(F.col(f), F.lit(0.0)), F.lit(0.0)).alias(f) for f in MAIN_FUELS])
    total = sum(F.col(f) for f in MAIN_FUELS)
    norm = wide.select("entity_code", *[
        F.when(total > 0, F.col(f) * 100.0 / total).alias(f) for f in MAIN_FUELS])
    # Entities whose latest month reports no fuels keep their days, with the fallback shares.
    j = days.join(norm, "entity_code", "left").withColumns({f: F.coalesce(f, F.lit(FALLBACK_SHARES[f])) for f in MAIN_FUELS})
    cond = F.col("weather_condition")
    adj = {
        "Solar": F.col("Solar") * F.when(cond == "sunny", 1.2).when(cond == "cloudy", 0.7).otherwise(1.0),
        "Wind": F.col("Wind") * F.when(F.col("wind_speed") > 15, 1.3).otherwise(1.0),
    }
    j = j.withColumns(adj)
    total2 = sum(F.col(f) for f in MAIN_FUELS)
    j = j.withColumns({f: F.col(f) * 100.0 / total2 for f in MAIN_FUELS})
    long = j.unpivot([c for c in j.columns if c not in MAIN_FUELS], MAIN_FUELS, "fuel", "share_pct")
    return long


def monthly_energy_balance(generation: DataFrame, repaired: DataFrame, sites: DataFrame) -> DataFrame:
    """Per entity and month: generation by fuel against the total, supply against demand, and the
    energy metered at the entity's sites as a share of its demand."""
    g = generation.where(nan_to_null("generation_twh").isNotNull())
    g = latest_per_key(g.select("entity_code", "date", "series", "is_aggregate_series", "generation_twh", "published_at"),
                       ["entity_code", "date", "series"], ["published_at"])
    named = {"generation_twh": "Total generation", "net_imports_twh": "Net Imports", "demand_twh": "Demand"}
    twh = F.col("generation_twh")
    balance = g.groupBy("entity_code", "date").agg(
        F.sum(F.when(~F.col("is_aggregate_series"), twh)).alias("fuels_twh"),
        *[F.max(F.when(F.col("series") == series, twh)).alias(name) for name, series in named.items()])
    metered = repaired.join(sites.select("site_id", "entity_code"), "site_id").groupBy(
        "entity_code", F.trunc("ts", "month").alias("month")).agg((F.sum("demand_mw") / 1e6).alias("metered_twh"))
    # Published months are matched by calendar month, whatever day they are dated.
    joined = balance.withColumn("month", F.trunc("date", "month")).join(metered, ["entity_code", "month"], "left")
    share = F.when(F.col("demand_twh") > 0, 100.0 * F.col("metered_twh") / F.col("demand_twh"))
    return joined.select(
        "entity_code", "date", "fuels_twh", *named, F.round(F.col("generation_twh") - F.col("fuels_twh"), 6).alias("fuel_gap_twh"),
        F.round(F.col("generation_twh") + F.col("net_imports_twh") - F.col("demand_twh"), 6).alias("supply_gap_twh"),
        "metered_twh", share.alias("metered_pct"))
