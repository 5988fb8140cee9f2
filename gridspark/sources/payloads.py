"""Parsers of landed feed payloads (raw JSON bodies) into tables.

All parsing is JSON-to-struct on the executors (``from_json``); a malformed or
error body yields no rows and a quarantine reason instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.core import latest_per_key, nan_to_null, round_half_even
from gridspark.functions.weather import weather_condition
from gridspark.operators.align import PROFILE_DEFAULTS

# Daily weather feed parameter codes and the measure each one fills.
DAILY_WEATHER_CODES = {
    "T2M": "temperature_2m",
    "T2M_MAX": "temperature_max",
    "T2M_MIN": "temperature_min",
    "RH2M": "relative_humidity",
    "WS10M": "wind_speed_10m",
    "WS50M": "wind_speed_50m",
    "ALLSKY_SFC_SW_DWN": "solar_radiation",
    "PRECTOTCORR": "precipitation",
    "CLOUD_AMT": "cloud_cover",
    "PS": "surface_pressure",
}
DATE_CODE = "ALLSKY_SFC_SW_DWN"
DAILY_WEATHER_JSON = "properties STRUCT<parameter: MAP<STRING, MAP<STRING, DOUBLE>>>"

GENERATION_RECORD = (
    "entity_code STRING, date STRING, series STRING, is_aggregate_series BOOLEAN, generation_twh DOUBLE, "
    "share_of_generation_pct DOUBLE"
)

FORECAST_JSON = (
    "current STRUCT<temperature_2m: DOUBLE, relative_humidity_2m: DOUBLE, wind_speed_10m: DOUBLE>, "
    "daily STRUCT<time: ARRAY<STRING>, temperature_2m_max: ARRAY<DOUBLE>, temperature_2m_min: ARRAY<DOUBLE>, "
    "relative_humidity_2m_max: ARRAY<DOUBLE>, wind_speed_10m_max: ARRAY<DOUBLE>>"
)


def is_valid_json(payload) -> F.Column:
    return F.get_json_object(payload, "$").isNotNull()


# ---------------------------------------------------------------------------
# Daily weather
# ---------------------------------------------------------------------------

def _daily_weather_parsed(payloads: DataFrame) -> DataFrame:
    p = payloads.where(F.col("feed") == "daily_weather")
    params = F.from_json("payload", DAILY_WEATHER_JSON)["properties"]["parameter"]
    return p.select("payload_id", "site_id", "fetched_at", "http_status", is_valid_json(F.col("payload")).alias("_valid"),
                    params.alias("_p"))


def daily_weather_rows(payloads: DataFrame) -> DataFrame:
    """One row per (payload, date) of every usable daily weather payload."""
    p = _daily_weather_parsed(payloads).where((F.col("http_status") == 200) & F.col("_valid"))
    dates = F.map_keys(F.col("_p")[DATE_CODE])
    e = p.select("payload_id", "site_id", "fetched_at", "_p", F.explode(dates).alias("_k"))
    e = e.withColumn("ts", F.try_to_timestamp("_k", F.lit("yyyyMMdd")).cast("timestamp_ntz")).where(F.col("ts").isNotNull())
    measures = [F.col("_p")[code][F.col("_k")].alias(name) for code, name in DAILY_WEATHER_CODES.items()]
    return e.select("site_id", "ts", *measures, "payload_id", "fetched_at")


def daily_weather_quarantine(payloads: DataFrame) -> DataFrame:
    """Daily weather payloads that give no rows, with the reason."""
    p = _daily_weather_parsed(payloads)
    n_dates = F.coalesce(F.size(F.map_keys(F.col("_p")[DATE_CODE])), F.lit(0))
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(~F.col("_valid"), "invalid_json")
              .when(n_dates == 0, "no_dates"))
    bad = p.select("payload_id", "site_id", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())
    usable = daily_weather_rows(payloads).select("payload_id").distinct()
    unparseable = (p.where((F.col("http_status") == 200) & F.col("_valid") & (n_dates > 0))
                   .join(usable, "payload_id", "left_anti")
                   .select("payload_id", "site_id", "fetched_at", F.lit("no_valid_dates").alias("reason")))
    return bad.unionByName(unparseable)


def daily_weather_ingest(payloads: DataFrame) -> DataFrame:
    """Daily weather per (site_id, ts): the latest fetch wins, ties to the larger payload_id."""
    rows = daily_weather_rows(payloads)
    best = latest_per_key(rows, ["site_id", "ts"], ["fetched_at", "payload_id"])
    return best.drop("fetched_at")


# ---------------------------------------------------------------------------
# Generation
# ---------------------------------------------------------------------------

def generation_rows(payloads: DataFrame) -> DataFrame:
    """Records of usable generation payloads, in either accepted shape, within the request."""
    p = payloads.where((F.col("feed") == "generation") & (F.col("http_status") == 200) & is_valid_json(F.col("payload")))
    is_list = F.ltrim("payload").startswith("[")
    records = F.when(is_list, F.from_json("payload", f"ARRAY<STRUCT<{GENERATION_RECORD}>>")).otherwise(
        F.from_json("payload", f"data ARRAY<STRUCT<{GENERATION_RECORD}>>")["data"])
    e = p.select("payload_id", F.col("entity_code").alias("_entity"), "request_start", "request_end", "fetched_at",
                 F.explode(records).alias("r"))
    e = e.select("payload_id", "_entity", "request_start", "request_end", "fetched_at", "r.*")
    e = e.withColumn("date", F.try_to_timestamp("date", F.lit("yyyy-MM-dd")).cast("date")).where(F.col("date").isNotNull())
    e = e.where((F.col("entity_code") == F.col("_entity")) & F.col("date").between(F.col("request_start"), F.col("request_end")))
    return e.select("entity_code", "date", "series", "is_aggregate_series", "generation_twh", "share_of_generation_pct",
                    "payload_id", "fetched_at")


def generation_quarantine(payloads: DataFrame) -> DataFrame:
    p = payloads.where(F.col("feed") == "generation")
    usable = generation_rows(payloads).select("payload_id").distinct()
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(~is_valid_json(F.col("payload")), "invalid_json")
              .otherwise("no_records"))
    return p.join(usable, "payload_id", "left_anti").select("payload_id", "entity_code", "fetched_at", reason.alias("reason"))


def generation_ingest(payloads: DataFrame) -> DataFrame:
    rows = generation_rows(payloads)
    return latest_per_key(rows, ["entity_code", "date", "series"], ["fetched_at", "payload_id"]).drop("fetched_at")


# ---------------------------------------------------------------------------
# Weather forecasts (current conditions and daily outlook, wind in km/h)
# ---------------------------------------------------------------------------

def _profile(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", *[F.coalesce(nan_to_null(k), F.lit(v)).alias(f"_{k}") for k, v in PROFILE_DEFAULTS.items()
                                     if k != "temp_range"])


def _forecast_parsed(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    p = payloads.where((F.col("feed") == "weather_forecast") & is_valid_json(F.col("payload")))
    p = p.select("payload_id", "site_id", "fetched_at", "request_start", F.from_json("payload", FORECAST_JSON).alias("j"))
    prof = _profile(sites)
    p = p.join(prof, "site_id", "left")
    return p.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in
                          {"_base_temp": PROFILE_DEFAULTS["base_temp"], "_base_humidity": PROFILE_DEFAULTS["base_humidity"],
                           "_base_wind": PROFILE_DEFAULTS["base_wind"]}.items()})


def rounded_weather(t, rh, v) -> dict:
    """Label on unrounded values, then T and V to 1 dp, RH to an integer in 0..100 (half to even); nulls stay null."""
    return {
        "temperature": round_half_even(t, 1),
        "humidity": F.when(rh.isNotNull(), F.least(F.lit(100), F.greatest(F.lit(0), round_half_even(rh, 0).cast("int")))),
        "wind_speed": F.when(v.isNotNull(), F.greatest(F.lit(0.0), round_half_even(v, 1))),
        "weather_condition": weather_condition(rh, v),
    }


def current_weather_ingest(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """The current-conditions block of each forecast payload, with profile fill-ins."""
    p = _forecast_parsed(payloads, sites)
    cur = F.col("j")["current"]
    t = F.coalesce(cur["temperature_2m"], F.col("_base_temp"))
    rh = F.coalesce(cur["relative_humidity_2m"], F.col("_base_humidity"))
    v = F.coalesce(cur["wind_speed_10m"], F.col("_base_wind"))
    cols = rounded_weather(t, rh, v)
    return p.select("payload_id", "site_id", "fetched_at", *[c.alias(k) for k, c in cols.items()])


def weather_forecast_ingest(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per forecast day of each payload; payloads without days repeat current conditions 7 times."""
    p = _forecast_parsed(payloads, sites)
    daily = F.col("j")["daily"]
    times = daily["time"]
    with_days = p.where(F.coalesce(F.size(times), F.lit(0)) > 0).select(
        "payload_id", "site_id", "_base_temp", "_base_humidity", "_base_wind", "j",
        F.posexplode(times).alias("day_index", "_time"))
    k = F.col("day_index")

    def at(name, fallback):
        arr = F.col("j")["daily"][name]
        return F.when(F.coalesce(F.size(arr), F.lit(0)) > k, F.get(arr, k)).otherwise(F.col(fallback))

    t = (at("temperature_2m_max", "_base_temp") + at("temperature_2m_min", "_base_temp")) / 2.0
    rh = at("relative_humidity_2m_max", "_base_humidity")
    v = at("wind_speed_10m_max", "_base_wind")
    cols = rounded_weather(t, rh, v)
    days = with_days.select("payload_id", "site_id", k.cast("int").alias("day_index"),
                            F.try_to_timestamp("_time", F.lit("yyyy-MM-dd")).cast("date").alias("date"),
                            *[c.alias(n) for n, c in cols.items()])
    no_days = p.where(F.coalesce(F.size(times), F.lit(0)) == 0).select("payload_id", "request_start")
    current = current_weather_ingest(payloads, sites).join(no_days, "payload_id")
    repeated = current.select("payload_id", "site_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_index"),
                              "request_start", "temperature", "humidity", "wind_speed", "weather_condition")
    repeated = repeated.select("payload_id", "site_id", "day_index", F.date_add("request_start", "day_index").alias("date"),
                               "temperature", "humidity", "wind_speed", "weather_condition")
    return days.unionByName(repeated)
