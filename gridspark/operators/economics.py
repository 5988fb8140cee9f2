"""Tariffs, forecast savings, carbon impact and the value of peak shaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import add_hours, hour_start, hours_between, nan_to_null
from gridspark.functions.mix import EMISSION_FACTORS, GRID_AVERAGE_FACTOR, MIX_SOURCES

# Base price per kWh by customer type; other types pay the residential price.
BASE_PRICES = {"residential": 8.5, "commercial": 12.0, "industrial": 7.5}
DEFAULT_PRICE = 8.5
PEAK_FACTOR = 1.5
OFF_PEAK_FACTOR = 0.7
SAVINGS_RATE = 0.15
TREE_KG_PER_YEAR = 21.0
CAR_KM_PER_UNIT = 3700.0
INFRASTRUCTURE_PER_MW = 5000.0
OPERATIONS_PER_MW_HOUR = 12.0
RENEWABLE_COST_SAVED = 7.5
FIXED_RATE_SAVING = 0.05


def base_price(customer_type) -> F.Column:
    t = F.lower(customer_type)
    expr = F.lit(DEFAULT_PRICE)
    for name, price in BASE_PRICES.items():
        expr = F.when(t == name, F.lit(price)).otherwise(expr)
    return expr


def hourly_price(base, hour, off_peak: bool = False) -> F.Column:
    """The time-of-use price of an hour of day; nights are cheaper with ``off_peak``."""
    price = F.when(hour.between(7, 10) | hour.between(18, 21), base * PEAK_FACTOR)
    if off_peak:
        price = price.when((hour >= 22) | (hour <= 6), base * OFF_PEAK_FACTOR)
    return price.otherwise(base)


def time_of_use_price(usage: DataFrame, accounts: DataFrame, off_peak: bool = False) -> DataFrame:
    """Price and cost of each hourly reading under its account's time-of-use tariff."""
    u = usage.dropDuplicates(["usage_id"])
    j = u.join(accounts.select("account_id", "customer_type"), "account_id", "inner")
    j = j.withColumn("price_per_kwh", hourly_price(base_price(F.col("customer_type")), F.hour("ts"), off_peak))
    return j.select("usage_id", "account_id", "ts", "kwh", "price_per_kwh", (F.col("kwh") * F.col("price_per_kwh")).alias("cost"))


def forecast_savings(rows: DataFrame, customer_type: str = "residential") -> DataFrame:
    """Cost of forecast hours and the savings credited to forecasting.

    ``rows`` holds series_id, model, target_ts, predicted_mw and actual_mw (nullable).
    """
    price = base_price(F.lit(customer_type))
    cost = F.col("predicted_mw") * price
    savings = F.when(F.col("actual_mw").isNull(), SAVINGS_RATE * cost).otherwise(
        SAVINGS_RATE * price * F.abs(F.col("predicted_mw") - F.col("actual_mw")))
    return rows.select("series_id", "model", "target_ts", "predicted_mw", "actual_mw", cost.alias("cost"), savings.alias("savings"))


def carbon_impact(demand: DataFrame, mix: DataFrame) -> DataFrame:
    """Emissions of each hour of demand from its mix, or the grid average without one.

    Emissions keep the original unit convention (factors in kg/kWh applied to MWh).
    """
    m = mix.select(F.col("site_id").alias("series_id"), "ts", *MIX_SOURCES, F.lit(True).alias("has_mix"))
    j = demand.select("series_id", "ts", "demand_mw").join(m, ["series_id", "ts"], "left")
    mwh = F.col("demand_mw") * 1.0
    factor = sum(F.col(s) * f for s, f in EMISSION_FACTORS.items()) / 100.0
    has = F.coalesce(F.col("has_mix"), F.lit(False))
    j = j.withColumns({"mwh": mwh, "has_mix": has})
    j = j.withColumn("emissions", F.when(has, F.col("mwh") * factor).otherwise(F.col("mwh") * GRID_AVERAGE_FACTOR))
    return j.select(
        "series_id", "ts", "mwh", "emissions",
        F.when(F.col("mwh") != 0, F.col("emissions") / F.col("mwh")).alias("emissions_per_mwh"),
        (F.col("emissions") / TREE_KG_PER_YEAR).alias("trees"),
        (F.col("emissions") * CAR_KM_PER_UNIT).alias("car_km"),
        "has_mix",
    )


def renewable_benefit(generation: DataFrame) -> DataFrame:
    """Renewable MWh, avoided emissions and cost saved per site hour.

    ``generation`` holds the joined hourly demand and rounded mix shares.
    """
    r = F.col("demand_mw") * 1.0 * (F.col("solar") + F.col("wind") + F.col("hydro")) / 100.0
    saved_factor = EMISSION_FACTORS["thermal"] - EMISSION_FACTORS["wind"]
    out = generation.withColumn("renewable_mwh", r)
    return out.select("series_id", "ts", "renewable_mwh",
                      (1000.0 * F.col("renewable_mwh") * saved_factor).alias("avoided_kg"),
                      (RENEWABLE_COST_SAVED * F.col("renewable_mwh")).alias("cost_saved"))


def peak_shaving_value(peaks: DataFrame) -> DataFrame:
    """Infrastructure and operating value of lowering a peak.

    ``peaks`` holds original_peak_mw, new_peak_mw and duration_hours plus keys.
    The reduction may be negative when the new peak is higher.
    """
    delta = F.col("original_peak_mw") - F.col("new_peak_mw")
    out = peaks.withColumn("reduction_mw", delta).withColumns({
        "infrastructure_savings": INFRASTRUCTURE_PER_MW * F.col("reduction_mw"),
        "operational_savings": OPERATIONS_PER_MW_HOUR * F.col("reduction_mw") * F.col("duration_hours"),
    })
    return out.withColumn("total_savings", F.col("infrastructure_savings") + F.col("operational_savings"))


def tariff_savings(usage: DataFrame) -> DataFrame:
    """Annual saving per account from a fixed-rate tariff, from mean daily use."""
    u = usage.dropDuplicates(["usage_id"])
    daily = u.groupBy("account_id", F.to_date("ts").alias("d")).agg(F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("total"))
    out = daily.groupBy("account_id").agg(F.count(F.lit(1)).alias("days"), F.avg("total").alias("mean_daily_kwh"))
    return out.withColumn("annual_saving", F.col("mean_daily_kwh") * 365.0 * FIXED_RATE_SAVING)


def customer_bills(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly bill of every account under the time-of-use and the flat tariff.

    Hours without a metered value between an account's first and last row are estimated: the mean
    of its metered hours at that hour of day, else of all.  Exported energy is credited.
    """
    rows = usage.dropDuplicates(["usage_id"]).groupBy("account_id", hour_start("ts").alias("ts")).agg(F.sum(nan_to_null("kwh")).alias("metered"))
    following = F.lead("ts").over(Window.partitionBy("account_id").orderBy("ts"))
    gap = F.coalesce(hours_between(following, "ts").cast("int"), F.lit(1))
    hours = rows.withColumn("gap", gap).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    hours = hours.select("account_id", add_hours("ts", "k").alias("ts"), F.when(F.col("k") == 0, F.col("metered")).alias("metered"))
    hours = hours.withColumn("hour", F.hour("ts"))
    usual = F.coalesce(*[F.avg("metered").over(Window.partitionBy(*keys)) for keys in (["account_id", "hour"], ["account_id"])])
    hours = hours.withColumn("kwh", F.coalesce("metered", usual)).where(F.col("kwh").isNotNull())
    base = base_price(F.col("customer_type"))
    bills = hours.join(accounts.select("account_id", "customer_type"), "account_id").groupBy("account_id", F.trunc("ts", "month").alias("month")).agg(
        F.count("*").alias("hours"), F.count_if(F.col("metered").isNull()).alias("estimated_hours"), F.sum("kwh").alias("kwh"),
        F.sum(F.col("kwh") * hourly_price(base, F.col("hour"), off_peak=True)).alias("time_of_use_cost"), F.sum(F.col("kwh") * base).alias("flat_cost"))
    cheaper = F.col("flat_cost") - F.col("time_of_use_cost") >= 0.005
    return bills.withColumn("cheaper_tariff", F.when(cheaper, "time_of_use").otherwise("flat"))
