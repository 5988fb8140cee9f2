"""Battery plans that lower the monthly peak of a site."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import ship_package

POWER_SHARE = 0.1
HOURS_OF_POWER = 2.0
CHARGED_SHARE = 0.9
HALVINGS = 50
# Months planned at a time.
BLOCK = 1024


def run_battery(demand: np.ndarray, peak: np.ndarray, power: np.ndarray | float, capacity: np.ndarray | float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Battery output and storage (months x hours) when each month's net demand may reach ``peak``.

    The battery charges whenever there is room below the peak, and gives what is above it.  Storing
    early never hurts, so a month in which this fails (the third result) can't keep its peak.  Hours
    that a month lacks are NaN.
    """
    over, most = np.nan_to_num(demand - peak[:, None]), np.reshape(power, (-1, 1))
    give, draw = np.clip(over, 0.0, most), np.clip(-over, 0.0, most)
    output, stored, held = np.zeros_like(demand), np.zeros_like(demand), np.zeros(len(demand))
    for hour in range(demand.shape[1]):
        given = np.minimum(give[:, hour], held)
        drawn = np.minimum(draw[:, hour], (capacity - held) / CHARGED_SHARE)
        held = np.minimum(np.maximum(held - given + CHARGED_SHARE * drawn, 0.0), capacity)
        output[:, hour], stored[:, hour] = given - drawn, held
    before = np.column_stack([np.zeros(len(demand)), stored[:, :-1]])
    return output, stored, (over <= np.minimum(most, before)).all(axis=1)


def _plan_months(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in (batch[k:k + BLOCK] for batch in batches for k in range(0, len(batch), BLOCK)):
        power, hours = rows["power"].to_numpy(), rows["load"].map(len).to_numpy()
        known = np.arange(hours.max()) < hours[:, None]
        demand = np.full(known.shape, np.nan)
        demand[known] = np.concatenate(rows["load"].to_numpy())
        # Batteries run hour by hour, so the months of an hour lie together.
        demand = np.asfortranarray(demand)
        high = np.nanmax(demand, axis=1)
        low = high - power
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            kept = run_battery(demand, middle, power, HOURS_OF_POWER * power)[2]
            low, high = np.where(kept, low, middle), np.where(kept, middle, high)
        output, stored, _ = run_battery(demand, high, power, HOURS_OF_POWER * power)
        net = demand - output
        yield pd.DataFrame({"site_id": np.repeat(rows["site_id"].to_numpy(), hours), "ts": np.concatenate(rows["us"].to_numpy()).astype("datetime64[us]"),
                            "demand_mw": demand[known], "battery_mw": output[known], "stored_mwh": stored[known], "net_mw": net[known],
                            "month_peak_mw": np.repeat(np.nanmax(net, axis=1), hours)})


def plan_storage(repaired: DataFrame) -> DataFrame:
    """Hourly charging and discharging of a battery at each site, for the lowest possible monthly peak.

    The battery gives a tenth of the site's mean demand for two hours and loses a tenth of what it
    draws.  Months are planned alone, from an empty battery.  Sites without positive mean demand give
    no rows.  A task plans the months of many sites at once.
    """
    ship_package(repaired.sparkSession)
    hour = F.struct(F.unix_micros(F.col("ts").cast("timestamp")).alias("us"), "demand_mw")
    months = repaired.groupBy("site_id", F.trunc("ts", "month").alias("month")).agg(
        F.array_sort(F.collect_list(hour)).alias("hours"), F.sum("demand_mw").alias("mwh"), F.count("*").alias("n"))
    site = Window.partitionBy("site_id")
    months = months.withColumn("power", POWER_SHARE * F.sum("mwh").over(site) / F.sum("n").over(site)).where("power > 0")
    return months.select("site_id", "power", F.col("hours.us").alias("us"), F.col("hours.demand_mw").alias("load")).mapInPandas(
        _plan_months, "site_id STRING, ts TIMESTAMP_NTZ, demand_mw DOUBLE, battery_mw DOUBLE, stored_mwh DOUBLE, net_mw DOUBLE, month_peak_mw DOUBLE")
