"""Window operators: lags, rolling frames, splits, sequences and pooling.

Every window is partitioned by series and ordered by time.  Inputs are hourly
(or coarser) rows, so a partition holds at most the hours a series spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import nan_to_null
from gridspark.operators.clean import latest_generation

DEMAND_LAGS = [1, 2, 3, 6, 12, 24, 48, 72, 168]
DEMAND_ROLLING = [24, 168]
WEATHER_ROLLING = [3, 7, 14, 30]
WEATHER_ROLLING_COLUMNS = ["temperature_2m", "relative_humidity", "wind_speed_10m"]


def _shared_demand(weather_hours: DataFrame, demand: DataFrame) -> DataFrame:
    """Weather hours with the demand at the same (site, ts) and a shared flag."""
    d = demand.select(F.col("series_id").alias("site_id"), "ts", F.col("demand_mw").alias("_demand"), F.lit(True).alias("_shared"))
    return weather_hours.join(d, ["site_id", "ts"], "left").withColumn("_shared", F.coalesce("_shared", F.lit(False)))


def demand_lags(weather_hours: DataFrame, demand: DataFrame, lags: Sequence[int] = DEMAND_LAGS) -> DataFrame:
    """Demand n shared rows earlier for each weather hour (rows, not hours).

    Only hours present in both inputs take part in the ordering; others get nulls.
    One left join and one window partitioned by (site, shared flag).
    """
    j = _shared_demand(weather_hours, demand)
    w = Window.partitionBy("site_id", "_shared").orderBy("ts")
    cols = {f"demand_lag_{n}h": F.when(F.col("_shared"), F.lag("_demand", n).over(w)) for n in lags}
    return j.withColumns(cols).drop("_demand", "_shared")


def demand_rolling(weather_hours: DataFrame, demand: DataFrame, sizes: Sequence[int] = DEMAND_ROLLING) -> DataFrame:
    """Trailing mean (and 24-row sample deviation) of demand over shared rows, full frames only."""
    j = _shared_demand(weather_hours, demand)
    base = Window.partitionBy("site_id", "_shared").orderBy("ts")
    cols = {}
    for n in sizes:
        frame = base.rowsBetween(1 - n, 0)
        full = F.col("_shared") & (F.count("_demand").over(frame) == n)
        cols[f"demand_rolling_mean_{n}h"] = F.when(full, F.avg("_demand").over(frame))
        if n == 24:
            cols[f"demand_rolling_std_{n}h"] = F.when(full, F.stddev_samp("_demand").over(frame))
    ordered = [c for n in sizes for c in (f"demand_rolling_mean_{n}h", f"demand_rolling_std_{n}h") if c in cols]
    return j.withColumns(cols).select(*weather_hours.columns, *ordered)


def aligned_demand_features(aligned: DataFrame, lags: Sequence[int] = DEMAND_LAGS,
                            sizes: Sequence[int] = DEMAND_ROLLING) -> DataFrame:
    """Lags and rolling demand statistics on rows that already carry their demand.

    Every aligned row is shared, so this is one window pass without joins; it
    gives the same columns as ``demand_lags`` and ``demand_rolling``.
    """
    base = Window.partitionBy("site_id").orderBy("ts")
    cols = {f"demand_lag_{n}h": F.lag("demand_mw", n).over(base) for n in lags}
    for n in sizes:
        frame = base.rowsBetween(1 - n, 0)
        full = F.count("demand_mw").over(frame) == n
        cols[f"demand_rolling_mean_{n}h"] = F.when(full, F.avg("demand_mw").over(frame))
        if n == 24:
            cols[f"demand_rolling_std_{n}h"] = F.when(full, F.stddev_samp("demand_mw").over(frame))
    return aligned.withColumns(cols)


def weather_rolling(weather_hours: DataFrame, columns: Sequence[str] = WEATHER_ROLLING_COLUMNS,
                    sizes: Sequence[int] = WEATHER_ROLLING) -> DataFrame:
    """Trailing mean and sample deviation over the last n rows, partial frames included."""
    df = weather_hours.withColumns({c: nan_to_null(c) for c in columns})
    base = Window.partitionBy("site_id").orderBy("ts")
    cols = {}
    for c in columns:
        for n in sizes:
            frame = base.rowsBetween(1 - n, 0)
            cols[f"{c}_ma_{n}d"] = F.avg(c).over(frame)
            cols[f"{c}_std_{n}d"] = F.stddev_samp(c).over(frame)
    return df.withColumns(cols)


def moving_average(df: DataFrame, k: int = 24, keys: Sequence[str] = ("series_id",), value: str = "demand_mw") -> DataFrame:
    """Mean over full windows of k rows; a missing value spoils every window holding it."""
    base = Window.partitionBy(*keys).orderBy("ts")
    frame = base.rowsBetween(1 - k, 0)
    out = df.select(*keys, "ts", F.row_number().over(base).alias("_rn"),
                    F.when(F.count(value).over(frame) == k, F.avg(value).over(frame)).alias("moving_avg"))
    return out.where(F.col("_rn") >= k).drop("_rn")


def percent_change(generation: DataFrame) -> DataFrame:
    """Change of generation against the previous month present, per entity and series."""
    g = latest_generation(generation).select("entity_code", "series", "date", "generation_twh")
    w = Window.partitionBy("entity_code", "series").orderBy("date")
    g = g.withColumn("previous_twh", F.lag("generation_twh").over(w))
    old, new = F.col("previous_twh"), F.col("generation_twh")
    return g.withColumn("pct_change", F.when((old == 0) & new.isNotNull(), F.lit(0.0)).otherwise((new - old) / old * 100.0))


def chronological_split(df: DataFrame, keys: Sequence[str] = ("series_id",), train: float = 0.7, val: float = 0.15,
                        ts: str = "ts") -> DataFrame:
    """Label rows 'train', 'val', 'test' in time order per key.

    Cut points are trunc(n*train) and trunc(n*(train+val)) in double arithmetic.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    i = F.row_number().over(w) - 1
    a = F.floor(n * F.lit(float(train)))
    b = F.floor(n * F.lit(float(train + val)))
    return df.withColumn("split", F.when(i < a, "train").when(i < b, "val").otherwise("test"))


SEQUENCE_INPUTS = {
    "x_demand": "demand_mw",
    "x_temperature": "temperature_2m",
    "x_humidity": "relative_humidity",
    "x_wind": "wind_speed_10m",
}


def sliding_sequences(aligned: DataFrame, input_length: int = 168, output_length: int = 24, stride: int = 1,
                      inputs: dict[str, str] | None = None, key: str = "site_id", target: str = "demand_mw",
                      with_target_end: bool = False, arrays: Sequence[str] | None = None) -> DataFrame:
    """Overlapping input windows of L rows and target windows of the next H values.

    A window holding a null (or NaN) in any input is dropped.  Inputs not listed in
    ``arrays`` (default: all) are only checked for completeness with a running
    count, without building their arrays.  The target's past and future values
    come from one frame of L + H rows that is sliced in two.
    """
    inputs = inputs or SEQUENCE_INPUTS
    arrays = list(inputs) if arrays is None else list(arrays)
    base = Window.partitionBy(key).orderBy("ts")
    past = base.rowsBetween(1 - input_length, 0)
    span = base.rowsBetween(1 - input_length, output_length)
    future = base.rowsBetween(1, output_length)
    missing = F.lit(float("nan"))
    cols, checks = [], []
    for name, src in inputs.items():
        if src == target and name in arrays:
            # Past and future of the target from one frame; NaN marks a missing value.
            cols.append(F.collect_list(F.coalesce(nan_to_null(src), missing)).over(span).alias(f"_{name}_span"))
        elif name in arrays:
            cols.append(F.collect_list(nan_to_null(src)).over(past).alias(name))
            checks.append(F.size(name) == input_length)
        else:
            cols.append((F.count(nan_to_null(src)).over(past) == input_length).alias(f"_{name}_full"))
            checks.append(F.col(f"_{name}_full"))
    target_in_span = any(src == target and name in arrays for name, src in inputs.items())
    if not target_in_span:
        cols.append(F.collect_list(nan_to_null(target)).over(future).alias("y"))
    extra = [F.lead("ts", output_length).over(base).alias("target_end")] if with_target_end else []
    seq = aligned.select(key, F.col("ts").alias("origin"), F.row_number().over(base).alias("_t"), *cols, *extra)
    keep = F.col("_t") >= input_length
    for name, src in inputs.items():
        if src == target and name in arrays:
            span_col = F.col(f"_{name}_span")
            keep = keep & (F.size(span_col) == input_length + output_length) & ~F.exists(span_col, lambda v: F.isnan(v))
            seq = seq.withColumns({name: F.slice(span_col, 1, input_length),
                                   "y": F.slice(span_col, input_length + 1, output_length)})
    if not target_in_span:
        keep = keep & (F.size("y") == output_length)
    for c in checks:
        keep = keep & c
    if stride > 1:
        keep = keep & (((F.col("_t") - input_length) % stride) == 0)
    drop = [c for c in seq.columns if c.startswith("_")]
    return seq.where(keep).drop(*drop).select(key, "origin", *[n for n in inputs if n in arrays], "y",
                                              *(["target_end"] if with_target_end else []))


POOL_SIZES = [1, 2, 4, 8, 24]


def pooled(array_col: str, k: int, length: int):
    """Non-overlapping block means of size k over the first floor(L/k)*k values."""
    blocks = length // k
    if k == 1:
        return F.slice(F.col(array_col), 1, length)
    return F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda j: F.aggregate(F.slice(F.col(array_col), j * k + 1, k), F.lit(0.0), lambda acc, x: acc + x) / float(k),
    )


def multiscale_pooling(sequences: DataFrame, input_length: int = 168, pool_sizes: Sequence[int] = POOL_SIZES,
                       source: str = "x_demand", key: str = "site_id") -> DataFrame:
    return sequences.select(key, "origin", *[pooled(source, k, input_length).alias(f"pool_{k}") for k in pool_sizes])


def origin_lags(demand: DataFrame, as_of, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Demand values and means at a forecast origin, per series.

    History is the rows with ts <= as_of; lags count rows back from the last.
    """
    hist = demand.where(F.col("ts") <= F.lit(as_of).cast("timestamp_ntz"))
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    hist = hist.withColumn("_rn", F.row_number().over(w))
    v, rn = F.col("demand_mw"), F.col("_rn")
    agg = hist.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(rn == 24, v)).alias("lag_24"),
        F.max(F.when(rn == 48, v)).alias("lag_48"),
        F.max(F.when(rn == 168, v)).alias("lag_168"),
        F.avg(F.when(rn <= 24, v)).alias("_m24"),
        F.avg(F.when(rn <= 168, v)).alias("_m168"),
    )
    return agg.select(*keys, "n", "lag_24", "lag_48", "lag_168",
                      F.when(F.col("n") >= 24, F.col("_m24")).alias("mean_24"),
                      F.when(F.col("n") >= 24, F.col("_m168")).alias("mean_168"))
