"""Forecasters fitted on Spark: ridge predictors from the last week of a series to its next day.

Origins are split 70/15/15 in time order per site.  The forecasts of a site come from a model
fitted on the windows, of all sites, whose targets end before that site's first validation origin.
So no value after a scored origin, at any site, reaches its forecast, and a site with a short
history takes no training windows from the others.

Windows overlap almost wholly, so they are never stored: rows are kept in stretches of some weeks,
and tasks cut the windows of a stretch when they sum or score them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.core import nan_to_null
from gridspark.operators.forecast import scaler_statistics
from gridspark.operators.quality import WEATHER_LIMITS
from gridspark.operators.ridge import STATS_COLUMNS, STATS_SCHEMA, select_and_solve, sum_statistics
from gridspark.session import cut_lineage, ship_package

POOL_SIZES = [1, 2, 4, 8, 24]
WEATHER_POOL_SIZES = [1, 2, 4, 8, 24, 168]
WEATHER_MEASURES = ["temperature_2m", "relative_humidity", "wind_speed_10m"]
MISSING_VALUE = -999.0
DAY = 24
# Origins per stretch: about 12 weeks of hours, some MB of windows in a task.
STRETCH = 2048
# Demand this many times the window's median at that time of day, or less than one part in as many,
# is a meter error.
METER_ERROR = 2.5
SPLITS = {"train": 0, "val": 1, "test": 2}
WEEK_US = 7 * 24 * 3_600_000_000
LAST_WEEK = 2**31
# Typical size of a change in each measure, which brings the weather inputs to one scale.
WEATHER_UNITS = {"temperature_2m": (15.0, 10.0), "relative_humidity": (60.0, 20.0), "wind_speed_10m": (4.0, 3.0)}


def carry_weather(aligned: DataFrame) -> DataFrame:
    """Replace missing weather values by the site's last earlier valid value of that measure."""
    earlier = Window.partitionBy("site_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    valid = {m: F.when(~F.isnan(m) & (F.col(m) != MISSING_VALUE), F.col(m)) for m in WEATHER_MEASURES}
    return aligned.withColumns({m: F.last(v, ignorenulls=True).over(earlier) for m, v in valid.items()})


# ---------------------------------------------------------------------------
# Stretches of rows, and the windows in them
# ---------------------------------------------------------------------------

def stretches(rows: DataFrame, inputs: Sequence[Sequence[str]], input_length: int = 168, output_length: int = 24,
              train: float = 0.7, val: float = 0.15) -> DataFrame:
    """Rows per site (site_id, ts and measures) as arrays that overlap by a window, with the split of each origin.

    Each of ``inputs`` names measures that a window needs in full, the forecast one first.  A row is an
    origin if any of them is complete over its last ``input_length`` rows and the next ``output_length``.
    ``split`` is 0, 1 or 2 (train, val, test) at the origins of a stretch and -1 elsewhere; ``cut`` is the
    site's first validation origin.  Times are microseconds.
    """
    columns = list(dict.fromkeys(c for group in inputs for c in group))
    order = Window.partitionBy("site_id").orderBy("ts")
    past, future = order.rowsBetween(1 - input_length, 0), order.rowsBetween(1, output_length)
    full = [(F.count(F.when(reduce(and_, [F.col(c).isNotNull() for c in group]), 1)).over(past) == input_length)
            & (F.count(group[0]).over(future) == output_length) for group in inputs]
    r = rows.select("site_id", "ts", *[nan_to_null(c).alias(c) for c in columns])
    r = r.withColumns({"t": F.row_number().over(order) - 1, "is_origin": reduce(or_, full).cast("int")})
    site = Window.partitionBy("site_id")
    before, count = F.sum("is_origin").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1, F.sum("is_origin").over(site)
    r = r.withColumn("split", F.when(F.col("is_origin") == 0, -1).when(before < F.floor(count * F.lit(train)), 0)
                     .when(before < F.floor(count * F.lit(train + val)), 1).otherwise(2))
    us = F.unix_micros(F.col("ts").cast("timestamp"))
    r = r.withColumns({"us": us, "cut": F.min(F.when(F.col("split") > 0, us)).over(site)})
    # A row serves the origins from output_length rows before it to input_length - 1 after it.
    first, last = (F.floor(n / STRETCH) for n in (F.greatest(F.col("t") - output_length, F.lit(0)), F.col("t") + input_length - 1))
    r = r.withColumn("stretch", F.explode(F.sequence(first, last)))
    own = F.when(F.floor(F.col("t") / STRETCH) == F.col("stretch"), F.col("split")).otherwise(-1).alias("split")
    values = [F.coalesce(c, F.lit(float("nan"))).alias(c) for c in columns]
    out = r.groupBy("site_id", "cut", "stretch").agg(F.max(own).alias("any"), F.array_sort(F.collect_list(F.struct("us", own, *values))).alias("rows"))
    return out.where(F.col("any") >= 0).select("site_id", "cut", *[F.col(f"rows.{c}").alias(c) for c in ("us", "split", *columns)])


@dataclass
class Windows:
    """The complete windows of one stretch: inputs by measure, targets ``y``, and times in microseconds."""

    x: dict[str, np.ndarray]
    y: np.ndarray
    origin: np.ndarray
    end: np.ndarray
    split: np.ndarray

    def where(self, keep: np.ndarray) -> Windows:
        return Windows({c: v[keep] for c, v in self.x.items()}, self.y[keep], self.origin[keep], self.end[keep], self.split[keep])


def cut_windows(row, measures: Sequence[str], input_length: int, output_length: int) -> Windows:
    """The windows of a stretch in which all ``measures`` are complete; the first is the target."""
    view, us = np.lib.stride_tricks.sliding_window_view, np.asarray(row.us)
    at = np.flatnonzero(np.asarray(row.split) >= 0)
    x = {c: view(np.asarray(getattr(row, c), float), input_length)[at - input_length + 1] for c in measures}
    y = view(np.asarray(getattr(row, measures[0]), float), output_length)[at + 1]
    w = Windows(x, y, us[at], us[at + output_length], np.asarray(row.split)[at])
    return w.where(np.isfinite(y).all(1) & np.all([np.isfinite(v).all(1) for v in x.values()], axis=0))


# ---------------------------------------------------------------------------
# Forecasters
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Forecaster:
    """What a model reads and how: the target ``measures[0]`` from the histories of all ``measures``.

    ``pools`` are the scales of a multiscale model: one predictor reads the target's block means of
    each size, and the forecast is their mean.  Without them, one predictor reads the last day, the
    same day a week earlier and the daily means of every measure.  Predictors know the time of day.
    """

    measures: tuple[str, ...]
    pools: tuple[int, ...] = ()
    input_length: int = 168
    output_length: int = 24

    @property
    def name(self) -> str:
        return self.measures[0]

    def plausible(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and targets in which bad readings take the window's median at that time of day."""
        x = w.x[self.name]
        usual = np.median(x.reshape(len(x), -1, DAY), axis=1)
        def mend(v):
            typical = np.tile(usual, v.shape[1] // DAY)
            if self.name in WEATHER_LIMITS:
                low, high = WEATHER_LIMITS[self.name]
                return np.where((v < low) | (v > high), np.clip(typical, low, high), v)
            return np.where((typical > 0) & ((v > METER_ERROR * typical) | (v * METER_ERROR < typical)), typical, v)
        return mend(x), mend(w.y)

    def level(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centre and unit of each window: sites differ in their demand, not in degrees or per cent."""
        centre = x.mean(axis=1, keepdims=True)
        return centre, np.ones_like(centre) if self.name in WEATHER_LIMITS else np.where(centre > 0, centre, 1.0)

    def design(self, w: Windows, x: np.ndarray) -> np.ndarray:
        """One row per window: the hour of the day, then the inputs."""
        hours = np.eye(DAY)[w.origin // 3_600_000_000 % DAY]
        centre, unit = self.level(x)
        z = (x - centre) / unit
        if self.pools:
            return np.hstack([hours, z])
        days = [_daily((w.x[m] - WEATHER_UNITS[m][0]) / WEATHER_UNITS[m][1]) for m in self.measures[1:]]
        return np.hstack([hours, z[:, -DAY:], z[:, :DAY], _daily(z), *days])

    def variables(self) -> list[str]:
        """The measure behind each column of the design after the hours (of a model without pools)."""
        days = self.input_length // DAY
        return [self.name] * (2 * DAY + days) + [m for m in self.measures[1:] for _ in range(days)]

    def scales(self) -> dict[int, np.ndarray | None]:
        """Per pooling size the matrix that turns the design into its block means; 0 is the whole design."""
        if not self.pools:
            return {0: None}
        out = {}
        for k in self.pools:
            blocks = np.kron(np.eye(self.input_length // k), np.full((k, 1), 1.0 / k))
            out[k] = np.block([[np.eye(DAY), np.zeros((DAY, blocks.shape[1]))], [np.zeros((self.input_length, DAY)), blocks]])
        return out


def _daily(x: np.ndarray) -> np.ndarray:
    return x.reshape(len(x), -1, DAY).mean(axis=2)


def multiscale(measure: str = "demand_mw", pools: Sequence[int] = POOL_SIZES) -> Forecaster:
    """A forecaster that reads one measure at several time scales."""
    return Forecaster((measure,), tuple(pools))


def multivariate() -> Forecaster:
    """A forecaster of demand from its own history and the weather's."""
    return Forecaster(("demand_mw", *WEATHER_MEASURES))


# ---------------------------------------------------------------------------
# Fitting: one model per week in which some site's training ends
# ---------------------------------------------------------------------------

def training_weeks(data: DataFrame) -> dict[int, int]:
    """The weeks in which the training of some site ends, each with the week from which on penalties are tuned.

    There is at most one per week of history, however many sites there are.
    """
    week = F.floor(F.col("cut") / WEEK_US)
    found = data.groupBy(week.alias("week")).agg(F.min(F.element_at("us", 1)).alias("first")).collect()
    first = min((r["first"] for r in found), default=0) // WEEK_US
    return {r["week"]: first + int((r["week"] - first) * 0.8) for r in found}


def _sums(model: Forecaster, bounds: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, list] = {}
        for row in (r for pdf in batches for r in pdf.itertuples(index=False)):
            w = cut_windows(row, model.measures, model.input_length, model.output_length)
            # Windows whose targets end before bounds[k], but not before the bound below it.
            block = np.searchsorted(bounds, w.end // WEEK_US, side="right")
            for k in np.unique(block[block < len(bounds)]):
                part = w.where(block == k)
                x, y = model.plausible(part)
                centre, unit = model.level(x)
                a, b = model.design(part, x), (y - centre) / unit
                n, xtx, xty, yty = total.get(k, (0, 0.0, 0.0, 0.0))
                total[k] = [n + len(a), xtx + a.T @ a, xty + a.T @ b, yty + float((b * b).sum())]
        for k, (n, xtx, xty, yty) in total.items():
            yield pd.DataFrame([(str(k), n, len(xtx), xty.shape[1], xtx.ravel(), xty.ravel(), yty)], columns=STATS_COLUMNS)
    return run


def _pooled(stats: tuple, matrix: np.ndarray | None) -> tuple:
    n, xtx, xty, yty = stats
    return stats if matrix is None else (n, matrix.T @ xtx @ matrix, matrix.T @ xty, yty)


def window_sums(data: DataFrame, model: Forecaster, bounds: np.ndarray) -> dict[int, tuple]:
    """Summed products of the windows whose targets end before the k-th of the sorted weeks ``bounds``, but not before the one below it."""
    ship_package(data.sparkSession)
    # Every task hands on a matrix per bound, so their number follows the cores and not the input.
    data = data.coalesce(4 * data.sparkSession.sparkContext.defaultParallelism)
    return {int(k): v for k, v in sum_statistics(data.mapInPandas(_sums(model, bounds), STATS_SCHEMA)).items()}


def fit(data: DataFrame, model: Forecaster) -> dict[str, dict[int, np.ndarray]]:
    """Coefficients by scale of the model for each week in which some site's training ends.

    The key is the measure and the week's number.  Keys ending in ``|early`` hold the model fitted
    before the tuning weeks, which is fit to judge or blend forecasts on them.  A week without earlier
    windows has no model.  Sums are kept for the time between two bounds and added up from the
    first, so every window is read once for all models.
    """
    weeks = training_weeks(data)
    bounds = np.array(sorted({*weeks, *weeks.values()}))
    blocks = window_sums(data, model, bounds)

    def between(low: int, high: int) -> tuple | None:
        parts = [blocks[k] for k in range(len(bounds)) if k in blocks and low < bounds[k] <= high]
        return tuple(sum(p[i] for p in parts) for i in range(4)) if parts else None

    out: dict[str, dict[int, np.ndarray]] = {}
    for week, middle in weeks.items():
        early, late, whole = between(-1, middle), between(middle, week), between(-1, week)
        if whole is None:
            continue
        for scale, matrix in model.scales().items():
            last = _pooled(whole, matrix)
            if early is None or late is None:
                beta, penalty = select_and_solve(last, None, free=DAY)
            else:
                first, penalty = select_and_solve(_pooled(early, matrix), _pooled(late, matrix), free=DAY)
                out.setdefault(f"{model.name}|{week}|early", {})[scale] = first
                beta, _ = select_and_solve(last, None, grid=[penalty], free=DAY)
            out.setdefault(f"{model.name}|{week}", {})[scale] = beta
    return out


# ---------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------

def forecasts(model: Forecaster, w: Windows, betas: dict[int, np.ndarray] | None) -> dict[int, np.ndarray]:
    """Each scale's forecast of every window, in the target's unit.

    Without a model, the forecast is the window's median at each time of day.
    """
    x, _ = model.plausible(w)
    if betas is None:
        usual = np.median(x.reshape(len(x), -1, DAY), axis=1)[:, : model.output_length]
        return dict.fromkeys(model.scales(), usual)
    centre, unit = model.level(x)
    a = model.design(w, x)
    return {k: centre + unit * ((a if m is None else a @ m) @ betas[k]) for k, m in model.scales().items()}


def model_of(betas: dict[str, dict[int, np.ndarray]], name: str, week: int) -> dict[int, np.ndarray] | None:
    """The model with the latest training that ends by ``week``."""
    ends = [int(k.split("|")[1]) for k in betas if k.startswith(f"{name}|") and not k.endswith("|early")]
    return betas.get(f"{name}|{max((e for e in ends if e <= week), default=None)}")


def score(data: DataFrame, model: Forecaster, betas: dict[str, dict[int, np.ndarray]], part: str | None = "test",
          contributions: bool = False) -> DataFrame:
    """Forecast and actual value per site_id, origin and step; or each scale's forecast if ``contributions``.

    ``part`` is a split, ``tune`` for a site's tuning weeks, which are scored by the model fitted before them,
    or None for all windows.
    """
    weeks = training_weeks(data) if part == "tune" else {}
    size, output = model.output_length, "pool_size INT, contribution_mw DOUBLE" if contributions else "predicted_mw DOUBLE, actual_mw DOUBLE"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for pdf in batches for r in pdf.itertuples(index=False)):
            w, week = cut_windows(row, model.measures, model.input_length, size), int(row.cut // WEEK_US)
            if part == "tune":
                w = w.where((w.origin // WEEK_US >= weeks[week]) & (w.end // WEEK_US < week))
            elif part:
                w = w.where(w.split == SPLITS[part])
            if not len(w.y):
                continue
            scales = forecasts(model, w, betas.get(f"{model.name}|{week}|early") if part == "tune" else model_of(betas, model.name, week))
            base = {"site_id": row.site_id, "origin": np.repeat(w.origin, size).astype("datetime64[us]"), "step": np.tile(np.arange(1, size + 1, dtype="int32"), len(w.y))}
            if contributions:
                for k, v in scales.items():
                    yield pd.DataFrame({**base, "pool_size": np.int32(k), "contribution_mw": v.ravel()})
            else:
                yield pd.DataFrame({**base, "predicted_mw": np.mean(list(scales.values()), axis=0).ravel(), "actual_mw": w.y.ravel()})

    ship_package(data.sparkSession)
    return data.mapInPandas(run, f"site_id STRING, origin TIMESTAMP_NTZ, step INT, {output}")


def score_latest(rows: DataFrame, model: Forecaster, betas: dict[str, dict[int, np.ndarray]]) -> DataFrame:
    """The hours after each site's last row (site_id, ts, demand_mw), by the model with the latest training.

    Sites with fewer rows than a window, or a missing value among the last ones, have no forecast.
    """
    newest = Window.partitionBy("site_id").orderBy(F.col("ts").desc())
    last = rows.withColumn("n", F.row_number().over(newest)).where(F.col("n") <= model.input_length)
    value = nan_to_null("demand_mw")
    full = last.groupBy("site_id").agg(F.max("ts").alias("ts"), F.count(value).alias("full"), F.array_sort(F.collect_list(F.struct("ts", value.alias("v")))).alias("x"))
    full = full.where(F.col("full") == model.input_length).select("site_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("us"), "x.v")
    size, latest = model.output_length, model_of(betas, model.name, LAST_WEEK)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                at = pdf["us"].to_numpy()
                w = Windows({model.name: np.vstack(pdf["v"])}, np.zeros((len(pdf), size)), at, at, at)
                predicted = np.mean(list(forecasts(model, w, latest).values()), axis=0)
                yield pd.DataFrame({"site_id": np.repeat(pdf["site_id"].to_numpy(), size), "origin": np.repeat(at, size).astype("datetime64[us]"),
                                    "step": np.tile(np.arange(1, size + 1, dtype="int32"), len(pdf)), "predicted_mw": predicted.ravel(), "actual_mw": None})

    ship_package(rows.sparkSession)
    return full.mapInPandas(run, "site_id STRING, origin TIMESTAMP_NTZ, step INT, predicted_mw DOUBLE, actual_mw DOUBLE")


def driver_importance(model: Forecaster, betas: dict[str, dict[int, np.ndarray]]) -> pd.DataFrame:
    """Share of each measure in the coefficients of the latest model, ranked; inputs are on one scale."""
    latest = model_of(betas, model.name, LAST_WEEK)
    mass = dict.fromkeys(model.measures, 0.0)
    # The forecast starts from the window's mean demand, with weight one at each step.
    mass[model.name] = float(model.output_length)
    if latest is not None:
        for variable, row in zip(model.variables(), latest[0][DAY:], strict=True):
            mass[variable] += float(np.abs(row).sum())
    out = pd.DataFrame({"variable": ["demand", *model.measures[1:]], "importance": np.array(list(mass.values())) / sum(mass.values())})
    out = out.sort_values("importance", ascending=False, kind="stable", ignore_index=True)
    return out.assign(rank=np.arange(1, len(out) + 1, dtype="int32"))


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------

def demand_stretches(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches of demand and weather, written once; and each site's scaler statistics before its first validation origin."""
    rows = carry_weather(aligned).select("site_id", "ts", "demand_mw", *WEATHER_MEASURES)
    data = cut_lineage(stretches(rows, [("demand_mw", *WEATHER_MEASURES)]))
    cuts = data.select("site_id", F.timestamp_micros("cut").cast("timestamp_ntz").alias("cut")).distinct()
    early = rows.join(cuts, "site_id").where(F.col("ts") < F.col("cut")).withColumn("split", F.lit("train"))
    return data, cut_lineage(scaler_statistics(early, ["demand_mw", *WEATHER_MEASURES], "site_id"))


def weather_stretches(weather_hours: DataFrame) -> DataFrame:
    """Stretches of hourly weather, written once; each measure is forecast by itself."""
    valid = {m: F.when(F.col(m) != MISSING_VALUE, F.col(m)) for m in WEATHER_MEASURES}
    return cut_lineage(stretches(weather_hours.withColumns(valid), [(m,) for m in WEATHER_MEASURES]))
