"""Choice of input length and penalty for day-ahead forecasters, per site."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.windows import chronological_split
from gridspark.session import ship_package

INPUT_LENGTHS = (24, 72, 168)
PENALTIES = (1.0, 100.0, 10000.0)
STEPS = 24
# Windows summed at a time.
BLOCK = 4096


def plausible_demand(demand: DataFrame) -> DataFrame:
    """Hourly demand (site_id, ts, split, value) in which filled and implausible hours repeat the day before.

    Implausible is what lies over three interquartile ranges outside the quartiles of the site's
    training hours.  An hour without a day before it stays as it is.
    """
    d = chronological_split(demand.withColumnRenamed("series_id", "site_id"), ["site_id"])
    site = Window.partitionBy("site_id")
    train = F.when(F.col("split") == "train", F.col("demand_mw"))
    d = d.withColumns({"q1": F.percentile(train, 0.25).over(site), "q3": F.percentile(train, 0.75).over(site)})
    reach = 3.0 * (F.col("q3") - F.col("q1"))
    bad = F.coalesce(F.col("is_filled") | ~F.col("demand_mw").between(F.col("q1") - reach, F.col("q3") + reach), F.lit(False))
    same_hour = Window.partitionBy("site_id", F.hour("ts")).orderBy("ts")
    kept = F.when(~bad | (F.row_number().over(same_hour) == 1), F.col("demand_mw"))
    d = d.withColumn("kept", kept)
    return d.select("site_id", "ts", "split", F.last("kept", ignorenulls=True).over(same_hour).alias("value"))


def score_candidates(value: np.ndarray, train: int, val: int, lengths: Sequence[int] = INPUT_LENGTHS, penalties: Sequence[float] = PENALTIES,
                     steps: int = STEPS) -> list[tuple[int, float, float]]:
    """(input length, penalty, validation loss) of every candidate for one series.

    ``train`` and ``val`` are the ends of these parts in ``value``.  The sums over training windows are
    made once, for the longest input; those of shorter inputs are parts of them.
    """
    longest = max(lengths)
    if len(value) < longest + steps:
        return []
    windows = np.lib.stride_tricks.sliding_window_view(value, longest + steps)
    fitted, checked = windows[:max(0, train - longest - steps + 1)], windows[max(0, train - longest):max(0, val - longest - steps + 1)]
    if not len(fitted) or not len(checked):
        return []
    sums = np.zeros((longest + steps + 1, longest + steps + 1))
    for k in range(0, len(fitted), BLOCK):
        block = np.column_stack([fitted[k:k + BLOCK], np.ones(len(fitted[k:k + BLOCK]))])
        sums += block.T @ block
    out = []
    for length in lengths:
        inputs = np.r_[longest - length:longest, longest + steps]
        for penalty in penalties:
            weights = np.linalg.solve(sums[np.ix_(inputs, inputs)] + penalty * np.diag([1.0] * length + [0.0]), sums[inputs, longest:longest + steps])
            error = sum(np.sum((checked[k:k + BLOCK, longest:] - checked[k:k + BLOCK, longest - length:longest] @ weights[:-1] - weights[-1]) ** 2)
                        for k in range(0, len(checked), BLOCK))
            out.append((length, float(penalty), float(error / (len(checked) * steps))))
    return out


def _best_candidate(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("ts")
    train, val = (rows["split"] == "train").sum(), (rows["split"] != "test").sum()
    value = rows["value"].to_numpy()
    spread = value[:train].std() if train else 0.0
    scored = score_candidates(value / spread, train, val) if spread > 0 else []
    best = [min(scored, key=lambda c: c[2])] if scored else []
    return pd.DataFrame([(rows["site_id"].iloc[0], *c) for c in best], columns=["site_id", "input_length", "penalty", "val_loss"])


def tune_forecasters(demand: DataFrame) -> DataFrame:
    """The input length and penalty that forecast each site's validation hours best.

    Each of the next 24 hours has a ridge regression on the last hours.  Sites with too few hours for
    a training and a validation window, or with constant demand, give no row.  A task holds the hours
    of one site.
    """
    ship_package(demand.sparkSession)
    return plausible_demand(demand).groupBy("site_id").applyInPandas(
        _best_candidate, "site_id STRING, input_length INT, penalty DOUBLE, val_loss DOUBLE")
