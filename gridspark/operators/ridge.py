"""Distributed ridge regression from sufficient statistics.

Each task sums X'X and X'Y of its rows with NumPy (Arrow batches via
``mapInPandas``); partial sums are reduced in a small tree of Spark stages and
only the final (features x features) matrices reach the driver, where the
small system is solved once for all output steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

STATS_SCHEMA = "group STRING, n BIGINT, p INT, q INT, xtx ARRAY<DOUBLE>, xty ARRAY<DOUBLE>, yty DOUBLE"
STATS_COLUMNS = ["group", "n", "p", "q", "xtx", "xty", "yty"]


def _partial_stats(design: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]], group_col: str):
    def run(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for g, part in pdf.groupby(group_col, sort=False):
                x, y = design(part)
                if len(x) == 0:
                    continue
                cur = acc.setdefault(g, [0, 0.0, 0.0, 0.0])
                cur[0] += len(x)
                cur[1] = cur[1] + x.T @ x
                cur[2] = cur[2] + x.T @ y
                cur[3] += float((y * y).sum())
        rows = [{"group": g, "n": n, "p": xtx.shape[0], "q": xty.shape[1], "xtx": xtx.ravel().tolist(),
                 "xty": xty.ravel().tolist(), "yty": yty} for g, (n, xtx, xty, yty) in acc.items()]
        yield pd.DataFrame(rows, columns=STATS_COLUMNS)
    return run


def _merge_stats(batches):
    acc: dict[str, list] = {}
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            cur = acc.setdefault(r.group, [0, r.p, r.q, 0.0, 0.0, 0.0])
            cur[0] += r.n
            cur[3] = cur[3] + np.asarray(r.xtx)
            cur[4] = cur[4] + np.asarray(r.xty)
            cur[5] += r.yty
    # Group by group, and as arrays: lists of all matrices would take several times their memory.
    for g, (n, p, q, a, b, c) in acc.items():
        yield pd.DataFrame([(g, n, p, q, a, b, c)], columns=STATS_COLUMNS)


def sufficient_statistics(rows: DataFrame, design, group_col: str, fan_in: int = 16) -> dict[str, tuple]:
    """Summed (n, X'X, X'Y, sum of y^2) per model group, reduced as a tree of Spark stages."""
    from gridspark.session import ship_package

    ship_package(rows.sparkSession)
    return sum_statistics(rows.mapInPandas(_partial_stats(design, group_col), STATS_SCHEMA), fan_in)


def sum_statistics(stats: DataFrame, fan_in: int = 16) -> dict[str, tuple]:
    """Partial statistics (``STATS_SCHEMA``) summed per group."""
    return {r["group"]: (r["n"], np.reshape(r["xtx"], (r["p"], r["p"])), np.reshape(r["xty"], (r["p"], r["q"])), r["yty"])
            for r in merged_statistics(stats, fan_in).collect()}


def merged_statistics(stats: DataFrame, fan_in: int = 16) -> DataFrame:
    """Partial statistics summed to one row per group."""
    # One partial per task and group.  Each round deals them out evenly, whatever their group, so no
    # task ever gathers all partials of one.
    parts = stats.sparkSession.sparkContext.defaultParallelism
    while parts > 1:
        stats = stats.repartition(parts).mapInPandas(_merge_stats, STATS_SCHEMA)
        parts //= fan_in
    # A group has few partials left; summed once more, the driver gets each matrix once.
    return stats.repartition("group").mapInPandas(_merge_stats, STATS_SCHEMA)


def sse(stats: tuple, beta: np.ndarray, idx: np.ndarray | None = None) -> float:
    """Squared error of ``X beta`` against Y from summed statistics (no pass over the rows)."""
    n, xtx, xty, yty = stats
    if idx is not None:
        xtx, xty = xtx[np.ix_(idx, idx)], xty[idx]
    return float(yty - 2.0 * np.sum(beta * xty) + np.sum(beta * (xtx @ beta)))


LAMBDA_GRID = [0.1, 1.0, 10.0, 100.0, 1_000.0, 10_000.0, 100_000.0]



def select_and_solve(fit: tuple, val: tuple | None, idx: np.ndarray | None = None,
                     grid=LAMBDA_GRID, tolerance: float = 0.01, free: int = 1) -> tuple[np.ndarray, float]:
    """Ridge coefficients with the penalty chosen on validation statistics.

    Takes the largest penalty whose validation squared error is within
    ``tolerance`` of the best one, preferring the simpler model when the data
    cannot tell them apart.  Without validation statistics the middle of the grid
    is used.  The first ``free`` columns (intercepts) are not penalised.
    """
    xtx, xty = fit[1], fit[2]
    if idx is not None:
        xtx, xty = xtx[np.ix_(idx, idx)], xty[idx]
    if val is None:
        lam = grid[len(grid) // 2]
        return solve(xtx, xty, lam, free), lam
    scored = [(lam, solve(xtx, xty, lam, free)) for lam in grid]
    errors = [sse(val, beta, idx) for lam, beta in scored]
    best = min(errors)
    lam, beta = max(((lam, beta) for (lam, beta), err in zip(scored, errors) if err <= best + tolerance * abs(best)),
                    key=lambda t: t[0])
    return beta, lam


def solve(xtx: np.ndarray, xty: np.ndarray, lam: float, free: int = 1) -> np.ndarray:
    """Ridge coefficients (p x q); the first ``free`` columns of X, the intercepts, are not penalised."""
    reg = np.full(len(xtx), lam)
    # Just enough to keep the system regular where an intercept has no rows.
    reg[:free] = 1e-9 if free > 1 else 0.0
    return np.linalg.solve(xtx + np.diag(reg), xty)


def stack(series: pd.Series, width: int) -> np.ndarray:
    """A column of equal-length arrays as a 2-D float matrix."""
    if len(series) == 0:
        return np.zeros((0, width))
    return np.vstack([np.asarray(v, dtype=float) for v in series])