"""Null, time and selection helpers used everywhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def hour_start(ts: str | Column) -> Column:
    """Wall-clock hour start of a ``TIMESTAMP_NTZ`` (UTC session)."""
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


def day_start(ts: str | Column) -> Column:
    """Midnight of the timestamp's date, as ``TIMESTAMP_NTZ``."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch of a wall-clock timestamp, as a double."""
    return F.unix_micros(col(ts).cast("timestamp")) / F.lit(1_000_000.0)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours between two wall-clock timestamps, as a double."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(3600.0)


def add_hours(ts: str | Column, hours: str | Column) -> Column:
    return F.timestamp_add("HOUR", col(hours), col(ts))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], smallest: bool = False) -> DataFrame:
    """Keep one whole row per key: the one with the largest (or smallest) ``order`` tuple.

    Expressed as a ``max_by``/``min_by`` aggregate rather than a ranking window, so
    Spark combines partially on the map side and a hot key never needs a full sort.
    """
    value_cols = [c for c in df.columns if c not in keys]
    pick = F.min_by if smallest else F.max_by
    picked = pick(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(*df.columns)


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` tuple per key."""
    return latest_per_key(df, keys, order, smallest=True)


def trunc_long(c: str | Column) -> Column:
    """Truncate a double toward zero and return a BIGINT (null, NaN and infinities give null)."""
    x = col(c)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(finite, F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))).cast("bigint")


_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, half to even, on its exact binary value.

    ``bround`` on doubles rounds the shortest decimal text of the value, so a
    double just above or below a tie is treated as the tie.  Here the scaled
    value x * 10**digits is computed exactly as p + err (an error-free product
    from Dekker's split) and rounded half to even; this matches rounding the
    exact value, as Python's ``round`` does.
    """
    x = col(c)
    factor = float(10 ** digits)
    p = x * factor
    t = x * _SPLITTER
    hi = t - (t - x)
    lo = x - hi
    err = (hi * factor - p) + lo * factor
    r = F.rint(p)
    tie = F.abs(p - F.floor(p) - 0.5) == 0
    exact = (F.when(tie & (err > 0), F.floor(p) + 1.0)
             .when(tie & (err < 0), F.floor(p))
             .otherwise(r))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(x) | (F.abs(x) > 1e15), x).otherwise(exact / factor)
