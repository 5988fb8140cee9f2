"""Groups of customer accounts with similar daily consumption."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.core import nan_to_null
from gridspark.session import cut_lineage

HOURS = [f"h{k}" for k in range(24)]
# Shares of the day are whole parts of this number, so that sums don't depend on the order of rows.
PARTS = 10**9


def daily_profiles(usage: DataFrame) -> DataFrame:
    """Per account the share of each hour of day in its mean day, ``h0`` to ``h23``, in parts of ``PARTS``.

    Accounts that lack an hour of day, or use nothing in total, have none.
    """
    mean = usage.dropDuplicates(["usage_id"]).groupBy("account_id", F.hour("ts").alias("hour")).agg(F.avg(nan_to_null("kwh")).alias("kwh"))
    day = mean.groupBy("account_id").agg(*[F.max(F.when(F.col("hour") == k, F.col("kwh"))).alias(h) for k, h in enumerate(HOURS)])
    total = sum((F.col(h) for h in HOURS[1:]), F.col(HOURS[0]))
    return day.where(total > 0).select("account_id", *[F.round(F.col(h) / total * PARTS).cast("long").alias(h) for h in HOURS])


def _distance(centre: tuple) -> Column:
    """Squared distance of a profile to ``centre``."""
    return sum(((F.col(h) - F.lit(float(c))) * (F.col(h) - F.lit(float(c))) for h, c in zip(HOURS, centre)), F.lit(0.0))


def _nearest(centres: list[tuple]) -> Column:
    """The nearest centre of a profile (``distance`` and place ``k`` in the list), the first one on ties."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(k).alias("k")) for k, c in enumerate(centres)]))


def _next_centre(profiles: DataFrame, centres: list[tuple]) -> tuple | None:
    """A profile drawn with a chance in proportion to its squared distance from all centres.

    The draw uses a hash of the profile, so it gives the same profile on every run.
    """
    chance = (F.pmod(F.xxhash64(*HOURS), F.lit(2**40)) + 1) / float(2**40 + 1)
    far = profiles.withColumn("far", _nearest(centres)["distance"] if centres else F.lit(1.0)).where("far > 0")
    row = far.agg(F.max_by(F.struct(*HOURS), F.struct(F.log(chance) / F.col("far"), *HOURS)).alias("row")).first()["row"]
    return tuple(row) if row else None


def group_profiles(profiles: DataFrame, groups: int = 4, moving: float = 0.002) -> DataFrame:
    """Split accounts into ``groups`` by repeated reassignment to the nearest mean profile.

    ``group_id`` counts from the largest group; ``distance`` is that to the group's mean profile.
    Ends when at most the share ``moving`` of the accounts is nearer to another group's mean.  Only
    group means reach the driver.  With fewer distinct profiles each is a group.
    """
    profiles = cut_lineage(profiles)
    centres: list[tuple] = []
    while len(centres) < groups and (found := _next_centre(profiles, centres)):
        centres.append(found)
    if not centres:
        return profiles.select("account_id", F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"))
    before = centres
    while True:
        placed = profiles.withColumns({"k": _nearest(before)["k"], "next": _nearest(centres)["k"]})
        rows = placed.groupBy("next").agg(F.count("*").alias("n"), F.count_if(F.col("k") != F.col("next")).alias("moved"),
                                          *[F.sum(h).alias(h) for h in HOURS]).collect()
        if before is not centres and len(last) == len(centres) and sum(r["moved"] for r in rows) <= moving * sum(r["n"] for r in rows):
            break
        last = {r["next"]: r for r in rows}
        before, centres = centres, [tuple(last[k][h] / last[k]["n"] for h in HOURS) for k in sorted(last)]
        while len(centres) < len(before):
            # A group that lost all its accounts starts again elsewhere.
            centres.append(_next_centre(profiles, centres))
    # The groups are those around ``before``, whose means are ``centres``.
    order = sorted(last, key=lambda k: (-last[k]["n"], centres[k]))
    k = _nearest(before)["k"]
    place = F.element_at(F.array(*[F.lit(order.index(j) + 1) for j in range(len(order))]), k + 1)
    distance = F.sqrt(reduce(lambda rest, j: F.when(k == j, _distance(centres[j])).otherwise(rest), range(len(order)), F.lit(None).cast("double"))) / PARTS
    return profiles.select("account_id", place.cast("int").alias("group_id"), distance.alias("distance"))
