"""Weather rules: condition labels, apparent temperature and degree values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.functions.core import col


def weather_condition(humidity: str | Column, wind_kmh: str | Column) -> Column:
    """First match wins: stormy, rainy, cloudy, windy, else sunny (wind in km/h).

    A null humidity or wind fails every comparison it takes part in.
    """
    rh, v = col(humidity), col(wind_kmh)
    return (
        F.when(v > 30, "stormy")
        .when((rh > 80) & (v > 15), "rainy")
        .when(rh > 75, "cloudy")
        .when(v > 20, "windy")
        .otherwise("sunny")
    )


def heat_index(t: str | Column, rh: str | Column, full: bool = False) -> Column:
    """Heat index in degrees C.

    The short form keeps six of the nine Rothfusz regression terms, as the
    original application did; ``full=True`` adds the remaining three.
    """
    t, rh = col(t), col(rh)
    hi = (
        F.lit(-8.78469475556)
        + 1.61139411 * t
        + 2.33854883889 * rh
        - 0.14611605 * t * rh
        - 0.012308094 * t * t
        - 0.0164248277778 * rh * rh
    )
    if full:
        hi = hi + 0.002211732 * t * t * rh + 0.00072546 * t * rh * rh - 0.000003582 * t * t * rh * rh
    return F.when(t < 27, t).otherwise(hi)


def wind_chill(t: str | Column, wind_ms: str | Column) -> Column:
    """Wind chill in degrees C from temperature and wind in m/s."""
    t, v = col(t), col(wind_ms)
    k = F.pow(3.6 * v, 0.16)
    return F.when((t > 10) | (v < 1.34), t).otherwise(13.12 + 0.6215 * t - 11.37 * k + 0.3965 * t * k)


def heating_degree(t: str | Column) -> Column:
    return F.when(col(t).isNotNull(), F.greatest(F.lit(0.0), 18.0 - col(t)))


def cooling_degree(t: str | Column) -> Column:
    return F.when(col(t).isNotNull(), F.greatest(F.lit(0.0), col(t) - 21.0))
