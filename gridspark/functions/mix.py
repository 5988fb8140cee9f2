"""Weather-driven estimate of the supply mix (percent shares)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid limits applied to an estimated mix (percent).
SOLAR_CAP = 40.0
WIND_CAP = 35.0
HYDRO_CAP = 50.0
THERMAL_FLOOR = 20.0

# Emission factors (kg CO2 per kWh) by source; the grid average is used without a mix.
EMISSION_FACTORS = {"solar": 0.05, "wind": 0.01, "hydro": 0.02, "thermal": 0.95}
GRID_AVERAGE_FACTOR = 0.82

MIX_SOURCES = ["solar", "wind", "hydro", "thermal"]


def raw_mix(cloud: Column, wind_ms: Column, hour: Column, month: Column, water: Column) -> dict[str, Column]:
    """Unscaled shares before the rescale to 100."""
    solar = F.when(
        hour.between(6, 18),
        F.least(F.lit(SOLAR_CAP),
                25.0 * F.greatest(F.lit(0.0), 1.0 - cloud / 100.0)
                * (1.0 + 0.3 * F.sin(2.0 * math.pi * (month - 3) / 12.0)) * 0.85),
    ).otherwise(F.lit(0.0))
    capacity = (
        F.when(wind_ms < 3, F.greatest(F.lit(0.0), 5.0 * wind_ms))
        .when(wind_ms <= 12, F.least(F.lit(35.0), 15.0 + 2.0 * (wind_ms - 3.0)))
        .otherwise(F.greatest(F.lit(0.0), 35.0 - 3.0 * (wind_ms - 12.0)))
    )
    wind = F.least(F.lit(WIND_CAP), 0.4 * capacity)
    hydro = F.least(F.lit(HYDRO_CAP), water * 0.5 * 0.9)
    thermal = F.greatest(F.lit(THERMAL_FLOOR), 100.0 - solar - wind - hydro)
    return {"solar": solar, "wind": wind, "hydro": hydro, "thermal": thermal}
