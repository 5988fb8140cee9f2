"""Calendar parts, peak-hour flags, holidays and season labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.functions.core import col

# Fixed-date public holidays and observances, as month-day text.
HOLIDAYS = [
    "01-01", "01-14", "01-26", "03-08", "04-02", "04-10", "04-14", "05-01",
    "08-15", "08-19", "09-17", "10-02", "10-20", "11-01", "12-25",
]

# Months of the festival season.
FESTIVAL_MONTHS = [10, 11, 12, 1]

# Season label for months 1..12 under each naming scheme.
SEASONS = {
    "pipeline": ["Winter", "Winter", "Spring", "Spring", "Spring", "Monsoon", "Monsoon", "Monsoon", "Monsoon",
                 "Post-Monsoon", "Post-Monsoon", "Winter"],
    "regional": ["Winter", "Winter", "Summer", "Summer", "Summer", "Monsoon", "Monsoon", "Monsoon", "Monsoon",
                 "Post-Monsoon", "Post-Monsoon", "Winter"],
    "general": ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer", "Fall", "Fall",
                "Fall", "Winter"],
}


def day_of_week(ts: str | Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(col(ts))


def is_peak_hour(hour: Column) -> Column:
    """Demand peak hours 7..9 and 17..21 as 0/1."""
    return (hour.between(7, 9) | hour.between(17, 21)).cast("int")


def is_night(hour: Column) -> Column:
    return ((hour >= 22) | (hour <= 5)).cast("int")


def season(month: Column, scheme: str = "general") -> Column:
    labels = F.array(*[F.lit(s) for s in SEASONS[scheme]])
    return F.element_at(labels, month)


def is_holiday(ts: str | Column) -> Column:
    return F.date_format(col(ts), "MM-dd").isin(HOLIDAYS).cast("int")


def is_festival_season(ts: str | Column) -> Column:
    return F.month(col(ts)).isin(FESTIVAL_MONTHS).cast("int")
