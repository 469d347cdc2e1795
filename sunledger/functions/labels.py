"""Calendar and time-of-day labels and flags.

The label texts are the published values of the dimensions and must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season by month: 3-5 spring, 6-8 summer, 9-11 autumn, otherwise winter.
SPRING, SUMMER, AUTUMN, WINTER = "春", "夏", "秋", "冬"

# Day parts by hour: 5-6 dawn, 7-9 morning, 10-12 midday, 13-15 afternoon,
# 16-18 evening, every other hour night.
DAWN, MORNING, MIDDAY, AFTERNOON, EVENING, NIGHT = "早朝", "朝", "昼", "午後", "夕方", "夜"

# Inclusive hour bands of the peak-hour and solar-hour flags.
PEAK_HOURS = (9, 20)
SOLAR_HOURS = (6, 18)


def season_label(month: Column) -> Column:
    return (
        F.when(month.between(3, 5), SPRING)
        .when(month.between(6, 8), SUMMER)
        .when(month.between(9, 11), AUTUMN)
        .otherwise(WINTER)
    )


def time_slot_label(hour: Column) -> Column:
    return (
        F.when(hour.between(5, 6), DAWN)
        .when(hour.between(7, 9), MORNING)
        .when(hour.between(10, 12), MIDDAY)
        .when(hour.between(13, 15), AFTERNOON)
        .when(hour.between(16, 18), EVENING)
        .otherwise(NIGHT)
    )


def is_peak_hour(hour: Column) -> Column:
    return hour.between(*PEAK_HOURS)


def is_solar_hour(hour: Column) -> Column:
    return hour.between(*SOLAR_HOURS)


def day_of_week(day: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(day) - 1).cast("int")


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday; public holidays are not considered."""
    return F.dayofweek(day).isin(1, 7)
