"""Date and time-of-day dimensions over the dates and hours that occur in the data.

Both dimensions hold observed values only, so they are bounded by the calendar
(one row per day, at most 24 hours) and are safe to broadcast into joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels


def date_dimension(days: DataFrame, day_col: str = "day") -> DataFrame:
    """One row per distinct date in ``days``: calendar parts, names, weekend flag, season."""
    d = F.col("date_key")
    return (
        days.select(F.col(day_col).alias("date_key"))
        .distinct()
        .select(
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.monthname(d).alias("month_name"),
            F.weekofyear(d).alias("week_of_year"),
            labels.day_of_week(d).alias("day_of_week"),
            F.dayname(d).alias("day_name"),
            labels.is_weekend(d).alias("is_weekend"),
            labels.season_label(F.month(d)).alias("season"),
        )
    )


def time_of_day_dimension(hours: DataFrame, hour_col: str = "hour") -> DataFrame:
    """One row per distinct hour of day in ``hours``: day-part label, peak and solar flags."""
    h = F.col("hour_of_day")
    return (
        hours.select(F.col(hour_col).cast("int").alias("hour_of_day"))
        .distinct()
        .select(
            h,
            labels.time_slot_label(h).alias("time_slot_label"),
            labels.is_peak_hour(h).alias("is_peak_hour"),
            labels.is_solar_hour(h).alias("is_solar_hour"),
        )
    )


def label_days(df: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Adds season and weekend flag of ``day``: from a stored dimension, else worked out on the row."""
    if dates is not None:
        return join_date_dimension(df, dates)
    day = F.col("day")
    return df.withColumns({"season": labels.season_label(F.month(day)), "is_weekend": labels.is_weekend(day)})


def label_hours(df: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """Adds day part and peak flag of ``hour``: from a stored dimension, else worked out on the row."""
    if hours is not None:
        return join_time_dimension(df, hours)
    hour = F.col("hour")
    return df.withColumns({"time_slot_label": labels.time_slot_label(hour), "is_peak_hour": labels.is_peak_hour(hour)})


def join_date_dimension(df: DataFrame, dates: DataFrame, day_col: str = "day", columns=("season", "is_weekend")) -> DataFrame:
    """Inner join on the day, adding dimension ``columns``; the dimension is broadcast."""
    dim = dates.select(F.col("date_key").alias(day_col), *columns)
    return df.join(F.broadcast(dim), day_col, "inner")


def join_time_dimension(df: DataFrame, hours: DataFrame, hour_col: str = "hour", columns=("time_slot_label", "is_peak_hour")) -> DataFrame:
    """Inner join on the hour of day, adding dimension ``columns``; at most 24 rows are broadcast."""
    dim = hours.select(F.col("hour_of_day").alias(hour_col), *columns)
    return df.join(F.broadcast(dim), hour_col, "inner")
