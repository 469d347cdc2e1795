"""Hourly profiles and daily peaks.

Peaks rank hourly means. Instead of three rankings joined back together, one
aggregate per series-day picks all three extremes with ``max_by``/``min_by`` over a
(value, hour) ordering, so ties go to the earliest hour and there is one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exact
from . import calendars
from .rollups import DEFAULT_KEYS


def hourly_means(hourly_partials: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Series, day, hour and the hour's mean demand, solar and ratio."""
    return hourly_partials.select(
        *keys,
        "day",
        "hour",
        (F.col("sum_d") / F.col("n")).alias("avg_demand_mw"),
        (F.col("sum_s") / F.col("n")).alias("avg_solar_mw"),
        (F.col("sum_r") / F.col("n")).alias("avg_solar_ratio_pct"),
    )


def peak_aggregates() -> list[Column]:
    """Aggregates over a day's hourly means: highest demand, highest solar, lowest demand."""
    hour = F.col("hour")
    d = F.col("avg_demand_mw")
    s = F.col("avg_solar_mw")
    return [
        F.max_by(hour, F.struct(d, -hour)).alias("peak_demand_hour"),
        F.max(d).alias("peak_demand_mw"),
        F.max_by(hour, F.struct(s, -hour)).alias("peak_solar_hour"),
        F.max(s).alias("peak_solar_mw"),
        F.min_by(hour, F.struct(d, hour)).alias("min_demand_hour"),
        F.min(d).alias("min_demand_mw"),
    ]


PEAK_COLUMNS = (
    "peak_demand_hour",
    "peak_demand_mw",
    "peak_solar_hour",
    "peak_solar_mw",
    "min_demand_hour",
    "min_demand_mw",
)


def peak_periods(hourly_partials: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series-day: hour and value of the highest mean demand and solar and the lowest mean demand."""
    means = hourly_means(hourly_partials, keys)
    out = means.groupBy(*keys, "day").agg(*peak_aggregates())
    return out.select(*keys, F.col("day").alias("recorded_date"), *PEAK_COLUMNS)


def daily_with_peaks(hourly_partials: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily partial state and the day's peaks from hourly partials, in one aggregate."""
    means = hourly_partials.select(
        *keys,
        "day",
        "hour",
        "n",
        "sum_d",
        "sum_s",
        "sum_r",
        "max_d",
        "min_d",
        "max_s",
        "min_s",
        (F.col("sum_d") / F.col("n")).alias("avg_demand_mw"),
        (F.col("sum_s") / F.col("n")).alias("avg_solar_mw"),
    )
    return means.groupBy(*keys, "day").agg(
        F.sum("n").alias("n"),
        F.sum("sum_d").alias("sum_d"),
        F.sum("sum_s").alias("sum_s"),
        F.sum("sum_r").alias("sum_r"),
        F.max("max_d").alias("max_d"),
        F.min("min_d").alias("min_d"),
        F.max("max_s").alias("max_s"),
        F.min("min_s").alias("min_s"),
        *peak_aggregates(),
    )


def daily_profile(
    hourly_partials: DataFrame,
    dates: DataFrame | None = None,
    hours: DataFrame | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Hourly means tagged with season, weekend flag, day part and peak flag; nothing aggregated.

    Without stored dimensions the tags are worked out on the row, with no join.
    """
    means = hourly_means(hourly_partials, keys)
    tagged = calendars.label_hours(calendars.label_days(means, dates), hours)
    return tagged.select(
        *keys,
        F.col("day").alias("recorded_date"),
        F.col("hour").alias("hour_of_day"),
        "season",
        "is_weekend",
        "time_slot_label",
        "is_peak_hour",
        "avg_demand_mw",
        "avg_solar_mw",
        "avg_solar_ratio_pct",
    )


def seasonal_hour_profile(profile: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Typical day per series: unweighted mean of the daily hourly means by season, weekend flag and hour."""
    return profile.groupBy(*keys, "season", "is_weekend", "hour_of_day").agg(
        exact.stable_mean(F.col("avg_demand_mw")).alias("avg_demand_mw"),
        exact.stable_mean(F.col("avg_solar_mw")).alias("avg_solar_mw"),
        F.count(F.lit(1)).alias("days"),
    )


def hourly_profile_pivot(hourly_partials: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One wide row per series-day with the 24 hourly mean demands as columns h00..h23.

    The pivot values are listed, so Spark needs no extra pass to discover them.
    """
    means = hourly_means(hourly_partials, keys)
    wide = means.groupBy(*keys, "day").pivot("hour", list(range(24))).agg(F.first("avg_demand_mw"))
    return wide.select(*keys, F.col("day").alias("recorded_date"), *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])
