"""Arrival monitoring: how late readings reach the platform.

Reading times are wall-clock times read as UTC and arrival times are instants, so
delays are computed in epoch microseconds by arithmetic, independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import timeparts as tp

_MICROS = 1_000_000


def reading_start_micros(day: Column, time_text: Column) -> Column:
    """Epoch microseconds of a reading's slot start, read as UTC."""
    return tp.epoch_seconds_utc(day, tp.seconds_of_day(time_text)) * _MICROS


def late_arrival_report(staged: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per meter and reading month: rows, rows arriving more than two days after their day ended, worst delay."""
    day = F.to_date("recorded_date")
    arrived = F.unix_micros("ingested_at")
    slot_end = reading_start_micros(day, F.col("recorded_time")) + tp.SLOT_MINUTES * 60 * _MICROS
    late_limit = (F.unix_date(day).cast("bigint") + 1 + late_after_days) * tp.SECONDS_PER_DAY * _MICROS
    g = staged.groupBy("meter_id", tp.month_start(day).alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(arrived > late_limit).alias("late_rows"),
        F.max(arrived - slot_end).alias("max_delay_us"),
    )
    return g.select("meter_id", "month_start_date", "rows", "late_rows", (F.col("max_delay_us") / 3.6e9).alias("max_delay_hours"))


def ingestion_lag_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per area and reading month: approximate 50th, 95th and 99th percentile of arrival delay in seconds."""
    day = F.to_date("recorded_date")
    lag_s = (F.unix_micros("ingested_at") - reading_start_micros(day, F.col("recorded_time"))) / float(_MICROS)
    g = staged.groupBy("area_code", tp.month_start(day).alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(lag_s, [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "area_code",
        "month_start_date",
        "rows",
        F.col("q")[0].alias("lag_p50_s"),
        F.col("q")[1].alias("lag_p95_s"),
        F.col("q")[2].alias("lag_p99_s"),
    )
