"""Staging: from raw readings to the staged rows every product reads.

Incomplete rows are dropped with ``isNotNull`` predicates, which reach the Parquet
scan as pushed filters. Nothing is deduplicated: a reading delivered twice is staged
twice and counts twice downstream; products that need one row per reading use
the latest-reading upsert instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timeparts as tp
from ..sources.schemas import READING_FIELDS

STAGED_COLUMNS = (
    "meter_id",
    "area_code",
    "recorded_date",
    "recorded_time",
    "demand_mw",
    "solar_mw",
    "solar_ratio_pct",
    "ingested_at",
)

# Source name -> staged name. The staged names keep the historical "_mw" suffix even
# though the unit is 10,000 kW.
RENAMES = {
    "date": "recorded_date",
    "time": "recorded_time",
    "demand": "demand_mw",
    "solar": "solar_mw",
    "solar_ratio": "solar_ratio_pct",
}


def drop_incomplete(raw: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Keep rows whose ``fields`` are all non-null."""
    cond = F.lit(True)
    for c in fields:
        cond = cond & F.col(c).isNotNull()
    return raw.where(cond)


def stage_readings(raw: DataFrame) -> DataFrame:
    """Staged rows: complete rows only, date parsed to midnight, columns renamed.

    A non-null date that is not a real calendar date fails the job.
    """
    # The parse is its own projection so the impossible-date check reuses its result.
    complete = drop_incomplete(raw).withColumn("_day", tp.try_parse_reading_date(F.col("date")))
    return complete.select(
        "meter_id",
        "area_code",
        tp.day_start(tp.require_date(F.col("_day"), F.col("date"))).alias("recorded_date"),
        F.col("time").alias("recorded_time"),
        F.col("demand").alias("demand_mw"),
        F.col("solar").alias("solar_mw"),
        F.col("solar_ratio").alias("solar_ratio_pct"),
        "ingested_at",
    )


def available_dates(raw: DataFrame) -> DataFrame:
    """Distinct raw date texts, unfiltered and unparsed, sorted byte-wise with null last."""
    return raw.select("date").distinct().orderBy(F.asc_nulls_last("date"))
