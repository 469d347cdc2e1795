"""Every value a reading has had, and what was known of a month at a given moment.

A reading (meter, day, time) can be sent again with other values. At any moment its values are those of
the latest arrival up to then; of rows that arrived together, the largest values count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import timeparts as tp
from .intervals import READING_KEY

VALUES = ("demand_mw", "solar_mw", "solar_ratio_pct")


def arrived_values(staged: DataFrame) -> DataFrame:
    """Per reading and time of arrival: the values that counted from then on (``valid_from``, ``values``)."""
    return staged.groupBy(*READING_KEY, F.col("ingested_at").alias("valid_from")).agg(F.max(F.struct(*VALUES)).alias("values"))


def reading_versions(arrived: DataFrame) -> DataFrame:
    """One row per reading and span of time in which its values stayed the same.

    A copy that changes nothing starts no version. ``valid_to`` is the start of the next version,
    null for the last. A window holds the arrivals of one reading, copies already merged.
    """
    by_reading = Window.partitionBy(*READING_KEY).orderBy("valid_from")
    changed = arrived.withColumn("before", F.lag("values").over(by_reading)).where("before is null or before != values")
    return changed.select(
        *READING_KEY,
        F.row_number().over(by_reading).cast("int").alias("version"),
        *[F.col(f"values.{c}").alias(c) for c in VALUES],
        "valid_from",
        F.lead("valid_from").over(by_reading).alias("valid_to"),
    )


def extend_versions(versions: DataFrame, later: DataFrame) -> DataFrame:
    """Versions after more arrivals, all later than those that ``versions`` was made of."""
    known = versions.select(*READING_KEY, "valid_from", F.struct(*VALUES).alias("values"))
    return reading_versions(known.unionByName(later))


def month_close_restatement(staged: DataFrame, days_after: int = 2) -> DataFrame:
    """Per meter and month: energy as known when the month closed and as known now.

    A month closes ``days_after`` days after it ends, at 00:00 UTC; what arrived before counted. Both
    states come from one pass, as the latest arrivals of each reading up to the close and up to now.
    """
    day = F.to_date("recorded_date")
    close = tp.epoch_seconds_utc(F.date_add(F.add_months(tp.month_start(day), 1), days_after), F.lit(0))
    in_time = F.unix_micros("ingested_at") < close * 1_000_000
    row = F.struct("ingested_at", *VALUES)
    readings = staged.groupBy(*READING_KEY).agg(F.max(F.when(in_time, row)).alias("closed"), F.max(row).alias("now"))
    corrected = (F.col("closed.demand_mw") != F.col("now.demand_mw")) | (F.col("closed.solar_mw") != F.col("now.solar_mw"))
    total = lambda state, value: F.coalesce(F.sum(f"{state}.{value}_mw"), F.lit(0)).alias(f"{state}_{value}")
    months = readings.groupBy("meter_id", tp.month_start(day).alias("month_start_date")).agg(
        *[total(state, value) for value in ("demand", "solar") for state in ("closed", "now")],
        F.count_if(F.col("closed").isNull()).alias("added_readings"),
        F.count_if(corrected).alias("corrected_readings"),
    )
    return months.select(
        "meter_id",
        "month_start_date",
        exact.energy(F.col("closed_demand")).alias("closed_demand_energy_mwh"),
        exact.energy(F.col("now_demand")).alias("current_demand_energy_mwh"),
        exact.energy(F.col("closed_solar")).alias("closed_solar_energy_mwh"),
        exact.energy(F.col("now_solar")).alias("current_solar_energy_mwh"),
        "added_readings",
        "corrected_readings",
        exact.change_pct(F.col("now_demand"), F.col("closed_demand")).alias("demand_change_pct"),
    )
