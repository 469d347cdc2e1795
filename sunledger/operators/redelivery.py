"""Spans of time for which meters in service still owe readings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeparts as tp
from .intervals import epoch_slot_start
from .quality import present_slots


def service_days(meters: DataFrame, first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """Per meter with days in service between ``first_day`` and ``last_day``: the first and the last of them.

    A meter with several catalogue rows serves from the first day of any to the last day of any.
    """
    spans = meters.where("commissioned_on is not null").groupBy("meter_id").agg(
        F.greatest(F.min("commissioned_on"), F.lit(first_day)).alias("serves_from"),
        F.max(F.least("decommissioned_on", F.lit(last_day))).alias("serves_until"),
    )
    return spans.where("serves_from <= serves_until")


def redelivery_requests(staged: DataFrame, meters: DataFrame, first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """One row per meter and longest run of 5-minute slots without a reading on its days of service.

    Runs go on over midnight and over silent days; ``ends_at`` is the end of the last slot. A
    meter that never reported has one run.

    A run lies between two neighbouring readings, so slots without readings are never listed.
    Readings of a day are compared within the day, and a day's last one with the first of the
    next day that has any; a slot just outside the service stands at either end.
    """
    service = service_days(meters, first_day, last_day)
    days = present_slots(staged).where(F.size("slots") > 0).join(service, "meter_id")
    days = days.where("recorded_date between serves_from and serves_until")
    midnight = lambda day: F.unix_date(day).cast("bigint") * tp.SLOTS_PER_DAY
    slots = days.select("meter_id", F.transform("slots", lambda slot: slot + midnight(F.col("recorded_date"))).alias("slots"))
    ends = F.explode(F.array(midnight(F.col("serves_from")) - 1, midnight(F.date_add("serves_until", 1))))
    slots = slots.unionByName(service.select("meter_id", ends.alias("slot")).select("meter_id", F.array("slot").alias("slots")))

    in_order = Window.partitionBy("meter_id").orderBy(F.col("slots")[0])
    before = F.lag(F.element_at("slots", -1)).over(in_order)
    slots = slots.withColumn("slots", F.when(before.isNull(), F.col("slots")).otherwise(F.concat(F.array(before), "slots")))
    pairs = F.arrays_zip(F.col("slots").alias("last"), F.slice("slots", 2, F.size("slots")).alias("next"))
    runs = slots.select("meter_id", F.inline(pairs)).where("next - last > 1")
    return runs.select(
        "meter_id",
        epoch_slot_start(F.col("last") + 1).alias("starts_at"),
        epoch_slot_start(F.col("next")).alias("ends_at"),
        (F.col("next") - F.col("last") - 1).alias("missing_slots"),
    )
