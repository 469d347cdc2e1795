"""The meter catalogue: cleaning, activity and installed-capacity figures."""

from __future__ import annotations

import datetime
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import exact
from ..functions import timeparts as tp
from .balance import normalise_category

KNOWN_CATEGORIES = ("industrial", "commercial", "residential")


@F.pandas_udf(StringType())
def clean_label(labels: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, inner white-space runs collapsed to one space."""
    return labels.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()))


def clean_meter_catalogue(meters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned catalogue rows and quarantined rows whose category is not a known one.

    Labels are cleaned in an Arrow-batched pandas function (Spark has no built-in
    Unicode normalisation); categories are trimmed and lower-cased with built-ins.
    Applying the cleaning twice gives the same result.
    """
    cleaned = meters.select(
        "meter_id",
        "area_code",
        clean_label(F.col("meter_label")).alias("meter_label"),
        normalise_category(F.col("tariff_category")).alias("tariff_category"),
        "solar_capacity",
        "commissioned_on",
        "decommissioned_on",
    )
    known = F.col("tariff_category").isin(*KNOWN_CATEGORIES)
    return cleaned.where(known), cleaned.where(~known | F.col("tariff_category").isNull())


def meter_activity_summary(staged: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter in the catalogue or the readings: registration, reading span, days and coverage."""
    per_day = staged.groupBy("meter_id", F.to_date("recorded_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    stats = per_day.groupBy("meter_id").agg(
        F.min("day").alias("first_reading_date"),
        F.max("day").alias("last_reading_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.sum("n").alias("record_count"),
    )
    catalogued = meters.select("meter_id", F.lit(True).alias("registered")).distinct()
    both = stats.join(catalogued, "meter_id", "full_outer")
    span = F.datediff("last_reading_date", "first_reading_date") + 1
    return both.select(
        "meter_id",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        "first_reading_date",
        "last_reading_date",
        F.coalesce(F.col("days_reported"), F.lit(0)).cast("bigint").alias("days_reported"),
        F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("record_count"),
        F.when(F.col("days_reported").isNotNull(), exact.rounded_ratio(F.col("days_reported"), span)).alias("day_coverage_pct"),
    )


def solar_capacity_factor_monthly(staged: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter with positive installed capacity and month: solar output as a share of capacity."""
    per_month = staged.groupBy("meter_id", tp.month_start(F.to_date("recorded_date")).alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("solar_mw").alias("sum_s"),
    )
    caps = meters.where(F.col("solar_capacity") > 0).select("meter_id", "solar_capacity")
    rows = per_month.join(caps, "meter_id", "inner")
    return rows.select(
        "meter_id",
        "month_start_date",
        "solar_capacity",
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        exact.energy(F.col("n")).alias("covered_hours"),
        ((F.col("sum_s") * 100).cast("double") / (F.col("solar_capacity") * F.col("n")).cast("double")).alias("capacity_factor_pct"),
    )


def contract_spans(contracts: DataFrame) -> DataFrame:
    """Per meter with contracts: spans of days, from the first ever to the last, with their category.

    ``starts_on`` is null for the span before the first contract, which has no category;
    ``next_on`` is the day after the span, null for the last one. Of several contracts that
    start on the same day, the alphabetically last category counts.
    """
    starts = contracts.where("effective_from is not null").groupBy("meter_id", F.col("effective_from").alias("starts_on")).agg(
        F.max(normalise_category(F.col("tariff_category"))).alias("tariff_category")
    )
    following = F.lead("starts_on").over(Window.partitionBy("meter_id").orderBy("starts_on"))
    before = starts.groupBy("meter_id").agg(F.min("starts_on").alias("next_on"))
    return starts.withColumn("next_on", following).unionByName(before, allowMissingColumns=True)


def meter_tariff_history(meters: DataFrame, contracts: DataFrame, last_day: datetime.date) -> DataFrame:
    """Per catalogue row and day of service, up to ``last_day``: the contract's tariff category.

    The category is null before a meter's first contract. Spans of contracts are joined by
    meter and only then turned into days, so days are never compared with contracts.
    """
    served = meters.where("commissioned_on is not null").select(
        "meter_id", "commissioned_on", F.least("decommissioned_on", F.lit(last_day)).alias("served_until")
    )
    spans = served.join(contract_spans(contracts), "meter_id", "left").select(
        "meter_id",
        "tariff_category",
        F.greatest("commissioned_on", "starts_on").alias("first"),
        F.least("served_until", F.date_sub("next_on", 1)).alias("last"),
    )
    return spans.where("first <= last").select("meter_id", F.explode(F.sequence("first", "last")).alias("day"), "tariff_category")
