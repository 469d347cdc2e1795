"""Monthly bills by the supply contract in force on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import timeparts as tp
from .balance import normalise_category

TERMS = ("tariff_category", "provider")


def contracts_in_force(contracts: DataFrame) -> DataFrame:
    """Per contract: meter, category, provider, first day and the day after its last (null if open).

    Of several contracts that start on one day, the last by category and provider counts.
    """
    terms = F.struct(*[normalise_category(F.col(c)).alias(c) for c in TERMS])
    starts = contracts.where("effective_from is not null").groupBy("meter_id", "effective_from").agg(F.max(terms).alias("terms"))
    next_on = F.lead("effective_from").over(Window.partitionBy("meter_id").orderBy("effective_from"))
    return starts.select("meter_id", "terms.*", F.col("effective_from").alias("starts_on"), next_on.alias("next_on"))


def daily_values(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """A lookup's value per ``key`` and day of its validity; the latest ``valid_from`` wins."""
    days = lookup.select(key, F.explode(F.sequence("valid_from", "valid_to")).alias("day"), "valid_from", value)
    return days.groupBy(key, "day").agg(F.max_by(value, "valid_from").alias(value))


def price_days(latest: DataFrame, contracts: DataFrame, rates: DataFrame, factors: DataFrame) -> DataFrame:
    """Every meter-day with its contract, rate and factor, and why it can't be billed (``reason``, null if it can).

    The lookups hold a few rows a year, so their days are as many as the calendar's and are broadcast.
    """
    days = latest.groupBy("meter_id", F.to_date("recorded_date").alias("day")).agg(F.sum("demand_mw").alias("sum_d"), F.sum("solar_mw").alias("sum_s"))
    spans = contracts_in_force(contracts).withColumnRenamed("meter_id", "party")
    in_force = (F.col("meter_id") == F.col("party")) & (F.col("day") >= F.col("starts_on")) & (F.col("next_on").isNull() | (F.col("day") < F.col("next_on")))
    rate = daily_values(rates.withColumnRenamed("rate_category", "tariff_category"), "tariff_category", "electricity_rate_yen_per_kwh")
    factor = daily_values(factors, "provider", "co2_factor_t_per_kwh")
    priced = days.join(spans, in_force, "left").join(F.broadcast(rate), ["tariff_category", "day"], "left").join(F.broadcast(factor), ["provider", "day"], "left")
    reason = F.when(F.col("party").isNull(), "no contract").when(F.col("electricity_rate_yen_per_kwh").isNull(), "no rate")
    return priced.select("meter_id", "day", *TERMS, "sum_d", "sum_s", "electricity_rate_yen_per_kwh", "co2_factor_t_per_kwh", reason.alias("reason"))


def monthly_bills(priced_days: DataFrame) -> DataFrame:
    """Bills per meter, month, category and provider, from the days that can be billed."""
    cost = exact.priced_energy_units(F.col("sum_d"), F.col("electricity_rate_yen_per_kwh"), 2)
    co2 = exact.priced_energy_units(F.col("sum_d") - F.col("sum_s"), F.col("co2_factor_t_per_kwh"), 4)
    bills = priced_days.where("reason is null").groupBy("meter_id", tp.month_start(F.col("day")).alias("month_start_date"), *TERMS).agg(
        F.count(F.lit(1)).alias("billed_days"),
        F.sum("sum_d").alias("sum_d"),
        F.sum(cost).alias("cost"),
        F.when(F.count(co2) == F.count(F.lit(1)), F.sum(co2)).alias("co2"),
    )
    return bills.select(
        "meter_id",
        "month_start_date",
        *TERMS,
        "billed_days",
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.units_to_double(F.col("cost"), 2).alias("estimated_demand_cost_yen"),
        exact.units_to_double(F.col("co2"), 4).alias("grid_co2_emission_t"),
    )


def unbilled_days(priced_days: DataFrame) -> DataFrame:
    """Meter-days without a contract or a rate, with the reason."""
    return priced_days.where("reason is not null").select("meter_id", F.col("day").alias("recorded_date"), *TERMS, exact.energy(F.col("sum_d")).alias("demand_energy_mwh"), "reason")


def readings_without_spikes(staged: DataFrame, factor: int = 5) -> DataFrame:
    """The demand last delivered for each reading, without faulty spikes.

    A spike exceeds ``factor`` times the median of all values delivered for the meter and day.
    Repeated deliveries are counted before they are shuffled, so a meter-day stays small.
    """
    delivered = staged.groupBy("meter_id", "recorded_date", "recorded_time", "demand_mw").agg(
        F.count(F.lit(1)).alias("copies"), F.max("ingested_at").alias("ingested_at")
    )
    day = Window.partitionBy("meter_id", "recorded_date")
    reading = Window.partitionBy("meter_id", "recorded_date", "recorded_time").orderBy(F.desc("ingested_at"), F.desc("demand_mw"))
    judged = delivered.withColumns({"median": F.percentile("demand_mw", F.lit(0.5), F.col("copies")).over(day), "turn": F.row_number().over(reading)})
    return judged.where((F.col("turn") == 1) & (F.col("demand_mw") <= F.col("median") * factor)).select("meter_id", "recorded_date", "recorded_time", "demand_mw")


def billing_demand_monthly(staged: DataFrame, months: int = 12) -> DataFrame:
    """Per meter and month with readings: its highest half-hourly mean demand, and the highest of the last ``months``.

    Faulty spikes don't count, nor do missing readings. ``set_at`` is the half hour that set
    the billing demand, the earliest on ties. A window holds the months of one meter.
    """
    day, start = F.to_date("recorded_date"), F.floor(tp.seconds_of_day(F.col("recorded_time")) / 1800)
    readings = readings_without_spikes(staged).select("meter_id", day.alias("day"), start.cast("int").alias("half_hour"), "demand_mw")
    half_hours = readings.groupBy("meter_id", "day", "half_hour").agg((F.sum("demand_mw") / F.count(F.lit(1))).alias("demand"))
    # The highest demand wins, then the half hour with the fewest before it.
    peak = F.max(F.struct("demand", (-F.unix_date("day").cast("bigint") * 48 - F.col("half_hour")).alias("earliest")))
    peaks = half_hours.groupBy("meter_id", tp.month_start(F.col("day")).alias("month_start_date")).agg(peak.alias("peak"))
    month = F.year("month_start_date") * 12 + F.month("month_start_date")
    recent = Window.partitionBy("meter_id").orderBy("month").rangeBetween(1 - months, Window.currentRow)
    billed = peaks.withColumn("month", month).withColumn("billed", F.max("peak").over(recent))
    number = -F.col("billed.earliest")
    half_hour = F.pmod(number, F.lit(48)).cast("int")
    return billed.select(
        "meter_id",
        "month_start_date",
        F.col("peak.demand").alias("month_peak_mw"),
        F.col("billed.demand").alias("billing_demand_mw"),
        tp.at_time_of_day(F.date_from_unix_date(F.floor(number / 48).cast("int")), F.floor(half_hour / 2).cast("int"), half_hour % 2 * 30).alias("set_at"),
    )
