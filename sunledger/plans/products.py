"""Jobs that build one data product each from a folder of input tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds one ``<name>.parquet``
per input table (``power_readings``, ``meters``, ``electricity_rates``,
``emission_factors``). Jobs that publish a stored table write it below a fresh run
folder in the shared storage (see ``sunledger.session``) and return the stored copy;
jobs that publish a view register it by its product name.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sources
from ..functions import exact
from ..functions import timeparts as tp
from ..operators import analytics, areas, arrivals, balance, billing, calendars, catalogue, intervals, planning, profiles, quality, redelivery, reports, rollups, staging, storage
from ..session import new_run_dir
from .context import Inputs

FACT_KEY = ["meter_id", "recorded_date", "recorded_time"]


def store(spark: SparkSession, df: DataFrame, product: str, location: str | None = None) -> DataFrame:
    """Write ``df`` as table ``product`` and return the stored copy.

    A given ``location`` (folder or catalog table) has its contents replaced; without one
    the table goes to a fresh run folder.
    """
    return sources.publish_table(df, location or f"{new_run_dir(spark, product)}/{product}", product)


def _stored_half_hours(spark: SparkSession, tables_dir: str, product: str) -> DataFrame:
    """Half-hourly state per meter, stored for a product that reads it more than once."""
    return sources.publish_table(Inputs(spark, tables_dir).half_hourly, f"{new_run_dir(spark, product)}/half_hourly")


# Staging and the fact -------------------------------------------------------------


def stage_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings, published as the view ``stage_readings``."""
    return sources.publish_view(Inputs(spark, tables_dir).staged, "stage_readings")


def readings_fact(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """The staged rows stored as the fact table, then checked for nulls and repeated keys.

    The check results are stored beside the fact as ``readings_fact_checks``; repeated
    keys are reported, never removed. A given ``location`` has its contents replaced.
    """
    location = location or f"{new_run_dir(spark, 'readings_fact')}/readings_fact"
    fact = store(spark, Inputs(spark, tables_dir).staged, "readings_fact", location)
    checks = quality.check_not_null(fact, "readings_fact", [c for c in staging.STAGED_COLUMNS if c not in ("area_code", "ingested_at")])
    checks = checks.unionByName(quality.check_unique_key(fact, "readings_fact", FACT_KEY))
    store(spark, checks, "readings_fact_checks", f"{location}_checks")
    return fact


def available_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw date texts, sorted byte-wise, null last."""
    return staging.available_dates(Inputs(spark, tables_dir).raw)


# Rollups ------------------------------------------------------------------------


def rollup_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and half hour: statistics, energy, readings and year-to-date energy."""
    return rollups.finish(Inputs(spark, tables_dir).half_hourly, "30min")


def rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and clock hour: statistics, energy, readings and year-to-date energy."""
    return rollups.finish(Inputs(spark, tables_dir).hourly, "hour")


def rollup_daily(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Per meter and day, stored as the daily table; a given ``location`` has its contents replaced."""
    return store(spark, rollups.finish(Inputs(spark, tables_dir).daily, "day"), "rollup_daily", location)


def rollup_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and Monday-start week; a week's running total belongs to its Monday's year."""
    return rollups.rollup(Inputs(spark, tables_dir).staged, "week")


def rollup_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and calendar month."""
    return rollups.rollup(Inputs(spark, tables_dir).staged, "month")


# Dimensions, profiles and peaks ---------------------------------------------------


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every date in the daily rollup, stored."""
    days = Inputs(spark, tables_dir).staged.select(F.to_date("recorded_date").alias("day"))
    return store(spark, calendars.date_dimension(days), "date_dimension")


def time_of_day_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day part, peak and solar flags of every hour in the hourly rollup, stored."""
    hours = Inputs(spark, tables_dir).staged.select(F.substring("recorded_time", 1, 2).cast("int").alias("hour"))
    return store(spark, calendars.time_of_day_dimension(hours), "time_of_day_dimension")


def daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means tagged with season, weekend, day part and peak flag, as a view."""
    return sources.publish_view(profiles.daily_profile(Inputs(spark, tables_dir).hourly), "daily_profile")


def peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter-day: hours and values of the demand and solar peaks and the demand low, as a view."""
    return sources.publish_view(profiles.peak_periods(Inputs(spark, tables_dir).hourly), "peak_periods")


# Balance, growth, KPIs and the report --------------------------------------------


def demand_supply_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter-day coverage, gap and peak hours, stored."""
    return store(spark, balance.demand_supply_balance(Inputs(spark, tables_dir).balance_state), "demand_supply_balance")


def solar_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly solar energy against the same month of the previous observed year, stored."""
    return store(spark, reports.solar_year_over_year(Inputs(spark, tables_dir).daily), "solar_year_over_year")


def _kpi_state(i: Inputs) -> DataFrame:
    """Daily state with what the KPIs need (sums, energies, gap); no peaks required."""
    return i.daily.select(
        "meter_id",
        "day",
        "sum_d",
        "sum_s",
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        exact.energy_gap(F.col("sum_d"), F.col("sum_s")).alias("energy_gap_mwh"),
    )


def demand_supply_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost, saving and CO2 from the year's industrial tariff and grid factor, stored."""
    i = Inputs(spark, tables_dir)
    return store(spark, balance.demand_supply_kpi(_kpi_state(i), i.prices), "demand_supply_kpi")


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report per meter, stored."""
    i = Inputs(spark, tables_dir)
    return store(spark, reports.executive_summary(i.priced_daily), "executive_summary")


def kpi_by_tariff_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs priced with each meter's own catalogue tariff category."""
    i = Inputs(spark, tables_dir)
    return balance.kpi_by_tariff_category(_kpi_state(i), i.meters, i.rates, i.factors, i.provider)


def effective_dated_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily KPIs with tariff and factor chosen by validity dates."""
    i = Inputs(spark, tables_dir)
    return balance.effective_dated_kpi(_kpi_state(i), i.rates, i.factors, i.rate_category, i.provider)


# Lookups --------------------------------------------------------------------------


def load_electricity_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked tariff lookup, stored as a lookup table."""
    return store(spark, Inputs(spark, tables_dir).rates, "electricity_rates")


def load_emission_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked emission-factor lookup, stored as a lookup table."""
    return store(spark, Inputs(spark, tables_dir).factors, "emission_factors")


# Area and system views ---------------------------------------------------------


def area_load_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supply area and half hour: combined load of all reporting meters."""
    return areas.area_load_30min(Inputs(spark, tables_dir).staged)


def area_load_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supply area and half hour: combined load, with silent meters estimated from their typical day."""
    i = Inputs(spark, tables_dir)
    half_hours = areas.area_meter_half_hours(i.staged)
    stored = sources.publish_table(half_hours, f"{new_run_dir(spark, 'area_load_completed')}/half_hours")
    return planning.area_load_completed(stored, i.meters)


def solar_buildout_scenarios(spark: SparkSession, tables_dir: str, factors: Sequence[int] = (1, 2, 3, 5, 10)) -> DataFrame:
    """Per supply area and year: demand that several times today's solar output would cover."""
    return planning.solar_buildout_scenarios(Inputs(spark, tables_dir).staged, factors)


def area_hourly_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supply area and day: mean over peak combined demand, to size feeders."""
    return areas.area_hourly_load_factor(areas.area_load_30min(Inputs(spark, tables_dir).staged))


def area_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supply area and day: energy, coverage, gap and reporting meters."""
    return areas.area_daily_balance(Inputs(spark, tables_dir).staged)


def area_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report per supply area, stored."""
    i = Inputs(spark, tables_dir)
    return store(spark, areas.area_monthly_report(i.staged, i.rates, i.factors, i.rate_category, i.provider), "area_monthly_report")


def system_daily_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the half hour of the highest combined mean demand."""
    return areas.system_daily_peak(Inputs(spark, tables_dir).half_hourly)


def meter_share_at_system_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's share of the system load in the day's peak half hour."""
    return areas.meter_share_at_system_peak(_stored_half_hours(spark, tables_dir, "meter_share_at_system_peak"))


def approx_reporting_meters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting meters per supply area and day."""
    return areas.approx_reporting_meters_daily(Inputs(spark, tables_dir).staged)


def approx_demand_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate demand percentiles per supply area and month."""
    return areas.approx_demand_quantiles_monthly(Inputs(spark, tables_dir).staged)


def net_load_duck_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean net load per supply area, month and hour of day."""
    return areas.net_load_duck_curve(Inputs(spark, tables_dir).staged)


def meter_coverage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters ranked by solar coverage within each supply area and year."""
    return areas.meter_coverage_ranking(Inputs(spark, tables_dir).staged)


# Profiles and per-meter reports ---------------------------------------------------


def seasonal_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical day per meter by season, weekend flag and hour."""
    return profiles.seasonal_hour_profile(profiles.daily_profile(Inputs(spark, tables_dir).hourly))


def hourly_profile_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per meter-day with the 24 hourly mean demands."""
    return profiles.hourly_profile_pivot(Inputs(spark, tables_dir).hourly)


def weekday_weekend_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: weekday against weekend mean daily demand energy."""
    return reports.weekday_weekend_comparison(Inputs(spark, tables_dir).daily)


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: energies against the preceding calendar month."""
    return reports.month_over_month_change(Inputs(spark, tables_dir).daily)


def rolling_7day_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter-day: energy over the trailing seven calendar days."""
    return reports.rolling_7day_energy(Inputs(spark, tables_dir).daily)


def ytd_vs_previous_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter-day: year-to-date demand energy against the previous year to the same day."""
    return reports.ytd_vs_previous_year(Inputs(spark, tables_dir).daily)


def annual_meter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and calendar year: energy, days, peaks, coverage, cost and CO2."""
    return reports.annual_summary(Inputs(spark, tables_dir).priced_daily)


def top_peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and year, the five days with the highest single reading."""
    return reports.top_peak_days(Inputs(spark, tables_dir).daily)


def daily_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter-day: mean over maximum 5-minute demand."""
    return reports.daily_load_factor(Inputs(spark, tables_dir).daily)


def monthly_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: least-squares trend of monthly demand energy."""
    return reports.monthly_demand_trend(Inputs(spark, tables_dir).daily)


def energy_grain_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and year: demand energy at each rollup grain, and whether they agree.

    Every rollup is built from the readings by its own job, so a fault in one of them shows.
    """
    daily = rollup_daily(spark, tables_dir)
    return rollups.grain_reconciliation(
        {
            "30min": rollup_30min(spark, tables_dir),
            "hour": rollup_hourly(spark, tables_dir),
            "day": daily,
            "week": rollup_weekly(spark, tables_dir),
            "month": rollup_monthly(spark, tables_dir),
        }
    )


def solar_capacity_factor_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter with installed capacity and month: capacity factor of solar output."""
    i = Inputs(spark, tables_dir)
    return catalogue.solar_capacity_factor_monthly(i.staged, i.meters)


def meter_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter in the catalogue or the readings: registration, reading span and coverage."""
    i = Inputs(spark, tables_dir)
    return catalogue.meter_activity_summary(i.staged, i.meters)


def clean_meter_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned catalogue, stored; unknown categories are stored in a quarantine table."""
    kept, quarantined = catalogue.clean_meter_catalogue(Inputs(spark, tables_dir).meters)
    run = new_run_dir(spark, "clean_meter_catalogue")
    sources.publish_table(quarantined, f"{run}/meter_catalogue_quarantine", "meter_catalogue_quarantine")
    return sources.publish_table(kept, f"{run}/clean_meter_catalogue", "clean_meter_catalogue")


# Slot-level products ---------------------------------------------------------------


def meter_tariff_history(spark: SparkSession, tables_dir: str, last_day: datetime.date = datetime.date(2026, 6, 30)) -> DataFrame:
    """Per meter and day of service: the tariff category of the contract in force."""
    i = Inputs(spark, tables_dir)
    return catalogue.meter_tariff_history(i.meters, i.contracts, last_day)


def gap_filled_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete 288-slot days per meter with interpolated missing slots."""
    return intervals.gap_filled_readings(intervals.latest_readings(Inputs(spark, tables_dir).staged))


def ramp_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter-day: steepest 5-minute rise and fall of demand and solar."""
    return intervals.ramp_rates_daily(intervals.latest_readings(Inputs(spark, tables_dir).staged))


def solar_surplus_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive readings with solar output above demand."""
    return intervals.solar_surplus_intervals(intervals.latest_readings(Inputs(spark, tables_dir).staged))


def demand_spike_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings above five times the meter's median demand of the day."""
    return intervals.demand_spike_readings(Inputs(spark, tables_dir).staged)


# Arrivals and data quality -----------------------------------------------------------


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and reading month: late rows and the worst delay."""
    return arrivals.late_arrival_report(Inputs(spark, tables_dir).staged)


def ingestion_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per supply area and reading month."""
    return arrivals.ingestion_lag_quantiles(Inputs(spark, tables_dir).staged)


def check_not_null_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per raw readings column."""
    return quality.check_not_null_readings(Inputs(spark, tables_dir).raw)


def check_unique_reading_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged reading keys occurring more than once."""
    return quality.check_unique_reading_key(Inputs(spark, tables_dir).staged)


def duplicate_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, conflicts and arrival span of every repeated staged reading key."""
    return quality.duplicate_reading_report(Inputs(spark, tables_dir).staged)


def solar_ratio_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings whose supplied solar ratio differs from their own values."""
    return quality.solar_ratio_mismatch(Inputs(spark, tables_dir).staged)


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter-day: readings, distinct slots, repeats and missing slots."""
    return quality.daily_completeness(Inputs(spark, tables_dir).staged)


def missing_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5-minute slot missing from a meter's reported day."""
    return quality.missing_slots(Inputs(spark, tables_dir).staged)


def redelivery_requests(
    spark: SparkSession,
    tables_dir: str,
    first_day: datetime.date = datetime.date(2020, 7, 1),
    last_day: datetime.date = datetime.date(2026, 6, 30),
) -> DataFrame:
    """Unbroken spans of time for which meters in service still owe readings."""
    i = Inputs(spark, tables_dir)
    return redelivery.redelivery_requests(i.staged, i.meters, first_day, last_day)


def outage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive missing slots within each meter's reported days."""
    return quality.outage_intervals(Inputs(spark, tables_dir).staged)


def source_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per meter: age of the newest reading date at ``as_of`` with pass, warn or error.

    ``as_of`` is a ``timestamp_ntz`` value or text. Without it, the moment is the
    newest arrival in the readings read as UTC wall clock, i.e. freshness as of when
    the snapshot was taken.
    """
    i = Inputs(spark, tables_dir)
    if as_of is None:
        newest = i.raw.agg(F.max("ingested_at").alias("ts")).select(tp.utc_wall_clock(F.col("ts")).alias("ts")).first()["ts"]
        # Without readings there is no meter to judge, whatever the moment.
        as_of = (newest or datetime.datetime(1970, 1, 1)).isoformat(sep=" ")
    if not isinstance(as_of, str):
        as_of = F.lit(as_of).cast("timestamp_ntz")
    return quality.source_freshness(i.raw, as_of)


def quarantine_invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows failing validation, with their reason; valid rows are written to the staged fact.

    Classification is one pass over the readings, stored once; the quarantine and the
    valid rows are both read from that stored pass.
    """
    i = Inputs(spark, tables_dir)
    run = new_run_dir(spark, "quarantine_invalid_readings")
    classified = sources.publish_table(quality.classify_readings(i.raw, i.meters), f"{run}/classified")
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    sources.publish_table(staging.stage_readings(valid), f"{run}/staged_fact", "staged_fact")
    quarantined = classified.where(F.col("reason").isNotNull())
    return sources.publish_table(quarantined, f"{run}/quarantine", "quarantined_readings")


def unregistered_meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters that send readings but are missing from the catalogue."""
    i = Inputs(spark, tables_dir)
    return quality.unregistered_meter_readings(i.raw, i.meters)


def idle_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued meters that never sent a reading."""
    i = Inputs(spark, tables_dir)
    return quality.idle_meters(i.raw, i.meters)


# Analytics ---------------------------------------------------------------------------


def load_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-days grouped into typical load shapes by k-means over normalised 24-hour profiles.

    The shapes are stored beside them as ``load_shapes``: per cluster and hour, demand relative to the day's mean.
    """
    run = new_run_dir(spark, "load_profile_clusters")
    hourly = sources.publish_table(Inputs(spark, tables_dir).hourly, f"{run}/hourly")
    assignments, centres = analytics.load_profile_clusters(hourly, store=lambda shapes: sources.publish_table(shapes, f"{run}/daily_shapes"))
    shapes = [(cluster, hour, relative) for cluster, centre in enumerate(centres) for hour, relative in enumerate(centre)]
    sources.publish_table(spark.createDataFrame(shapes, "cluster int, hour int, relative_demand double"), f"{run}/load_shapes", "load_shapes")
    return assignments


def demand_forecast_day_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-hourly demand forecast for the day after each meter's last reported day."""
    return analytics.day_ahead_forecast(_stored_half_hours(spark, tables_dir, "demand_forecast_day_ahead"))


def solar_output_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-days with solar energy far below what season, hour and capacity lead one to expect."""
    i = Inputs(spark, tables_dir)
    return analytics.solar_output_anomalies(i.hourly, i.meters)


# Whole-system views (all meters as one series) ---------------------------------------


def system_rollup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics, energy and year-to-date energy of all readings taken as one series."""
    staged = Inputs(spark, tables_dir).staged
    return rollups.finish(rollups.partials(staged, "day", keys=()), "day", keys=())


def system_executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly executive report with all meters taken as one series."""
    i = Inputs(spark, tables_dir)
    daily = rollups.partials(i.staged, "day", keys=())
    cov_units = exact.coverage_units(F.col("sum_s"), F.col("sum_d"))
    days = daily.select(
        "*",
        cov_units.cast("bigint").alias("cov_units"),
        (F.col("sum_d") / F.col("n")).alias("avg_demand_mw"),
        (F.col("sum_s") / F.col("n")).alias("avg_solar_mw"),
    )
    return reports.executive_summary(balance.with_yearly_prices(days, i.prices, "left"), keys=())


# Storage -----------------------------------------------------------------------------


def solar_storage_simulation(spark: SparkSession, tables_dir: str, hours: float = 1) -> DataFrame:
    """Per solar meter and day: what a battery of ``hours`` times its capacity would charge, spill and deliver."""
    i = Inputs(spark, tables_dir)
    flows = storage.daily_flows(intervals.latest_readings(i.staged), i.meters, hours)
    stored = sources.publish_table(flows, f"{new_run_dir(spark, 'solar_storage_simulation')}/daily_flows")
    return storage.simulate_storage(stored, hours)


# Billing -----------------------------------------------------------------------------


def monthly_supply_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bills by the contract in force each day, stored; unbilled meter-days are stored beside them.

    Both tables come from one stored pass over the meter-days, so each day is in exactly one of them.
    """
    i = Inputs(spark, tables_dir)
    run = new_run_dir(spark, "monthly_supply_bills")
    days = billing.price_days(intervals.latest_readings(i.staged), i.contracts, i.rates, i.factors)
    priced = sources.publish_table(days, f"{run}/priced_days")
    sources.publish_table(billing.unbilled_days(priced), f"{run}/unbilled_days", "unbilled_days")
    return sources.publish_table(billing.monthly_bills(priced), f"{run}/monthly_supply_bills", "monthly_supply_bills")


def billing_demand_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: the highest half-hourly demand of the last twelve months, which sets the capacity charge."""
    return billing.billing_demand_monthly(Inputs(spark, tables_dir).staged)


def forecast_backtest(spark: SparkSession, tables_dir: str, last_days: int = 7) -> DataFrame:
    """Error of the day-ahead forecast on each meter's last days, beside that of repeating the day before."""
    return analytics.forecast_backtest(_stored_half_hours(spark, tables_dir, "forecast_backtest"), last_days)
