"""Supply-area and whole-system views.

Area groupings are skewed (one area can hold a large share of all rows), so every
area product first reduces staged rows to per meter (and bucket) partial state with
map-side partial aggregation, and only then groups by area. Distinct meter and day
counts come from that reduced state instead of a distinct aggregate over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import timeparts as tp
from . import rollups

# Sums of per-meter means are accumulated in decimal so their result does not depend
# on the order in which partitions are combined.
_MEAN_SUM = exact.STABLE_SUM


def area_meter_half_hours(staged: DataFrame) -> DataFrame:
    """Half-hourly partial state of every meter in each area that its readings name."""
    return rollups.partials(staged, "30min", keys=("area_code", "meter_id"))


def area_load_30min(staged: DataFrame) -> DataFrame:
    """Per area and half hour: summed per-meter mean demand and solar, meters and energy."""
    return combined_load(area_meter_half_hours(staged))


def combined_load(per_meter: DataFrame) -> DataFrame:
    """``area_load_30min`` from the state that ``area_meter_half_hours`` gives."""
    g = per_meter.groupBy("area_code", "day", "half_hour").agg(
        F.sum((F.col("sum_d") / F.col("n")).cast(_MEAN_SUM)).alias("total_d"),
        F.sum((F.col("sum_s") / F.col("n")).cast(_MEAN_SUM)).alias("total_s"),
        F.count(F.lit(1)).alias("meters_reporting"),
        F.sum("sum_d").alias("sum_d"),
        F.sum("sum_s").alias("sum_s"),
    )
    return g.select(
        "area_code",
        rollups.period_key("30min").alias("period_start_at"),
        F.col("total_d").cast("double").alias("total_demand_mw"),
        F.col("total_s").cast("double").alias("total_solar_mw"),
        "meters_reporting",
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
    )


def area_hourly_load_factor(load: DataFrame) -> DataFrame:
    """Per area and day: mean over peak of the half-hourly load that ``area_load_30min`` gives.

    Half hours without readings are left out of the mean. Totals that agree to six decimals
    tie, since means with equal sums differ in their last bits; the earliest half hour wins.
    """
    start, total = F.col("period_start_at"), F.col("total_demand_mw")
    minute = F.hour(start) * 60 + F.minute(start)
    days = load.groupBy("area_code", F.to_date(start).alias("recorded_date")).agg(
        F.count(F.lit(1)).alias("half_hours"),
        # A mean never exceeds its maximum, except by rounding.
        F.least(exact.stable_mean(total), F.max(total)).alias("avg_demand_mw"),
        F.max(total).alias("peak_demand_mw"),
        F.max_by(start, F.struct(F.round(total, 6), -minute)).alias("peak_period_start_at"),
    )
    return days.withColumn("load_factor", F.when(F.col("peak_demand_mw") > 0, F.col("avg_demand_mw") / F.col("peak_demand_mw")))


def area_day_meter(staged: DataFrame) -> DataFrame:
    """Per area, day and meter: row count and integer sums."""
    return staged.groupBy("area_code", F.to_date("recorded_date").alias("day"), "meter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("demand_mw").alias("sum_d"),
        F.sum("solar_mw").alias("sum_s"),
    )


def area_daily_balance(staged: DataFrame) -> DataFrame:
    """Per area and day: energy, readings, reporting meters, coverage and gap."""
    g = area_day_meter(staged).groupBy("area_code", "day").agg(
        F.sum("sum_d").alias("sum_d"),
        F.sum("sum_s").alias("sum_s"),
        F.sum("n").alias("record_count"),
        F.count(F.lit(1)).alias("meters_reporting"),
    )
    return g.select(
        "area_code",
        F.col("day").alias("recorded_date"),
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        "record_count",
        "meters_reporting",
        exact.coverage_pct(F.col("sum_s"), F.col("sum_d")).alias("solar_coverage_pct"),
        exact.energy_gap(F.col("sum_d"), F.col("sum_s")).alias("energy_gap_mwh"),
    )


def area_monthly_report(staged: DataFrame, rates: DataFrame, factors: DataFrame, rate_category: str = "industrial", provider: str = "gridmain") -> DataFrame:
    """Per area and month: energy, coverage, days with data, meters, cost and CO2.

    Cost needs the year's tariff and CO2 the year's factor; each is null without it.
    The lookups hold one row per year and are broadcast.
    """
    adm = area_day_meter(staged)
    m = adm.groupBy("area_code", tp.month_start(F.col("day")).alias("month_start")).agg(
        F.sum("sum_d").alias("sum_d"),
        F.sum("sum_s").alias("sum_s"),
        F.countDistinct("day").alias("operating_days"),
        F.countDistinct("meter_id").alias("meters_reporting"),
    )
    m = m.withColumn("y", F.year("month_start"))
    r = rates.where(F.col("rate_category") == rate_category).select(F.col("fiscal_year").alias("y"), "electricity_rate_yen_per_kwh")
    f = factors.where(F.col("provider") == provider).select(F.col("fiscal_year").alias("y"), "co2_factor_t_per_kwh")
    m = m.join(F.broadcast(r), "y", "left").join(F.broadcast(f), "y", "left")
    rate = F.col("electricity_rate_yen_per_kwh")
    factor = F.col("co2_factor_t_per_kwh")
    return m.select(
        "area_code",
        F.col("month_start").alias("month_start_date"),
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        exact.coverage_pct(F.col("sum_s"), F.col("sum_d")).alias("solar_coverage_pct"),
        "operating_days",
        "meters_reporting",
        exact.priced_energy(F.col("sum_d"), rate, 2).alias("estimated_demand_cost_yen"),
        exact.priced_energy(F.col("sum_s"), rate, 2).alias("solar_cost_saving_yen"),
        exact.priced_energy(F.col("sum_d") - F.col("sum_s"), factor, 4).alias("grid_co2_emission_t"),
        exact.priced_energy(F.col("sum_s"), factor, 4).alias("solar_co2_avoided_t"),
    )


def highest_first() -> Column:
    """Order of half hours by system load, the earliest first on ties.

    Totals that agree to six decimals tie, since means with equal sums differ in their last bits.
    """
    return F.struct(F.round("system_d", 6), -F.col("half_hour"))


def system_half_hours(half_hourly: DataFrame) -> DataFrame:
    """Per half hour over all meters: summed mean demand, meters and demand sum."""
    return half_hourly.groupBy("day", "half_hour").agg(
        F.sum((F.col("sum_d") / F.col("n")).cast(_MEAN_SUM)).alias("system_d"),
        F.count(F.lit(1)).alias("meters_reporting"),
        F.sum("sum_d").alias("sum_d"),
    )


def system_daily_peak(half_hourly: DataFrame) -> DataFrame:
    """Per day, the half hour with the highest summed mean demand (earliest on ties)."""
    hh = system_half_hours(half_hourly)
    order = highest_first()
    g = hh.groupBy("day").agg(
        F.max_by("half_hour", order).alias("half_hour"),
        F.max("system_d").alias("peak"),
        F.max_by("meters_reporting", order).alias("meters_reporting"),
        F.sum("sum_d").alias("sum_d"),
    )
    return g.select(
        F.col("day").alias("recorded_date"),
        rollups.period_key("30min").alias("peak_period_start_at"),
        F.col("peak").cast("double").alias("peak_system_demand_mw"),
        "meters_reporting",
        exact.energy(F.col("sum_d")).alias("day_demand_energy_mwh"),
    )


def meter_share_at_system_peak(half_hourly: DataFrame) -> DataFrame:
    """Each meter's mean demand and share of the system load in the day's peak half hour.

    The peaks hold one row per calendar day, a size bounded by the calendar, so they
    are broadcast into the join with the per-meter half hours.
    """
    hh = system_half_hours(half_hourly)
    peaks = hh.groupBy("day").agg(F.max_by("half_hour", highest_first()).alias("half_hour"), F.max("system_d").alias("peak"))
    rows = half_hourly.join(F.broadcast(peaks), ["day", "half_hour"], "inner")
    mean = F.col("sum_d") / F.col("n")
    peak = F.col("peak").cast("double")
    return rows.select(
        F.col("day").alias("recorded_date"),
        "meter_id",
        rollups.period_key("30min").alias("peak_period_start_at"),
        mean.alias("meter_demand_mw"),
        F.when(F.col("peak") != 0, mean / peak * 100.0).alias("share_pct"),
    )


def approx_reporting_meters_daily(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per area and day: HyperLogLog estimate of distinct meters and the exact row count."""
    return staged.groupBy("area_code", F.to_date("recorded_date").alias("recorded_date")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("approx_meters"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_demand_quantiles_monthly(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per area and month: approximate 5th, 50th and 95th percentiles of 5-minute demand.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a large
    area is summarised map-side; its rank error is at most rows / ``accuracy``.
    """
    g = staged.groupBy("area_code", tp.month_start(F.to_date("recorded_date")).alias("month_start_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("demand_mw", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return g.select(
        "area_code",
        "month_start_date",
        "rows",
        F.col("q")[0].cast("double").alias("demand_p05"),
        F.col("q")[1].cast("double").alias("demand_p50"),
        F.col("q")[2].cast("double").alias("demand_p95"),
    )


def net_load_duck_curve(staged: DataFrame) -> DataFrame:
    """Per area, month and hour of day: mean demand, solar and net load; flags the lowest net hour."""
    g = staged.groupBy(
        "area_code",
        tp.month_start(F.to_date("recorded_date")).alias("month_start_date"),
        tp.hour_of_time(F.col("recorded_time")).alias("hour_of_day"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("demand_mw").alias("sum_d"),
        F.sum("solar_mw").alias("sum_s"),
    )
    net = (F.col("sum_d") - F.col("sum_s")) / F.col("rows")
    w = Window.partitionBy("area_code", "month_start_date").orderBy(net.asc(), F.col("hour_of_day").asc())
    return g.select(
        "area_code",
        "month_start_date",
        "hour_of_day",
        (F.col("sum_d") / F.col("rows")).alias("avg_demand_mw"),
        (F.col("sum_s") / F.col("rows")).alias("avg_solar_mw"),
        net.alias("avg_net_load_mw"),
        "rows",
        (F.row_number().over(w) == 1).alias("is_min_hour"),
    )


def meter_coverage_ranking(staged: DataFrame) -> DataFrame:
    """Dense rank of meters within each area and year by rounded solar coverage, highest first.

    Ranks are computed over the distinct rounded coverage values of an area-year (a
    set bounded by the rounding, not by the number of meters) and joined back, so no
    task has to sort all meters of a large area.
    """
    g = staged.groupBy("area_code", F.year(F.to_date("recorded_date")).alias("year"), "meter_id").agg(
        F.sum("demand_mw").alias("sum_d"),
        F.sum("solar_mw").alias("sum_s"),
    )
    cov_units = exact.coverage_units(F.col("sum_s"), F.col("sum_d"))
    g = g.withColumn("cov_units", cov_units.cast("bigint"))
    values = g.select("area_code", "year", "cov_units").distinct()
    w = Window.partitionBy("area_code", "year").orderBy(F.col("cov_units").desc())
    ranks = values.withColumn("coverage_rank", F.row_number().over(w).cast("int"))
    ranked = g.join(ranks, ["area_code", "year", "cov_units"], "inner")
    return ranked.select(
        "area_code",
        "year",
        "meter_id",
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        exact.units_to_double(F.col("cov_units"), 2).alias("solar_coverage_pct"),
        "coverage_rank",
    )
