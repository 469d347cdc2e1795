"""Daily demand/solar balance and cost and CO2 figures.

The balance works on daily partial state (integer sums), so coverage, gap and every
rounded money or CO2 figure is derived exactly. Yearly tariffs and emission factors
come from fixed-size lookups (one row per year and category), which are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact
from . import calendars
from .rollups import DEFAULT_KEYS

BALANCE_COLUMNS = (
    "recorded_date",
    "season",
    "is_weekend",
    "avg_demand_mw",
    "avg_solar_mw",
    "demand_energy_mwh",
    "solar_energy_mwh",
    "solar_coverage_pct",
    "energy_gap_mwh",
    "peak_demand_hour",
    "peak_solar_hour",
    "peak_gap_hours",
)

KPI_COLUMNS = (
    "recorded_date",
    "demand_energy_mwh",
    "solar_energy_mwh",
    "energy_gap_mwh",
    "electricity_rate_yen_per_kwh",
    "co2_factor_t_per_kwh",
    "estimated_demand_cost_yen",
    "solar_cost_saving_yen",
    "grid_co2_emission_t",
    "solar_co2_avoided_t",
)


def balance_state(daily_peaks: DataFrame, dates: DataFrame | None = None, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily partial state with peaks, tagged with season and weekend, plus balance figures.

    Keeps the integer sums (``sum_d``, ``sum_s``, ``n``) and the coverage in hundredths
    of a percent (``cov_units``) for exact monthly and yearly reports.
    """
    tagged = calendars.label_days(daily_peaks, dates)
    cov_units = exact.coverage_units(F.col("sum_s"), F.col("sum_d"))
    return tagged.select(
        *keys,
        "day",
        "season",
        "is_weekend",
        "n",
        "sum_d",
        "sum_s",
        "max_d",
        (F.col("sum_d") / F.col("n")).alias("avg_demand_mw"),
        (F.col("sum_s") / F.col("n")).alias("avg_solar_mw"),
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        cov_units.cast("bigint").alias("cov_units"),
        exact.units_to_double(cov_units, 2).alias("solar_coverage_pct"),
        exact.energy_gap(F.col("sum_d"), F.col("sum_s")).alias("energy_gap_mwh"),
        "peak_demand_hour",
        "peak_solar_hour",
        F.abs(F.col("peak_demand_hour") - F.col("peak_solar_hour")).alias("peak_gap_hours"),
    )


def demand_supply_balance(state: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Published balance rows from ``balance_state``."""
    return state.withColumn("recorded_date", F.col("day")).select(*keys, *BALANCE_COLUMNS)


def yearly_prices(rates: DataFrame, factors: DataFrame, rate_category: str = "industrial", provider: str = "gridmain") -> DataFrame:
    """One row per year with both a tariff of ``rate_category`` and a factor of ``provider``."""
    r = rates.where(F.col("rate_category") == rate_category).select("fiscal_year", "electricity_rate_yen_per_kwh")
    f = factors.where(F.col("provider") == provider).select("fiscal_year", "co2_factor_t_per_kwh")
    return r.join(f, "fiscal_year", "inner")


def kpi_units() -> list:
    """Rounded cost (hundredths of yen) and CO2 (ten-thousandths of a tonne) as exact integers."""
    rate = F.col("electricity_rate_yen_per_kwh")
    factor = F.col("co2_factor_t_per_kwh")
    return [
        exact.priced_energy_units(F.col("sum_d"), rate, 2).cast("bigint").alias("cost_units"),
        exact.priced_energy_units(F.col("sum_s"), rate, 2).cast("bigint").alias("saving_units"),
        exact.priced_energy_units(F.col("sum_d") - F.col("sum_s"), factor, 4).cast("bigint").alias("grid_units"),
        exact.priced_energy_units(F.col("sum_s"), factor, 4).cast("bigint").alias("avoided_units"),
    ]


def kpi_figures() -> list:
    return [
        exact.units_to_double(F.col("cost_units"), 2).alias("estimated_demand_cost_yen"),
        exact.units_to_double(F.col("saving_units"), 2).alias("solar_cost_saving_yen"),
        exact.units_to_double(F.col("grid_units"), 4).alias("grid_co2_emission_t"),
        exact.units_to_double(F.col("avoided_units"), 4).alias("solar_co2_avoided_t"),
    ]


def with_yearly_prices(state: DataFrame, prices: DataFrame, how: str = "inner") -> DataFrame:
    """Joins the year's tariff and factor (broadcast: one row per year) and adds KPI units.

    With ``how='left'`` days of years without prices are kept with null KPI units.
    """
    p = F.broadcast(prices.withColumnRenamed("fiscal_year", "price_year"))
    joined = state.join(p, F.year(state["day"]) == p["price_year"], how)
    return joined.select(*state.columns, "electricity_rate_yen_per_kwh", "co2_factor_t_per_kwh", *kpi_units())


def demand_supply_kpi(state: DataFrame, prices: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily cost, saving, grid CO2 and avoided CO2 for days whose year has a tariff and a factor."""
    priced = with_yearly_prices(state, prices, "inner")
    return priced.withColumn("recorded_date", F.col("day")).select(
        *keys,
        "recorded_date",
        "demand_energy_mwh",
        "solar_energy_mwh",
        "energy_gap_mwh",
        "electricity_rate_yen_per_kwh",
        "co2_factor_t_per_kwh",
        *kpi_figures(),
    )


def normalise_category(c):
    """Tariff category in lower case, without surrounding white space of any script."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def kpi_by_tariff_category(state: DataFrame, meters: DataFrame, rates: DataFrame, factors: DataFrame, provider: str = "gridmain") -> DataFrame:
    """Daily KPIs priced with each meter's own catalogue tariff category.

    The catalogue grows with the number of meters, so its join is left to the
    optimizer (adaptive execution broadcasts it when its measured size allows).
    """
    cats = meters.select("meter_id", normalise_category(F.col("tariff_category")).alias("tariff_category"))
    r = rates.select(
        F.col("fiscal_year").alias("price_year"),
        F.col("rate_category").alias("tariff_category"),
        "electricity_rate_yen_per_kwh",
    )
    f = factors.where(F.col("provider") == provider).select(F.col("fiscal_year").alias("price_year"), "co2_factor_t_per_kwh")
    prices = r.join(f, "price_year", "inner")
    with_cat = state.join(cats, "meter_id", "inner").withColumn("price_year", F.year("day"))
    priced = with_cat.join(F.broadcast(prices), ["price_year", "tariff_category"], "inner")
    with_units = priced.select("meter_id", "day", "tariff_category", "electricity_rate_yen_per_kwh", "co2_factor_t_per_kwh", *kpi_units())
    return with_units.select(
        "meter_id",
        F.col("day").alias("recorded_date"),
        "tariff_category",
        "electricity_rate_yen_per_kwh",
        "co2_factor_t_per_kwh",
        *kpi_figures(),
    )


def effective_daily_prices(rates: DataFrame, factors: DataFrame, rate_category: str = "industrial", provider: str = "gridmain") -> DataFrame:
    """One row per day on which both a tariff and a factor are valid.

    Each lookup row is expanded to the days of its validity (the lookups are fixed
    size), and where several rows apply to a day the one with the latest
    ``valid_from`` wins. The result is keyed by day, so pricing is an equi-join.
    """

    def by_day(df, value):
        days = df.select(F.explode(F.sequence("valid_from", "valid_to")).alias("day"), "valid_from", value)
        return days.groupBy("day").agg(F.max_by(value, "valid_from").alias(value))

    r = by_day(rates.where(F.col("rate_category") == rate_category), "electricity_rate_yen_per_kwh")
    f = by_day(factors.where(F.col("provider") == provider), "co2_factor_t_per_kwh")
    return r.join(f, "day", "inner")


def effective_dated_kpi(state: DataFrame, rates: DataFrame, factors: DataFrame, rate_category: str = "industrial", provider: str = "gridmain", keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily KPIs with the tariff and factor chosen by validity dates instead of by year."""
    prices = effective_daily_prices(rates, factors, rate_category, provider)
    priced = state.join(prices, "day", "inner").select(*state.columns, "electricity_rate_yen_per_kwh", "co2_factor_t_per_kwh", *kpi_units())
    return priced.withColumn("recorded_date", F.col("day")).select(
        *keys,
        "recorded_date",
        "demand_energy_mwh",
        "solar_energy_mwh",
        "energy_gap_mwh",
        "electricity_rate_yen_per_kwh",
        "co2_factor_t_per_kwh",
        *kpi_figures(),
    )
