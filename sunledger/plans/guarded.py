"""A refresh in which data that fails its checks goes no further.

Every relation is written as a new version and checked before anything reads it. If it passes,
the version replaces the earlier one at once. If it fails, the earlier version stays, and
whatever reads the relation is left as it was too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sources
from ..operators import balance, calendars, intervals, profiles, quality, reports, rollups
from ..session import new_run_dir
from .context import Inputs
from .refresh import LOOKUP_KEYS, NULLABLE, PRODUCT_KEYS, SERIES

#: What each relation reads, in the order of building.
READS = {
    "load_electricity_rates": (),
    "load_emission_factors": (),
    "stage_readings": (),
    "readings_fact": ("stage_readings",),
    **{f"rollup_{grain}": ("readings_fact",) for grain in ("30min", "hourly", "daily", "weekly", "monthly")},
    "date_dimension": ("rollup_daily",),
    "time_of_day_dimension": ("rollup_hourly",),
    "daily_profile": ("rollup_hourly", "date_dimension", "time_of_day_dimension"),
    "peak_periods": ("rollup_hourly", "rollup_daily"),
    "demand_supply_balance": ("rollup_daily", "peak_periods", "date_dimension"),
    "solar_year_over_year": ("rollup_monthly", "rollup_daily"),
    "demand_supply_kpi": ("demand_supply_balance", "load_electricity_rates", "load_emission_factors"),
    "executive_summary": ("rollup_monthly", "demand_supply_balance", "solar_year_over_year", "demand_supply_kpi"),
}


class Marts:
    """How each relation is made from the released ones, ``released``.

    Exact sums per half hour, hour and day are stored once and shared by the relations above them.
    """

    def __init__(self, inputs: Inputs, folder: str):
        self.inputs = inputs
        self.folder = folder
        self.released: dict[str, DataFrame] = {}

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return sources.publish_table(df, f"{self.folder}/{name}")

    @cached_property
    def half_hourly(self) -> DataFrame:
        return self._stored("half_hourly", rollups.partials(self.released["readings_fact"], "30min"))

    @cached_property
    def hourly(self) -> DataFrame:
        return self._stored("hourly", rollups.coarsen(self.half_hourly, "hour"))

    @cached_property
    def daily_peaks(self) -> DataFrame:
        return self._stored("daily_peaks", profiles.daily_with_peaks(self.hourly))

    @property
    def daily(self) -> DataFrame:
        return self.daily_peaks.select("meter_id", "day", *rollups.PARTIAL_COLUMNS)

    @cached_property
    def balance(self) -> DataFrame:
        return self._stored("balance", balance.balance_state(self.daily_peaks, self.released["date_dimension"]))

    @property
    def prices(self) -> DataFrame:
        lookups = self.released["load_electricity_rates"], self.released["load_emission_factors"]
        return balance.yearly_prices(*lookups, self.inputs.rate_category, self.inputs.provider)

    def makers(self) -> dict[str, Callable[[], DataFrame]]:
        def period(grain: str) -> DataFrame:
            return rollups.finish(rollups.coarsen(self.daily, grain), grain)

        return {
            "load_electricity_rates": lambda: self.inputs.rates,
            "load_emission_factors": lambda: self.inputs.factors,
            "stage_readings": lambda: intervals.latest_by_day(self.inputs.staged),
            "readings_fact": lambda: self.released["stage_readings"],
            "rollup_30min": lambda: rollups.finish(self.half_hourly, "30min"),
            "rollup_hourly": lambda: rollups.finish(self.hourly, "hour"),
            "rollup_daily": lambda: rollups.finish(self.daily, "day"),
            "rollup_weekly": lambda: period("week"),
            "rollup_monthly": lambda: period("month"),
            "date_dimension": lambda: calendars.date_dimension(self.daily),
            "time_of_day_dimension": lambda: calendars.time_of_day_dimension(self.hourly),
            "daily_profile": lambda: profiles.daily_profile(self.hourly, self.released["date_dimension"], self.released["time_of_day_dimension"]),
            "peak_periods": lambda: self.daily_peaks.select("meter_id", F.col("day").alias("recorded_date"), *profiles.PEAK_COLUMNS),
            "demand_supply_balance": lambda: balance.demand_supply_balance(self.balance),
            "solar_year_over_year": lambda: reports.solar_year_over_year(self.daily),
            "demand_supply_kpi": lambda: balance.demand_supply_kpi(self.balance, self.prices),
            "executive_summary": lambda: reports.executive_summary(balance.with_yearly_prices(self.balance, self.prices, "left")),
        }


def release_tables(spark: SparkSession, location: str) -> sources.StoredTables:
    """The tables that guarded refreshes into ``location`` have released."""
    return sources.StoredTables(spark, location, ())


def guarded_refresh(spark: SparkSession, tables_dir: str, location: str | None = None, **params) -> DataFrame:
    """Build and check every relation in order; one row per relation with what became of it.

    Each reading counts once, with its latest values. Relations are released into ``location``, by default
    a fresh run folder; read them with ``release_tables``. ``params`` go to ``Inputs``.
    """
    run = new_run_dir(spark, "guarded_refresh")
    stored = release_tables(spark, location or f"{run}/released")
    marts = Marts(Inputs(spark, tables_dir, validate_lookups=False, **params), f"{run}/state")
    makers, results = marts.makers(), []
    for name, reads in READS.items():
        if not marts.released.keys() >= set(reads):
            results.append((name, "skipped", None, None))
            continue
        version = stored.write(name, makers[name]())
        df = stored.read(name, version)
        required = [c for c in df.columns if c not in NULLABLE.get(name, ())]
        key = PRODUCT_KEYS.get(name) or LOOKUP_KEYS[name]
        failed = quality.check_relation(df, name, list(key), required, SERIES.get(name, ())).where("not passed").count()
        if not failed:
            stored.publish(run, {name: version})
            marts.released[name] = df
        results.append((name, "failed" if failed else "released", df.count(), failed))
    return spark.createDataFrame(results, "relation string, status string, row_count bigint, failed_checks bigint")
