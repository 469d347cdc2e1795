"""Shared inputs and intermediate state for the jobs of one run.

``Inputs`` reads the tables of one folder with their schemas and derives the staged
rows and the partial states that several products share. Everything is lazy: a job
only pays for what it touches, and products built from the same ``Inputs`` reuse
the same DataFrames, so Spark can reuse identical shuffle stages within one plan.

Products that need hourly and daily state together (peaks, balance) derive the daily state with its peaks from the hourly partials, so one scan
of the readings serves them; a product of a single grain aggregates the staged rows
directly at that grain, which is one map-side-combined shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sources
from ..functions import exact
from ..operators import balance, profiles, rollups, staging


class Inputs:
    """The tables of one folder (``<name>.parquet`` each) and the state derived from them.

    ``locations`` names tables that are kept elsewhere: table name -> path or catalog name.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        rate_category: str = "industrial",
        provider: str = "gridmain",
        validate_lookups: bool = True,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rate_category = rate_category
        self.provider = provider
        self.validate_lookups = validate_lookups
        self.locations = dict(locations or {})

    def location(self, name: str) -> str:
        return self.locations.get(name) or sources.table_location(self.tables_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return sources.scan_readings(self.spark, self.location("power_readings"))

    @cached_property
    def meters(self) -> DataFrame:
        return sources.read_meters(self.spark, self.location("meters"))

    @cached_property
    def contracts(self) -> DataFrame:
        return sources.read_meter_contracts(self.spark, self.location("meter_contracts"))

    @cached_property
    def rates(self) -> DataFrame:
        return sources.load_electricity_rates(self.spark, self.location("electricity_rates"), self.validate_lookups)

    @cached_property
    def factors(self) -> DataFrame:
        return sources.load_emission_factors(self.spark, self.location("emission_factors"), self.validate_lookups)

    @cached_property
    def prices(self) -> DataFrame:
        return balance.yearly_prices(self.rates, self.factors, self.rate_category, self.provider)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_readings(self.raw)

    # Partial states -------------------------------------------------------------

    @cached_property
    def half_hourly(self) -> DataFrame:
        return rollups.partials(self.staged, "30min")

    @cached_property
    def hourly(self) -> DataFrame:
        return rollups.partials(self.staged, "hour")

    @cached_property
    def daily(self) -> DataFrame:
        """Daily partial state straight from the staged rows."""
        return rollups.partials(self.staged, "day")

    @cached_property
    def daily_peaks(self) -> DataFrame:
        """Daily partial state with the day's peaks, from the hourly partials."""
        return profiles.daily_with_peaks(self.hourly)

    # Balance and pricing --------------------------------------------------------

    @cached_property
    def balance_state(self) -> DataFrame:
        return balance.balance_state(self.daily_peaks)

    @cached_property
    def priced_daily(self) -> DataFrame:
        """Daily partial state (no peaks needed) left-joined to prices, with coverage units."""
        d = self.daily.withColumn(
            "cov_units",
            exact.coverage_units(F.col("sum_s"), F.col("sum_d")),
        ).withColumn("avg_demand_mw", F.col("sum_d") / F.col("n")).withColumn("avg_solar_mw", F.col("sum_s") / F.col("n"))
        return balance.with_yearly_prices(d, self.prices, "left")
