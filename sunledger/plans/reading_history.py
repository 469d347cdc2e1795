"""Stored tables that follow the arrival of readings: their history, and summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sources
from ..functions import timeparts as tp
from ..operators import history, sketches
from ..session import new_run_dir
from .context import Inputs
from .refresh import METER_BUCKETS, arrival_cutoffs, meter_bucket


class ArrivalJob:
    """Stored tables that each run brings up to date with what has arrived since the last.

    A run takes the rows that arrived after the last run's cutoff, and renews the partitions that
    they belong to. Tables and cutoff are committed together, so a run that stopped can be
    repeated, and a repeated run changes nothing.
    """

    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, location: str):
        self.tables = sources.StoredTables(spark, location, self.partition_by)

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the partition columns; takes staged rows with their ``day`` as well as those to be stored."""
        raise NotImplementedError

    def reduced(self, staged: DataFrame) -> DataFrame:
        """What a run needs of the rows that have arrived."""
        raise NotImplementedError

    def merged(self, stored: DataFrame | None, new: DataFrame) -> DataFrame:
        """The new contents of the touched partitions, from the old ones (None before the first run)."""
        raise NotImplementedError

    def run(self, staged: DataFrame, cutoff: str) -> None:
        """Take in staged rows that arrived up to ``cutoff``, a time with its zone."""
        until, last = F.lit(cutoff).cast("timestamp"), self.tables.mark
        arrived = F.col("ingested_at") <= until
        if last is not None:
            arrived &= F.col("ingested_at") > F.lit(last).cast("timestamp")
        rows = staged.where(arrived)
        # Found from the rows as they are, so that they are reduced only once.
        touched = self.tables.touched(self.placed(rows.withColumn("day", F.to_date("recorded_date"))))
        if last is None or touched:
            self.tables.commit(cutoff, {"rows": self.placed(self.merged(self.tables.table("rows", touched), self.reduced(rows)))})

    def run_all(self, i: Inputs, cutoffs: list[str] | None) -> None:
        """One run for each of ``cutoffs``; by default three, which take in all readings."""
        for cutoff in cutoffs or arrival_cutoffs(i.raw) or ["1970-01-01 00:00:00Z"]:
            self.run(i.staged, cutoff)


class ReadingHistory(ArrivalJob):
    """Every version of every reading, by month and meter bucket."""

    partition_by = ("month", "meter_bucket")

    def __init__(self, spark: SparkSession, location: str, buckets: int = METER_BUCKETS):
        super().__init__(spark, location)
        self.buckets = buckets

    def placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", tp.month_start(F.to_date("recorded_date"))).withColumn("meter_bucket", meter_bucket(self.buckets))

    def reduced(self, staged: DataFrame) -> DataFrame:
        return history.arrived_values(staged)

    def merged(self, stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return history.reading_versions(new) if stored is None else history.extend_versions(stored, new)

    def table(self) -> DataFrame:
        """All versions; fails before the first run."""
        return self.tables.table("rows")

    def known_at(self, moment: str) -> DataFrame:
        """The readings and values that were current at ``moment``."""
        at = F.lit(moment).cast("timestamp")
        return self.table().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def reading_version_history(spark: SparkSession, tables_dir: str, cutoffs: list[str] | None = None) -> DataFrame:
    """Every version of every reading, stored by one run for each of ``cutoffs`` (default: three arrival times)."""
    i = Inputs(spark, tables_dir)
    job = ReadingHistory(spark, new_run_dir(spark, "reading_version_history"))
    job.run_all(i, cutoffs)
    return job.table()


class AreaDaySummaries(ArrivalJob):
    """One mergeable summary per supply area and day, by month."""

    partition_by = ("month",)

    def placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", tp.month_start(F.col("day")))

    def reduced(self, staged: DataFrame) -> DataFrame:
        return sketches.summarise_area_days(staged)

    def merged(self, stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if stored is None else sketches.merge_summaries(stored.unionByName(new))

    def rolling(self, days: int) -> DataFrame:
        """Quantiles and meters of the last ``days`` days, from the summaries alone."""
        return sketches.rolling_quantiles(self.tables.table("rows"), days)


def rolling_area_demand_quantiles(spark: SparkSession, tables_dir: str, days: int = 28, cutoffs: list[str] | None = None) -> DataFrame:
    """Per supply area and day: approximate demand percentiles and reporting meters of the last ``days`` days."""
    job = AreaDaySummaries(spark, new_run_dir(spark, "rolling_area_demand_quantiles"))
    job.run_all(Inputs(spark, tables_dir), cutoffs)
    return job.rolling(days)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month: energy as known when the month was closed against what is known now."""
    return history.month_close_restatement(Inputs(spark, tables_dir).staged)
