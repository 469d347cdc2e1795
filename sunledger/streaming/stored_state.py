"""Streaming jobs that keep their state in stored tables instead of Spark's state store.

Each micro-batch is merged into the partitions that its rows belong to, however late they are. Other
partitions, such as those of finished years, cost nothing until a late row reaches them. The
batch and its number are committed together: a batch that was stopped is repeated from the state
before it, and one that was committed is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import timeparts as tp
from ..operators import rollups, staging
from ..session import new_run_dir
from ..sources import StoredTables
from .jobs import table_stream

BUCKETS = 64


class StoredStateJob:
    """A stream of readings merged into tables below one folder."""

    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, location: str, buckets: int = BUCKETS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.buckets = buckets

    def tables(self, spark: SparkSession | None = None) -> StoredTables:
        return StoredTables(spark or self.spark, f"{self.location}/tables", self.partition_by)

    def bucket(self, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self.buckets)).cast("int").alias("bucket")

    def reduced(self, staged: DataFrame) -> DataFrame:
        """Sums of a batch at the grain that is stored."""
        raise NotImplementedError

    def changed(self, new: DataFrame, tables: StoredTables) -> dict[str, DataFrame]:
        """The new contents of all partitions that the sums of a batch belong to."""
        raise NotImplementedError

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw readings, unless it was committed before."""
        tables = self.tables(batch.sparkSession)
        last = tables.mark
        if last is None or batch_id > last:
            # Read several times; a lost cached block is recomputed from the batch's files.
            new = self.reduced(staging.stage_readings(batch)).persist()
            try:
                tables.commit(batch_id, self.changed(new, tables))
            finally:
                new.unpersist()

    def process(self, readings: DataFrame) -> None:
        """Take in all readings that are there, from where the last call stopped."""
        writer = readings.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.location}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()


def _merged(stored: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of all other columns per key, over stored and new rows."""
    both = new if stored is None else stored.unionByName(new)
    return both.groupBy(*keys).agg(*[F.sum(c).cast(new.schema[c].dataType).alias(c) for c in new.columns if c not in keys])


class AreaLoad(StoredStateJob):
    """Half-hourly load per supply area: the sum of its meters' mean readings.

    A late row changes its meter's mean. The stored sums of that meter give the old mean, which
    leaves the area's total as the new one enters it. Means are added as decimals, so the totals
    are exactly those of a single pass over all readings.
    """

    partition_by = ("month", "bucket")
    AREA = ["area_code", "day", "half_hour"]
    METER = [*AREA, "meter_id"]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", tp.month_start(F.col("day"))).withColumn("bucket", self.bucket("area_code", "day"))

    def reduced(self, staged: DataFrame) -> DataFrame:
        return rollups.partials(staged, "30min", keys=("area_code", "meter_id")).select(*self.METER, "n", "sum_d", "sum_s")

    def changed(self, new: DataFrame, tables: StoredTables) -> dict[str, DataFrame]:
        touched = tables.touched(self._placed(new))
        meters, areas = tables.table("meters", touched), tables.table("areas", touched)
        old = [F.lit(0).cast("long").alias(f"old_{c}") for c in ("n", "sum_d", "sum_s")]
        if meters is None:
            pairs = new.select("*", *old)
        else:
            stored = meters.select(*self.METER, *[F.col(c).alias(f"old_{c}") for c in ("n", "sum_d", "sum_s")])
            pairs = new.join(stored, self.METER, "left").na.fill(0)

        def mean_change(value: str) -> Column:
            now = (F.col(value) + F.col(f"old_{value}")) / (F.col("n") + F.col("old_n"))
            before = F.when(F.col("old_n") > 0, F.col(f"old_{value}") / F.col("old_n")).otherwise(0.0)
            return F.sum(now.cast(exact.STABLE_SUM) - before.cast(exact.STABLE_SUM)).cast(exact.STABLE_SUM)

        change = pairs.groupBy(*self.AREA).agg(
            mean_change("sum_d").alias("total_d"),
            mean_change("sum_s").alias("total_s"),
            F.count_if(F.col("old_n") == 0).alias("meters"),
            F.sum("sum_d").alias("sum_d"),
            F.sum("sum_s").alias("sum_s"),
        )
        return {"meters": self._placed(_merged(meters, new, self.METER)), "areas": self._placed(_merged(areas, change, self.AREA))}

    def result(self) -> DataFrame:
        return self.tables().table("areas").select(
            "area_code",
            rollups.period_key("30min").alias("period_start_at"),
            F.col("total_d").cast("double").alias("total_demand_mw"),
            F.col("total_s").cast("double").alias("total_solar_mw"),
            F.col("meters").alias("meters_reporting"),
            exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
            exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        )


class YearToDate(StoredStateJob):
    """Year-to-date energy per meter and day.

    A batch reads and renews only the meters' years that its rows belong to: the sums of their days,
    and the running totals of these.
    """

    partition_by = ("year", "bucket")
    KEY = ["meter_id", "day"]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("year", F.year("day")).withColumn("bucket", self.bucket("meter_id"))

    def reduced(self, staged: DataFrame) -> DataFrame:
        return rollups.partials(staged, "day").select(*self.KEY, "sum_d", "sum_s")

    def changed(self, new: DataFrame, tables: StoredTables) -> dict[str, DataFrame]:
        stored = tables.table("days", tables.touched(self._placed(new)))
        days = _merged(None if stored is None else stored.select(new.columns), new, self.KEY)
        return {"days": self._placed(rollups.with_running_totals(days, "day"))}

    def result(self) -> DataFrame:
        return self.tables().table("days").select(
            "meter_id",
            F.col("day").alias("recorded_date"),
            exact.energy(F.col("run_d")).alias("cumulative_demand_energy_mwh"),
            exact.energy(F.col("run_s")).alias("cumulative_solar_energy_mwh"),
        )


def _run(job: StoredStateJob, tables_dir: str) -> DataFrame:
    job.process(table_stream(job.spark, tables_dir))
    return job.result()


def streaming_area_load_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-hourly load per supply area, kept current from the readings stream."""
    return _run(AreaLoad(spark, new_run_dir(spark, "streaming_area_load_30min")), tables_dir)


def streaming_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date energy per meter and day, kept current from the readings stream."""
    return _run(YearToDate(spark, new_run_dir(spark, "streaming_year_to_date")), tables_dir)
