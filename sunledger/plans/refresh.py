"""Whole-build and incremental jobs: full refresh, declared checks, backfill, upserts.

The full refresh stores the fact once and builds every later product from stored
state, the way the marts are layered: the fact feeds one half-hourly partial state,
which is coarsened to hourly and daily state, from which all rollups, dimensions and
reports are derived. Each stored step cuts the lineage, so a lost executor only
recomputes the step it was working on, and the readings are scanned once.

Incremental jobs write append-only, idempotent pieces (one folder per run or batch,
replaced when re-run) and record progress only after the data of a run is stored;
a run stopped midway and started again therefore neither loses nor double-counts.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sources
from ..functions import timeparts as tp
from ..operators import balance, calendars, intervals, profiles, quality, reports, rollups, staging
from ..session import new_run_dir
from .context import Inputs

FACT_KEY = ("meter_id", "recorded_date", "recorded_time")

# Product name -> declared unique key, in the order products are built.
PRODUCT_KEYS = {
    "stage_readings": FACT_KEY,
    "readings_fact": FACT_KEY,
    "rollup_30min": ("meter_id", "period_start_at"),
    "rollup_hourly": ("meter_id", "period_start_at"),
    "rollup_daily": ("meter_id", "recorded_date"),
    "rollup_weekly": ("meter_id", "week_start_date"),
    "rollup_monthly": ("meter_id", "month_start_date"),
    "date_dimension": ("date_key",),
    "time_of_day_dimension": ("hour_of_day",),
    "daily_profile": ("meter_id", "recorded_date", "hour_of_day"),
    "peak_periods": ("meter_id", "recorded_date"),
    "demand_supply_balance": ("meter_id", "recorded_date"),
    "solar_year_over_year": ("meter_id", "month_start_date"),
    "demand_supply_kpi": ("meter_id", "recorded_date"),
    "executive_summary": ("meter_id", "month_start_date"),
}
LOOKUP_KEYS = {
    "load_electricity_rates": ("fiscal_year", "rate_category"),
    "load_emission_factors": ("fiscal_year", "provider"),
}
# Relations of single readings: the columns before the time in their key.
SERIES = {name: FACT_KEY[:2] for name, key in PRODUCT_KEYS.items() if key == FACT_KEY}
# Columns that may be null by declaration.
NULLABLE = {
    "solar_year_over_year": ("prev_year_solar_energy_mwh", "yoy_solar_change_pct"),
    "executive_summary": ("yoy_solar_change_pct",),
}


@dataclass
class Build:
    """The products of one refresh: name -> DataFrame (stored tables are read back)."""

    location: str
    products: dict[str, DataFrame] = field(default_factory=dict)
    lookups: dict[str, DataFrame] = field(default_factory=dict)


def within(out: str, name: str) -> str:
    """Location of table ``name`` in a folder or, for a name without ``/``, in a catalog database."""
    return f"{out}/{name}" if "/" in out else f"{out}.{name}"


def build_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None, by_year: bool = True, **params) -> Build:
    """Rebuild every product in dependency order in ``out_dir``.

    That is a folder or the name of a catalog database; by default a fresh run folder.
    Large products are partitioned by year, unless ``by_year`` is false. ``params`` go to ``Inputs``.
    """
    out = out_dir or new_run_dir(spark, "full_refresh")
    i = Inputs(spark, tables_dir, **params)
    b = Build(out)

    def table(name: str, df: DataFrame, year_of: str | None = None) -> DataFrame:
        """Store a product; large ones are partitioned by the year of column ``year_of``."""
        if year_of is None or not by_year:
            b.products[name] = sources.publish_table(df, within(out, name), name)
        else:
            stored = sources.publish_table(df.withColumn("year", F.year(year_of)), within(out, name), partition_by=("year",))
            b.products[name] = sources.publish_view(stored.drop("year"), name)
        return b.products[name]

    def state(name: str, df: DataFrame, year_of: str | None = None) -> DataFrame:
        if year_of is None:
            return sources.publish_table(df, within(out, f"state_{name}"))
        stored = sources.publish_table(df.withColumn("year", F.year(year_of)), within(out, f"state_{name}"), partition_by=("year",))
        return stored.drop("year")

    b.lookups["load_electricity_rates"] = sources.publish_table(i.rates, within(out, "electricity_rates"), "electricity_rates")
    b.lookups["load_emission_factors"] = sources.publish_table(i.factors, within(out, "emission_factors"), "emission_factors")

    b.products["stage_readings"] = sources.publish_view(i.staged, "stage_readings")
    fact = table("readings_fact", i.staged, year_of="recorded_date")

    half = state("half_hourly", rollups.partials(fact, "30min"), year_of="day")
    table("rollup_30min", rollups.finish(half, "30min"), year_of="period_start_at")
    hourly = state("hourly", rollups.coarsen(half, "hour"), year_of="day")
    table("rollup_hourly", rollups.finish(hourly, "hour"), year_of="period_start_at")
    daily_peaks = state("daily_peaks", profiles.daily_with_peaks(hourly))
    daily = daily_peaks.select("meter_id", "day", *rollups.PARTIAL_COLUMNS)
    table("rollup_daily", rollups.finish(daily, "day"))
    table("rollup_weekly", rollups.finish(rollups.coarsen(daily, "week"), "week"))
    table("rollup_monthly", rollups.finish(rollups.coarsen(daily, "month"), "month"))

    dates = table("date_dimension", calendars.date_dimension(daily))
    hours = table("time_of_day_dimension", calendars.time_of_day_dimension(hourly))
    b.products["daily_profile"] = sources.publish_view(profiles.daily_profile(hourly, dates, hours), "daily_profile")
    peaks = daily_peaks.select("meter_id", F.col("day").alias("recorded_date"), *profiles.PEAK_COLUMNS)
    b.products["peak_periods"] = sources.publish_view(peaks, "peak_periods")

    bal_state = state("balance", balance.balance_state(daily_peaks, dates))
    table("demand_supply_balance", balance.demand_supply_balance(bal_state))
    table("solar_year_over_year", reports.solar_year_over_year(daily))
    prices = balance.yearly_prices(b.lookups["load_electricity_rates"], b.lookups["load_emission_factors"], i.rate_category, i.provider)
    table("demand_supply_kpi", balance.demand_supply_kpi(bal_state, prices))
    priced = balance.with_yearly_prices(bal_state, prices, "left")
    table("executive_summary", reports.executive_summary(priced))
    return b


def declared_checks(b: Build) -> DataFrame:
    """Every declared not-null and unique-key check over the built products and lookups.

    The staged view holds exactly the rows stored as the fact, so the results of the
    stored fact are its results too.
    """
    parts = []
    for name, df in [*b.products.items(), *b.lookups.items()]:
        if name == "stage_readings":
            continue
        key = PRODUCT_KEYS.get(name) or LOOKUP_KEYS[name]
        required = [c for c in df.columns if c not in NULLABLE.get(name, ())]
        parts.append(quality.check_relation(df, name, list(key), required, SERIES.get(name, ())))
        if name == "readings_fact":
            parts.append(parts[-1].withColumn("relation", F.lit("stage_readings")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Rebuild, publish and check every product; one row per product with its row count.

    The lookups are loaded and checked first (a broken lookup fails the refresh); the
    declared checks run after the build and are stored as ``mart_quality_checks``.
    """
    b = build_all(spark, tables_dir, out_dir, **params)
    sources.publish_table(declared_checks(b), within(b.location, "mart_quality_checks"), "mart_quality_checks")
    # The staged view holds exactly the rows stored as the fact; count the stored copy.
    counted = {name: b.products["readings_fact" if name == "stage_readings" else name] for name in PRODUCT_KEYS}
    counts = [(name, df.count()) for name, df in counted.items()]
    return spark.createDataFrame(counts, "product string, row_count bigint")


def mart_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the products and returns one row per declared check (stored as a table)."""
    b = build_all(spark, tables_dir)
    return sources.publish_table(declared_checks(b), f"{b.location}/mart_quality_checks", "mart_quality_checks")


# Backfill of one year ---------------------------------------------------------------


def rebuild_year(staged: DataFrame, year: int, location: str) -> DataFrame:
    """Recompute the daily rollup of ``year`` and replace only that year's partition at ``location``."""
    in_year = staged.where(F.year("recorded_date") == year)
    partition = f"{location}/year={year}"
    # Written as a folder of its own, the partition also empties when the year has no rows.
    rollups.finish(rollups.partials(in_year, "day"), "day").write.mode("overwrite").parquet(partition)
    return staged.sparkSession.read.parquet(partition)


def backfill_year_rebuild(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Store the daily rollup partitioned by year, then rebuild ``year`` alone and return its rows."""
    i = Inputs(spark, tables_dir)
    location = f"{new_run_dir(spark, 'backfill_year_rebuild')}/rollup_daily"
    daily = rollups.finish(i.daily, "day").withColumn("year", F.year("recorded_date"))
    daily.write.mode("overwrite").partitionBy("year").parquet(location)
    # The year begins the date text in all its forms, so other years are skipped at the scan.
    of_year = staging.stage_readings(i.raw.where(F.col("date").startswith(f"{year}/")))
    return rebuild_year(of_year, year, location)


# Incremental daily refresh ------------------------------------------------------------


METER_BUCKETS = 64


def no_readings(spark: SparkSession) -> DataFrame:
    """Staged rows of a source without readings."""
    return staging.stage_readings(spark.createDataFrame([], sources.schemas.RAW_READINGS))


def meter_bucket(buckets: int = METER_BUCKETS):
    """Stable hash bucket of a meter, a second partition level for incremental tables."""
    return F.pmod(F.xxhash64("meter_id"), F.lit(buckets)).cast("int")


def partition_filter(pairs: list[tuple], first: str, second: str = "meter_bucket"):
    """A prunable predicate selecting the (first, second) partition pairs in ``pairs``."""
    by_first: dict = {}
    for a, b in pairs:
        by_first.setdefault(a, []).append(b)
    cond = None
    for a, bs in by_first.items():
        term = (F.col(first) == F.lit(a)) & F.col(second).isin(bs)
        cond = term if cond is None else cond | term
    return cond


class IncrementalDaily:
    """Keeps a daily rollup current from newly arrived readings.

    Layout below ``location``: ``deltas/run=<n>`` holds the daily partial state of the
    rows of run ``n``, ``daily`` holds the published rollup, both partitioned by year
    and meter hash bucket, and ``commits/<n>`` records each committed run with its
    arrival cutoff. A run reads only committed deltas plus its own, replaces only the
    (year, bucket) partitions its rows touch (a late row changes its day and the later
    running totals of that meter-year), and commits last. ``started/<n>`` records the
    cutoff before anything is written, so a run that stopped is finished as it began,
    whatever the next cutoff is.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = METER_BUCKETS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.buckets = buckets

    def _commits(self, kind: str = "commits") -> list[dict]:
        path = f"{self.location}/{kind}"
        try:
            df = self.spark.read.schema("run long, cutoff string").option("recursiveFileLookup", "true").json(path)
            return sorted((r.asDict() for r in df.collect()), key=lambda r: r["run"])
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise

    def last_cutoff(self) -> str | None:
        commits = self._commits()
        return commits[-1]["cutoff"] if commits else None

    def _record(self, kind: str, run_id: int, cutoff: str) -> None:
        record = json.dumps({"run": run_id, "cutoff": cutoff})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.location}/{kind}/{run_id}")

    def run(self, staged: DataFrame, cutoff: str, finishing: bool = False) -> None:
        """Process staged rows that arrived after the last committed cutoff and at or before ``cutoff``."""
        commits = self._commits()
        run_id = (commits[-1]["run"] + 1) if commits else 0
        last = commits[-1]["cutoff"] if commits else None
        started = next((r["cutoff"] for r in self._commits("started") if r["run"] == run_id), None)
        if started is not None and started != cutoff and not finishing:
            # An earlier run stopped before its commit: finish it first, rows and cutoff alike.
            self.run(staged, started, finishing=True)
            return self.run(staged, cutoff)
        self._record("started", run_id, cutoff)
        arrived = F.col("ingested_at") <= F.lit(cutoff).cast("timestamp")
        if last is not None:
            arrived = arrived & (F.col("ingested_at") > F.lit(last).cast("timestamp"))
        delta = (
            rollups.partials(staged.where(arrived), "day")
            .withColumn("year", F.year("day"))
            .withColumn("meter_bucket", meter_bucket(self.buckets))
        )
        delta_path = f"{self.location}/deltas/run={run_id}"
        delta.repartition("year", "meter_bucket").write.mode("overwrite").partitionBy("year", "meter_bucket").parquet(delta_path)
        # The schema is given: a run without new rows writes no file to infer it from.
        touched = [(r["year"], r["meter_bucket"]) for r in self.spark.read.schema(delta.schema).parquet(delta_path).select("year", "meter_bucket").distinct().collect()]
        if touched:
            deltas = self.spark.read.parquet(f"{self.location}/deltas")
            wanted = deltas.where((F.col("run") <= run_id) & partition_filter(touched, "year"))
            merged = rollups.merge_partials(wanted, ["meter_id", "day"])
            daily = (
                rollups.finish(merged, "day")
                .withColumn("year", F.year("recorded_date"))
                .withColumn("meter_bucket", meter_bucket(self.buckets))
            )
            sources.overwrite_partitions(daily, f"{self.location}/daily", ["year", "meter_bucket"])
        self._record("commits", run_id, cutoff)

    def table(self) -> DataFrame:
        if not sources.is_folder(self.spark, f"{self.location}/daily"):
            return rollups.rollup(no_readings(self.spark), "day")
        return self.spark.read.parquet(f"{self.location}/daily").drop("year", "meter_bucket")


def arrival_cutoffs(raw: DataFrame, parts: int = 3) -> list[str]:
    """Arrival times splitting the readings into ``parts`` runs; the last is the newest arrival.

    There are none without readings.
    """
    qs = [k / parts for k in range(1, parts)]
    row = raw.agg(
        F.percentile_approx(F.unix_micros("ingested_at"), qs, 1000).alias("q"),
        F.max(F.unix_micros("ingested_at")).alias("last"),
    ).first()
    if row["last"] is None:
        return []
    points = [*row["q"], row["last"]]
    to_text = raw.sparkSession.createDataFrame([(int(p),) for p in points], "us long")
    texts = to_text.select(F.date_format(F.timestamp_micros("us"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").alias("t")).collect()
    return [r["t"] for r in texts]


def incremental_daily_refresh(spark: SparkSession, tables_dir: str, cutoffs: list[str] | None = None) -> DataFrame:
    """Run the incremental daily refresh over arrival cutoffs and return the stored table.

    Without ``cutoffs`` the readings are processed in three runs split by arrival
    time; the last cutoff is the newest arrival, so the result equals the daily rollup.
    """
    i = Inputs(spark, tables_dir)
    job = IncrementalDaily(spark, new_run_dir(spark, "incremental_daily_refresh"))
    for cutoff in cutoffs or arrival_cutoffs(i.raw):
        job.run(i.staged, cutoff)
    return job.table()


# Upsert of the latest readings -------------------------------------------------------


class LatestReadings:
    """A current-state table of readings keyed by meter, day and time.

    Stored partitioned by reading month and meter hash bucket. ``merge`` combines a
    batch with the stored rows of the (month, bucket) partitions the batch touches
    (latest arrival wins, ties by largest values) and replaces only those partitions, all
    at once. The merge is a max over a total order, so replaying a batch or merging batches in
    another order gives the same table.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = METER_BUCKETS):
        self.spark = spark
        self.tables = sources.StoredTables(spark, location, ("month", "meter_bucket"))
        self.buckets = buckets

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month", tp.month_start(F.to_date("recorded_date"))).withColumn("meter_bucket", meter_bucket(self.buckets))

    def merge(self, staged_batch: DataFrame) -> None:
        merged = staged_batch
        if self.tables.mark is not None:
            # Two columns of the batch tell its partitions; reading these again costs less than keeping the batch.
            touched = self.tables.touched(self._partitioned(staged_batch))
            if not touched:
                return
            merged = merged.unionByName(self.tables.table("rows", touched))
        self.tables.commit("merged", {"rows": self._partitioned(intervals.latest_readings(merged))})

    def table(self) -> DataFrame:
        stored = self.tables.table("rows")
        return intervals.latest_readings(no_readings(self.spark)) if stored is None else stored


def upsert_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the readings, in arrival batches, into a current-state table and return it."""
    i = Inputs(spark, tables_dir)
    state = LatestReadings(spark, f"{new_run_dir(spark, 'upsert_latest_readings')}/latest")
    cutoffs = arrival_cutoffs(i.raw, parts=2)
    previous = None
    for cutoff in cutoffs:
        cond = F.col("ingested_at") <= F.lit(cutoff).cast("timestamp")
        if previous is not None:
            cond = cond & (F.col("ingested_at") > F.lit(previous).cast("timestamp"))
        state.merge(i.staged.where(cond))
        previous = cutoff
    return state.table()
