"""Rollups of staged readings at five grains, with year-to-date energy.

A rollup is built in two steps:

1. ``partials`` groups staged rows into exact, mergeable per-bucket state: row count,
   integer sums, minima and maxima. Spark aggregates it partially on the map side, so
   a meter or area that holds a large share of the rows is reduced before the shuffle.
   ``coarsen`` merges fine partials into a coarser grain without rescanning readings.
2. ``finish`` turns partials into published measures with one division per figure and
   adds running year totals with a window partitioned by series and year, so no
   window partition holds more than one series-year of buckets (17,568 half hours).

Each staged row counts as one 5-minute reading: gaps are not filled and repeated
deliveries count again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import timeparts as tp

GRAINS = ("30min", "hour", "day", "week", "month")

# Published key column of each grain.
KEY_COLUMN = {
    "30min": "period_start_at",
    "hour": "period_start_at",
    "day": "recorded_date",
    "week": "week_start_date",
    "month": "month_start_date",
}

# Internal bucket columns of each grain's partials.
BUCKET_COLUMNS = {
    "30min": ("day", "half_hour"),
    "hour": ("day", "hour"),
    "day": ("day",),
    "week": ("week_start",),
    "month": ("month_start",),
}

PARTIAL_COLUMNS = ("n", "sum_d", "sum_s", "sum_r", "max_d", "min_d", "max_s", "min_s")

MEASURE_COLUMNS = (
    "avg_demand_mw",
    "max_demand_mw",
    "min_demand_mw",
    "avg_solar_mw",
    "max_solar_mw",
    "min_solar_mw",
    "avg_solar_ratio_pct",
    "demand_energy_mwh",
    "solar_energy_mwh",
    "record_count",
)

RUNNING_COLUMNS = ("cumulative_demand_energy_mwh", "cumulative_solar_energy_mwh")

DEFAULT_KEYS = ("meter_id",)


def _bucket_exprs(grain: str) -> list[Column]:
    day = F.to_date("recorded_date")
    secs = tp.seconds_of_day(F.col("recorded_time"))
    if grain == "30min":
        return [day.alias("day"), F.floor(secs / 1800).cast("int").alias("half_hour")]
    if grain == "hour":
        return [day.alias("day"), tp.hour_of_time(F.col("recorded_time")).alias("hour")]
    if grain == "day":
        return [day.alias("day")]
    if grain == "week":
        return [tp.week_start(day).alias("week_start")]
    if grain == "month":
        return [tp.month_start(day).alias("month_start")]
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def partials(staged: DataFrame, grain: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mergeable per-bucket state of staged rows at ``grain`` for each series in ``keys``."""
    buckets = _bucket_exprs(grain)
    rows = staged.select(*keys, *buckets, "demand_mw", "solar_mw", "solar_ratio_pct")
    return rows.groupBy(*keys, *BUCKET_COLUMNS[grain]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("demand_mw").alias("sum_d"),
        F.sum("solar_mw").alias("sum_s"),
        F.sum("solar_ratio_pct").alias("sum_r"),
        F.max("demand_mw").alias("max_d"),
        F.min("demand_mw").alias("min_d"),
        F.max("solar_mw").alias("max_s"),
        F.min("solar_mw").alias("min_s"),
    )


def merge_partials(df: DataFrame, group: Sequence) -> DataFrame:
    """Merge partial state rows grouped by ``group`` (names or columns)."""
    return df.groupBy(*group).agg(
        F.sum("n").alias("n"),
        F.sum("sum_d").alias("sum_d"),
        F.sum("sum_s").alias("sum_s"),
        F.sum("sum_r").alias("sum_r"),
        F.max("max_d").alias("max_d"),
        F.min("min_d").alias("min_d"),
        F.max("max_s").alias("max_s"),
        F.min("min_s").alias("min_s"),
    )


def coarsen(fine: DataFrame, grain: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Partials at a coarser ``grain`` from partials that carry a ``day`` column."""
    cols = fine.columns
    if grain == "hour":
        if "half_hour" not in cols:
            raise ValueError("hourly partials need half-hour partials")
        return merge_partials(fine, [*keys, F.col("day"), F.floor(F.col("half_hour") / 2).cast("int").alias("hour")])
    if "day" not in cols:
        raise ValueError(f"{grain} partials need partials with a day column")
    if grain == "day":
        return merge_partials(fine, [*keys, F.col("day")])
    if grain == "week":
        return merge_partials(fine, [*keys, tp.week_start(F.col("day")).alias("week_start")])
    if grain == "month":
        return merge_partials(fine, [*keys, tp.month_start(F.col("day")).alias("month_start")])
    raise ValueError(f"cannot coarsen to {grain!r}")


def period_key(grain: str) -> Column:
    """Published key of a bucket, from the partials' bucket columns."""
    if grain == "30min":
        half = F.col("half_hour")
        return tp.at_time_of_day(F.col("day"), F.floor(half / 2).cast("int"), (half % 2) * 30)
    if grain == "hour":
        return tp.at_time_of_day(F.col("day"), F.col("hour"), F.lit(0))
    if grain == "day":
        return F.col("day")
    if grain == "week":
        return F.col("week_start")
    if grain == "month":
        return F.col("month_start")
    raise ValueError(f"unknown grain {grain!r}")


def bucket_year(grain: str) -> Column:
    """Calendar year a bucket's running totals belong to (a week: the year of its Monday)."""
    return F.year(F.col(BUCKET_COLUMNS[grain][0]))


def measures() -> list[Column]:
    """Published measures from partial state."""
    return [
        (F.col("sum_d") / F.col("n")).alias("avg_demand_mw"),
        F.col("max_d").alias("max_demand_mw"),
        F.col("min_d").alias("min_demand_mw"),
        (F.col("sum_s") / F.col("n")).alias("avg_solar_mw"),
        F.col("max_s").alias("max_solar_mw"),
        F.col("min_s").alias("min_solar_mw"),
        (F.col("sum_r") / F.col("n")).alias("avg_solar_ratio_pct"),
        exact.energy(F.col("sum_d")).alias("demand_energy_mwh"),
        exact.energy(F.col("sum_s")).alias("solar_energy_mwh"),
        F.col("n").alias("record_count"),
    ]


def with_running_totals(p: DataFrame, grain: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds exact running demand and solar sums over each series' buckets of one year.

    Both sums share one window specification over a named year column, so the plan
    has a single Window operator and a single exchange.
    """
    order = [F.col(c) for c in BUCKET_COLUMNS[grain]]
    p = p.withColumn("_year", bucket_year(grain))
    w = Window.partitionBy(*keys, "_year").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return p.select("*", F.sum("sum_d").over(w).alias("run_d"), F.sum("sum_s").over(w).alias("run_s")).drop("_year")


def finish(p: DataFrame, grain: str, keys: Sequence[str] = DEFAULT_KEYS, running: bool = True) -> DataFrame:
    """Published rollup rows from partials: key, ten measures and, if ``running``, year-to-date energy."""
    cols = [*keys, period_key(grain).alias(KEY_COLUMN[grain]), *measures()]
    if running:
        p = with_running_totals(p, grain, keys)
        cols += [
            exact.energy(F.col("run_d")).alias("cumulative_demand_energy_mwh"),
            exact.energy(F.col("run_s")).alias("cumulative_solar_energy_mwh"),
        ]
    return p.select(*cols)


def rollup(staged: DataFrame, grain: str, keys: Sequence[str] = DEFAULT_KEYS, running: bool = True) -> DataFrame:
    """Rollup of staged rows at ``grain`` per series in ``keys``."""
    return finish(partials(staged, grain, keys), grain, keys, running)


def grain_reconciliation(published: Mapping[str, DataFrame], keys: Sequence[str] = DEFAULT_KEYS, rel_tol: float = 1e-9) -> DataFrame:
    """Per series and year: demand energy totalled from each of the five published rollups.

    ``published`` maps every grain to its rollup. Energies are summed per year of the
    rollup's key (a week counts toward the year of its Monday). ``grains_agree`` compares
    the four calendar-aligned totals within ``rel_tol``; a rollup that lost or repeated
    readings makes it false.
    """
    name = {"30min": "energy_30min", "hour": "energy_hourly", "day": "energy_daily", "month": "energy_monthly", "week": "energy_weekly"}
    parts = [
        published[grain].select(
            *keys,
            F.year(KEY_COLUMN[grain]).alias("year"),
            F.lit(grain).alias("grain"),
            "demand_energy_mwh",
            (F.col("record_count") if grain == "day" else F.lit(0)).cast("bigint").alias("records"),
        )
        for grain in name
    ]
    energy = F.col("demand_energy_mwh")
    totals = reduce(DataFrame.unionByName, parts).groupBy(*keys, "year").agg(
        *[F.coalesce(exact.stable_sum(F.when(F.col("grain") == grain, energy)), F.lit(0.0)).alias(label) for grain, label in name.items()],
        F.sum("records").alias("records_daily"),
    )
    first = F.col("energy_30min")
    others = [F.col(name[grain]) for grain in ("hour", "day", "month")]
    agree = [F.abs(first - other) <= F.greatest(F.abs(first), F.abs(other)) * rel_tol for other in others]
    return totals.withColumn("grains_agree", reduce(and_, agree))
