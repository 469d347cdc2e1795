"""Releasing the marts of an environment: build, check, compare with what is live, then replace it.

A release is built in a folder of its own. Only when all its marts are stored, checked and compared do the
named tables of the output database move over to it, so until then readers see the live
release, also if the job stops.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sources
from ..functions import timeparts as tp
from ..operators import quality, releases
from ..session import new_run_dir
from .refresh import PRODUCT_KEYS, build_all, declared_checks

#: Marts with a unique key, and that key. Staged rows and the fact may repeat a reading.
MARTS = {name: key for name, key in PRODUCT_KEYS.items() if name not in ("stage_readings", "readings_fact")}


class FailedChecks(RuntimeError):
    """A release broke a rule that stops it."""


@dataclass(frozen=True)
class Environment:
    """Where an environment keeps its data, and how old its source may be.

    ``readings`` is a catalog table, the lookups are CSV files with a header, and ``database`` takes the marts.
    """

    readings: str
    electricity_rates: str
    emission_factors: str
    database: str
    warn_after_hours: int = 24
    error_after_hours: int = 48


def _point(spark: SparkSession, name: str, df: DataFrame, folder: str) -> None:
    """Make the catalog table ``name`` show the stored rows in ``folder``, by a single change of the catalog."""
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == df.schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        # Dropping an external table leaves its files.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet LOCATION '{folder}'")


def release_marts(
    spark: SparkSession,
    environments: Mapping[str, Environment],
    target: str,
    arrived_until: str | None = None,
    as_of: datetime.datetime | None = None,
    strict: tuple[str, ...] = (),
) -> DataFrame:
    """Release the marts of environment ``target``; one row per mart with what changed against the live release.

    ``arrived_until`` leaves out later arrivals. Freshness is judged at ``as_of`` (default: the newest arrival). Its
    results and those of the declared checks are released as ``source_freshness`` and ``mart_quality_checks``.
    ``strict`` names those of the two whose failures stop the release before it replaces anything.
    """
    env = environments[target]
    folder = new_run_dir(spark, f"release-{target}")
    raw = sources.scan_readings(spark, env.readings)
    if arrived_until is not None:
        raw = raw.where(F.col("ingested_at") <= F.lit(arrived_until).cast("timestamp"))
    sources.publish_view(raw, "readings_to_release")
    if as_of is None:
        as_of = raw.agg(F.max("ingested_at").alias("t")).select(tp.utc_wall_clock(F.col("t"))).first()[0]
    moment = F.lit((as_of or datetime.datetime(1970, 1, 1)).isoformat(sep=" ")).cast("timestamp_ntz")
    freshness = quality.source_freshness(raw, moment, (), env.warn_after_hours, env.error_after_hours).where("max_loaded_at is not null")

    lookups = {name: getattr(env, name) for name in ("electricity_rates", "emission_factors")}
    build = build_all(spark, "", folder, by_year=False, locations={"power_readings": "readings_to_release", **lookups})
    tables = {name: (build.products[name], f"{folder}/{name}") for name in build.products if name != "stage_readings"}
    for name in ("daily_profile", "peak_periods"):  # views of a refresh
        tables[name] = sources.publish_table(build.products[name], f"{folder}/{name}", name), f"{folder}/{name}"
    for name, df in (("source_freshness", freshness), ("mart_quality_checks", declared_checks(build))):
        tables[name] = sources.publish_table(df, f"{folder}/{name}"), f"{folder}/{name}"
    failed = {"source_freshness": "status = 'error'", "mart_quality_checks": "not passed"}
    for name in strict:
        if rows := tables[name][0].where(failed[name]).take(20):
            raise FailedChecks(f"{target} was not released: {name}: {[tuple(r) for r in rows]}")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {env.database}")
    report = []
    for mart, key in MARTS.items():
        name, new = f"{env.database}.{mart}", tables[mart][0]
        live = spark.table(name) if spark.catalog.tableExists(name) else new.where("false")
        report.append((mart, *releases.compare_versions(live, new, key).first()))
    for name, (df, where) in tables.items():
        _point(spark, f"{env.database}.{name}", df, where)
    return spark.createDataFrame(report, ", ".join(["mart string", *[f"{c} bigint" for c in releases.COUNTS]]))
