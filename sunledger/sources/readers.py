"""Readers for the input tables.

Each reader takes a location (a Parquet file or folder, a CSV file with a header, or a
catalog table name) and applies the declared schema. The lookups are validated on load: a null or a repeated
key fails the load, so nothing downstream sees a broken tariff or emission factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas


class LookupValidationError(ValueError):
    """A lookup table broke its not-null or unique-key rule."""


def table_location(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, location: str, schema) -> DataFrame:
    if location.lower().endswith(".csv"):
        return spark.read.schema(schema).csv(location, header=True, enforceSchema=False, mode="FAILFAST")
    if "/" not in location:
        return spark.table(location)
    return spark.read.schema(schema).parquet(location)


def scan_readings(spark: SparkSession, location: str) -> DataFrame:
    """Raw readings with the declared schema (nothing filtered or parsed)."""
    return _read(spark, location, schemas.RAW_READINGS)


def read_meters(spark: SparkSession, location: str) -> DataFrame:
    """The meter catalogue as delivered."""
    return _read(spark, location, schemas.METERS)


def read_meter_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Supply contracts of each meter over time, as delivered."""
    return _read(spark, location, schemas.METER_CONTRACTS)


def validate_lookup(df: DataFrame, key: list[str], name: str) -> DataFrame:
    """Fail unless every column is non-null and ``key`` is unique; return ``df`` unchanged.

    One aggregate (rows per key, nulls per column) answers both questions; the lookups
    hold one row per year and category, so it is tiny.
    """
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in df.columns],
    )
    totals = per_key.agg(F.max("_rows").alias("_rows"), *[F.sum(f"_null_{c}").alias(c) for c in df.columns]).first().asDict()
    broken = {c: n for c, n in totals.items() if c != "_rows" and n}
    repeated = (totals["_rows"] or 0) > 1
    if broken or repeated:
        raise LookupValidationError(f"{name}: null values {broken or 'none'}; repeated key {tuple(key)}: {repeated}")
    return df


def load_electricity_rates(spark: SparkSession, location: str, validate: bool = True) -> DataFrame:
    """Yearly tariff in yen per kWh by category, checked on load."""
    df = _read(spark, location, schemas.ELECTRICITY_RATES)
    if validate:
        validate_lookup(df, ["fiscal_year", "rate_category"], "electricity_rates")
    return df


def load_emission_factors(spark: SparkSession, location: str, validate: bool = True) -> DataFrame:
    """Yearly grid CO2 factor in tonnes per kWh by provider, checked on load."""
    df = _read(spark, location, schemas.EMISSION_FACTORS)
    if validate:
        validate_lookup(df, ["fiscal_year", "provider"], "emission_factors")
    return df
