"""Explicit schemas of the input tables.

Reading with a declared schema keeps types stable across files and lets Spark prune
columns and push filters into the Parquet scan without inferring anything.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw 5-minute readings as delivered. Power values are in units of 10,000 kW.
RAW_READINGS = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("area_code", StringType()),
        StructField("date", StringType()),
        StructField("time", StringType()),
        StructField("demand", LongType()),
        StructField("solar", LongType()),
        StructField("solar_ratio", LongType()),
        StructField("ingested_at", TimestampType()),
    ]
)

# The five reading fields that must all be present for a row to be staged.
READING_FIELDS = ("date", "time", "demand", "solar", "solar_ratio")

METERS = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("area_code", StringType()),
        StructField("meter_label", StringType()),
        StructField("tariff_category", StringType()),
        StructField("solar_capacity", LongType()),
        StructField("commissioned_on", DateType()),
        StructField("decommissioned_on", DateType()),
    ]
)

METER_CONTRACTS = StructType(
    [
        StructField("meter_id", LongType()),
        StructField("effective_from", DateType()),
        StructField("tariff_category", StringType()),
        StructField("provider", StringType()),
    ]
)

ELECTRICITY_RATES = StructType(
    [
        StructField("fiscal_year", IntegerType()),
        StructField("rate_category", StringType()),
        StructField("electricity_rate_yen_per_kwh", DoubleType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ]
)

EMISSION_FACTORS = StructType(
    [
        StructField("fiscal_year", IntegerType()),
        StructField("provider", StringType()),
        StructField("co2_factor_t_per_kwh", DoubleType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ]
)
