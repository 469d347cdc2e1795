"""Data-quality operators: declared checks, freshness and reading-level validation.

Checks return result DataFrames instead of raising, so a build can report every
failure at once. Each not-null check over a relation is one aggregate computing all
null counts together; each unique-key check is a partially aggregated group count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import timeparts as tp
from ..sources.schemas import READING_FIELDS

CHECK_SCHEMA = "relation string, check string, columns string, failures bigint, passed boolean"


def check_not_null(df: DataFrame, relation: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: how many rows hold a null there."""
    columns = list(columns if columns is not None else df.columns)
    if not columns:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    rows = counts.selectExpr(f"stack({len(columns)}, {stack}) as (columns, failures)")
    return rows.select(
        F.lit(relation).alias("relation"),
        F.lit("not_null").alias("check"),
        "columns",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with ``row_count``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def _unique_result(failures: DataFrame, relation: str, key: Sequence[str]) -> DataFrame:
    return failures.select(
        F.lit(relation).alias("relation"),
        F.lit("unique").alias("check"),
        F.lit(",".join(key)).alias("columns"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_unique_key(df: DataFrame, relation: str, key: Sequence[str]) -> DataFrame:
    """One row: how many key values occur more than once."""
    return _unique_result(repeated_keys(df, key).agg(F.count(F.lit(1)).alias("failures")), relation, key)


def check_unique_times(df: DataFrame, relation: str, series: Sequence[str], time: str) -> DataFrame:
    """``check_unique_key`` for the key of ``series`` columns and an ``HH:mm:ss`` text, cheaper for readings.

    The twelve slots of an hour are counted side by side, so hours are grouped and shuffled, not
    readings. Any other text, or none, is a group of its own.
    """
    ends = [f"{minute:02d}:00" for minute in range(0, 60, tp.SLOT_MINUTES)]
    end = F.col("_end")
    other = ~F.coalesce(end.isin(ends), F.lit(False))
    rows = df.select(*series, F.substring(time, 1, 3).alias("_hour"), F.substr(F.col(time), F.lit(4)).alias("_end"))
    kinds = [*[end == e for e in ends], other]
    counts = rows.groupBy(*series, "_hour", F.when(other, end).alias("_other")).agg(*[F.count_if(kind).alias(f"_c{i}") for i, kind in enumerate(kinds)])
    repeated = sum((F.col(f"_c{i}") > 1).cast("bigint") for i in range(len(kinds)))
    return _unique_result(counts.agg(F.coalesce(F.sum(repeated), F.lit(0)).alias("failures")), relation, [*series, time])


def check_relation(df: DataFrame, relation: str, key: Sequence[str], required: Sequence[str], series: Sequence[str] = ()) -> DataFrame:
    """Not-null checks of ``required`` and the unique check of ``key``.

    Relations of single readings name the ``series`` columns that lead their key; the key then ends with the time.
    """
    unique = check_unique_times(df, relation, series, key[-1]) if series else check_unique_key(df, relation, key)
    return check_not_null(df, relation, required).unionByName(unique)


def check_not_null_readings(raw: DataFrame) -> DataFrame:
    """Null count of every raw column, every row counted."""
    checks = check_not_null(raw, "power_readings")
    return checks.select(F.col("columns").alias("column"), F.col("failures").alias("null_count"), "passed")


def check_unique_reading_key(staged: DataFrame) -> DataFrame:
    """Staged (meter, date, time) keys occurring more than once, with how often."""
    return repeated_keys(staged, ["meter_id", "recorded_date", "recorded_time"])


def duplicate_reading_report(staged: DataFrame) -> DataFrame:
    """For each repeated staged key: copies, distinct value triples, conflict flag, arrival span.

    Distinct triples are counted by a two-level aggregate (key+triple, then key), so a
    key with many copies is reduced map-side before it is shuffled.
    """
    key = ["meter_id", "recorded_date", "recorded_time"]
    per_value = staged.groupBy(*key, "demand_mw", "solar_mw", "solar_ratio_pct").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    per_key = per_value.groupBy(*key).agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return per_key.where(F.col("copies") > 1).select(
        *key,
        "copies",
        "distinct_values",
        (F.col("distinct_values") > 1).alias("conflicting"),
        "first_ingested_at",
        "last_ingested_at",
    )


def solar_ratio_mismatch(staged: DataFrame) -> DataFrame:
    """Staged rows with positive demand whose ratio differs from floor(solar * 100 / demand)."""
    num = F.col("solar_mw") * 100
    expected = exact.floor_div(num, F.col("demand_mw")).cast("bigint")
    judged = staged.where(F.col("demand_mw") > 0).withColumn("expected_ratio_pct", expected)
    return judged.where(F.col("solar_ratio_pct") != F.col("expected_ratio_pct")).select(
        "meter_id", "recorded_date", "recorded_time", "demand_mw", "solar_mw", "solar_ratio_pct", "expected_ratio_pct"
    )


def daily_completeness(staged: DataFrame) -> DataFrame:
    """Per meter-day: readings, distinct slots, repeats and missing slots of the 288-slot day."""
    day = F.to_date("recorded_date")
    per_slot = staged.groupBy("meter_id", day.alias("recorded_date"), "recorded_time").agg(F.count(F.lit(1)).alias("c"))
    g = per_slot.groupBy("meter_id", "recorded_date").agg(
        F.sum("c").alias("record_count"),
        F.count(F.lit(1)).alias("distinct_slots"),
    )
    return g.select(
        "meter_id",
        "recorded_date",
        "record_count",
        "distinct_slots",
        (F.col("record_count") - F.col("distinct_slots")).alias("repeated_rows"),
        (F.lit(tp.SLOTS_PER_DAY) - F.col("distinct_slots")).cast("bigint").alias("missing_slots"),
        exact.rounded_ratio(F.col("distinct_slots"), F.lit(tp.SLOTS_PER_DAY)).alias("completeness_pct"),
    )


def present_slots(staged: DataFrame) -> DataFrame:
    """Per meter-day, the sorted distinct slot indexes that hold a staged row (at most 288)."""
    secs = tp.seconds_of_day(F.col("recorded_time"))
    on_grid = F.when(secs % (tp.SLOT_MINUTES * 60) == 0, tp.slot_of_day(F.col("recorded_time")))
    return staged.groupBy("meter_id", F.to_date("recorded_date").alias("recorded_date")).agg(
        F.array_sort(F.collect_set(on_grid)).alias("slots")
    )


def missing_slots(staged: DataFrame) -> DataFrame:
    """Every slot of the 288-slot grid missing from a meter's reported day."""
    grid = F.sequence(F.lit(0), F.lit(tp.SLOTS_PER_DAY - 1))
    per_day = present_slots(staged)
    missing = per_day.select("meter_id", "recorded_date", F.explode(F.array_except(grid, F.col("slots"))).alias("slot"))
    return missing.select("meter_id", "recorded_date", tp.slot_text(F.col("slot")).alias("missing_time"))


def outage_intervals(staged: DataFrame) -> DataFrame:
    """Maximal runs of missing slots within each reported meter-day.

    Each day's present slots are bracketed by -1 and 288; every pair of neighbours
    more than one slot apart bounds one run. Runs never cross midnight.
    """
    per_day = present_slots(staged)
    bounds = F.concat(F.array(F.lit(-1)), F.col("slots"), F.array(F.lit(tp.SLOTS_PER_DAY)))
    pairs = F.arrays_zip(F.slice(bounds, 1, F.size(bounds) - 1).alias("a"), F.slice(bounds, 2, F.size(bounds)).alias("b"))
    runs = per_day.select("meter_id", "recorded_date", F.inline(pairs)).where(F.col("b") - F.col("a") > 1)
    return runs.select(
        "meter_id",
        "recorded_date",
        tp.slot_text(F.col("a") + 1).alias("gap_start"),
        tp.slot_text(F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).cast("bigint").alias("missing_slots"),
    )


def source_freshness(
    raw: DataFrame,
    as_of,
    keys: Sequence[str] = ("meter_id",),
    warn_after_hours: int = 24,
    error_after_hours: int = 48,
) -> DataFrame:
    """Per series: midnight of the newest reading date, its age at ``as_of`` and a status.

    Rows count when their date is present, whatever else is missing; the time of day
    is ignored. Status is 'error' or 'warn' beyond that many hours, else 'pass'.
    With ``keys=()`` the whole source is one series.
    """
    as_of_col = as_of if not isinstance(as_of, str) else F.lit(as_of).cast("timestamp_ntz")
    dated = raw.where(F.col("date").isNotNull()).withColumn("_day", tp.try_parse_reading_date(F.col("date")))
    newest = dated.groupBy(*keys).agg(F.max(tp.require_date(F.col("_day"), F.col("date"))).alias("newest"))
    loaded = tp.day_start(F.col("newest"))
    age = F.timestamp_diff("SECOND", loaded, as_of_col)
    return newest.select(
        *keys,
        loaded.alias("max_loaded_at"),
        age.cast("bigint").alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("age_seconds") > 3600 * error_after_hours, "error").when(F.col("age_seconds") > 3600 * warn_after_hours, "warn").otherwise("pass"),
    )


VALID_TIME = r"^([01][0-9]|2[0-3]):[0-5][05]:00$"
DATE_SHAPE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"


def classify_readings(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first failing rule, or null for a valid row.

    Rules in order: a missing field, a date that is not a real year/month/day, a time
    off the 5-minute grid, a meter missing from the catalogue. The catalogue join is
    left to the optimizer; it is keyed by meter and grows with the number of meters.
    """
    missing = F.lit(False)
    for c in READING_FIELDS:
        missing = missing | F.col(c).isNull()
    bad_date = ~F.col("date").rlike(DATE_SHAPE) | tp.try_parse_reading_date(F.col("date")).isNull()
    bad_time = ~F.col("time").rlike(VALID_TIME)
    known = meters.select("meter_id", F.lit(True).alias("known_meter")).distinct()
    joined = raw.join(known, "meter_id", "left")
    reason = (
        F.when(missing, "missing_field")
        .when(bad_date, "bad_date")
        .when(bad_time, "bad_time")
        .when(F.col("known_meter").isNull(), "unknown_meter")
    )
    return joined.select(*raw.columns, reason.alias("reason"))


def unregistered_meter_readings(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Meters that send readings but are missing from the catalogue, with what they sent."""
    day = tp.require_date(F.col("_day"), F.col("date"))
    per_meter = raw.withColumn("_day", tp.try_parse_reading_date(F.col("date"))).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("reading_rows"),
        F.min(day).alias("first_reading_date"),
        F.max(day).alias("last_reading_date"),
    )
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def idle_meters(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Catalogued meters that never sent any row."""
    senders = raw.select("meter_id").distinct()
    return meters.join(senders, "meter_id", "left_anti").select("meter_id", "area_code", "commissioned_on")
