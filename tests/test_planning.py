"""Hand-worked cases of the planning, billing-demand and redelivery products. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sunledger.operators import areas, billing, planning, redelivery, rollups

DAY, AT = dt.date, dt.datetime
METERS = "meter_id long, area_code string, commissioned_on date, decommissioned_on date"


def staged(spark, rows):
    """Staged readings from (meter, area, day, time, demand, solar)."""
    frame = spark.createDataFrame(rows, "meter_id long, area_code string, day date, recorded_time string, demand_mw long, solar_mw long")
    return frame.select(
        "meter_id", "area_code", F.col("day").cast("timestamp_ntz").alias("recorded_date"), "recorded_time", "demand_mw", "solar_mw",
        F.lit(0).cast("long").alias("solar_ratio_pct"), F.lit("2025-01-01").cast("timestamp").alias("ingested_at"),
    )


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_silent_meters_are_estimated_from_their_own_day(spark):
    monday, tuesday = DAY(2024, 1, 1), DAY(2024, 1, 2)
    readings = [(1, "A", monday, "10:00:00", 10, 1), (2, "A", monday, "10:00:00", 20, 2), (2, "A", monday, "10:05:00", 40, 4), (1, "A", tuesday, "10:30:00", 12, 3), (4, "A", tuesday, "10:30:00", 7, 0)]
    meters = [
        (1, "A", monday, None),
        (2, "A", monday, tuesday),
        (3, "A", tuesday, None),  # in service from Tuesday, and never heard
        (4, "B", monday, None),  # heard in another area than its own
        (5, "A", tuesday, monday),  # never in service
        (6, None, monday, None),
    ]
    half_hours = areas.area_meter_half_hours(staged(spark, readings))
    got = rows(planning.area_load_completed(half_hours, spark.createDataFrame(meters, METERS)))
    assert got == [
        ("A", AT(2024, 1, 1, 10), 40.0, 4.0, 2, 0, 0, 40.0, 4.0),
        ("A", AT(2024, 1, 2, 10, 30), 19.0, 3.0, 2, 1, 1, 49.0, 6.0),
    ]


def test_more_solar_covers_only_the_demand_of_its_half_hour(spark):
    day = DAY(2024, 6, 1)
    readings = [(1, "A", day, "10:00:00", 120, 60), (1, "A", day, "10:30:00", 60, 60), (1, "A", day, "22:00:00", 60, -12), (1, "B", day, "10:00:00", 0, 12)]
    got = rows(planning.solar_buildout_scenarios(staged(spark, readings), (1, 3)))
    assert got == [("A", 2024, 1, 20.0, 10.0, 0.0, 50.0), ("A", 2024, 3, 20.0, 15.0, 15.0, 75.0), ("B", 2024, 1, 0.0, 0.0, 1.0, 0.0), ("B", 2024, 3, 0.0, 0.0, 3.0, 0.0)]


def test_requests_run_over_midnight_and_silent_days(spark):
    readings = [(1, "A", DAY(2024, 1, d), time, 1, 0) for d, time in ((1, "00:00:00"), (1, "00:05:00"), (1, "00:15:00"), (1, "00:15:00"), (3, "23:55:00"), (9, "00:00:00"))]
    meters = [(1, "A", DAY(2023, 12, 31), DAY(2024, 1, 3)), (2, "A", DAY(2024, 1, 4), None), (3, "A", DAY(2024, 1, 6), None), (4, "A", None, None)]
    got = rows(redelivery.redelivery_requests(staged(spark, readings), spark.createDataFrame(meters, METERS), DAY(2024, 1, 1), DAY(2024, 1, 5)))
    assert got == [
        (1, AT(2024, 1, 1, 0, 10), AT(2024, 1, 1, 0, 15), 1),
        (1, AT(2024, 1, 1, 0, 20), AT(2024, 1, 3, 23, 55), 3 * 288 - 5),
        (2, AT(2024, 1, 4), AT(2024, 1, 6), 2 * 288),
    ]


def test_billing_demand_lasts_twelve_months_and_leaves_out_spikes(spark):
    usual = [(1, "A", DAY(2023, 1, 1), f"{hour:02d}:00:00", 10, 0) for hour in range(6)]
    readings = [*usual, (1, "A", DAY(2023, 1, 1), "07:00:00", 500, 0), (1, "A", DAY(2023, 1, 1), "07:05:00", 30, 0), (1, "A", DAY(2023, 1, 1), "08:10:00", 30, 0)]
    readings += [(1, "A", DAY(2023, 12, 31), "23:55:00", 20, 0), (1, "A", DAY(2024, 1, 1), "00:00:00", 5, 0)]
    assert rows(billing.billing_demand_monthly(staged(spark, readings))) == [
        (1, DAY(2023, 1, 1), 30.0, 30.0, AT(2023, 1, 1, 7)),
        (1, DAY(2023, 12, 1), 20.0, 30.0, AT(2023, 1, 1, 7)),
        (1, DAY(2024, 1, 1), 5.0, 20.0, AT(2023, 12, 31, 23, 30)),
    ]


def test_a_rollup_that_lost_readings_does_not_reconcile(spark):
    readings = staged(spark, [(1, "A", DAY(2024, 1, 1), "10:00:00", 12, 0), (1, "A", DAY(2024, 1, 2), "10:00:00", 12, 0)])
    published = {grain: rollups.rollup(readings, grain) for grain in rollups.GRAINS}
    assert rows(rollups.grain_reconciliation(published)) == [(1, 2024, 2.0, 2.0, 2.0, 2.0, 2.0, 2, True)]
    published["hour"] = rollups.rollup(readings.where("recorded_date < '2024-01-02'"), "hour")
    assert rows(rollups.grain_reconciliation(published)) == [(1, 2024, 2.0, 1.0, 2.0, 2.0, 2.0, 2, False)]
