"""Exact rounding helpers against Python fractions, including ties and negative values."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger.functions import exact, timeparts


def half_away(x: Fraction) -> int:
    n = int(abs(x) + Fraction(1, 2))
    return n if x >= 0 else -n


pairs = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_rounded_ratio_matches_fractions(spark, values):
    # Half of the cases are exact ties at the second decimal.
    values = values + [(2 * k + 1, 200) for k in range(-5, 5)] + [(1, 3), (-1, 3), (5, 1000)]
    df = spark.createDataFrame(values, "n long, d long")
    got = df.select(exact.rounded_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for (n, d), row in zip(values, got):
        assert row.r == half_away(Fraction(n * 100, d) * 100) / 100


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**8, 10**8), st.sampled_from([26.5, 27.0, 31.0, 0.000443, 0.000457, 0.00019, 37.25])), min_size=1, max_size=40))
def test_priced_energy_rounds_the_exact_product(spark, values):
    df = spark.createDataFrame(values, "s long, price double")
    got = df.select(
        exact.priced_energy(F.col("s"), F.col("price"), 2).alias("money"),
        exact.priced_energy(F.col("s"), F.col("price"), 4).alias("co2"),
    ).collect()
    for (s, price), row in zip(values, got):
        value = Fraction(s) * 5 / 60 * 10000 * Fraction(Decimal(repr(price)))
        assert row.money == half_away(value * 100) / 100
        assert row.co2 == half_away(value * 10000) / 10000


def test_floor_div_and_energy(spark):
    rows = [(7, 2), (-7, 2), (-1, 3), (0, 5), (10**15, 7)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(exact.floor_div(F.col("a"), F.col("b")).cast("long").alias("q"), exact.energy(F.col("a")).alias("e")).collect()
    assert [r.q for r in got] == [a // b for a, b in rows]
    assert [r.e for r in got] == [a * 5 / 60 for a, _ in rows]


def test_reading_dates_and_slots(spark):
    df = spark.createDataFrame([("2024/3/7", "00:05:00"), ("2024/03/07", "23:55:00"), ("2024/2/29", "12:30:00")], "d string, t string")
    got = df.select(
        timeparts.parse_reading_date(F.col("d")).alias("day"),
        timeparts.slot_of_day(F.col("t")).alias("slot"),
        timeparts.slot_text(timeparts.slot_of_day(F.col("t"))).alias("text"),
    ).collect()
    assert [(str(r.day), r.slot, r.text) for r in got] == [
        ("2024-03-07", 1, "00:05:00"),
        ("2024-03-07", 287, "23:55:00"),
        ("2024-02-29", 150, "12:30:00"),
    ]
