"""What a battery at a solar meter would carry from surplus hours into later demand.

A reading changes the level of a battery by its surplus, held between empty and full. Two
such changes in a row are again a shift held between two bounds, and so are those of a day
or a month. So the days of a meter are worked out side by side: each is reduced to one change, the changes
of a month to one more, and these give the level at which every month and then every day begins. No
task holds more than a day's readings, a month's days or a meter's months.

Levels are whole multiples of the energy of a single unit of power in one reading, so an
emptied battery holds exactly 0.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import timeparts as tp
from ..functions.exact import SLOT_MINUTES

CHANGE = ("shift", "low", "high")


def _units(hours: float | Fraction | str) -> tuple[int, int]:
    """Units of energy in one unit of capacity, and units in one reading of one unit of power."""
    per_capacity = Fraction(str(hours)) * 60 / SLOT_MINUTES
    return per_capacity.numerator, per_capacity.denominator


def _held(change: Column, level: Column) -> Column:
    """The level after ``change``, from the one before."""
    return F.greatest(change["low"], F.least(change["high"], level + change["shift"]))


def _change(shift: Column, low: Column, high: Column) -> Column:
    return F.struct(*[c.cast("long").alias(name) for c, name in zip((shift, low, high), CHANGE, strict=True)])


def _joined(changes: Column, size: Column) -> Column:
    """One change that does what ``changes`` do in a row, for a battery of ``size``."""
    nothing = _change(F.lit(0), F.lit(0), size)
    return F.aggregate(changes, nothing, lambda a, b: _change(a["shift"] + b["shift"], _held(b, a["low"]), _held(b, a["high"])))


def _starts(changes: Column, level: Column, key: str) -> Column:
    """The level before each of ``changes``, with the change's ``key``."""
    first = F.struct(level.cast("long").alias("level"), F.array().cast("array<struct<key:date,level:bigint>>").alias("starts"))

    def step(so_far: Column, change: Column) -> Column:
        start = F.struct(change[key].alias("key"), so_far["level"].alias("level"))
        return F.struct(_held(change, so_far["level"]).alias("level"), F.concat(so_far["starts"], F.array(start)).alias("starts"))

    return F.aggregate(changes, first, step, lambda so_far: so_far["starts"])


def daily_flows(latest: DataFrame, meters: DataFrame, hours: float | Fraction | str = 1) -> DataFrame:
    """Per day of a meter with solar capacity: battery size, surpluses in order, and the day's change.

    ``latest`` holds each reading once. The battery stores ``hours`` of the capacity.
    """
    per_capacity, per_reading = _units(hours)
    sizes = meters.where("solar_capacity > 0").groupBy("meter_id").agg((F.max("solar_capacity") * per_capacity).alias("size"))
    surplus = ((F.col("solar_mw") - F.col("demand_mw")) * per_reading).alias("surplus")
    in_order = F.sort_array(F.collect_list(F.struct(tp.seconds_of_day(F.col("recorded_time")).alias("second"), surplus)))
    days = latest.groupBy("meter_id", F.to_date("recorded_date").alias("day")).agg(in_order["surplus"].alias("flows"))
    changes = F.transform("flows", lambda s: _change(s, F.least(F.greatest(s, F.lit(0)), F.col("size")), F.greatest(F.col("size") + F.least(s, F.lit(0)), F.lit(0))))
    return days.join(sizes, "meter_id").withColumn("change", _joined(changes, F.col("size")))


def simulate_storage(days: DataFrame, hours: float | Fraction | str = 1) -> DataFrame:
    """Per meter and day: energy charged, spilled, delivered and drawn, and the level at its end.

    ``days`` comes from ``daily_flows`` with the same ``hours``; it is read twice, so store it first.
    """
    by_month = days.groupBy("meter_id", "size", tp.month_start(F.col("day")).alias("month"))
    months = by_month.agg(F.sort_array(F.collect_list(F.struct("day", "change.*"))).alias("days"))
    whole = months.select("meter_id", "size", F.struct("month", _joined(F.col("days"), F.col("size")).alias("c")).alias("m"))
    flat = F.transform(F.sort_array(F.collect_list("m")), lambda m: F.struct(m["month"].alias("month"), *[m["c"][c].alias(c) for c in CHANGE]))
    month_starts = whole.groupBy("meter_id").agg(flat.alias("months")).select("meter_id", F.inline(_starts(F.col("months"), F.lit(0), "month")).alias("month", "level"))
    day_starts = months.join(month_starts, ["meter_id", "month"]).select("meter_id", F.inline(_starts(F.col("days"), F.col("level"), "day")).alias("day", "level"))

    none = F.lit(0).cast("long")
    begun = F.struct(F.col("level").alias("level"), *[none.alias(c) for c in ("charged", "spilled", "delivered", "drawn")])

    def step(a: Column, surplus: Column) -> Column:
        put = F.least(F.greatest(surplus, none), F.col("size") - a["level"])
        taken = F.least(F.greatest(-surplus, none), a["level"])
        return F.struct(
            (a["level"] + put - taken).alias("level"),
            (a["charged"] + put).alias("charged"),
            (a["spilled"] + F.greatest(surplus, none) - put).alias("spilled"),
            (a["delivered"] + taken).alias("delivered"),
            (a["drawn"] + F.greatest(-surplus, none) - taken).alias("drawn"),
        )

    ended = days.join(day_starts, ["meter_id", "day"]).select("meter_id", F.col("day").alias("recorded_date"), F.aggregate("flows", begun, step).alias("e"))
    energy = lambda name: (F.col(f"e.{name}") * SLOT_MINUTES).cast("double") / (60.0 * _units(hours)[1])
    return ended.select(
        "meter_id",
        "recorded_date",
        energy("charged").alias("charged_mwh"),
        energy("spilled").alias("spilled_mwh"),
        energy("delivered").alias("delivered_mwh"),
        energy("drawn").alias("grid_draw_mwh"),
        energy("level").alias("end_level_mwh"),
    )
