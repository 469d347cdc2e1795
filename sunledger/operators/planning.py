"""Views of supply areas for grid planning: load without gaps, and more solar output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact
from . import areas, calendars, profiles, rollups

SHAPE = ("season", "is_weekend", "hour")
#: Amounts of a group of meters: typical demand and solar, meters with a typical day.
AMOUNTS = {"demand": exact.STABLE_SUM, "solar": exact.STABLE_SUM, "typical": "bigint"}


def typical_amounts(half_hours: DataFrame) -> DataFrame:
    """Per meter, season, weekend flag and hour: its mean demand and solar, as summable amounts."""
    profile = profiles.seasonal_hour_profile(profiles.daily_profile(rollups.coarsen(half_hours, "hour")))
    amounts = {"demand": F.col("avg_demand_mw"), "solar": F.col("avg_solar_mw"), "typical": F.lit(1)}
    columns = [amount.cast(AMOUNTS[name]).alias(name) for name, amount in amounts.items()]
    return profile.select("meter_id", "season", "is_weekend", F.col("hour_of_day").alias("hour"), *columns)


def service_periods(meters: DataFrame) -> DataFrame:
    """Meter, area, first day and last day (null if open) of every catalogue row that has an area and was in service."""
    served = F.col("commissioned_on") <= F.coalesce("decommissioned_on", "commissioned_on")
    return meters.where(served & F.col("area_code").isNotNull()).select("meter_id", "area_code", "commissioned_on", "decommissioned_on")


def on_duty(asked: DataFrame, periods: DataFrame, keys: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """``asked`` rows with the sums of ``amounts`` over the ``periods`` of the same keys that include their ``day``.

    An amount enters the running sum on the first day of its period and leaves it after the
    last, so periods are never turned into days.
    """
    leaving = periods.where("decommissioned_on is not null").withColumns(
        {"day": F.date_add("decommissioned_on", 1), **{name: -F.col(name) for name in amounts}}
    )
    changes = periods.withColumn("day", F.col("commissioned_on")).unionByName(leaving)
    changes = changes.groupBy(*keys, "day").agg(*[F.sum(name).alias(name) for name in amounts])
    so_far = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.withColumn("asked", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    sums = {name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in amounts}
    return both.withColumns(sums).where("asked").drop("asked")


def area_load_completed(half_hours: DataFrame, meters: DataFrame) -> DataFrame:
    """Per area and half hour: the combined load, and what it would be if silent meters had sent their typical day.

    ``half_hours`` is the stored state that ``areas.area_meter_half_hours`` gives. A meter in
    service is silent in a half hour without any reading of it. Its estimate is its own mean
    for the season, weekend flag and hour; without one it adds nothing and counts as unknown.

    Silent meters are those in service less those heard, so no meter's missing half hours are
    listed. All amounts are summed exactly: without silent meters the difference is zero.
    """
    typical, periods = typical_amounts(half_hours), service_periods(meters)
    load = areas.combined_load(half_hours).withColumn("day", F.to_date("period_start_at"))
    load = calendars.label_days(load).withColumn("hour", F.hour("period_start_at"))
    load = on_duty(load, periods.join(typical, "meter_id"), ["area_code", *SHAPE], list(AMOUNTS))
    load = on_duty(load, periods.withColumn("served", F.lit(1).cast("bigint")), ["area_code"], ["served"])

    heard = half_hours.select("meter_id", "day", "half_hour").distinct().join(periods, "meter_id")
    heard = heard.where("day >= commissioned_on and (decommissioned_on is null or day <= decommissioned_on)")
    heard = calendars.label_days(heard).withColumn("hour", F.floor(F.col("half_hour") / 2).cast("int")).join(typical, ["meter_id", *SHAPE])
    heard = heard.groupBy("area_code", rollups.period_key("30min").alias("period_start_at")).agg(
        F.count("*").alias("heard"), *[F.sum(name).alias(f"heard_{name}") for name in AMOUNTS]
    )
    both = load.join(heard, ["area_code", "period_start_at"], "left")
    silent = {name: F.col(name) - F.coalesce(f"heard_{name}", F.lit(0)) for name in AMOUNTS}
    return both.select(
        "area_code",
        "period_start_at",
        "total_demand_mw",
        "total_solar_mw",
        "meters_reporting",
        silent["typical"].alias("meters_estimated"),
        (F.col("served") - F.coalesce("heard", F.lit(0)) - silent["typical"]).alias("meters_unknown"),
        (F.col("total_demand_mw") + silent["demand"].cast("double")).alias("completed_demand_mw"),
        (F.col("total_solar_mw") + silent["solar"].cast("double")).alias("completed_solar_mw"),
    )


def solar_buildout_scenarios(staged: DataFrame, factors: Sequence[int]) -> DataFrame:
    """Per area, year and factor: demand that ``factor`` times the solar output would cover, and the surplus.

    Solar output serves the demand of its own area and half hour; nothing is stored or passed
    on. Negative demand or solar of a half hour counts as none. All factors are summed in one
    aggregate, so half hours aren't repeated for each.
    """
    half_hours = rollups.partials(staged, "30min", keys=("area_code",))
    none = F.lit(0).cast("bigint")
    half_hours = half_hours.select("area_code", F.year("day").alias("year"), F.greatest("sum_d", none).alias("demand"), F.greatest("sum_s", none).alias("solar"))
    used = [F.sum(F.least("demand", F.col("solar") * factor)).alias(f"used_{factor}") for factor in factors]
    years = half_hours.groupBy("area_code", "year").agg(F.sum("demand").alias("demand"), F.sum("solar").alias("solar"), *used)
    scenario = lambda factor: F.struct(
        F.lit(factor).cast("int").alias("solar_factor"),
        exact.energy(F.col("demand")).alias("demand_energy_mwh"),
        exact.energy(F.col(f"used_{factor}")).alias("used_solar_energy_mwh"),
        exact.energy(F.col("solar") * factor - F.col(f"used_{factor}")).alias("surplus_solar_energy_mwh"),
        exact.coverage_pct(F.col(f"used_{factor}"), F.col("demand")).alias("solar_coverage_pct"),
    )
    return years.select("area_code", "year", F.inline(F.array(*map(scenario, factors))))
