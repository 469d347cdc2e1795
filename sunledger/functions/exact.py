"""Exact arithmetic for published figures.

Measures are carried as integer sums and counts; every mean, energy and percentage
is derived from them with one final division, and every rounded figure is rounded
half away from zero on the exact rational value (integer arithmetic in
``decimal(38,0)``), never on a double. The results do not depend on partitioning or
summation order, so reruns and other engines agree to the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
# Prices (yen per kWh, tonnes CO2 per kWh) are taken as their shortest decimal text
# and scaled to integers with this many decimal places.
PRICE_DECIMALS = 10
SLOT_MINUTES = 5
# Power values are in units of 10,000 kW, so energy in these units times this gives kWh.
KWH_PER_UNIT = 10000


# Sums of double-valued figures (means of means, energies) are accumulated in this
# decimal type, so their result does not depend on partitioning or summation order.
STABLE_SUM = "decimal(38,18)"


def stable_sum(values: Column) -> Column:
    """Order-independent sum of a double column, as a double."""
    return F.sum(values.cast(STABLE_SUM)).cast("double")


def stable_mean(values: Column) -> Column:
    """Order-independent mean of a double column (nulls ignored), as a double."""
    return F.sum(values.cast(STABLE_SUM)).cast("double") / F.count(values)


def floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for integral ``a`` and positive integral ``b``, exactly."""
    a = a.cast(_INT)
    b = b.cast(_INT)
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def round_half_away(num: Column, den: Column) -> Column:
    """The integer nearest to num / den, ties away from zero; ``den`` > 0."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    q = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def units_to_double(units: Column, digits: int) -> Column:
    """The double nearest to units / 10^digits (divided in decimal, converted once)."""
    return (units.cast(_INT) / F.lit(10**digits).cast(_INT)).cast("double")


def rounded_ratio(num: Column, den: Column, digits: int = 2, scale: int = 100) -> Column:
    """round(num * scale / den, digits) as a double, exactly; ``den`` > 0."""
    units = round_half_away(num.cast(_INT) * (scale * 10**digits), den)
    return units_to_double(units, digits)


def energy(power_sum: Column, minutes: int = SLOT_MINUTES) -> Column:
    """Energy of summed power readings that each stand for ``minutes``: sum * minutes / 60."""
    return (power_sum.cast("bigint") * minutes).cast("double") / 60.0


def energy_gap(demand_sum: Column, solar_sum: Column) -> Column:
    """Demand energy minus solar energy, as the difference of the two published energies."""
    return energy(demand_sum) - energy(solar_sum)


def coverage_units(solar_sum: Column, demand_sum: Column) -> Column:
    """Solar share of demand in hundredths of a percent, rounded exactly; 0 when demand is not positive."""
    units = round_half_away(solar_sum.cast(_INT) * 10000, demand_sum)
    return F.when(demand_sum > 0, units).otherwise(F.lit(0)).cast("bigint")


def coverage_pct(solar_sum: Column, demand_sum: Column) -> Column:
    """Solar share of demand energy in percent to 2 decimals; 0 when demand is not positive."""
    return F.when(demand_sum > 0, rounded_ratio(solar_sum, demand_sum)).otherwise(F.lit(0.0))


def change_pct(current_sum: Column, previous_sum: Column) -> Column:
    """(current - previous) / previous in percent to 2 decimals; null unless previous > 0."""
    return F.when(previous_sum > 0, rounded_ratio(current_sum - previous_sum, previous_sum))


def price_units(price: Column) -> Column:
    """A price as an integer count of 10^-PRICE_DECIMALS units (its shortest decimal text)."""
    return (price.cast(f"decimal(28,{PRICE_DECIMALS})") * (10**PRICE_DECIMALS)).cast(_INT)


def priced_energy_units(power_sum: Column, price: Column, digits: int, minutes: int = SLOT_MINUTES) -> Column:
    """round(power_sum * minutes / 60 * KWH_PER_UNIT * price, digits), in units of 10^-digits."""
    num = power_sum.cast(_INT) * price_units(price) * (minutes * KWH_PER_UNIT * 10**digits)
    den = F.lit(60 * 10**PRICE_DECIMALS)
    return round_half_away(num, den)


def priced_energy(power_sum: Column, price: Column, digits: int, minutes: int = SLOT_MINUTES) -> Column:
    """Cost or CO2 of an energy figure, rounded to ``digits`` half away from zero, as a double."""
    return units_to_double(priced_energy_units(power_sum, price, digits, minutes), digits)
