"""Date and time helpers for reading keys.

Readings carry their day as ``yyyy/M/d`` text (padded or not) and their slot start
as ``HH:mm:ss`` text. Everything here is a built-in expression, so it stays inside
whole-stage code generation and does not depend on the session time zone: reading
times are wall-clock times without a zone (``timestamp_ntz``), and conversions to an
instant treat them as UTC by arithmetic rather than by zone rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading dates are year/month/day; 'M' and 'd' accept padded and unpadded forms.
DATE_PATTERN = "yyyy/M/d"
SLOT_MINUTES = 5
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES
SECONDS_PER_DAY = 86400


def parse_reading_date(text: Column) -> Column:
    """DATE of a reading day; a non-null text that is not a real date fails the job."""
    parsed = F.try_to_date(text, DATE_PATTERN)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("impossible reading date: "), text))).otherwise(parsed)


def require_date(parsed: Column, text: Column) -> Column:
    """``parsed``, failing the job where ``text`` is present but did not parse.

    Pass ``parsed`` as a column computed in an earlier projection, so the date is
    parsed once per row rather than once for the check and once for the value.
    """
    return F.when(parsed.isNull() & text.isNotNull(), F.raise_error(F.concat(F.lit("impossible reading date: "), text))).otherwise(parsed)


def try_parse_reading_date(text: Column) -> Column:
    """DATE of a reading day, or null when the text is not a real date."""
    return F.try_to_date(text, DATE_PATTERN)


def day_start(day: Column) -> Column:
    """Midnight of a DATE as ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def hour_of_time(time_text: Column) -> Column:
    return F.substring(time_text, 1, 2).cast("int")


def minute_of_time(time_text: Column) -> Column:
    return F.substring(time_text, 4, 2).cast("int")


def seconds_of_day(time_text: Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text."""
    return hour_of_time(time_text) * 3600 + minute_of_time(time_text) * 60 + F.substring(time_text, 7, 2).cast("int")


def slot_of_day(time_text: Column) -> Column:
    """Index of the 5-minute slot (0 to 287) that an ``HH:mm:ss`` text starts."""
    return F.floor(seconds_of_day(time_text) / (SLOT_MINUTES * 60)).cast("int")


def slot_text(slot: Column) -> Column:
    """``HH:mm:00`` text of a 5-minute slot index."""
    minutes = slot * SLOT_MINUTES
    return F.format_string("%02d:%02d:00", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def at_time_of_day(day: Column, hours: Column, minutes: Column) -> Column:
    """``timestamp_ntz`` of a DATE plus whole hours and minutes."""
    return day_start(day) + F.make_dt_interval(F.lit(0), hours, minutes)


def epoch_seconds_utc(day: Column, second_of_day: Column) -> Column:
    """Seconds since 1970-01-01 of a wall-clock day and time read as UTC."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + second_of_day


def epoch_slot(day: Column, time_text: Column) -> Column:
    """Running 5-minute slot number since 1970-01-01, continuous across midnight."""
    return F.unix_date(day).cast("bigint") * SLOTS_PER_DAY + slot_of_day(time_text)


def week_start(day: Column) -> Column:
    """The Monday on or before a DATE."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """The first day of the month of a DATE."""
    return F.trunc(day, "month")


def utc_wall_clock(instant: Column) -> Column:
    """``timestamp_ntz`` wall-clock time in UTC of a ``timestamp`` instant, by arithmetic."""
    micros = F.unix_micros(instant).cast("decimal(38,0)")
    per_day = F.lit(SECONDS_PER_DAY * 1_000_000).cast("decimal(38,0)")
    days = ((micros - F.pmod(micros, per_day)) / per_day).cast("int")
    rest = (F.pmod(micros, per_day) / 1_000_000).cast("decimal(18,6)")
    return day_start(F.date_from_unix_date(days)) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest)
