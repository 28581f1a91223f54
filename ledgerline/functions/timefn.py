"""Time columns that do not depend on the session time zone.

Instants are ``timestamp`` columns; local days are computed from epoch
microseconds and the zone's offset, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
WALL_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def hour_start(ts: Column) -> Column:
    """The UTC hour an instant falls in."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def local_date(ts: Column, zone: str) -> Column:
    """The calendar date of an instant on the wall clock of ``zone``."""
    wall = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(wall / MICROS_PER_DAY).cast("int"))


def local_midnight(day: Column, zone: str) -> Column:
    """The instant of midnight of a local date in ``zone``."""
    wall = F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)
    return F.to_utc_timestamp(wall, zone)


def local_day_start(ts: Column, zone: str) -> Column:
    """The instant of local midnight of the day an instant falls in."""
    return local_midnight(local_date(ts, zone), zone)


def parse_wall_clock(text: Column, zone: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on the wall clock of ``zone`` as an instant.

    Null when the text does not have that shape or names no valid time.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    def part(start: int, n: int) -> Column:
        return F.substring(text, start, n).cast("int")

    made = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2),
                                part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)"),
                                zone_col)
    return F.when(text.rlike(WALL_CLOCK), made)


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with milliseconds and ``Z``."""
    us = F.unix_micros(ts)
    day = F.floor(us / MICROS_PER_DAY)
    rem = us - day * MICROS_PER_DAY

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        two(F.floor(rem / MICROS_PER_HOUR)), F.lit(":"),
        two(F.floor(rem / 60_000_000) % 60), F.lit(":"),
        two(F.floor(rem / 1_000_000) % 60), F.lit("."),
        F.lpad((F.floor(rem / 1000) % 1000).cast("string"), 3, "0"), F.lit("Z"))
