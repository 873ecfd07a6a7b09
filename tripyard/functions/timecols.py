"""Wall-clock time helpers for timestamp_ntz columns.

Trip times carry no zone.  Every helper here avoids a cast to a zoned timestamp,
so results do not move with spark.sql.session.timeZone (a DST gap in the session
zone would otherwise shift some pickups by an hour).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(ts: Column | str) -> Column:
    """YYYY-MM of a wall-clock timestamp."""
    ts = _c(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def date_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_c(ts))


def hour_of(ts: Column | str) -> Column:
    return F.hour(_c(ts))


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_c(ts)) + 1


def hour_start(ts: Column | str) -> Column:
    """Start of the wall-clock hour, still timestamp_ntz."""
    return F.window(_c(ts), "1 hour").start


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds (decimal, microsecond precision), zone-free."""
    return (_c(end) - _c(start)).cast("interval second").cast("decimal(20,6)")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 wall-clock, zone-free."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def month_start(month: Column | str) -> Column:
    """First day of a YYYY-MM month string, as a date."""
    return F.to_date(F.concat(_c(month), F.lit("-01")))
