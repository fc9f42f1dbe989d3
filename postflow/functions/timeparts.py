"""UTC calendar parts of a timestamp, independent of the session time zone.

Spark renders TIMESTAMP values in ``spark.sql.session.timeZone``; these helpers work on the
underlying instant (microseconds since the epoch), so days, hours and weeks are UTC ones whatever
the session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of ``ts`` as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC clock hour holding ``ts``, as a TIMESTAMP."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC month, as a DATE."""
    return F.trunc(utc_date(ts), "month")


def utc_week_start(ts: Column) -> Column:
    """The Monday of the UTC week (Monday to Sunday), as a DATE."""
    return F.trunc(utc_date(ts), "week")


def utc_weekday(ts: Column) -> Column:
    """ISO weekday of the UTC day: 1 is Monday, 7 is Sunday."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")
