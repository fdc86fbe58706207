"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (TIMESTAMP_NTZ) value."""
    c = _col(c)
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    )


def utc_date(instant: Column | str) -> Column:
    """Calendar date in UTC of a TIMESTAMP (instant) column, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall-clock TIMESTAMP_NTZ of an instant, whatever the session zone."""
    micros = F.unix_micros(_col(instant))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
    rem = micros - days * F.lit(MICROS_PER_DAY)
    hours = F.floor(rem / F.lit(3_600_000_000)).cast("int")
    minutes = F.floor((rem % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    micros_in_minute = (rem % F.lit(60_000_000)).cast("decimal(18,0)")
    secs = (micros_in_minute / F.lit(1_000_000)).cast("decimal(18,6)")
    d = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hours, minutes, secs)


def utc_text(instant: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC text, whatever the session zone."""
    return F.date_format(utc_wall_clock(instant), fmt)


def monday_of_week(d: Column | str) -> Column:
    """The Monday on or before date ``d``."""
    d = F.to_date(_col(d))
    # dayofweek: 1 = Sunday ... 7 = Saturday; shift to 0 = Monday ... 6 = Sunday
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_weekday(c: Column | str) -> Column:
    """ISO day of week: 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(_col(c)) + 5) % 7 + 1).cast("int")


def instant_from_text(text: Column | str) -> Column:
    """An ISO-8601 text as an instant; text without a zone is read as UTC, whatever the
    session zone. Unparseable text gives null."""
    t = F.trim(_col(text))
    zoned = t.rlike(r"(?i)(z|[+-]\d\d(:?\d\d)?)$")
    return F.try_to_timestamp(F.when(zoned, t).otherwise(F.concat(t, F.lit("Z"))))
