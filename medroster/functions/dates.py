"""UTC date and time expressions, independent of the session time zone."""

from datetime import datetime, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_LOCAL_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def utc_midnight(iso_date: str) -> datetime:
    """Return midnight UTC at the start of a yyyy-MM-dd date."""
    return datetime.fromisoformat(iso_date).replace(tzinfo=timezone.utc)


@cache
def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(ts)
    days = (micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return date_from_unix_date(F.round(days).cast("int"))


def utc_month(ts: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd[T ]HH:mm:ss[.ffffff][Z|+HH:MM]`, defaulting to UTC; null if invalid."""
    with_offset = when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")
