"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# Epoch-ms values outside years 0001..9999 are treated as missing, so a corrupt
# client clock gives NULL instead of failing the job under ANSI arithmetic.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def _valid(ms: Column) -> Column:
    return F.when(ms.between(MIN_MS, MAX_MS), ms)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_valid(ms) / F.lit(DAY_MS)).cast("int"))


def load_date(put_date: Column) -> Column:
    """A ``yyyyMMdd`` load key as a date (NULL if malformed)."""
    return F.to_date(F.try_to_timestamp(put_date, F.lit("yyyyMMdd")))


def ms_text_date(text: Column) -> Column:
    """UTC date of an epoch-ms value stored as text; NULL if not a number."""
    return utc_date(F.when(text.rlike(r"^-?\d+$"), text.try_cast("bigint")))


def text_day(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Date of a ``yyyy-MM-dd HH:mm:ss`` text; invalid values (``0000-00-00``) give NULL."""
    return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))


def text_ms(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds of a UTC date-and-time text; invalid values give NULL."""
    at = F.try_to_timestamp(text, F.lit(fmt))
    seconds = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return F.unix_date(F.to_date(at)).cast("long") * DAY_MS + seconds.cast("long") * 1000


def iso_week(date: Column) -> Column:
    """ISO week-year and week label ``YYYY-Www`` of a date column."""
    thursday = F.date_add(F.date_trunc("week", date).cast("date"), 3)
    return F.concat(F.year(thursday).cast("string"), F.lit("-W"), F.lpad(F.weekofyear(date).cast("string"), 2, "0"))


def utc_hour_start(ms: Column) -> Column:
    """Start of the UTC hour of an epoch-ms value, as a timestamp."""
    return F.timestamp_millis(F.floor(_valid(ms) / F.lit(HOUR_MS)) * F.lit(HOUR_MS))


def utc_day_start(ms: Column) -> Column:
    """Start of the UTC day of an epoch-ms value, as a timestamp."""
    return F.timestamp_millis(F.floor(_valid(ms) / F.lit(DAY_MS)) * F.lit(DAY_MS))
