"""Time expressions that do not depend on the session time zone.

All instants are UTC. Calendar fields are computed from epoch microseconds so
that a session configured for another zone still gets UTC days and months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time text: date, 'T' or blank, time with optional fraction,
# then 'Z', a numeric offset, or nothing (read as UTC).
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_instant(text: Column) -> Column:
    """ISO date-time text to a timestamp; zone-less text is UTC and seconds may be missing; anything else is null."""
    text = F.regexp_replace(F.upper(text), r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), F.try_to_timestamp(zoned))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def daily_timestamp(date_text: Column) -> Column:
    """ISO yyyy-MM-dd text to midnight UTC, null when it does not parse."""
    day = F.try_to_date(date_text, "yyyy-MM-dd")
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def epoch_slice(ts: Column, slice_seconds: int) -> Column:
    """Index of the fixed-width time slice holding an instant (monotone in time)."""
    return F.floor(F.unix_micros(ts) / F.lit(slice_seconds * 1_000_000)).cast("long")


def slice_column(ts: Column, slice_seconds: int, name: str = "slice") -> Column:
    """The slice index as a named column that records its width in the column metadata."""
    return epoch_slice(ts, slice_seconds).alias(name, metadata={"slice_seconds": slice_seconds})
