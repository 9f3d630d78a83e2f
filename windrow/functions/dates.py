"""Date and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null unless exactly that form and a real day."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_utc_seconds(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (UTC) as a timestamp, null when unreadable."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def format_utc_seconds(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session zone, fractions dropped."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def day_of(ts: Column) -> Column:
    """Calendar day of a timestamp (UTC when the session zone is UTC)."""
    return F.to_date(ts)
