"""Epoch-second arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Calendar month 1-12 of an epoch-second time read as UTC."""
    return F.month(_utc_date(epoch_seconds)).cast("int")


def utc_year(epoch_seconds: Column) -> Column:
    """Calendar year of an epoch-second time read as UTC."""
    return F.year(_utc_date(epoch_seconds)).cast("int")


def utc_month_start(ts_ntz: Column) -> Column:
    """First day of the calendar month of a time-zone-free timestamp."""
    return F.trunc(F.to_date(ts_ntz), "month")


def whole_days(end_seconds: Column, start_seconds: Column) -> Column:
    """Whole days from start to end, rounded down (negative when end is earlier)."""
    return F.floor((end_seconds - start_seconds) / SECONDS_PER_DAY).cast("bigint")
