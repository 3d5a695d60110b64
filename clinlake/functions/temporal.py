"""Typing of FHIR date and instant text. Bad text gives NULL, never an error,
whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY', 'YYYY-M[M]' or 'YYYY-M[M]-D[D]', optionally followed by 'T' or a
# space and any further text.
_LEADING_DATE = r"^([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[T ][\s\S]*)?$"


def leading_date(text: Column) -> Column:
    """Date from the leading date part of ``text`` as written, ignoring any
    time and offset; a bare year or month gives the first day of it."""
    head = F.regexp_extract(text, _LEADING_DATE, 1)
    return F.when(head != "", head.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Instant from ISO date-time text: honours ``Z`` or ``±hh:mm``, reads
    text without an offset as UTC and a bare date as midnight UTC. Text that
    doesn't begin with a year, such as a bare time of day, gives NULL."""
    return F.when(text.rlike(r"^\s*[0-9]{4}(?:-|\s*$)"), F.try_to_timestamp(text))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC (the session zone is pinned)."""
    return F.to_date(instant)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in whole seconds, each instant truncated to its second,
    divided by 60; NULL when either is NULL, negative when end < start."""
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / F.lit(60.0)


def age_in_years(birth: Column, as_of: Column) -> Column:
    """Completed years at ``as_of``. A 29 February birthday is reached on
    28 February in common years; future births give negative ages."""
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth))
        & (F.dayofmonth(as_of) < F.dayofmonth(birth))
        & (as_of != F.last_day(as_of))
    )
    years = F.year(as_of) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
    return years.cast("bigint")
