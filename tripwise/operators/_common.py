"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: str | dt.datetime | None) -> Column:
    """A session-zone timestamp for an audit column; the current time when value is None."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def parse_date(value: str | dt.date) -> dt.date:
    """Accept 'YYYY-MM', 'YYYY-MM-DD' or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text[:10])


def first_of_month(value: str | dt.date) -> dt.date:
    return parse_date(value).replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
