"""Calendar and clock features of a zone-less start time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """1 = Sunday through 7 = Saturday."""
    return F.dayofweek(ts)


def is_weekend(ts: Column) -> Column:
    return F.dayofweek(ts).isin(1, 7)


def time_of_day(ts: Column) -> Column:
    """Hours 6-9 morning, 10-16 afternoon, 17-21 evening, otherwise night; bounds included."""
    hour = F.hour(ts)
    return (
        F.when(hour.between(6, 9), "morning")
        .when(hour.between(10, 16), "afternoon")
        .when(hour.between(17, 21), "evening")
        .otherwise("night")
    )


def season(ts: Column) -> Column:
    """Meteorological season of the start month: Dec-Feb winter, Mar-May spring, and so on."""
    month = F.month(ts)
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .when(month.isin(9, 10, 11), "autumn")
    )


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(ts.cast("date"), "month")
