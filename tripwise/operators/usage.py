"""Trip usage classes shared by route, station and calendar measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwise.functions import half_up_div, tenths_to_double


def commuter_trip() -> Column:
    """A weekday trip in the morning or evening."""
    return ~F.col("is_weekend") & F.col("time_of_day").isin("morning", "evening")


def leisure_trip() -> Column:
    """A weekend trip, or any trip in the afternoon. Weekday nights are neither."""
    return F.col("is_weekend") | (F.col("time_of_day") == "afternoon")


def minutes_tenths() -> Column:
    """duration_minutes as a whole number of tenths."""
    return F.round(F.col("duration_minutes") * 10).cast("long")


def speed_tenths() -> Column:
    return F.round(F.col("avg_speed_kmh") * 10).cast("long")


def mean_of_tenths(total_tenths: Column, count: Column) -> Column:
    """Mean of one-decimal values, rounded half up to one decimal; NULL on a zero count."""
    return tenths_to_double(half_up_div(total_tenths, count))


def share_pct(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to one decimal; NULL on a zero total."""
    return tenths_to_double(half_up_div(part.cast("long") * 1000, total))


def dominant_type(commuter: Column, leisure: Column) -> Column:
    return F.when(commuter > leisure, "commuter").when(leisure > commuter, "leisure").otherwise("mixed")
