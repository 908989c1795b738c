"""Exact half-up rounding on integers.

Means of one-decimal values and percentages often land exactly on a half, where
binary doubles round either way. Working in whole tenths (or hundredths) with
integer division keeps the result exact at any row count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_div(num: Column, den: Column) -> Column:
    """round(num / den) with halves up, for num >= 0 and den > 0; NULL when den is 0 or NULL."""
    den = F.nullif(den.cast("long"), F.lit(0))
    return F.call_function("div", num.cast("long") * 2 + den, den * 2)


def half_up_tenths(num: Column, den: Column, scale: int = 1) -> Column:
    """num / den * scale, rounded half up to a whole number (sign-aware, halves away from zero)."""
    numer = num.cast("long") * scale
    den = F.nullif(den.cast("long"), F.lit(0))
    magnitude = F.call_function("div", F.abs(numer) * 2 + F.abs(den), F.abs(den) * 2)
    negative = (numer < 0) != (den < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def tenths_to_double(tenths: Column, per_unit: int = 10) -> Column:
    """Turn a whole count of tenths (or hundredths) back into a double."""
    return tenths.cast("double") / per_unit
