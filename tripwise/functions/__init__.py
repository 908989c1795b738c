"""Column-level functions: each takes and returns pyspark Columns, so they stay inside codegen."""

from tripwise.functions.geo import haversine_km, speed_kmh
from tripwise.functions.keys import route_id, row_digest, surrogate_key, timestamp_text
from tripwise.functions.rounding import half_up_div, half_up_tenths, tenths_to_double
from tripwise.functions.timeparts import (
    day_of_week,
    hour_of_day,
    is_weekend,
    month_start,
    season,
    time_of_day,
)

__all__ = [
    "day_of_week",
    "half_up_div",
    "half_up_tenths",
    "haversine_km",
    "hour_of_day",
    "is_weekend",
    "month_start",
    "route_id",
    "row_digest",
    "season",
    "speed_kmh",
    "surrogate_key",
    "tenths_to_double",
    "time_of_day",
    "timestamp_text",
]
