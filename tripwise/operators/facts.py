"""Trip facts: validated staged trips with keys, time features, distance and speed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import (
    day_of_week,
    haversine_km,
    hour_of_day,
    is_weekend,
    month_start,
    route_id,
    speed_kmh,
    surrogate_key,
    time_of_day,
)
from tripwise.operators._common import timestamp_literal
from tripwise.operators.staging import TASK_TRIPS, dedup_trips, spread, staged_by_key
from tripwise.schemas import FACT_COLUMNS, NATURAL_KEY, PARTITION_COLUMN, RAW_COLUMNS

# The raw columns facts are built from: all but the two station descriptions.
FACT_INPUT_COLUMNS = [c for c in RAW_COLUMNS if not c.endswith("_description")]

# The rows of a month are dealt over at least so many parts, so that no task has to hold a whole month.
MONTH_PARTS = 16

REQUIRED_FIELDS = [
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
]


def validation_rules() -> dict[str, Column]:
    """Each rule as a boolean Column that is true when a staged row breaks it."""
    c = F.col
    return {
        "started_at_null": c("started_at").isNull(),
        "ended_at_null": c("ended_at").isNull(),
        "duration_invalid": c("duration").isNull() | (c("duration") < 0),
        "ended_before_started": c("started_at").isNotNull()
        & c("ended_at").isNotNull()
        & (c("ended_at") < c("started_at")),
        "start_station_id_null": c("start_station_id").isNull(),
        "end_station_id_null": c("end_station_id").isNull(),
        "start_coordinates_null": c("start_station_latitude").isNull()
        | c("start_station_longitude").isNull(),
        "end_coordinates_null": c("end_station_latitude").isNull() | c("end_station_longitude").isNull(),
    }


def is_valid_trip(required: list[str] = REQUIRED_FIELDS) -> Column:
    """The required fields present, eight by default, a non-negative duration, and an end not before the start."""
    cond = F.col("duration") >= 0
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond & (F.col("ended_at") >= F.col("started_at"))


def enrich_trips(valid: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """Derive the fact columns from already validated staged rows; a narrow, shuffle-free step."""
    c = F.col
    start = c("started_at")
    distance = haversine_km(
        c("start_station_latitude"),
        c("start_station_longitude"),
        c("end_station_latitude"),
        c("end_station_longitude"),
    )
    enriched = valid.withColumns(
        {
            "trip_id": surrogate_key(start, c("ended_at"), c("start_station_id"), c("end_station_id")),
            "route_id": route_id(c("start_station_id"), c("end_station_id")),
            # duration / 60 rounded half up to one decimal, in exact integer tenths
            "duration_minutes": F.call_function("div", c("duration") + 3, F.lit(6)).cast("double") / 10,
            "hour_of_day": hour_of_day(start),
            "day_of_week": day_of_week(start),
            "is_weekend": is_weekend(start),
            "time_of_day": time_of_day(start),
            "is_round_trip": c("start_station_id") == c("end_station_id"),
            "distance_km": distance,
            "added_at": timestamp_literal(now),
        }
    )
    enriched = enriched.withColumn("avg_speed_kmh", speed_kmh(c("distance_km"), c("duration")))
    return enriched.select(*FACT_COLUMNS)


def trip_facts(staged: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """The fact model over staged trips: one row per valid trip, 23 columns."""
    return enrich_trips(staged.where(is_valid_trip()), now)


def trip_facts_from_raw(raw: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """Facts straight from raw rows, staging only the columns facts use."""
    return trip_facts(staged_by_key(raw, FACT_INPUT_COLUMNS).withColumn("processed_at", timestamp_literal(now)), now)


def month_part(trips: int) -> Column:
    """The part of its month that a trip belongs to; parts grow in number with the table, not in size."""
    return F.pmod(F.xxhash64(*NATURAL_KEY), F.lit(max(MONTH_PARTS, trips // (12 * TASK_TRIPS)))).alias("month_part")


def trip_facts_by_month(raw: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """The facts of :func:`trip_facts_from_raw`, laid out to be written by month.

    The one shuffle that brings copies of a trip together also brings each month's rows into
    few tasks, so that the wider facts need no second one.
    """
    keyed, trips = raw.select(*FACT_INPUT_COLUMNS).dropna(subset=NATURAL_KEY), raw.count()
    placed = spread(keyed.select(month_start(F.col("started_at")).alias(PARTITION_COLUMN), month_part(trips), "*"), trips, [PARTITION_COLUMN, "month_part"])
    kept = dedup_trips(placed, [PARTITION_COLUMN, "month_part", *NATURAL_KEY], placed.columns)
    return trip_facts(kept.withColumn("processed_at", timestamp_literal(now)), now)
