"""Positions for trips that were reported without one, taken from other trips at the same stations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators._common import timestamp_literal
from tripwise.operators.facts import enrich_trips, is_valid_trip
from tripwise.schemas import NATURAL_KEY, RAW_COLUMNS
from tripwise.session import shared_dir

# So many days of stations are broadcast at most.
BROADCAST_DAYS = 1 << 20
SIDES = {"start": "started_at", "end": "ended_at"}


def position_missing(side: str) -> Column:
    """True if the start or end position lacks a coordinate, or is the point 0, 0 that a device without a fix sends."""
    lat, lon = F.col(f"{side}_station_latitude"), F.col(f"{side}_station_longitude")
    return lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon) | ((lat == 0) & (lon == 0))


def _per_side(trips: DataFrame, *columns: str) -> DataFrame:
    """station_id, the time there and some station columns, for both sides of each trip."""
    sides = [trips.select(F.col(f"{s}_station_id").alias("station_id"), F.col(t).alias("at"), *(F.col(f"{s}_station_{c}").alias(c) for c in columns)) for s, t in SIDES.items()]
    return sides[0].union(sides[1])


def positions_at(reports: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where each ``wanted`` station (station_id, at) was at that time.

    That is its latest report (station_id, at, latitude, longitude) up to then, or else its
    first one after; of reports at one time, the smallest. Reports are put in time order only
    within days that are asked for. Other days count with their first and last report, so a
    busy station's history is never ordered in one task. Stations without a report are left out.
    """
    shared_dir(reports.sparkSession)
    day = F.col("at").cast("date").alias("day")
    # negated, so that the greatest of several reports at one time is the one at the smallest position
    latest = F.struct("at", (-F.col("latitude")).alias("south"), (-F.col("longitude")).alias("west"))
    reports, wanted = reports.select("*", day, latest.alias("report")), wanted.select("station_id", "at", day).distinct()
    asked = wanted.select("station_id", "day", F.lit(True).alias("asked")).distinct()

    # plain times are compared first, which takes no sort; only the reports at each day's first and last time are compared whole
    ends = reports.groupBy("station_id", "day").agg(F.min("at").alias("from"), F.max("at").alias("to")).checkpoint()
    outermost = reports.join(F.broadcast(ends) if ends.count() <= BROADCAST_DAYS else ends, ["station_id", "day"]).where(F.col("at").isin(F.col("from"), F.col("to")))
    days = outermost.groupBy("station_id", "day").agg(F.min(F.struct("at", "latitude", "longitude")).alias("first"), F.max("report").alias("last"))
    station = Window.partitionBy("station_id")
    before = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(asked, ["station_id", "day"], "full").select("station_id", "day", "asked", F.max("last").over(before).alias("earlier"), F.min("first").over(station).alias("opening"))

    same_day = reports.join(asked, ["station_id", "day"], "left_semi").select("station_id", "day", "at", "report", F.lit(False).alias("wanted"))
    events = same_day.unionByName(wanted.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
    upto = Window.partitionBy("station_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("today", F.max("report").over(upto)).where("wanted").join(days.where("asked"), ["station_id", "day"])
    past = F.coalesce("today", "earlier")
    found = found.select("station_id", "at", F.coalesce(-past["south"], "opening.latitude").alias("latitude"), F.coalesce(-past["west"], "opening.longitude").alias("longitude"))
    return found.where("latitude is not null")


def repaired_trips(raw: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """Facts of the trips that have no usable row only because a position is missing, with their stations' known positions.

    Of several rows of such a trip the smallest counts, NULLs last. Trips with a station
    that no sound row ever placed are left out.
    """
    shared_dir(raw.sparkSession)
    misplaced = position_missing("start") | position_missing("end")
    sound, broken = raw.where(is_valid_trip() & ~misplaced), raw.where(is_valid_trip(NATURAL_KEY) & misplaced)
    # few trips are broken: the sound rows are first cut down to those, which takes no shuffle while the keys fit a broadcast
    mended = sound.select(*NATURAL_KEY).join(broken.select(*NATURAL_KEY).distinct(), NATURAL_KEY, "left_semi")
    rest = [c for c in RAW_COLUMNS if c not in NATURAL_KEY]
    smallest = F.min(F.struct(*(x for c in rest for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))).alias("row")
    trips = broken.join(mended, NATURAL_KEY, "left_anti").groupBy(*NATURAL_KEY).agg(smallest)
    trips = trips.select(*NATURAL_KEY, *(f"row.{c}" for c in rest)).checkpoint()

    wanted = [trips.where(position_missing(s)).select(F.col(f"{s}_station_id").alias("station_id"), F.col(t).alias("at")) for s, t in SIDES.items()]
    known = positions_at(_per_side(sound, "latitude", "longitude"), wanted[0].union(wanted[1])).checkpoint()
    for side, time in SIDES.items():
        place = known.select(F.col("station_id").alias(f"{side}_station_id"), F.col("at").alias(time), "latitude", "longitude")
        missing = position_missing(side)
        filled = {f"{side}_station_{c}": F.when(missing, F.col(c)).otherwise(F.col(f"{side}_station_{c}")) for c in ("latitude", "longitude")}
        trips = trips.join(place, [f"{side}_station_id", time], "left").withColumns(filled).drop("latitude", "longitude")
    return enrich_trips(trips.where(is_valid_trip()).withColumn("processed_at", timestamp_literal(now)), now)
