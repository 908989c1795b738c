"""Trips without a position get that of their station."""

import datetime as dt
import math
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripwise import jobs
from tripwise.operators.facts import is_valid_trip
from tripwise.operators.positions import position_missing, positions_at, repaired_trips
from tripwise.schemas import NATURAL_KEY, RAW_COLUMNS, RAW_SCHEMA

KEY = [RAW_COLUMNS.index(c) for c in NATURAL_KEY]
POSITIONS = ((6, 7), (11, 12))


def missing(lat, lon):
    return lat is None or lon is None or math.isnan(lat) or math.isnan(lon) or lat == lon == 0


def brute_force(rows):
    """Natural key and both positions of every repaired trip, one row at a time."""
    sound, broken, reports = set(), {}, defaultdict(list)
    for row in rows:
        start, end, duration, origin, target = row[0], row[1], row[2], row[3], row[8]
        if None in (start, end, duration, origin, target) or duration < 0 or end < start:
            continue
        key = tuple(row[i] for i in KEY)
        if any(missing(row[a], row[b]) for a, b in POSITIONS):
            broken.setdefault(key, []).append(row)
        else:
            sound.add(key)
            reports[origin].append((start, row[6], row[7]))
            reports[target].append((end, row[11], row[12]))
    for station in reports:
        reports[station].sort()
    found = []
    for key, copies in broken.items():
        row = min(copies, key=lambda r: [(v is None, isinstance(v, float) and math.isnan(v), 0 if v is None or v != v else v) for v in r])
        places = []
        for (a, b), station, at in zip(POSITIONS, key[2:], key[:2]):
            place = row[a], row[b]
            if missing(*place):
                known = reports[station]
                upto = bisect_right(known, at, key=lambda r: r[0])
                time = known[upto - 1][0] if upto else known[0][0] if known else None
                place = next((r[1:] for r in known if r[0] == time), None)
            places.append(place)
        if key not in sound and None not in places:
            found.append((*key, *places[0], *places[1]))
    return sorted(found)


COLUMNS = [*NATURAL_KEY, *(f"{s}_station_{c}" for s in ("start", "end") for c in ("latitude", "longitude"))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_equal_a_search_row_by_row(spark, data_dir, folder):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/{folder}/bike_trips.parquet")
    want = brute_force(map(tuple, raw.collect()))
    found = jobs.position_repair(spark, f"{data_dir}/{folder}")
    assert want and sorted(map(tuple, found.select(*COLUMNS).collect())) == want
    assert found.count() == found.select("trip_id").distinct().count()


def test_the_latest_report_counts_then_the_first_later_one(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    reports = [(1, at(2, 8), 60.0, 10.0), (1, at(2, 8), 59.0, 11.0), (1, at(2, 8), 59.0, 10.5), (1, at(4, 9), 61.0, 12.0), (1, at(4, 12), 62.0, 13.0)]
    asked = {at(1, 0): 59.0, at(2, 7): 59.0, at(2, 8): 59.0, at(3, 0): 59.0, at(4, 8): 59.0, at(4, 9): 61.0, at(4, 11): 61.0, at(9, 0): 62.0}
    wanted = spark.createDataFrame([(s, t) for s in (1, 2) for t in asked], "station_id long, at timestamp_ntz")
    found = positions_at(spark.createDataFrame(reports, "station_id long, at timestamp_ntz, latitude double, longitude double"), wanted).collect()
    assert {r["at"]: r["latitude"] for r in found} == asked and len(found) == len(asked)
    assert {r["longitude"] for r in found if r["latitude"] == 59.0} == {10.5}


def test_the_repaired_trips_replace_the_reported_ones(spark, odd_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{odd_dir}/bike_trips.parquet")
    facts = repaired_trips(raw, jobs.RUN_NOW)
    assert facts.where(position_missing("start") | position_missing("end") | ~is_valid_trip() | F.col("distance_km").isNull()).count() == 0
    assert repaired_trips(raw.limit(0)).count() == 0
