"""Hand-checked trips: thresholds, direction, renames and rounding."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripwise.operators.facts import trip_facts
from tripwise.operators.staging import staged_trips
from tripwise.schemas import RAW_SCHEMA

NOW = "2025-07-10 06:00:00"
STATIONS = {9: ("A", 59.90), 10: ("B", 59.91), 11: ("C", 59.9005)}

# (start, seconds, from, to); row 2 copies row 1 and row 10 names its start station A2
GOLDEN = [
    ("2024-01-08 06:00:00", 600, 9, 10),
    ("2024-01-08 06:00:00", 600, 9, 10),
    ("2024-04-09 16:59:59", 69, 9, 10),
    ("2024-07-13 17:00:00", 60, 9, 10),
    ("2024-10-09 22:00:00", 61, 9, 10),
    ("2024-12-01 05:59:59", 300, 10, 9),
    ("2024-02-29 09:59:59", 0, 9, 9),
    ("2024-05-31 21:59:59", 7500, 9, 11),
    ("2024-09-02 10:00:00", 120, 9, 11),
    ("2024-11-05 23:00:00", 600, 9, 10),
]


def golden_raw(spark, rows=GOLDEN, renamed_last=True):
    out = []
    for i, (start, seconds, a, b) in enumerate(rows):
        s = dt.datetime.fromisoformat(start)
        name_a = "A2" if renamed_last and i == len(rows) - 1 else STATIONS[a][0]
        out.append(
            (s, s + dt.timedelta(seconds=seconds), seconds, a, name_a, None, STATIONS[a][1], 10.70,
             b, STATIONS[b][0], None, STATIONS[b][1], 10.70)
        )
    return spark.createDataFrame(out, RAW_SCHEMA)


def test_golden_facts(spark):
    facts = trip_facts(staged_trips(golden_raw(spark), NOW), NOW)
    rows = facts.orderBy("started_at", "start_station_name").collect()
    assert len(rows) == 9
    by_start = {(r.started_at, r.start_station_id): r for r in rows}
    first = by_start[(dt.datetime(2024, 1, 8, 6), 9)]
    assert first.trip_id == "c6150eb4e9d0c73b76847af4fa6ef984"
    assert first.route_id == "9-10"
    expected = {
        "2024-01-08 06:00:00": (10.0, 2, False, "morning", 1.111949, 6.7),
        "2024-04-09 16:59:59": (1.2, 3, False, "afternoon", 1.111949, 58.0),
        "2024-07-13 17:00:00": (1.0, 7, True, "evening", 1.111949, None),
        "2024-10-09 22:00:00": (1.0, 4, False, "night", 1.111949, 65.6),
        "2024-12-01 05:59:59": (5.0, 1, True, "night", 1.111949, 13.3),
        "2024-02-29 09:59:59": (0.0, 5, False, "morning", 0.0, None),
        "2024-05-31 21:59:59": (125.0, 6, False, "evening", 0.055597, None),
        "2024-09-02 10:00:00": (2.0, 2, False, "afternoon", 0.055597, None),
        "2024-11-05 23:00:00": (10.0, 3, False, "night", 1.111949, 6.7),
    }
    for r in rows:
        minutes, day, weekend, part, km, speed = expected[str(r.started_at)]
        assert r.duration_minutes == minutes
        assert r.day_of_week == day and r.is_weekend == weekend and r.time_of_day == part
        assert round(r.distance_km, 6) == km
        assert r.avg_speed_kmh == speed
        assert r.processed_at == r.added_at == dt.datetime(2025, 7, 10, 6, 0)


def test_day_week_and_season_parts_sum_to_total(spark, sf0001):
    from tripwise import jobs

    for r in jobs.route_kpis(spark, sf0001).collect():
        t = r.total_trips
        assert r.morning_trips + r.afternoon_trips + r.evening_trips + r.night_trips == t
        assert r.weekday_trips + r.weekend_trips == t
        assert r.winter_trips + r.spring_trips + r.summer_trips + r.autumn_trips == t
        assert r.commuter_trips + r.leisure_trips <= t


def test_staging_keeps_whole_rows_and_is_partitioning_independent(spark, sf0001):
    from tripwise.schemas import RAW_COLUMNS
    from tripwise.session import read_table

    raw = read_table(spark, sf0001, "bike_trips")
    staged = staged_trips(raw, NOW).select(*RAW_COLUMNS)
    assert staged.subtract(raw).count() == 0
    assert staged.count() == raw.select("started_at", "ended_at", "start_station_id", "end_station_id").distinct().count()
    shuffled = staged_trips(raw.repartition(3), NOW).select(*RAW_COLUMNS)
    assert shuffled.exceptAll(staged).count() == 0 and staged.exceptAll(shuffled).count() == 0


@pytest.mark.parametrize("table", ["bike_trips", "bike_trips_previous"])
def test_trip_ids_unique(spark, sf0001, table):
    from tripwise import jobs

    f = jobs._facts(spark, sf0001, table)
    assert f.count() == f.select("trip_id").distinct().count()


def test_facts_and_row_types(spark):
    facts = trip_facts(staged_trips(golden_raw(spark), NOW), NOW)
    types = dict(facts.dtypes)
    assert types["started_at"] == "timestamp_ntz" and types["processed_at"] == "timestamp"
    assert types["hour_of_day"] == "int" and types["day_of_week"] == "int" and types["duration"] == "bigint"
    assert isinstance(facts.first(), Row)


def test_trips_with_a_whole_key_are_shuffled_before_they_are_sorted(spark, sf0001):
    from tripwise import jobs

    plan = jobs._facts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("SortAggregate")


def test_staging_keeps_one_row_of_each_incomplete_key(spark):
    a = golden_raw(spark).limit(1)
    nameless = a.withColumn("ended_at", F.lit(None).cast("timestamp_ntz"))
    staged = staged_trips(reduce(DataFrame.union, [a, a, nameless, nameless, nameless.withColumn("started_at", F.col("ended_at"))]), NOW)
    assert staged.count() == 3 and staged.where("ended_at is null").count() == 2
