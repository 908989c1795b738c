"""Generic checks and starter models on small inputs with known violations."""

import datetime as dt

import pytest

from tripwise import jobs
from tripwise.operators import examples, quality
from tripwise.operators.facts import trip_facts, trip_facts_from_raw
from tripwise.operators.staging import staged_trips
from tripwise.schemas import RAW_SCHEMA
from tripwise.session import read_table

NOW = "2025-07-10 06:00:00"


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id int")


def test_first_example_rows(spark):
    first = ids(spark, [1, None])
    assert quality.check_unique(first, "id").count() == 0
    assert quality.check_not_null(first, "id").count() == 1


def test_second_example_passes(spark):
    second = examples.second_example(ids(spark, [1, None]))
    assert [r.id for r in second.collect()] == [1]
    results = {(r.model, r.test): (r.failures, r.passed) for r in examples.model_test_results({"m": second}).collect()}
    assert results == {("m", "unique"): (0, True), ("m", "not_null"): (0, True)}


def test_repeated_keys(spark):
    df = ids(spark, [1, 1, None, None])
    assert [(r.value, r.n) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    assert quality.check_not_null(df, "id").count() == 2


def test_quality_report_always_five_rows(spark):
    from tripwise.schemas import RAW_SCHEMA

    empty = spark.createDataFrame([], RAW_SCHEMA)
    rows = quality.trip_quality_report(empty).collect()
    assert len(rows) == 5 and all(r.failures == 0 and r.passed for r in rows)


def test_breakdown_any_equals_dropped_rows(spark, sf001):
    breakdown = {r.rule: r.failing for r in jobs.invalid_trip_breakdown(spark, sf001).collect()}
    staged = staged_trips(read_table(spark, sf001, "bike_trips"), NOW)
    assert len(breakdown) == 9
    assert breakdown["any"] == staged.count() - trip_facts(staged, NOW).count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_change_capture_lists_every_difference(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    old, new = (
        {r.trip_id: tuple(r) for r in trip_facts_from_raw(read_table(spark, folder, table), NOW).drop("processed_at", "added_at").collect()}
        for table in ("bike_trips_previous", "bike_trips")
    )
    want = [(i, "added") for i in new.keys() - old.keys()] + [(i, "withdrawn") for i in old.keys() - new.keys()]
    want += [(i, "changed") for i in old.keys() & new.keys() if old[i] != new[i]]
    assert {kind for _, kind in want} == {"added", "withdrawn", "changed"}
    assert sorted(map(tuple, jobs.trip_change_capture(spark, folder).collect())) == sorted(want)


def test_no_description_is_shuffled_to_find_duplicates(spark):
    row = (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 60, 1, "a", None, 1.0, 2.0, 2, "b", "x", 1.0, 2.0)
    moved = row[:5] + ("x",) + row[6:10] + (None,) + row[11:]  # the same text in another column
    found = quality.natural_key_duplicates(spark.createDataFrame([row, row, moved], RAW_SCHEMA))
    assert [(r.row_count, r.variants) for r in found.collect()] == [(3, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("description" in line for line in plan.splitlines() if "Aggregate" in line)
