"""Whole refreshes against their steps run one by one, and the creation of the raw table."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, made_up_trips
from tripwise import jobs
from tripwise.operators.facts import trip_facts_by_month, trip_facts_from_raw
from tripwise.operators import staging
from tripwise.plans import refresh
from tripwise.schemas import FACT_COLUMNS, RAW_SCHEMA
from tripwise.session import read_table


def test_setup_replaces_a_filled_table_by_an_empty_one(spark, sf0001):
    table = jobs.raw_table_setup(spark, sf0001)
    assert table.isEmpty()
    assert [(f.name, f.dataType, f.nullable) for f in table.schema] == [(f.name, f.dataType, True) for f in RAW_SCHEMA]


def _shuffles(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_facts_by_month_are_the_same_facts_after_one_shuffle(spark, odd_dir):
    raw = read_table(spark, odd_dir, "bike_trips")
    found = trip_facts_by_month(raw, jobs.RUN_NOW)
    assert_same_rows(found, trip_facts_from_raw(raw, jobs.RUN_NOW).toPandas(), FACT_COLUMNS)
    written = found.groupBy(F.trunc("started_at", "month")).count()
    assert _shuffles(found) == 1 and _shuffles(written) == 2


@pytest.mark.parametrize("build", [trip_facts_by_month, trip_facts_from_raw])
def test_tasks_grow_in_number_with_the_trips(spark, monkeypatch, build):
    """The session shuffles into 8 parts; larger tables get more, so that no task has to sort ever more trips."""
    trips = made_up_trips(spark, 600)
    few = build(trips, jobs.RUN_NOW)
    monkeypatch.setattr(staging, "TASK_TRIPS", 20)
    many = build(trips, jobs.RUN_NOW)
    assert few.rdd.getNumPartitions() <= 8 and many.rdd.getNumPartitions() == 30
    assert_same_rows(many, few.toPandas(), FACT_COLUMNS)


@pytest.mark.parametrize("most", [0, 1 << 20])
def test_upserts_and_purges_do_not_depend_on_how_ids_are_joined(spark, sf0001, monkeypatch, most):
    monkeypatch.setattr(refresh, "BROADCAST_IDS", most)
    old, new = (trip_facts_from_raw(read_table(spark, sf0001, t), jobs.RUN_NOW).select("trip_id") for t in ("bike_trips_previous", "bike_trips"))
    ids = lambda rows: sorted(r.trip_id for r in rows.select("trip_id").collect())
    assert ids(jobs.trip_facts_upsert(spark, sf0001)) == ids(old.union(new).distinct())
    assert ids(jobs.withdrawn_trip_purge(spark, sf0001)) == ids(old.subtract(new))
