"""Plan shape: shuffles, pruned scans, pushed filters, no Python evaluation."""

import datetime as dt

from tripwise import jobs
from tripwise.plans import loading
from tripwise.session import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_table_has_two_shuffles_and_no_python(spark, sf0001):
    plan = physical(jobs.flagship(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_fact_scan_skips_descriptions_and_pushes_key_filters(spark, sf0001):
    plan = physical(jobs.trip_facts(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan
    assert "IsNotNull(started_at)" in scan


def test_month_count_pushes_the_time_range(spark, sf0001):
    plan = physical(loading.month_delete_count(read_table(spark, sf0001, "bike_trips"), "2025-03"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(started_at" in scan and "LessThan(started_at" in scan


def test_stored_month_count_reads_one_partition(spark, sf0001):
    from pyspark.sql import functions as F

    from tripwise.schemas import PARTITION_COLUMN

    wh, _ = jobs._raw_table_from(spark, sf0001, "plans")
    month = spark.table(wh.raw).where(F.col(PARTITION_COLUMN) == F.lit(dt.date(2025, 3, 1).isoformat()).cast("date"))
    plan = physical(month.groupBy().count())
    assert "PartitionFilters: [isnotnull(start_month" in plan and "2025-03-01" in plan


def test_no_job_plans_a_cross_product(spark, sf0001):
    for job in (jobs.trips_in_progress_hourly, jobs.rolling_7day_trips, jobs.hourly_demand_profile,
                jobs.station_location_drift, jobs.year_over_year_monthly, jobs.month_spine):
        plan = physical(job(spark, sf0001))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__
