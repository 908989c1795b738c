"""Batch jobs over a folder of input tables, one function per job.

Each job takes a SparkSession and the folder that holds the tables
(``bike_trips``, ``bike_trips_previous``, ``trip_csv_lines``, one Parquet file or
folder each) and returns a DataFrame. Jobs that write (the loads, the upsert, the
refreshes) create their own database and work folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.

The run clock is pinned: these jobs run as of the landing snapshot of
2025-07-10, with 06:00 that day as the processing time stamped on staged rows and
facts, so that a rerun reproduces its output exactly. Pass other values to the
operators in ``tripwise.operators`` and ``tripwise.plans`` for other runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import calendar, demand, examples, facts, graph, quality, quantiles, routes, stations
from tripwise.operators.staging import staged_trips as build_staged_trips
from tripwise.plans import loading, refresh
from tripwise.schemas import RAW_COLUMNS
from tripwise.session import new_database_name, new_work_dir, read_table, shared_dir
from tripwise.sources import landing, tables

# The as-of date and processing time of a run over the landing snapshot.
RUN_TODAY = dt.date(2025, 7, 10)
RUN_NOW = "2025-07-10 06:00:00"
# The processing time of the routine run one day before.
EARLIER_RUN_NOW = "2025-07-09 06:00:00"
# The processing time of the earlier run that built bike_trips_previous's facts.
PREVIOUS_RUN_NOW = "2025-03-02 00:00:00"
# The month a single-month reload, ingest or delete count works on.
RELOAD_MONTH = dt.date(2025, 3, 1)
# Window of the month spine and file availability.
SPINE_START, SPINE_END = "2023-01-01", "2025-07-10"
# Window of the daily and hourly calendar jobs.
CALENDAR_START, CALENDAR_END = "2023-01-01", "2025-04-30"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bike_trips")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_lines")


def _staged(spark: SparkSession, tables_dir: str, now: str = RUN_NOW) -> DataFrame:
    return build_staged_trips(_raw(spark, tables_dir), now)


def _facts(spark: SparkSession, tables_dir: str, table: str = "bike_trips", now: str = RUN_NOW) -> DataFrame:
    return facts.trip_facts_from_raw(read_table(spark, tables_dir, table), now)


def _facts_by_month(spark: SparkSession, tables_dir: str, table: str = "bike_trips", now: str = RUN_NOW) -> DataFrame:
    """The same facts, laid out to be written."""
    return facts.trip_facts_by_month(read_table(spark, tables_dir, table), now)


def _route_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_kpis(_facts(spark, tables_dir))


def _warehouse(spark: SparkSession, purpose: str) -> tuple[refresh.Warehouse, str]:
    """A fresh database and work folder for one run of a writing job."""
    work_dir = new_work_dir(spark, purpose)
    wh = refresh.Warehouse(new_database_name(purpose))
    tables.create_database(spark, wh.database, f"{work_dir}/warehouse")
    return wh, work_dir


def _raw_table_from(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[refresh.Warehouse, str]:
    """A new raw table holding the given bike_trips rows, partitioned by start month."""
    wh, work_dir = _warehouse(spark, purpose)
    tables.create_raw_table(spark, wh.raw)
    tables.append_rows(_raw(spark, tables_dir), wh.raw, RAW_COLUMNS, in_place=True)
    return wh, work_dir


# ---- planning and loading -------------------------------------------------------------


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.month_spine(spark, _raw(spark, tables_dir), SPINE_START, SPINE_END)


def month_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.month_availability(spark, _lines(spark, tables_dir), SPINE_START, SPINE_END)


def high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.high_watermark(_raw(spark, tables_dir))


def next_load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.next_load_month(spark, _raw(spark, tables_dir), _lines(spark, tables_dir), RUN_TODAY)


def month_delete_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.month_delete_count(_raw(spark, tables_dir), RELOAD_MONTH)


def month_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = landing.month_lines(_lines(spark, tables_dir), RELOAD_MONTH)
    return landing.accepted_records(landing.parse_landing(lines))


def csv_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of the month's files, written to a quarantine table and read back."""
    wh, work_dir = _warehouse(spark, "quarantine")
    lines = landing.month_lines(_lines(spark, tables_dir), RELOAD_MONTH)
    rejected = landing.rejected_records(landing.parse_landing(lines))
    rejected.write.mode("overwrite").format("parquet").saveAsTable(f"`{wh.database}`.landing_quarantine")
    return spark.table(f"`{wh.database}`.landing_quarantine")


def late_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.late_rows_audit(_lines(spark, tables_dir))


def raw_table_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the namespace and the raw table over an existing one holding bike_trips; returns it read back."""
    wh, _ = _raw_table_from(spark, tables_dir, "setup")
    return tables.create_raw_table(spark, wh.raw)


def month_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, work_dir = _raw_table_from(spark, tables_dir, "reload")
    loading.run_months(spark, wh.raw, _lines(spark, tables_dir), [RELOAD_MONTH], work_dir)
    return tables.read_raw(spark, wh.raw)


def _backfilled(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[refresh.Warehouse, DataFrame]:
    wh, work_dir = _raw_table_from(spark, tables_dir, purpose)
    report = loading.backfill(spark, wh.raw, _lines(spark, tables_dir), work_dir, RUN_TODAY)
    return wh, report


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _backfilled(spark, tables_dir, "backfill")
    return tables.read_raw(spark, wh.raw)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = _backfilled(spark, tables_dir, "backfill")
    return report


def backfill_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A backfill stopped after its first two loaded months, then started again with the same folder."""
    wh, work_dir = _raw_table_from(spark, tables_dir, "restart")
    lines = _lines(spark, tables_dir)
    months = loading.backfill_months(loading.BACKFILL_START, RUN_TODAY)
    loading.run_months(spark, wh.raw, lines, months, work_dir, max_loads=2)
    loading.run_months(spark, wh.raw, lines, months, work_dir)
    return tables.read_raw(spark, wh.raw)


def incremental_monthly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, work_dir = _raw_table_from(spark, tables_dir, "incremental")
    loading.incremental_load(spark, wh.raw, _lines(spark, tables_dir), work_dir, RUN_TODAY)
    return tables.read_raw(spark, wh.raw)


def incomplete_months_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload only the months whose landing files hold trips that the raw table lacks."""
    wh, work_dir = _raw_table_from(spark, tables_dir, "repair")
    loading.repair_months(spark, wh.raw, _lines(spark, tables_dir), work_dir, RUN_TODAY)
    return tables.read_raw(spark, wh.raw)


# ---- models ----------------------------------------------------------------------------


def staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips published as a view."""
    view = new_database_name("staged_trips")
    _staged(spark, tables_dir).createOrReplaceTempView(view)
    return spark.table(view)


def trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir)


def trip_facts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1 creates the fact table from the earlier snapshot; run 2 merges the current one."""
    wh = _upserted(spark, tables_dir, "upsert", _facts_by_month(spark, tables_dir))
    return spark.table(wh.facts).drop("start_month")


def route_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route table, rebuilt in full and read back."""
    wh, _ = _warehouse(spark, "routes")
    _route_table(spark, tables_dir).write.mode("overwrite").format("parquet").saveAsTable(wh.routes)
    return spark.table(wh.routes)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, work_dir = _raw_table_from(spark, tables_dir, "refresh")
    routes_df, _ = refresh.end_to_end_refresh(spark, wh, _lines(spark, tables_dir), work_dir, RUN_TODAY, RUN_NOW)
    return routes_df


def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, work_dir = _raw_table_from(spark, tables_dir, "monthly")
    routes_df, _ = refresh.monthly_refresh(spark, wh, _lines(spark, tables_dir), work_dir, RUN_TODAY, RUN_NOW)
    return routes_df


def changed_months_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts after a routine load that refreshed only the months it changed; the others keep the earlier run's times."""
    wh, work_dir = _raw_table_from(spark, tables_dir, "changed")
    refresh.upsert_facts(spark, wh.facts, _facts_by_month(spark, tables_dir, now=EARLIER_RUN_NOW), together=True)
    facts_df, _ = refresh.refresh_changed_months(spark, wh, _lines(spark, tables_dir), work_dir, RUN_TODAY, RUN_NOW)
    return facts_df


def _upserted(spark: SparkSession, tables_dir: str, purpose: str, current: DataFrame) -> refresh.Warehouse:
    """A fact table made from the earlier snapshot, then merged with the current facts."""
    wh, _ = _warehouse(spark, purpose)
    refresh.upsert_facts(spark, wh.facts, _facts_by_month(spark, tables_dir, "bike_trips_previous", PREVIOUS_RUN_NOW), together=True)
    refresh.upsert_facts(spark, wh.facts, current, together=True)
    return wh


def withdrawn_trip_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of trips that the fact table still held although the provider has withdrawn them."""
    with refresh.computed_once(_facts_by_month(spark, tables_dir)) as current:
        return refresh.purge_withdrawn(spark, _upserted(spark, tables_dir, "purge", current), current)


def position_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that got their stations' known positions, in a fact table that held the trips as reported."""
    wh, _ = _warehouse(spark, "positions")
    refresh.upsert_facts(spark, wh.facts, _facts_by_month(spark, tables_dir), together=True)
    return refresh.repair_positions(spark, wh, _raw(spark, tables_dir), RUN_NOW)


def trip_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the trip facts over the earlier and the current run."""
    wh, _ = _warehouse(spark, "history")
    refresh.record_history(spark, wh.history, _facts(spark, tables_dir, "bike_trips_previous", PREVIOUS_RUN_NOW), PREVIOUS_RUN_NOW)
    return refresh.record_history(spark, wh.history, _facts(spark, tables_dir), RUN_NOW)


# ---- checks and audits -------------------------------------------------------------------


def column_not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_raw(spark, tables_dir), "start_station_id")


def column_unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_route_table(spark, tables_dir), "route_id")


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_quality_report(_raw(spark, tables_dir))


def natural_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.natural_key_duplicates(_raw(spark, tables_dir))


def invalid_trip_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules look at no description, so the trips are staged without them."""
    return quality.invalid_trip_breakdown(build_staged_trips(_raw(spark, tables_dir), RUN_NOW, facts.FACT_INPUT_COLUMNS))


def raw_to_facts_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_to_facts_reconciliation(_raw(spark, tables_dir))


def duration_clock_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_clock_mismatch(_facts(spark, tables_dir))


def trip_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = _facts(spark, tables_dir, "bike_trips_previous", PREVIOUS_RUN_NOW)
    return quality.trip_change_capture(old, _facts(spark, tables_dir))


def example_first_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first starter model, written as a table and read back."""
    wh, _ = _warehouse(spark, "examples")
    examples.first_example(_raw(spark, tables_dir)).write.mode("overwrite").format("parquet").saveAsTable(
        f"`{wh.database}`.first_example"
    )
    return spark.table(f"`{wh.database}`.first_example")


def example_second_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second starter model, published as a view over the first."""
    view = new_database_name("second_example")
    examples.second_example(examples.first_example(_raw(spark, tables_dir))).createOrReplaceTempView(view)
    return spark.table(view)


def example_model_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = examples.first_example(_raw(spark, tables_dir))
    return examples.model_test_results(
        {"first_example": first, "second_example": examples.second_example(first)}
    )


# ---- routes ------------------------------------------------------------------------------


def route_kpis_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_kpis_by_month(_facts(spark, tables_dir))


def undirected_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.undirected_route_totals(_facts(spark, tables_dir))


def busiest_routes_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.busiest_routes(_facts(spark, tables_dir), 20)


def route_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_type_summary(_route_table(spark, tables_dir))


def route_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.route_duration_percentiles(_facts(spark, tables_dir))


def route_duration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.route_duration_outliers(_facts(spark, tables_dir))


def route_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_retention(_facts(spark, tables_dir), CALENDAR_START, CALENDAR_END)


def approx_route_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.approx_route_duration_quantiles(_facts(spark, tables_dir))


def approx_distinct_routes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.approx_distinct_routes_daily(_facts(spark, tables_dir))


# ---- stations ----------------------------------------------------------------------------


def station_departures_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_departures_arrivals(_facts(spark, tables_dir))


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_daily_net_flow(_facts(spark, tables_dir))


def station_rebalancing_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_rebalancing_needs(_facts(spark, tables_dir), CALENDAR_START, CALENDAR_END)


def station_dock_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_dock_needs(_facts(spark, tables_dir))


def top_destinations_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_destinations_per_station(_facts(spark, tables_dir), 5)


def top_stations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_stations_per_month(_facts(spark, tables_dir), 10)


def station_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_name_history(_facts(spark, tables_dir))


def station_location_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_location_drift(_facts(spark, tables_dir))


def station_latest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_latest_attributes(_facts(spark, tables_dir))


def commuter_share_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.commuter_share_by_station(_facts(spark, tables_dir))


def round_trip_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.round_trip_stations(_facts(spark, tables_dir))


def station_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_hour_profile(_facts(spark, tables_dir))


def peak_hour_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.peak_hour_per_station(_facts(spark, tables_dir))


def station_importance_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return graph.station_importance_rank(_facts(spark, tables_dir))


def station_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return graph.station_network_components(_facts(spark, tables_dir))


# ---- calendar ----------------------------------------------------------------------------


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.daily_trip_counts(_facts(spark, tables_dir))


def days_without_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.days_without_trips(spark, _facts(spark, tables_dir), CALENDAR_START, CALENDAR_END)


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.rolling_7day_trips(spark, _facts(spark, tables_dir), CALENDAR_START, CALENDAR_END)


def trips_in_progress_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.trips_in_progress_hourly(spark, _facts(spark, tables_dir), CALENDAR_START, CALENDAR_END)


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_trip_summary(_facts(spark, tables_dir))


def season_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.season_year_summary(_facts(spark, tables_dir))


def year_over_year_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.year_over_year_monthly(_facts(spark, tables_dir))


def busiest_day_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.busiest_day_per_month(_facts(spark, tables_dir))


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.hourly_demand_profile(spark, _facts(spark, tables_dir))


def weekday_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.weekday_demand_profile(spark, _facts(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.duration_histogram(_facts(spark, tables_dir))


def route_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.route_usage_clusters(_route_table(spark, tables_dir))


def daily_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.daily_demand_forecast(_facts(spark, tables_dir))


def flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which routes are commuter routes and which are leisure routes: the route table, unwritten."""
    return _route_table(spark, tables_dir)
