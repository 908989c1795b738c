"""Jobs compared with independent DuckDB statements of the same result."""

import pytest

from tests.helpers import assert_same_rows, duckdb_frame
from tripwise import jobs
from tripwise.sql import available, statement

JOBS = {
    "trip_facts": jobs.trip_facts,
    "route_kpis": jobs.route_kpis,
    "station_departures_arrivals": jobs.station_departures_arrivals,
    "route_duration_percentiles": jobs.route_duration_percentiles,
    "daily_trip_counts": jobs.daily_trip_counts,
    "month_spine": jobs.month_spine,
    "high_watermark": jobs.high_watermark,
    "natural_key_duplicates": jobs.natural_key_duplicates,
    "trips_in_progress_hourly": jobs.trips_in_progress_hourly,
    "station_name_history": jobs.station_name_history,
    "top_destinations_per_station": jobs.top_destinations_per_station,
    "busiest_routes_top_k": jobs.busiest_routes_top_k,
    "station_daily_net_flow": jobs.station_daily_net_flow,
    "peak_hour_per_station": jobs.peak_hour_per_station,
    "weekday_demand_profile": jobs.weekday_demand_profile,
    "hourly_demand_profile": jobs.hourly_demand_profile,
    "monthly_trip_summary": jobs.monthly_trip_summary,
    "season_year_summary": jobs.season_year_summary,
    "year_over_year_monthly": jobs.year_over_year_monthly,
    "busiest_day_per_month": jobs.busiest_day_per_month,
    "rolling_7day_trips": jobs.rolling_7day_trips,
    "days_without_trips": jobs.days_without_trips,
    "round_trip_stations": jobs.round_trip_stations,
    "commuter_share_by_station": jobs.commuter_share_by_station,
    "undirected_route_totals": jobs.undirected_route_totals,
    "duration_histogram": jobs.duration_histogram,
    "duration_clock_mismatch": jobs.duration_clock_mismatch,
    "station_location_drift": jobs.station_location_drift,
    "route_kpis_by_month": jobs.route_kpis_by_month,
    "trip_quality_report": jobs.trip_quality_report,
    "month_availability": jobs.month_availability,
    "example_first_model": jobs.example_first_model,
    "example_model_tests": jobs.example_model_tests,
    "month_delete_count": jobs.month_delete_count,
    "raw_to_facts_reconciliation": jobs.raw_to_facts_reconciliation,
    "station_hour_profile": jobs.station_hour_profile,
    "top_stations_per_month": jobs.top_stations_per_month,
    "station_latest_attributes": jobs.station_latest_attributes,
    "route_type_summary": jobs.route_type_summary,
}


def test_every_statement_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_statement(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    expected = duckdb_frame(tables_dir, statement(name))
    actual = JOBS[name](spark, tables_dir)
    assert_same_rows(actual, expected, list(expected.columns))
