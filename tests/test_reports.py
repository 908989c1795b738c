"""Route and station reports against plain pandas versions on the given tables."""

import datetime as dt

import pandas as pd
import pytest

from tripwise import jobs

WINDOW = pd.date_range("2023-01-01", "2025-04-30")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def trips(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    columns = ["trip_id", "route_id", "started_at", "ended_at", "start_station_id", "end_station_id", "duration"]
    return folder, jobs.trip_facts(spark, folder).select(*columns).toPandas()


def rows(df):
    return sorted(map(tuple, df.collect()))


def moves(facts):
    out = facts[["start_station_id", "started_at"]].set_axis(["station", "at"], axis=1).assign(n=-1)
    back = facts[["end_station_id", "ended_at"]].set_axis(["station", "at"], axis=1).assign(n=1)
    both = pd.concat([out, back])
    return both.assign(day=both["at"].dt.normalize())


def test_rebalancing_sums_everything_before(spark, trips):
    folder, facts = trips
    daily = moves(facts).groupby(["station", "day"])["n"].sum().unstack(fill_value=0)
    daily = daily.reindex(columns=sorted({*daily.columns, *WINDOW}), fill_value=0)
    total = daily.cumsum(axis=1)
    want = sorted((s, d.date(), int(daily.at[s, d]), int(total.at[s, d])) for s in daily.index for d in WINDOW)
    assert rows(jobs.station_rebalancing_needs(spark, folder)) == want


def test_dock_needs_follow_the_balance_of_the_day(spark, trips):
    folder, facts = trips
    balance = moves(facts).groupby(["station", "day", "at"])["n"].sum().groupby(["station", "day"]).cumsum()
    ends = balance.groupby(["station", "day"]).agg(["min", "max"])
    want = sorted((s, d.date(), max(0, -int(low)), max(0, int(high)), max(0, -int(low)) + max(0, int(high))) for (s, d), low, high in ends.itertuples())
    assert rows(jobs.station_dock_needs(spark, folder)) == want


def test_retention_counts_routes_once(spark, trips):
    folder, facts = trips
    facts = facts[facts["started_at"].between(WINDOW[0], WINDOW[-1] + dt.timedelta(days=1), inclusive="left")]
    seen = facts.assign(month=facts["started_at"].dt.to_period("M"))[["route_id", "month"]].drop_duplicates()
    seen["cohort"] = seen.groupby("route_id")["month"].transform("min")
    count = seen.groupby(["cohort", "month"]).size()
    want = []
    for cohort in seen["cohort"].unique():
        size = int(count[cohort, cohort])
        for month in pd.period_range(cohort, "2025-04", freq="M"):
            active = int(count.get((cohort, month), 0))
            want.append((cohort.to_timestamp().date(), month.to_timestamp().date(), size, active, (active * 2000 + size) // (2 * size) / 10))
    assert rows(jobs.route_retention(spark, folder)) == sorted(want)


def test_outliers_exceed_three_times_their_routes_percentile(spark, trips):
    folder, facts = trips
    limits = facts.groupby("route_id")["duration"].apply(lambda d: sorted(d)[-(-9 * len(d) // 10) - 1])
    facts = facts.assign(p90=facts["route_id"].map(limits))
    want = facts[facts["duration"] > 3 * facts["p90"]]
    found = jobs.route_duration_outliers(spark, folder).toPandas()
    assert sorted(zip(found["trip_id"], found["duration"], found["p90_seconds"])) == sorted(zip(want["trip_id"], want["duration"], want["p90"]))


def test_audits_agree_on_the_number_of_facts(spark, trips):
    """Trips with differing copies: every job keeps the same copy, whichever columns it reads."""
    folder, facts = trips
    staged = jobs.staged_trips(spark, folder).count()
    broken = {r["rule"]: r["failing"] for r in jobs.invalid_trip_breakdown(spark, folder).collect()}
    months = jobs.raw_to_facts_reconciliation(spark, folder).toPandas()
    assert broken["any"] == staged - len(facts)
    assert (months["staged_rows"].sum(), months["fact_rows"].sum()) == (staged, len(facts))
