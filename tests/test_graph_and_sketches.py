"""Station graph jobs against brute force, and sketches within their stated error."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise import jobs
from tripwise.operators import graph, quantiles


@pytest.fixture(scope="module")
def facts_pdf(spark, sf0001):
    return jobs.trip_facts(spark, sf0001).select("start_station_id", "end_station_id", "route_id", "duration", "started_at").toPandas()


def test_rank_matches_power_iteration(spark, sf0001, facts_pdf):
    got = {r.station_id: r.rank for r in jobs.station_importance_rank(spark, sf0001).collect()}
    nodes = sorted(set(facts_pdf.start_station_id) | set(facts_pdf.end_station_id))
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in zip(facts_pdf.start_station_id, facts_pdf.end_station_id):
        if a != b:
            w[index[a], index[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    for node, i in index.items():
        assert abs(got[node] - r[i]) <= 1e-4 * r[i]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark, sf0001, facts_pdf):
    got = {r.station_id: r.component_id for r in jobs.station_network_components(spark, sf0001).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(facts_pdf.start_station_id, facts_pdf.end_station_id):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {node: min(group) for group in members.values() for node in group}
    assert got == expected


def test_components_on_a_chain_and_an_island(spark):
    from tests.test_models import golden_raw
    from tripwise.operators.facts import trip_facts
    from tripwise.operators.staging import staged_trips

    facts = trip_facts(staged_trips(golden_raw(spark), "2025-07-10 06:00:00"), "2025-07-10 06:00:00")
    island = facts.limit(1).withColumn("start_station_id", F.lit(50).cast("long")).withColumn(
        "end_station_id", F.lit(50).cast("long"))
    got = {r.station_id: r.component_id for r in graph.station_network_components(facts.unionByName(island)).collect()}
    assert got == {9: 9, 10: 9, 11: 9, 50: 50}


def test_approx_quantiles_within_rank_error(spark, sf001):
    facts = jobs.trip_facts(spark, sf001)
    approx = quantiles.approx_route_duration_quantiles(facts).toPandas().set_index("route_id")
    durations = facts.select("route_id", "duration").toPandas().groupby("route_id")["duration"].apply(sorted)
    for route, values in durations.items():
        n = len(values)
        row = approx.loc[route]
        assert row.trips == n
        for p, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            exact_rank = -(-int(p * 10 * n) // 10)
            allowed = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{route}: {row[col]} is not a duration of the route"
            assert min(abs(r - exact_rank) for r in ranks) <= allowed


def test_approx_distinct_routes_within_five_percent(spark, sf001):
    facts = jobs.trip_facts(spark, sf001)
    approx = quantiles.approx_distinct_routes_daily(facts)
    exact = facts.groupBy(F.col("started_at").cast("date").alias("day")).agg(
        F.countDistinct("route_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, "day").collect()
    assert rows and all(r.trips == r.n for r in rows)
    assert all(abs(r.approx_routes - r.exact) <= 0.05 * r.exact and r.approx_routes <= r.trips for r in rows)
