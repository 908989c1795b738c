"""Duration percentiles per direction-free route."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import shared_dir


def route_duration_percentiles(facts: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the maximum, per route_id.

    Facts are first counted per (route, duration); the running count then runs over
    distinct durations of a route, whose number is bounded by the range of
    durations, not by how many trips the route has. Rank thresholds are integers:
    ceil(n / 2) and ceil(9n / 10).
    """
    c = F.col
    per_value = facts.groupBy("route_id", "duration").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("route_id").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    running = per_value.withColumn("cum", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("route_id"))
    )
    p50_rank = F.call_function("div", c("total") + 1, F.lit(2))
    p90_rank = F.call_function("div", c("total") * 9 + 9, F.lit(10))
    return running.groupBy("route_id").agg(
        F.max("total").cast("long").alias("trips"),
        F.min(F.when(c("cum") >= p50_rank, c("duration"))).alias("p50_seconds"),
        F.min(F.when(c("cum") >= p90_rank, c("duration"))).alias("p90_seconds"),
        F.max("duration").alias("max_seconds"),
    )


def approx_route_duration_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per route_id from mergeable quantile sketches.

    percentile_approx keeps a bounded sketch per group and merges sketches after
    the shuffle, so its memory does not grow with a route's trips; its rank error
    is at most trips / accuracy.
    """
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return facts.groupBy("route_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "route_id",
        "trips",
        F.col("_q")[0].cast("long").alias("p50_seconds"),
        F.col("_q")[1].cast("long").alias("p90_seconds"),
    )


def approx_distinct_routes_daily(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per start date: exact trips and a HyperLogLog++ estimate of distinct routes, capped at trips."""
    c = F.col
    agg = facts.groupBy(c("started_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("route_id", rsd).alias("_approx")
    )
    return agg.select("day", "trips", F.least(c("_approx"), c("trips")).cast("long").alias("approx_routes"))


def route_duration_outliers(facts: DataFrame, factor: int = 3) -> DataFrame:
    """Facts that took more than ``factor`` times the 90th percentile of their route.

    The few columns needed are written once and read for both the percentiles and the
    trips. The percentiles are one row per route, so joining them moves no long list.
    """
    shared_dir(facts.sparkSession)
    columns = ["trip_id", "route_id", "started_at", "ended_at", "start_station_id", "end_station_id", "duration"]
    trips = facts.select(*columns).checkpoint()
    limits = route_duration_percentiles(trips).select("route_id", "p90_seconds")
    return trips.join(limits, "route_id").where(F.col("duration") > factor * F.col("p90_seconds")).select(*columns, "p90_seconds")
