"""Calendar and clock measures over trip facts.

Fixed date windows are generated with spark.range (their size depends on the
window, not on the data) and joined to pre-aggregated counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions import month_start, season
from tripwise.operators._common import parse_date
from tripwise.operators.usage import commuter_trip, leisure_trip, mean_of_tenths, minutes_tenths


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per date from start to end, both included; empty when reversed."""
    first, last = parse_date(start), parse_date(end)
    days = max((last - first).days + 1, 0)
    return spark.range(days).select(F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias("day"))


def daily_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.col("started_at").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def daily_trip_counts(facts: DataFrame) -> DataFrame:
    """Trips, round trips, weekend flag and mean duration per start date."""
    c = F.col
    agg = facts.groupBy(c("started_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(c("is_round_trip")).alias("round_trips"),
        F.sum(minutes_tenths()).alias("_tenths"),
    )
    return agg.select(
        "day",
        "trips",
        "round_trips",
        F.dayofweek("day").isin(1, 7).alias("is_weekend"),
        mean_of_tenths(c("_tenths"), c("trips")).alias("avg_duration_minutes"),
    )


def days_without_trips(spark: SparkSession, facts: DataFrame, start: str, end: str) -> DataFrame:
    """Dates of a window on which no fact starts."""
    return date_spine(spark, start, end).join(daily_counts(facts), "day", "left_anti")


def rolling_7day_trips(spark: SparkSession, facts: DataFrame, start: str, end: str) -> DataFrame:
    """Daily starts and the trailing seven-day total over a window of dates.

    Each day's count is spread to the seven days it belongs to (an explode of
    seven rows per date), so the trailing sum is a plain grouped sum with no
    global window.
    """
    c = F.col
    first, last = parse_date(start), parse_date(end)
    lower = first - dt.timedelta(days=6)
    daily = daily_counts(facts).where(c("day").between(F.lit(lower.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date")))
    spread = daily.select(F.explode(F.sequence(c("day"), F.date_add(c("day"), 6))).alias("day"), "trips")
    trailing = spread.groupBy("day").agg(F.sum("trips").alias("trips_7d"))
    return (
        date_spine(spark, first, last)
        .join(daily, "day", "left")
        .join(trailing, "day", "left")
        .select(
            "day",
            F.coalesce(c("trips"), F.lit(0)).cast("long").alias("trips"),
            F.coalesce(c("trips_7d"), F.lit(0)).cast("long").alias("trips_7d"),
        )
    )


def monthly_trip_summary(facts: DataFrame) -> DataFrame:
    """Per start month: trips, mean duration and distance, round trips, distinct routes, trips with a speed."""
    c = F.col
    agg = facts.groupBy(month_start(c("started_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(minutes_tenths()).alias("_tenths"),
        F.avg("distance_km").alias("_km"),
        F.count_if(c("is_round_trip")).alias("round_trips"),
        F.countDistinct("route_id").alias("routes"),
        F.count("avg_speed_kmh").alias("speed_trips"),
    )
    return agg.select(
        "month",
        "trips",
        mean_of_tenths(c("_tenths"), c("trips")).alias("avg_duration_minutes"),
        F.round(c("_km"), 2).alias("avg_distance_km"),
        "round_trips",
        "routes",
        "speed_trips",
    )


def season_year_summary(facts: DataFrame) -> DataFrame:
    """Trips and usage per season of each year; December counts toward the next year's winter."""
    c = F.col
    start = c("started_at")
    season_year = (F.year(start) + F.when(F.month(start) == 12, 1).otherwise(0)).cast("int")
    return facts.groupBy(season_year.alias("season_year"), season(start).alias("season")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(commuter_trip()).alias("commuter_trips"),
        F.count_if(leisure_trip()).alias("leisure_trips"),
    )


def year_over_year_monthly(facts: DataFrame) -> DataFrame:
    """Monthly starts against the same month a year earlier; the change in percent, halves away from zero."""
    c = F.col
    monthly = facts.groupBy(month_start(c("started_at")).alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    earlier = monthly.select(F.add_months(c("month"), 12).alias("month"), c("trips").alias("prev_year_trips"))
    joined = monthly.join(earlier, "month", "left")
    change = c("trips") - c("prev_year_trips")
    magnitude = F.call_function(
        "div", F.abs(change) * 2000 + c("prev_year_trips"), c("prev_year_trips") * 2
    )
    tenths = F.when(change < 0, -magnitude).otherwise(magnitude)
    return joined.select(
        "month", "trips", "prev_year_trips", (tenths.cast("double") / 10).alias("yoy_pct")
    )


def busiest_day_per_month(facts: DataFrame) -> DataFrame:
    """Per month: the date with the most starts (earliest on ties), its count and the month's count."""
    c = F.col
    daily = daily_counts(facts).withColumn("month", F.trunc("day", "month"))
    best = daily.groupBy("month").agg(
        F.max(F.struct(c("trips"), (-F.unix_date("day")).alias("neg_day"))).alias("_best"),
        F.sum("trips").alias("month_trips"),
    )
    return best.select(
        "month",
        F.date_from_unix_date(-c("_best.neg_day")).alias("busiest_date"),
        c("_best.trips").alias("busiest_trips"),
        c("month_trips").cast("long").alias("month_trips"),
    )


def hourly_demand_profile(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """All 48 hour and weekend combinations: trips and mean duration."""
    c = F.col
    agg = facts.groupBy("hour_of_day", "is_weekend").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(minutes_tenths()).alias("_tenths")
    )
    cells = spark.range(48).select(
        (c("id") % 24).cast("int").alias("hour_of_day"), (c("id") >= 24).alias("is_weekend")
    )
    joined = cells.join(agg, ["hour_of_day", "is_weekend"], "left")
    return joined.select(
        "hour_of_day",
        "is_weekend",
        F.coalesce(c("trips"), F.lit(0)).cast("long").alias("trips"),
        mean_of_tenths(c("_tenths"), c("trips")).alias("avg_duration_minutes"),
    )


def weekday_demand_profile(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """Days 1 (Sunday) to 7 (Saturday): trips, mean duration, commuter and leisure counts."""
    c = F.col
    agg = facts.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(minutes_tenths()).alias("_tenths"),
        F.count_if(commuter_trip()).alias("commuter_trips"),
        F.count_if(leisure_trip()).alias("leisure_trips"),
    )
    days = spark.range(1, 8).select(c("id").cast("int").alias("day_of_week"))
    joined = days.join(agg, "day_of_week", "left")
    return joined.select(
        "day_of_week",
        F.coalesce(c("trips"), F.lit(0)).cast("long").alias("trips"),
        mean_of_tenths(c("_tenths"), c("trips")).alias("avg_duration_minutes"),
        F.coalesce(c("commuter_trips"), F.lit(0)).cast("long").alias("commuter_trips"),
        F.coalesce(c("leisure_trips"), F.lit(0)).cast("long").alias("leisure_trips"),
    )


def duration_histogram(facts: DataFrame) -> DataFrame:
    """Facts per whole-minute duration bin, with no upper bound."""
    return facts.groupBy(F.floor(F.col("duration") / 60).cast("long").alias("minute")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def _hour_floor(ts):
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _hour_ceiling(ts):
    floor = _hour_floor(ts)
    return F.when(ts == floor, floor).otherwise(F.timestamp_add("HOUR", F.lit(1), floor))


def trips_in_progress_hourly(spark: SparkSession, facts: DataFrame, start: str, end: str) -> DataFrame:
    """Facts with started_at <= h < ended_at at every whole hour h of a window.

    A fact is in progress exactly at the whole hours from ceil(start) up to, not
    including, ceil(end). So each fact adds +1 at one hour and -1 at another; the
    running sum of those changes over the hour spine gives the count without
    expanding long trips into one row per hour.
    """
    c = F.col
    first = dt.datetime.combine(parse_date(start), dt.time())
    last = dt.datetime.combine(parse_date(end), dt.time(23))
    hours = int((last - first).total_seconds() // 3600) + 1
    origin = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    changes = facts.select(
        F.explode(
            F.array(
                F.struct(_hour_ceiling(c("started_at")).alias("hour_start"), F.lit(1).alias("delta")),
                F.struct(_hour_ceiling(c("ended_at")).alias("hour_start"), F.lit(-1).alias("delta")),
            )
        ).alias("e")
    ).select("e.*")
    # changes before the window count at its first hour; changes after it never matter
    per_hour = (
        changes.where(c("hour_start") <= F.timestamp_add("HOUR", F.lit(hours - 1), origin))
        .groupBy(F.greatest(c("hour_start"), origin).alias("hour_start"))
        .agg(F.sum("delta").alias("delta"))
    )
    spine = spark.range(hours).select(F.timestamp_add("HOUR", c("id"), origin).alias("hour_start"), c("id"))
    per_spine = spine.join(per_hour, "hour_start", "left").select(
        "hour_start", "id", F.coalesce(c("delta"), F.lit(0)).alias("delta")
    )
    # the spine has one row per hour of the window, so this running sum is bounded by the
    # window's length, not by the number of trips
    running = per_spine.withColumn(
        "in_progress",
        F.sum("delta").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)),
    )
    return running.select("hour_start", c("in_progress").cast("long").alias("in_progress"))
