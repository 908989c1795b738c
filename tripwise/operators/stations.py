"""Station measures over trip facts.

A station appears on both ends of trips, so several measures first turn each fact
into a departure use and an arrival use (one narrow expand, no self-join) and then
aggregate; the partial aggregate keeps a hot station from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import haversine_km
from tripwise.operators._common import date_literal
from tripwise.operators.usage import commuter_trip, dominant_type, leisure_trip, share_pct


def station_uses(facts: DataFrame) -> DataFrame:
    """Two rows per fact: the start station at started_at and the end station at ended_at."""
    c = F.col
    sides = F.array(
        F.struct(
            F.lit(True).alias("departure"),
            c("start_station_id").alias("station_id"),
            c("started_at").alias("used_at"),
            c("start_station_name").alias("station_name"),
            c("start_station_latitude").alias("latitude"),
            c("start_station_longitude").alias("longitude"),
        ),
        F.struct(
            F.lit(False).alias("departure"),
            c("end_station_id").alias("station_id"),
            c("ended_at").alias("used_at"),
            c("end_station_name").alias("station_name"),
            c("end_station_latitude").alias("latitude"),
            c("end_station_longitude").alias("longitude"),
        ),
    )
    return facts.select(F.inline(sides), c("is_round_trip"))


def station_departures_arrivals(facts: DataFrame) -> DataFrame:
    """Per station: departures, arrivals, net inflow and round trips."""
    c = F.col
    uses = station_uses(facts)
    return (
        uses.groupBy("station_id")
        .agg(
            F.count_if(c("departure")).alias("departures"),
            F.count_if(~c("departure")).alias("arrivals"),
            F.count_if(c("departure") & c("is_round_trip")).alias("round_trips"),
        )
        .select(
            "station_id",
            "departures",
            "arrivals",
            (c("arrivals") - c("departures")).alias("net_flow"),
            "round_trips",
        )
    )


def station_daily_net_flow(facts: DataFrame) -> DataFrame:
    """Per station and day: departures on the start date, arrivals on the end date, net inflow."""
    c = F.col
    uses = station_uses(facts).withColumn("day", c("used_at").cast("date"))
    return (
        uses.groupBy("station_id", "day")
        .agg(F.count_if(c("departure")).alias("departures"), F.count_if(~c("departure")).alias("arrivals"))
        .withColumn("net_flow", c("arrivals") - c("departures"))
    )


def station_rebalancing_needs(facts: DataFrame, start: str, end: str) -> DataFrame:
    """Per station and date of a window, its net inflow and the sum of all inflow so far.

    The sum starts with everything before the window, so a positive one is a surplus of
    bikes to take away. Only a station's days are put in order, never its trips.
    """
    c = F.col
    daily = station_daily_net_flow(facts).select("station_id", "day", "net_flow")
    first, last = date_literal(start), date_literal(end)
    earlier = daily.groupBy("station_id").agg(F.sum(F.when(c("day") < first, c("net_flow")).otherwise(0)).alias("_earlier"))
    grid = earlier.select("station_id", "_earlier", F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(daily, ["station_id", "day"], "left").select(
        "station_id",
        "day",
        F.coalesce("net_flow", F.lit(0)).cast("long").alias("net_flow"),
        (c("_earlier") + F.sum(F.coalesce("net_flow", F.lit(0))).over(so_far)).cast("long").alias("cumulative_inflow"),
    )


def station_dock_needs(facts: DataFrame) -> DataFrame:
    """Bikes and free docks a station needs at midnight to serve all trips of the day without bike moves.

    Follows the day's balance of bikes brought and taken: how far it falls below zero, and
    how high it rises. What happens at the same microsecond counts at once.
    """
    c = F.col
    moves = station_uses(facts).groupBy("station_id", "used_at").agg(F.sum(F.when(c("departure"), -1).otherwise(1)).alias("_moved"))
    so_far = Window.partitionBy("station_id", "day").orderBy("used_at").rowsBetween(Window.unboundedPreceding, 0)
    balance = moves.withColumn("day", c("used_at").cast("date")).withColumn("_balance", F.sum("_moved").over(so_far))
    needs = balance.groupBy("station_id", "day").agg(
        F.greatest(-F.min("_balance"), F.lit(0)).cast("long").alias("bikes_needed"),
        F.greatest(F.max("_balance"), F.lit(0)).cast("long").alias("free_docks_needed"),
    )
    return needs.withColumn("docks_needed", c("bikes_needed") + c("free_docks_needed"))


def station_name_history(facts: DataFrame) -> DataFrame:
    """Every non-null name each station was reported under, with first and last use."""
    c = F.col
    uses = station_uses(facts).where(c("station_name").isNotNull())
    return uses.groupBy("station_id", "station_name").agg(
        F.min("used_at").alias("first_seen"),
        F.max("used_at").alias("last_seen"),
        F.count(F.lit(1)).alias("uses"),
    )


def station_latest_attributes(facts: DataFrame) -> DataFrame:
    """One row per station: name and position as given by its latest use.

    The latest use of each name and position is found first: that aggregate needs no
    sorting, and leaves few rows to choose from.
    """
    c = F.col
    uses = station_uses(facts).groupBy("station_id", "station_name", "latitude", "longitude").agg(F.max("used_at").alias("used_at"))
    latest = uses.groupBy("station_id").agg(
        F.max(F.struct("used_at", "station_name", "latitude", "longitude")).alias("_last")
    )
    return latest.select(
        "station_id",
        c("_last.used_at").alias("last_seen"),
        c("_last.station_name").alias("station_name"),
        c("_last.latitude").alias("latitude"),
        c("_last.longitude").alias("longitude"),
    )


def station_location_drift(facts: DataFrame) -> DataFrame:
    """Stations reported at more than one exact position, with the widest distance between two.

    The distinct positions of a station (a move, spelling-level coordinate variants,
    a missing fix) are few and do not grow with the number of trips. They are
    gathered per station after a distinct, and the widest distance is a nested
    max over that small array with higher-order functions, so no pair rows are
    ever produced.
    """
    c = F.col
    positions = (
        station_uses(facts)
        .select("station_id", "latitude", "longitude")
        .distinct()
        .groupBy("station_id")
        .agg(F.collect_list(F.struct("latitude", "longitude")).alias("_pos"))
        .where(F.size("_pos") > 1)
    )

    def widest_from(a):
        distances = F.transform(
            "_pos", lambda b: haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
        )
        return F.array_max(distances)

    return positions.select(
        "station_id",
        F.size("_pos").cast("long").alias("positions"),
        F.array_max(F.transform("_pos", widest_from)).alias("max_shift_km"),
    )


def commuter_share_by_station(facts: DataFrame) -> DataFrame:
    """Per start station: commuter and leisure counts and shares and the dominant type."""
    c = F.col
    agg = facts.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(commuter_trip()).alias("commuter_trips"),
        F.count_if(leisure_trip()).alias("leisure_trips"),
    )
    return agg.select(
        "start_station_id",
        "trips",
        "commuter_trips",
        "leisure_trips",
        share_pct(c("commuter_trips"), c("trips")).alias("commuter_pct"),
        share_pct(c("leisure_trips"), c("trips")).alias("leisure_pct"),
        dominant_type(c("commuter_trips"), c("leisure_trips")).alias("station_type"),
    )


def round_trip_stations(facts: DataFrame) -> DataFrame:
    """Start stations with at least one round trip, with their share of departures."""
    c = F.col
    agg = facts.groupBy("start_station_id").agg(
        F.count_if(c("is_round_trip")).alias("round_trips"), F.count(F.lit(1)).alias("departures")
    )
    return agg.where(c("round_trips") > 0).select(
        "start_station_id",
        "round_trips",
        "departures",
        share_pct(c("round_trips"), c("departures")).alias("round_trip_pct"),
    )


def station_hour_profile(facts: DataFrame) -> DataFrame:
    """Departures per start station, hour of day and weekday or weekend."""
    return facts.groupBy("start_station_id", "hour_of_day", "is_weekend").agg(
        F.count(F.lit(1)).alias("departures")
    )


def peak_hour_per_station(facts: DataFrame) -> DataFrame:
    """Per start station, the hour with the most departures (earliest on ties).

    The per-hour counts are at most 24 rows per station; the arg-max is a max over
    (count, -hour) structs, so no window or sort over trips is needed.
    """
    c = F.col
    per_hour = facts.groupBy("start_station_id", "hour_of_day").agg(F.count(F.lit(1)).alias("n"))
    best = per_hour.groupBy("start_station_id").agg(
        F.max(F.struct(c("n"), (-c("hour_of_day")).alias("neg_hour"))).alias("_best"),
        F.sum("n").alias("departures"),
    )
    return best.select(
        "start_station_id",
        (-c("_best.neg_hour")).cast("int").alias("peak_hour"),
        c("_best.n").alias("peak_departures"),
        c("departures").cast("long").alias("departures"),
    )


def top_destinations_per_station(facts: DataFrame, k: int = 5) -> DataFrame:
    """For each start station, its k most frequent end stations; ties to the smaller id."""
    c = F.col
    pairs = facts.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("start_station_id").orderBy(c("trips").desc(), c("end_station_id"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(c("rank") <= k)
        .select("start_station_id", c("rank").cast("int").alias("rank"), "end_station_id", "trips")
    )


def top_stations_per_month(facts: DataFrame, k: int = 10) -> DataFrame:
    """Per start month, the k start stations with the most departures; ties to the smaller id.

    Counts are aggregated first, so each month's window holds at most one row per station.
    """
    c = F.col
    counts = facts.groupBy(
        F.trunc(c("started_at").cast("date"), "month").alias("month"), "start_station_id"
    ).agg(F.count(F.lit(1)).alias("departures"))
    w = Window.partitionBy("month").orderBy(c("departures").desc(), c("start_station_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(c("rank") <= k)
        .select("month", c("rank").cast("int").alias("rank"), "start_station_id", "departures")
    )
