"""Schemas and column lists of the trip tables."""

from pyspark.sql import types as T

# The raw trip table: 13 nullable columns, in the order the monthly CSV files use.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("duration", T.LongType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_description", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_description", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# A trip is identified by its two times and its two stations.
NATURAL_KEY = ["started_at", "ended_at", "start_station_id", "end_station_id"]

STAGED_COLUMNS = RAW_COLUMNS + ["processed_at"]

FACT_COLUMNS = [
    "trip_id",
    "route_id",
    "started_at",
    "ended_at",
    "duration",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "duration_minutes",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "time_of_day",
    "is_round_trip",
    "distance_km",
    "processed_at",
    "added_at",
    "avg_speed_kmh",
]

# A route group: direction-free route id plus the directed pair and both names as stored.
ROUTE_GROUP = [
    "route_id",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
]

# The partition column of stored raw trips and facts: first day of the start month.
PARTITION_COLUMN = "start_month"
