"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.schemas import RAW_SCHEMA

INPUT_TABLES = ("bike_trips", "bike_trips_previous", "trip_csv_lines")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
        # pandas turns DATE columns into midnight timestamps; compare those as dates
        return value.date() if value.time() == dt.time() else value
    if isinstance(value, dt.date):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        value = value.item()
        if isinstance(value, float):
            return round(value, 6)
    return value


def rows_of(df, columns) -> list[tuple]:
    """Rows of a Spark or pandas frame as normalised tuples, sorted."""
    if isinstance(df, DataFrame):
        records = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    else:
        records = [tuple(r) for r in df[columns].itertuples(index=False, name=None)]
    normal = [tuple(_norm(v) for v in r) for r in records]
    return sorted(normal, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(actual, expected, columns) -> None:
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference: {x} != {y}"


def made_up_trips(spark, number):
    """So many valid raw trips, made up for the tests: one an hour, between a few stations."""
    side = lambda s, n: [f"id % {n} + 1 as {s}_station_id", f"concat('Stop ', id % {n}) as {s}_station_name", f"'by the road' as {s}_station_description", f"59.9 + id % {n} / 1000D as {s}_station_latitude", f"10.7D as {s}_station_longitude"]
    start = "timestamp_ntz'2024-01-05 08:00:00' + make_dt_interval(0, id)"
    rows = spark.range(number).selectExpr(f"{start} as started_at", f"{start} + interval 9 minutes as ended_at", "540L as duration", *side("start", 5), *side("end", 7))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields])
