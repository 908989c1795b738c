"""Staging: one raw row per natural key, stamped with the processing time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators._common import timestamp_literal
from tripwise.schemas import NATURAL_KEY, RAW_COLUMNS

# Trips that one task sorts, about 200 MB in memory.
TASK_TRIPS = 500_000


def dedup_trips(
    raw: DataFrame, keys: list[str] | None = None, columns: list[str] | None = None, copies: str | None = None
) -> DataFrame:
    """Keep one whole row per key; NULL key parts group together.

    The survivor is the smallest row by the non-key columns in schema order,
    descriptions last, so it is the same trip whether or not they are asked for. It is taken with an aggregate rather than
    a window: the partial aggregate runs before the shuffle, so a key held by a huge
    number of copies (for example all-NULL keys) never lands whole in one task.
    ``copies`` names an extra column with the number of rows of each key.
    """
    keys = keys or NATURAL_KEY
    columns = columns or RAW_COLUMNS
    rest = sorted((c for c in columns if c not in keys), key=lambda c: c.endswith("_description"))
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    kept = raw.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"), *counted)
    values = kept.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest], *([copies] if copies else []))
    return values.select(*columns, *([copies] if copies else []))


def staged_trips(
    raw: DataFrame, now: str | dt.datetime | None = None, columns: list[str] | None = None
) -> DataFrame:
    """The staging model: deduplicated raw rows, unchanged, plus processed_at.

    ``columns`` keeps only some raw columns (the key always stays). Consumers that
    never read the station descriptions pass the others, so the kilobyte-long
    descriptions never enter the shuffle; the row kept is still one whole row of
    its group, restricted to those columns.
    """
    columns = columns or RAW_COLUMNS
    incomplete = F.greatest(*[F.col(k).isNull() for k in NATURAL_KEY])
    kept = staged_by_key(raw, columns).union(dedup_trips(raw.select(*columns).where(incomplete), columns=columns))
    return kept.withColumn("processed_at", timestamp_literal(now))


def spread(rows: DataFrame, trips: int, columns: list[str]) -> DataFrame:
    """Shuffle rows by some columns into at least as many parts as keep a task's sort in memory.

    The session's number of shuffle partitions is fixed, so tasks would otherwise grow with the table.
    """
    parts = -(-trips // TASK_TRIPS)
    fixed = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *columns) if parts > fixed else rows.repartition(*columns)


def staged_by_key(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per complete natural key, distributed by it.

    Such a key has few copies, so rows are shuffled as they are: aggregating them before
    that would sort all rows of an input split, which Parquet packs by the million. ``raw``
    is counted first, which Parquet answers from its file footers.
    """
    return dedup_trips(spread(raw.select(*columns).dropna(subset=NATURAL_KEY), raw.count(), NATURAL_KEY), columns=columns)
