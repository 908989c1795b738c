"""Data-quality checks and audits. A check returns its violations; no rows means it passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import month_start, row_digest
from tripwise.operators.facts import FACT_INPUT_COLUMNS, is_valid_trip, validation_rules
from tripwise.operators.staging import dedup_trips
from tripwise.schemas import FACT_COLUMNS, NATURAL_KEY, RAW_COLUMNS

CORE_COLUMNS = ["started_at", "ended_at", "duration", "start_station_id", "end_station_id"]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL, every copy included."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by more than one row, with their row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def not_null_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: NULL count and whether the check passed. One pass over the data."""
    counts = df.agg(*[F.count_if(F.col(name).isNull()).alias(name) for name in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("failures")) for name in columns])
        ).alias("r")
    ).select("r.*")
    return stacked.withColumn("passed", F.col("failures") == 0)


def trip_quality_report(raw: DataFrame) -> DataFrame:
    """Not-null checks on the five core trip columns."""
    return not_null_report(raw, CORE_COLUMNS)


def invalid_trip_breakdown(staged: DataFrame) -> DataFrame:
    """Staged rows breaking each validation rule, plus 'any' for rows breaking at least one."""
    rules = validation_rules()
    any_rule = None
    for cond in rules.values():
        any_rule = cond if any_rule is None else (any_rule | cond)
    rules["any"] = any_rule
    counts = staged.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failing")) for name in rules])
        ).alias("r")
    ).select("r.*")


def natural_key_duplicates(raw: DataFrame) -> DataFrame:
    """Natural keys held by more than one row, with how many distinct rows the copies form.

    Two grouped aggregates (whole row, then key) keep NULLs equal and never gather
    a key's rows into a list. The other columns of a row take part as a digest, so no text
    is shuffled.
    """
    rest = [c for c in RAW_COLUMNS if c not in NATURAL_KEY]
    keyed = raw.select(*NATURAL_KEY, row_digest(rest).alias("_digest"))
    distinct_rows = keyed.groupBy(*NATURAL_KEY, "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*NATURAL_KEY).agg(
        F.sum("_copies").cast("long").alias("row_count"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("row_count") > 1)


def raw_to_facts_reconciliation(raw: DataFrame) -> DataFrame:
    """Raw, staged and fact rows per start month (NULL starts form their own month).

    Copies of a trip share its start, so one deduplication that counts them gives all three.
    """
    staged = dedup_trips(raw.select(*FACT_INPUT_COLUMNS), columns=FACT_INPUT_COLUMNS, copies="_copies")
    return staged.groupBy(month_start(F.col("started_at")).alias("month")).agg(
        F.sum("_copies").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(is_valid_trip()).alias("fact_rows"),
    )


def duration_clock_mismatch(facts: DataFrame) -> DataFrame:
    """Facts whose reported duration differs from the whole seconds between their times."""
    c = F.col
    clock = F.timestamp_diff("SECOND", c("started_at"), c("ended_at"))
    return (
        facts.select("trip_id", "duration", clock.cast("long").alias("clock_seconds"))
        .where(c("duration") != c("clock_seconds"))
        .withColumn("difference", c("duration") - c("clock_seconds"))
    )


def trip_change_capture(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trip ids added, withdrawn or changed between two fact snapshots (audit times ignored).

    Joined on the natural key, which the trip id stands for: both snapshots are already
    distributed by it after their deduplication.
    """
    compared = [name for name in FACT_COLUMNS if name not in ("trip_id", "processed_at", "added_at", *NATURAL_KEY)]
    row = F.struct(*compared)
    o = old.select(*NATURAL_KEY, F.col("trip_id").alias("_old_id"), row.alias("_old"))
    n = new.select(*NATURAL_KEY, F.col("trip_id").alias("_new_id"), row.alias("_new"))
    change = (
        F.when(F.col("_old_id").isNull(), "added")
        .when(F.col("_new_id").isNull(), "withdrawn")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    joined = o.join(n, NATURAL_KEY, "full_outer")
    return joined.select(F.coalesce("_old_id", "_new_id").alias("trip_id"), change.alias("change")).where("change is not null")
