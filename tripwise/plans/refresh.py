"""Refreshing the models over the raw table: staged view, upserted facts, rebuilt routes."""

from __future__ import annotations

import contextlib
import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import month_start
from tripwise.operators.facts import FACT_INPUT_COLUMNS, enrich_trips, trip_facts_by_month
from tripwise.operators.positions import repaired_trips
from tripwise.operators.routes import route_kpis
from tripwise.operators.staging import spread, staged_trips
from tripwise.plans import loading
from tripwise.operators._common import timestamp_literal
from tripwise.schemas import FACT_COLUMNS, NATURAL_KEY, PARTITION_COLUMN, RAW_COLUMNS
from tripwise.sources import tables

# So many trip_ids are broadcast at most.
BROADCAST_IDS = 1 << 20


@dataclass(frozen=True)
class Warehouse:
    """Names of one deployment's tables: raw trips, trip facts, routes and the staged view."""

    database: str

    @property
    def raw(self) -> str:
        return f"`{self.database}`.raw_trips"

    @property
    def facts(self) -> str:
        return f"`{self.database}`.trip_facts"

    @property
    def routes(self) -> str:
        return f"`{self.database}`.route_kpis"

    @property
    def withdrawn(self) -> str:
        return f"`{self.database}`.withdrawn_trips"

    @property
    def history(self) -> str:
        return f"`{self.database}`.trip_fact_history"

    @property
    def staged_view(self) -> str:
        return f"{self.database}_staged_trips"


def publish_staged(spark: SparkSession, raw: DataFrame, view: str, now) -> DataFrame:
    """Staged trips as a view over the raw table."""
    staged_trips(raw, now).createOrReplaceTempView(view)
    return spark.table(view)


@contextlib.contextmanager
def computed_once(rows: DataFrame):
    """Cache rows that several steps read, for this block; rows that the caller has cached stay so."""
    ours = rows.storageLevel == StorageLevel.NONE
    try:
        yield rows.persist() if ours else rows
    finally:
        if ours:
            rows.unpersist()


def _few(ids: DataFrame) -> bool:
    return ids.count() <= BROADCAST_IDS


def _join_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A semi or anti join with trip_ids that moves no row while there are few of them."""
    return _match_ids(rows, F.broadcast(ids), how) if _few(ids) else _match_many(rows, ids, how)


def _match_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A semi or anti join by the 16 bytes that a trip_id spells in hex, half as much to shuffle."""
    return rows.join(ids.select(F.unhex("trip_id").alias("_id")), F.unhex("trip_id") == F.col("_id"), how)


def _match_many(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The same for many ids: the join takes over their number of parts, which grows with the rows that it sorts."""
    ids = spread(ids.select(F.unhex("trip_id").alias("_id")), max(rows.count(), ids.count()), ["_id"])
    return rows.join(ids, F.unhex("trip_id") == F.col("_id"), how)


def upsert_facts(spark: SparkSession, table: str, batch: DataFrame, together: bool = False) -> DataFrame:
    """Merge a batch of facts by trip_id: replace matches, insert new ids, keep the rest.

    The first run creates the table. Later runs touch only the start months the
    batch holds (a trip's start month is fixed by its id), so untouched months are
    never rewritten. Dynamic partition overwrite writes to a staging folder and
    swaps partitions only when the job commits, so the job may read the very
    partitions it replaces, and a failed job leaves them as they were.

    ``together`` says that the batch's rows lie together by month, as those of
    ``trip_facts_by_month`` do; they are then written without another shuffle.
    """
    batch = batch.select(*FACT_COLUMNS)
    if not spark.catalog.tableExists(table):
        tables.create_month_partitioned_table(spark, table, batch.schema, replace=False)
        tables.overwrite_partitions(spark, batch, table, FACT_COLUMNS, together)
        return spark.table(table).select(*FACT_COLUMNS)
    with computed_once(batch):
        touched = _months(spark, table, _start_months(batch)).select(*FACT_COLUMNS)
        kept = tables.with_partition(_join_ids(touched, batch, "left_anti"), FACT_COLUMNS, _few(batch))
        tables.replace_partitions(spark, kept.unionByName(tables.with_partition(batch, FACT_COLUMNS, together)), table)
    return spark.table(table).select(*FACT_COLUMNS)


def rebuild_routes(spark: SparkSession, facts_table: str, routes_table: str) -> DataFrame:
    """Rebuild the route table in full from the stored facts."""
    route_kpis(spark.table(facts_table)).write.mode("overwrite").format("parquet").saveAsTable(routes_table)
    return spark.table(routes_table)


def refresh_models(spark: SparkSession, wh: Warehouse, now) -> DataFrame:
    """Staged view, fact upsert and route rebuild over the current raw table; returns the routes."""
    raw = tables.read_raw(spark, wh.raw)
    publish_staged(spark, raw, wh.staged_view, now)
    # the facts stage the same trips, without the descriptions that they don't use
    upsert_facts(spark, wh.facts, trip_facts_by_month(raw, now), together=True)
    return rebuild_routes(spark, wh.facts, wh.routes)


def end_to_end_refresh(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    work_dir: str,
    today: str | dt.date,
    now,
    start: str | dt.date = loading.BACKFILL_START,
) -> tuple[DataFrame, DataFrame]:
    """Backfill the raw table from the landing files, then refresh the models.

    Returns (route table, per-month load report).
    """
    report = loading.backfill(spark, wh.raw, lines, work_dir, today, start)
    return refresh_models(spark, wh, now), report


def monthly_refresh(
    spark: SparkSession, wh: Warehouse, lines: DataFrame, work_dir: str, today: str | dt.date, now
) -> tuple[DataFrame, DataFrame]:
    """The routine entry point: load the next month if possible, then refresh the models.

    Returns (route table, load outcome).
    """
    outcome = loading.incremental_load(spark, wh.raw, lines, work_dir, today)
    return refresh_models(spark, wh, now), outcome


def refresh_changed_months(
    spark: SparkSession, wh: Warehouse, lines: DataFrame, work_dir: str, today: str | dt.date, now
) -> tuple[DataFrame, DataFrame]:
    """Load the next month, then refresh the facts of the months that the load changed, and the routes.

    Those are the loaded month and every month in which one of its records starts. Only
    their partitions of the raw table are read, and only their facts rewritten; the result
    is that of a full refresh, but for the audit times of the other months. Returns (fact
    table, load outcome).
    """
    load = loading.routine_load(spark, wh.raw, lines, work_dir, today)
    if load.changed:
        raw = _months(spark, wh.raw, load.changed).select(*RAW_COLUMNS)
        upsert_facts(spark, wh.facts, trip_facts_by_month(raw, now), together=True)
    rebuild_routes(spark, wh.facts, wh.routes)
    return spark.table(wh.facts).select(*FACT_COLUMNS), load.report


def _months(spark: SparkSession, table: str, months: list[dt.date]) -> DataFrame:
    return spark.table(table).where(F.col(PARTITION_COLUMN).isin(*[F.lit(m.isoformat()).cast("date") for m in months]))


def _start_months(rows: DataFrame) -> list[dt.date]:
    """The start months of some rows; there are no more of them than calendar months."""
    return sorted(r[0] for r in rows.select(month_start(F.col("started_at"))).distinct().collect() if r[0])


def remove_facts(spark: SparkSession, table: str, ids: DataFrame) -> None:
    """Take the facts with the given trip_ids out of a table; only their start months are rewritten."""
    with computed_once(ids.select("trip_id")) as ids:
        months = _start_months(_join_ids(spark.table(table).select("trip_id", "started_at"), ids, "left_semi"))
        if months:
            remaining = _join_ids(_months(spark, table, months).select(*FACT_COLUMNS), ids, "left_anti")
            emptied = set(months) - set(_start_months(remaining))
            tables.overwrite_partitions(spark, remaining, table, FACT_COLUMNS, _few(ids))
            for month in emptied:
                tables.drop_month(spark, table, month)


def purge_withdrawn(spark: SparkSession, wh: Warehouse, current: DataFrame) -> DataFrame:
    """Move stored facts whose trip_id ``current`` lacks to an archive, and rebuild the routes; returns the archive.

    The archive is written first, by trip_id, and facts are removed only once they are
    in it. A run that stops in between loses nothing, and the next one completes it. A
    trip that the provider has put back leaves the archive.
    """
    stored = spark.table(wh.facts).select(*FACT_COLUMNS)
    with computed_once(current.select("trip_id")) as held:
        with computed_once(_match_ids(stored.select("trip_id"), held, "left_anti")) as gone:
            archive = upsert_facts(spark, wh.withdrawn, _join_ids(stored, gone, "left_semi"))
        with computed_once(_join_ids(held, archive, "left_semi")) as back:
            remove_facts(spark, wh.facts, _join_ids(archive, back, "left_anti"))
            remove_facts(spark, wh.withdrawn, back)
    rebuild_routes(spark, wh.facts, wh.routes)
    return spark.table(wh.withdrawn).select(*FACT_COLUMNS)


def repair_positions(spark: SparkSession, wh: Warehouse, raw: DataFrame, now) -> DataFrame:
    """Upsert the trips whose missing positions their stations' other trips give, and rebuild the routes; returns those facts.

    A full refresh puts the trips back as they were reported, so run this after it.
    """
    repaired = repaired_trips(raw, now).checkpoint()
    facts = upsert_facts(spark, wh.facts, repaired)
    rebuild_routes(spark, wh.facts, wh.routes)
    return _join_ids(facts, repaired, "left_semi").select(*FACT_COLUMNS)


VERSION_COLUMNS = [c for c in FACT_COLUMNS if c not in ("processed_at", "added_at")]
HISTORY_COLUMNS = [*VERSION_COLUMNS, "valid_from", "valid_to"]


def record_history(spark: SparkSession, table: str, facts: DataFrame, now) -> DataFrame:
    """Keep every version of each fact: ``valid_from`` the run that first had it, ``valid_to`` the run that no longer did.

    A version ends when the fact differs in any column but the audit times, or is gone.
    Only months with a change are rewritten, so a run that repeats, or starts again
    after a crash, changes nothing that is already recorded.
    """
    now = timestamp_literal(now)
    span = {"valid_from": now, "valid_to": F.lit(None).cast("timestamp")}
    facts = facts.select(*VERSION_COLUMNS)
    if not spark.catalog.tableExists(table):
        new = facts.withColumns(span)
        tables.create_month_partitioned_table(spark, table, new.schema, replace=False)
        tables.overwrite_partitions(spark, new, table, HISTORY_COLUMNS)
        return spark.table(table).select(*HISTORY_COLUMNS)
    # joined by natural key, which the trip_id stands for: facts are distributed by it since their deduplication
    current = spark.table(table).where("valid_to is null").select(*NATURAL_KEY, F.struct(*HISTORY_COLUMNS).alias("old"))
    pairs = current.join(facts.select(*NATURAL_KEY, F.struct(*VERSION_COLUMNS).alias("new")), NATURAL_KEY, "full")
    same = F.struct(*[F.col(f"old.{c}") for c in VERSION_COLUMNS]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in VERSION_COLUMNS]))
    with computed_once(pairs.withColumn("changes", ~same)) as pairs:
        months = _start_months(pairs.where("changes"))
        if months:
            start = month_start(F.col("started_at"))
            pairs = pairs.where(start.isin(*[F.lit(m.isoformat()).cast("date") for m in months]))
            closed = _months(spark, table, months).where("valid_to is not null")
            held = pairs.where("old is not null").select("old.*", "changes").withColumn("valid_to", F.when(F.col("changes"), now))
            # the derived columns are left out of the shuffle and derived again behind it
            added = pairs.where("changes and new is not null").select(*[f"new.{c}" for c in FACT_INPUT_COLUMNS])
            added = enrich_trips(added.withColumn("month", start).hint("rebalance", "month").withColumn("processed_at", now)).withColumns(span)
            parts = [(closed, True), (held, False), (added, True)]
            tables.replace_partitions(spark, reduce(DataFrame.union, [tables.with_partition(rows, HISTORY_COLUMNS, together) for rows, together in parts]), table)
    return spark.table(table).select(*HISTORY_COLUMNS)
