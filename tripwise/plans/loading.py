"""Loading landing files into the raw trip table.

A month reload deletes the raw rows that start in the month and appends every
accepted record of the month's files, including records that start in another
month (or have no start). A backfill applies month reloads in ascending order;
the routine load applies at most one.

The landing lines of a run are parsed once, in one distributed job, and written
to the run's work folder partitioned by file month; each month step then reads
only its own slice. Only per-month counts (one row per calendar month) ever
reach the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import month_start, row_digest
from tripwise.operators._common import add_months, first_of_month, parse_date
from tripwise.schemas import PARTITION_COLUMN, RAW_COLUMNS, RAW_SCHEMA
from tripwise.sources import tables
from tripwise.sources.landing import file_month, month_path_filter, parse_landing, read_landing_folder

BACKFILL_START = dt.date(2023, 1, 1)

REPORT_SCHEMA = "month date, status string, deleted bigint, loaded bigint, rejected bigint"
PARSED_SCHEMA = (
    "file_path string, line_no bigint, record string, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    + ", reason string, file_month date"
)


def month_list(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every calendar month from start's month to end's month, both included."""
    first, last = first_of_month(start), first_of_month(end)
    months = []
    while first <= last:
        months.append(first)
        first = add_months(first, 1)
    return months


def month_spine(spark: SparkSession, raw: DataFrame, start: str, end: str) -> DataFrame:
    """Every month between two dates with its raw row count; 0 for months without rows."""
    first, last = first_of_month(start), first_of_month(end)
    n = max((last.year - first.year) * 12 + last.month - first.month + 1, 0)
    spine = spark.range(n).select(
        F.add_months(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias("month")
    )
    counts = (
        raw.where(F.col("started_at").isNotNull())
        .groupBy(month_start(F.col("started_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return spine.join(counts, "month", "left").select(
        "month", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )


def landing_files(lines: DataFrame) -> DataFrame:
    """One row per landing file with the month it is for."""
    return lines.select("file_path").distinct().select("file_path", file_month(F.col("file_path")).alias("month"))


def _month_files(lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """Lines of the landing files of some months."""
    if not months:
        return lines.limit(0)
    # the substring test reaches the Parquet scan; the exact month test follows it
    in_paths = reduce(lambda a, b: a | b, map(month_path_filter, months))
    return lines.where(in_paths).where(file_month(F.col("file_path")).isin(*[F.lit(m.isoformat()).cast("date") for m in months]))


def month_availability(spark: SparkSession, lines: DataFrame, start: str, end: str) -> DataFrame:
    """Per month of the range: how many landing files name it, and whether there is any."""
    spine = month_spine(spark, lines.limit(0).select(F.lit(None).cast("timestamp_ntz").alias("started_at")), start, end)
    files = landing_files(lines).groupBy("month").agg(F.count(F.lit(1)).alias("files"))
    joined = spine.select("month").join(files, "month", "left")
    return joined.select(
        "month",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        (F.coalesce(F.col("files"), F.lit(0)) > 0).alias("available"),
    )


def high_watermark(raw: DataFrame) -> DataFrame:
    """The load position: the date of the latest non-null start, NULL for none."""
    return raw.agg(F.max("started_at").cast("date").alias("max_date"))


def next_load_month(spark: SparkSession, raw: DataFrame, lines: DataFrame, today: str | dt.date) -> DataFrame:
    """Which month the routine load reloads, whether that is a refresh, and whether its file is there."""
    this_month = F.lit(first_of_month(today).isoformat()).cast("date")
    w = high_watermark(raw)
    chosen = F.when(
        F.col("max_date").isNotNull(),
        F.least(F.add_months(F.trunc("max_date", "month"), 1), this_month),
    )
    decided = w.select("max_date", chosen.alias("load_month"))
    months_with_files = landing_files(lines).select(F.col("month").alias("load_month"), F.lit(True).alias("_f")).distinct()
    return decided.join(months_with_files, "load_month", "left").select(
        "max_date",
        "load_month",
        F.when(F.col("load_month").isNotNull(), F.col("load_month") == this_month).alias("refresh"),
        F.coalesce(F.col("_f"), F.lit(False)).alias("file_present"),
    )


def _file(spark: SparkSession, path: str):
    """A path's file system and Hadoop path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """A small file; without text it is a marker."""
    fs, hadoop_path = _file(spark, path)
    out = fs.create(hadoop_path, True)
    out.write(bytearray(text.encode()))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _file(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file(spark, path)
    return bool(fs.exists(hadoop_path))


@dataclass
class MonthCounts:
    """Records of a month's files: accepted, rejected, and accepted by the month they start in (None for no start)."""

    loaded: int = 0
    rejected: int = 0
    starts: dict[dt.date | None, int] = field(default_factory=dict)


@dataclass
class LandingStage:
    """The parsed landing records of one run, written once to the run's work folder."""

    path: str
    counts: dict[dt.date, MonthCounts] = field(default_factory=dict)

    def parsed(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PARSED_SCHEMA).parquet(self.path)

    def accepted(self, spark: SparkSession, months: list[dt.date]) -> DataFrame:
        """Accepted records of the files of some months."""
        wanted = F.col("file_month").isin(*[F.lit(m.isoformat()).cast("date") for m in months])
        return self.parsed(spark).where(wanted & F.col("reason").isNull())

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The quarantine table: every rejected record with its text and reason."""
        return self.parsed(spark).where(F.col("reason").isNotNull()).select("file_path", "line_no", "record", "reason")


def stage_landing(spark: SparkSession, lines: DataFrame, months: list[dt.date], work_dir: str) -> LandingStage:
    """Parse the landing files of the given months once, in one job, into the run's work folder.

    Accepted and rejected records land in one table partitioned by file month; the
    rejected ones (reason not NULL) are the run's quarantine.
    """
    path = os.path.join(work_dir, "landing_records")
    done_flag = os.path.join(work_dir, "landing_staged")
    if not _path_exists(spark, done_flag):
        parse_landing(_month_files(lines, months)).drop("n_fields").write.mode("overwrite").partitionBy("file_month").parquet(path)
        _write_text(spark, done_flag)
    stage = LandingStage(path)
    summary = stage.parsed(spark).groupBy("file_month", F.col("reason").isNull().alias("ok"), month_start(F.col("started_at")).alias("start")).count()
    for row in summary.collect():
        counts = stage.counts.setdefault(row["file_month"], MonthCounts())
        if row["ok"]:
            counts.loaded += row["count"]
            counts.starts[row["start"]] = row["count"]
        else:
            counts.rejected += row["count"]
    return stage


class Progress:
    """Per-month step markers of one run: empty files in the run's work folder.

    A marker is one file-system create, named for the month, the step and the
    rows deleted, so recording progress costs no Spark job.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.path = os.path.join(work_dir, "progress")
        jvm = spark.sparkContext._jvm
        self._root = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._jvm = jvm

    def read(self) -> dict[dt.date, tuple[str, int]]:
        if not self._fs.exists(self._root):
            return {}
        order = {"replaced": 1, "done": 2}
        state: dict[dt.date, tuple[str, int]] = {}
        for status in self._fs.listStatus(self._root):
            month_text, step, deleted = status.getPath().getName().split("_")
            month = dt.date.fromisoformat(month_text)
            if month not in state or order[step] > order[state[month][0]]:
                state[month] = (step, int(deleted))
        return state

    def mark(self, month: dt.date, step: str, deleted: int) -> None:
        marker = self._jvm.org.apache.hadoop.fs.Path(self._root, f"{month.isoformat()}_{step}_{deleted}")
        self._fs.create(marker, True).close()


def _rows_by_month(spark: SparkSession, table: str, months: list[dt.date | None]) -> dict[str, int]:
    """Rows of some month partitions, None being the one of rows without a start."""
    wanted = F.lit(False)
    for month in months:
        wanted = wanted | F.col(PARTITION_COLUMN).eqNullSafe(F.lit(month and month.isoformat()).cast("date"))
    found = spark.table(table).where(wanted).groupBy(PARTITION_COLUMN).count().collect()
    return {str(month): 0 for month in months} | {str(r[PARTITION_COLUMN]): r["count"] for r in found}


def reload_month(
    spark: SparkSession, table: str, month: dt.date, stage: LandingStage, progress: Progress, later: list[dt.date] | None = None
) -> int:
    """Apply one month reload to the raw table; returns the rows deleted.

    Step 1 replaces the month partition (one committed overwrite, or a partition
    drop when no record starts in the month); step 2 appends the records that start
    elsewhere. A marker follows each step. Before step 2, the rows of the partitions it
    adds to are counted, and each partition gets one file, so after a crash the counts
    tell which partitions still lack their records.

    ``later`` are months that this run has loaded before although they follow this one,
    which had failed. The table ends as if all had been loaded in order: their records
    that start in this month are put back, and this month adds none to theirs.
    """
    later = later or []
    state = progress.read().get(month)
    start = month_start(F.col("started_at"))
    in_month = start == F.lit(month.isoformat()).cast("date")
    if state is None:
        deleted = tables.rows_in_month(spark, table, month)
        has_rows = any(stage.counts.get(m, MonthCounts()).starts.get(month) for m in [month, *later])
        records = stage.accepted(spark, [month, *later]).select(*RAW_COLUMNS)
        tables.replace_month(spark, table, month, records.where(in_month), has_rows)
        progress.mark(month, "replaced", deleted)
    else:
        deleted = state[1]
    if state is None or state[0] == "replaced":
        elsewhere = [m for m in stage.counts.get(month, MonthCounts()).starts if m != month and m not in later]
        if elsewhere:
            before_path = os.path.join(stage.path + "_before", month.isoformat())
            if not _path_exists(spark, before_path + "_counted"):
                _write_text(spark, before_path, json.dumps(_rows_by_month(spark, table, elsewhere)))
                _write_text(spark, before_path + "_counted")
            else:
                before, now = json.loads(_read_text(spark, before_path)), _rows_by_month(spark, table, elsewhere)
                elsewhere = [m for m in elsewhere if now[str(m)] == before[str(m)]]
        if elsewhere:
            wanted = F.lit(False)
            for other in elsewhere:
                wanted = wanted | start.eqNullSafe(F.lit(other and other.isoformat()).cast("date"))
            tables.append_rows(stage.accepted(spark, [month]).select(*RAW_COLUMNS).where(wanted), table, RAW_COLUMNS, one_file=True)
        progress.mark(month, "done", deleted)
    return deleted


def _run_key(table: str, lines: DataFrame, months: list[dt.date]) -> str:
    """A name for the load of these months into a table from their files as they are now."""
    state = _month_files(lines, months).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("file_path", "line_no", "line")).alias("x")).first()
    text = f"{table} {[m.isoformat() for m in months]} {state['n']} {state['x']}"
    return f"run-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


@dataclass
class Load:
    """What a load did: its per-month report, and the start months whose rows it may have changed."""

    report: DataFrame
    changed: list[dt.date]


def load_months(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    months: list[dt.date],
    work_dir: str,
    max_loads: int | None = None,
) -> Load:
    """Reload the given months in ascending order; months without a file are skipped.

    A month whose write fails is reported as failed and the run goes on. A run with a
    failed month, one that crashed, and one that stopped after ``max_loads`` month loads is
    unfinished: the next call with the same table, months, files and work folder
    goes on with it and loads only what is missing. After a finished run, the next
    one loads all months anew. A work folder can serve any number of tables and runs.
    """
    months = sorted(months)
    available = {r["month"] for r in landing_files(_month_files(lines, months)).select("month").distinct().collect()}
    key, turn = os.path.join(work_dir, _run_key(table, lines, months)), 0
    while _path_exists(spark, os.path.join(f"{key}-{turn}", "finished")):
        turn += 1
    folder = f"{key}-{turn}"
    stage = stage_landing(spark, lines, [m for m in months if m in available], folder)
    progress = Progress(spark, folder)
    report, changed, loads = [], set(), 0
    done = {month for month, (step, _) in progress.read().items() if step == "done"}
    complete = True
    for month in months:
        counts = stage.counts.get(month, MonthCounts())
        if month not in available:
            report.append((month, "skipped", 0, 0, 0))
            continue
        changed |= {month, *(m for m in counts.starts if m)}
        if month in done:
            report.append((month, "loaded", progress.read()[month][1], counts.loaded, counts.rejected))
            continue
        if max_loads is not None and loads >= max_loads:
            complete = False
            break
        loads += 1
        try:
            deleted = reload_month(spark, table, month, stage, progress, sorted(m for m in done if m > month))
            done.add(month)
            report.append((month, "loaded", deleted, counts.loaded, counts.rejected))
        except Exception:  # a failed month is reported and the run continues
            complete = False
            report.append((month, "failed", progress.read().get(month, ("", 0))[1], counts.loaded, counts.rejected))
    result = os.path.join(folder, "load_report")
    spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(result)
    if complete:
        _write_text(spark, os.path.join(folder, "finished"))
    return Load(spark.read.schema(REPORT_SCHEMA).parquet(result), sorted(changed))


def run_months(
    spark: SparkSession, table: str, lines: DataFrame, months: list[dt.date], work_dir: str, max_loads: int | None = None
) -> DataFrame:
    """The per-month report of :func:`load_months`."""
    return load_months(spark, table, lines, months, work_dir, max_loads).report


def backfill_months(start: str | dt.date, today: str | dt.date) -> list[dt.date]:
    """From start's month through the month before today's month."""
    return month_list(start, add_months(first_of_month(today), -1)) if first_of_month(start) < first_of_month(today) else []


def backfill(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    work_dir: str,
    today: str | dt.date,
    start: str | dt.date = BACKFILL_START,
) -> DataFrame:
    """Reload every available month from start to the month before today; returns the report."""
    return run_months(spark, table, lines, backfill_months(start, today), work_dir)


def backfill_folder(
    spark: SparkSession, table: str, folder: str, work_dir: str, today: str | dt.date, start: str | dt.date = BACKFILL_START
) -> DataFrame:
    """A backfill from a folder of monthly CSV files, plain or gzipped (``.../YYYY/MM*.csv[.gz]``); returns the report.

    The files are read once per call, into a table of lines in the work folder.
    """
    lines = os.path.join(work_dir, f"lines-{uuid.uuid4().hex[:12]}")
    read_landing_folder(spark, folder).write.parquet(lines)
    return backfill(spark, table, spark.read.parquet(lines), work_dir, today, start)


def routine_load(spark: SparkSession, table: str, lines: DataFrame, work_dir: str, today: str | dt.date) -> Load:
    """Reload the one month chosen from the table's latest start, if its file exists.

    The report has one row: the month and 'loaded', 'failed', 'no_file' or 'empty_table'.
    """
    decision = next_load_month(spark, tables.read_raw(spark, table), lines, today).first()
    month = decision["load_month"]
    if month is not None and decision["file_present"]:
        return load_months(spark, table, lines, [month], work_dir)
    status = "empty_table" if month is None else "no_file"
    return Load(spark.createDataFrame([(month, status, 0, 0, 0)], REPORT_SCHEMA), [])


def incremental_load(
    spark: SparkSession, table: str, lines: DataFrame, work_dir: str, today: str | dt.date
) -> DataFrame:
    """The report of :func:`routine_load`."""
    return routine_load(spark, table, lines, work_dir, today).report


def incomplete_months(raw: DataFrame, lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """Months whose files hold an accepted record of the month more often than the raw table does, and how many such copies.

    All 13 columns are compared by digest, NULLs equal. Copies are counted before any row travels.
    """
    if not months:
        return raw.sparkSession.createDataFrame([], "month date, missing bigint")
    in_files = parse_landing(_month_files(lines, months)).where(F.col("reason").isNull())
    in_files = in_files.where(month_start(F.col("started_at")) == F.col("file_month")).select("file_month", row_digest(RAW_COLUMNS).alias("trip"))
    first, end = (F.lit(m.isoformat()).cast("timestamp_ntz") for m in (min(months), add_months(max(months), 1)))
    stored = raw.where((F.col("started_at") >= first) & (F.col("started_at") < end)).select(month_start(F.col("started_at")).alias("file_month"), row_digest(RAW_COLUMNS).alias("trip"))
    both = in_files.withColumn("n", F.lit(1)).union(stored.withColumn("n", F.lit(-1)))
    missing = both.groupBy("file_month", "trip").agg(F.sum("n").alias("missing")).where("missing > 0")
    return missing.groupBy(F.col("file_month").alias("month")).agg(F.sum("missing").alias("missing"))


def repair_months(
    spark: SparkSession, table: str, lines: DataFrame, work_dir: str, today: str | dt.date, start: str | dt.date = BACKFILL_START
) -> DataFrame:
    """Reload the months from start to today's whose files hold trips that the table lacks; returns the report.

    All months are judged before any is loaded; there are no more of them than calendar months.
    """
    found = incomplete_months(tables.read_raw(spark, table), lines, month_list(start, today)).collect()
    return run_months(spark, table, lines, [r["month"] for r in found], work_dir)


def month_delete_count(raw: DataFrame, month: str | dt.date) -> DataFrame:
    """Rows a reload of the month removes: those starting in it, each copy counted."""
    m = first_of_month(month)
    first = F.lit(m.isoformat()).cast("date")
    # a range on started_at itself reaches the Parquet scan as a pushed filter
    lower = F.lit(dt.datetime.combine(m, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    upper = F.lit(dt.datetime.combine(add_months(m, 1), dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    n = raw.where((F.col("started_at") >= lower) & (F.col("started_at") < upper)).agg(
        F.count(F.lit(1)).alias("deleted")
    )
    return n.select(first.alias("month"), "deleted")


__all__ = [
    "BACKFILL_START",
    "PARTITION_COLUMN",
    "backfill",
    "backfill_folder",
    "backfill_months",
    "high_watermark",
    "incomplete_months",
    "incremental_load",
    "load_months",
    "month_availability",
    "month_delete_count",
    "month_list",
    "month_spine",
    "next_load_month",
    "parse_date",
    "repair_months",
    "routine_load",
    "run_months",
]
