"""Stored trip tables: month-partitioned Parquet tables in the session catalog.

Plain Parquet has no transactions, so updates are built from the operations
Spark makes safe on their own:

* dynamic partition overwrite replaces exactly the partitions present in its
  input, and does so only when the whole job commits; a job that fails leaves
  the old partitions in place;
* ``ALTER TABLE ... DROP PARTITION`` empties a month with no new rows;
* appends add new files and never touch existing ones.

Tables are managed tables in a database whose location the caller chooses, so
dropping a table removes its data through the catalog.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import month_start
from tripwise.schemas import PARTITION_COLUMN, RAW_SCHEMA

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# A write task keeps the files of so many months open; rows of further months are sorted first.
OPEN_MONTHS = "64"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the namespace if it is missing, at a location of the caller's choosing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _column_ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_month_partitioned_table(spark: SparkSession, table: str, schema, replace: bool = True) -> None:
    """An empty managed Parquet table with the given columns plus the start_month partition."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_column_ddl(schema)}, `{PARTITION_COLUMN}` date) "
        f"USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (`{PARTITION_COLUMN}`)"
    )


def create_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """Create (or replace) the empty 13-column raw trip table and return it read back."""
    create_month_partitioned_table(spark, table, RAW_SCHEMA, replace=True)
    return read_raw(spark, table)


def read_raw(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*RAW_SCHEMA.fieldNames())


def with_partition(df: DataFrame, columns: list[str], together: bool = False) -> DataFrame:
    """Rows in table column order with the start_month partition value derived from started_at.

    The rebalance hint groups rows of a month into few write tasks and lets AQE
    split a month that is too large for one task, so each partition gets a few
    files of reasonable size instead of one small file per input task. Rows that lie
    ``together`` by month already are left where they are.
    """
    rows = df.select(*columns, month_start(F.col("started_at")).alias(PARTITION_COLUMN))
    return rows if together else rows.hint("rebalance", PARTITION_COLUMN)


def append_rows(df: DataFrame, table: str, columns: list[str], one_file: bool = False, in_place: bool = False) -> None:
    """Add rows to their month partitions; existing files are left alone.

    With ``one_file`` each partition gets a single new file, so that it has either all its
    new rows or none whenever the write is cut short. This is for small additions. With
    ``in_place`` every task writes the rows it has, each month into a file of its own. This is
    for a first load, whose rows are then not shuffled.
    """
    rows = df.select(*columns, month_start(F.col("started_at")).alias(PARTITION_COLUMN)).repartition(PARTITION_COLUMN) if one_file else with_partition(df, columns, in_place)
    with month_writes(df.sparkSession):
        rows.write.insertInto(table, overwrite=False)


@contextlib.contextmanager
def month_writes(spark: SparkSession):
    """Settings for writes by month, for this block.

    INSERT OVERWRITE replaces only the partitions present in its input, and tasks write the
    months side by side, so that they needn't sort (and spill) their rows by month.
    """
    settings = {OVERWRITE_MODE: "dynamic", OPEN_FILES: OPEN_MONTHS}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, columns: list[str], together: bool = False) -> None:
    """Replace every month partition present in df with df's rows for it; others stay."""
    replace_partitions(spark, with_partition(df, columns, together), table)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """The same for rows that :func:`with_partition` has prepared."""
    with month_writes(spark):
        rows.write.insertInto(table, overwrite=True)


def drop_month(spark: SparkSession, table: str, month: dt.date) -> None:
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{PARTITION_COLUMN}` = DATE'{month.isoformat()}')")


def rows_in_month(spark: SparkSession, table: str, month: dt.date) -> int:
    """Rows whose start lies in the month; a count over one partition only."""
    return spark.table(table).where(F.col(PARTITION_COLUMN) == F.lit(month.isoformat()).cast("date")).count()


def replace_month(spark: SparkSession, table: str, month: dt.date, in_month: DataFrame, has_rows: bool) -> None:
    """Make one month partition hold exactly in_month's rows (none when has_rows is False)."""
    if has_rows:
        overwrite_partitions(spark, in_month, table, RAW_SCHEMA.fieldNames())
    else:
        drop_month(spark, table, month)
