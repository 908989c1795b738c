"""Session-level helpers: reading input tables and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripwise.schemas import RAW_SCHEMA

CSV_LINE_SCHEMA = "file_path string, line_no bigint, line string"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder that holds one file or folder per table."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if name in ("bike_trips", "bike_trips_previous"):
        return spark.read.schema(RAW_SCHEMA).parquet(path)
    if name == "trip_csv_lines":
        return spark.read.schema(CSV_LINE_SCHEMA).parquet(path)
    return spark.read.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it in spark.checkpoint.dir.

    Only a local session without that setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tripwise-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared folder, for one run's tables."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def new_database_name(purpose: str) -> str:
    """A unique database name for one run, so runs in one session never collide."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"
