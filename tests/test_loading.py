"""Month choice, reloads, backfills, restarts, failed writes and the fact upsert."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_landing import GOOD, HEADER
from tripwise.operators.facts import trip_facts_from_raw
from tripwise.plans import loading, refresh
from tripwise.schemas import RAW_COLUMNS, RAW_SCHEMA
from tripwise.session import new_database_name, new_work_dir, read_table
from tripwise.sources import tables
from tripwise.sources.landing import read_landing_folder


def trip(start, station=9):
    s = dt.datetime.fromisoformat(start)
    return (s, s + dt.timedelta(minutes=10), 600, station, "A", None, 59.9, 10.7, 10, "B", None, 59.91, 10.7)


def record(start, station=9):
    fields = list(GOOD)
    fields[0] = start
    fields[1] = (dt.datetime.fromisoformat(start) + dt.timedelta(minutes=10)).isoformat(sep=" ")
    fields[3] = str(station)
    return ",".join(fields)


def landing_lines(spark, files):
    """files: {path: [record, ...]}; every file gets the header line."""
    rows = []
    for path, records in files.items():
        for i, line in enumerate([HEADER] + records):
            rows.append((path, i + 1, line))
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def new_raw(spark, rows):
    db = new_database_name("test")
    work = new_work_dir(spark, "test")
    tables.create_database(spark, db, f"{work}/wh")
    table = f"`{db}`.raw_trips"
    tables.create_raw_table(spark, table)
    if rows:
        tables.append_rows(spark.createDataFrame(rows, RAW_SCHEMA), table, RAW_COLUMNS)
    return table, work


def starts(spark, table):
    rows = [(r.started_at, r.start_station_id) for r in tables.read_raw(spark, table).collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.datetime.min, r[1]))


@pytest.mark.parametrize(
    "latest, today, month, refresh_flag",
    [
        (None, "2024-03-15", None, None),
        ("2024-03-10", "2024-03-15", dt.date(2024, 3, 1), True),
        ("2024-02-27", "2024-03-01", dt.date(2024, 3, 1), True),
        ("2023-12-31", "2024-03-15", dt.date(2024, 1, 1), False),
        ("2024-05-01", "2024-03-15", dt.date(2024, 3, 1), True),
    ],
)
def test_next_load_month(spark, latest, today, month, refresh_flag):
    rows = [trip(f"{latest} 08:00:00")] if latest else []
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    lines = landing_lines(spark, {"trips/2024/03-000.csv": []})
    got = loading.next_load_month(spark, raw, lines, today).first()
    assert got.load_month == month and got.refresh == refresh_flag
    assert got.file_present == (month == dt.date(2024, 3, 1))


def test_incremental_without_file_leaves_table(spark):
    table, work = new_raw(spark, [trip("2024-01-31 08:00:00")])
    lines = landing_lines(spark, {"trips/2024/03-000.csv": [record("2024-03-02 08:00:00")]})
    outcome = loading.incremental_load(spark, table, lines, work, "2024-03-15").first()
    assert outcome.status == "no_file" and outcome.month == dt.date(2024, 2, 1)
    assert starts(spark, table) == [(dt.datetime(2024, 1, 31, 8), 9)]


def test_backfill_skips_missing_month_and_stops_before_today(spark):
    table, work = new_raw(spark, [])
    lines = landing_lines(
        spark,
        {
            "trips/2023/12-000.csv": [record("2023-12-05 08:00:00")],
            "trips/2024/02-000.csv": [record("2024-02-05 08:00:00")],
            "trips/2024/03-000.csv": [record("2024-03-05 08:00:00")],
        },
    )
    report = {r.month: r for r in loading.backfill(spark, table, lines, work, "2024-03-15", "2023-12-01").collect()}
    assert [report[m].status for m in sorted(report)] == ["loaded", "skipped", "loaded"]
    assert report[dt.date(2024, 2, 1)].loaded == 1
    assert [s for s, _ in starts(spark, table)] == [dt.datetime(2023, 12, 5, 8), dt.datetime(2024, 2, 5, 8)]


def test_reload_twice_is_stable_and_keeps_other_months(spark):
    table, work = new_raw(spark, [trip("2024-01-03 08:00:00"), trip("2025-01-03 08:00:00")])
    tables.append_rows(
        spark.createDataFrame([(None,) + trip("2024-01-04 08:00:00")[1:]], RAW_SCHEMA), table, RAW_COLUMNS
    )
    lines = landing_lines(spark, {"trips/2024/01-000.csv": [record("2024-01-05 08:00:00"), record("2024-01-06 08:00:00")]})
    loading.run_months(spark, table, lines, [dt.date(2024, 1, 1)], work + "-a")
    first = starts(spark, table)
    report = loading.run_months(spark, table, lines, [dt.date(2024, 1, 1)], work + "-b").first()
    assert starts(spark, table) == first and report.deleted == 2 and report.loaded == 2
    assert (dt.datetime(2025, 1, 3, 8), 9) in first
    assert tables.read_raw(spark, table).where(F.col("started_at").isNull()).count() == 1


def test_header_only_file_empties_month(spark):
    table, work = new_raw(spark, [trip("2024-01-03 08:00:00"), trip("2024-02-03 08:00:00")])
    lines = landing_lines(spark, {"trips/2024/01-000.csv": []})
    report = loading.run_months(spark, table, lines, [dt.date(2024, 1, 1)], work).first()
    assert (report.status, report.deleted, report.loaded) == ("loaded", 1, 0)
    assert starts(spark, table) == [(dt.datetime(2024, 2, 3, 8), 9)]


def test_stray_record_lands_in_its_own_month(spark):
    table, work = new_raw(spark, [trip("2024-02-03 08:00:00")])
    lines = landing_lines(spark, {"trips/2024/01-000.csv": [record("2024-01-05 08:00:00"), record("2024-02-01 00:10:00", 11)]})
    loading.run_months(spark, table, lines, [dt.date(2024, 1, 1)], work)
    assert len([s for s, _ in starts(spark, table) if s and s.month == 2]) == 2


def test_failed_write_keeps_old_month(spark, monkeypatch):
    table, work = new_raw(spark, [trip("2024-01-03 08:00:00")])
    lines = landing_lines(spark, {"trips/2024/01-000.csv": [record("2024-01-05 08:00:00")]})
    original = tables.overwrite_partitions

    def failing(spark_, df, table_, columns):
        # the write job itself fails on its first row
        original(spark_, df.withColumn("duration", F.raise_error(F.lit("disk full")).cast("long")), table_, columns)

    monkeypatch.setattr(tables, "overwrite_partitions", failing)
    report = loading.run_months(spark, table, lines, [dt.date(2024, 1, 1)], work).first()
    assert report.status == "failed"
    assert starts(spark, table) == [(dt.datetime(2024, 1, 3, 8), 9)]


def test_restart_after_interruption_equals_one_run(spark, monkeypatch):
    files = {
        "trips/2024/01-000.csv": [record("2024-01-05 08:00:00"), record("2024-02-01 00:05:00", 12)],
        "trips/2024/02-000.csv": [record("2024-02-06 08:00:00"), record("2024-01-31 23:50:00", 13)],
        "trips/2024/03-000.csv": [record("2024-03-07 08:00:00"), record("2024-02-29 23:55:00", 14)],
    }
    old = [trip("2024-01-02 08:00:00"), trip("2024-02-02 08:00:00"), trip("2024-03-02 08:00:00")]
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    lines = landing_lines(spark, files)

    uninterrupted, work = new_raw(spark, old)
    loading.run_months(spark, uninterrupted, lines, months, work)
    expected = starts(spark, uninterrupted)

    # stop after one month, then crash between the two steps of the second month
    table, work = new_raw(spark, old)
    loading.run_months(spark, table, lines, months, work, max_loads=1)
    original = tables.append_rows
    calls = {"n": 0}

    def crash(df, table_, columns, one_file=False):
        calls["n"] += 1
        raise RuntimeError("driver lost")

    monkeypatch.setattr(tables, "append_rows", crash)
    loading.run_months(spark, table, lines, months, work, max_loads=1)
    assert calls["n"] == 1
    monkeypatch.setattr(tables, "append_rows", original)
    loading.run_months(spark, table, lines, months, work)
    assert starts(spark, table) == expected


def test_upsert_keeps_replaces_and_inserts(spark):
    from tripwise.operators.facts import trip_facts
    from tripwise.operators.staging import staged_trips

    db = new_database_name("test")
    tables.create_database(spark, db, new_work_dir(spark, "test"))
    facts_table = f"`{db}`.trip_facts"
    a, b, c = trip("2024-01-03 08:00:00"), trip("2024-01-04 08:00:00"), trip("2024-02-04 08:00:00")
    b_changed = b[:2] + (601,) + b[3:]

    def batch(rows, now):
        return trip_facts(staged_trips(spark.createDataFrame(rows, RAW_SCHEMA), now), now)

    refresh.upsert_facts(spark, facts_table, batch([a, b], "2024-03-01 00:00:00"))
    run2 = batch([b_changed, c], "2024-04-01 00:00:00")
    refresh.upsert_facts(spark, facts_table, run2)
    got = {r.started_at: r for r in spark.table(facts_table).collect()}
    assert len(got) == 3
    assert got[a[0]].added_at == dt.datetime(2024, 3, 1) and got[a[0]].duration == 600
    assert got[b[0]].duration == 601 and got[b[0]].added_at == dt.datetime(2024, 4, 1)
    assert c[0] in got
    before = sorted(map(tuple, spark.table(facts_table).collect()))
    refresh.upsert_facts(spark, facts_table, run2)
    assert sorted(map(tuple, spark.table(facts_table).collect())) == before


def _bag(pdf):
    from collections import Counter

    return Counter(tuple(None if (v is None or v != v) else v for v in row) for row in pdf.itertuples(index=False, name=None))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_equals_month_by_month_replay(spark, data_dir, scale):
    """The job against a plain replay: for each month with a file, in order, drop its rows and add its records."""
    import pandas as pd

    from tripwise import jobs
    from tripwise.session import read_table
    from tripwise.sources.landing import accepted_records, parse_landing

    tables_dir = f"{data_dir}/{scale}"
    table = read_table(spark, tables_dir, "bike_trips").toPandas()
    records = accepted_records(parse_landing(read_table(spark, tables_dir, "trip_csv_lines"))).toPandas()
    records["file_month"] = pd.to_datetime(records["file_path"].str.extract(r"(\d{4})/(\d{2})")[0] + "-"
                                           + records["file_path"].str.extract(r"(\d{4})/(\d{2})")[1] + "-01")
    files = read_table(spark, tables_dir, "trip_csv_lines").select("file_path").distinct().toPandas()["file_path"]
    months = sorted({pd.Timestamp(f"{m[0]}-{m[1]}-01") for m in files.str.extract(r"(\d{4})/(\d{2})").values})
    for month in [m for m in months if pd.Timestamp("2023-01-01") <= m <= pd.Timestamp("2025-06-01")]:
        start = table["started_at"].dt.to_period("M").dt.to_timestamp()
        table = table[~(start == month)]
        table = pd.concat([table, records[records["file_month"] == month][RAW_COLUMNS]], ignore_index=True)
    got = jobs.backfill_load(spark, tables_dir).toPandas()[RAW_COLUMNS]
    assert _bag(got) == _bag(table[RAW_COLUMNS])


def test_month_ranges(spark):
    raw = spark.createDataFrame([trip("2024-02-10 08:00:00"), trip("2024-02-11 08:00:00")], RAW_SCHEMA)
    spine = {r.month: r.trips for r in loading.month_spine(spark, raw, "2024-01-31", "2024-03-01").collect()}
    assert spine == {dt.date(2024, 1, 1): 0, dt.date(2024, 2, 1): 2, dt.date(2024, 3, 1): 0}
    assert loading.month_spine(spark, raw, "2024-04-01", "2024-03-31").count() == 0
    assert loading.backfill_months("2024-01", "2024-03-15") == [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    assert loading.backfill_months("2024-03", "2024-03-15") == []
    lines = landing_lines(spark, {"trips/2024/02-000.csv": [], "trips/2024/02-001.csv": [], "trips/2030/01-000.csv": []})
    avail = {r.month: (r.files, r.available) for r in loading.month_availability(spark, lines, "2024-01-01", "2024-02-29").collect()}
    assert avail == {dt.date(2024, 1, 1): (0, False), dt.date(2024, 2, 1): (2, True)}


def test_routine_load_after_a_backfill_in_the_same_folder(spark):
    table, work = new_raw(spark, [trip("2024-01-05 08:00:00")])
    lines = landing_lines(spark, {"trips/2024/01-001.csv": [record("2024-01-06 08:00:00")], "trips/2024/02-001.csv": [record("2024-02-06 08:00:00")]})
    loading.backfill(spark, table, lines, work, today="2024-02-10", start="2024-01")
    for _ in range(2):
        report = loading.incremental_load(spark, table, lines, work, today="2024-02-10").first()
        assert (report["status"], report["loaded"]) == ("loaded", 1)
    assert [s.month for s, _ in starts(spark, table)] == [1, 2]


STRAY_FILES = {
    "trips/2024/01-000.csv": [record("2024-01-05 08:00:00"), record("2024-02-01 00:05:00", 12), record("2023-12-31 23:59:00", 15)],
    "trips/2024/02-000.csv": [record("2024-02-06 08:00:00"), record("2024-01-31 23:50:00", 13)],
}
STRAY_MONTHS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]


def test_two_tables_share_a_work_folder(spark):
    lines = landing_lines(spark, STRAY_FILES)
    first, work = new_raw(spark, [])
    second, _ = new_raw(spark, [])
    for table in (first, second):
        loading.run_months(spark, table, lines, STRAY_MONTHS, work)
    assert starts(spark, first) == starts(spark, second) != []


def test_a_repeated_backfill_repairs_the_table(spark):
    lines = landing_lines(spark, STRAY_FILES)
    table, work = new_raw(spark, [])
    loading.run_months(spark, table, lines, STRAY_MONTHS, work)
    tables.drop_month(spark, table, dt.date(2024, 2, 1))
    loading.run_months(spark, table, lines, STRAY_MONTHS, work)
    assert (dt.datetime(2024, 2, 6, 8), 9) in starts(spark, table)


def test_a_failed_month_loaded_late_ends_as_in_order(spark, monkeypatch):
    """January fails, February loads; the January trip in February's file survives the later load of January."""
    lines = landing_lines(spark, STRAY_FILES)
    expected_table, work = new_raw(spark, [])
    loading.run_months(spark, expected_table, lines, STRAY_MONTHS, work)

    table, work = new_raw(spark, [])
    original = tables.replace_month

    def failing(spark_, table_, month, rows, has_rows):
        if month == STRAY_MONTHS[0]:
            raise RuntimeError("disk full")
        original(spark_, table_, month, rows, has_rows)

    monkeypatch.setattr(tables, "replace_month", failing)
    report = loading.run_months(spark, table, lines, STRAY_MONTHS, work).collect()
    assert [r["status"] for r in report] == ["failed", "loaded"]
    monkeypatch.setattr(tables, "replace_month", original)
    loading.run_months(spark, table, lines, STRAY_MONTHS, work)
    assert starts(spark, table) == starts(spark, expected_table)


def test_a_crash_after_the_append_does_not_repeat_it(spark, monkeypatch):
    """The run dies once all, or only some, of the records that start elsewhere are written."""
    lines = landing_lines(spark, STRAY_FILES)
    old = [trip("2023-12-05 08:00:00"), trip("2024-01-02 08:00:00")]
    expected_table, work = new_raw(spark, old)
    loading.run_months(spark, expected_table, lines, STRAY_MONTHS[:1], work)
    original = tables.append_rows
    for written in ("true", "started_at < timestamp_ntz'2024-01-01 00:00:00'"):
        table, work = new_raw(spark, old)

        def crash(df, table_, columns, one_file=False, written=written):
            original(df.where(written), table_, columns, one_file)
            raise RuntimeError("driver lost")

        monkeypatch.setattr(tables, "append_rows", crash)
        report = loading.run_months(spark, table, lines, STRAY_MONTHS[:1], work).first()
        assert (report["status"], report["deleted"]) == ("failed", 1)
        monkeypatch.setattr(tables, "append_rows", original)
        loading.run_months(spark, table, lines, STRAY_MONTHS[:1], work)
        assert starts(spark, table) == starts(spark, expected_table)


def test_repair_reloads_only_incomplete_months(spark):
    files = STRAY_FILES | {"trips/2024/03-000.csv": [record("2024-03-05 08:00:00")] * 2, "trips/2024/04-000.csv": []}
    lines = landing_lines(spark, files)
    table, work = new_raw(spark, [trip("2024-04-02 08:00:00")])
    loading.run_months(spark, table, landing_lines(spark, files | {"trips/2024/03-000.csv": [record("2024-03-05 08:00:00")]}), [dt.date(2024, m, 1) for m in (1, 2, 3)], work)
    report = loading.repair_months(spark, table, lines, work, "2024-04-10", "2024-01").collect()
    assert [(r["month"], r["loaded"]) for r in report] == [(dt.date(2024, 3, 1), 2)]
    repaired = starts(spark, table)
    assert repaired.count((dt.datetime(2024, 3, 5, 8), 9)) == 2 and (dt.datetime(2024, 4, 2, 8), 9) in repaired
    assert loading.repair_months(spark, table, lines, work, "2024-04-10", "2024-01").count() == 0
    assert starts(spark, table) == repaired


def test_folder_of_plain_and_gzipped_files_reads_like_the_line_table(spark, tmp_path, sf0001):
    """Small read blocks cut the plain files in many places."""
    import gzip

    lines = read_table(spark, sf0001, "trip_csv_lines").toPandas().sort_values(["file_path", "line_no"])
    for number, (path, part) in enumerate(lines.groupby("file_path")):
        target = tmp_path / (path + (".gz" if number % 2 else ""))
        target.parent.mkdir(parents=True, exist_ok=True)
        text = "".join(line + "\n" for line in part["line"])
        (gzip.open if number % 2 else open)(target, "wt", encoding="utf-8", newline="").write(text)
    (tmp_path / "trips" / "notes.txt").write_text("not a landing file")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_landing_folder(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found["file_path"] = found["file_path"].str.extract(r"(trips/.*\.csv)")[0]
    order = ["file_path", "line_no"]
    assert found.sort_values(order).values.tolist() == lines[["file_path", "line_no", "line"]].values.tolist()


def test_refresh_of_changed_months_equals_a_full_one(spark):
    lines = landing_lines(spark, STRAY_FILES)
    old = [trip("2023-11-05 08:00:00"), trip("2023-12-05 08:00:00"), trip("2023-12-31 08:00:00")]
    results = []
    for refreshed in (refresh.refresh_changed_months, refresh.monthly_refresh):
        table, work = new_raw(spark, old)
        wh = refresh.Warehouse(table.split(".")[0].strip("`"))
        refresh.upsert_facts(spark, wh.facts, trip_facts_from_raw(tables.read_raw(spark, table), "2024-01-01 00:00:00"))
        refreshed(spark, wh, lines, work, "2024-01-20", "2024-01-20 00:00:00")
        results.append({r["started_at"]: r for r in spark.table(wh.facts).drop("start_month").collect()})
    changed, full = results
    plain = lambda rows: {k: [v for c, v in r.asDict().items() if c not in ("processed_at", "added_at")] for k, r in rows.items()}
    assert plain(changed) == plain(full) and len(full) == 6
    assert {k for k, r in changed.items() if r["added_at"] == dt.datetime(2024, 1, 1)} == {dt.datetime(2023, 11, 5, 8)}


def test_withdrawn_trips_move_to_the_archive_and_back(spark):
    table, _ = new_raw(spark, [])
    wh = refresh.Warehouse(table.split(".")[0].strip("`"))
    a, b, c = (trip(f"2024-0{m}-03 08:00:00") for m in (1, 1, 2))
    b = (b[0] + dt.timedelta(hours=1), b[1] + dt.timedelta(hours=1)) + b[2:]
    facts = lambda rows: trip_facts_from_raw(spark.createDataFrame(rows, RAW_SCHEMA), "2024-03-01 00:00:00")
    refresh.upsert_facts(spark, wh.facts, facts([a, b, c]))
    held = lambda name: sorted(r["started_at"] for r in spark.table(name).collect())
    for _ in range(2):  # the second run changes nothing
        refresh.purge_withdrawn(spark, wh, facts([a]))
        assert (held(wh.facts), held(wh.withdrawn)) == ([a[0]], [b[0], c[0]])
    refresh.upsert_facts(spark, wh.facts, facts([c]))
    refresh.purge_withdrawn(spark, wh, facts([a, c]))
    assert (held(wh.facts), held(wh.withdrawn)) == ([a[0], c[0]], [b[0]])


def test_history_gives_back_every_run(spark):
    table, _ = new_raw(spark, [])
    wh = refresh.Warehouse(table.split(".")[0].strip("`"))
    a, b, c, d = (trip(f"2024-0{m}-03 08:00:00") for m in (1, 2, 3, 4))
    corrected = b[:2] + (999,) + b[3:]
    unnamed = d[:4] + (None,) + d[5:]
    runs = {"2024-05-01": [a, b, unnamed], "2024-06-01": [a, corrected, c, unnamed], "2024-07-01": [a, corrected, c, unnamed], "2024-08-01": [a, b]}
    for day, rows in runs.items():
        refresh.record_history(spark, wh.history, trip_facts_from_raw(spark.createDataFrame(rows, RAW_SCHEMA), day), day)
    history = spark.table(wh.history)
    for day, rows in runs.items():
        valid = history.where(f"valid_from <= timestamp'{day}' and (valid_to is null or valid_to > timestamp'{day}')")
        assert sorted((r["started_at"], r["duration"]) for r in valid.collect()) == sorted((r[0], r[2]) for r in rows)
    assert history.where("valid_from = timestamp'2024-07-01' or valid_to = timestamp'2024-07-01'").count() == 0


def test_rows_are_written_by_month_without_a_sort(spark):
    table, _ = new_raw(spark, [trip("2024-01-03 08:00:00"), trip("2024-02-03 08:00:00")])
    with tables.month_writes(spark):
        plan = spark.sql(f"explain insert overwrite {table} select * from {table}").first()[0]
    assert "InsertIntoHadoopFs" in plan and "Sort" not in plan
    assert spark.conf.get(tables.OVERWRITE_MODE).lower() == "static"


def test_a_first_load_writes_rows_where_they_are(spark):
    table, _ = new_raw(spark, [])
    rows = [trip("2024-01-03 08:00:00"), trip("2024-02-03 08:00:00")]
    two_tasks = spark.createDataFrame(spark.sparkContext.parallelize(rows * 2, 2), RAW_SCHEMA)
    tables.append_rows(two_tasks, table, RAW_SCHEMA.fieldNames(), in_place=True)
    assert spark.table(table).count() == 4 and len(spark.table(table).inputFiles()) == 4
