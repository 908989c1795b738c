"""Landing CSV parsing: record assembly, field rules and the accepted/rejected split."""

import csv
import datetime as dt
import io

import pytest

from tripwise.session import read_table
from tripwise.sources.landing import accepted_records, late_rows_audit, parse_landing, rejected_records

HEADER = (
    "started_at,ended_at,duration,start_station_id,start_station_name,start_station_description,"
    "start_station_latitude,start_station_longitude,end_station_id,end_station_name,"
    "end_station_description,end_station_latitude,end_station_longitude"
)
# a made-up valid record; each test changes one field of it
GOOD = [
    "2024-01-08 06:00:00", "2024-01-08 06:10:00", "600", "9", "A", "north side", "59.9", "10.7",
    "10", "B", "south side", "59.91", "10.7",
]


def lines_frame(spark, records, path="trips/2024/01-000.csv"):
    text = [HEADER] + records
    lines = []
    for record in text:
        lines.extend(record.split("\n"))
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no bigint, line string"
    )


def with_field(index, value):
    fields = list(GOOD)
    fields[index] = value
    return ",".join(fields)


def parse_one(spark, record):
    parsed = parse_landing(lines_frame(spark, [record])).collect()
    assert len(parsed) == 1
    return parsed[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-08 06:00:00.123000+00:00", dt.datetime(2024, 1, 8, 6, 0, 0, 123000)),
        ("2024-01-08 06:00:00+02:00", dt.datetime(2024, 1, 8, 6, 0)),
        ("2024-01-08T06:00:00.123456789", dt.datetime(2024, 1, 8, 6, 0, 0, 123456)),
        ("2024-01-08T06:00:00", dt.datetime(2024, 1, 8, 6, 0)),
    ],
)
def test_timestamps_accepted(spark, text, expected):
    row = parse_one(spark, with_field(0, text))
    assert row.reason is None and row.started_at == expected


@pytest.mark.parametrize("text", ["junk", "not recorded", "2025-02-30 08:00:00", "31.12.2024 08:00", "2024-01-08"])
def test_bad_timestamps_rejected(spark, text):
    row = parse_one(spark, with_field(0, text))
    assert row.reason == "bad_value"


def test_decimal_in_integer_rejected(spark):
    assert parse_one(spark, with_field(2, "11.5")).reason == "bad_value"


def test_quoted_text_with_doubled_quotes(spark):
    row = parse_one(spark, with_field(4, '"a ""q"", b"'))
    assert row.reason is None and row.start_station_name == 'a "q", b'


def test_quoted_line_break_is_one_record(spark):
    row = parse_one(spark, with_field(5, '"first line\nsecond line"'))
    assert row.reason is None and row.start_station_description == "first line\nsecond line"
    assert row.line_no == 2


def test_empty_fields(spark):
    row = parse_one(spark, with_field(9, ""))
    assert row.reason is None and row.end_station_name is None
    row = parse_one(spark, with_field(9, '""'))
    assert row.reason is None and row.end_station_name == ""


@pytest.mark.parametrize("record", [",".join(GOOD[:12]), ",".join(GOOD + ["extra"])])
def test_wrong_field_count_rejected(spark, record):
    assert parse_one(spark, record).reason == "field_count"


def test_header_only_file_has_no_records(spark):
    assert parse_landing(lines_frame(spark, [])).count() == 0


def test_multi_line_records_across_chunks(spark, monkeypatch):
    import tripwise.sources.landing as landing

    # tiny chunks so records cross chunk borders
    monkeypatch.setattr(landing, "CHUNK_LINES", 3)
    records = [with_field(5, f'"part {i}\nrest {i}"') if i % 2 else with_field(3, str(100 + i)) for i in range(12)]
    parsed = landing.parse_landing(lines_frame(spark, records)).orderBy("line_no").collect()
    assert len(parsed) == 12 and all(r.reason is None for r in parsed)
    assert [r.start_station_description for r in parsed][1] == "part 1\nrest 1"


def _python_records(lines_pdf):
    """Every record of every file by Python's csv module, as a brute-force count."""
    out = {}
    for path, group in lines_pdf.sort_values(["file_path", "line_no"]).groupby("file_path"):
        reader = csv.reader(io.StringIO("\n".join(group.line)))
        rows = list(reader)[1:]
        out[path] = rows
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_plus_rejected_is_every_record(spark, data_dir, scale):
    lines = read_table(spark, f"{data_dir}/{scale}", "trip_csv_lines")
    parsed = parse_landing(lines).cache()
    expected = _python_records(lines.toPandas())
    total = sum(len(v) for v in expected.values())
    accepted, rejected = accepted_records(parsed).count(), rejected_records(parsed).count()
    assert accepted + rejected == parsed.count() == total
    by_count = sum(1 for rows in expected.values() for r in rows if len(r) != 13)
    assert rejected_records(parsed).where("reason = 'field_count'").count() == by_count
    audit = {r.file_month: r for r in late_rows_audit(lines).collect()}
    assert sum(r.records for r in audit.values()) == accepted


def test_long_quoted_field_with_commas_and_quotes(spark):
    text = 'x, "" y ' * 3000
    row = parse_one(spark, with_field(5, '"' + text + '"'))
    assert row.reason is None and row.start_station_description == text.replace('""', '"')


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
def test_a_stray_quote_costs_at_most_its_own_record(spark, monkeypatch, chunk):
    """Made-up names with quotes inside, never closed, or closed early, and one that spans lines; any cut into chunks gives the same."""
    from tripwise.sources import landing

    monkeypatch.setattr(landing, "CHUNK_LINES", chunk)
    names = ['Bar 5" pipe', "plain", '"two\nlines, ""quoted"""', '"never closed', "next", '"', "after", '"closed" early', '"last"']
    parsed = parse_landing(lines_frame(spark, [with_field(4, n) for n in names])).orderBy("line_no").collect()
    assert [r.start_station_name for r in parsed] == ['Bar 5" pipe', "plain", 'two\nlines, "quoted"', '"never closed', "next", '"', "after", '"closed" early', "last"]
    assert all(r.reason is None for r in parsed)


def test_a_quoted_empty_number_is_null(spark):
    row = parse_one(spark, with_field(2, '""'))
    assert row.reason is None and row.duration is None
    assert parse_one(spark, with_field(4, '""')).start_station_name == ""


def test_lines_are_spread_before_they_are_matched(spark, sf0001):
    lines = read_table(spark, sf0001, "trip_csv_lines")
    plan = parse_landing(lines)._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" in plan and "RLIKE" not in plan[plan.rindex("Exchange") :]
