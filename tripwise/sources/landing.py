"""Landing CSV files, given as a table of lines (file_path, line_no, line).

A month's file is published as one or more numbered files under
``.../YYYY/MM-NNN.csv``. Line 1 of each file is a header. Fields bind by position
to the raw schema. A quoted field may hold a line break, so a record can span
lines. Only a quote at the start of a field opens a quoted one; a quote anywhere else in
plain text is text. A line that begins with two timestamps begins a record whatever
came before, so a quote that is never closed costs no more than its own record.

Whether a line starts inside quotes thus depends on all lines before it. Each line maps
that state before it to the state after it, and such maps compose, so they are composed
in two levels: lines are cut into fixed-size chunks, each chunk is ordered on its
own, and only one summary row per chunk is ordered per file. No file, however large, has
to be ordered in a single task. Lines are then regrouped by record start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tripwise.schemas import RAW_SCHEMA

# Lines per chunk of the two-level running state.
CHUNK_LINES = 1 << 16

FILE_MONTH_PATTERN = r"(\d{4})/(\d{2})[^/]*$"

# A quoted field with what may follow its closing quote, or plain text up to a comma.
# Possessive quantifiers match long runs without backtracking (or deep recursion).
QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'
LEADING_COMMA_FIELD = rf",({QUOTED}|[^,]*+)"
# Whole fields, then one that is still open at the end of the line.
OPEN_FIELD = rf'(?:(?:{QUOTED}|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'
OPENS = rf"^{OPEN_FIELD}"
# For a line that starts inside quotes: no quote closes them, or another field is left open.
STAYS_OPEN = rf'^(?:[^"]++|"")*+(?:\z|"[^,]*+,{OPEN_FIELD})'
TWO_TIMES = r'^(?:"?\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}[^,"]*+"?,){2}'

TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"
DECIMAL_TEXT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def file_month(path: Column) -> Column:
    """First day of the month a landing file is for, from the YYYY/MM in its path; NULL for no such month."""
    year = F.regexp_extract(path, FILE_MONTH_PATTERN, 1)
    month = F.regexp_extract(path, FILE_MONTH_PATTERN, 2)
    return F.when((year != "") & month.between("01", "12"), F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def month_path_filter(month: dt.date) -> Column:
    """Paths that hold a month's YYYY/MM; a plain substring test the Parquet scan can push down."""
    return F.col("file_path").contains(f"{month.year:04d}/{month.month:02d}")


def _running_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Composes the maps of all rows before each one: its state is (``set``, or the first state if NULL) + ``flips``, modulo 2.

    A row maps state 0 to ``out0`` and 1 to ``out1``. If these are equal, what came before no
    longer matters; if they are swapped, the state flips.
    """
    before, upto = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    flip = ((F.col("out0") == 1) & (F.col("out1") == 0)).cast("int")
    rows = rows.withColumn("_set", F.when(F.col("out0") == F.col("out1"), (F.col("out0") + F.sum(flip).over(upto)) % 2))
    flips = F.coalesce(F.sum(flip).over(before), F.lit(0)) % 2
    return rows.withColumns({"set": F.last("_set", ignorenulls=True).over(before), "flips": flips}).drop("_set")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records: (file_path, line_no of the first line, record).

    Lines of a record are joined with one line break. Header lines are dropped.
    """
    c = F.col
    opens, stays = c("line").rlike(OPENS).cast("int"), c("line").rlike(STAYS_OPEN).cast("int")
    begins = c("line").rlike(TWO_TIMES)
    # Chunks are spread first, as one task may read a whole file, which holds millions of lines to match.
    # A chunk is never NULL, so both uses of the spread lines have the same plan and share one shuffle.
    chunk = F.coalesce(F.floor(c("line_no") / CHUNK_LINES), F.lit(0)).alias("chunk")
    chunked = lines.select("file_path", "line_no", "line", chunk).where("file_path is not null and line_no is not null").repartition("file_path", "chunk")
    marked = chunked.select("file_path", "line_no", "line", "chunk", opens.alias("out0"), F.when(begins, opens).otherwise(stays).alias("out1"), begins.alias("begins"))
    in_chunk = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    marked = _running_state(marked, in_chunk)
    for incoming in (0, 1):
        marked = marked.withColumn(f"inside{incoming}", (F.coalesce("set", F.lit(incoming)) + c("flips")) % 2 * (~c("begins")).cast("int"))

    # One row per chunk: its own map, and its last record start under either incoming state.
    final = F.max(F.struct("line_no", *[((F.coalesce("set", F.lit(i)) + c("flips")) % 2).alias(f"in{i}") for i in (0, 1)], "out0", "out1"))
    chunks = marked.groupBy("file_path", "chunk").agg(final.alias("_last"), *[F.max(F.when(c(f"inside{i}") == 0, c("line_no"))).alias(f"last{i}") for i in (0, 1)])
    after = lambda i: F.when(c(f"_last.in{i}") == 0, c("_last.out0")).otherwise(c("_last.out1")).alias(f"out{i}")
    per_file = Window.partitionBy("file_path").orderBy("chunk")
    chunks = _running_state(chunks.select("file_path", "chunk", "last0", "last1", after(0), after(1)), per_file)
    chunks = chunks.withColumn("incoming", (F.coalesce("set", F.lit(0)) + c("flips")) % 2)
    chunks = chunks.withColumn("last_start", F.when(c("incoming") == 0, c("last0")).otherwise(c("last1")))
    chunks = chunks.withColumn("carried_start", F.max("last_start").over(per_file.rowsBetween(Window.unboundedPreceding, -1))).select(
        "file_path", "chunk", "incoming", "carried_start"
    )

    starts = marked.join(chunks, ["file_path", "chunk"]).withColumn(
        "is_start", F.when(c("incoming") == 0, c("inside0")).otherwise(c("inside1")) == 0
    )
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn(
        "rec_start",
        F.coalesce(F.max(F.when(c("is_start"), c("line_no"))).over(upto), c("carried_start")),
    )

    # One grouped regroup of every line by its record start. Spark computes the
    # window chain above once; a union of single- and multi-line branches would
    # recompute it (scan, shuffle and sort) for each branch.
    grouped = starts.where(c("rec_start") > 1).groupBy("file_path", "rec_start").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")
    )
    return grouped.select(
        "file_path",
        c("rec_start").alias("line_no"),
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record"),
    )


def _timestamp(text: Column) -> Column:
    """ISO date and time; the fraction is cut to microseconds and any offset dropped."""
    normal = F.regexp_replace(text, TIMESTAMP_TEXT, "$1 $2.$3")
    normal = F.when(normal.endswith("."), F.concat(normal, F.lit("0"))).otherwise(normal)
    return F.when(text.rlike(TIMESTAMP_TEXT), normal.try_cast("timestamp_ntz"))


def _typed(text: Column, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return _timestamp(text)
    if data_type == "bigint":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if data_type == "double":
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return text


def _unquote(field: Column) -> Column:
    """A quoted field loses its quotes and doubled quotes; an unquoted empty field is NULL."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def parse_records(records: DataFrame) -> DataFrame:
    """Split records into the 13 raw fields and convert them; flag what fails.

    Adds the typed raw columns, ``n_fields`` and ``reason``: NULL for an accepted
    record, 'field_count' when it does not have exactly 13 fields, else
    'bad_value' when a non-empty field does not convert to its column's type.
    An unquoted empty field is NULL; a quoted empty field is the empty text, or NULL in
    a column of another type.

    Each stage is its own projection (split, unquote, convert, classify), so
    every field is split, unquoted and converted once per record.
    """
    c = F.col
    names = [f.name for f in RAW_SCHEMA.fields]
    fields = F.regexp_extract_all(F.concat(F.lit(","), c("record")), F.lit(LEADING_COMMA_FIELD), 1)
    split = records.select("file_path", "line_no", "record", fields.alias("_f"))
    texts = split.select(
        "file_path", "line_no", "record", F.size("_f").alias("n_fields"), F.transform("_f", _unquote).alias("_t")
    )
    typed = texts.select(
        "file_path",
        "line_no",
        "record",
        "n_fields",
        "_t",
        *[_typed(F.get(c("_t"), i), f.dataType.simpleString()).alias(f.name) for i, f in enumerate(RAW_SCHEMA.fields)],
    )
    all_convert = None
    for i, name in enumerate(names):
        ok = (F.coalesce(F.get(c("_t"), i), F.lit("")) == "") | c(name).isNotNull()
        all_convert = ok if all_convert is None else (all_convert & ok)
    reason = F.when(c("n_fields") != len(names), "field_count").when(~all_convert, "bad_value")
    outcome = F.struct(
        c("file_path"), c("line_no"), c("record"), *[c(n) for n in names], c("n_fields"), reason.alias("reason")
    )
    # A one-element inline is an evaluation boundary: a later filter on `reason` cannot be
    # pushed below it, where it would re-run the split and conversions once per reference.
    return typed.select(F.inline(F.array(outcome)))


def parse_landing(lines: DataFrame) -> DataFrame:
    """Every record of the given landing lines, typed, with its file month and reject reason."""
    parsed = parse_records(assemble_records(lines))
    return parsed.withColumn("file_month", file_month(F.col("file_path")))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Accepted records: file_path, line_no and the 13 raw columns."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_path", "line_no", *[f.name for f in RAW_SCHEMA.fields]
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: file_path, line_no, the record text and why it was rejected."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "record", "reason")


def month_lines(lines: DataFrame, month: dt.date) -> DataFrame:
    """The lines of one month's landing files."""
    return lines.where(month_path_filter(month)).where(file_month(F.col("file_path")) == F.lit(month.isoformat()).cast("date"))


def late_rows_audit(lines: DataFrame) -> DataFrame:
    """Per landing-file month: accepted records, and those starting before, after or without a start."""
    c = F.col
    months = lines.select(file_month(c("file_path")).alias("file_month")).distinct().where(c("file_month").isNotNull())
    parsed = parse_landing(lines).where(c("reason").isNull())
    start_month = F.trunc(c("started_at").cast("date"), "month")
    counts = parsed.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(start_month < c("file_month")).alias("before_month"),
        F.count_if(start_month > c("file_month")).alias("after_month"),
        F.count_if(c("started_at").isNull()).alias("null_start"),
    )
    names = ["records", "before_month", "after_month", "null_start"]
    return months.join(counts, "file_month", "left").select(
        "file_month", *[F.coalesce(c(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all CSV files below a folder, plain or gzipped, as (file_path, line_no, line).

    Spark reads large plain files in blocks. Lines are numbered within each block, and the
    blocks' sizes are summed to number them within the file, so no file is put in order in
    one task; a gzipped file can't be cut and is one block. A carriage return that ends
    a line is dropped.
    """
    c = F.col
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    text = text.select(c("_metadata.file_path").alias("file_path"), c("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("line"))
    text = text.where(c("file_path").rlike(r"\.csv(\.gz)?$"))
    sizes = text.groupBy("file_path", "block").agg(F.count("*").alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("file_path").orderBy("block")) - c("lines")
    inside = F.row_number().over(Window.partitionBy("file_path", "block").orderBy("at"))
    numbered = text.withColumn("inside", inside).join(sizes.withColumn("earlier", earlier), ["file_path", "block"])
    return numbered.select("file_path", (c("earlier") + c("inside")).alias("line_no"), "line")
