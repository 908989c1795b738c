"""Trip and route keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(ts: Column) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS'.

    Built from the string cast, which does not depend on the session time zone,
    with the fraction right-padded to six digits.
    """
    text = ts.cast("string")
    fraction = F.coalesce(F.substring(text, 21, 6), F.lit(""))
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(fraction, 6, "0"))


def surrogate_key(started_at: Column, ended_at: Column, start_id: Column, end_id: Column) -> Column:
    """trip_id: lower-case hex MD5 of the natural key joined with hyphens."""
    return F.md5(
        F.concat_ws(
            "-",
            timestamp_text(started_at),
            timestamp_text(ended_at),
            start_id.cast("string"),
            end_id.cast("string"),
        )
    )


def route_id(start_id: Column, end_id: Column) -> Column:
    """Direction-free route key: smaller id, hyphen, larger id, compared as numbers."""
    return F.concat(
        F.least(start_id, end_id).cast("string"),
        F.lit("-"),
        F.greatest(start_id, end_id).cast("string"),
    )


def row_digest(columns: list[str]) -> Column:
    """128 bits that stand for the values of some columns: equal for equal rows, NULLs and NaNs included."""
    # a hash passes over NULLs, so where they are takes part as well
    gaps = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), gaps, *columns).alias(f"h{seed}") for seed in (1, 2)])
