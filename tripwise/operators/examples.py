"""Starter models: a stacked id column, a filter on it, and the generic checks on both."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_example(raw: DataFrame) -> DataFrame:
    """Bag union of every row's start and end station id; NULLs kept."""
    return raw.select(F.col("start_station_id").alias("id")).unionAll(
        raw.select(F.col("end_station_id").alias("id"))
    )


def second_example(first: DataFrame, value: int = 1) -> DataFrame:
    """Rows of the first model whose id equals value; NULL never matches."""
    return first.where(F.col("id") == F.lit(value).cast("long"))


def model_test_results(models: dict[str, DataFrame], column: str = "id") -> DataFrame:
    """Unique and not-null checks on one column of each model, with failure counts.

    Both checks of a model are read off one count of rows per value.
    """
    value, n = F.col("value"), F.col("n")
    results = []
    for model, df in models.items():
        counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        failures = counts.agg(
            F.count_if(value.isNotNull() & (n > 1)).alias("unique"),
            F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).cast("long").alias("not_null"),
        )
        tests = F.array(*[F.struct(F.lit(test).alias("test"), F.col(test).alias("failures")) for test in ("unique", "not_null")])
        results.append(failures.select(F.lit(model).alias("model"), F.inline(tests)))
    return reduce(DataFrame.unionByName, results).withColumn("passed", F.col("failures") == 0)
