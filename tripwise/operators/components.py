"""Connected components of an edge list by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import shared_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of an edge.

    In each round every node joins its first neighbour, itself included. Two rounds
    order nodes by id, which folds any star, and the third by a fresh hash, which shrinks
    long chains by a constant share. The loop ends when no
    edge is left, however long the chains are. Rows with a NULL end are ignored.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    links = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    steps: list[DataFrame] = []
    while not links.isEmpty():
        salt = len(steps)
        order = (lambda c: F.col(c)) if salt % 3 < 2 else (lambda c, s=salt: F.xxhash64(c, F.lit(s)))
        first = F.least(F.min(F.struct(order("v").alias("o"), F.col("v").alias("id"))), F.struct(order("u").alias("o"), F.col("u").alias("id")))
        step = links.groupBy("u").agg(first.alias("first")).select("u", F.col("first.id").alias("to")).checkpoint()
        steps.append(step)
        ends = [step.select(F.col("u").alias(c), F.col("to").alias(f"{c}_to")) for c in ("u", "v")]
        links = reduce(lambda rows, end: rows.join(end, end.columns[0]), ends, links)
        links = links.select(F.col("u_to").alias("u"), F.col("v_to").alias("v")).where("u <> v").distinct().checkpoint()
    if not steps:
        return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("u").alias("to"), F.col("to").alias("end"))
        found = steps.pop().join(later, "to", "left").select("u", F.coalesce("end", "to").alias("to"))
    least = found.groupBy("to").agg(F.min("u").alias("component"))
    return found.join(least, "to").select(F.col("u").alias("node"), F.least("component", "to").alias("component"))
