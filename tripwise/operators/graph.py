"""The station network: damped random-walk rank and connected components.

Both are iterative DataFrame jobs over the aggregated edge list (one row per
station pair, bounded by the station catalogue however many trips there are).
Each iteration is one small join and aggregate whose result is written with a
reliable checkpoint: the next iteration reads that copy, so neither the plan nor
the lineage grows with the number of iterations, and a lost executor never
replays the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.components import connected_components
from tripwise.session import shared_dir


def station_pairs(facts: DataFrame) -> DataFrame:
    """Trips per directed station pair, round trips included, written once for all later steps."""
    shared_dir(facts.sparkSession)
    pairs = facts.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
    return pairs.agg(F.count(F.lit(1)).alias("w")).checkpoint()


def station_nodes(pairs: DataFrame) -> DataFrame:
    """Every station id at either end of a pair."""
    return pairs.select(F.explode(F.array("src", "dst")).alias("station_id")).distinct()


def station_importance_rank(
    facts: DataFrame, damping: float = 0.85, tol: float = 1e-6, block: int = 10
) -> DataFrame:
    """Weighted PageRank with teleport (1 - damping) / N and dangling mass spread evenly.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum_{u dangling} r(u) / N).

    With uniform teleport and uniform dangling spread, r is the normalised solution
    of x = d * M^T x + (1-d)/N, where M holds only the real out-edges. That
    iteration needs no global sum per step: each step is one join and one grouped
    sum, checkpointed, and convergence is checked once every ``block`` steps; x is
    normalised to sum 1 at the end.
    """
    c = F.col
    pairs = station_pairs(facts)
    nodes = station_nodes(pairs).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(0.0).alias("rank"))
    edges = pairs.where("src <> dst")
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (c("w") / c("out_w")).alias("p")).checkpoint(eager=True)
    )
    teleport = (1.0 - damping) / n
    x = nodes.select("station_id", F.lit(1.0 / n).alias("x")).checkpoint(eager=True)
    zeros = nodes.select("station_id", F.lit(0.0).alias("inflow"))
    change = None
    while change is None or change >= tol:
        previous = x
        for _ in range(block):
            # one shuffle per step: edge contributions and a zero per node, summed per node
            inflow = transitions.join(x.select(c("station_id").alias("src"), "x"), "src").select(
                c("dst").alias("station_id"), (c("x") * c("p")).alias("inflow")
            )
            x = (
                inflow.unionByName(zeros)
                .groupBy("station_id")
                .agg((F.lit(teleport) + damping * F.sum("inflow")).alias("x"))
                .checkpoint(eager=True)
            )
        change = (
            x.join(previous.select("station_id", c("x").alias("_old")), "station_id")
            .agg(F.max(F.abs(c("x") - c("_old")) / c("_old")))
            .first()[0]
        )
    total = x.agg(F.sum("x")).first()[0]
    return x.select("station_id", (c("x") / F.lit(total)).alias("rank"))


def station_network_components(facts: DataFrame) -> DataFrame:
    """Connected components of the undirected station graph, labelled by their smallest station id."""
    pairs = station_pairs(facts)
    found = connected_components(pairs, "src", "dst")
    labels = station_nodes(pairs).join(found, F.col("station_id") == F.col("node"), "left")
    return labels.select("station_id", F.coalesce("component", "station_id").alias("component_id"))
