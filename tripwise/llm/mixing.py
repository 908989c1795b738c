"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times it should appear. Of all rates that
give every source its target number of tokens and every kind of document, such as a
language, its former share of them, the chosen ones stray least, in relative entropy,
from the base rates. They are the base rates under an exponential tilt with one
multiplier per source and one per kind, bounded by the most copies allowed. Newton steps
on the dual find the multipliers, and rates are rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import shared_dir

#: Newton steps of each family of multipliers, and those of the sources after the last one of the kinds.
STEPS = 8
LAST_STEPS = 3
#: Bound of a kind's multiplier: a kind that needs more tilt than this misses its share instead.
MOST_TILT = 2.0
#: Rates are summed as whole multiples of 1 / UNIT, so reruns round alike.
UNIT = 1 << 20


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Tokens to take from each source: ``source``, ``source_size`` and ``target``.

    Sources in code point order, NULL last, take the weights in turn. They share
    ``share`` times all tokens by weight; none gets more than ``most`` times its own,
    and what is over goes to the others by weight. With sources sorted by how early
    they fill up, the common level follows from running sums.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full = (F.col("source_size") * most / F.col("weight")).alias("full")
    ranked = sources.withColumn("weight", turn).select("*", full)
    filling = Window.orderBy("full", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(every) * share - taken) / left
    levels = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(every)
    target = F.least(F.col("source_size") * most, F.coalesce(common * F.col("weight"), F.col("source_size") * most))
    return levels.select("source", "source_size", target.alias("target"))


def _rate(multiplier: Column, most: float) -> Column:
    """Base rate under the tilt; it tends to 0 and to ``most`` at the ends."""
    tilted = F.col("base") * F.exp(multiplier)
    return most * tilted / (tilted + most - F.col("base"))


def _newton_step(groups: DataFrame, family: str, across: str, goal: Column, most: float) -> DataFrame:
    """Move the multipliers of one family (``source`` or ``kind``) towards taking the share ``goal`` of its capacity."""
    # ordered, so that sums of doubles agree between reruns
    window = Window.partitionBy(family).orderBy(across, "base").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate, tilt = _rate(F.col("by_source") + F.col("by_kind"), most), f"by_{family}"
    found = groups.withColumn("rate", rate).withColumns(
        {
            "whole": F.sum("size").over(window) * float(most),
            "taken": F.sum(F.col("size") * F.col("rate")).over(window),
            "slope": F.sum(F.col("size") * F.col("rate") * (1 - F.col("rate") / most)).over(window),
        }
    )
    taken = F.try_divide("taken", "whole")
    logit = lambda share: F.ln(share / (1 - share))
    step = (logit(taken) - logit(goal)) * taken * (1 - taken) * F.try_divide("whole", "slope")
    moved = F.when((goal > 0) & (goal < 1) & (taken > 0) & (taken < 1), F.col(tilt) - step).otherwise(F.col(tilt))
    if family == "kind":
        moved = F.greatest(F.lit(-MOST_TILT), F.least(F.lit(MOST_TILT), moved))
    return found.withColumn(tilt, moved).drop("rate", "whole", "taken", "slope")


def balanced_rates(groups: DataFrame, most: float, kinds: bool = True) -> DataFrame:
    """Add ``rate`` to groups of documents that share a source, a kind and a base rate.

    Groups hold source, kind, base (over 0 and under ``most``), size, the source's
    target, and ``share``, the copies of a token that each kind should get on average.
    Newton steps move the multipliers of all kinds and of all sources in turn. Within a
    family these don't touch each other, so each needs only its own sums. The sources come
    last and without a bound: where both families cannot be met, their targets are.
    """
    source = Window.partitionBy("source")
    goal = F.coalesce(F.try_divide(F.col("target"), F.col("room")), F.lit(0.0))
    found = groups.withColumns({"room": F.sum("size").over(source) * float(most), "by_source": F.lit(0.0), "by_kind": F.lit(0.0)})
    if kinds:
        shared_dir(groups.sparkSession)
        for _ in range(STEPS):
            found = _newton_step(found, "source", "kind", goal, most)
            # the two families are shuffled differently: checkpoints keep the plan short
            found = _newton_step(found, "kind", "source", F.col("share") / most, most).checkpoint()
    for _ in range(LAST_STEPS if kinds else STEPS):
        found = _newton_step(found, "source", "kind", goal, most)
    rate = F.when(F.col("room") <= 0, F.lit(0.0)).when(goal >= 1, F.lit(float(most))).when(goal <= 0, F.lit(0.0))
    return found.select("source", "kind", "base", rate.otherwise(_rate(F.col("by_source") + F.col("by_kind"), most)).alias("rate"))


def copies(documents: DataFrame, targets: DataFrame, most: int = 2, base: str | None = None, kind: str | None = None) -> DataFrame:
    """Add source_size, target and ``copies`` to rows with doc_id, source and size.

    Within a source, rates add up along its documents in size order, and a document gets
    a copy for each whole number passed. So the tokens taken stay within about one
    document of the target. The order is cut into size classes and hashed parts whose
    totals are added up first; no source is ordered in one task. ``base`` names a column
    of base rates, 1 by default. ``kind`` names a column, such as the language, whose
    values should keep their shares of all tokens as far as the targets allow. NULL sources form one source, rows of size 0 give no
    tokens, and columns of other names pass through.
    """
    rows = documents.drop("source_size", "target", "copies")
    rows = rows.withColumn("_base", F.col(base).cast("double") if base else F.lit(1.0))
    rows = rows.withColumn("_kind", F.col(kind).cast("string") if kind else F.lit(None).cast("string"))
    totals = rows.groupBy("source", F.col("_kind").alias("kind"), F.col("_base").alias("base")).agg(F.sum("size").alias("size"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    every = Window.partitionBy()
    goals = targets.withColumn("share", F.try_divide(F.sum("target").over(every), F.sum("source_size").over(every)))
    aimed = totals.join(goals, same(totals, goals)).select(totals["source"], "kind", "base", "size", "target", "share")
    rates = balanced_rates(aimed, most, kind is not None).withColumnsRenamed({"base": "_base", "kind": "_kind"})
    rated = targets.join(rates, same(targets, rates)).select(targets["source"], "source_size", "target", "_kind", "_base", "rate")
    alike = same(rows, rated) & rows["_kind"].eqNullSafe(rated["_kind"]) & (rows["_base"] == rated["_base"])
    rows = rows.join(rated, alike).drop(rated["source"], rated["_kind"], rated["_base"])
    share = F.round(F.col("rate") * UNIT).cast("bigint")
    rows = rows.withColumns(
        {
            "_share": share,
            "_class": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
            "_part": F.pmod(F.xxhash64("doc_id"), F.lit(64)).cast("int"),
        }
    )
    cut = ["source", "_class", "_part"]
    parts = rows.groupBy(*cut).agg(F.sum("_share").alias("_all"))
    along = Window.partitionBy("source").orderBy("_class", "_part")
    parts = parts.select(*(F.col(c).alias(f"{c}_") for c in cut), (F.sum("_all").over(along) - F.col("_all")).alias("_before"))
    here = Window.partitionBy(*cut).orderBy("size", F.xxhash64("doc_id", F.lit(1)), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_until", F.sum("_share").over(here))
    matched = rows["source"].eqNullSafe(parts["source_"]) & (rows["_class"] == parts["_class_"]) & (rows["_part"] == parts["_part_"])
    end = F.col("_before") + F.col("_until") + UNIT // 2
    number = F.floor(end / UNIT) - F.floor((end - F.col("_share")) / UNIT)
    joined = rows.join(parts, matched).withColumn("copies", number.cast("int"))
    return joined.drop("_base", "_kind", "rate", "_share", "_class", "_part", "_until", "_before", *(f"{c}_" for c in cut))


def expand(mixed: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says; the column is dropped."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy", "copies")
