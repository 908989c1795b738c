"""A Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

Rows are the leaves of one tree per source, in order of their ids, and the trees' roots
are the leaves of a last one. No leaf is sorted to find its place: the ids of a source
form a bitmap, kept as 64-bit words with running popcounts, and the rank of an id's bit is
its place. Leaves are then grouped in blocks of 4096 places, each an array of slots that
is reduced three levels at a time, so a tree of any size takes a few short rounds.
"""

from __future__ import annotations

import math
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.session import new_work_dir, shared_dir

#: Nodes under one parent.
FAN = 16
#: Levels that one task reduces, and the nodes it then holds.
LEVELS = 3
BLOCK = FAN**LEVELS
#: Ids whose words share one running popcount, on average.
CHUNK_IDS = 1 << 16
PATH = [T.StructField("subroot", T.StringType()), *(T.StructField(n, T.ArrayType(T.StringType())) for n in ("before", "after"))]


def record_digest(*columns: Column) -> Column:
    """SHA-256 of some values, each with its length in UTF-8 bytes so that no two records read alike; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduced(nodes: list[str], width: int) -> list[list[str]]:
    """The levels over a block of nodes, itself first, until one node is left; ``width`` counts the nodes of the whole tree."""
    levels = [nodes]
    while width > 1 and len(levels) <= LEVELS:
        levels.append([digest("".join(levels[-1][i : i + FAN])) for i in range(0, len(levels[-1]), FAN)])
        width = math.ceil(width / FAN)
    return levels


def siblings(levels: list[list[str]], before: list[str], after: list[str]) -> list[tuple[list[str], list[str]]]:
    """For each node of the lowest level: what stands before and after it and its ancestors, up to the root.

    ``before`` and ``after`` are those of the block's own top node.
    """
    paths = [(before, after)]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i - i % FAN : i - i % FAN + FAN] for i in range(0, len(nodes), FAN)]
        paths = [(["".join(runs[i // FAN][: i % FAN]), *paths[i // FAN][0]], ["".join(runs[i // FAN][i % FAN + 1 :]), *paths[i // FAN][1]]) for i in range(len(nodes))]
    return paths


def _slots(part: pa.Table) -> tuple[list[int], list[str], int]:
    """Each row's slot in its block, the slots' digests (the smallest where rows share an id), and the tree's width."""
    places = [pos % BLOCK for pos in part["pos"].to_pylist()]
    nodes = [""] * (max(places) + 1)
    for place, leaf in zip(places, part["digest"].to_pylist()):
        nodes[place] = min(nodes[place] or leaf, leaf)
    return places, nodes, part["n"][0].as_py()


def _climb(nodes: DataFrame, widest: int) -> list[DataFrame]:
    """The nodes, then their ancestors every LEVELS levels, until each tree is down to one node."""

    def top(part: pa.Table) -> pa.Table:
        _, slots, width = _slots(part)
        values = [part["tree"][0].as_py(), math.ceil(width / BLOCK), part["pos"][0].as_py() // BLOCK, reduced(slots, width)[-1][0]]
        return pa.table({name: [value] for name, value in zip(("tree", "n", "pos", "digest"), values)})

    stages = [nodes]
    while widest > 1:
        blocks = stages[-1].select("tree", "n", "pos", "digest").groupBy("tree", F.floor(F.col("pos") / BLOCK))
        stages.append(blocks.applyInArrow(top, "tree string, n bigint, pos bigint, digest string").checkpoint())
        widest = math.ceil(widest / BLOCK)
    return stages


def _descend(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first stage's rows with their paths, given those of the top nodes (tree, block, subroot, before, after)."""

    def below(part: pa.Table, over: pa.Table) -> pa.Table:
        places, slots, width = _slots(part)
        paths = siblings(reduced(slots, width), over["before"][0].as_py(), over["after"][0].as_py())
        part = part.drop_columns("block").append_column("subroot", pa.array([over["subroot"][0].as_py()] * len(part), pa.string()))
        for side, name in enumerate(("before", "after")):
            part = part.append_column(name, pa.array([paths[place][side] for place in places], pa.list_(pa.string())))
        return part

    for stage in [*reversed(stages[1:-1]), stages[0]]:
        blocks = stage.withColumn("block", F.floor(F.col("pos") / BLOCK)).groupBy("tree", "block")
        found = blocks.cogroup(above.groupBy("tree", "block")).applyInArrow(below, T.StructType([*stage.schema.fields, *PATH]))
        above = found.select("tree", F.col("pos").alias("block"), "subroot", "before", "after")
    return found


def _with_places(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's place in its tree (``pos``) and the tree's number of places (``n``): the rank of its id's bit."""
    known = leaves.agg(F.min("id"), F.max("id"), F.count("id")).first()
    spread = (known[1] - known[0] + 1) / known[2] if known[2] else 1
    chunk = F.shiftright("word", max(0, int(math.log2(spread * CHUNK_IDS / 64)))).alias("chunk")
    word, bit = F.shiftright("id", 6).alias("word"), F.col("id").bitwiseAND(F.lit(63)).cast("int")
    words = leaves.groupBy("tree", word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    words = words.select("tree", chunk, "word", "bits", F.bit_count("bits").cast("bigint").alias("ones"))
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    chunks = words.groupBy("tree", "chunk").agg(F.sum("ones").alias("ones"))
    chunks = chunks.select("tree", "chunk", F.coalesce(F.sum("ones").over(earlier("tree", "chunk")), F.lit(0)).alias("start"), F.sum("ones").over(Window.partitionBy("tree")).alias("n"))
    words = words.withColumn("inside", F.coalesce(F.sum("ones").over(earlier("tree", "chunk", "word")), F.lit(0)))
    directory = words.join(chunks, ["tree", "chunk"]).select("tree", "word", "bits", "n", (F.col("start") + F.col("inside")).alias("first"))
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))
    placed = leaves.withColumn("word", word).join(directory, ["tree", "word"])
    return placed.withColumn("pos", F.col("first") + F.bit_count(F.col("bits").bitwiseAND(lower))).drop("word", "bits", "first")


def _ranked(trees: DataFrame) -> DataFrame:
    """The trees' roots as leaves of one more tree, in the order of their names, which range partitions put in order."""
    inside = Window.partitionBy("part").orderBy("tree")
    parts = trees.repartitionByRange("tree").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("start"))
    ranked = parts.join(before, "part").select(F.col("tree").alias("source"), "digest", (F.col("start") + F.row_number().over(inside) - 1).alias("pos"))
    return ranked.select(F.lit("").alias("tree"), F.lit(parts.count()).cast("bigint").alias("n"), "pos", "digest", "source").checkpoint()


def merkle_manifest(rows: DataFrame, name: str = "proof") -> DataFrame:
    """``rows`` with a struct column ``name``: the row's path to the root of the whole dataset.

    ``rows`` needs ``doc_id`` (an integer), ``source`` and ``leaf`` (a digest as hex text,
    as from :func:`record_digest`); all other columns are carried along. The struct holds
    ``root``, the source's ``subroot``, and per level from the leaf to the root the
    digests ``before`` and ``after`` the node among the at most FAN ones under its parent.
    :func:`folded` recomputes the root from a leaf and these.

    Rows without a source form a tree of their own, the first. Where rows of a source
    share an id, the tree holds the smallest of their leaves, so the others don't verify.
    Rows without an id are in no tree and get a NULL path. An empty table gives an empty one.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    path = f"{new_work_dir(spark, 'manifest')}/leaves"
    rows.select(tree, F.col("doc_id").cast("bigint").alias("id"), F.col("leaf").alias("digest"), F.struct("*").alias("row")).write.parquet(path)
    leaves = spark.read.parquet(path)
    path_type = T.StructType([T.StructField("root", T.StringType()), *PATH])
    outside = leaves.where("id is null").select("row.*", F.lit(None).cast(path_type).alias(name))
    leaves = leaves.where("id is not null")
    if leaves.isEmpty():
        return outside
    placed = _with_places(leaves).drop("id").checkpoint()
    stages = _climb(placed, placed.agg(F.max("n")).first()[0])
    sources = _ranked(stages[-1].select("tree", "digest").groupBy("tree").agg(F.min("digest").alias("digest")))
    upper = _climb(sources, sources.first()["n"])
    root = upper[-1].first()["digest"]
    over = spark.createDataFrame([("", 0, None, [], [])], T.StructType([T.StructField("tree", T.StringType()), T.StructField("block", T.LongType()), *PATH]))
    tops = _descend(upper, over).select(F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("block"), F.col("digest").alias("subroot"), "before", "after")
    proven = _descend(stages, tops.checkpoint())
    return proven.select("row.*", F.struct(F.lit(root).alias("root"), "subroot", "before", "after").cast(path_type).alias(name)).union(outside)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along a path of :func:`merkle_manifest`."""
    steps = F.arrays_zip(proof["before"].alias("before"), proof["after"].alias("after"))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings on a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.zip_with(proof["before"], proof["after"], lambda before, after: F.concat(before, after)), "").cast("binary"), 256)
