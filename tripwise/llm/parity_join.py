"""Near-duplicate texts by a parity-sketch join on word shingles.

Two sets with a Jaccard similarity of at least 0.8 differ in at most a quarter of the
smaller one's size. A text's shingle hashes are cut into segments, and each segment is
XORed to one value: the parity of what it holds. A difference changes one segment only,
so two linked texts agree in some segment among few that each of them chooses in a
common order. Such segments are joined per band of sizes. Longer parity sketches, whose
Hamming distance is a lower bound of the difference, then discard most pairs, and the
shingle sets decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.words import mixed, slices, split_words, word_hashes
from tripwise.operators.components import connected_components
from tripwise.session import new_work_dir

WINDOW = 5
#: Sizes from BAND ** k up to the next power share their segments.
BAND = 3
SAMPLE = 4_000
MOST_COMMON = 1 << 17
#: Texts each text is compared with first, of those that share most segments with it.
HUBS = 24
SKETCH_BITS = 1024
#: Most texts of a segment on either side of one comparison task.
BLOCK = 2_048
ID_BUCKETS = 1 << 20
#: Segments with more texts than this are compared in blocks, all others by a plain join.
CROWD = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = "doc_id bigint, size bigint, same binary, sketch binary, brief binary, tokens array<bigint>, failed boolean"


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct five-word shingles as sorted 64-bit hashes; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    known = word_hashes(words.distinct)
    each = known[words.codes] if len(known) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(each) - WINDOW + 1), np.uint64)
    for i in range(WINDOW):
        runs = runs * MIX + each[i : i + len(runs)]
    runs, found = mixed(runs), []
    for a, b in zip(words.starts, words.starts[1:]):
        if b - a >= WINDOW:
            own = np.sort(runs[a : b - WINDOW + 1])
            found.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            found.append(np.array([xxhash.xxh3_64_intdigest(each[a:b].tobytes(), seed=1)] if b > a else [], np.uint64))
    return found


def segments(low: int, doubled: int) -> int:
    """How many segments sets of ``low`` to about four times ``low`` shingles are cut into.

    Enough that each set fills more segments than a partner can change.
    """
    return (4 * low + 16 if low < 81 else low * 13 // 10 + 8) << doubled


def choose_tokens(own: np.ndarray, common: np.ndarray, doubled: int) -> tuple[np.ndarray, bool]:
    """The segments that a set offers for the join, and whether it fills too few of them.

    Segments with one of the widely shared shingles (``common``, sorted) come last in the
    order that all sets use.
    """
    size, low, band = len(own), 1, 0
    while low * BAND <= size:
        low, band = low * BAND, band + 1
    spread = common[np.searchsorted(common, own) % len(common)] == own if len(common) else np.zeros(size, bool)
    wanted, found, failed = size // 4 + 1, [], False
    for k, least in ((band, low), (band - 1, low // BAND)):
        if k < 0 or k < band and size > 1.25 * low:
            continue
        place = ((own >> np.uint64(32)) * np.uint64(segments(least, doubled))) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        failed |= len(first) < wanted
        token = mixed(np.bitwise_xor.reduceat(own, first) + mixed(place[first] * MIX + np.uint64(k * 64 + doubled)))
        found.append(token[np.lexsort((token, np.logical_or.reduceat(spread, first)))[:wanted]])
    return np.concatenate(found), failed


def parity_sketch(own: np.ndarray) -> bytes:
    """One bit per place, flipped by each shingle that falls there; at least two places a shingle, a power of two."""
    bits = max(SKETCH_BITS, 1 << (2 * len(own)).bit_length())
    flips = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch that fewer places would have given, as 64-bit numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8))


def sketches_allow(a: bytes, b: bytes, sizes: int) -> bool:
    """False if the sketches prove that two sets, of ``sizes`` shingles together, differ too much."""
    size = min(len(a), len(b))
    return 9 * int(np.bitwise_count(folded(a, size) ^ folded(b, size)).sum()) <= sizes


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 80 * (len(a) + len(b) - both) > 0


def _common_shingles(documents: DataFrame) -> np.ndarray:
    """The shingles found most often in a small sample. They only order the segments, so any sample is right."""
    total = documents.count()
    share = int((1 << 20) * min(1.0, SAMPLE / max(1, total)))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = np.concatenate([np.zeros(0, np.uint64), *shingles(part)])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share).select("text")
    counts = sample.mapInArrow(each, "shingle bigint").groupBy("shingle").count().where("count >= 3")
    counts = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON)
    return np.sort(np.array([r.shingle for r in counts.select("shingle").collect()], np.int64).view(np.uint64))


def _offered(documents: DataFrame, common: np.ndarray, doubled: int) -> DataFrame:
    """Per document: set size, a digest and a parity sketch of its set, and its segments for the join.

    Of texts with equal sets, each task offers the first one's segments only.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                sets = shingles(part)
                same = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                tokens, failed = [], []
                for own, digest in zip(sets, same):
                    new = len(own) > 0 and digest not in seen
                    seen.add(digest)
                    chosen, short = choose_tokens(own, common, doubled) if new else (np.zeros(0, np.uint64), False)
                    tokens.append(chosen.view(np.int64))
                    failed.append(short)
                ids = batch.column("doc_id").slice(at, len(part))
                at += len(part)
                sketches = list(map(parity_sketch, sets))
                brief = [folded(s, SKETCH_BITS // 8).tobytes() for s in sketches]
                columns = [ids, pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x, pa.binary()) for x in (same, sketches, brief)), pa.array(tokens, pa.list_(pa.int64())), pa.array(failed)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "same", "sketch", "brief", "tokens", "failed"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(each, SCHEMA)


def _with_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and shingle set of some documents.

    A table of hashed ids, at most ID_BUCKETS rows, is broadcast to leave out most other
    texts before the exact join, so these aren't shuffled.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                keys = batch.column("doc_id").slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays([keys, pa.array([s.tobytes() for s in shingles(part)], pa.binary())], ["doc_id", "shingles"])

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS)).alias("bucket")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").select("*", bucket)
    texts = texts.join(F.broadcast(ids.select(bucket).distinct()), "bucket", "left_semi").drop("bucket")
    return texts.join(ids, "doc_id", "left_semi").mapInArrow(each, "doc_id bigint, shingles binary")


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) that are linked: first by sizes and sketches, then by their sets."""

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(list(map(sketches_allow, a.to_pylist(), b.to_pylist(), sizes.to_pylist())), pa.bool_())

    @F.arrow_udf("boolean")
    def equal_enough(a: pa.Array, b: pa.Array) -> pa.Array:
        rows = zip(a.to_pylist(), b.to_pylist())
        return pa.array([linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in rows], pa.bool_())

    def joined(rows: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
        for end in ("a", "b"):
            rows = rows.join(values.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
        return rows

    kept = joined(pairs, nodes, "size", "sketch").where("least(size_a, size_b) * 100 >= greatest(size_a, size_b) * 80")
    kept = kept.where(near("sketch_a", "sketch_b", F.col("size_a") + F.col("size_b"))).select("a", "b").checkpoint()
    ends = kept.select(F.col("a").alias("doc_id")).union(kept.select("b")).distinct()
    sets = _with_sets(documents, ends).checkpoint()
    return joined(kept, sets, "shingles").where(equal_enough("shingles_a", "shingles_b")).select("a", "b").checkpoint()


def _first_pairs(shared: DataFrame) -> DataFrame:
    """All pairs of segments with few texts, and from crowded ones each text with a few others.

    The others are chosen alike in all segments, so a text meets the same ones again and
    again if it shares much with them; those met most often are taken.
    """
    few, crowded = shared.where(F.col("n") <= CROWD), shared.where(F.col("n") > CROWD)
    other = few.select("token", F.col("doc_id").alias("b"))
    direct = few.select("token", F.col("doc_id").alias("a")).join(other, "token").where("a < b").select("a", "b")
    masks = np.random.default_rng(1).integers(0, 1 << 62, HUBS // 2).tolist()
    hubs = [F.min(F.col("doc_id").bitwiseXOR(F.lit(mask))).bitwiseXOR(F.lit(mask)) for mask in masks]
    chosen = crowded.groupBy("token").agg(F.array_distinct(F.array(*hubs)).alias("hubs"))
    pairs = crowded.join(chosen, "token").select(F.col("doc_id").alias("a"), F.explode("hubs").alias("b")).where("a <> b")
    met = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    pairs = pairs.groupBy("a", "b").count().withColumn("place", F.row_number().over(met)).where(F.col("place") <= HUBS)
    return direct.union(pairs.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def _compare(part: pa.Table) -> pa.Table:
    """Pairs of one segment that are in different groups and that sizes and sketches allow."""
    part = part.combine_chunks()
    walks = part["walks"].to_numpy()
    ids, groups, sizes = (part[c].to_numpy() for c in ("doc_id", "part", "size"))
    sketches = np.frombuffer(b"".join(part["brief"].to_pylist()), np.uint64).reshape(len(part), -1)
    a, b, found = np.flatnonzero(walks), np.flatnonzero(~walks), []
    minor = part["minor"].to_numpy()
    for at in range(0, len(a), 64):
        x = a[at : at + 64]
        may = (groups[x, None] != groups[b]) & ~(minor[b] & (ids[b] < ids[x, None]))
        both = sizes[x, None] + sizes[b]
        may &= 100 * np.minimum(sizes[x, None], sizes[b]) >= 80 * np.maximum(sizes[x, None], sizes[b])
        i, j = np.nonzero(may)
        near = 9 * np.bitwise_count(sketches[x[i]] ^ sketches[b[j]]).sum(1, dtype=np.int64) <= both[i, j]
        found += [(x[p], b[q]) for p, q in zip(i[near], j[near])]
    ends = np.array([(ids[p], ids[q]) for p, q in found], np.int64).reshape(-1, 2)
    return pa.table({"a": ends.min(1) if len(ends) else ends[:, 0], "b": ends.max(1) if len(ends) else ends[:, 1]})


def _remaining_pairs(crowded: DataFrame, nodes: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs that share a crowded segment, are still in different groups and may be linked.

    Of the groups in a segment, the largest needs no comparison within itself: each text
    outside it meets all others. Both sides are cut into blocks.
    """
    rows = crowded.join(found, F.col("doc_id") == F.col("node"), "left").select("token", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    parts = rows.groupBy("token", "part").count().groupBy("token")
    parts = parts.agg(F.max(F.struct("count", "part")).alias("main"), F.sum("count").alias("n"), F.count("*").alias("parts")).where("parts > 1")
    count_blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    parts = parts.select("token", F.col("main.part").alias("main"), count_blocks(F.col("n")).alias("nr"), count_blocks(F.col("n") - F.col("main.count")).alias("nw"))
    rows = rows.join(parts, "token").withColumn("minor", F.col("part") != F.col("main"))
    rows = rows.join(nodes.select("doc_id", "size", "brief"), "doc_id")
    block = lambda n: F.pmod(F.xxhash64("doc_id", F.lit(5)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    residents = rows.withColumn("walks", F.lit(False)).withColumn("r", block("nr")).withColumn("w", every("nw"))
    walkers = rows.where("minor").withColumn("walks", F.lit(True)).withColumn("w", block("nw")).withColumn("r", every("nr"))
    met = residents.unionByName(walkers).drop("nr", "nw", "main")
    return met.groupBy("token", "r", "w").applyInArrow(_compare, "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Texts are linked when their sets of lower-cased five-word shingles have a Jaccard
    similarity of at least 0.8; component_id is the smallest id reachable by links.
    A text under five words is one shingle. NULL and empty texts have no shingles and no
    links. Ids must be unique and not NULL; other columns are ignored.

    Equal sets are linked by their digest. Each other text is first compared with a few
    that share segments with it, which joins most groups of copies with little work. All
    pairs that share a segment and are still apart are then compared.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    common = _common_shingles(documents)
    for doubled in range(32):
        path = f"{work}/offered-{doubled}"
        _offered(documents, common, doubled).write.parquet(path)
        offered = spark.read.parquet(path)
        if offered.where("failed").isEmpty():
            break
    nodes = offered.drop("tokens", "failed")
    first = nodes.where("size > 0").groupBy("same").agg(F.min("doc_id").alias("first"))
    # one shuffle serves both the count of each segment and the join with it, as both read the same columns and rows
    tokens = offered.where("doc_id is not null").select("doc_id", F.explode("tokens").alias("token")).repartition("token")
    shared = tokens.join(tokens.groupBy("token").agg(F.count("doc_id").alias("n")).where("n > 1"), "token")
    # texts with equal sets were offered by several tasks: from here on the first stands for all
    shared = shared.join(nodes.select("doc_id", "same"), "doc_id").join(first, "same")
    shared = shared.groupBy("token", F.col("first").alias("doc_id")).agg(F.max("n").alias("n")).checkpoint()
    links = _verified(_first_pairs(shared), nodes, documents)
    found = connected_components(links, "a", "b").checkpoint()
    links = links.union(_verified(_remaining_pairs(shared.where(F.col("n") > CROWD), nodes, found), nodes, documents))
    found = connected_components(links, "a", "b")
    answer = nodes.select("doc_id", F.col("size").alias("n_shingles"), "same").join(first, "same", "left").join(found, F.col("first") == F.col("node"), "left")
    return answer.select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
