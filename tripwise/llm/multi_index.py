"""Near-duplicate embeddings by an inverted multi-index.

Unit vectors are cut in halves, and each half has its own codebook. The two codebooks
span a grid of cells; every vector lies in one. From each vector the grid is walked
outwards, nearest cells first, as far as a measured recall asks for, and the vectors met
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.components import connected_components
from tripwise.session import shared_dir


@dataclass(frozen=True)
class Grid:
    """Bounds of the index. ``sample`` vectors fit the codebooks and measure recall against all vectors.

    ``most_cells`` is how far a walk is measured at first; it doubles until ``recall`` is met.
    """

    sample: int = 4_096
    cell_rows: int = 64
    codes: int = 256
    recall: float = 0.999
    least_cells: int = 3
    most_cells: int = 64
    block: int = 2_048


def _codebook(points: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Centres of a plain k-means on a bounded sample."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]].copy()
    for _ in range(15):
        near = _distances(points, centres).argmin(1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


class MultiIndex:
    """Two codebooks over the halves of unit vectors."""

    def __init__(self, sample: np.ndarray, codes: int):
        half = sample.shape[1] // 2
        self.half = half
        self.first = _codebook(sample[:, :half], codes, 1)
        self.second = _codebook(sample[:, half:], codes, 2)

    def walk(self, vectors: np.ndarray, cells: int) -> np.ndarray:
        """The nearest cells of each vector in order, home first.

        Of two ascending lists of half distances, the i-th and j-th make one of the
        ``cells`` smallest sums only if (i + 1) * (j + 1) is at most ``cells``; only
        those sums are formed and ordered.
        """
        a, b = _distances(vectors[:, : self.half], self.first), _distances(vectors[:, self.half :], self.second)
        near_a, near_b = (np.argsort(x, axis=1, kind="stable")[:, :cells] for x in (a, b))
        i, j = (x.ravel() for x in np.indices((near_a.shape[1], near_b.shape[1])))
        i, j = (x[(i + 1) * (j + 1) <= cells] for x in (i, j))
        rows = np.arange(len(vectors))[:, None]
        sums = a[rows, near_a[:, i]] + b[rows, near_b[:, j]]
        order = np.argsort(sums, axis=1, kind="stable")[:, :cells]
        return near_a[rows, i[order]] * len(self.second) + near_b[rows, j[order]]


def unit_vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return flat / np.sqrt((flat**2).sum(1))[:, None]


def resized_unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors cut or filled with zeros to one size. Two of them are never further apart than they were whole."""
    lengths, found = pc.list_value_length(column).to_numpy(), np.zeros((len(column), size))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        found[at, :length] = unit_vectors(column.take(pa.array(at)))[:, :size]
    return found


def _cells_for_recall(classes: DataFrame, sample: pa.Table, index: MultiIndex, least: float, grid: Grid, most: int) -> int | None:
    """How far to walk so that the sampled vectors find their links among all vectors; None if over ``most`` cells."""
    vectors, labels = unit_vectors(sample["embedding"].combine_chunks()), sample["label"].to_numpy()
    ids, walks = sample["vec_id"].to_numpy(), index.walk(vectors, most)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = unit_vectors(batch.column("embedding"))
            back, found = index.walk(others, most), []
            for at in range(0, len(vectors), 512):
                near = (vectors[at : at + 512] @ others.T >= least) & (labels[at : at + 512, None] == batch.column("label").to_numpy())
                q, o = np.nonzero(near & (ids[at : at + 512, None] != batch.column("vec_id").to_numpy()))
                there, here = walks[q + at] == back[o, :1], back[o] == walks[q + at][:, :1]
                reached = there | here
                found.append(np.where(reached.any(1), reached.argmax(1) + 1, most + 1))
            step, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(step, pa.int64()), pa.array(n, pa.int64())], ["cells", "n"])

    rows = classes.select("vec_id", "label", "embedding").mapInArrow(steps, "cells bigint, n bigint")
    counts = rows.groupBy("cells").agg(F.sum("n").alias("n")).orderBy("cells").collect()  # one row per distance walked
    total, reached = sum(r.n for r in counts), 0
    for row in counts:
        reached += row.n
        if reached >= grid.recall * total:
            return max(row.cells, grid.least_cells) if row.cells <= most else None
    return grid.least_cells


def _compare(part: pa.Table, least: float) -> pa.Table:
    """Links between the walkers and the residents of one block of a cell.

    Per vector: the number of rows linked to it, and one connected vector. A pair that
    meets in two cells counts where the smaller id walks.
    """
    part = part.combine_chunks()
    walks = part["walks"].to_numpy()
    vectors, ids, copies = unit_vectors(part["embedding"].combine_chunks()), part["vec_id"].to_numpy(), part["copies"].to_numpy()
    cells = np.stack(part["cells"].to_numpy())
    a, b = np.flatnonzero(walks), np.flatnonzero(~walks)
    i, j = np.nonzero(vectors[a] @ vectors[b].T >= least)
    i, j = a[i], b[j]
    twice = (cells[j] == cells[i][:, :1]).any(1)
    once = (ids[i] != ids[j]) & (~twice | (ids[i] < ids[j]))
    i, j = i[once], j[once]
    names, place = np.unique(np.concatenate([ids[i], ids[j]]), return_inverse=True)
    x, y = place[: len(i)], place[len(i) :]
    links = np.bincount(x, copies[j], len(names)) + np.bincount(y, copies[i], len(names))
    root = np.arange(len(names))
    while len(x) and (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
    return pa.table({"vec_id": names.astype(np.int64), "links": links.astype(np.int64), "other": names[root].astype(np.int64)})


def near_duplicates(embeddings: DataFrame, least: float = 0.93, grid: Grid = Grid()) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id, embedding and label.

    Vectors of one label are linked from a cosine of ``least`` on. n_links counts the
    vectors linked directly, component_id is the smallest id reachable, and kept marks
    that row. Rows without a label, and vectors that are NULL, zero or hold NULL or
    non-finite components, have no links. Only vectors of equal length are compared; the
    index is fitted on the most frequent length and finds cells for all others too.
    Equal vectors are compared once and counted as often as they occur.
    """
    shared_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    classes = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = classes.withColumn("length", F.size("embedding")).checkpoint()
    length = classes.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size, total = length["length"], classes.count()
    usual = classes.where(F.col("length") == size)
    share = int((1 << 20) * min(1.0, grid.sample / total)) + 1
    sample = usual.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share).orderBy("vec_id").limit(2 * grid.sample).toArrow()
    labels = classes.select("label").distinct().count()
    codes = int(np.clip(np.sqrt(total / labels / grid.cell_rows), 1, min(grid.codes, max(1, len(sample) // 8))))
    if not len(sample):
        sample = usual.limit(1).toArrow()
    index = MultiIndex(unit_vectors(sample["embedding"].combine_chunks()), codes)
    most = grid.most_cells
    while (cells := _cells_for_recall(usual, sample, index, least, grid, most)) is None:
        most *= 2  # every link is found once all cells are walked
    cells = min(cells, codes * codes)

    @F.arrow_udf("array<bigint>")
    def walked(vectors: pa.Array) -> pa.Array:
        return pa.array(list(index.walk(resized_unit_vectors(vectors, size), cells)), pa.list_(pa.int64()))

    placed = classes.withColumn("cells", walked.asNondeterministic()("embedding")).checkpoint()
    residents = placed.select("*", F.lit(False).alias("walks"), F.col("cells")[0].alias("cell"))
    walkers = placed.select("*", F.lit(True).alias("walks"), F.explode("cells").alias("cell"))
    # a crowded cell is cut into blocks: every part of its residents meets every part of its walkers
    place = ["label", "length", "cell"]
    blocks = lambda df, name: df.groupBy(*place).agg(F.ceil(F.count("*") / grid.block).cast("int").alias(name))
    sizes = blocks(residents, "nr").join(blocks(walkers, "nw"), place)
    part = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(3)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed_rows = residents.join(sizes, place).withColumn("r", part("nr")).withColumn("w", every("nw"))
    walking = walkers.join(sizes, place).withColumn("w", part("nw")).withColumn("r", every("nr"))
    met = placed_rows.unionByName(walking).drop("nr", "nw")
    found = met.groupBy(*place, "r", "w").applyInArrow(lambda t: _compare(t, least), "vec_id bigint, links bigint, other bigint").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found, "vec_id", "other")
    answer = classes.select("label", "embedding", "copies", F.col("vec_id").alias("class_id"))
    answer = answer.join(links, F.col("class_id") == F.col("vec_id"), "left").drop("vec_id").join(parts, F.col("class_id") == F.col("node"), "left")
    members = valid.select("vec_id", "label", "embedding").join(answer, ["label", "embedding"])
    members = members.select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    whole = rows.select("vec_id").join(members, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
