"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. The vocabulary holds
the words and word beginnings that toxic examples use significantly more often than
others, so inflected forms are found too. Each term lists the blocks of examples that
hold it with its greatest weight there. These lists bound what a block can score;
only blocks that can still change the result are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.parity_join import shingles
from tripwise.llm.words import WordBatch, ragged_take, slices, split_words

MARKS = ".,;:!?\"'()[]{}<>*#%&$|-_/\\"
STEMS = (4, 5, 6)
BLOCK = 128
OPENED_FIRST = 4


@dataclass(frozen=True)
class Search:
    """``examples`` bounds the labelled rows in the index; the others shape vocabulary and vote."""

    examples: int = 20_000
    neighbours: int = 15
    least_examples: int = 5
    least_chi2: float = 40.0
    prior_weight: float = 0.3


def word_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each word in lower case without marks around it, and its beginnings, each ended by a star; also whose term each is."""
    bare = pc.utf8_trim(pc.utf8_lower(words), MARKS)
    lengths = pc.utf8_length(bare).to_numpy(zero_copy_only=False)
    owners = [np.flatnonzero(lengths >= n) for n in (1, *STEMS)]
    own = [bare.take(pa.array(at)) for at in owners]
    starred = [pc.binary_join_element_wise(pc.utf8_slice_codeunits(part, 0, n), "*", "") for part, n in zip(own[1:], STEMS)]
    return pa.concat_arrays([own[0], *(part.cast(own[0].type) for part in starred)]), np.concatenate(owners)


def term_counts(words: WordBatch, terms: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences, by text and term. ``terms`` (below ``size``) belong to the distinct words ``owners``."""
    order = np.argsort(owners, kind="stable")
    starts = np.searchsorted(owners[order], np.arange(len(words.distinct) + 1))
    flat, bounds = ragged_take(terms[order], starts, words.codes)
    texts = np.repeat(np.arange(len(words.counts)), np.diff(bounds[words.starts]))
    held, counts = np.unique(texts * size + flat, return_counts=True)
    return held // size, held % size, counts


def _vocabulary(examples: DataFrame, search: Search) -> list:
    """Terms that toxic examples hold more often than others, beyond chance, with their document count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                toxic = batch.column("label").slice(at, len(texts)).to_numpy(zero_copy_only=False) > 0
                at += len(texts)
                words = split_words(texts)
                terms, owners = word_terms(words.distinct)
                coded = pc.dictionary_encode(terms)
                size = len(coded.dictionary)
                of, term, _ = term_counts(words, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), owners, max(1, size))
                found = [np.bincount(term[toxic[of] == label], minlength=size) for label in (False, True)]
                yield pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.string()), *map(pa.array, found)], ["term", "clean", "toxic"])

    sums = examples.agg(F.count("*").alias("n"), F.sum(F.when(F.col("label") > 0, 1).otherwise(0)).alias("t")).first()
    if not sums.t or sums.t == sums.n:
        return []
    counts = examples.select("text", "label").mapInArrow(counted, "term string, clean bigint, toxic bigint")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    both, share = F.col("clean") + F.col("toxic"), sums.t / sums.n
    surplus = F.col("toxic") - both * share
    spread = both * share * (1 - share) * (1 - both / (sums.n + 1))
    telling = (both >= search.least_examples) & (surplus > 0) & (surplus * surplus >= search.least_chi2 * spread)
    return counts.where(telling).select("term", both.alias("n")).orderBy("term").collect()  # at most what the bounded examples hold


class ExampleIndex:
    """Block-max inverted index over TF-IDF vectors of labelled examples."""

    def __init__(self, terms: list[str], weights: np.ndarray, search: Search, base_rate: float):
        self.terms, self.idf, self.search, self.base_rate = terms, weights, search, base_rate
        self.fill([], [], [])

    def vectors(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Unit vectors as term numbers and weights; a text without known terms has none."""
        words = split_words(texts)
        terms, owners = word_terms(words.distinct)
        places = pc.fill_null(pc.index_in(terms, value_set=pa.array(self.terms, terms.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        known = places >= 0
        of, term, counts = term_counts(words, places[known], owners[known], max(1, len(self.terms)))
        weights = (1 + np.log(counts)) * self.idf[term]
        weights /= np.sqrt(np.bincount(of, weights**2, len(texts)))[of]
        bounds = np.searchsorted(of, np.arange(len(texts) + 1))
        return [(term[a:b], weights[a:b]) for a, b in zip(bounds, bounds[1:])]

    def fill(self, ids: list[int], labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Index examples. Those with the same terms, rarest first, share blocks, so that few blocks can hold near ones."""
        order = sorted(range(len(ids)), key=lambda i: vectors[i][0][np.argsort(-self.idf[vectors[i][0]], kind="stable")].tolist())
        self.ids, self.labels = np.array(ids, np.int64)[order], np.array(labels, np.float64)[order]
        self.blocks = -(-len(ids) // BLOCK)
        terms = np.concatenate([np.zeros(0, np.int64), *(vectors[i][0] for i in order)])
        weights = np.concatenate([np.zeros(0), *(vectors[i][1] for i in order)])
        examples = np.repeat(np.arange(len(ids)), [len(vectors[i][0]) for i in order])
        by_term = np.lexsort((examples, terms))
        self.examples, self.weights = examples[by_term], weights[by_term]
        lists, first = np.unique(terms[by_term] * max(1, self.blocks) + self.examples // BLOCK, return_index=True)
        self.greatest = np.maximum.reduceat(self.weights, first) if len(first) else np.zeros(0)
        self.list_blocks = lists % max(1, self.blocks)
        self.list_starts = np.append(first, len(self.weights))
        self.term_starts = np.searchsorted(lists, np.arange(len(self.terms) + 1) * max(1, self.blocks))

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples; of equal ones those with the smallest ids.

        The most promising blocks set a score to beat; then all blocks that may reach it are read.
        """
        lists, bounds = ragged_take(np.arange(len(self.greatest)), self.term_starts, terms)
        factors = np.repeat(weights, np.diff(bounds))
        limits = np.bincount(self.list_blocks[lists], self.greatest[lists] * factors, minlength=self.blocks)
        opened = np.zeros(self.blocks, bool)
        opened[np.argsort(-limits, kind="stable")[:OPENED_FIRST]] = True
        best, scores = self._best_of(opened, lists, factors)
        if len(best) == self.search.neighbours:
            reach = limits >= scores[-1] - 1e-9
            if not (reach & ~opened).any():
                return best, scores
            opened |= reach
        else:
            opened[:] = True
        return self._best_of(opened, lists, factors)

    def _best_of(self, opened: np.ndarray, lists: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples within some blocks."""
        read = opened[self.list_blocks[lists]]
        at, bounds = ragged_take(np.arange(len(self.weights)), self.list_starts, lists[read])
        sums = np.bincount(self.examples[at], self.weights[at] * np.repeat(factors[read], np.diff(bounds)))
        best = np.flatnonzero(sums > 0)
        scores = sums[best].round(9)
        wanted = self.search.neighbours
        if len(best) > wanted:
            near = scores >= np.partition(scores, -wanted)[-wanted]
            best, scores = best[near], scores[near]
        order = np.lexsort((self.ids[best], -scores))[:wanted]
        return best[order], scores[order]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Score and evidence (ids of the nearest examples) of each text; equal vectors are looked up once."""
        scores, evidence, known = [], [], {b"": (np.zeros(0, np.int64), np.zeros(0))}
        for terms, weights in self.vectors(texts):
            key = terms.tobytes() + weights.tobytes()
            if key not in known:
                known[key] = self.nearest(terms, weights)
            best, near = known[key]
            prior = self.search.prior_weight
            scores.append(float((near @ self.labels[best] + prior * self.base_rate) / (near.sum() + prior)))
            evidence.append(self.ids[best].tolist())
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])


def build_index(examples: DataFrame, search: Search = Search()) -> ExampleIndex:
    """Index rows of doc_id, text and a 0 or 1 ``label``; near copies count as one example.

    Of texts whose shingles have the same first and last hash, the smallest id is kept:
    otherwise rare words of a text copied often would pass for telling ones. ``examples``
    must be bounded, as the index is sent to every worker. Without rows, or with one
    label only, every text gets the share of toxic examples as its score.
    """

    @F.arrow_udf("binary")
    def outline(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [own for part in slices(texts) for own in shingles(part)]
            yield pa.array([own[[0, -1]].tobytes() if len(own) else b"" for own in sets], pa.binary())

    rows = examples.where(F.col("text").isNotNull()).select(outline.asNondeterministic()("text").alias("outline"), F.struct("doc_id", "label", "text").alias("row"))
    distinct = rows.groupBy("outline").agg(F.min("row").alias("row")).select("row.*").persist()
    terms = _vocabulary(distinct, search)
    total = distinct.agg(F.count("*").alias("n"), F.sum("label").alias("t")).first()
    idf = np.log1p(total.n / np.array([r.n for r in terms], float)) if terms else np.zeros(0)
    index = ExampleIndex([r.term for r in terms], idf, search, 0.0)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v for part in slices(batch.column("text")) for v in index.vectors(part)]
            columns = [batch.column("doc_id"), batch.column("label"), pa.array([t for t, _ in found], pa.list_(pa.int64())), pa.array([w for _, w in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "terms", "weights"])

    schema = "doc_id bigint, label int, terms array<bigint>, weights array<double>"
    held = distinct.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int"), "text").mapInArrow(coded, schema)
    rows = held.where(F.size("terms") > 0).orderBy("doc_id").collect()  # bounded by the examples
    distinct.unpersist()
    silent = total.n - len(rows)
    index.base_rate = ((total.t or 0) - sum(r.label for r in rows)) / silent if silent else 0.0
    index.fill([r.doc_id for r in rows], [r.label for r in rows], [(np.array(r.terms, np.int64), np.array(r.weights)) for r in rows])
    return index


def score(documents: DataFrame, index: ExampleIndex, name: str = "toxicity") -> DataFrame:
    """Add a struct column ``name`` with ``score`` (0 to 1) and ``evidence`` for ``text``.

    The score is the cosine-weighted share of toxic examples among the nearest, drawn a
    little to the rate of examples without any known term. NULL, empty and unknown texts
    get that rate and no evidence. A column that already has the name is replaced.
    """

    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([index.judge(part) for part in slices(texts)] or [index.judge(texts)])

    return documents.withColumn(name, judged.asNondeterministic()("text"))
