"""Log probability of texts under a word-pair model that fits in a log-frequency Bloom filter.

The filter holds the counts of all words and word pairs of the training texts by order of
magnitude: an entry with a count from 2 ** (k - 1) up to 2 ** k is put in at levels 1 to
k. To read a count, levels are probed until one is missing. About eight bits a level make
the filter wrong for one unseen pair in forty, and small enough to broadcast.

The filter is made of pages, which grow in number with the training texts. Pages are
broadcast in parts of bounded size, each part for one pass over the texts. Passes add up,
as an entry lies in one page only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.words import mixed, slices, split_words, word_hashes
from tripwise.session import new_work_dir

BEGIN, END = np.uint64(1), np.uint64(2)
#: Training text per page of the filter; a task holds the entries of one page.
PAGE_TEXT = 8 << 20
#: Most bytes of the filter that are broadcast at once.
PART_BYTES = 128 << 20
SEGMENT_BITS = 16
PROBES = 4
#: Levels put into one segment: two fifths of its bits are then set.
SEGMENT_LEVELS = 8_400
#: Words that make up at least one in so many tokens are broadcast with their exact counts; there can't be more of them.
FREQUENT = 1 << 20
#: A word seen n times is followed by about n ** SPREAD different ones. That many times, and twice, its successor is taken to be any word.
SPREAD = 0.9


def _scaled(grams: np.ndarray, seed: int, size: np.ndarray | int) -> np.ndarray:
    """A number below ``size`` for each entry."""
    return ((mixed(grams + np.uint64(seed)) >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)).astype(np.int64)


def page_of(grams: np.ndarray, pages: int) -> np.ndarray:
    """The page of each entry. It tells nothing of the entry's segment, so a page's entries fill all its segments evenly."""
    return _scaled(mixed(grams * np.uint64(0xA24BAED4963EE407)), 1, pages)


def _bits(grams: np.ndarray, level: int) -> list[np.ndarray]:
    """The places in its segment that stand for an entry at a level."""
    spread = mixed(mixed(grams + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xA24BAED4963EE407))
    return [(spread >> np.uint64(SEGMENT_BITS * i) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64) for i in range(PROBES)]


def build_page(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one page, as bytes."""
    levels = np.frexp(counts.astype(np.float64))[1]
    segments = max(1, -(-int(levels.sum()) // SEGMENT_LEVELS))
    bits = np.zeros(segments << SEGMENT_BITS, bool)
    first = _scaled(grams, 2, segments) << SEGMENT_BITS
    for level in range(1, int(levels.max(initial=0)) + 1):
        held = levels >= level
        for places in _bits(grams[held], level):
            bits[first[held] + places] = True
    return np.packbits(bits, bitorder="little")


@dataclass
class FilterPart:
    """Some consecutive pages: ``starts[i]`` is the first segment of page ``first + i`` in ``bits``."""

    pages: int
    first: int
    starts: np.ndarray
    bits: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level of each entry, 0 for one that isn't in these pages."""
        page = page_of(grams, self.pages) - self.first
        left = np.flatnonzero((page >= 0) & (page < len(self.starts) - 1))
        left = left[np.diff(self.starts)[page[left]] > 0]
        page, found = page[left], np.zeros(len(grams), np.uint8)
        segment = (self.starts[page] + _scaled(grams[left], 2, np.diff(self.starts)[page])) << SEGMENT_BITS
        for level in range(1, 64):
            held = np.ones(len(left), bool)
            for places in _bits(grams[left], level):
                at = segment + places
                held &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            left, segment = left[held], segment[held]
            if not len(left):
                break
            found[left] = level
        return found


@dataclass
class Model:
    """A trained model: its tokens, distinct ones, frequent words with counts, and the folder of its pages."""

    tokens: int
    distinct: int
    frequent: np.ndarray
    counts: np.ndarray
    path: str
    pages: int


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' word hashes, each text between BEGIN and END, and where each starts."""
    words = split_words(texts, lower=True)
    n, hashes = len(texts), word_hashes(words.distinct)
    starts = words.starts + 2 * np.arange(n + 1)
    tokens = np.empty(starts[-1], np.uint64)
    tokens[starts[:-1]], tokens[starts[1:] - 1] = BEGIN, END
    tokens[np.arange(len(words.codes)) + 2 * np.repeat(np.arange(n), words.counts) + 1] = hashes[words.codes]
    return tokens, starts


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token's entry as the second word of a pair; the first token of all has none before it."""
    return mixed(np.concatenate([[np.uint64(0)], tokens[:-1]]) * np.uint64(0x9FB21C651E98DF25) + tokens)


def train(texts: DataFrame, page_text: int = PAGE_TEXT) -> Model:
    """Counts words and word pairs of the whole column ``text``; a NULL text counts as empty.

    Words are lower-cased (A to Z) and told apart by 64-bit hashes.
    """
    spark, path = texts.sparkSession, new_work_dir(texts.sparkSession, "language-model")
    pages = max(1, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // page_text)
    names = ["words", "word_counts", "pairs", "pair_counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                tokens, starts = _sequences(part)
                pairs, columns, places = np.delete(_pairs(tokens), starts[:-1]), [], np.arange(pages + 1)
                pairs = np.concatenate([pairs, np.full(len(part), BEGIN)])
                for values in (np.delete(tokens, starts[:-1]), pairs):
                    grams, counts = np.unique(values, return_counts=True)
                    page = page_of(grams, pages)
                    order = np.argsort(page, kind="stable")
                    cuts = np.searchsorted(page[order], places)
                    for held in (grams[order], counts[order].astype(np.uint32)):
                        columns.append([held[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])
                filled = pa.array([bool(a or b) for a, b in zip(columns[0], columns[2])])
                yield pa.RecordBatch.from_arrays([pa.array(places[:-1]), *(pa.array(c, pa.binary()) for c in columns)], ["page", *names]).filter(filled)

    def build(part: pa.Table) -> pa.Table:
        merged = []
        for grams, counts in (names[:2], names[2:]):
            distinct, place = np.unique(np.frombuffer(b"".join(part[grams].to_pylist()), np.uint64), return_inverse=True)
            merged.append((distinct, np.bincount(place, np.frombuffer(b"".join(part[counts].to_pylist()), np.uint32), len(distinct)).astype(np.int64)))
        (words, counts), (_, _) = merged
        bits = build_page(*(np.concatenate(x) for x in zip(*merged)))
        values = [[part["page"][0].as_py()], [words.view(np.int64)], [counts], [bits.tobytes()]]
        return pa.table(dict(zip(("page", "words", "counts", "bits"), values)))

    counted = texts.select("text").mapInArrow(count, "page bigint, words binary, word_counts binary, pairs binary, pair_counts binary")
    counted.groupBy("page").applyInArrow(build, "page bigint, words array<bigint>, counts array<bigint>, bits binary").write.parquet(path)
    words = word_counts(spark.read.parquet(path))
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = sorted((np.uint64(r["word"] % 2**64), r["count"]) for r in words.where(F.col("count") * FREQUENT >= total[0]).collect())
    hashes, counts = (np.array([f[i] for f in frequent], t) for i, t in ((0, np.uint64), (1, np.int64)))
    return Model(total[0], total[1], hashes, counts, path, pages)


def word_counts(pages: DataFrame) -> DataFrame:
    """word (its hash) and count of all words in the training texts."""
    return pages.select(F.inline(F.arrays_zip("words", "counts"))).toDF("word", "count")


def _parts(pages: DataFrame, number: int, most: int) -> Iterator[FilterPart]:
    """The filter in parts of at most ``most`` bytes, or of one page."""
    sizes = dict(pages.select("page", F.octet_length("bits")).collect())
    first = 0
    while first < number:
        last, total = first + 1, sizes.get(first, 0)
        while last < number and total + sizes.get(last, 0) <= most:
            total += sizes.get(last, 0)
            last += 1
        held = dict(pages.where(F.col("page").between(first, last - 1)).select("page", "bits").collect())
        bits = [np.frombuffer(held.get(page, b""), np.uint8) for page in range(first, last)]
        yield FilterPart(number, first, np.cumsum([0, *(len(b) * 8 >> SEGMENT_BITS for b in bits)]), np.concatenate(bits))
        first = last


def _log_probability(levels: np.ndarray, model_tokens: int, distinct: int) -> float:
    """Sum over a text's tokens, from the levels of its words (first row) and of its pairs."""
    size = 2.0 ** np.arange(65)
    typical = np.concatenate([[0.0], np.sqrt(size[:-1] * (size[1:] - 1))])  # the middle of a level's counts
    word, pair = typical[levels]
    alone = (word[1:] + 1) / (model_tokens + distinct + 1)
    before = word[:-1]
    prior = 2 * before**SPREAD + 2
    return float(np.log10((np.minimum(pair[1:], before) + prior * alone) / (before + prior)).sum())


def score(documents: DataFrame, model: Model, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every document.

    Tokens are the words of ``text`` and one end. n_known counts those in the training
    texts. Both scores are log10 probabilities of the whole text: base_score by exact
    word counts plus one, score by words and pairs as the filter holds them. NULL texts
    count as empty: they have one token, the end. Ids may be NULL or repeat; columns other
    than doc_id and text are ignored.
    """
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "language-scores")
    pages = spark.read.parquet(model.path)
    frequent = spark.sparkContext.broadcast((model.frequent, model.counts))
    # rows that share a key share id and text, and so their scores
    key = F.xxhash64("doc_id", "text").alias("key"), F.octet_length(F.coalesce("text", F.lit(""))).alias("size")

    def measure(part, with_words: bool):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common, counts = frequent.value
            for batch in batches:
                at = 0
                for texts in slices(batch.column("text")):
                    tokens, starts = _sequences(texts)
                    distinct, place = np.unique(tokens, return_inverse=True)
                    levels = np.stack([part.value.levels(distinct)[place], part.value.levels(_pairs(tokens))])
                    known, logs, rare, rare_counts = [], [], [], []
                    for a, b in zip(starts, starts[1:]) if with_words else ():
                        words, n = np.unique(place[a + 1 : b], return_counts=True)
                        words = distinct[words]
                        where = np.searchsorted(common, words)
                        hit = common[np.minimum(where, len(common) - 1)] == words if len(common) else np.zeros(len(words), bool)
                        known.append(int(n[hit].sum()))
                        logs.append(float((n[hit] * np.log10(counts[where[hit]] + 1)).sum()))
                        rare.append(words[~hit].view(np.int64))
                        rare_counts.append(n[~hit])
                    empty = [None] * len(texts)
                    columns = [
                        *(batch.column(c).slice(at, len(texts)) for c in ("key", "size")),
                        pa.array(np.diff(starts) - 1),
                        pa.array([levels[:, a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                        pa.array(known or empty, pa.int64()),
                        pa.array(logs or empty, pa.float64()),
                        *(pa.array(x or empty, pa.list_(pa.int64())) for x in (rare, rare_counts)),
                    ]
                    at += len(texts)
                    yield pa.RecordBatch.from_arrays(columns, ["key", "size", "n_tokens", "levels", "known", "logs", "rare", "rare_counts"])

        return each

    schema = "key bigint, size int, n_tokens bigint, levels binary, known bigint, logs double, rare array<bigint>, rare_counts array<bigint>"
    for number, part in enumerate(_parts(pages, model.pages, part_bytes)):
        shared = spark.sparkContext.broadcast(part)
        documents.select(*key, "text").mapInArrow(measure(shared, number == 0), schema).write.parquet(f"{path}/part={number}")
        shared.unpersist()
    measured = spark.read.parquet(path)

    @F.arrow_udf("double")
    def total(levels: pa.Array) -> pa.Array:
        rows = (sum(np.frombuffer(part.as_buffer(), np.uint8) for part in row.values) for row in levels)
        return pa.array([_log_probability(row.reshape(2, -1), model.tokens, model.distinct) for row in rows], pa.float64())

    rest = measured.where("part = 0").select("key", "size", F.inline(F.arrays_zip("rare", "rare_counts"))).toDF("key", "size", "word", "n")
    rest = rest.join(word_counts(pages), "word").groupBy("key", "size")
    rest = rest.agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_logs"))
    texts = measured.groupBy("key", "size").agg(F.count_if(F.col("part") == 0).alias("copies"), F.max("n_tokens").alias("n_tokens"), F.max("known").alias("known"), F.max("logs").alias("logs"), F.collect_set("levels").alias("levels"))
    texts = texts.join(rest, ["key", "size"], "left").fillna(0, ["rare_known", "rare_logs"])
    base = F.col("logs") + F.col("rare_logs") / F.col("copies") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    known = F.col("known") + (F.col("rare_known") / F.col("copies")).cast("bigint")
    texts = texts.select("key", "size", "n_tokens", known.alias("n_known"), base.alias("base_score"), total("levels").alias("score"))
    return documents.select("doc_id", *key).join(texts, ["key", "size"]).drop("key", "size")
