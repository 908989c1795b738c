"""Quality classifier: logistic regression on hashed word n-grams.

Each word enters as itself and as its shape (runs of capitals, lower case, digits
and marks), so a new word set in capitals or trailed by symbols still speaks. One to
three neighbouring words or shapes are hashed to one weight each. The weights are
learned with follow-the-regularised-leader updates, which keep most of them at zero,
and a text's score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.words import Remembered, slices, split_words

EDGE = np.uint64(0x9E3779B97F4A7C15)
STEPS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA5A3564E27F8863D), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class Training:
    """Bounds and step sizes of the fit. ``examples`` bounds the labelled rows that are learned from."""

    examples: int = 20_000
    learners: int = 8
    epochs: int = 4
    bits: int = 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


def shape(word: str) -> str:
    """The word with each run of capitals, other letters or digits as one sign, and its marks once each."""
    text = re.sub(r"\d+", "0", word)
    text = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", text)
    return re.sub(r"(.)\1+", r"\1", text)


def _hashes(words: list[str]) -> list[tuple[int, int]]:
    digest = xxhash.xxh3_64_intdigest
    return [(digest(w), digest(shape(w), seed=1)) for w in words]


_known = Remembered(_hashes, 200_000)


def ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight positions of all n-grams of a batch, one row of positions per word, and where each text starts."""
    words = split_words(texts)
    if not len(words.codes):
        return np.zeros((0, 7), np.int64), words.starts
    pairs = np.array(_known.of(words.distinct.to_pylist()), np.uint64)[words.codes]
    last = np.zeros(len(words.codes), bool)
    last[words.starts[1:][words.counts > 0] - 1] = True
    columns = []
    for kind in (0, 1):
        one = pairs[:, kind]
        after = np.where(last, EDGE, np.roll(one, -1))
        second = np.where(last, EDGE, np.roll(after, -1))
        two = one * STEPS[0] + after * STEPS[1]
        columns += [one, two, two + second * STEPS[2]]
    # a word that repeats the one before says more than its spelling
    repeats = (words.codes == np.roll(words.codes, -1)) & ~last
    columns.append(np.where(repeats, EDGE, np.uint64(0)))
    mixed = np.stack(columns, 1)
    mixed ^= mixed >> np.uint64(31)
    return ((mixed * STEPS[0]) >> np.uint64(64 - bits)).astype(np.int64), words.starts


class FollowTheLeader:
    """Weights under per-coordinate FTRL-proximal updates; the last one is the intercept."""

    def __init__(self, size: int, rate: Training):
        self.rate, self.z, self.n = rate, np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        r, z = self.rate, self.z[at]
        steep = (r.beta + np.sqrt(self.n[at])) / r.alpha + r.l2
        return np.where(np.abs(z) > r.l1, (np.sign(z) * r.l1 - z) / steep, 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        grown = self.n[at] + slope**2
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate.alpha * weights
        self.n[at] = grown


def train(examples: DataFrame, training: Training = Training()) -> np.ndarray:
    """Learn weights from rows of doc_id, text and a 0 or 1 ``label``.

    The examples are dealt to a fixed number of learners by a hash of their id. Each
    learns on its own part, and the weights are averaged. No rows, or one label only,
    still give weights; without rows every score is 0.5.
    """
    size = 1 << training.bits

    def learner(part: pa.Table) -> pa.Table:
        part = part.sort_by([("turn", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        model, rows = FollowTheLeader(size, training), []
        labels = part["label"].to_pylist()
        for texts in slices(part["text"].combine_chunks()):
            at, starts = ngrams(texts, training.bits)
            for a, b in zip(starts, starts[1:]):
                found, counts = np.unique(at[a:b], return_counts=True)
                rows.append((np.append(found, size), np.append(counts / max(1, b - a) ** 0.5, 1.0)))
        for _ in range(training.epochs):
            for (found, values), label in zip(rows, labels):
                model.learn(found, values, label)
        return pa.table({"weights": pa.array([model.weights().astype("<f4").tobytes()], pa.binary())})

    turn = F.xxhash64("doc_id")
    dealt = examples.select("doc_id", "text", "label", turn.alias("turn"), F.pmod(turn, F.lit(training.learners)).alias("learner"))
    found = dealt.groupBy("learner").applyInArrow(learner, "weights binary").collect()  # one row per learner
    return np.mean([np.frombuffer(r.weights, "<f4") for r in found], axis=0) if found else np.zeros(size + 1, np.float32)


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    at, starts = ngrams(texts, (len(weights) - 1).bit_length() - 1)
    sums = np.concatenate([[0.0], np.cumsum(weights[at].sum(1, dtype=np.float64))])
    total = np.diff(sums[starts]) / np.maximum(1, np.diff(starts)) ** 0.5 + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(documents: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add the probability of label 1 for ``text``; NULL and empty texts get the intercept's.

    A column that already has the name is replaced; all others pass through.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([[], *(score_texts(part, weights) for part in slices(texts))]), pa.float64())

    return documents.withColumn(name, scored.asNondeterministic()("text"))
