"""Words of a batch of texts as integer codes.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Work
that depends only on a word's spelling is done once per distinct word of a
batch; everything per occurrence is numpy arithmetic on the codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so memory doesn't follow the batch size.
SLICE_BYTES = 2 << 20


@dataclass
class WordBatch:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text i, as positions in ``distinct``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts, each of about ``limit`` bytes or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop
    pa.default_memory_pool().release_unused()


def dictionary(lists: pa.Array) -> WordBatch:
    """Codes of the strings in an array of string lists; NULL lists count as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    coded = pc.dictionary_encode(lists.flatten())
    return WordBatch(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts, coded.dictionary)


def split_words(texts: pa.Array, lower: bool = False) -> WordBatch:
    """The words of each text, A to Z lower-cased if asked; a NULL text has none."""
    batch = dictionary(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))
    empty = pc.index(batch.distinct, pa.scalar("", batch.distinct.type)).as_py()
    if empty < 0:
        return batch
    kept = batch.codes != empty
    before = np.concatenate([[0], np.cumsum(kept)])
    return WordBatch(batch.codes[kept], before[batch.starts], batch.distinct)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes so that every bit depends on the high ones."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, without making Python strings: its bytes' random numbers, weighted by place and added."""
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(words.type) else np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    sizes = np.diff(at)
    if data is None or not sizes.any():
        return np.zeros(len(words), np.uint64)
    weights = np.multiply.accumulate(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
    numbers = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
    values = numbers[np.frombuffer(data, np.uint8)[at[0] : at[-1]]]
    values *= weights[np.arange(len(values)) - np.repeat(at[:-1] - at[0], sizes)]
    filled, found = np.flatnonzero(sizes), np.zeros(len(words), np.uint64)
    found[filled] = mixed(np.add.reduceat(values, at[filled] - at[0]))
    return found


class Remembered(dict):
    """Values by word, computed for many words at a time and kept for the first ``limit`` of them."""

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 150_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def of(self, words: list[str]) -> list:
        found = list(map(self.get, words))
        missing = [i for i, value in enumerate(found) if value is None]
        if missing:
            asked = list(dict.fromkeys(words[i] for i in missing))
            new = dict(zip(asked, self.compute(asked)))
            for i in missing:
                found[i] = new[words[i]]
            if len(self) < self.limit:
                self.update(new)
        return found


def ragged_take(flat: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``flat[starts[c]:starts[c + 1]]`` for each code c; also where each code's part starts."""
    lengths = np.diff(starts)[codes]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    first = ends - lengths
    index = np.repeat(starts[codes] - first, lengths)
    index += np.arange(total)
    return flat[index], np.concatenate([first, [total]]).astype(np.int64)
