"""Byte-pair encoding by forced boundaries, and decoding.

A merge can only join neighbours that stand side by side inside some vocabulary
token. Where two neighbouring bytes never do, every encoding has a cut. White
space is such a place for vocabularies whose tokens hold none, and so are many
byte pairs inside words. Texts are cut there, each distinct fragment is encoded
once, and the ids are concatenated.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tripwise.llm.words import Remembered, ragged_take, slices, split_words

#: Below this code point no character combines with another, and lower-casing needs no context.
SIMPLE_LIMIT = "ɐ"
#: So many words and pieces stay encoded in each worker process, which outlives its tasks. The first ones hold the frequent ones.
REMEMBERED = 40_000


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class BoundaryBpe:
    """Encoder and decoder for a tokenizer file whose words end in a suffix and whose tokens hold no white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        if not self.suffix or spec["decoder"] is not None:
            raise ValueError("the tokenizer file must have an end-of-word suffix and no decoder")
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.shown = dict(enumerate(byte_alphabet()))
        merges = [tuple(m) for m in model["merges"]]
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.suffix)
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.joined, self.joined_last = self._neighbours(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        strings = [""] * size
        for token, i in [*model["vocab"].items(), *self.special.items()]:
            strings[i] = token
        self.strings = pa.array(strings, pa.large_string())
        self.piece_ids = Remembered(self._encode_pieces, REMEMBERED)
        self.word_ids = Remembered(self._encode_words, REMEMBERED)

    def _neighbours(self, vocab: dict[str, int]) -> tuple[set, set]:
        """Byte pairs inside tokens: those before a word's last byte, and those that end a word."""
        inner, last = set(), set()
        for token in vocab:
            word = token.removesuffix(self.suffix)
            pairs = list(zip(word, word[1:]))
            if word != token and pairs:
                last.add(pairs.pop())
            inner.update(pairs)
        return inner, last

    def fragments(self, piece: str) -> list[str]:
        """The parts between the certain cuts of one word; only the last part ends the word."""
        pairs = list(zip(piece, piece[1:]))
        cuts = [i + 1 for i, pair in enumerate(pairs[:-1]) if pair not in self.joined]
        if pairs and pairs[-1] not in self.joined_last:
            cuts.append(len(pairs))
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of words as little-endian 32-bit integers."""
        found = []
        for piece in pieces:
            *inner, last = self.fragments(piece.encode().decode("latin-1").translate(self.shown))
            ids = [t.id for part in inner for t in self.inner.tokenize(part)]
            ids += [t.id for t in self.last.tokenize(last)]
            found.append(struct.pack(f"<{len(ids)}I", *ids))
        return found

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of strings without white space, as little-endian 32-bit integers."""
        pieces: list[str] = []
        layout = []
        for word in words:
            start = len(pieces)
            if "<|" in word and len(parts := self.special_split(word)) > 1:
                layout.append(parts)
                continue
            text = word.lower() if max(word, default="") < SIMPLE_LIMIT else self.normalize(word)
            pieces += self.pieces(text)
            layout.append((start, len(pieces)))
        ids = self.piece_ids.of(pieces)
        found = []
        for place in layout:
            if isinstance(place, list):
                found.append(b"".join(self._around_special(part) for part in place if part))
            else:
                a, b = place
                found.append(ids[a] if b == a + 1 else b"".join(ids[a:b]))
        return found

    def _around_special(self, part: str) -> bytes:
        if part in self.special:
            return struct.pack("<I", self.special[part])
        return self.word_ids.of([part])[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts, and where each text's ids start; NULL and empty texts have none."""
        words = split_words(texts)
        parts = self.word_ids.of(words.distinct.to_pylist()) if len(words.distinct) else []
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), "<u4")
        ids, at = ragged_take(flat, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), words.codes)
        return ids, at[words.starts]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The text of each row of ids: its tokens as the vocabulary writes them, joined by spaces."""
        tokens = self.strings.take(pa.array(ids))
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts), tokens), pa.scalar(" ", pa.large_string()))


@lru_cache(maxsize=2)
def coder(path: str) -> BoundaryBpe:
    """One coder per worker process and file, so its fragments stay known across batches and tasks."""
    return BoundaryBpe(path)


def token_ids(path: str) -> Callable:
    """Column function from text to its ids under a tokenizer file; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [coder(path).encode(texts) for texts in slices(batch)]
            rows = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32))) for ids, at in parts]
            yield pa.concat_arrays(rows) if rows else pa.array([], pa.list_(pa.int32()))

    return encoded.asNondeterministic()


def texts_of(path: str) -> Callable:
    """Column function from ids back to text, as the tokenizer file decodes them; NULL gives NULL."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            texts = coder(path).decode(batch.flatten().to_numpy(zero_copy_only=False), starts)
            yield pc.if_else(pc.is_valid(batch), texts, None).cast(pa.string())

    return decoded.asNondeterministic()
