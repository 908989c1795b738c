"""Documents as token ids in compressed, searchable shard files.

Documents are put in id order by a range shuffle, encoded, and written as shards
of bounded size. A shard is one file with one wavelet matrix
(:mod:`tripwise.llm.wavelet`), written by Spark as a row with a binary column, so
any file system that Spark reaches will do and a lost task is simply run again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.bpe import byte_alphabet
from tripwise.llm.wavelet import WaveletMatrix
from tripwise.llm.words import Remembered, ragged_take, slices

SHARD_SCHEMA = "part int, first_doc bigint, n_docs bigint, n_tokens bigint, body binary"
#: A shard is closed at the first slice of texts that takes it to this many tokens.
SHARD_TOKENS = 4_000_000
#: Larger slices of text repeat more of their words, each of which is encoded once.
SLICE_BYTES = 8 << 20
#: The white space outside ASCII that the tokenizer knows, as UTF-8.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
SPACES, LETTERS, STOPS = (np.isin(np.arange(256), list(b)) for b in (b"\t\n\v\f\r ", bytes([*range(65, 91), *range(97, 123)]), b".,;:!?"))


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut where a token must begin, and the first stretch of each text.

    That is where white space follows something else, and at punctuation after a letter.
    """
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held, at = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]
    opens = SPACES[held]
    closes = opens.copy()
    for lead in {s[:-1] for s in WIDE_SPACES}:
        found = np.flatnonzero(held[: len(held) - len(lead)] == lead[0])
        for i, byte in enumerate(lead[1:], 1):
            found = found[held[found + i] == byte]
        found = found[np.isin(held[found + len(lead)], [s[-1] for s in WIDE_SPACES if s[:-1] == lead])]
        opens[found] = closes[found + len(lead)] = True
    begins = np.zeros(len(held) + 1, bool)
    begins[1:-1] = opens[1:] & ~closes[:-1] | LETTERS[held[:-1]] & STOPS[held[1:]]
    begins[at] = True
    starts = np.flatnonzero(begins[:-1])
    cuts = np.concatenate([starts, [len(held)]]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(held)), np.searchsorted(starts, at)


class ByteLevelCoder:
    """Encodes with a byte-level tokenizer file, each distinct stretch of text once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits = max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        self.merges, self.shown = Tokenizer(self.tokenizer.model), dict(enumerate(byte_alphabet()))
        self.known = Remembered(self._encode, 500_000)

    def _encode(self, parts: list[str]) -> list[bytes]:
        """Ids of strings; a space and letters are one unit for the merges, so such strings skip all other steps."""
        words = [part[0] == " " and part[1:].isalpha() for part in parts]
        shown = [self.shown[32] + part[1:] if part.isascii() else part.encode().decode("latin-1").translate(self.shown) for part, word in zip(parts, words) if word]
        coded = iter(self.merges.encode_batch_fast(shown, add_special_tokens=False))
        other = iter(self.tokenizer.encode_batch_fast([part for part, word in zip(parts, words) if not word], add_special_tokens=False))
        return [array("I", next(coded if word else other).ids).tobytes() for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts, and where each text's ids start; a NULL text counts as empty."""
        parts, starts = stretches(pc.fill_null(texts, ""))
        parts = pc.dictionary_encode(parts)
        coded = self.known.of(parts.dictionary.to_pylist())
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), np.uint32)
        ids, at = ragged_take(flat, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), parts.indices.to_numpy().astype(np.int64))
        return ids, at[starts]


@lru_cache(maxsize=2)
def coder(path: str) -> ByteLevelCoder:
    """One coder per worker process and file, so what it has encoded stays known across tasks."""
    return ByteLevelCoder(path)


def _with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def write_shards(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``text`` of all documents in ``doc_id`` order into shard files under a new folder.

    Every document ends with ``end_id``. NULL and empty texts have only that; an
    empty table gives a folder without shards. Rows without an id have no place in the order
    and are left out; rows that share an id are all written. Other columns are ignored. Documents
    aren't split, so one text beyond ``shard_tokens`` makes a larger shard.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part, held = coder(tokenizer_path), TaskContext.get().partitionId(), []

        def closed() -> pa.RecordBatch:
            docs, ids, counts = (np.concatenate(x) for x in zip(*held))
            held.clear()
            body = WaveletMatrix.build(ids, tool.bits, docs, np.concatenate([[0], np.cumsum(counts)])).to_bytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in ((part, pa.int32()), (int(docs[0]), pa.int64()), (len(docs), pa.int64()), (len(ids), pa.int64()), (body, pa.binary()))],
                ["part", "first_doc", "n_docs", "n_tokens", "body"],
            )

        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                ids, starts = _with_end(*tool.encode(texts), end_id)
                docs = batch.column("doc_id").slice(at, len(texts)).to_numpy(zero_copy_only=False)
                at += len(texts)
                held.append((docs, ids.astype(np.uint16 if tool.bits <= 16 else np.uint32), np.diff(starts)))
                if sum(len(x[1]) for x in held) >= shard_tokens:
                    yield closed()
        if held:
            yield closed()

    ordered = documents.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per shard file; ``WaveletMatrix.from_bytes`` opens its ``body``."""
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def shard_offsets(shards: DataFrame) -> DataFrame:
    """``offset``: tokens in all shards before each one, summed per part first so that no window holds all shards."""
    sizes = shards.select("part", "first_doc", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("all"), F.min("first_doc").alias("first"))
    before = parts.select("part", (F.sum("all").over(Window.orderBy("first")) - F.col("all")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("first_doc")) - F.col("n_tokens")
    return sizes.join(before, "part").select("first_doc", (F.col("before") + inside).alias("offset"))


def read_documents(shards: DataFrame, digest: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Documents restored from shard files: doc_id, start, n_tokens and the ids, or one number made from them.

    ``start`` counts the tokens of all documents before, over all shards. With
    ``digest`` the last column is its result for a document's ids instead of the ids.
    """
    last = "ids array<int>" if digest is None else "digest bigint"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column("body"):
                shard = WaveletMatrix.from_bytes(body.as_buffer())
                ids, starts = shard.tokens(), shard.starts
                if digest is None:
                    values = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))
                else:
                    values = pa.array([digest(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64())
                first = pa.array(np.full(len(shard.doc_ids), shard.doc_ids[0]))
                yield pa.RecordBatch.from_arrays(
                    [first, pa.array(shard.doc_ids), pa.array(starts[:-1]), pa.array(np.diff(starts)), values],
                    ["first_doc", "doc_id", "inside", "n_tokens", last.split()[0]],
                )

    found = shards.select("body").mapInArrow(documents, f"first_doc bigint, doc_id bigint, inside bigint, n_tokens bigint, {last}")
    start = (F.col("offset") + F.col("inside")).alias("start")
    return found.join(shard_offsets(shards), "first_doc").select("doc_id", start, "n_tokens", last.split()[0])
