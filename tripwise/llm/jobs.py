"""The operators of this package applied to the tables of a folder, whole, with production settings.

Every job takes ``(spark, tables_dir)`` and returns one row per document or vector.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import classifier, language_model, multi_index, neighbours, parity_join
from tripwise.llm.bpe import coder
from tripwise.llm.compression import fit_bands, quality_rules
from tripwise.llm.divergence import source_divergence
from tripwise.llm.examples import id_remainder, known_labels, labelled_examples
from tripwise.llm.licences import known_licences, scan_licences
from tripwise.llm.manifest import folded, merkle_manifest, proof_digest, record_digest
from tripwise.llm.mixing import copies, source_targets
from tripwise.llm.ring import assign_shards
from tripwise.llm.token_store import read_documents, read_shards, write_shards
from tripwise.llm.words import slices
from tripwise.session import new_work_dir, read_table, shared_dir

SHARDS = 24
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MOST_COPIES = 2
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    settings = classifier.Training()
    examples = labelled_examples(documents, labels.where(id_remainder(3) != 1), "quality", settings.examples)
    scored = classifier.score(documents.select("doc_id", "text"), classifier.train(examples, settings))
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compression_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the compression bands for every document, limits learned from the labels outside the held-out third."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    texts = documents.select("doc_id", "text")
    bands = fit_bands(texts, labels=known_labels(labels.where(id_remainder(3) != 1), "quality"))
    return quality_rules(texts, bands).select("doc_id", "rules.*")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its place there, shards balanced by bytes."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(sized, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token shards, then read back: where each starts and a checksum of its ids."""
    path = new_work_dir(spark, "tokens")
    write_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    checked = read_documents(read_shards(spark, path), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return checked.withColumnRenamed("digest", "ids_crc32")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least 0.8."""
    return parity_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are a known licence, and which licence notices they hold as lines."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"), known_licences(spark)).drop("text")


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but space and the controls 9 to 13; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document so that sources meet their targets and languages keep their shares."""
    shared_dir(spark)
    sized = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", word_count(F.col("text")).alias("size")).checkpoint()
    mixed = copies(sized, source_targets(sized, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES), MOST_COPIES, kind="lang")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def word_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded: number of tokens and digests of the ids and of the decoded text."""
    path = tokenizer_file("word_bpe_49k.json")

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tool, names = coder(path), ["n_tokens", "ids_sha256", "decoded_sha256"]
        for batch in batches:
            counts, of_ids, of_texts = [np.zeros(0, np.int64)], [], []
            for texts in slices(batch):
                ids, starts = tool.encode(texts)
                raw = memoryview(ids.astype("<u4")).cast("B") if len(ids) else b""
                counts.append(np.diff(starts))
                of_ids += [hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(starts, starts[1:])]
                of_texts += [hashlib.sha256(text.as_buffer()).hexdigest() for text in tool.decode(ids, starts)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())], names)

    documents = read_table(spark, tables_dir, "documents").select("doc_id", digests.asNondeterministic()("text").alias("coded"))
    return documents.select("doc_id", "coded.*")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.93 under the same label."""
    return multi_index.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples outside the held-out quarter, with those as evidence."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    search = neighbours.Search()
    index = neighbours.build_index(labelled_examples(documents, labels.where(id_remainder(4) != 2), "toxic", search.examples), search)
    scored = neighbours.score(documents.select("doc_id", "text"), index).select("doc_id", "toxicity.*")
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and proof of every document, and whether it verifies after a fifth of the documents were lower-cased.

    The altered documents must fail, unless lower-casing left their text as it was.
    """
    plain, capitals = F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    documents = read_table(spark, tables_dir, "documents").select(*known, plain)
    altered = F.when(id_remainder(5) == 0, record_digest(*known, F.translate(plain, capitals, capitals.lower())))
    leaves = documents.select("doc_id", "source", record_digest(*known, plain).alias("leaf"), altered.alias("altered"))
    proven, proof = merkle_manifest(leaves), F.col("proof")
    checked = proven.select("doc_id", "leaf", "proof.subroot", "proof.root", proof_digest(proof).alias("proof_sha256"), folded(F.coalesce("altered", "leaf"), proof).alias("folded_root"))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of those outside the held-out seventh."""
    documents, held_out = read_table(spark, tables_dir, "documents"), F.coalesce(id_remainder(7) == 2, F.lit(False))
    model = language_model.train(documents.where(~held_out))
    scored = language_model.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
