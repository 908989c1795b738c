"""Labelled documents to learn from: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def id_remainder(divisor: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label of all rows that have both."""
    return labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))


def labelled_examples(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """doc_id, text and label of about ``limit`` labelled documents, or all if there are fewer.

    The sample depends on the ids alone. Its ids are broadcast, as ``limit`` bounds
    them, so no text is shuffled. Rows without a label or an id are left out.
    """
    known = known_labels(labels, label)
    total = known.count()
    if total > limit:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)) < int(BUCKETS * limit / total))
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
