"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes (spark, documents, tables_dir) and works on all documents that the
stage before kept. ``run`` writes each stage's result to the shared folder and reads it
back, so a lost executor costs one stage's tasks and no lineage builds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import jobs, neighbours
from tripwise.llm.bpe import token_ids
from tripwise.llm.compression import fit_bands, quality_rules
from tripwise.llm.examples import known_labels, labelled_examples
from tripwise.llm.mixing import copies, expand, source_targets
from tripwise.llm.parity_join import near_duplicates
from tripwise.session import new_work_dir, read_table, shared_dir


def drop_low_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the base counts and the compression bands, which are learned from the labelled ones."""
    labels = known_labels(read_table(spark, tables_dir, "labels"), "quality")
    bands = fit_bands(read_table(spark, tables_dir, "documents").select("doc_id", "text"), labels=labels)
    return quality_rules(documents, bands, "_rules").where("_rules.kept").drop("_rules")


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled examples mark as toxic."""
    search = neighbours.Search()
    examples = labelled_examples(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), "toxic", search.examples)
    scored = neighbours.score(documents, neighbours.build_index(examples, search), name="_toxicity")
    return scored.where(F.col("_toxicity.score") < jobs.TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(documents).where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target shares of words and languages keep theirs."""
    shared_dir(spark)
    sized = documents.select("doc_id", "source", "lang", jobs.word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sized, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES)
    wanted = copies(sized, targets, jobs.MOST_COPIES, kind="lang").where("copies > 0").select("doc_id", "copies")
    return expand(documents.join(wanted, "doc_id")).select(*documents.columns)


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each remaining document, with its id and source."""
    return documents.select("doc_id", "source", token_ids(jobs.tokenizer_file("word_bpe_49k.json"))("text").alias("ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    work = new_work_dir(spark, "corpus")
    documents = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
