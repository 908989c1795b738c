"""Manifest, source divergence and language model against plain Python and SQL versions."""

import math
import re
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripwise.llm import language_model
from tripwise.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tripwise.llm.manifest import BLOCK, folded, merkle_manifest, proof_digest, record_digest
from tripwise.llm.words import word_hashes
from tripwise.session import read_table

DOCUMENTS = "doc_id bigint, text string, lang string, source string, row string"


def sha(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings_of(levels, i):
    for nodes in levels[:-1]:
        first = i // 16 * 16
        yield nodes[first:i], nodes[i + 1 : first + 16]
        i //= 16


# ---- manifest ----


@pytest.mark.parametrize("step", [1, 97])
def test_manifest_equals_a_tree_built_in_order(spark, step):
    """Sources of 1, 16, 17, 300 and 5000 rows, one of them more than a block; ids dense and sparse."""
    sizes = {None: 17, "": 1, "b": 16, "z": 5000, "é": 300}
    assert BLOCK < 5000
    rows = [(i * step - 900, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    leaves = spark.createDataFrame(rows, "doc_id bigint, source string").withColumn("leaf", record_digest(F.col("doc_id"), F.col("source")))
    proof = F.col("proof")
    found = merkle_manifest(leaves).select("doc_id", "leaf", "proof.subroot", "proof.root", proof_digest(proof), folded(F.col("leaf"), proof))
    found = {r[0]: tuple(r)[1:] for r in found.collect()}

    trees = {s: levels_over([sha(f"{len(str(i))}:{i}", "-" if s is None else f"{len(s.encode())}:{s}") for i, t in rows if t == s]) for s in sizes}
    top = levels_over([tree[-1][0] for tree in trees.values()])
    for place, (source, tree) in enumerate(trees.items()):
        for i, doc_id in enumerate(i for i, t in rows if t == source):
            path = [*siblings_of(tree, i), *siblings_of(top, place)]
            want = (tree[0][i], tree[-1][0], top[-1][0], sha(*(d for before, after in path for d in before + after)), top[-1][0])
            assert found[doc_id] == want


def test_manifest_of_odd_rows(spark):
    """Repeated ids, no id, other columns of any name; an empty table."""
    rows = [(1, "a", "f" * 64, "x"), (1, "a", "0" * 64, "y"), (1, "a", "0" * 64, "y"), (None, "a", "1" * 64, "z"), (2, "a", "2" * 64, None)]
    leaves = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, tree string")
    found = merkle_manifest(leaves).withColumn("ok", folded(F.col("leaf"), F.col("proof")) == F.col("proof.root")).collect()
    assert sorted((str(r["doc_id"]), str(r["tree"]), r["ok"]) for r in found) == [
        ("1", "x", False), ("1", "y", True), ("1", "y", True), ("2", "None", True), ("None", "z", None)]
    assert {r["proof"]["subroot"] for r in found if r["proof"]} == {sha("0" * 64, "2" * 64)}
    assert merkle_manifest(leaves.limit(0)).count() == 0


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(None, "-", "é")], "a string, b string, c string")
    found = row.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert found == sha("-", "1:-", "2:é")


# ---- source divergence ----


def compare_with_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents.toArrow())
    assert sorted(map(tuple, source_divergence(documents).collect())) == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_divergence_equals_sql_on_given_tables(spark, odd_dir):
    compare_with_sql(read_table(spark, odd_dir, "documents"))


def test_divergence_equals_sql_on_odd_rows(spark):
    """Made-up texts: ties, NULL texts, languages and sources, a source without terms, a language without frequent terms."""
    texts = [f"Common wörd{i % 3} {'rare ' * (i % 5)}a-b a_b {chr(97 + i % 20)}x" for i in range(200)]
    rows = [(i, t, ["en", None, "de"][i % 3], [None, "", "s1", "s2"][i % 4], "r") for i, t in enumerate(texts)]
    rows += [(900, None, "en", "silent", "r"), (901, "12 34 !", "en", "digits", "r"), (902, "solo", "xx", "s1", "r"), (903, "solo", "xx", "s2", "r")]
    compare_with_sql(spark.createDataFrame(rows, DOCUMENTS))


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCUMENTS)).count() == 0


# ---- language model ----


def test_scores_follow_exact_word_counts(spark):
    texts = ["The cat sat", "the CAT ran", None, "", "a b a b a b " * 50, "Ünique the\x0bcat", "the cat sat"]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:5])], "doc_id int, text string")
    rows = [(i, t, 1.5) for i, t in enumerate(texts)] + [(None, "the cat", 0.0), (6, "the cat sat", 2.0)]
    scored = language_model.score(spark.createDataFrame(rows, "doc_id int, text string, score double"), language_model.train(train)).collect()

    lower = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\0end"]
    counts = Counter(w for t in texts[:5] for w in lower(t))
    total = sum(counts.values()) + len(counts) + 1
    want = sorted((str(i), len(lower(t)), sum(counts[w] > 0 for w in lower(t)), round(sum(math.log10((counts[w] + 1) / total) for w in lower(t)), 9)) for i, t, _ in rows)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 9)) for r in scored) == want
    by_id = {r["doc_id"]: r["score"] for r in scored}
    assert by_id[0] == by_id[6] > by_id[5]


def test_parts_of_the_filter_add_up(spark, sf0001):
    """A filter broadcast in many parts gives the scores of one broadcast whole."""
    documents = read_table(spark, sf0001, "documents").select("doc_id", "text")
    model = language_model.train(documents, page_text=30_000)
    assert model.pages > 5
    whole, parts = (sorted(map(tuple, language_model.score(documents, model, most).collect())) for most in (1 << 30, 100_000))
    assert np.allclose(np.array(whole, float), np.array(parts, float), rtol=1e-12)


def test_filter_reads_back_the_order_of_magnitude():
    rng = np.random.default_rng(3)
    held, counts = rng.integers(0, 1 << 63, 50_000).astype(np.uint64), rng.integers(1, 40, 50_000)
    bits = language_model.build_page(held, counts)
    part = language_model.FilterPart(1, 0, np.array([0, len(bits) * 8 >> language_model.SEGMENT_BITS]), bits)
    levels = part.levels(held)
    true = np.floor(np.log2(counts)) + 1
    assert (levels >= true).all() and (levels > true).mean() < 0.05
    assert (part.levels(rng.integers(0, 1 << 63, 50_000).astype(np.uint64)) > 0).mean() < 0.05


def test_filter_of_many_pages_is_as_exact_as_one_page():
    rng = np.random.default_rng(4)
    held, pages = rng.integers(0, 1 << 63, 400_000).astype(np.uint64), 40
    page = language_model.page_of(held, pages)
    bits = [language_model.build_page(held[page == i], np.ones((page == i).sum(), int)) for i in range(pages)]
    starts = np.cumsum([0, *(len(b) * 8 >> language_model.SEGMENT_BITS for b in bits)])
    part = language_model.FilterPart(pages, 0, starts, np.concatenate(bits))
    assert (part.levels(held) >= 1).all() and (part.levels(held) > 1).mean() < 0.05
    assert (part.levels(rng.integers(0, 1 << 63, 50_000).astype(np.uint64)) > 0).mean() < 0.05


def test_held_out_texts_score_above_word_counts_alone(spark, sf001):
    documents = read_table(spark, sf001, "documents").select("doc_id", "text")
    model = language_model.train(documents.where("doc_id % 5 <> 0"))
    total = language_model.score(documents.where("doc_id % 5 = 0"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_language_model_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    model = language_model.train(empty)
    assert language_model.score(empty, model).count() == 0
    only = language_model.score(spark.createDataFrame([(1, "new")], "doc_id int, text string"), model).first()
    assert (only["n_tokens"], only["n_known"], only["base_score"]) == (2, 0, 0.0)


def test_word_hashes_depend_on_every_byte():
    words = pa.array(["", "a", "b", "ab", "ba", "aab", "aba", "é", "a" * 3000, "a" * 3001, "ab"])
    found = word_hashes(words)
    assert len(set(found.tolist())) == 10 and found[3] == found[10]
    assert (word_hashes(words.slice(3, 4)) == found[3:7]).all()
