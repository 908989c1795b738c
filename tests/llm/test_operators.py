"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm import bpe, classifier, licences, mixing, neighbours, ring, token_store
from tripwise.llm.compression import fit_bands, quality_rules
from tripwise.llm.examples import known_labels
from tripwise.llm.wavelet import WaveletMatrix
from tripwise.session import new_work_dir

ODD = [None, "", " ", "  a  b ", "a \n b\n\n c \t", "<|endoftext|>x Hello<|startoftext|>", "İ ΣΑΣ é x́ \x1c a\x1cb \x85y\xa0z", "12345 it's I'LL", "漢字 \U0001f600", "x" * 300, "a\x00b", "qz xq!?", "same", "same"]


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def _odd_rows(spark):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(ODD)], "doc_id long, text string, score string, copies int")


def test_word_ids_round_trip(spark, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    known = Tokenizer.from_file(path)
    rows = _odd_rows(spark).withColumn("ids", bpe.token_ids(path)("text")).withColumn("back", bpe.texts_of(path)("ids"))
    for row in rows.collect():
        expected = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected and row.back == known.decode(expected, skip_special_tokens=False)


def test_token_files_round_trip(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    known, folder = Tokenizer.from_file(path), new_work_dir(spark, "tokens")
    token_store.write_shards(_odd_rows(spark).repartition(3), folder, path, shard_tokens=20)
    start = 0
    for row in token_store.read_documents(token_store.read_shards(spark, folder)).orderBy("doc_id").collect():
        expected = known.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.ids, row.start, row.n_tokens) == (expected, start, len(expected))
        start += len(expected)


def test_wavelet_matrix_answers():
    row = np.random.default_rng(0).integers(0, 50, 3000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(row, 6, np.arange(1), np.array([0, 3000])).to_bytes())
    assert (matrix.tokens() == row).all() and [matrix.access(i) for i in range(0, 3000, 97)] == row[::97].tolist()
    for token in range(50):
        at = np.flatnonzero(row == token)
        assert matrix.count(token) == len(at) and matrix.count(token, 100, 999) == ((at >= 100) & (at < 999)).sum()
        assert [matrix.locate(token, n) for n in range(len(at))] == at.tolist()
    with pytest.raises(IndexError):
        matrix.locate(60, 0)


def test_repeated_phrases_and_bands(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words[:k], k=n)) for k in (2, 6, 900) for n in (4, 9, 30, 300)] + [None, "", "a\na\n\n b #\n b #"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules(rows).select("text", "rules.*").collect():
        own = (row.text or "").split()
        runs = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(own), len(covered))
        assert row.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
        assert not (row.kept and row.base_failed)
    last = quality_rules(rows).where("doc_id = 14").select("rules.*").first()
    assert (last.n_dup_lines, last.n_symbols, last.word_chars) == (2, 2, 6)


def _prose(rng, words, size):
    """Made-up text of ``size`` bytes in random words."""
    return " ".join(rng.choices(words, k=size // 3))[:size]


def test_bands_follow_the_length_of_clean_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(2000)]
    texts = [(i, _prose(rng, words, int(2 ** rng.uniform(8, 15))), 1) for i in range(900)]
    dull = [(i, _prose(rng, words[:300], int(2 ** rng.uniform(12, 15))), 0) for i in range(900, 930)]
    rows = spark.createDataFrame(texts + dull, "doc_id long, text string, label int")
    held = quality_rules(rows.where("doc_id >= 600"), fit_bands(rows.where("doc_id < 600"))).select("label", "rules.*").collect()
    assert not any(r.base_failed for r in held)
    assert np.mean([r.kept for r in held if r.label == 1]) > 0.99
    assert not any(r.kept for r in held if r.label == 0)


def test_bands_are_fitted_to_all_labelled_texts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(2000)]
    texts = [(i, _prose(rng, words, int(2 ** rng.uniform(8, 11.9)))) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = known_labels(documents.select("doc_id", F.lit(1).alias("quality")), "quality")
    rows = np.array(quality_rules(documents).select(F.log2(F.octet_length("text")), "rules.ratio").collect())
    found, length = fit_bands(documents, labels=labels), np.linspace(8.5, 11.5, 7)
    assert np.allclose(np.polyval(found.middle, length), np.polyval(np.polyfit(*rows.T, 3), length), atol=1e-6)


def test_a_bad_stretch_is_found_anywhere(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(2000)]
    examples = spark.createDataFrame([(_prose(rng, words, int(2 ** rng.uniform(8, 17))), 1) for _ in range(400)], "text string, label int")
    clean = _prose(rng, words, 20 * 4096)
    junk = base64.b64encode(rng.randbytes(3000)).decode()  # made up for the test
    rows = spark.createDataFrame(enumerate([clean, junk + clean, clean + junk]), "doc_id long, text string")
    found = quality_rules(rows, fit_bands(examples)).orderBy("doc_id").select("rules.*").collect()
    assert [r.kept for r in found] == [True, False, False]
    assert found[2].least_chunk < 1.5


def test_shards_are_balanced_and_gapless(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 8).alias("size"), F.lit(1).alias("slot"))
    found = ring.assign_shards(rows, 7).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    sizes = [r["size"] for r in found]
    assert len(found) == 7 and max(sizes) < 1.02 * min(sizes) and all(r.n == r.d == r.m + 1 for r in found)
    assert ring.assign_shards(rows.limit(0), 7).count() == 0


def test_a_new_shard_moves_few_cells():
    sizes = np.random.default_rng(0).integers(1, 100, 1 << 12).astype(float)
    old, new = ring.place_cells(sizes, 20, slack=0.2), ring.place_cells(sizes, 21, slack=0.2)
    assert (old != new).mean() < 0.5


def test_mix_meets_targets(spark):
    rows = [(i, None if i % 4 == 3 else "abc"[i % 4], (i * 37) % 60, i % 3 / 2 + 0.5) for i in range(8000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, base double").cache()
    targets = mixing.source_targets(sized, [3, 1, 2], 1.5, 2)
    whole = sized.agg(F.sum("size")).first()[0]
    assert targets.agg(F.sum("target")).first()[0] == pytest.approx(1.5 * whole)
    for base in (None, "base"):
        mixed = mixing.copies(sized, targets, 2, base)
        found = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
        assert len(found) == 4 and all(abs(r.taken / r.target - 1) < 0.02 and r.most <= 2 for r in found)
        assert mixing.expand(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_rates_solve_the_balancing_problem(spark):
    """The sums are met and the tilts add up by source and kind, which only the optimum does."""
    sizes = np.array([[500, 100, 300], [200, 800, 100], [50, 400, 900]])
    targets = np.array([1350.0, 900.0, 1500.0])
    share = targets.sum() / sizes.sum()
    rows = [(f"s{i}", f"k{j}" if j else None, 1.0, int(sizes[i, j]), float(targets[i]), float(share)) for i in range(3) for j in range(3)]
    groups = spark.createDataFrame(rows, "source string, kind string, base double, size long, target double, share double")
    found = {(r.source, r.kind): r.rate for r in mixing.balanced_rates(groups, 2).collect()}
    rates = np.array([[found[f"s{i}", f"k{j}" if j else None] for j in range(3)] for i in range(3)])
    assert (rates * sizes).sum(1) == pytest.approx(targets, rel=1e-6)
    assert (rates * sizes).sum(0) == pytest.approx(share * sizes.sum(0), rel=1e-2)
    tilts = np.log(rates / (2 - rates))
    assert tilts - tilts[:1] - tilts[:, :1] + tilts[0, 0] == pytest.approx(np.zeros((3, 3)), abs=1e-9)


def test_mix_keeps_the_shares_of_languages(spark):
    rows = [(i, "abc"[i % 3], "xy"[(i * i + i // 7) % 5 < 1 + i % 3], i % 50) for i in range(9000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long").cache()
    mixed = mixing.copies(sized, mixing.source_targets(sized, [3, 1, 2], 1.3, 2), 2, kind="lang")
    taken = F.sum(F.col("copies") * F.col("size"))
    assert all(abs(r.taken / r.target - 1) < 0.02 for r in mixed.groupBy("source").agg(taken.alias("taken"), F.first("target").alias("target")).collect())
    assert [r[1] for r in mixed.groupBy("lang").agg(taken / F.sum("size")).collect()] == pytest.approx([1.3, 1.3], rel=0.02)
    assert mixing.copies(sized.limit(0), mixing.source_targets(sized.limit(0), [3, 1, 2], 1.3, 2), 2, kind="lang").count() == 0


def test_licences_match_whole_texts_and_lines(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence = 'MIT' and length(text) > 100").first().text
    texts = [mit.upper().replace("<year> <copyright holders>", "2020 A. Person").replace(",", " "), "Some words.\n  released under the MIT LICENCE!\nMore.", "x " + mit.replace("\n", " "), None, ""]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = [(r.licence, r.notices) for r in licences.scan_licences(rows, known).orderBy("doc_id").collect()]
    assert found[0][0] == "MIT" and found[1] == (None, ["MIT"]) and found[2:] == [(None, [])] * 3


def test_whole_licences_are_found_under_usual_headings(spark):
    known = licences.known_licences(spark)
    names = {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "MIT", "ISC", "0BSD"}
    longest = {r.licence: r.text for r in known.orderBy(F.length("text")).collect()}
    assert names <= set(longest)
    body = "Copyright (c) 2020 A. Person\n\nPermission is hereby granted" + longest["MIT"].split("Permission is hereby granted")[1]
    texts = [(name, longest[name]) for name in sorted(names)] + [("MIT", head + body) for head in ("", "The MIT License (MIT)\n\n", "MIT License\n")]
    texts.append(("Apache-2.0", longest["Apache-2.0"].split("APPENDIX")[0].replace("http:", "https:")))
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(texts)], "doc_id long, expected string, text string")
    assert licences.scan_licences(rows, known).where("not licence <=> expected").count() == 0


def _wrapped(text, width):
    """The text with its paragraphs wrapped anew, but for those that state a copyright."""
    parts = re.split(r"\n[ \t]*\n", text)
    stated = re.compile(r"copyright\s*(\(c\)|\[|<)", re.I)
    return "\n\n".join(p if stated.search(p) else textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False) for p in parts)


def test_licences_are_found_however_they_are_wrapped(spark):
    known = licences.known_licences(spark)
    whole = [(r.licence, r.text) for r in known.where("length(text) > 300").collect()]
    texts = [(name, _wrapped(text, width)) for name, text in whole for width in (48, 60, 72, 79, 100)]
    texts += [(name, _wrapped(text.upper(), 70)) for name, text in whole if name in ("MIT", "ISC", "BSD-3-Clause")]
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(texts)], "doc_id long, expected string, text string")
    assert licences.scan_licences(rows, known).where("not licence <=> expected").count() == 0


def test_only_copyright_statements_are_left_out(spark):
    stated = ["Copyright (c) 2020 A. Person", " * COPYRIGHT 1999-2001 some body", "Copyright The Example Authors", "Copyright: [yyyy] [name]", "© Example", "(C) 2020 Example", "Copyright by Jane Example", "All rights reserved."]
    wording = ["copyright notice and this permission notice appear in all copies.", "COPYRIGHT HOLDERS BE LIABLE", "Copyright Holder, and derivatives", "(c) You must retain", "copyright", "copyrighted by others"]
    rows = spark.createDataFrame([(text, text in stated) for text in stated + wording], "text string, stated boolean")
    assert rows.where((F.trim(licences.canonical(F.col("text"))) == "") != F.col("stated")).collect() == []


def _labelled(spark, marks):
    """Made-up prose; label 1 adds one of a few marks, some of them only as a stem."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    rows = []
    for i in range(1200):
        own, label = rng.choices(words, k=60), int(i % 4 == 0)
        if label:
            own[rng.randrange(60)] = rng.choice(marks) + rng.choice("abcdefghij")
        rows.append((i, " ".join(own), label))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_nearest_examples_find_held_out_toxic_texts(spark):
    rows = _labelled(spark, ["zorkling", "vexmold", "quibbert"])
    index = neighbours.build_index(rows.where("doc_id < 800"))
    found = neighbours.score(rows.where("doc_id >= 800"), index).select("label", "toxicity.*").collect()
    assert np.mean([(r.score >= 0.3) == (r.label == 1) for r in found]) > 0.97
    dense = np.zeros((len(index.ids), len(index.terms)))
    bounds = index.list_starts[index.term_starts]
    for term, (a, b) in enumerate(zip(bounds, bounds[1:])):
        dense[index.examples[a:b], term] = index.weights[a:b]
    for terms, weights in index.vectors(pa.array([r.text for r in rows.where("label = 1").limit(40).collect()])):
        if len(terms):
            scores = (dense[:, terms] @ weights).round(9)
            expected = [i for i in np.lexsort((index.ids, -scores))[:15] if scores[i] > 0]
            assert index.nearest(terms, weights)[0].tolist() == expected
    odd = neighbours.score(_odd_rows(spark), neighbours.build_index(rows.limit(0))).select("toxicity.score").collect()
    assert {r.score for r in odd} == {0.0}


def test_words_enter_with_their_two_successors():
    rows = [classifier.ngrams(pa.array([text]), 18)[0][0] for text in ("one two three", "one two four", "one five three")]
    assert (rows[0][:3] == rows[1][:3]).tolist() == [True, True, False]
    assert (rows[0][:3] == rows[2][:3]).tolist() == [True, False, False]


def test_classifier_learns_and_takes_odd_rows(spark):
    rows = _labelled(spark, ["a"]).withColumn("text", F.when(F.col("label") == 1, F.upper("text")).otherwise(F.col("text")))
    weights = classifier.train(rows.where("doc_id < 800"))
    found = classifier.score(rows.where("doc_id >= 800"), weights).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in classifier.score(_odd_rows(spark), weights).collect())
    assert {r.score for r in classifier.score(_odd_rows(spark), classifier.train(rows.limit(0))).collect()} == {0.5}
