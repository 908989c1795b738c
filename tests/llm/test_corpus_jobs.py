"""The corpus pipeline, and what jobs derive from their operators, against plain Python on the given tables."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tripwise.llm import jobs
from tripwise.llm.parity_join import near_duplicates
from tripwise.session import read_table


@pytest.fixture(scope="module")
def texts(sf0001):
    rows = pq.read_table(f"{sf0001}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return dict(sorted(zip(rows["doc_id"], rows["text"])))


def encoded(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_shards_list_sizes_and_checksums(spark, sf0001, texts):
    rows = jobs.balanced_shards(spark, sf0001).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard, n in Counter(r.shard for r in rows).items():
        assert 0 <= shard < jobs.SHARDS and sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_token_files_hold_every_document_in_order(spark, sf0001, texts):
    tokenizer, start, expected = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), 0, []
    for doc_id, text in texts.items():
        ids = encoded(tokenizer, text) + [0]
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    found = jobs.token_files(spark, sf0001).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == expected


def test_word_pieces_have_the_digests_of_ids_and_text(spark, sf0001, texts):
    tokenizer, expected = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"), []
    for doc_id, text in texts.items():
        ids = encoded(tokenizer, text)
        back = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
    assert sorted(map(tuple, jobs.word_pieces(spark, sf0001).collect())) == expected


@pytest.mark.parametrize("job, divisor, fold, limit", [(jobs.quality_scores, 3, 1, 0.5), (jobs.toxicity_scores, 4, 2, 0.3)])
def test_scores_name_their_held_out_fold(spark, sf0001, texts, job, divisor, fold, limit):
    rows = job(spark, sf0001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % divisor == fold for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= limit) for r in rows)


def test_pipeline_keeps_one_of_each_group_and_encodes_whole_texts(spark, sf0001, texts):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    taken = Counter(r.doc_id for r in rows)
    assert 0 < len(taken) < len(texts) and max(taken.values()) <= jobs.MOST_COPIES
    assert all(r.ids == encoded(tokenizer, texts[r.doc_id]) for r in rows)
    kept = read_table(spark, sf0001, "documents").where(f"doc_id in ({', '.join(map(str, taken))})")
    assert near_duplicates(kept).where("doc_id <> component_id").isEmpty()


def test_stages_take_an_empty_table(spark, sf0001):
    documents = read_table(spark, sf0001, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, documents, sf0001)
        assert left.isEmpty(), name
        assert name == "token ids" or left.columns == documents.columns
