"""Near-duplicate texts and vectors against brute force over small made-up rows."""

import random

import numpy as np
import pytest

from tripwise.llm import multi_index, parity_join


def _sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def _components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def _texts():
    """Made-up word salads: copies with more and more changes, a passage in many texts, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \n ", "one two", "ONE two", "one two three four five", "a\x1cb c d e f"]
    for size in (8, 30, 120, 400):
        for _ in range(12):
            base = rng.choices(words, k=size)
            if rng.random() < 0.6:
                base += passage
            texts.append(" ".join(base))
            for changes in (0, 1, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(changes * size // 120 + (changes > 0)):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append("\n".join(copy).upper())
    return texts


@pytest.mark.parametrize("crowd", [2, 16])
def test_text_components_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(parity_join, "CROWD", crowd)
    texts = _texts()
    sets = {i: _sets(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string").repartition(5)
    found = {r.doc_id: r for r in parity_join.near_duplicates(rows).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_no_texts(spark):
    assert parity_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_set_fills_enough_segments():
    rng = np.random.default_rng(0)
    for size in [*range(1, 60), 81, 100, 243, 300, 911, 2187, 2700]:
        for _ in range(20):
            own = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
            tokens, failed = parity_join.choose_tokens(own, own[:0], 0)
            assert not failed and len(tokens) >= size // 4 + 1


@pytest.mark.parametrize("most_cells", [1, 64])
def test_vector_links_equal_brute_force(spark, most_cells):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0.05, 0.15, 0.25, 0.3)]
    vectors += [vectors[0]] * 5 + [[x * 2 for x in vectors[1]], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    vectors += [v[:n] + [0.5] * (n - 16) for n in (5, 20) for v in vectors[:10] for _ in range(2)]
    rows = [(i, v, None if i % 40 == 7 else i % 2) for i, v in enumerate(vectors)]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a in good for b in good if a < b and rows[a][2] == rows[b][2] and len(good[a]) == len(good[b]) and good[a] @ good[b] >= 0.93]
    expected = _components([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in multi_index.near_duplicates(table, grid=multi_index.Grid(cell_rows=4, block=8, recall=1.0, least_cells=1, most_cells=most_cells)).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in link for link in links) for i in expected}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int")
    assert multi_index.near_duplicates(table).first().n_links == 0
