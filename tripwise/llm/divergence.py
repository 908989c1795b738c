"""How the sources of a corpus differ in their words, language by language.

Every source gives each frequent term of its language a smoothed share. Two sources differ
by the sum of |p - q| over all these terms. Most terms are missing from most sources, so
the sum is taken as if no source had any, then corrected for the terms that one of the two
has (from running sums over its shares), and for those that both have. For these last,
each term is a row of its non-zero counts in the order of the sources, and the rows are
put into a frequent-pattern tree: terms that begin with equal counts share a path, and a
node adds its correction with each ancestor once, times the number of terms below it.

All values are exact integers in units of 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.words import slices, split_words
from tripwise.session import shared_dir

#: A term counts if at least this many documents of its language hold it.
LEAST_DOCUMENTS = 30
#: Added to every count before shares are taken.
SMOOTHING = 5
TOP_TERMS = 50
UNIT = 1_000_000_000
#: Nodes of the tree that a task works on at once.
HELD = 1 << 18

#: The same result for small tables, in DuckDB's dialect, over a view named documents.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce("text", ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words FROM documents),
w AS (SELECT doc_id, lang, source, unnest(words) AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
n AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (SELECT g.lang, g.source, k.term, coalesce(n.n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM d) g JOIN kept k USING (lang) LEFT JOIN n USING (lang, source, term)),
p AS (SELECT *, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source))::HUGEINT AS p FROM cells),
q AS (SELECT lang, term, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang))::HUGEINT AS q
    FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM cells GROUP BY ALL)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0)::BIGINT AS value
    FROM (SELECT DISTINCT lang, source FROM d) a JOIN (SELECT DISTINCT lang, source FROM d) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value FROM p x JOIN p y USING (lang, term) GROUP BY ALL) v
    ON v.lang = a.lang AND v.source = a.source AND v.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q)::BIGINT AS value FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 50
"""


def _letters() -> np.ndarray:
    """What each byte of a text becomes: capitals lower case, all else that is ASCII but no letter a space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


def only_letters(texts: pa.Array) -> pa.Array:
    """The texts with capitals A to Z in lower case and a space for every other ASCII character but letters."""
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[places[0] : places[-1]] if data is not None else np.zeros(0, np.uint8)
    return type(texts).from_buffers(len(texts), pa.py_buffer(places - places[0]), pa.py_buffer(_letters()[held]))


def _term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term: occurrences (``n``) and documents with the term (``docs``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [pc.dictionary_encode(batch.column(c)) for c in ("lang", "source")]
            sources = max(1, len(names[1].dictionary))
            groups, at = names[0].indices.to_numpy().astype(np.int64) * sources + names[1].indices.to_numpy(), 0
            for part in slices(batch.column("text")):
                words, own = split_words(only_letters(part)), groups[at : at + len(part)]
                at, kinds = at + len(part), max(1, len(words.distinct))
                pairs, counts = np.unique(np.repeat(np.arange(len(part)), words.counts) * kinds + words.codes, return_counts=True)
                cells, cell = np.unique(own[pairs // kinds] * kinds + pairs % kinds, return_inverse=True)
                n, docs = (np.bincount(cell, weights, len(cells)).astype(np.int64) for weights in (counts, None))
                picked = [cells // kinds // sources, cells // kinds % sources, cells % kinds]
                columns = [values.take(pa.array(i)) for values, i in zip((names[0].dictionary, names[1].dictionary, words.distinct), picked)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])

    found = documents.mapInArrow(counted, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, words: str, terms: str) -> Column:
    """A count's smoothed share of all ``words``, in whole units; NULL if there are no terms."""
    wide = lambda c: F.expr(c).cast("decimal(20,0)") if isinstance(c, str) else c.cast("decimal(20,0)")
    total = F.nullif(wide(f"{words} + {SMOOTHING} * {terms}"), F.lit(0).cast("decimal(20,0)"))
    return 1 + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * wide(f"{n} + {SMOOTHING}"), total)


def tree_corrections(source: np.ndarray, share: np.ndarray, least: np.ndarray, depths: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of sources and the sum of their corrections over a frequent-pattern tree.

    The tree is given by its paths in sorted order, one per row of the three matrices, with
    ``depths`` nodes each and for ``terms`` terms. A node begins at the row where its path
    branches off, and its terms are those of all rows until the next branch at its depth.
    """
    equal = (source[1:] == source[:-1]) & (share[1:] == share[:-1]) & (np.arange(source.shape[1]) < np.minimum(depths[1:], depths[:-1])[:, None])
    branch = np.concatenate([[0], np.where(equal.all(1), source.shape[1], np.argmin(equal, axis=1))])
    found = [np.zeros((3, 0), np.int64)]
    for depth in range(1, source.shape[1]):
        starts = np.flatnonzero(branch <= depth)
        passing, nodes = np.add.reduceat(terms, starts), starts[depths[starts] > depth]
        passing = passing[depths[starts] > depth][:, None]
        own, own_least = share[nodes, depth, None], least[nodes, depth, None]
        others, other_least = share[nodes, :depth], least[nodes, :depth]
        both = np.abs(others - own) - np.abs(other_least - own) - np.abs(others - own_least) + np.abs(other_least - own_least)
        found.append(np.stack([np.repeat(source[nodes, depth], depth), source[nodes, :depth].ravel(), (passing * both).ravel()]))
    first, second, value = np.concatenate(found, axis=1)
    size = int(source.max()) + 1
    pairs, pair = np.unique(first * size + second, return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, pair, value)
    return pairs // size, pairs % size, total


def _joint_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the terms that both of two sources have, from sorted paths, a bounded number of nodes at a time."""
    for batch in batches:
        depths, terms = pc.list_value_length(batch.column("path")).to_numpy().astype(np.int64), batch.column("terms").to_numpy()
        items, starts = batch.column("path").flatten(), np.concatenate([[0], np.cumsum(depths)])
        names = pc.dictionary_encode(items.field(0))
        fields = [names.indices.to_numpy().astype(np.int64), items.field(1).to_numpy(), items.field(2).to_numpy()]
        langs = pc.dictionary_encode(batch.column("lang"))
        lang, at = langs.indices.to_numpy(), 0
        while at < len(batch):
            stop = max(at + 1, min(at + HELD // int(depths[at:].max()), int(np.searchsorted(lang[at:] != lang[at], True)) + at))
            rows, part = depths[at:stop], slice(starts[at], starts[stop])
            filled = np.arange(rows.max()) < rows[:, None]
            matrices = [np.zeros(filled.shape, np.int64) for _ in fields]
            for matrix, values in zip(matrices, fields):
                matrix[filled] = values[part]
            *pairs, total = tree_corrections(*matrices, rows, terms[at:stop])
            ends = [names.dictionary.take(pa.array(x)) for x in pairs]
            yield pa.RecordBatch.from_arrays([pa.array([langs.dictionary[int(lang[at])].as_py()] * len(total), pa.string()), *ends, pa.array(total)], ["lang", "source", "item", "value"])
            at = stop


def _pair_values(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The difference of each source to each other one of its language."""
    paths = cells.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "least"))).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count("*").alias("terms"))
    joint = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(_joint_corrections, "lang string, source string, item string, value bigint")

    others = groups.select("lang", F.col("source").alias("item"), F.col("least").alias("at"))
    points = groups.select("lang", "source", "least", "vocabulary").join(others, "lang").where("source <> item")
    shares = cells.groupBy("lang", "source", F.col("share").alias("at")).agg(F.count("*").alias("terms"))
    # sum of |share - at| over the terms a source has, for the least share of every other source
    group = Window.partitionBy("lang", "source")
    upto, number, total = group.orderBy("at"), F.coalesce("terms", F.lit(0)), F.coalesce(F.col("terms") * F.col("at"), F.lit(0))
    sums = {"n": F.sum(number).over(upto), "s": F.sum(total).over(upto), "all_n": F.sum(number).over(group), "all_s": F.sum(total).over(group)}
    single = points.unionByName(shares, allowMissingColumns=True).withColumns(sums).where("item is not null")
    single = single.withColumn("apart", F.abs(F.col("least") - F.col("at")))
    single = single.withColumn("value", F.expr("at * n - s + (all_s - s) - at * (all_n - n) - all_n * apart"))
    base = single.select("lang", "source", "item", (F.col("vocabulary") * F.col("apart")).alias("value"))
    either = single.select("lang", "source", "item", "value").union(joint)
    turned = either.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return base.union(either).union(turned).groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from each other one, and which terms mark it.

    Columns lang, source, part, item, value and rank. In part ``pair``, item is another
    source and value the sum of the differences of their shares over all terms kept. In
    part ``term``, item is one of the ``top_terms`` terms whose share exceeds that in the
    whole language most, and value by how much.

    Terms are runs of letters A to Z, lower-cased, and non-ASCII characters. NULL texts,
    languages and sources count as empty ones. A source without terms has pairs only, with
    value 0 if its language keeps no term. An empty table gives an empty result; rows that
    repeat count each time; other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    documents = documents.select(blank("lang"), blank("source"), blank("text"))
    counted = _term_counts(documents).groupBy("lang", "term")
    counted = counted.agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("uses"))
    terms = counted.where(F.col("docs") >= least_documents).drop("docs").checkpoint()

    uses = terms.select("lang", "term", "in_lang", F.inline("uses"))
    words = uses.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("in_lang").alias("lang_words"))
    groups = documents.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = groups.fillna(0, ["words", "vocabulary", "lang_words"]).withColumn("least", _share("0", "words", "vocabulary")).checkpoint()
    shares = [_share("n", "words", "vocabulary").alias("share"), _share("in_lang", "lang_words", "vocabulary").alias("lang_share")]
    cells = uses.join(groups, ["lang", "source"]).select("lang", "source", "term", "least", *shares).checkpoint()

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(cells, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    marks = cells.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    return pairs.union(marks.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))
