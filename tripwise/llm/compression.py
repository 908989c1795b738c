"""Quality rules by compression bands.

Repetitive text compresses far better than prose of its length, encoded or random
text far worse. A text's zstandard ratio is held against limits for its length,
learned from clean texts: once for the whole text and once for each chunk of a fixed
size, so that a long document cannot hide a bad stretch. The last chunk ends with the
text and overlaps the one before. Base counts of words, symbols, repeated lines and
repeated phrases come from the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.words import slices, split_words

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
WINDOW = 5
#: A fit needs so many clean texts. Its limits hold this share of them, widened by ROOM; a spread counts as LEAST_SPREAD at least.
LEAST_EXAMPLES = 200
HELD = 0.9995
ROOM = 1.3
LEAST_SPREAD = 0.02
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULE_TYPE = "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ", base_failed: boolean, ratio: double, least_chunk: double, most_chunk: double, kept: boolean>"


@dataclass(frozen=True)
class Bands:
    """Limits of the compression ratio (bytes before over bytes after) that follow the length.

    ``middle`` and ``spread`` are polynomials of log2 of the size in bytes, highest power
    first: the usual ratio of clean texts and how far they lie from it on average. A ratio
    may lie ``low`` spreads below to ``high`` spreads above the middle. Both polynomials
    hold from ``shortest`` to ``longest`` bytes. Past that the lower limit stays and the
    upper one rises on by ``rise`` per doubling, as prose compresses better the longer it
    is. Under ``least_bytes`` there is no verdict: the frame of a compressed block
    outweighs the text. A chunk is judged like a text of its size.
    """

    middle: tuple[float, ...] = (0.00011811, -0.01861616, 0.52032932, -1.61620273)
    spread: tuple[float, ...] = (0.00193259, -0.05068251, 0.35763345)
    low: float = 7.97
    high: float = 5.33
    shortest: int = 128
    longest: int = 60_348
    rise: float = 0.0449
    least_bytes: int = 128
    chunk_bytes: int = 4_096
    level: int = 3

    def allowed(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest ratio for each size."""
        sizes = np.asarray(sizes)
        length = np.log2(np.clip(sizes, self.shortest, self.longest))
        middle, spread = np.polyval(self.middle, length), np.maximum(np.polyval(self.spread, length), LEAST_SPREAD)
        beyond = self.rise * np.log2(np.maximum(sizes, self.longest) / self.longest)
        judged = sizes >= self.least_bytes
        return np.where(judged, middle - self.low * spread, 0.0), np.where(judged, middle + self.high * spread + beyond, np.inf)


def _repeated_words(codes: np.ndarray) -> int:
    """Words inside a run of five that occurs at least twice in the text."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    mixed = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n].astype(np.uint64) + np.uint64(1)
        mixed ^= mixed >> np.uint64(29)
    ordered = np.sort(mixed)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    # some windows look equal by their hash: rank pairs of ranks, which is exact
    rank, span = codes.astype(np.int64), 1
    for step in (1, 2, 1):
        other = rank if span == step else codes
        length = len(codes) - span - step + 1
        width = int(other.max()) + 1
        joined = rank[:length] * width + other[span : span + length]
        _, rank = np.unique(joined, return_inverse=True)
        span += step
    repeated = np.bincount(rank)[rank] > 1
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(repeated), 1)
    np.add.at(covered, np.flatnonzero(repeated) + WINDOW, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, bands: Bands) -> pa.StructArray:
    """Counts and verdict of each text; see :func:`quality_rules` for their meaning."""
    words = split_words(texts)
    pack = zstandard.ZstdCompressor(level=bands.level, write_content_size=False).compress
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    lows, highs = bands.allowed(sizes)
    chunk_low, chunk_high = bands.allowed(bands.chunk_bytes)
    rows = []
    for i, text in enumerate(texts.to_pylist()):
        text, codes = text or "", words.codes[words.starts[i] : words.starts[i + 1]]
        n, repeated = len(codes), _repeated_words(codes)
        base_failed = n < 10 or 100 * repeated > 20 * n
        data = text.encode()
        ratio = len(data) / len(pack(data)) if data else 1.0
        kept = not base_failed and bool(lows[i] <= ratio <= highs[i])
        last = len(data) - bands.chunk_bytes
        starts = [*range(0, last, bands.chunk_bytes), last] if last >= 0 else []
        chunks = [bands.chunk_bytes / len(pack(data[at : at + bands.chunk_bytes])) for at in starts]
        kept = kept and all(chunk_low <= part <= chunk_high for part in chunks)
        rows.append(
            (
                n,
                len(text) - sum(map(text.count, WHITE)),
                sum(map(text.count, SYMBOLS)),
                _repeated_lines(text),
                repeated,
                base_failed,
                ratio,
                min(chunks, default=None),
                max(chunks, default=None),
                kept,
            )
        )
    names = [*MEASURES, "base_failed", "ratio", "least_chunk", "most_chunk", "kept"]
    types = [pa.int64()] * 5 + [pa.bool_(), *[pa.float64()] * 3, pa.bool_()]
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def quality_rules(documents: DataFrame, bands: Bands = Bands(), name: str = "rules") -> DataFrame:
    """Add a struct column ``name`` with the counts and the verdict for ``text``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to
    an earlier one), n_repeat_words (words in runs of five found at least twice),
    base_failed (under 10 words, or over 20 % repeated words), ratio, least_chunk and
    most_chunk (lowest and highest ratio of a chunk, NULL for texts shorter than one) and
    kept. A NULL text counts as empty and fails. A column that already has the name is
    replaced; all other columns pass through, and repeated rows are judged alike.
    """

    @F.arrow_udf(RULE_TYPE)
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [measure(part, bands) for part in slices(texts)]
            yield pa.concat_arrays(parts) if parts else measure(texts, bands)

    return documents.withColumn(name, judged.asNondeterministic()("text"))


def fit_bands(examples: DataFrame, bands: Bands = Bands(), labels: DataFrame | None = None) -> Bands:
    """Limits that hold the clean ones (label 1) of labelled texts, with some room.

    Texts that fail the base counts are left out. All others take part: Spark adds up what the
    least-squares fits need, so only these and the outermost ratios reach the driver. With under ``LEAST_EXAMPLES`` clean ones, ``bands`` is returned.

    ``labels`` (doc_id, label) may come apart from the texts. They are joined with the texts'
    figures, so no text is shuffled.
    """
    size, figures = F.octet_length("text").alias("size"), [f"_rules.{c}" for c in ("base_failed", "ratio", "least_chunk", "most_chunk")]
    if labels is None:
        rated = quality_rules(examples.where("label = 1"), bands, "_rules").select(size, *figures)
    else:
        rated = quality_rules(examples, bands, "_rules").select("doc_id", size, *figures).join(labels.where("label = 1"), "doc_id")
    sized = rated.where(~F.col("base_failed") & (F.col("size") >= bands.least_bytes)).persist()
    try:
        if sized.count() < LEAST_EXAMPLES:
            return bands
        chunks = F.array(*[F.struct(F.lit(bands.chunk_bytes).alias("size"), F.col(c).alias("ratio")) for c in ("least_chunk", "most_chunk")])
        found = sized.select("size", "ratio").union(sized.where("least_chunk is not null").select(F.inline(chunks)))
        shortest, longest, number = found.agg(F.min("size"), F.max("size"), F.count("*")).first()
        ends, length, ratio = np.log2([shortest, longest]), F.log2("size"), F.col("ratio")
        middle = _least_squares(found, length, ratio, 3, ends)
        away = ratio - _polynomial(middle, length)
        spread = _least_squares(found, length, F.abs(away), 2, ends)
        scaled = away / F.greatest(_polynomial(spread, length), F.lit(LEAST_SPREAD))
        # only the rows outside the limits are looked at, one in some thousand
        at = (1 - HELD) * (number - 1)
        tails = [found.select(scaled.alias("away")).orderBy(order("away")).limit(int(at) + 2).collect() for order in (F.asc, F.desc)]
        low, high = (np.interp(at, np.arange(len(tail)), [row.away for row in tail]) for tail in tails)
    finally:
        sized.unpersist()
    before = max(ends[0], ends[1] - 2)
    rise = np.polyval(middle, ends[1]) - np.polyval(middle, before)
    return replace(
        bands,
        middle=tuple(middle.tolist()),
        spread=tuple(spread.tolist()),
        low=float(-low * ROOM),
        high=float(high * ROOM),
        shortest=int(shortest),
        longest=int(longest),
        rise=float(max(0.0, rise / max(1.0, ends[1] - before))),
    )


def _polynomial(weights: np.ndarray, x: Column) -> Column:
    """Its value at x, highest power first."""
    value = F.lit(0.0)
    for weight in weights.tolist():
        value = value * x + F.lit(weight)
    return value


def _least_squares(points: DataFrame, x: Column, y: Column, degree: int, ends: np.ndarray) -> np.ndarray:
    """The polynomial of x nearest to y over all rows, highest power first; ``ends`` are the least and the greatest x."""
    # powers of numbers from -1 to 1 add up without loss of precision
    centre, reach = float(ends.mean()), float(np.ptp(ends)) / 2 or 1.0
    t = (x - centre) / reach
    sums = points.agg(*[F.sum(F.pow(t, F.lit(k))) for k in range(2 * degree + 1)], *[F.sum(F.pow(t, F.lit(k)) * y) for k in range(degree + 1)]).first()
    powers = [[sums[i + j] for j in range(degree + 1)] for i in range(degree + 1)]
    weights = np.linalg.lstsq(np.array(powers), np.array(sums[2 * degree + 1 :]), rcond=None)[0]
    shifted = np.poly1d(weights[::-1])(np.poly1d([1 / reach, -centre / reach])).coeffs
    return np.concatenate([np.zeros(degree + 1 - len(shifted)), shifted])
