"""Benchmark passages in documents, found by greedy string tiling.

A verbatim search misses a test item whose sentences were reordered or partly
cut. Greedy string tiling covers the item with the longest common runs of
words, each word used once, and judges the share of the item that is covered.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import text_arrays as ta

MIN_RUN = 5
MIN_COVERAGE = 0.5
BLOCK_BYTES = 32 << 20

MATCHES = "array<struct<item_id: bigint, coverage: double, n_tiles: int>>"
_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32())]))

# Words are runs of letters, digits and non-ASCII characters; ASCII case is ignored.
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each row's first word."""
    data, offsets = ta.text_bytes(column)
    starts, ends, rows = ta.word_spans(data, offsets, _PUNCTUATION)
    return ta.word_hashes(_LOWER[data], starts, ends), rows


def tile(runs: list[tuple[int, int, int]], length: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in text, start in item, words) from all longest common runs, given in the same form.

    The longest run is marked first (ties: the earliest in the text, then in the
    item); runs that overlap marked words are cut to their free parts, which
    count if they still have ``length`` words.
    """
    queue = [(-n, i, j) for i, j, n in runs]
    heapq.heapify(queue)
    in_text, in_item = (np.zeros(max((run[side] + run[2] for run in runs), default=0), bool) for side in (0, 1))
    tiles = []
    while queue:
        n, i, j = heapq.heappop(queue)
        taken = in_text[i:i - n] | in_item[j:j - n]
        if not taken.any():
            tiles.append((i, j, -n))
            in_text[i:i - n] = in_item[j:j - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, taken, True]))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= length:
                heapq.heappush(queue, (start - end, i + start, j + start))
    return tiles


def _beside(ranks: np.ndarray, starts: np.ndarray, rows: np.ndarray, step: int, none: int) -> np.ndarray:
    """Rank of the run of words that starts one word before (-1) or after (1) each one, ``none`` at a text's edge."""
    near, near_start, near_row = (np.roll(a, -step) for a in (ranks, starts, rows))
    return np.where((near_start == starts + step) & (near_row == rows), near, none)


class _Grams:
    """All runs of ``n`` words of some benchmark items, ready to be met with those of texts."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, n: int, wanted: np.ndarray):
        starts = ta.gram_starts(bounds, n)
        owner = ta.row_of(bounds, starts)
        starts, owner = starts[wanted[owner]], owner[wanted[owner]]
        self.n, self.owner, self.place = n, owner, starts - bounds[owner]
        self.known, ranks = np.unique(ta.span_hashes(words, starts, starts + n, ta.WORD_BASE), return_inverse=True)
        self.width = len(self.known) + 2
        keys = [ranks * self.width + _beside(ranks, starts, owner, step, self.width - 2) for step in (-1, 1)]
        self.order = [np.argsort(k, kind="stable") for k in keys]
        self.keys = [k[order] for k, order in zip(keys, self.order)]

    def _edges(self, side: int, ranks: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text run, item run) of equal words whose neighbours on one side differ."""
        keys, first = self.keys[side], ranks * self.width
        cuts = [np.searchsorted(keys, k) for k in (first, first + beside, first + beside + 1, first + self.width)]
        texts, items = [], []
        for low, high in (cuts[:2], cuts[2:]):
            count = high - low
            texts.append(np.repeat(np.arange(len(ranks)), count))
            items.append(np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count))
        return np.concatenate(texts), self.order[side][np.concatenate(items)]

    def common_runs(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Longest common runs of at least ``n`` words: columns row, item, start in text, start in item, words.

        A run is known by its first and its last ``n`` words. Only these edges are
        listed, so a word repeated throughout both texts costs no more than one
        run for each way to lay one text along the other.
        """
        starts = ta.gram_starts(bounds, self.n)
        if not len(starts) or not len(self.known):
            return np.empty((0, 5), np.int64)
        rows = ta.row_of(bounds, starts)
        hashes = ta.span_hashes(words, starts, starts + self.n, ta.WORD_BASE)
        ranks = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[ranks] == hashes
        ranks = np.where(hit, ranks, self.width - 1)
        edges = []
        for side, step in enumerate((-1, 1)):
            beside = _beside(ranks, starts, rows, step, self.width - 1)
            text, item = self._edges(side, ranks[hit], beside[hit])
            text = np.flatnonzero(hit)[text]
            i, j = starts[text] - bounds[rows[text]], self.place[item]
            order = np.lexsort((i, i - j, self.owner[item], rows[text]))
            edges.append(np.column_stack([rows[text], self.owner[item], i, j])[order])
        first, last = edges  # the edges of one diagonal alternate, so both lists pair up
        return np.column_stack([first, last[:, 2] - first[:, 2] + self.n])


class _Items:
    """Word-run index of one block of benchmark items."""

    def __init__(self, rows: list, length: int):
        words, bounds = _words(pa.array([r.text for r in rows], pa.string()))
        self.ids = [r.item_id for r in rows]
        self.sizes = np.diff(bounds)
        self.length = length
        needed = np.minimum(self.sizes, length)
        self.grams = [_Grams(words, bounds, n, needed == n) for n in np.unique(needed[needed > 0]).tolist()]

    def matches(self, column: pa.Array, min_coverage: float) -> list[list[dict]]:
        words, bounds = _words(column)
        runs = np.concatenate([np.empty((0, 5), np.int64), *(grams.common_runs(words, bounds) for grams in self.grams)])
        runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
        found: list[list[dict]] = [[] for _ in range(len(column))]
        for pairs in np.split(runs, np.flatnonzero(np.diff(runs[:, :2], axis=0).any(axis=1)) + 1) if len(runs) else []:
            row, item = pairs[0, :2].tolist()
            size = int(self.sizes[item])
            # No cover can exceed the item's words that some run touches.
            touched = np.bincount(pairs[:, 3], minlength=size + 1) - np.bincount(pairs[:, 3] + pairs[:, 4], minlength=size + 1)
            if np.count_nonzero(np.cumsum(touched)) < min_coverage * size:
                continue
            tiles = tile([tuple(run) for run in pairs[:, 2:].tolist()], min(size, self.length))
            coverage = sum(n for _, _, n in tiles) / size
            if coverage >= min_coverage:
                found[row].append({"item_id": self.ids[item], "coverage": coverage, "n_tiles": len(tiles)})
        return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_run: int = MIN_RUN,
                      min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Test items that each document contains.

    Returns one row per document: ``row`` (its columns) and ``matches``, the
    items of which tiles of at least ``min_run`` words cover ``min_coverage`` or
    more. Items shorter than ``min_run`` words must occur whole. Null and empty
    texts and items match nothing; repeated rows are judged each; with an empty
    benchmark no document has a match.

    The benchmark goes to the executors in blocks of about ``block_bytes``, with
    one pass over the documents for each block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    out = docs.select(F.struct("*").alias("row"), F.lit(None).cast(MATCHES).alias("matches"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(_Items(sorted(rows, key=str), min_run))

        def search(batches, index=index):
            for batch in batches:
                texts = batch.column(0).field("text")
                found = []
                for part in ta.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
                    found += index.value.matches(part["text"], min_coverage)
                known = batch.column(1).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([(a or []) + b for a, b in zip(known, found)], _MATCH_TYPE)],
                    ["row", "matches"])

        out = out.mapInArrow(search, out.schema)
    return out


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that leak test items: one row per document and item found in it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("row.doc_id", F.inline("matches"))


def drop_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item."""
    return benchmark_matches(docs, benchmark).where(F.size("matches") == 0).select("row.*")
