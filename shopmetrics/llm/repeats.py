"""Candidates for repeated windows, found with a count-min sketch.

A window is a run of a fixed number of items (words or bytes) of one document.
Each window is represented by its anchor, the run of fewer items inside it whose
hash is smallest, so equal windows have equal anchors and neighbouring windows
mostly share one. A first pass counts anchors in a sketch per task and merges
the sketches. Sketches never count too low, so a second pass that keeps only the
windows whose anchor seems to occur twice loses no repeated window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm import text_arrays as ta

CELL_BITS = 26
PART_BITS = 20
SALTS = (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179)
CELLS_PER_FLUSH = 4 << 20


class Runs(NamedTuple):
    """Runs of neighbouring windows that share an anchor, in the order of the text."""
    first: np.ndarray   # first window start of each run
    last: np.ndarray    # last window start
    anchor: np.ndarray  # hash of the anchor


def window_runs(values: np.ndarray, rows: np.ndarray, window: int, gram: int, base: int) -> Runs:
    """Runs of all windows that lie within one row. ``rows`` bounds the rows' items."""
    starts = ta.gram_starts(rows, window)
    if not len(starts):
        return Runs(starts, starts, np.empty(0, np.uint64))
    places = np.arange(len(values) - gram + 1)
    hashes = ta.span_hashes(values, places, places + gram, base)
    # The place in the low bits breaks ties towards the left, alike in equal windows.
    low = np.uint64((1 << len(values).bit_length()) - 1)
    least = (hashes & ~low) | places.astype(np.uint64)
    width, reach = window - gram + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    anchor = (least[starts] & low).astype(np.int64)
    change = np.flatnonzero(np.diff(anchor)) + 1
    first = np.r_[0, change]
    return Runs(starts[first], starts[np.r_[change - 1, len(starts) - 1]], hashes[anchor[first]])


def _cells(anchors: np.ndarray, salt: int) -> np.ndarray:
    return ta.mix(anchors ^ np.uint64(salt)) >> np.uint64(64 - CELL_BITS)


def repeated_anchors(docs: DataFrame, runs_of) -> np.ndarray:
    """Merged sketch of all anchors: per salt, a bit for each cell counted twice or more.

    ``runs_of(batch)`` gives the runs of a slice of rows. The result has a fixed
    size of 2 ** ``CELL_BITS`` bits for each salt.
    """

    def count(batches):
        pending: list[np.ndarray] = []

        def flush():
            anchors = np.concatenate(pending)
            pending.clear()
            for depth, salt in enumerate(SALTS):
                cells, times = np.unique(_cells(anchors, salt), return_counts=True)
                parts, bounds = np.unique(cells >> np.uint64(PART_BITS), return_index=True)
                for part, a, b in zip(parts, bounds, np.r_[bounds[1:], len(cells)]):
                    inside = (cells[a:b] & np.uint64((1 << PART_BITS) - 1)).astype(np.uint32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([depth]), pa.array([int(part)]), pa.array([inside.tobytes()], pa.binary()),
                         pa.array([np.packbits(times[a:b] > 1).tobytes()], pa.binary())],
                        ["depth", "part", "cells", "twice"])

        for batch in ta.slices(batches, "text"):
            pending.append(runs_of(batch).anchor)
            if sum(map(len, pending)) >= CELLS_PER_FLUSH:
                yield from flush()
        if pending:
            yield from flush()

    def merge(batches):
        counts: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for depth, part, cells, twice in zip(*(c.to_pylist() for c in batch.columns)):
                total = counts.setdefault((depth, part), np.zeros(1 << PART_BITS, np.uint8))
                cells = np.frombuffer(cells, np.uint32)
                more = 1 + np.unpackbits(np.frombuffer(twice, np.uint8), count=len(cells))
                total[cells] = np.minimum(total[cells] + more, 2)
        for (depth, part), total in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([depth]), pa.array([part]), pa.array([np.packbits(total > 1).tobytes()], pa.binary())],
                ["depth", "part", "bits"])

    merged = (docs.mapInArrow(count, "depth bigint, part bigint, cells binary, twice binary")
              .repartition("depth", "part").mapInArrow(merge, "depth bigint, part bigint, bits binary"))
    sketch = np.zeros((len(SALTS), 1 << (CELL_BITS - 3)), np.uint8)
    size = 1 << (PART_BITS - 3)
    for depth, part, bits in merged.collect():
        sketch[depth, part * size:(part + 1) * size] = np.frombuffer(bits, np.uint8)
    return sketch


def seems_repeated(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether each anchor may occur twice or more; never false for one that does."""
    found = np.ones(len(anchors), bool)
    for bits, salt in zip(sketch, SALTS):
        cells = _cells(anchors, salt)
        found &= (bits[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
    return found


def merged_spans(spans: DataFrame) -> DataFrame:
    """The maximal runs that spans cover, as an array ``spans`` per document.

    ``spans`` has ``doc_id``, ``text_hash``, ``start`` and ``end``. Touching
    spans join.
    """
    document = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    before = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.distinct().withColumn("before", before).withColumn("group", F.sum(
                (F.coalesce("before", F.lit(-1)) < F.col("start")).cast("int")).over(document))
            .groupBy("doc_id", "text_hash", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``text`` and the arrays ``starts`` and ``ends`` of its spans."""
    spans = spans.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_hash"), "spans")
    return (docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .join(spans, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_hash")), "left")
            .select("row", "text", F.coalesce("spans.start", F.array()).cast("array<bigint>").alias("starts"),
                    F.coalesce("spans.end", F.array()).cast("array<bigint>").alias("ends")))
