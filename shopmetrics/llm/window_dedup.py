"""Repeated passages removed at every place but their first.

All windows of 20 words are checked against the whole corpus. A count-min
sketch (see ``repeats``) picks the windows that may be repeated; only those are
grouped, and grouping them is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import text_arrays as ta
from shopmetrics.llm.repeats import merged_spans, repeated_anchors, seems_repeated, window_runs, with_spans
from shopmetrics.llm.storage import stored

WINDOW = 20
ANCHOR = 8


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ta.text_bytes(batch["text"])
    starts, ends, rows = ta.word_spans(data, offsets)
    return ta.word_hashes(data, starts, ends), rows


def later_windows(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Word spans covered by windows whose words also start earlier.

    Returns ``doc_id``, ``text_hash``, ``start`` and ``end``. Earlier means a
    smaller document id, or the same document and an earlier word.
    """

    def runs_of(batch):
        words, rows = _words(batch)
        return window_runs(words, rows, window, anchor, ta.WORD_BASE)

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs.select("text"), runs_of))

    def candidates(batches):
        for batch in ta.slices(batches, "text"):
            words, rows = _words(batch)
            runs = window_runs(words, rows, window, anchor, ta.WORD_BASE)
            keep = np.flatnonzero(seems_repeated(sketch.value, runs.anchor))
            first, last = runs.first[keep], runs.last[keep]
            row = ta.row_of(rows, first)
            count = last - first + 1
            bounds = np.r_[0, np.cumsum(count)]
            starts = np.repeat(first - bounds[:-1], count) + np.arange(bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), batch["text_hash"].take(pa.array(row)),
                 ta.signed(runs.anchor[keep]), ta.signed(ta.span_hashes(words, first, last + window, ta.BYTE_BASE)),
                 pa.array(first - rows[row]), pa.array(count), pa.ListArray.from_arrays(
                     pa.array(bounds.astype(np.int32)),
                     ta.signed(ta.span_hashes(words, starts, starts + window, ta.BYTE_BASE)))],
                ["doc_id", "text_hash", "anchor", "run", "start", "count", "windows"])

    runs = stored(docs.mapInArrow(candidates, (
        f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash bigint, anchor bigint, run bigint, start bigint, "
        "count bigint, windows array<bigint>")), "window-runs")
    place = F.struct("doc_id", "text_hash", "start")

    # Runs that are equal as a whole: all but the first are repeats from end to end. Different runs around the same
    # anchor may still share single windows, so the first of each shows its windows.
    firsts = stored(runs.groupBy("anchor", "run").agg(F.min(place).alias("first")), "first-runs")
    varied = firsts.groupBy("anchor").agg((F.count("*") > 1).alias("varied"))
    runs = stored(runs.join(firsts.join(varied, "anchor"), ["anchor", "run"]).withColumn("is_first", place == F.col("first"))
                  .where("varied or not is_first").select(
                      "doc_id", "text_hash", "anchor", "start", "count", "is_first",
                      F.when(F.col("is_first"), F.col("windows")).alias("windows")), "judged-runs")
    later = runs.where("not is_first").select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("count") - 1 + window).alias("end"))
    windows = runs.where("is_first").select(
        "doc_id", "text_hash", "anchor", F.col("start").alias("from"), F.posexplode("windows").alias("i", "window")).select(
        "doc_id", "text_hash", "anchor", "window", (F.col("from") + F.col("i")).alias("start"))
    shared = windows.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(shared, ["anchor", "window"]).where(place != F.col("first")).select(
        "doc_id", "text_hash", "start", (F.col("start") + window).alias("end"))
    return later.unionByName(again)


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words of windows that occurred earlier.

    Returns ``row`` (the columns of ``docs``), ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by one space. Words are runs without
    ASCII white space, compared as they are. Windows are judged on the input and
    don't cross documents; texts of fewer than ``window`` words, empty and null
    ones lose nothing. Rows that repeat an id and its text count as one document
    and are treated alike; different texts under one id are ordered by a hash.
    """
    spans = stored(merged_spans(later_windows(docs, window)), "repeated-spans")

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for text, starts, ends in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"].to_pylist(),
                                          batch["ends"].to_pylist()):
                words = (text or b"").split()
                total.append(len(words))
                for start, end in zip(reversed(starts), reversed(ends)):
                    del words[start:end]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["row", "n_words", "n_removed", "kept_text"])

    joined = with_spans(docs, spans)
    return joined.mapInArrow(cut, f"row {joined.schema['row'].dataType.simpleString()}, n_words bigint, "
                                  "n_removed bigint, kept_text string")


def dedupe_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
