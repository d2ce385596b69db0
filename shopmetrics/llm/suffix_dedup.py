"""Long byte strings removed wherever they occur more than once.

Texts are cut into stretches around shared anchors (see ``repeats``), and
stretches with a common anchor meet in one shard. A suffix array of each shard
then shows which strings repeat: their suffixes are neighbours with a long
common prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import text_arrays as ta
from shopmetrics.llm.repeats import merged_spans, repeated_anchors, seems_repeated, window_runs, with_spans
from shopmetrics.llm.storage import stored
from shopmetrics.llm.suffix_array import repeated_places

LENGTH = 400
ANCHOR = 64
SHARD_BYTES = 2 << 20
STRETCHES_PER_ANCHOR = 2_000

SPANS = "anchor bigint, run bigint, start bigint, end bigint"


def _array_spans(anchors: np.ndarray, runs: np.ndarray, stretches: list[bytes], length: int) -> pa.RecordBatch:
    """Repeated spans inside the stretches of one shard, from its suffix array."""
    # The joining byte occurs in no UTF-8 text.
    joined = np.frombuffer(b"\xff".join(stretches), np.uint8)
    sizes = np.array([len(s) for s in stretches])
    begin = np.r_[0, np.cumsum(sizes[:-1] + 1)]
    places = np.flatnonzero(repeated_places(joined, length))
    owner = np.searchsorted(begin, places, side="right") - 1
    places -= begin[owner]
    inside = places + length <= sizes[owner]
    places, owner = places[inside], owner[inside]
    first = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(owner) != 0)]) if len(places) else places
    last = np.r_[first[1:] - 1, len(places) - 1] if len(places) else places
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors[owner[first]]), pa.array(runs[owner[first]]), pa.array(places[first]),
         pa.array(places[last] + length)], ["anchor", "run", "start", "end"])


def _shard_spans(length: int, shard_bytes: int):
    """Suffix arrays over a partition sorted by anchor, each over whole anchors and about ``shard_bytes``."""

    def search(batches):
        anchors, runs, stretches, size = [], [], [], 0
        for batch in batches:
            for anchor, run, stretch in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= shard_bytes and anchor != anchors[-1]:
                    yield _array_spans(np.array(anchors), np.array(runs), stretches, length)
                    anchors, runs, stretches, size = [], [], [], 0
                anchors.append(anchor)
                runs.append(run)
                stretches.append(stretch)
                size += len(stretch)
        if stretches:
            yield _array_spans(np.array(anchors), np.array(runs), stretches, length)

    return search


def _strings(length: int):
    """Every string of a stretch by hash, for anchors with too many stretches for one array."""

    def spread(batches):
        for batch in ta.slices(batches, "stretch"):
            data, rows = ta.text_bytes(batch["stretch"])
            starts = ta.gram_starts(rows, length)
            row = ta.row_of(rows, starts)
            yield pa.RecordBatch.from_arrays(
                [batch["anchor"].take(pa.array(row)), batch["run"].take(pa.array(row)), pa.array(starts - rows[row]),
                 ta.signed(ta.span_hashes(data, starts, starts + length, ta.WORD_BASE))],
                ["anchor", "run", "start", "string"])

    return spread


def repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, shard_bytes: int = SHARD_BYTES,
                     stretches_per_anchor: int = STRETCHES_PER_ANCHOR) -> DataFrame:
    """Byte spans (``doc_id``, ``text_hash``, ``start``, ``end``) covered by strings that start elsewhere too."""

    def runs_of(batch):
        return window_runs(*ta.text_bytes(batch["text"]), length, anchor, ta.BYTE_BASE)

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs.select("text"), runs_of))

    def candidates(batches):
        for batch in ta.slices(batches, "text"):
            data, rows = ta.text_bytes(batch["text"])
            runs = window_runs(data, rows, length, anchor, ta.BYTE_BASE)
            keep = np.flatnonzero(seems_repeated(sketch.value, runs.anchor))
            first, end = runs.first[keep], runs.last[keep] + length
            row = ta.row_of(rows, first)
            whole = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), batch["text_hash"].take(pa.array(row)),
                 ta.signed(runs.anchor[keep]), ta.signed(ta.span_hashes(data, first, end, ta.WORD_BASE)),
                 pa.array(first - rows[row]), pa.array([whole[a:b] for a, b in zip(first, end)], pa.binary())],
                ["doc_id", "text_hash", "anchor", "run", "start", "stretch"])

    runs = stored(docs.mapInArrow(candidates, (
        f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash bigint, anchor bigint, run bigint, start bigint, "
        "stretch binary")), "stretches")

    # Equal stretches repeat from end to end. One of each goes on, to be compared with the others around its anchor.
    distinct = stored(runs.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "start")).alias("first")), "distinct-stretches")
    varied = distinct.groupBy("anchor").agg(F.count("*").alias("stretches"))
    place = F.struct("doc_id", "text_hash", "start")
    runs = stored(runs.join(distinct.join(varied, "anchor"), ["anchor", "run"]).where("copies > 1 or stretches > 1").select(
        "doc_id", "text_hash", "anchor", "run", "start", F.octet_length("stretch").alias("size"), "copies", "stretches",
        F.when((F.col("stretches") > 1) & (place == F.col("first")), F.col("stretch")).alias("stretch")), "judged-stretches")
    compared = runs.where("stretch is not null")
    size = compared.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
    in_arrays = (compared.where(F.col("stretches") <= stretches_per_anchor).select("anchor", "run", "stretch")
                 .repartition(int(size // shard_bytes) + 1, "anchor").sortWithinPartitions("anchor", "run")
                 .mapInArrow(_shard_spans(length, shard_bytes), SPANS))
    strings = (compared.where(F.col("stretches") > stretches_per_anchor).select("anchor", "run", "stretch")
               .mapInArrow(_strings(length), "anchor bigint, run bigint, start bigint, string bigint"))
    again = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = strings.join(again, ["anchor", "string"]).select(
        "anchor", "run", "start", (F.col("start") + length).alias("end"))
    parts = stored(in_arrays.unionByName(counted), "repeated-parts")

    copied = runs.where("copies > 1").select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("size")).alias("end"))
    shared = runs.where("copies = 1").select("doc_id", "text_hash", "anchor", "run", F.col("start").alias("from")).join(
        parts, ["anchor", "run"]).select("doc_id", "text_hash", (F.col("from") + F.col("start")).alias("start"),
                                         (F.col("from") + F.col("end")).alias("end"))
    return copied.unionByName(shared)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, **sizes: int) -> DataFrame:
    """Documents without the bytes of strings of ``length`` bytes that occur more than once.

    Returns ``row`` (the columns of ``docs``), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the other bytes. All
    occurrences go, also overlapping ones in one text. Strings are judged on the
    input and don't cross documents. Shorter texts, empty and null ones lose
    nothing; of repeated rows every one loses its text if it is long enough.
    """
    spans = stored(merged_spans(repeated_strings(docs, length, **sizes)), "repeated-spans")

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for text, starts, ends in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"].to_pylist(),
                                          batch["ends"].to_pylist()):
                text = text or b""
                left = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
                total.append(len(text))
                removed.append(len(text) - len(left))
                kept.append(left)
            spans = batch["starts"].value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), spans,
                 pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = with_spans(docs, spans)
    return joined.mapInArrow(cut, f"row {joined.schema['row'].dataType.simpleString()}, n_bytes bigint, "
                                  "n_removed bigint, n_spans bigint, kept binary")


def dedupe_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
