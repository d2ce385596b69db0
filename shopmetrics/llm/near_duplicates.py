"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash signatures, cut into bands, bring similar texts together: texts that
agree in a whole band are candidates. The number of rows per band and of bands
is chosen so that a pair at the threshold is found with the wanted probability.
Candidates are then compared on their full n-gram sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import text_arrays as ta
from shopmetrics.llm.components import components
from shopmetrics.llm.storage import stored

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.99997
MAX_HASHES = 80
BLOCK = 512
FILTER_BITS = 27

_FIRST, _SECOND = ta.WORD_BASE, ta.BYTE_BASE


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective pair that finds ``recall`` of pairs at ``similarity``."""
    options = [(rows, int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))) for rows in range(1, 33)]
    rows, bands = max(o for o in options if o[0] * o[1] <= max_hashes)
    return bands, rows


def ngram_sets(column: pa.Array, length: int = NGRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and row bounds, n-gram hashes and row bounds. Shorter texts are one n-gram."""
    data, offsets = ta.text_bytes(column)
    starts, ends, rows = ta.word_spans(data, offsets)
    words = ta.word_hashes(data, starts, ends)
    count = np.diff(rows)
    first = np.concatenate([ta.gram_starts(rows, length), rows[:-1][(count > 0) & (count < length)]])
    first.sort()
    last = np.minimum(first + length, np.repeat(rows[1:], count)[first - rows[0]]) if len(first) else first
    grams = ta.span_hashes(words, first, last, _FIRST)
    return words, rows, grams, np.searchsorted(first, rows)


def _signatures(bands: int, rows_per_band: int):
    draw = np.random.default_rng(5)
    factors = draw.integers(0, 1 << 63, bands * rows_per_band, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = draw.integers(0, 1 << 63, bands * rows_per_band, np.uint64)

    def sign(batches):
        for batch in ta.slices(batches, "text"):
            words, rows, grams, bounds = ngram_sets(batch["text"])
            filled = np.flatnonzero(np.diff(bounds))
            hashes = np.zeros((bands, len(batch)), np.uint64)
            for k, (factor, offset) in enumerate(zip(factors, offsets)):
                if len(filled):
                    least = np.minimum.reduceat(grams * factor + offset, bounds[filled])
                    hashes[k // rows_per_band, filled] = ta.mix(hashes[k // rows_per_band, filled] ^ least)
            lists = pa.ListArray.from_arrays(
                np.arange(0, bands * len(batch) + 1, bands, np.int32), ta.signed(hashes.T.ravel()))
            lists = pa.array([x if n else [] for x, n in zip(lists.to_pylist(), np.diff(bounds))], pa.list_(pa.int64())) \
                if len(filled) < len(batch) else lists
            words_hash = [ta.signed(ta.span_hashes(words, rows[:-1], rows[1:], base)) for base in (_FIRST, _SECOND)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], *words_hash, lists],
                                             ["doc_id", "text_hash", "h1", "h2", "bands"])

    return sign


def _linked(keys: list, texts: pa.Array, sides: np.ndarray | None, earlier: np.ndarray, similarity: float):
    """Links of each text to others, and the smallest text it is linked to directly or not.

    With ``sides`` (0 or 1), only pairs of one text from each side count. ``earlier`` has a column of
    hashes for each earlier band; pairs that agree in one of them are left to that band.
    """
    _, _, grams, bounds = ngram_sets(texts)
    n = len(keys)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=n)
    column = np.cumsum(np.r_[True, grams[1:] != grams[:-1]]) - 1 if len(grams) else np.empty(0, int)
    shared = (np.bincount(column) > 1)[column] if len(grams) else np.empty(0, bool)
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.r_[True, column[1:] != column[:-1]]) - 1 if len(column) else column
    common = np.zeros((n, n), np.float32)
    width = max(1, (1 << 22) // max(n, 1))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    links = common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    links &= common > 0
    np.fill_diagonal(links, False)
    for band in earlier.T:
        links &= band[:, None] != band[None, :]
    if sides is not None:
        links &= sides[:, None] != sides[None, :]
    rank = np.argsort(np.argsort(np.array(keys, dtype="i8,i8"), order=("f0", "f1")))
    root = rank.copy()
    while True:
        lower = np.minimum(root, np.where(links, root[None, :], n).min(axis=1)) if n else root
        if (lower == root).all():
            break
        root = lower
    return links.sum(axis=1), np.argsort(rank)[root]


def _split_by_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``listed``, which is false only for rows whose ``text_hash`` is not in ``texts``.

    The hashes of ``texts`` become a bitmap of 2 ** ``FILTER_BITS`` bits, 16 MB,
    that every executor gets, so rows which need no join stay where they are.
    """
    cell = F.pmod("text_hash", F.lit(1 << FILTER_BITS)) + 1
    bitmaps = texts.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap"))
    place = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(1)
    return (rows.withColumn("own_bucket", F.bitmap_bucket_number(cell))
            .join(F.broadcast(bitmaps), F.col("own_bucket") == F.col("bucket"), "left")
            .withColumn("listed", F.coalesce(bit == 1, F.lit(False))).drop("own_bucket", "bucket", "bitmap"))


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Classes of near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``. Returns a row per document:
    ``doc_id``; ``text_hash``; ``class_key``, which tells classes apart even where
    ids repeat or are missing; ``n_rows``, the rows with the same words;
    ``class_id``, the smallest id among all documents
    that links connect; ``copy_id``, the smallest id among those with the same
    words; ``n_links``, the number of different texts that share ``similarity``
    or more of their n-grams with this one.

    Documents with the same words are compared once and not among each other.
    Null, empty and blank texts count as copies of one another without links.
    Candidates that bands connect, directly or not, are compared as one set, or
    band by band where that moves fewer texts, as in long chains of texts that
    are hardly alike. Large sets are compared in blocks of ``block`` texts, so
    that no task holds a whole set and no pair becomes a row.
    """
    bands, rows_per_band = choose_bands(similarity)
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(hashed.mapInArrow(
        _signatures(bands, rows_per_band),
        f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash bigint, h1 bigint, h2 bigint, bands array<bigint>"), "signatures")
    signed = signed.withColumn("key", F.struct("h1", "h2"))
    texts = stored(signed.groupBy("key", "bands").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("n_rows")), "texts")

    in_band = texts.select("key", F.posexplode("bands").alias("band", "hash"))
    shared = in_band.groupBy("band", "hash").agg(F.min("key").alias("b"), F.count("*").alias("n")).where("n > 1")
    in_band = stored(in_band.join(shared, ["band", "hash"]).withColumn("parts", F.ceil(F.col("n") / block).cast("int")),
                     "shared-bands")
    connected = components(in_band.select(F.col("key").alias("a"), "b"))
    members = connected.unionByName(connected.select(F.col("root").alias("node"), "root").distinct()).select(
        F.col("node").alias("key"), "root")
    # A text is sent once to each part of its set: of the whole set, or of each of its bands. Sets of one block are
    # always compared whole, so only the few larger ones are looked up by their root.
    large = members.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("whole"), F.count("*").alias("n")).where(
        "whole > 1")
    sets = stored(large.join(in_band.join(members, "key").groupBy("root").agg(F.sum("parts").alias("sent")), "root")
                  .select("root", "whole", (F.col("n") * F.col("whole") <= F.col("sent")).alias("at_once")), "large-sets")
    members = members.join(sets, "root", "left").fillna({"whole": 1, "at_once": True})
    members = members.where("at_once").select(
        "root", "key", F.lit(0).alias("band"), F.lit(0).cast("long").alias("hash"), F.col("whole").alias("parts")).unionByName(
        in_band.join(members.where("not at_once"), "key").select("root", "key", "band", "hash", "parts"))
    members = stored(members.join(texts, "key").select(
        "root", "band", "hash", "parts", "key", F.slice("bands", 1, F.col("band")).alias("earlier"), "first.*"), "candidates")

    part = F.pmod(F.xxhash64("key"), "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(other, part).alias("i"), F.greatest(other, part).alias("j"), (part > other).cast("int").alias("side")))
    compared = (_split_by_text(hashed, members.select("text_hash")).where("listed").drop("listed").withColumnsRenamed({"doc_id": "own_id", "text_hash": "own_hash"})
                .join(members, F.col("own_id").eqNullSafe(F.col("doc_id")) & F.col("own_hash").eqNullSafe(F.col("text_hash")))
                .select("root", "band", "hash", "key.*", "earlier", "text", F.inline(pairs)))

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = list(zip(table["h1"].to_pylist(), table["h2"].to_pylist()))
        kept = [place for place, _ in {key: (i, key) for i, key in reversed(list(enumerate(keys)))}.values()]
        table, keys = table.take(kept), [keys[i] for i in kept]
        text = table["text"].combine_chunks()
        earlier = np.array(table["earlier"].to_pylist(), np.int64).reshape(len(keys), -1)
        links, root = _linked(keys, text.chunk(0) if isinstance(text, pa.ChunkedArray) else text,
                              None if table["i"][0] == table["j"][0] else table["side"].to_numpy(), earlier, similarity)
        columns = np.array(keys, np.int64).reshape(-1, 2)
        return pa.table({"h1": columns[:, 0], "h2": columns[:, 1], "r1": columns[root, 0], "r2": columns[root, 1],
                         "n_links": links.astype(np.int64)})

    links = stored(compared.groupBy("root", "band", "hash", "i", "j").applyInArrow(
        link, "h1 bigint, h2 bigint, r1 bigint, r2 bigint, n_links bigint").where("n_links > 0"), "links")
    classes = components(links.select(F.struct("h1", "h2").alias("a"), F.struct(
        F.col("r1").alias("h1"), F.col("r2").alias("h2")).alias("b")))
    counts = links.groupBy(F.struct("h1", "h2").alias("key")).agg(F.sum("n_links").alias("n_links"))
    placed = (texts.join(classes.withColumnRenamed("node", "key"), "key", "left").join(counts, "key", "left")
              .select("key", F.coalesce("root", "key").alias("class"), F.col("first.doc_id").alias("copy_id"), "n_rows",
                      F.coalesce("n_links", F.lit(0)).alias("n_links")))
    named = placed.groupBy("class").agg(F.min("copy_id").alias("class_id"))
    return (signed.join(placed.join(named, "class"), "key")
            .select("doc_id", "text_hash", F.col("class").alias("class_key"), "class_id", "copy_id", "n_links", "n_rows"))


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(
        "text_hash", "class_key", "n_rows")


def drop_similar_documents(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id.

    Documents without copies or links are passed on as they are read; only the others are joined with the choice.
    """
    classes = stored(similar_documents(docs), "classes")
    kept = classes.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("k")).select(
        F.col("k.doc_id").alias("kept_id"), F.col("k.text_hash").alias("kept_hash"))
    rows = _split_by_text(docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")),
                          classes.where("n_links > 0 or n_rows > 1").select("text_hash"))
    chosen = rows.where("listed").join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (
        F.col("text_hash") == F.col("kept_hash"))).dropDuplicates(["doc_id", "text_hash"])
    return rows.where("not listed").select("row.*").unionByName(chosen.select("row.*"))
