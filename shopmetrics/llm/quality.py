"""Quality verdicts: base rules, then a likelihood ratio against trusted text.

Hashed n-grams (pairs of words, and the last two characters of each word) are
counted over all documents and over trusted ones. The logarithm of the ratio of
the two multinomials, averaged over a document's n-grams, says whether the document reads more like the trusted text
or like the raw corpus. Everything runs as built-in column functions.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 1 << 16
SMOOTHING = 1.0
TRUSTED_DOCUMENTS = 20_000
MIN_SCORE = -0.5

# From ``pairs``, the hash of each word with the next one: the places, in order, of the windows of three words that
# occur more than once. Windows are sorted by hash with their place in the low 26 bits; neighbours whose upper bits
# agree are then compared in full.
_REPEATED = """transform(array(transform(slice(pairs, 1, greatest(size(pairs) - 2, 0)),
    (p, i) -> xxhash64(p, pairs[i + 1]))), g ->
  transform(array(sort_array(transform(g, (h, i) -> (h & -67108864L) | i))), x ->
    transform(array(transform(filter(x, (e, k) -> shiftright(e, 26) = shiftright(get(x, k + 1), 26)
        or shiftright(e, 26) = shiftright(get(x, k - 1), 26)), e -> cast(e & 67108863L as int))), y ->
      sort_array(filter(y, (i, k) -> g[i] = get(g, get(y, k + 1)) or g[i] = get(g, get(y, k - 1))
        or g[i] = get(g, get(y, k + 2)) or g[i] = get(g, get(y, k - 2)))))[0])[0])[0]"""
_COVERED = f"""transform(array({_REPEATED}), p -> aggregate(transform(p, (i, k) ->
    least(3, coalesce(get(p, k + 1) - i, 3))), 0L, (a, n) -> a + n))[0]"""


def split_words(text: Column) -> Column:
    """Runs without ASCII white space."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]++", " "), " "), "")


def _with_words(docs: DataFrame) -> DataFrame:
    """Add ``words`` and ``pairs``, the hash of each word and the next (of the last word alone)."""
    return (docs.withColumn("words", split_words(F.coalesce("text", F.lit(""))))
            .withColumn("pairs", F.expr("""transform(array(transform(words, w -> xxhash64(w))), h ->
                transform(h, (w, i) -> xxhash64(w, get(h, i + 1))))[0]""")))


def with_base_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the base rules read, and their verdict ``base_failed``.

    Words are runs without ASCII white space. A null text has none. Columns
    with the names of the counts are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return (_with_words(docs)
            .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": F.expr(_COVERED)})
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) |
                        (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def gram_buckets(buckets: int = BUCKETS) -> Column:
    """Buckets of a document's n-grams: each pair of words, and the last two characters of each word."""
    return F.concat(F.transform("pairs", lambda p: F.pmod(p, F.lit(buckets)).cast("int")),
                    F.transform("words", lambda w: F.pmod(F.xxhash64(F.substring(w, -2, 2)), F.lit(buckets)).cast("int")))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """For each bucket, the log of its share of trusted text over its share of raw text.

    Counts cover every document of ``docs``; ``trusted`` has the ``doc_id`` of
    the trusted ones and must be small enough to broadcast. Without any trusted
    text all ratios are 0. One row per bucket passes through the driver.
    """
    marked = _with_words(docs.select("doc_id", "text")).join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()), "doc_id", "left")
    counts = (marked.select("trusted", F.explode(gram_buckets(buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")))
    rows = np.zeros((buckets, 2))
    for bucket, raw, target in counts.collect():
        rows[bucket] = raw, target
    if not rows[:, 1].any():
        return np.zeros(buckets)
    share = (rows + SMOOTHING) / (rows.sum(axis=0) + SMOOTHING * buckets)
    return np.log(share[:, 1] / share[:, 0])


def trusted_documents(labels: DataFrame, count: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """At most ``count`` documents labelled good and harmless, chosen by a hash of their id."""
    return (labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(count))


def judge(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add the base counts, ``score`` and ``kept`` to every document.

    ``score`` is the mean log-likelihood ratio of the document's n-grams between
    trusted and raw text; it is null if the base rules fail the document. A
    document is kept if its score is ``min_score`` or more. Empty and null texts
    fail the base rules. Without trusted labels only the base rules count.
    """
    ratios = log_ratios(docs, trusted_documents(labels)).round(6).tolist()
    ratios = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.transform(F.array(ratios), lambda r: F.aggregate(
        gram_buckets(), F.lit(0.0), lambda a, g: a + F.get(r, g)))[0]
    return (with_base_counts(docs).withColumn("score", F.when(~F.col("base_failed"), total / (2 * F.col("n_words"))))
            .withColumn("kept", F.coalesce(F.col("score") >= min_score, F.lit(False)))
            .drop("words", "pairs", "lines"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                 spark.read.parquet(f"{data_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with their columns as they were."""
    judged = judge(docs.select(F.struct("*").alias("row"), "doc_id", "text"), labels)
    # The row number keeps the optimizer from moving the filter below the verdict, where it would repeat the whole
    # expression for each use of an intermediate column.
    return (judged.select("row", "kept", F.monotonically_increasing_id().alias("number"))
            .where("kept and number >= 0").select("row.*"))
