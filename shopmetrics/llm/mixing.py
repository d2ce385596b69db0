"""Mixing sources to target weights by whole documents.

Each source's share of the mix asks for a fractional number of copies of each
of its documents. Pivotal rounding makes the fractions whole without losing the
total: two documents trade words, in a random direction, until one of them is
taken or left entirely; the other carries its fraction on. Groups of documents
are settled in parallel, and the fractions they leave meet in the next level of
a tree. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.llm.quality import split_words
from shopmetrics.llm.storage import stored

SHARE = 1.5
MAX_COPIES = 2
WEIGHTS = (5, 2, 1)
GROUP = 512
SEED = 23


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target size of every source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in
    code-point order, null last, get the weights in turn. Together they are to
    fill ``share`` times all sizes; no target exceeds ``max_copies`` times its
    source, and what a full source can't take goes to the others by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("weight", F.element_at(
                  F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_copies))
              .withColumn("total", F.sum("source_size").over(everything) * share))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    # If the sources before this one are full, the rest share what is left at this level.
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)),
                                          F.lit(0.0)))
             / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    levels = ranked.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


# One trade between the carried document c and the next one d. ``up`` words can move to c, ``down`` words to d.
_STEP = """(s, d) -> if(s.c is null, named_struct('c', d, 'done', s.done),
  transform(array(named_struct('c', s.c,
      'up', least((1 - s.c.part) * s.c.words, d.part * d.words),
      'down', least(s.c.part * s.c.words, (1 - d.part) * d.words))),
    m -> if(d.chance * (m.up + m.down) < m.down,
      if((1 - m.c.part) * m.c.words <= d.part * d.words,
        {c_taken}, {d_left}),
      if(m.c.part * m.c.words <= (1 - d.part) * d.words,
        {c_left}, {d_taken})))[0])"""


def _settled(settled: str, take: int, carried: str, part: str) -> str:
    return (f"named_struct('c', named_struct('words', {carried}.words, 'unit', {carried}.unit, "
            f"'part', greatest(0D, least(1D, {part})), 'chance', {carried}.chance), "
            f"'done', concat(s.done, array(named_struct('unit', {settled}.unit, 'take', {take}))))")


_FOLD = "aggregate(units, named_struct('c', cast(null as {unit}), 'done', cast(array() as array<{done}>)), " + \
    _STEP.format(
        c_taken=_settled("m.c", 1, "d", "d.part - m.up / d.words"),
        d_left=_settled("d", 0, "m.c", "m.c.part + m.up / m.c.words"),
        c_left=_settled("m.c", 0, "d", "d.part + m.down / d.words"),
        d_taken=_settled("d", 1, "m.c", "m.c.part - m.down / m.c.words")) + ")"


def _round(units: DataFrame, seed: int) -> DataFrame:
    """Take (1) or leave (0) every unit; the tree's levels as rows (source, unit, take)."""
    groups = units.groupBy(F.col("source").alias("of_source")).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    level = (units.join(groups, F.col("source").eqNullSafe(F.col("of_source")))
             .withColumn("group", F.pmod(F.xxhash64("unit", F.lit(seed)), "groups")))
    largest = groups.agg(F.max("groups")).first()[0] or 0
    fold = _FOLD.format(unit=units.select(F.struct("words", "unit", "part", "chance").alias("u"))
                        .schema["u"].dataType.simpleString(),
                        done=units.select(F.struct("unit", F.lit(1).alias("take")).alias("u"))
                        .schema["u"].dataType.simpleString())
    results = []
    while True:
        folded = stored(level.groupBy("source", "group").agg(
            F.array_sort(F.collect_list(F.struct("words", "unit", "part", "chance"))).alias("units"))
            .select("source", "group", F.expr(fold).alias("f")), "mix-level")
        results.append(folded.select("source", F.inline("f.done")))
        if largest <= 1:
            break
        largest = -(-largest // GROUP)
        level = folded.select("source", F.expr(f"group div {GROUP}").alias("group"), "f.c.*")
    results.append(folded.select("source", "f.c.unit", (F.col("f.c.part") >= 0.5).cast("int").alias("take")))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(df: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``df``.

    ``df`` has ``doc_id``, ``source`` and ``size``. Returns its columns with
    ``source_size``, ``target`` and ``copies`` (columns of these names are
    replaced). The words taken of a source differ from its target by half of one
    document at most. Rows that share id, source and size are taken alike. Rows
    of size 0 or null can't help to reach a target and get no copies. The result
    depends on the rows and ``seed`` only, not on how they are stored.
    """
    df = df.drop("source_size", "target", "copies")
    size = F.coalesce("size", F.lit(0)).cast("long")
    targets = source_targets(df.groupBy("source").agg(F.sum(size).alias("source_size")), share, weights, max_copies)
    targets = stored(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                        .otherwise(0.0)), "mix-targets")
    of_source = targets.withColumnRenamed("source", "of_source")
    unit = F.struct("doc_id", size.alias("size"))
    units = (df.where(size > 0).groupBy("source", unit.alias("unit")).agg(F.count("*").alias("rows"))
             .join(of_source, F.col("source").eqNullSafe(F.col("of_source")))
             .select("source", "unit", (F.col("rows") * F.col("unit.size")).cast("double").alias("words"),
                     (F.col("rate") - F.floor("rate")).alias("part"),
                     (F.shiftrightunsigned(F.xxhash64("unit", "source", F.lit(seed)), 11) / float(1 << 53)).alias("chance")))
    taken = _round(units, seed).select(
        F.col("source").alias("unit_source"), F.col("unit").alias("unit_key"), "take")
    return (df.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("size"))
            .join(of_source, F.col("source").eqNullSafe(F.col("of_source")))
            .join(taken, F.col("source").eqNullSafe(F.col("unit_source")) &
                  F.col("doc_id").eqNullSafe(F.col("unit_key.doc_id")) &
                  (F.col("size") == F.col("unit_key.size")), "left")
            .select("row.*", "source_size", "target",
                    F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("take", F.lit(0))).otherwise(0)
                    .cast("int").alias("copies")))


def word_count(text: str = "text") -> Column:
    """Number of runs without ASCII white space; none in a null text."""
    return F.size(split_words(F.coalesce(text, F.lit("")))).cast("long")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count().alias("size"))
    return mix_sources(stored(docs, "mix-sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeat_to_targets(docs: DataFrame) -> DataFrame:
    """Documents of the mix, each as often as it is taken."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    copies = stored(mix_sources(sizes).where("copies > 0").select(
        F.col("doc_id").alias("of_doc"), F.col("source").alias("of_source"), F.col("size").alias("of_size"), "copies")
        .distinct(), "mix-copies")
    return (docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"))
            .join(copies, F.col("doc_id").eqNullSafe(F.col("of_doc")) & F.col("source").eqNullSafe(F.col("of_source")) &
                  (F.col("size") == F.col("of_size")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
