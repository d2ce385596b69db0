"""Global order statistics without funnelling rows through one task.

A window with no ``partitionBy`` sorts every row on a single task, and Spark's
exact ``percentile`` merges every distinct value into one buffer. Both break
at scale. The helpers here cut the sort key into buckets at approximate
quantile boundaries (a small driver-side list), rank inside each bucket with a
partitioned window, and add the totals of earlier buckets from a small
broadcast table. Positions and quantiles come out exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _default_buckets(df: DataFrame) -> int:
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        n = 200
    return max(4, min(n * 4, 4096))


def _with_bucket(x: DataFrame, key: str, bounds: Column, n_bounds: int, out: str) -> DataFrame:
    """Add ``out`` = how many of the ascending ``bounds`` are <= ``key``.

    A binary search over the bounds array as one expression. Chained columns that
    each use the one before several times would double the plan with every step.
    """
    steps = [1 << i for i in reversed(range(max(n_bounds, 1).bit_length()))]

    def probe(found: Column, step: Column) -> Column:
        return F.when(F.try_element_at(F.col("_bounds"), found + step) <= F.col(key), found + step).otherwise(found)

    x = x.withColumn("_bounds", bounds)
    return x.withColumn(out, F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), probe)).drop("_bounds")


def bucket_bounds(df: DataFrame, key: str, buckets: int | None = None) -> Column:
    """Approximate quantile boundaries of numeric ``key`` as a lazy scalar subquery.

    The result is an array column of ``buckets - 1`` ascending values (possibly
    repeated); it is computed once by Spark when the plan runs.
    """
    b = buckets or _default_buckets(df)
    if b <= 1:
        return F.array().cast("array<double>")
    probs = [i / b for i in range(1, b)]
    acc = max(10000, 8 * b)
    agg = df.select(F.coalesce(F.percentile_approx(F.col(key), probs, acc),
                               F.array().cast("array<double>")).alias("b"))
    return agg.scalar()


def with_position(df: DataFrame, key: str, tie_cols: Sequence[str] = (),
                  group_cols: Sequence[str] = (), weight: str | None = None,
                  descending: bool = False, buckets: int | None = None,
                  out: str = "position", extra_sums: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Add the running total of ``weight`` (1 per row by default) in sort order.

    Rows are ordered by numeric ``key`` (descending if asked, nulls last), then
    ``tie_cols`` ascending, within each combination of ``group_cols``. With
    unique ordering and no weight, ``out`` is the 1-based row position.
    ``extra_sums`` adds more running totals as ``(column, output name)`` pairs.
    """
    k = F.col(key).cast("double")
    sort_key = F.coalesce(-k if descending else k, F.lit(float("inf")))
    x = df.withColumn("_sk", sort_key)
    b = buckets or _default_buckets(df)
    bounds = bucket_bounds(x.where(F.col("_sk") < float("inf")), "_sk", b)
    x = _with_bucket(x, "_sk", bounds, b - 1, "_bucket")
    sums = [(F.col(weight) if weight else F.lit(1), out)] + [
        (F.col(c), name) for c, name in extra_sums]
    groups = list(group_cols)
    prior = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = x.groupBy(*groups, "_bucket").agg(
        *[F.sum(w).alias(f"_bw{i}") for i, (w, _) in enumerate(sums)])
    totals = totals.select(*groups, "_bucket", *[
        F.coalesce(F.sum(f"_bw{i}").over(prior), F.lit(0)).alias(f"_off{i}")
        for i in range(len(sums))])
    inner = (Window.partitionBy(*groups, "_bucket")
             .orderBy(F.col("_sk").asc(), *[F.col(c).asc_nulls_last() for c in tie_cols])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = x.select("*", *[F.sum(w).over(inner).alias(f"_run{i}") for i, (w, _) in enumerate(sums)])
    # One row per bucket is little; with groups the table grows with them, and Spark decides by its size.
    joined = ranked.join(totals if groups else F.broadcast(totals), [*groups, "_bucket"], "left")
    for i, (_, name) in enumerate(sums):
        joined = joined.withColumn(name, F.col(f"_run{i}") + F.col(f"_off{i}"))
    drop = ["_sk", "_bucket"] + [f"_run{i}" for i in range(len(sums))] + [
        f"_off{i}" for i in range(len(sums))]
    return joined.drop(*drop)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact linear-interpolated quantiles of ``col`` per group.

    For probability p over n non-null values, the result is the value at
    0-based position (n - 1) * p in sorted order, interpolated between its two
    neighbours (pandas' and DuckDB's ``quantile_cont`` rule). Returns one row per
    group and probability: ``group_cols..., p_index, prob, value`` (double).
    Distinct values are counted first, so heavy repeats cost nothing extra.
    """
    groups = list(group_cols)
    vc = (df.where(F.col(col).isNotNull())
          .groupBy(*groups, F.col(col).cast("double").alias("_v")).agg(F.count("*").alias("_c")))
    pos = with_position(vc, "_v", group_cols=groups, weight="_c", buckets=buckets, out="_end")
    pos = pos.withColumn("_start", F.col("_end") - F.col("_c"))
    n = vc.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("p_index"), F.lit(float(p)).alias("prob"))
                       for i, p in enumerate(probs)])
    targets = (n.select(*groups, "_n", F.explode(wanted).alias("_p"))
               .select(*groups, "_n", "_p.p_index", "_p.prob")
               .withColumn("_r", (F.col("_n") - 1) * F.col("prob"))
               .withColumn("_lo", F.floor("_r"))
               .withColumn("_hi", F.ceil("_r"))
               .withColumn("_frac", F.col("_r") - F.col("_lo")))
    idx = targets.select(*groups, "p_index", F.explode(F.array(
        F.struct(F.lit(0).alias("which"), F.col("_lo").alias("i")),
        F.struct(F.lit(1).alias("which"), F.col("_hi").alias("i")))).alias("t"))
    idx = idx.select(*groups, "p_index", "t.which", "t.i")
    # each wanted index lies in exactly one distinct value's [start, end) range
    pa, ia = pos.alias("_pa"), idx.alias("_ia")
    cond = [F.col(f"_ia.{g}").eqNullSafe(F.col(f"_pa.{g}")) for g in groups] + [
        F.col("_pa._start") <= F.col("_ia.i"), F.col("_ia.i") < F.col("_pa._end")]
    hit = (ia.join(pa, cond, "inner")
           .select(*[F.col(f"_ia.{g}").alias(g) for g in groups], F.col("_ia.p_index"),
                   F.col("_ia.which"), F.col("_pa._v")))
    pivot = (hit.groupBy(*groups, "p_index")
             .agg(F.max(F.when(F.col("which") == 0, F.col("_v"))).alias("_vlo"),
                  F.max(F.when(F.col("which") == 1, F.col("_v"))).alias("_vhi")))
    return (targets.join(pivot, [*groups, "p_index"], "left")
            .select(*groups, "p_index", "prob",
                    (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("value")))


def quantile_row(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
                 buckets: int | None = None) -> DataFrame:
    """One-row DataFrame with the exact quantiles of ``col`` as named columns."""
    q = exact_quantiles(df, col, probs, buckets=buckets)
    return q.groupBy().agg(*[
        F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(name)
        for i, name in enumerate(names)])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a distributed top-k)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
