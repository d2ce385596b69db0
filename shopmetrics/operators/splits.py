"""Seeded, repeatable train/test splits and cross-validation folds.

Membership is decided by a seeded 64-bit hash of the key, so it does not
depend on partitioning or row order. Exact sizes come from distributed
positions (``ranking.with_position``), never from a sort on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.operators.ranking import with_position


def seeded_hash(seed: int, col: Column) -> Column:
    return F.xxhash64(F.lit(seed), col)


def _exact_ceil(fraction: float, n: Column) -> Column:
    """ceil(fraction * n) in exact decimal arithmetic."""
    return F.ceil(F.lit(str(fraction)).cast("decimal(20,10)") * n.cast("decimal(20,0)")).cast("bigint")


def random_split(df: DataFrame, key: str = "userid", test_size: float = 0.2, seed: int = 42,
                 out: str = "split") -> DataFrame:
    """Exactly ceil(test_size * n) rows 'test', the rest 'train'."""
    n = df.select(F.count("*")).scalar()
    ranked = with_position(df.withColumn("_h", seeded_hash(seed, F.col(key))), "_h",
                           tie_cols=[key], out="_pos")
    return ranked.withColumn(out, F.when(F.col("_pos") <= _exact_ceil(test_size, n), "test")
                             .otherwise("train")).drop("_h", "_pos")


def stratified_split(df: DataFrame, label: str, key: str = "userid", test_size: float = 0.2,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """Test share per class within one row of test_size * class size; ceil(test_size * n) in all.

    Each class gets floor(test_size * n_c) test rows; the remaining ones go to
    the classes with the largest fractional parts (largest remainder method).
    """
    frac = F.lit(str(test_size)).cast("decimal(20,10)")
    counts = df.groupBy(label).agg(F.count("*").alias("_nc"))
    total = df.select(F.count("*")).scalar()
    want = _exact_ceil(test_size, total)
    exact = frac * F.col("_nc").cast("decimal(20,0)")
    counts = counts.withColumn("_floor", F.floor(exact).cast("bigint")).withColumn(
        "_rem", exact - F.floor(exact))
    # one row per class: a handful of rows to order
    w = Window.orderBy(F.col("_rem").desc(), F.col(label).asc_nulls_last())
    spare = want - F.sum("_floor").over(Window.partitionBy())
    counts = counts.withColumn("_take", F.col("_floor") + F.when(
        F.row_number().over(w) <= spare, 1).otherwise(0)).select(label, "_take")
    ranked = with_position(df.withColumn("_h", seeded_hash(seed, F.col(key))), "_h",
                           tie_cols=[key], group_cols=[label], out="_pos")
    joined = ranked.join(F.broadcast(counts), [label], "left")
    return joined.withColumn(out, F.when(F.col("_pos") <= F.col("_take"), "test")
                             .otherwise("train")).drop("_h", "_pos", "_take")


def group_split(df: DataFrame, group: str = "userid", test_size: float = 0.2, seed: int = 42,
                out: str = "split") -> DataFrame:
    """Hold out ceil(test_size * groups) whole groups; null keys form one group."""
    groups = df.select(group).distinct()
    chosen = random_split(groups.withColumn("_g", F.coalesce(F.col(group).cast("string"), F.lit("\u0000null"))),
                          key="_g", test_size=test_size, seed=seed, out=out).drop("_g")
    return df.join(chosen.withColumnRenamed(group, "_gk"),
                   df[group].eqNullSafe(F.col("_gk")), "left").drop("_gk")


def stratified_folds(df: DataFrame, label: str, key: str = "userid", k: int = 5, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Fold numbers 0..k-1 with class-wise fold sizes differing by at most one."""
    ranked = with_position(df.withColumn("_h", seeded_hash(seed, F.col(key))), "_h",
                           tie_cols=[key], group_cols=[label], out="_pos")
    return ranked.withColumn(out, ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_pos")


def _run_constants(loads: list[int], size: int, k: int) -> dict:
    """Closed form of greedy 'least-loaded fold' assignment for a run of equal groups.

    Giving equal items to the least-loaded fold (ties to the lowest number)
    takes them in increasing order of the keys (load_f + j * size, f), a merge
    of k arithmetic sequences. Writing load_f = q_f * size + r_f, the keys at
    level q_f + j are visited in (r_f, f) order among the folds active at that
    level; once every fold is active the order repeats with period k.
    """
    q = [ld // size for ld in loads]
    r = [ld % size for ld in loads]
    by_q = sorted(range(k), key=lambda f: (q[f], f))
    qs = [q[f] for f in by_q]
    starts = [sum(max(0, qs[j] - qi) for qi in q) for j in range(k)]
    active = [sorted(by_q[: j + 1], key=lambda f: (r[f], f)) for j in range(k)]
    periodic = sorted(range(k), key=lambda f: (r[f], f))
    return {"q": q, "qs": qs, "starts": starts, "active": active, "periodic": periodic,
            "pre": starts[-1]}


def _taken(m: int, c: dict, k: int) -> list[int]:
    """How many of the first m items of a run each fold receives."""
    q, top = c["q"], max(c["q"])
    if m >= c["pre"]:
        u = m - c["pre"]
        pos = {f: i for i, f in enumerate(c["periodic"])}
        return [(top - q[f]) + u // k + (1 if pos[f] < u % k else 0) for f in range(k)]
    j = max(i for i in range(k) if c["starts"][i] <= m)
    off = m - c["starts"][j]
    level = c["qs"][j] + off // (j + 1)
    first = set(c["active"][j][: off % (j + 1)])
    return [max(0, level - q[f]) + (1 if f in first else 0) for f in range(k)]


def group_folds(df: DataFrame, group: str = "userid", k: int = 5) -> DataFrame:
    """Whole groups to k folds: largest groups first, each to the least-loaded fold.

    Groups are taken by descending size, ties by key ascending (null last). The
    sequential greedy only depends on the loads at the start of each run of
    equal-sized groups, so the driver walks the distinct sizes (a short list)
    and every group's fold follows in closed form from its position in its run.
    """
    sizes = df.groupBy(group).agg(F.count("*").alias("_size"))
    runs = sizes.groupBy("_size").agg(F.count("*").alias("_m")).orderBy(F.col("_size").desc())
    loads = [0] * k
    table = []
    # one row per distinct group size
    for row in runs.collect():
        s, m = int(row["_size"]), int(row["_m"])
        c = _run_constants(loads, s, k)
        table.append((s, c["pre"], c["starts"], c["active"], c["periodic"]))
        taken = _taken(m, c, k)
        loads = [loads[f] + s * taken[f] for f in range(k)]
    spark = df.sparkSession
    consts = spark.createDataFrame(
        table, "_size long, _pre long, _starts array<long>, _active array<array<int>>, "
               "_periodic array<int>")
    ranked = with_position(sizes, group, group_cols=["_size"], out="_pos")
    t = F.col("_pos") - 1
    fold = F.when(t >= F.col("_pre"), F.element_at("_periodic", ((t - F.col("_pre")) % k + 1).cast("int")))
    for j in range(k - 2, -1, -1):
        start = F.element_at("_starts", j + 1)
        pick = F.element_at(F.element_at("_active", j + 1), ((t - start) % (j + 1) + 1).cast("int"))
        fold = fold.when(t >= start, pick)
    assigned = ranked.join(F.broadcast(consts), "_size").select(group, fold.cast("int").alias("fold"))
    return (df.join(assigned.withColumnRenamed(group, "_gk"), df[group].eqNullSafe(F.col("_gk")), "left")
            .drop("_gk"))
