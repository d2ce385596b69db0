"""Feature preparation against DuckDB statements; splits and folds by their laws."""

from __future__ import annotations

import math
import random

import pytest

from oracle import assert_same, data_dir
from shopmetrics.operators import features_sql as q
from shopmetrics.plans import jobs

CASES = [
    ("standardize", q.STANDARDIZE_SQL),
    ("impute", q.IMPUTE_SQL),
    ("one_hot", q.ONE_HOT_SQL),
    ("label_encode", q.LABEL_ENCODE_SQL),
    ("class_weights", q.CLASS_WEIGHTS_SQL),
    ("handle_missing", q.HANDLE_MISSING_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def test_random_split_sizes_and_repeatability(spark):
    folder = data_dir("odd")
    a = {r.userid: r.split for r in jobs.random_split(spark, folder).collect()}
    b = {r.userid: r.split for r in jobs.random_split(spark, folder).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * len(a))


def test_stratified_split_keeps_proportions(spark):
    rows = jobs.stratified_split(spark, data_dir("sf0.01")).collect()
    n = len(rows)
    assert sum(r.split == "test" for r in rows) == math.ceil(0.2 * n)
    for c in {r.is_profit for r in rows}:
        size = sum(r.is_profit == c for r in rows)
        test = sum(r.is_profit == c and r.split == "test" for r in rows)
        assert abs(test - 0.2 * size) < 1


def test_group_split_keeps_customers_whole(spark):
    rows = jobs.group_split(spark, data_dir("odd")).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.userid, set()).add(r.split)
    assert all(len(v) == 1 for v in by_user.values())
    groups = len(by_user)
    assert sum("test" in v for v in by_user.values()) == math.ceil(0.2 * groups)


def test_stratified_folds_balanced(spark):
    rows = jobs.stratified_folds(spark, data_dir("sf0.01")).collect()
    for c in {r.is_profit for r in rows}:
        sizes = [sum(r.is_profit == c and r.fold == f for r in rows) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def _greedy(sizes, k):
    """Plain sequential greedy: biggest group first, to the least-loaded fold."""
    def order(item):
        key, size = item
        return (-size, key is None, key if key is not None else 0)
    loads, out = [0] * k, {}
    for key, size in sorted(sizes, key=order):
        f = min(range(k), key=lambda i: (loads[i], i))
        out[key] = f
        loads[f] += size
    return out


def test_group_folds_match_sequential_greedy(spark):
    rows = jobs.group_folds(spark, data_dir("odd")).collect()
    sizes = {}
    folds = {}
    for r in rows:
        sizes[r.userid] = sizes.get(r.userid, 0) + 1
        folds.setdefault(r.userid, set()).add(r.fold)
    assert all(len(v) == 1 for v in folds.values())
    want = _greedy(list(sizes.items()), 5)
    assert {u: next(iter(v)) for u, v in folds.items()} == want


def test_group_folds_made_up_groups(spark):
    from shopmetrics.operators.splits import group_folds

    rng = random.Random(7)
    rows, sizes = [], {}
    oid = 0
    for user in list(range(40)) + [None]:
        size = rng.choice([1, 1, 2, 3, 3, 7, 20])
        sizes[user] = size
        for _ in range(size):
            rows.append((oid, user))
            oid += 1
    df = spark.createDataFrame(rows, "orderid long, userid long")
    for k in (3, 5):
        got = {r.userid: r.fold for r in group_folds(df, "userid", k).select("userid", "fold").distinct().collect()}
        assert got == _greedy(list(sizes.items()), k)


def test_positions_plan_does_not_grow_with_buckets(spark):
    from shopmetrics.operators.ranking import with_position

    def ranked(buckets):
        return with_position(spark.range(50).selectExpr("id", "(id * 37) % 50 AS h"), "h", buckets=buckets)

    few, many = (ranked(b)._jdf.queryExecution().optimizedPlan().toString().count("\n") for b in (4, 4096))
    assert few == many
    assert all(r.position == r.h + 1 for b in (1, 2, 3, 4, 800) for r in ranked(b).collect())
