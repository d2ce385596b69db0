"""The grouped random search on made-up orders, with tiny grids."""

from __future__ import annotations

import random

from shopmetrics.operators import splits
from shopmetrics.plans.line_models import ORDER_FEATURES, random_search, sample_candidates


def test_candidates_are_a_seeded_sample():
    grid = {"trees": [1, 2, 3], "depth": [1, 2]}
    a, b = sample_candidates(grid, 4, 7), sample_candidates(grid, 4, 7)
    assert a == b and len(a) == 4 and len({tuple(sorted(c.items())) for c in a}) == 4
    assert len(sample_candidates(grid, 30, 7)) == 6


def test_random_search_grouped_folds(spark):
    rng = random.Random(1)
    rows = []
    for order in range(200):
        user = order % 37
        feats = [float(rng.randint(0, 9)) for _ in ORDER_FEATURES]
        rows.append((order, user, *feats, float(feats[0] > 4)))
    cols = "orderid long, userid long, " + ", ".join(f"{c} double" for c in ORDER_FEATURES) + ", label double"
    train = spark.createDataFrame(rows, cols)
    folds = splits.group_folds(train.select("orderid", "userid"), "userid", 3)
    grids = {"random_forest": {"trees": [3, 5], "depth": [2]},
             "gradient_boosting": {"trees": [3], "depth": [2], "rate": [0.1, 0.2]}}
    table, best = random_search(spark, train, folds, grids, n_iter=30)
    got = table.collect()
    assert len(got) == 4 and set(best) == {"random_forest", "gradient_boosting"}
    for r in got:
        assert len(r.fold_scores) == 3
        assert abs(r.mean_score - sum(r.fold_scores) / 3) < 1e-12 and r.rank >= 1
    # no customer's orders span two folds
    spans = {}
    for r in folds.collect():
        spans.setdefault(r.userid, set()).add(r.fold)
    assert all(len(v) == 1 for v in spans.values())
