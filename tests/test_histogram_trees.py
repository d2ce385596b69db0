"""Trees grown from sums per value, against indicator columns and hand-made splits."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from shopmetrics.operators import histogram_trees
from shopmetrics.operators.histogram_trees import HistogramTrees, HistogramTreesModel, probability


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(4)
    data = []
    for _ in range(600):
        x, item = float(draw.randrange(12)), float(draw.randrange(40))
        data.append((x, item, float((x > 7) != (item in (3.0, 17.0, 30.0)) if draw.random() < 0.95 else draw.random() < 0.5)))
    return spark.createDataFrame(data, "x double, item double, label double").repartition(3).cache()


def _fitted(rows, **growth):
    return HistogramTrees(numberCols=["x"], codeCols=["item"], growth=growth).fit(rows)


def test_splits_equal_those_on_indicator_columns(rows):
    encoded = OneHotEncoder(inputCol="item", outputCol="indicators", dropLast=False).fit(rows).transform(rows)
    table = VectorAssembler(inputCols=["x", "indicators"], outputCol="features").transform(encoded)
    other = DecisionTreeRegressor(labelCol="label", maxDepth=4, minInstancesPerNode=5).fit(table)
    expected = {(r.x, r.item): r.prediction for r in other.transform(table).collect()}
    found = {(r.x, r.item): r.probability[1] for r in _fitted(rows, depth=4, min_rows=5.0).transform(rows).collect()}
    assert found == pytest.approx(expected)


def test_second_order_leaves_by_hand(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0)] * 6 + [(0.0, 1.0, 1.0)] * 2, "x double, item double, label double")
    model = _fitted(rows, trees=1, depth=1, boosted=True, second_order=True, penalty=1.0, rate=0.5)
    start = math.log(0.25 / 0.75)
    leaf = {0.0: 0.5 * (6 * -0.25) / (6 * 0.1875 + 1), 1.0: 0.5 * (2 * 0.75) / (2 * 0.1875 + 1)}
    for r in model.transform(rows).collect():
        assert r.probability[1] == pytest.approx(1 / (1 + math.exp(-start - leaf[r.item])))


def test_first_trees_equal_a_smaller_model(rows):
    table = rows.toPandas()
    numbers, codes = table[["x"]].to_numpy(), table[["item"]].to_numpy()
    for growth in ({"boosted": True, "depth": 2, "share": 0.8}, {"depth": 5, "bootstrap": True, "some_columns": True}):
        large, small = (_fitted(rows, trees=n, **growth) for n in (22, 3))
        boosted = "boosted" in growth
        first, all_ = (probability(m.trees, m.columns, m.start, boosted, numbers, codes, 3) for m in (large, small))
        assert np.allclose(first, all_)


def test_one_task_grows_the_same_trees(rows, monkeypatch):
    for growth in ({"trees": 23, "depth": 4, "boosted": True, "share": 0.7}, {"trees": 6, "depth": 9, "bootstrap": True}):
        here = _fitted(rows, **growth).trees
        with monkeypatch.context() as patched:
            patched.setattr(histogram_trees, "ROWS_PER_TASK", 500)
            jobs = _fitted(rows, **growth).trees
        for field in ("column", "cut", "child", "roots"):
            assert np.array_equal(getattr(here, field), getattr(jobs, field))
        assert np.allclose(here.value, jobs.value)


def test_parts_of_a_model_score_like_separate_fits(rows):
    def right(**growth):
        return _fitted(rows, **growth).transform(rows).selectExpr("avg(cast(prediction = label as int))").first()[0]

    forest = {"bootstrap": True, "some_columns": True}
    parts = [(9, 8), (4, 2), (4, 5)]
    assert _fitted(rows, trees=9, depth=8, **forest).accuracies(rows, parts) == pytest.approx(
        [right(trees=trees, depth=depth, **forest) for trees, depth in parts])
    boosted = _fitted(rows, trees=9, depth=2, boosted=True)
    assert boosted.accuracies(rows, [(3, None)])[0] == pytest.approx(right(trees=3, depth=2, boosted=True))
    with pytest.raises(ValueError):
        boosted.accuracies(rows, [(3, 1)])


def test_random_cuts_lie_inside_the_range(rows):
    model, again = (_fitted(rows, trees=12, depth=30, some_columns=True, random_cuts=True) for _ in range(2))
    trees = model.trees
    assert np.array_equal(trees.cut, again.trees.cut)
    cuts = trees.cut[trees.column == 0]
    assert len(set(cuts)) > 5 and cuts.min() >= 0 and cuts.max() < len(model.columns.bounds[0])
    right = model.transform(rows).selectExpr("avg(cast(prediction = label as int))").first()[0]
    assert right > 0.9


def test_saved_model_scores_alike(rows, tmp_path):
    model = _fitted(rows, trees=3, depth=3, boosted=True)
    model.write().save(str(tmp_path / "model"))
    again = HistogramTreesModel.load(str(tmp_path / "model"))
    assert again.transform(rows).exceptAll(model.transform(rows)).count() == 0


def test_one_class_and_unseen_categories(spark):
    same = spark.createDataFrame([(1.0, 0.0, 1.0)] * 5, "x double, item double, label double")
    model = _fitted(same, depth=3)
    other = spark.createDataFrame([(9.0, 7.0)], "x double, item double")
    assert model.transform(other).first().prediction == 1.0


def test_numbers_alone(rows):
    growth = {"trees": 5, "depth": 30, "some_columns": True, "random_cuts": True}
    model = HistogramTrees(numberCols=["x", "item"], codeCols=[], growth=growth).fit(rows)
    assert model.transform(rows).selectExpr("avg(cast(prediction = label as int))").first()[0] > 0.8


@pytest.mark.parametrize("growth", [{"depth": 4}, {"trees": 5, "depth": 3, "boosted": True, "second_order": True, "penalty": 1.0}])
def test_equal_rows_are_merged_without_changing_the_trees(rows, monkeypatch, growth):
    grown, grow = [], histogram_trees.grow
    monkeypatch.setattr(histogram_trees, "grow", lambda data, *args, **kwargs: grown.append(data.count()) or grow(data, *args, **kwargs))
    whole = _fitted(rows, **growth)
    monkeypatch.setattr(histogram_trees, "ROWS_PER_TASK", 599)
    merged = _fitted(rows, **growth)
    assert grown[0] == 600 and grown[1] == rows.distinct().count() < 600
    assert merged.trees.column.tolist() == whole.trees.column.tolist() and merged.trees.cut.tolist() == whole.trees.cut.tolist()
    assert np.allclose(merged.trees.value, whole.trees.value)


def test_bootstrapped_forests_draw_once_for_equal_rows(rows, monkeypatch):
    grown, grow = [], histogram_trees.grow
    monkeypatch.setattr(histogram_trees, "grow", lambda data, *args, **kwargs: grown.append(data.count()) or grow(data, *args, **kwargs))
    monkeypatch.setattr(histogram_trees, "ROWS_DRAWN_SINGLY", 599)
    model = _fitted(rows, trees=25, depth=30, bootstrap=True)
    assert grown == [rows.distinct().count()] and grown[0] < 600
    monkeypatch.undo()
    singly = _fitted(rows, trees=25, depth=30, bootstrap=True)

    def share(fitted):
        return fitted.transform(rows).selectExpr("avg(cast(prediction = label as int))").first()[0]

    assert share(model) == pytest.approx(share(singly), abs=0.03)


@pytest.mark.parametrize("times", [1, 7, 4000])
def test_equal_rows_are_drawn_as_often_together_as_singly(times):
    growth = histogram_trees.Growth(bootstrap=True)
    drawn = histogram_trees._copies(np.arange(400), np.full(400, times), np.arange(50, dtype=np.uint64), growth)
    assert drawn.mean() == pytest.approx(times, rel=0.03) and drawn.var() == pytest.approx(times, rel=0.05)
