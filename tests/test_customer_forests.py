"""Customer forests grow from few merged rows, however many customers there are."""

from __future__ import annotations

import pytest

from shopmetrics.operators import histogram_trees
from shopmetrics.plans import learning, models


@pytest.mark.parametrize("numbers", [["frequency", "monetary"], learning.RFM, models.SNAPSHOT], ids=["recency", "profit", "churn"])
def test_forest_work_follows_distinct_customers(spark, monkeypatch, numbers):
    grown, grow = [], histogram_trees.grow
    monkeypatch.setattr(histogram_trees, "grow", lambda data, *args, **kwargs: grown.append(data.count()) or grow(data, *args, **kwargs))
    monkeypatch.setattr(histogram_trees, "ROWS_DRAWN_SINGLY", 100)
    data = spark.range(400).selectExpr(*[f"cast(id % 20 as double) as {c}__z" for c in numbers], "cast(id % 20 > 11 as double) as label",
                                       "1.5 as weight")
    model = learning.forest(9, learning.MAX_DEPTH, "weight", numbers).fit(data)
    assert grown == [20]
    assert model.transform(data).where("prediction != label").count() == 0
