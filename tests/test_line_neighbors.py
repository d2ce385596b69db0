"""The nearest-neighbour line classifier against brute force on one-hot encoded rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml import PipelineModel
from shopmetrics.plans import learning, line_models


def test_knn_matches_brute_force_and_survives_saving(spark, tmp_path):
    assert "knn" in line_models.LINE_MODELS
    draw = random.Random(5)
    # Category 3 stands for one that training did not see.
    rows = [(i, *[float(draw.randrange(4)) / 2 for _ in range(4)],
             *[float(3 if i >= 80 and draw.random() < 0.2 else draw.randrange(3)) for _ in range(4)],
             float(draw.random() < 0.5)) for i in range(110)]
    names = ["orderdetailid", *[f"{c}__z" for c in line_models.LINE_NUMERIC],
             *[f"{c}__idx" for c in line_models.LINE_CATEGORICAL], "label"]
    data = spark.createDataFrame(rows, names)
    model = line_models._line_estimator("knn", 80).fit(data.where("orderdetailid < 80"))
    PipelineModel(stages=[model]).write().overwrite().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))

    def encoded(row):
        return [*row[1:5], *[float(code == c) for code in row[5:9] for c in range(3)]]

    expected = {}
    for row in rows[80:]:
        near = sorted(rows[:80], key=lambda t: (sum((a - b) ** 2 for a, b in zip(encoded(row), encoded(t))), t[0]))[:5]
        expected[row[0]] = sum(t[-1] for t in near) / 5
    found = loaded.transform(data.where("orderdetailid >= 80")).withColumn("p", learning.positive_probability()).collect()
    assert {r.orderdetailid: r.p for r in found} == expected
    assert all(r.prediction == (r.p > 0.5) for r in found)
