"""Exact neighbour search against brute force, and model-job laws on small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest


def _brute(train, query, k):
    d = sorted((math.dist(query, x), key) for key, x in train)
    return [key for _, key in d[:k]]


def test_standardizer_uses_population_deviation(spark):
    from shopmetrics.operators.features import ColumnStandardizer

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0), (None, 5.0)], "a double, b double")
    out = ColumnStandardizer(inputCols=["a", "b"], outputCols=["za", "zb"]).fit(df).transform(df).collect()
    vals = [r.za for r in out if r.za is not None]
    assert np.isclose(np.std(vals), 1.0) and all(r.zb == 0.0 for r in out)
    assert sum(r.za is None for r in out) == 1


def test_fill_missing_median_and_mode(spark):
    from shopmetrics.operators.features import FillMissing

    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, None)], "x double, c string")
    out = FillMissing(numericCols=["x"], categoricalCols=["c"]).fit(df).transform(df).collect()
    assert out[-1].x == 2.5 and out[-1].c == "a"
