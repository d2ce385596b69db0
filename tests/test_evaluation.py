"""Evaluation jobs against DuckDB statements, plus the curve laws."""

from __future__ import annotations

import pytest

from oracle import assert_same, data_dir
from shopmetrics.operators import evaluation_sql as q
from shopmetrics.plans import jobs

CASES = [
    ("classification_metrics", q.CLASSIFICATION_METRICS_SQL),
    ("classification_report", q.CLASSIFICATION_REPORT_SQL),
    ("confusion_matrix", q.CONFUSION_MATRIX_SQL),
    ("roc_curve", q.ROC_CURVE_SQL),
    ("pr_curve", q.PR_CURVE_SQL),
    ("regression_metrics", q.REGRESSION_METRICS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def test_roc_trapezoid_equals_auc(spark):
    folder = data_dir("sf0.01")
    pts = sorted(jobs.roc_curve(spark, folder).collect(), key=lambda r: r.point_no)
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    auc = jobs.classification_metrics(spark, folder).collect()[0].auc
    assert abs(area - auc) < 1e-9
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


def test_auc_on_made_up_scores(spark):
    from shopmetrics.operators.evaluation import classification_metrics

    rows = [(1, 0.9, 1), (0, 0.9, 1), (1, 0.8, 1), (0, 0.1, 0), (1, 0.1, 0)]
    df = spark.createDataFrame(rows, "label int, score double, prediction int")
    r = classification_metrics(df).collect()[0]
    # pairs: (0.9 vs 0.9) half, (0.9 vs 0.1) win; (0.8 vs 0.9) loss, (0.8 vs 0.1) win;
    # (0.1 vs 0.9) loss, (0.1 vs 0.1) half -> 3 / 6
    assert abs(r.auc - 0.5) < 1e-12
    one_class = spark.createDataFrame([(1, 0.5, 1)], "label int, score double, prediction int")
    assert classification_metrics(one_class).collect()[0].auc is None
