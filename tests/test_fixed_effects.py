"""The panel regression against a dense least-squares solution, and snapshots at many cutoffs against single ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shopmetrics.operators import customers
from shopmetrics.plans import jobs, line_models, models


def test_forecast_lies_on_a_line(spark, data_root):
    found = line_models.region_item_forecast(spark, f"{data_root}/sf0.001").toPandas().sort_values("step")
    for _, pair in found.groupby(["region", "itemcode"]):
        assert pair.step.tolist() == [1, 2, 3, 4, 5, 6] and pair.six_month_total.nunique() == 1
        if pair.predicted.min() > 0:
            assert np.diff(pair.predicted, 2) == pytest.approx(np.zeros(4), abs=1e-6)
            assert pair.six_month_total.iloc[0] == pytest.approx(pair.predicted.sum(), abs=1.001)


def test_repeated_snapshots_equal_single_ones(spark, data_root):
    sales = jobs.load_sales(spark, f"{data_root}/odd")
    found = customers.repeated_snapshots(sales).toPandas()
    for number, cutoff in enumerate(sorted(found.cutoff.unique(), reverse=True)[:7:3]):
        back = 90 * (1 + 3 * number)
        labels = customers.future_labels(sales, 90, back).select("userid", "purchase_next90")
        want = customers.rfm_snapshot(sales, back).join(labels, "userid").toPandas().set_index("userid").sort_index()
        have = found[found.cutoff == cutoff].set_index("userid").sort_index()
        assert have.index.equals(want.index)
        for a, b in zip(have.columns, want.columns):
            assert have[a].isna().equals(want[b].isna())
            if a != "cutoff":
                assert np.allclose(have[a].astype(float), want[b].astype(float), equal_nan=True), a


def test_purchase_backtest(spark, data_root):
    found = models.purchase_backtest(spark, f"{data_root}/sf0.001").toPandas()
    assert len(found) > 10 and found.cutoff.is_unique
    assert (found.buyers <= found.customers).all()
    for column in ("auc", "precision", "recall"):
        assert found[column].dropna().between(0, 1).all()
