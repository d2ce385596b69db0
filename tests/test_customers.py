"""Order and customer features against independent DuckDB statements."""

from __future__ import annotations

import pytest

from oracle import assert_same, data_dir
from shopmetrics.operators import customers_sql as q
from shopmetrics.plans import jobs

CASES = [
    ("order_features", q.ORDER_FEATURES_SQL),
    ("order_dataset", q.ORDER_DATASET_SQL),
    ("rfm_by_lines", q.RFM_BY_LINES_SQL),
    ("rfm_by_orders", q.RFM_BY_ORDERS_SQL),
    ("customer_profit_label", q.CUSTOMER_PROFIT_LABEL_SQL),
    ("recency_churn_label", q.RECENCY_CHURN_LABEL_SQL),
    ("rfm_snapshot", q.RFM_SNAPSHOT_SQL),
    ("future_labels", q.FUTURE_LABELS_SQL),
    ("clv_target", q.CLV_TARGET_SQL),
    ("clv_segments", q.CLV_SEGMENTS_SQL),
    ("churn_risk", q.CHURN_RISK_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def test_order_features_example(spark):
    from decimal import Decimal

    from shopmetrics.operators.customers import order_features

    rows = [(1, 1, Decimal("10"), 1, "100", Decimal("10")), (1, 2, Decimal("15"), 2, "100", Decimal("7.5")),
            (2, 3, Decimal("5"), 1, "101", Decimal("5")), (2, 4, Decimal("5"), 1, "102", Decimal("5")),
            (2, 5, Decimal("5"), 1, "101", Decimal("5"))]
    df = spark.createDataFrame(rows, "orderid long, orderdetailid long, totalprice decimal(18,2), "
                                     "amount long, itemcode string, unitprice decimal(18,2)")
    got = {r.orderid: (float(r.total_revenue), r.total_items, r.unique_items, r.avg_unit_price)
           for r in order_features(df).collect()}
    assert got == {1: (25.0, 3, 1, 8.75), 2: (15.0, 3, 2, 5.0)}


def test_rfm_by_orders_example(spark):
    import datetime as dt
    from decimal import Decimal

    from shopmetrics.operators.customers import rfm_by_orders

    rows = [(1, 10, dt.date(2020, 1, 1), Decimal(100)), (1, 11, dt.date(2020, 1, 5), Decimal(50)),
            (2, 12, dt.date(2020, 2, 1), Decimal(20))]
    df = spark.createDataFrame(rows, "userid long, orderid long, date_ date, totalprice decimal(18,2)")
    got = {r.userid: (r.recency_days, r.frequency, float(r.monetary)) for r in rfm_by_orders(df).collect()}
    assert got == {1: (28, 2, 150.0), 2: (1, 1, 20.0)}
