"""One made-up table per business rule with an edge the test data does not exercise."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopmetrics.operators import customers, dashboard

SALES = ("orderid long, orderdetailid long, userid long, region string, city string, "
         "totalprice decimal(18,2), unitprice decimal(18,2), amount long, date_ date, age int, "
         "usergender string, totalbasket decimal(18,2), itemcode string, branch_id string, itemid long")


def _sales(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(orderid=i, orderdetailid=i, userid=i, region=None, city=None, totalprice=None,
                    unitprice=None, amount=None, date_=None, age=None, usergender=None, totalbasket=None,
                    itemcode=None, branch_id=None, itemid=None)
        base.update(r)
        full.append(tuple(base[c.split()[0]] for c in SALES.split(", ")))
    return spark.createDataFrame(full, SALES)


def test_null_keys_dropped_and_all_null_sums_are_zero(spark):
    df = _sales(spark, [{"region": None, "totalprice": Decimal("5")},
                        {"region": "R", "totalprice": None}, {"region": "R", "totalprice": None}])
    rows = dashboard.revenue_by_region(df).collect()
    assert [(r.region, r.revenue, r.rank) for r in rows] == [("R", Decimal("0.00"), 1)]


def test_top_ten_ties_go_to_the_smaller_name(spark):
    df = _sales(spark, [{"city": f"C{i:02d}", "totalprice": Decimal("10")} for i in range(10, -1, -1)])
    rows = sorted(dashboard.revenue_by_city(df).collect(), key=lambda r: r.rank)
    assert [r.city for r in rows] == [f"C{i:02d}" for i in range(10)]


def test_age_bands_disagree_by_design(spark):
    df = _sales(spark, [{"age": a} for a in (0, 18, 25, 100)])
    right = {r.age_band: r.line_count for r in dashboard.age_distribution(df).collect()}
    assert right["<18"] == 1 and right["18-25"] == 1 and right["65+"] == 1 and sum(right.values()) == 3
    left = {r.age_band: r.male + r.female for r in dashboard.age_pyramid(
        _sales(spark, [{"age": a, "usergender": "K"} for a in (0, 18, 25, 100)])).collect()}
    assert left["<18"] == 1 and left["18-25"] == 1 and left["26-35"] == 1 and sum(left.values()) == 3


def test_pareto_summary_counts_one_extra_customer(spark):
    df = _sales(spark, [{"userid": i, "totalprice": Decimal("10")} for i in range(10)])
    r = dashboard.pareto_summary(df).first()
    assert r.top_count == 2 and r.reported_share == pytest.approx(30.0) and r.exact_share == pytest.approx(20.0)


def test_gender_labels_only_exact_codes(spark):
    df = _sales(spark, [{"usergender": g} for g in ("K", "k", "E", None, "", "Female")])
    got = {r.gender: r.line_count for r in dashboard.gender_distribution(df).collect()}
    assert got == {"Female": 2, "k": 1, "Male": 1, "Unknown": 1, "": 1}


def test_future_window_edges(spark):
    cutoff_plus = dt.date(2021, 1, 1)
    latest = cutoff_plus + dt.timedelta(days=365)
    rows = [{"userid": 1, "orderid": 1, "date_": cutoff_plus, "totalprice": Decimal("1")},
            {"userid": 1, "orderid": 2, "date_": cutoff_plus + dt.timedelta(days=90), "totalprice": Decimal("2")},
            {"userid": 1, "orderid": 3, "date_": cutoff_plus + dt.timedelta(days=91), "totalprice": Decimal("4")},
            {"userid": 2, "orderid": 4, "date_": latest, "totalprice": Decimal("8")}]
    df = _sales(spark, rows)
    snap = {r.userid: r for r in customers.rfm_snapshot(df).collect()}
    assert set(snap) == {1} and snap[1].frequency == 1 and snap[1].monetary == Decimal("1.00")
    fut = customers.future_labels(df).first()
    assert (fut.future_orders, fut.future_revenue, fut.purchase_next90, fut.churn90) == (1, Decimal("2.00"), 1, 0)


def test_sales_by_weekday_always_seven_rows(spark):
    df = _sales(spark, [{"date_": dt.date(2024, 1, 1), "totalprice": Decimal("3")}])
    rows = sorted(dashboard.sales_by_weekday(df).collect(), key=lambda r: r.weekday_no)
    assert [r.weekday for r in rows][:2] == ["Monday", "Tuesday"] and len(rows) == 7
    assert rows[0].revenue == Decimal("3.00") and rows[1].revenue == Decimal("0.00")
