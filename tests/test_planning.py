"""Planning figures against DuckDB statements, and the shared copy of the sales against its promise."""

from __future__ import annotations

from collections import Counter

import pytest

from oracle import assert_same, data_dir
from shopmetrics.operators import planning_sql, sharing
from shopmetrics.plans import jobs

CASES = {
    "revenue_bridge": planning_sql.REVENUE_BRIDGE_SQL,
    "revenue_restatements": planning_sql.REVENUE_RESTATEMENTS_SQL,
    "stock_targets": planning_sql.STOCK_TARGETS_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), CASES[name], folder)


def coarsened(customers: dict[int, tuple], k: int) -> dict[int, tuple]:
    """The rule step by step: whoever shares the values that are left with enough others keeps them."""
    found, left = {}, dict(customers)
    for level in (4, 3, 2, 1):
        shown = {u: (*t[:level], *[None] * (4 - level), *t[4:]) for u, t in left.items()}
        sizes = Counter(shown.values())
        found |= {u: (level, *t) for u, t in shown.items() if sizes[t] >= k}
        left = {u: t for u, t in left.items() if u not in found}
    return found | {u: (0, *[None] * 6) for u in left}


@pytest.mark.parametrize("k", [3, 10])
def test_customers_hide_in_groups(spark, data_root, k):
    sales = jobs.load_sales(spark, f"{data_root}/odd")
    code = {**dict.fromkeys(("K", "F", "FEMALE"), "Female"), **dict.fromkeys(("E", "M", "MALE"), "Male")}
    own = {r.userid: (r.region, r.city, r.town, r.district, code.get((r.usergender or "").upper(), "Other"),
                      r.userbirthdate and r.userbirthdate.year // 10 * 10) for r in sales.where("userid is not null").collect()}
    found = {r.userid: tuple(r)[1:] for r in sharing.coarsened_customers(sales, k).collect()}
    assert found == coarsened(own, k)


def test_shared_rows_name_nobody(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    jobs.share_safe_sales(spark, folder, output=str(tmp_path))
    shared, sales = spark.read.parquet(str(tmp_path / "for_sharing")).toPandas(), jobs.load_sales(spark, folder).toPandas()
    assert len(shared) == len(sales) and set(shared.columns).isdisjoint(
        {"namesurname", "username_", "addresstext", "userbirthdate", "age"})
    for column in ("userid", "orderid", "orderdetailid"):
        assert sorted(shared[column].value_counts()) == sorted(sales[column].value_counts())
        assert set(shared[column].dropna().str.len()) == {64}
