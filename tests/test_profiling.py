"""Profiles and exploratory statistics against independent DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, data_dir
from shopmetrics.operators import profiling, profiling_sql as q
from shopmetrics.operators.sales_sql import over_sales
from shopmetrics.plans import jobs

CASES = [
    ("describe_numeric", q.DESCRIBE_NUMERIC_SQL),
    ("null_profile", q.NULL_PROFILE_SQL),
    ("repair_audit", q.REPAIR_AUDIT_SQL),
    ("duplicate_counts", q.DUPLICATE_COUNTS_SQL),
    ("value_counts", q.VALUE_COUNTS_SQL),
    ("profit_trend", q.PROFIT_TREND_SQL),
    ("profit_rate_by_month", q.PROFIT_RATE_BY_MONTH_SQL),
    ("box_stats", q.BOX_STATS_SQL),
    ("histogram", q.HISTOGRAM_SQL),
    ("density_curve", q.DENSITY_CURVE_SQL),
    ("correlation_matrix", q.CORRELATION_MATRIX_SQL),
    ("approx_top_items", q.APPROX_TOP_ITEMS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def test_approx_describe_within_rank_error(spark):
    folder = data_dir("sf0.01")
    approx = {r.column_name: r for r in jobs.approx_describe_numeric(spark, folder).collect()}
    exact = {r.column_name: r for r in jobs.describe_numeric(spark, folder).collect()}
    con = duck(folder)
    for col, a in approx.items():
        e = exact[col]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        n = e["count"]
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = a[name]
            below = con.execute(over_sales(
                f"SELECT count(*) FILTER (WHERE CAST({col} AS DOUBLE) < {v}), "
                f"count(*) FILTER (WHERE CAST({col} AS DOUBLE) <= {v}) FROM sales")).fetchone()
            target = (n - 1) * p
            assert below[0] - 0.01 * n <= target <= below[1] - 1 + 0.01 * n


def test_approx_distinct_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_distinct_counts(spark, folder).collect()
    con = duck(folder)
    exact = {r[0]: r[1:] for r in con.execute(over_sales(
        "SELECT region, count(*), count(DISTINCT orderid), count(DISTINCT userid), count(DISTINCT itemcode) "
        "FROM sales WHERE region IS NOT NULL GROUP BY region UNION ALL "
        "SELECT NULL, count(*), count(DISTINCT orderid), count(DISTINCT userid), count(DISTINCT itemcode) FROM sales"
    )).fetchall()}
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.region]
        assert r.lines == e[0]
        for est, true in zip((r.orders, r.customers, r.products), e[1:]):
            assert abs(est - true) <= 0.05 * true


def test_repair_audit_writes_one_document(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "audit")
    report = jobs.repair_audit(spark, folder, output=out)
    text = spark.read.text(out).collect()
    assert len(text) == 1 and text[0][0].startswith("[")
    assert report.where(F.col("null_after") < F.col("null_before")).count() == 0


def test_whole_rows_are_compared_without_shuffling_them(spark):
    # Made-up rows: the texts of the first two join to the same whole, and the last one comes twice.
    rows = [(1, 2, "ab", "c"), (1, 2, "a", "bc"), (1, 2, None, "abc"), (1, 2, "", "abc"), (3, 4, "x", "y"), (3, 4, "x", "y")]
    table = spark.createDataFrame(rows, "orderid long, userid long, town string, addresstext string")
    raw = {"order_lines": table.withColumnRenamed("orderid", "orderdetailid"), "order_headers": table, "shoppers": table}
    found = profiling.duplicate_counts(table, raw)
    assert {r.exact_repeats for r in found.collect()} == {1} and found.count() == 5
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("town, addresstext" in line for line in shuffles)
