"""Cleaning, de-duplication and the sales table against DuckDB statements."""

from __future__ import annotations

import pytest
from oracle import assert_same, data_dir
from shopmetrics.functions.cleaning import (parse_day_first_date, parse_money, parse_quantity,
                                            sanitize_text)
from shopmetrics.operators import sales as sales_ops
from shopmetrics.operators import sales_sql as q
from shopmetrics.operators.cleaning import current_version
from shopmetrics.plans import jobs


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", [
    ("clean_order_lines", q.CLEAN_ORDER_LINES_SQL),
    ("clean_order_headers", q.CLEAN_ORDER_HEADERS_SQL),
    ("clean_shoppers", q.CLEAN_SHOPPERS_SQL),
])
def test_clean_tables(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sales_table(spark, scale):
    folder = data_dir(scale)
    assert_same(jobs.load_sales(spark, folder), q.SALES_SQL, folder)
    assert_same(jobs.build_sales(spark, folder), q.SALES_SQL, folder)


def test_build_sales_table_writes_and_reruns(spark):
    folder = data_dir("odd")
    first = jobs.build_sales_table(spark, folder).count()
    again = jobs.build_sales_table(spark, folder)
    assert again.count() == first
    assert again.columns[-3:] == ["year", "month", "age"]


def test_money_rules(spark):
    values = ["1.234,56", "78,9", "1.000", "4,5", "1,234.56", "1 234,5", " 12,50 ", "1d",
              "nan", "", None, "-", "- 12,50", "2,345", "-2,345", "1,0", "2,5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r[0], r[1]) for r in df.select(parse_money("s").cast("string"),
                                           parse_quantity("s")).collect()]
    money = [g[0] for g in got]
    assert money == ["1234.56", "78.90", "1.00", "4.50", "1.23", "1234.50", "12.50", None,
                     None, None, None, None, "-12.50", "2.35", "-2.35", "1.00", "2.50"]
    assert got[15][1] == 1 and got[16][1] is None and got[2][1] == 1


def test_date_rules(spark):
    values = ["2020-01-05", "05/01/2020", "31/02/2020", "5/1/20", "17/5/23", "01/01/70",
              "2020-01-05 13:04:11", "05.01.2020", "", None, "1/1/69"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_day_first_date("s").cast("string")).collect()]
    assert got == ["2020-01-05", "2020-01-05", None, "2020-01-05", "2023-05-17", "1970-01-01",
                   "2020-01-05", None, None, None, "2069-01-01"]


def test_sanitize(spark):
    df = spark.createDataFrame([("abc\n",), ("  def  ",), ('""x""',), ("\x00y",), (None,),
                                ("a\tb\r\nc",)], "s string")
    got = [r[0] for r in df.select(sanitize_text("s")).collect()]
    assert got == ["abc", "def", '"x"', "y", None, "a b  c"]


def test_current_version_prefers_latest_then_greatest_text(spark):
    from shopmetrics.operators.cleaning import current_version

    rows = [(1, "b", 5), (1, "a", 5), (1, "z", 4), (2, None, 1), (2, "x", 1), (3, "10", 1),
            (3, "9", 1), (None, "q", 9)]
    df = spark.createDataFrame(rows, "k long, v string, t long")
    got = {r.k: r.v for r in current_version(df, "k", latest="t").collect()}
    assert got == {1: "b", 2: "x", 3: "9"}


def test_rows_are_shuffled_before_they_are_compared(spark):
    rows = spark.createDataFrame([(1, "b", 9, 1.5), (1, "b", 10, 2.5), (1, None, 99, 3.5), (2, None, None, None), (None, "z", 1, 0.0)],
                                 "id long, name string, size int, price double").repartition(3)
    current = current_version(rows, "id")
    assert sorted(map(tuple, current.collect())) == [(1, "b", 9, 1.5), (2, None, None, None)]  # sizes compare as texts
    below_shuffle = current._jdf.queryExecution().sparkPlan().toString().split("RepartitionByExpression")[-1].split("Exchange", 1)[1]
    assert "Aggregate" not in below_shuffle and "Sort" not in below_shuffle


def test_stored_sales_are_not_sorted_by_year(spark, tmp_path):
    sales = jobs.build_sales(spark, data_dir("odd"))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    seen, before = [], spark.conf.get(setting)

    class Watched:
        sparkSession = spark

        @property
        def write(self):
            seen.append(int(spark.conf.get(setting)))
            return sales.write

    sales_ops.write_sales(Watched(), f"{tmp_path}/sales")
    assert seen[0] > 0 and spark.conf.get(setting) == before
    assert sales_ops.read_sales(spark, f"{tmp_path}/sales").exceptAll(sales).isEmpty()
