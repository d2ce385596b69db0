"""Uploaded files applied to stored records, on a handful of rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopmetrics.plans import jobs
from shopmetrics.sources import raw

DAY = dt.datetime(2023, 1, 1)
FILES = {
    (1, "in/details_1.csv"): ["ORDERID;ORDERDETAILID;AMOUNT;UNITPRICE;TOTALPRICE;ITEMID;ITEMCODE",
                              "10;100;2;5,00;10,00;7;A", "10;x;1;1;1;7;A", "12; 103 ;1;4;4,00;7;A"],
    (2, "in/details_2.csv"): ["ORDERDETAILID,ORDERID,TOTALPRICE", "100,10,12.50", ",10,1"],
    (3, "in/orders_1.csv"): ["ORDERID;BRANCH;DATE_;CUSTOMERID", "11;BR2;05/02/2023;2", "13;BR3;x;1"],
    (4, "in/customers_1.csv"): ["USERID;REGION;CITY", "2;North;Yeni"],
    (5, "in/notes_1.csv"): ["ORDERID", "99"],
}


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "order_lines": [(10, 100, "1", "5", "5,00", 7, "A", DAY), (10, 101, "1", "3", "3,00", 8, "B", DAY),
                        (None, 102, "1", "9", "9,00", 8, "B", DAY)],
        "order_headers": [(10, "BR1", "01/02/2023", 1, "Ada", "8,00", DAY), (11, "BR1", "02/02/2023", 1, "Ada", "7,00", DAY)],
        "shoppers": [(1, "ada", "Ada", "1", "K", "1990-01-01", "South", "Eski", "t", "d", "a")],
        "upload_lines": [(i, name, n + 1, line.encode()) for (i, name), lines in FILES.items() for n, line in enumerate(lines)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, raw.SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_orders_after_uploads(spark, folder, tmp_path):
    found = {r.orderid: tuple(r)[1:] for r in jobs.apply_uploads(spark, folder, output=str(tmp_path / "out")).collect()}
    assert found == {
        10: (dt.date(2023, 2, 1), "BR1", 1, Decimal("8.00"), "South", "Eski", 2, Decimal("15.50")),
        11: (dt.date(2023, 2, 5), "BR2", 2, None, "North", "Yeni", 0, Decimal("0.00")),
        12: (None, None, None, None, None, None, 1, Decimal("4.00")),
        13: (None, "BR3", 1, None, "South", "Eski", 0, Decimal("0.00")),
    }
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_rows")).collect()
    assert {(r.file_name, r.line_no) for r in rejected} == {("in/details_1.csv", 3), ("in/details_2.csv", 3)}
    again = jobs.apply_uploads(spark, folder, output=str(tmp_path / "again"))
    assert {r.orderid: tuple(r)[1:] for r in again.collect()} == found


def test_jobs_read_the_replaced_sales_table(spark, folder):
    before = jobs.overall_stats(spark, folder).first()
    jobs.apply_uploads(spark, folder)
    spark.conf.set(jobs.UPLOADS_SETTING, "true")
    try:
        after = jobs.overall_stats(spark, folder).first()
    finally:
        spark.conf.unset(jobs.UPLOADS_SETTING)
    assert before[0] == Decimal("17.00") and after[0] == Decimal("28.50")
    assert jobs.overall_stats(spark, folder).first() == before
