"""Stored records that a data steward should look at: unreadable values, broken references and wrong totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import parse_day_first_date, parse_money, parse_quantity
from shopmetrics.operators.cleaning import current_version


def _found(column: str, fault: str, when: Column) -> Column:
    """The fault as a struct, or null where the record is right."""
    return F.when(when, F.struct(F.lit(fault).alias("fault"), F.lit(column).alias("column_name"),
                                 F.col(column).cast("string").alias("raw_value")))


def _unreadable(column: str, parse) -> Column:
    return _found(column, "unreadable", F.col(column).isNotNull() & parse(column).isNull())


def _listed(rows: DataFrame, table: str, key: str, *faults: Column) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("record_key"),
                       F.inline(F.filter(F.array(*faults), lambda fault: fault.isNotNull())))


def find_faulty_records(lines: DataFrame, headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per fault of the current version of every raw order line, order header and customer record.

    Lines are summed by order before they meet the headers. A record may have
    several faults; repeated raw rows change nothing.
    """
    lines = current_version(lines, "orderdetailid", latest="loaded_at")
    headers = current_version(headers, "orderid", latest="loaded_at")
    shoppers = current_version(shoppers, "userid")
    orders = headers.select("orderid", F.lit(True).alias("has_header"))
    sums = lines.groupBy("orderid").agg(F.coalesce(F.sum(parse_money("totalprice")), F.lit(0)).alias("lines_total"))
    known = shoppers.select("userid", F.lit(True).alias("has_customer"))
    total = parse_money("totalbasket")
    return _listed(
        lines.join(orders, "orderid", "left"), "order_lines", "orderdetailid",
        _unreadable("amount", parse_quantity), _unreadable("unitprice", parse_money), _unreadable("totalprice", parse_money),
        _found("orderid", "no header", F.col("has_header").isNull())).unionByName(_listed(
            headers.join(sums, "orderid", "left").join(known, "userid", "left"), "order_headers", "orderid",
            _unreadable("totalbasket", parse_money), _unreadable("date_", parse_day_first_date),
            _found("userid", "no customer", F.col("has_customer").isNull()),
            _found("orderid", "no lines", F.col("lines_total").isNull()),
            _found("totalbasket", "total differs", total != F.col("lines_total")))).unionByName(_listed(
                shoppers, "shoppers", "userid", _unreadable("userbirthdate", parse_day_first_date)))
