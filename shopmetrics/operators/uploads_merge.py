"""Merging rows from uploaded files into the typed tables of order lines, order headers and shoppers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import (blank_to_null, parse_day_first_date, parse_money, parse_quantity,
                                            sanitize_text, trim_ws)
from shopmetrics.operators.cleaning import SHOPPER_TEXT, clean_order_headers, clean_order_lines, clean_shoppers
from shopmetrics.operators.dashboard import revenue_sum
from shopmetrics.sources.uploads import KNOWN_HEADERS

# The column that names a record in each kind of uploaded file.
UPLOAD_KEYS = {"details": "ORDERDETAILID", "orders": "ORDERID", "customers": "USERID"}

LINE_COLUMNS = ("orderdetailid", "orderid", "amount", "unitprice", "totalprice", "itemid", "itemcode")


def _files_of_kind(names: DataFrame, kind: str) -> DataFrame:
    base = F.element_at(F.split("file_name", "/", -1), -1)
    return names.where(base.startswith(f"{kind}_")).select("file_id")


def _wide_rows(parsed: DataFrame, names: DataFrame, kind: str) -> DataFrame:
    """Rows of the files of one kind with that kind's columns as text; absent columns are null."""
    wanted = KNOWN_HEADERS[kind]
    rows = parsed.join(_files_of_kind(names, kind), "file_id", "left_semi")
    return (rows.where(F.col("column_name").isin(*wanted))
            .groupBy("file_id", "line_no").pivot("column_name", wanted).agg(F.first("value")))


def _key(c: str) -> Column:
    return trim_ws(F.col(c)).try_cast("bigint")


def uploaded_lines(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Typed order lines from the parsed detail files, one per (file, line)."""
    typed = _wide_rows(parsed, names, "details").select(
        "file_id", "line_no",
        _key("ORDERDETAILID").alias("orderdetailid"), _key("ORDERID").alias("orderid"),
        parse_quantity("AMOUNT").alias("amount"), parse_money("UNITPRICE").alias("unitprice"),
        parse_money("TOTALPRICE").alias("totalprice"), _key("ITEMID").alias("itemid"),
        blank_to_null(trim_ws("ITEMCODE")).alias("itemcode"))
    return typed.where(F.col("orderdetailid").isNotNull())


def uploaded_headers(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Typed order headers from the parsed order files, one per (file, line)."""
    typed = _wide_rows(parsed, names, "orders").select(
        "file_id", "line_no", _key("ORDERID").alias("orderid"), sanitize_text("BRANCH_ID").alias("branch_id"),
        parse_day_first_date("DATE_").alias("date_"), _key("USERID").alias("userid"),
        sanitize_text("NAMESURNAME").alias("namesurname"), parse_money("TOTALBASKET").alias("totalbasket"))
    return typed.where(F.col("orderid").isNotNull())


def uploaded_shoppers(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Typed customer records from the parsed customer files, one per (file, line)."""
    typed = _wide_rows(parsed, names, "customers").select(
        "file_id", "line_no", _key("USERID").alias("userid"),
        parse_day_first_date("USERBIRTHDATE").alias("userbirthdate"),
        *[sanitize_text(c.upper()).alias(c) for c in SHOPPER_TEXT])
    return typed.where(F.col("userid").isNotNull())


def merge_rows(stored: DataFrame, uploaded: DataFrame, key: str) -> DataFrame:
    """Stored rows replaced by uploaded rows of the same key (latest file and line win), with their source."""
    columns = [c for c in uploaded.columns if c not in ("file_id", "line_no", key)]
    latest = uploaded.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct("file_id", "line_no")).alias("u"))
    uploads = latest.select(key, *[F.col(f"u.{c}").alias(c) for c in columns], F.lit("upload").alias("source"))
    table = stored.select(key, *columns, F.lit("table").alias("source"))
    kept = table.join(uploads.select(key), key, "left_anti")
    return kept.unionByName(uploads)


def merge_lines(stored: DataFrame, parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Stored current lines overridden by uploads of the same key."""
    return merge_rows(stored, uploaded_lines(parsed, names), "orderdetailid").select(*LINE_COLUMNS, "source")


def unparsed_files(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Detail files that yielded no line with a readable line key."""
    with_rows = parsed.where((F.col("column_name") == "ORDERDETAILID")
                             & trim_ws(F.col("value")).try_cast("bigint").isNotNull()).select("file_id").distinct()
    return (_files_of_kind(names, "details").join(with_rows, "file_id", "left_anti")
            .join(names, "file_id").select("file_id", "file_name"))


def rejected_rows(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Uploaded rows that name no record: their key is missing or no whole number."""
    keys = F.create_map(*[F.lit(x) for pair in UPLOAD_KEYS.items() for x in pair])
    kind = F.split(F.element_at(F.split("file_name", "/", -1), -1), "_", 2)[0]
    files = names.select("file_id", "file_name", keys[kind].alias("key")).where("key is not null")
    key = F.max(F.when(F.col("column_name") == F.col("key"), F.col("value")))
    rows = parsed.join(files, "file_id").groupBy("file_id", "line_no", "file_name", "key").agg(key.alias("value"))
    return rows.where(_key("value").isNull())


def updated_tables(raw: dict[str, DataFrame], parsed: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed order lines, order headers and customers after all uploads.

    An uploaded row replaces the whole stored row of its key. The outcome depends
    only on the stored rows and the files, so applying the same files to it
    again changes nothing.
    """
    lines = merge_lines(clean_order_lines(raw["order_lines"]), parsed, names)
    headers = merge_rows(clean_order_headers(raw["order_headers"]), uploaded_headers(parsed, names), "orderid")
    shoppers = merge_rows(clean_shoppers(raw["shoppers"]), uploaded_shoppers(parsed, names), "userid")
    return lines.drop("source"), headers.drop("source"), shoppers.drop("source")


def orders_as_they_stand(lines: DataFrame, headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One row per order that has a header or a line, with its customer's residence and what its lines add up to."""
    sums = lines.where("orderid is not null").groupBy("orderid").agg(F.count("*").alias("lines"), revenue_sum().alias("revenue"))
    orders = headers.select("orderid", "date_", "branch_id", "userid", "totalbasket").join(sums, "orderid", "full")
    return orders.join(shoppers.select("userid", "region", "city"), "userid", "left").select(
        "orderid", "date_", "branch_id", "userid", "totalbasket", "region", "city", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
