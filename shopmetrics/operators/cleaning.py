"""Typing and de-duplication of the raw order lines, headers and shoppers.

The shop system re-sends rows: exact repeats, corrections with a later
``loaded_at``, and (for shoppers) second records with no time stamp at all.
Each key keeps one current version: the latest ``loaded_at``, then the
greatest row comparing its columns in table order as text, nulls lowest.

The choice is one aggregate per key: ``max`` of a struct whose fields are the
ordering. Nearly all keys have a single row, so combining them before the
shuffle would sort the whole table for nothing; the raw rows are shuffled as
they are, and a key with many rows is read one by one, not held as a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopmetrics.functions.cleaning import (blank_to_null, parse_day_first_date, parse_money,
                                            parse_quantity, sanitize_text, trim_ws)


def current_version(df: DataFrame, key: str, latest: str | None = None,
                    count_as: str | None = None) -> DataFrame:
    """One row per non-null ``key``: the current version of the raw row.

    ``latest`` names a time column that decides first (latest wins); ties go to
    the greatest row by its columns in table order compared as text, nulls
    lowest, so exact repeats collapse. ``count_as`` adds the number of distinct
    raw rows seen for the key.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    # texts are their own order; only values of other types are carried beside it
    typed = [f.name for f in df.schema if f.name != key and not isinstance(f.dataType, StringType)]
    order = ([F.col(latest).alias("_latest")] if latest else []) + [F.col(c).cast("string").alias(c) for c in others]
    packed = F.struct(*order, F.struct(F.lit(0).alias("_"), *typed).alias("_typed"))
    aggs: list[Column] = [F.max(packed).alias("_best")]
    if count_as:
        # the set of distinct raw rows per key is small; collecting it keeps the
        # whole de-duplication in one shuffle (a distinct count would add a second)
        aggs.append(F.size(F.collect_set(F.struct(*cols))).cast("int").alias(count_as))
    grouped = df.where(F.col(key).isNotNull()).repartition(key).groupBy(key).agg(*aggs)
    out = [F.col(key)] + [F.col(f"_best._typed.{c}" if c in typed else f"_best.{c}").alias(c) for c in others]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)


def clean_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Current typed version of every order line, with its version count."""
    current = current_version(raw_lines, "orderdetailid", latest="loaded_at", count_as="versions")
    return type_order_lines(current)


def type_order_lines(df: DataFrame) -> DataFrame:
    """Apply the order-line typing rules to raw-shaped rows (keeps ``versions`` if present)."""
    cols = [
        F.col("orderdetailid"), F.col("orderid"),
        parse_quantity("amount").alias("amount"),
        parse_money("unitprice").alias("unitprice"),
        parse_money("totalprice").alias("totalprice"),
        F.col("itemid"),
        blank_to_null(trim_ws("itemcode")).alias("itemcode"),
        F.col("loaded_at"),
    ]
    if "versions" in df.columns:
        cols.append(F.col("versions"))
    return df.select(*cols)


def clean_order_headers(raw_headers: DataFrame) -> DataFrame:
    """Current typed version of every order header."""
    current = current_version(raw_headers, "orderid", latest="loaded_at")
    return current.select(
        "orderid",
        sanitize_text("branch_id").alias("branch_id"),
        parse_day_first_date("date_").alias("date_"),
        "userid",
        sanitize_text("namesurname").alias("namesurname"),
        parse_money("totalbasket").alias("totalbasket"),
        "loaded_at",
    )


SHOPPER_TEXT = ("username_", "namesurname", "status_", "usergender", "region", "city",
                "town", "district", "addresstext")


def clean_shoppers(raw_shoppers: DataFrame) -> DataFrame:
    """One sanitised record per customer, with the number of distinct raw records."""
    current = current_version(raw_shoppers, "userid", count_as="records")
    cols: list[Column] = [F.col("userid")]
    for c in raw_shoppers.columns:
        if c == "userid":
            continue
        if c == "userbirthdate":
            cols.append(parse_day_first_date(c).alias(c))
        else:
            cols.append(sanitize_text(c).alias(c))
    return current.select(*cols, "records")


def typed_columns(table: str) -> Sequence[str]:
    """Names of the cleaned columns of a raw table, in output order."""
    return {
        "order_lines": ("orderdetailid", "orderid", "amount", "unitprice", "totalprice",
                        "itemid", "itemcode", "loaded_at", "versions"),
        "order_headers": ("orderid", "branch_id", "date_", "userid", "namesurname",
                          "totalbasket", "loaded_at"),
        "shoppers": ("userid",) + SHOPPER_TEXT[:4] + ("userbirthdate",) + SHOPPER_TEXT[4:]
        + ("records",),
    }[table]
