"""Readers for the raw retail tables.

Each raw table has a declared schema: keys are integers, every business
value arrives as text exactly as the shop system exported it. Reading checks
that the required key columns are present and casts to the declared types,
so downstream code never depends on what a file happened to infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("orderid", LongType()), ("orderdetailid", LongType()), ("amount", StringType()),
    ("unitprice", StringType()), ("totalprice", StringType()), ("itemid", LongType()),
    ("itemcode", StringType()), ("loaded_at", TimestampType()))

ORDER_HEADERS = _schema(
    ("orderid", LongType()), ("branch_id", StringType()), ("date_", StringType()),
    ("userid", LongType()), ("namesurname", StringType()), ("totalbasket", StringType()),
    ("loaded_at", TimestampType()))

SHOPPERS = _schema(
    ("userid", LongType()), ("username_", StringType()), ("namesurname", StringType()),
    ("status_", StringType()), ("usergender", StringType()), ("userbirthdate", StringType()),
    ("region", StringType()), ("city", StringType()), ("town", StringType()),
    ("district", StringType()), ("addresstext", StringType()))

UPLOAD_LINES = _schema(
    ("file_id", LongType()), ("file_name", StringType()), ("line_no", IntegerType()),
    ("raw", BinaryType()))

MODEL_REPORTS = _schema(
    ("report_id", LongType()), ("report_name", StringType()), ("written_at", TimestampType()),
    ("body", StringType()))

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "shoppers": SHOPPERS,
    "upload_lines": UPLOAD_LINES,
    "model_reports": MODEL_REPORTS,
}

REQUIRED_KEYS = {
    "order_lines": ("orderdetailid", "orderid", "loaded_at"),
    "order_headers": ("orderid", "userid", "loaded_at"),
    "shoppers": ("userid",),
    "upload_lines": ("file_id", "line_no", "raw"),
    "model_reports": ("report_id", "body"),
}


class MissingColumnError(ValueError):
    """A raw table lacks a column the jobs cannot do without."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table``.

    Column names are matched ignoring case. A missing required key raises
    ``MissingColumnError``; a missing optional column becomes null.
    """
    schema = SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    missing = [k for k in REQUIRED_KEYS[table] if k not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{present[field.name]}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``base_dir`` (``<table>.parquet``) with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, table)), table)


def read_raw_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order lines, order headers and shoppers, each checked and typed as declared."""
    return (read_table(spark, base_dir, "order_lines"),
            read_table(spark, base_dir, "order_headers"),
            read_table(spark, base_dir, "shoppers"))
