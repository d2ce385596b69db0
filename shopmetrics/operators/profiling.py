"""Data-quality profiles and exploratory statistics of the sales table.

Wide-to-long reshapes use ``unpivot`` (a narrow projection), so one grouped
aggregation computes a statistic for every column at once. Quantiles are the
exact bucketed ones from ``ranking``; nothing is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import (estimated_profit, parse_day_first_date, parse_money,
                                            parse_quantity, profit_flag, sanitize_text)
from shopmetrics.operators.ranking import exact_quantiles

NUMERIC_COLUMNS = ("amount", "unitprice", "totalprice", "totalbasket", "age", "year", "month")
CORRELATION_COLUMNS = ("amount", "unitprice", "totalprice", "totalbasket", "age", "month")


def long_numeric(sales: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS,
                 keep: Sequence[str] = ()) -> DataFrame:
    """One row per sales row and numeric column: ``column_name, value`` (double)."""
    wide = sales.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(keep), list(columns), "column_name", "value")


def _summary(long: DataFrame, quartiles: DataFrame) -> DataFrame:
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = quartiles.groupBy("column_name").agg(*[
        F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(n)
        for i, n in enumerate(("q25", "q50", "q75"))])
    out = basic.join(q, "column_name", "left")
    return out.select("column_name", "count", "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def describe_numeric(sales: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column."""
    long = long_numeric(sales)
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], group_cols=["column_name"])
    return _summary(long, quart)


def approx_describe_numeric(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``describe_numeric`` but with Greenwald-Khanna quartiles (rank error 1/accuracy)."""
    long = long_numeric(sales)
    approx = long.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"))
    quart = approx.select("column_name", F.posexplode("qs").alias("p_index", "value"))
    return _summary(long, quart)


RAW_TABLES = ("order_lines", "order_headers", "shoppers")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share for every column of the raw tables, worst first."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count("*").alias("_rows"), *[
            F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = agg.unpivot(["_rows"], df.columns, "column_name", "null_count")
        types = F.create_map(*[x for f in df.schema.fields
                               for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            types[F.col("column_name")].alias("data_type"),
            F.col("_rows").alias("row_count"), F.col("null_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.bround(F.col("null_count") * 100.0 / F.col("row_count"), 2)
    out = out.withColumn("null_pct", F.when(F.col("row_count") > 0, pct).otherwise(0.0))
    # one row per raw column: a few dozen rows to rank
    w = Window.orderBy(F.col("null_pct").desc(), "table_name", "column_name")
    return out.select("table_name", "column_name", "data_type", "row_count", "null_count",
                      "null_pct", F.row_number().over(w).cast("int").alias("rank"))


def repaired_expressions(table: str, df: DataFrame) -> dict[str, Column]:
    """The cleaning rule of each raw column, as used by the sales table."""
    rules: dict[str, Column] = {}
    for f in df.schema.fields:
        c = f.name
        if c in ("amount",):
            rules[c] = parse_quantity(c)
        elif c in ("unitprice", "totalprice", "totalbasket"):
            rules[c] = parse_money(c)
        elif c in ("date_", "userbirthdate"):
            rules[c] = parse_day_first_date(c)
        elif f.dataType.simpleString() == "string":
            rules[c] = sanitize_text(c)
        else:
            rules[c] = F.col(c)
    return rules


def repair_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw column: type and null count before and after the cleaning rules."""
    parts = []
    for name, df in tables.items():
        rules = repaired_expressions(name, df)
        typed = df.select(*[rules[c].alias(c) for c in df.columns])
        after_types = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
        agg = df.agg(F.count("*").alias("rows"), *[
            F.count_if(F.col(c).isNull()).alias(f"b_{c}") for c in df.columns], *[
            F.count_if(rules[c].isNull()).alias(f"a_{c}") for c in df.columns])
        entries = F.array(*[F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("type_before"),
            F.lit(after_types[c]).alias("type_after"),
            F.col(f"b_{c}").alias("null_before"), F.col(f"a_{c}").alias("null_after"))
            for c in df.columns])
        parts.append(agg.select(F.lit(name).alias("table_name"), "rows", F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "type_before", "type_after", "rows",
                      F.col("null_before").cast("bigint"), F.col("null_after").cast("bigint"))


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a small report as one JSON array document (one text file)."""
    doc = df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def _row_digest(df: DataFrame) -> Column:
    """A digest of all values of a row, so that wide rows need not be shuffled to be compared."""
    texts = [F.col(c).cast("string") for c in df.columns]
    # The length before each text keeps apart rows whose texts only join to the same whole.
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_counts(sales: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows beyond the first per key value, and exact repeats of whole rows."""
    checks = [("sales", sales, ["orderid", "userid"]), ("order_lines", tables["order_lines"], ["orderdetailid"]),
              ("order_headers", tables["order_headers"], ["orderid"]), ("shoppers", tables["shoppers"], ["userid"])]
    parts = []
    for name, df, keys in checks:
        agg = df.agg(F.count("*").alias("rows"), F.count_distinct(_row_digest(df)).alias("_distinct_rows"),
                     *[F.count_distinct(F.struct(key)).alias(key) for key in keys])
        parts.append(agg.select(F.inline(F.array(*[F.struct(
            F.lit(f"{name}.{key}").alias("checked_key"), "rows", F.col(key).alias("distinct_values"),
            (F.col("rows") - F.col(key)).alias("duplicates"),
            (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats")) for key in keys]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALUE_COUNT_COLUMNS = ("usergender", "region", "month", "status_", "city", "weekday", "year")


def value_counts(sales: DataFrame, include_nulls: bool = False) -> DataFrame:
    """Frequency tables of the explored categorical columns, one row per value."""
    wide = sales.select(
        F.col("usergender").cast("string").alias("usergender"),
        F.col("region").cast("string").alias("region"),
        F.col("month").cast("string").alias("month"),
        F.col("status_").cast("string").alias("status_"),
        F.col("city").cast("string").alias("city"),
        F.date_format("date_", "EEEE").alias("weekday"),
        F.col("year").cast("string").alias("year"))
    long = wide.unpivot([], list(VALUE_COUNT_COLUMNS), "column_name", "value")
    if not include_nulls:
        long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("line_count"))
    per_col = Window.partitionBy("column_name")
    order = Window.partitionBy("column_name").orderBy(
        F.col("line_count").desc(), F.col("value").asc_nulls_last())
    return counts.select(
        "column_name", "value", "line_count",
        (F.col("line_count") / F.sum("line_count").over(per_col)).cast("double").alias("share"),
        F.row_number().over(order).cast("int").alias("rank"))


def profit_trend(sales: DataFrame, alpha: float = 0.7) -> DataFrame:
    """Total estimated profit per month of the year and per year."""
    profit = estimated_profit(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    dated = sales.where(F.col("date_").isNotNull()).select(
        F.month("date_").alias("m"), F.year("date_").alias("y"), profit.alias("p"))
    long = dated.select(F.inline(F.array(
        F.struct(F.lit("month").alias("period_type"), F.col("m").alias("period"), F.col("p").alias("p")),
        F.struct(F.lit("year").alias("period_type"), F.col("y").alias("period"), F.col("p").alias("p")))))
    return long.groupBy("period_type", "period").agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("double").alias("profit"))


def profit_rate_by_month(sales: DataFrame, alpha: float = 0.7) -> DataFrame:
    flag = profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    return (sales.where(F.col("month").isNotNull()).groupBy("month")
            .agg(F.count("*").alias("line_count"), F.avg(flag).cast("double").alias("profit_rate")))


BOX_FEATURES = ("amount", "unitprice", "age")


def box_stats(sales: DataFrame, alpha: float = 0.7) -> DataFrame:
    """Quartiles, whiskers and outlier counts per feature and profit class."""
    flag = profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    long = (long_numeric(sales.withColumn("is_profit", flag), BOX_FEATURES, keep=["is_profit"])
            .withColumnRenamed("column_name", "feature").where(F.col("value").isNotNull()))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], group_cols=["feature", "is_profit"])
    qw = q.groupBy("feature", "is_profit").agg(*[
        F.max(F.when(F.col("p_index") == i, F.col("value"))).alias(n)
        for i, n in enumerate(("q1", "median", "q3"))])
    # the quartile table has one row per feature and class: broadcast it
    joined = long.join(F.broadcast(qw), ["feature", "is_profit"])
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("value")
    agg = joined.groupBy("feature", "is_profit").agg(
        F.count("*").alias("count"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))
    return agg.select("feature", F.col("is_profit").cast("int"), "count", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def histogram(sales: DataFrame, bins: int = 30, alpha: float = 0.7) -> DataFrame:
    """Equal-width age histogram per profit class, every bin listed."""
    flag = profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    rows = sales.where(F.col("age").isNotNull()).select(
        F.col("age").cast("double").alias("age"), flag.alias("is_profit"))
    stats = rows.agg(F.min("age").alias("lo"), F.max("age").alias("hi"))
    lo = stats.select(F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5)
                      .otherwise(F.col("lo"))).scalar()
    hi = stats.select(F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5)
                      .otherwise(F.col("hi"))).scalar()
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("age") - lo) / width) + 1, F.lit(bins)).cast("int")
    counts = rows.groupBy("is_profit", b.alias("bin_no")).agg(F.count("*").alias("line_count"))
    classes = rows.select("is_profit").distinct()
    grid = classes.select("is_profit", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin_no"))
    full = grid.join(counts, ["is_profit", "bin_no"], "left")
    return full.select(
        F.col("is_profit").cast("int"), "bin_no",
        (lo + (F.col("bin_no") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin_no") * width).alias("bin_hi"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"))


def density_curve(sales: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of age on a grid, Scott-style bandwidth s * n^(-1/5).

    Each distinct age value emits its contribution to every grid point and the
    contributions are summed per point, so work spreads over the distinct
    values and partial aggregation keeps the shuffle at one row per point.
    """
    ages = sales.where(F.col("age").isNotNull()).select(F.col("age").cast("double").alias("a"))
    stats = ages.agg(F.count("*").alias("n"), F.stddev_samp("a").alias("s"),
                     F.min("a").alias("lo"), F.max("a").alias("hi"))
    n = stats.select("n").scalar()
    h = stats.select(F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).scalar()
    start = stats.select(F.col("lo") - 3 * F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).scalar()
    stop = stats.select(F.col("hi") + 3 * F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).scalar()
    step = (stop - start) / (points - 1)
    vc = ages.groupBy("a").agg(F.count("*").alias("c"))
    grid = vc.select("a", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point_no"))
    x = start + (F.col("point_no") - 1) * step
    contrib = F.col("c") * F.exp(-F.pow(x - F.col("a"), 2) / (2 * h * h))
    valid = (n >= 2) & (h > 0)
    summed = grid.where(valid).groupBy("point_no").agg(F.sum(contrib).alias("_k"))
    norm = n.cast("double") * h * math.sqrt(2 * math.pi)
    return summed.select(F.col("point_no").cast("int"),
                         (start + (F.col("point_no") - 1) * step).alias("x"),
                         (F.col("_k") / norm).alias("density"))


def correlation_matrix(sales: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation for every ordered column pair, pairwise complete rows."""
    d = sales.select(*[F.col(c).cast("double").alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for a, b in pairs:
        key = f"{a}__{b}"
        aggs += [F.regr_count(F.col(b), F.col(a)).alias(f"n_{key}"),
                 F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy_{key}"),
                 F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx_{key}"),
                 F.regr_syy(F.col(b), F.col(a)).alias(f"syy_{key}")]
    agg = d.agg(*aggs)
    entries = []
    for a, b in pairs:
        key = f"{a}__{b}"
        n, sxy, sxx, syy = (F.col(f"{p}_{key}") for p in ("n", "sxy", "sxx", "syy"))
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        for x, y in {(a, b), (b, a)}:
            entries.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"),
                                    n.cast("bigint").alias("pairs"), corr.alias("corr")))
    return agg.select(F.inline(F.array(*entries)))


def approx_distinct_counts(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per region and overall, with exact line counts."""
    cube = sales.rollup("region").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("orderid", rsd).alias("orders"),
        F.approx_count_distinct("userid", rsd).alias("customers"),
        F.approx_count_distinct("itemcode", rsd).alias("products"),
        F.grouping("region").alias("_total"))
    return (cube.where((F.col("_total") == 1) | F.col("region").isNotNull())
            .select("region", "lines", "orders", "customers", "products"))


def approx_top_items(sales: DataFrame, share: float = 0.005) -> DataFrame:
    """Products on at least ``share`` of the lines that carry a product code.

    Counts are per-partition partial aggregates merged in one shuffle, so the
    estimate is exact (well inside the allowed error) and the shuffle carries
    one row per distinct product per partition.
    """
    rows = sales.where(F.col("itemcode").isNotNull())
    n = rows.select(F.count("*")).scalar()
    counts = rows.groupBy("itemcode").agg(F.count("*").alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(share) * n)
