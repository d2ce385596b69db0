"""Dashboard metrics over the sales table.

Every metric is one aggregation with map-side partial aggregation. Top-k
reports use Spark's distributed top-k; fixed domains (weekdays, months,
bands) are filled in one pass of conditional counts, so an empty band costs
no join. Counts are of order lines, as on the store dashboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import normalize_gender, profit_flag
from shopmetrics.operators.ranking import top_k, with_position


def revenue_sum(c: str = "totalprice") -> Column:
    """Sum of a money column as decimal(28,2); 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


# English day and month names, in calendar order.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December")

# Order-total bands, closed on the right: (label, lower, upper); None is unbounded.
BASKET_BANDS = (("0-50k", 0, 50000), ("50k-100k", 50000, 100000),
                ("100k-150k", 100000, 150000), ("150k-200k", 150000, 200000),
                ("200k-300k", 200000, 300000), ("300k-500k", 300000, 500000),
                ("500k+", 500000, None))
# Age bands closed on the right.
AGE_BANDS_RIGHT = (("<18", 0, 18), ("18-25", 18, 25), ("26-35", 25, 35), ("36-45", 35, 45),
                   ("46-55", 45, 55), ("56-65", 55, 65), ("65+", 65, 100))
# Age bands closed on the left, for revenue.
AGE_BANDS_REVENUE = (("<25", 0, 25), ("25-35", 25, 35), ("35-45", 35, 45), ("45-55", 45, 55),
                     ("55-65", 55, 65), ("65+", 65, 100))
# Age bands closed on the left, for the gender pyramid.
AGE_BANDS_PYRAMID = (("<18", 0, 18), ("18-25", 18, 25), ("26-35", 25, 35), ("36-45", 35, 45),
                     ("46-55", 45, 55), ("56-65", 55, 65), ("65+", 65, 100))


def in_band(value: Column, lo, hi, closed: str) -> Column:
    """Membership of ``value`` in (lo, hi] (``closed='right'``) or [lo, hi)."""
    if closed == "right":
        cond = value > lo
        return cond if hi is None else cond & (value <= hi)
    cond = value >= lo
    return cond if hi is None else cond & (value < hi)


def _domain_rows(agg: DataFrame, labels: Sequence[str], label_col: str, no_col: str,
                 value_cols: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<value>_<i>`` into one row per domain entry."""
    entries = F.array(*[
        F.struct(F.lit(label).alias(label_col), F.lit(i + 1).alias(no_col),
                 *[F.col(f"{v}_{i}").alias(v) for v in value_cols])
        for i, label in enumerate(labels)])
    return agg.select(F.inline(entries))


def band_counts(df: DataFrame, value: Column, bands, closed: str, label_col: str,
                extra: Column | None = None) -> DataFrame:
    """Rows per band in one pass; every band present, 0 where empty."""
    base = F.lit(True) if extra is None else extra
    agg = df.agg(*[F.count_if(base & F.coalesce(in_band(value, lo, hi, closed), F.lit(False)))
                   .alias(f"line_count_{i}") for i, (_, lo, hi) in enumerate(bands)])
    return _domain_rows(agg, [b[0] for b in bands], label_col, "band_no", ["line_count"])


def overall_stats(sales: DataFrame) -> DataFrame:
    agg = sales.agg(revenue_sum().alias("total_revenue"),
                    F.count_distinct("orderid").alias("total_orders"),
                    F.count_distinct("userid").alias("total_customers"))
    return agg.select(
        "total_revenue", "total_orders", "total_customers",
        F.when(F.col("total_orders") > 0,
               F.col("total_revenue").cast("double") / F.col("total_orders"))
        .otherwise(0.0).alias("avg_order_value"))


def sales_over_time(sales: DataFrame) -> DataFrame:
    g = (sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
         .groupBy("year", "month").agg(revenue_sum().alias("revenue")))
    return g.select(F.format_string("%04d-%02d", "year", "month").alias("period"), "revenue")


def revenue_by(sales: DataFrame, key: str, k: int | None = None) -> DataFrame:
    """Revenue per non-null ``key`` ranked descending, ties by key; top ``k`` if given."""
    g = sales.where(F.col(key).isNotNull()).groupBy(key).agg(revenue_sum().alias("revenue"))
    order = [F.col("revenue").desc(), F.col(key).asc()]
    if k is not None:
        return top_k(g, order, k).select(key, "revenue", "rank")
    # one row per distinct key: rank with a bucketed global order, no single-task sort
    ranked = with_position(g, "revenue", tie_cols=[key], descending=True, out="rank")
    return ranked.select(key, "revenue", F.col("rank").cast("int").alias("rank"))


def revenue_by_region(sales: DataFrame) -> DataFrame:
    return revenue_by(sales, "region")


def revenue_by_city(sales: DataFrame, k: int = 10) -> DataFrame:
    return revenue_by(sales, "city", k)


def revenue_by_town(sales: DataFrame, k: int = 10) -> DataFrame:
    return revenue_by(sales, "town", k)


def revenue_by_district(sales: DataFrame, k: int = 10) -> DataFrame:
    return revenue_by(sales, "district", k)


def branch_performance(sales: DataFrame, k: int = 10) -> DataFrame:
    return revenue_by(sales, "branch_id", k)


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    top = revenue_by(sales, "itemcode", k)
    return top.select("itemcode", F.concat(F.lit("Product "), "itemcode").alias("label"),
                      "revenue", "rank")


def revenue_by_year(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("date_").isNotNull())
            .groupBy(F.year("date_").alias("year")).agg(revenue_sum().alias("revenue")))


def _weekday_no(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(date) + 5) % 7 + 1).cast("int")


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    wd = _weekday_no(F.col("date_"))
    agg = sales.where(F.col("date_").isNotNull()).agg(*[
        F.coalesce(F.sum(F.when(wd == i + 1, F.col("totalprice"))), F.lit(0))
        .cast("decimal(28,2)").alias(f"revenue_{i}") for i in range(7)])
    return _domain_rows(agg, WEEKDAYS, "weekday", "weekday_no", ["revenue"])


def monthly_seasonality(sales: DataFrame) -> DataFrame:
    m = F.month("date_")
    agg = sales.where(F.col("date_").isNotNull()).agg(*[
        F.coalesce(F.sum(F.when(m == i + 1, F.col("totalprice"))), F.lit(0))
        .cast("decimal(28,2)").alias(f"revenue_{i}") for i in range(12)])
    return _domain_rows(agg, MONTHS, "month_name", "month_no", ["revenue"])


def profitability_by_city(sales: DataFrame, alpha: float = 0.7, k: int = 10) -> DataFrame:
    flag = profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    g = (sales.where(F.col("city").isNotNull()).groupBy("city")
         .agg(F.count("*").alias("line_count"), F.avg(flag).alias("profit_rate")))
    busiest = g.orderBy(F.col("line_count").desc(), F.col("city").asc()).limit(k)
    w = Window.orderBy(F.col("profit_rate").desc(), F.col("city").asc())
    return busiest.select("city", "line_count", "profit_rate",
                          F.row_number().over(w).cast("int").alias("rank"))


def profit_analysis(sales: DataFrame, alpha: float = 0.7) -> DataFrame:
    flag = profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    agg = sales.agg(F.count_if(flag == 0).alias("n0"), F.count_if(flag == 1).alias("n1"),
                    F.count("*").alias("n"))
    rows = agg.select(F.inline(F.array(
        F.struct(F.lit(0).alias("is_profit"), F.lit("No Profit").alias("label"),
                 F.col("n0").alias("line_count"), F.col("n").alias("_n")),
        F.struct(F.lit(1).alias("is_profit"), F.lit("Profit").alias("label"),
                 F.col("n1").alias("line_count"), F.col("n").alias("_n")))))
    return rows.where(F.col("line_count") > 0).select(
        "is_profit", "label", "line_count",
        (F.col("line_count") / F.col("_n")).cast("double").alias("share"))


def basket_distribution(sales: DataFrame) -> DataFrame:
    out = band_counts(sales, F.col("totalbasket"), BASKET_BANDS, "right", "band")
    return out.select("band", "band_no", "line_count")


def gender_distribution(sales: DataFrame) -> DataFrame:
    g = F.col("usergender")
    label = F.when(g.isNull(), "Unknown").when(g == "K", "Female").when(g == "E", "Male").otherwise(g)
    counts = sales.groupBy(label.alias("gender")).agg(F.count("*").alias("line_count"))
    w = Window.orderBy(F.col("line_count").desc(), F.col("gender").asc())
    # one row per distinct gender code: a handful of rows
    return counts.select("gender", "line_count", F.row_number().over(w).cast("int").alias("rank"))


def age_distribution(sales: DataFrame) -> DataFrame:
    out = band_counts(sales, F.col("age"), AGE_BANDS_RIGHT, "right", "age_band")
    return out.select("age_band", "band_no", "line_count")


def age_revenue(sales: DataFrame) -> DataFrame:
    age = F.col("age")
    agg = sales.agg(*[
        F.coalesce(F.sum(F.when(in_band(age, lo, hi, "left"), F.col("totalprice"))), F.lit(0))
        .cast("decimal(28,2)").alias(f"revenue_{i}")
        for i, (_, lo, hi) in enumerate(AGE_BANDS_REVENUE)])
    return _domain_rows(agg, [b[0] for b in AGE_BANDS_REVENUE], "age_band", "band_no", ["revenue"])


def age_pyramid(sales: DataFrame) -> DataFrame:
    age, gender = F.col("age"), normalize_gender(F.col("usergender"))
    aggs = []
    for i, (_, lo, hi) in enumerate(AGE_BANDS_PYRAMID):
        inside = F.coalesce(in_band(age, lo, hi, "left"), F.lit(False))
        aggs.append(F.count_if(inside & (gender == "Male")).alias(f"male_{i}"))
        aggs.append(F.count_if(inside & (gender == "Female")).alias(f"female_{i}"))
    return _domain_rows(sales.agg(*aggs), [b[0] for b in AGE_BANDS_PYRAMID],
                        "age_band", "band_no", ["male", "female"])


def customer_revenue(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("userid").isNotNull()).groupBy("userid").agg(revenue_sum().alias("revenue"))


def pareto_curve(sales: DataFrame, k: int = 50) -> DataFrame:
    """Top customers by revenue with the cumulative share of all revenue."""
    cust = customer_revenue(sales)
    total = cust.select(F.sum("revenue")).scalar()
    top = top_k(cust, [F.col("revenue").desc(), F.col("userid").asc()], k)
    running = F.sum("revenue").over(Window.orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    pct = F.when(F.coalesce(total, F.lit(0)) == 0, 0.0).otherwise(
        F.col("_run").cast("double") * 100.0 / total.cast("double"))
    return (top.withColumn("_run", running)
            .select("rank", "userid", "revenue", pct.alias("cumulative_pct")))


def pareto_summary(sales: DataFrame, share: float = 0.2) -> DataFrame:
    """Revenue held by the top fifth of customers, as reported (one extra) and exactly.

    Customers get exact global positions from a bucketed rank, so the two
    top-k sums are plain conditional aggregates with no single-task sort.
    """
    cust = customer_revenue(sales)
    n = cust.select(F.count("*")).scalar()
    k = F.floor(n * F.lit(share)).cast("bigint")
    ranked = with_position(cust, "revenue", tie_cols=["userid"], descending=True, out="pos")
    agg = ranked.agg(
        F.count("*").alias("customers"),
        revenue_sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("pos") <= k + 1, F.col("revenue"))), F.lit(0)).alias("_rep"),
        F.coalesce(F.sum(F.when(F.col("pos") <= k, F.col("revenue"))), F.lit(0)).alias("_exact"))
    total = F.col("total_revenue").cast("double")
    valid = (F.col("customers") > 5) & (total != 0)

    def pct(c: str) -> Column:
        return F.when(valid, F.col(c).cast("double") * 100.0 / total).otherwise(0.0)

    return agg.select("customers", "total_revenue",
                      F.floor(F.col("customers") * F.lit(share)).cast("bigint").alias("top_count"),
                      pct("_rep").alias("reported_share"), pct("_exact").alias("exact_share"))
