"""Order- and customer-level features: order totals, three RFM variants, the
one-year snapshot with 90-day outcomes, lifetime-value targets and segments.

Global scalars (latest date, medians, quartiles) are lazy scalar subqueries;
quantiles use the bucketed exact algorithm in ``ranking``. Everything else is
one grouped aggregation per output grain, so work is partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import profit_flag
from shopmetrics.operators.dashboard import revenue_sum
from shopmetrics.operators.ranking import quantile_row

# Value-segment labels, lowest to highest, as the marketing reports name them.
SEGMENT_LABELS = ("Thấp", "Trung bình", "Cao", "Rất cao")
# Churn-risk labels for high risk and stable customers.
HIGH_RISK_LABEL = "Nguy cơ cao"
STABLE_LABEL = "Ổn định"


def order_features(sales: DataFrame) -> DataFrame:
    """Revenue, quantity, distinct products and mean unit price per order."""
    return (sales.where(F.col("orderid").isNotNull()).groupBy("orderid").agg(
        revenue_sum().alias("total_revenue"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total_items"),
        F.count_distinct("itemcode").alias("unique_items"),
        F.avg(F.col("unitprice").cast("double")).alias("avg_unit_price")))


def _first_by_line(c: str) -> Column:
    """Value of ``c`` on the order's smallest line key among rows where it is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("orderdetailid")))


def sorted_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """Zero-based code of each value of ``col`` in ascending binary order.

    Nulls are first replaced by the text 'nan'. Returns the distinct values
    with their codes (one row per distinct value, a small table).
    """
    vals = df.select(F.coalesce(F.col(col).cast("string"), F.lit("nan")).alias(col)).distinct()
    # one row per distinct category; the window sorts only those few values
    return vals.withColumn(out, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def encode_sorted(df: DataFrame, col: str, out: str, codes: DataFrame | None = None) -> DataFrame:
    table = codes if codes is not None else sorted_codes(df, col, out)
    key = F.coalesce(F.col(col).cast("string"), F.lit("nan"))
    return (df.withColumn("_enc_key", key)
            .join(F.broadcast(table.withColumnRenamed(col, "_enc_key")), "_enc_key", "left")
            .drop("_enc_key"))


def order_dataset(sales: DataFrame) -> DataFrame:
    """Order totals with customer attributes, encoded categories and the revenue label."""
    base = (sales.where(F.col("orderid").isNotNull()).groupBy("orderid").agg(
        revenue_sum().alias("total_revenue"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total_items"),
        F.count_distinct("itemcode").alias("unique_items"),
        F.avg(F.col("unitprice").cast("double")).alias("avg_unit_price"),
        *[_first_by_line(c).alias(c) for c in
          ("userid", "totalbasket", "month", "age", "usergender", "region")]))
    median = quantile_row(base, "total_revenue", [0.5], ["m"]).scalar()
    labelled = base.withColumn(
        "profitable", F.when(F.col("total_revenue").cast("double") > median, 1).otherwise(0))
    labelled = encode_sorted(labelled, "usergender", "gender_code")
    labelled = encode_sorted(labelled, "region", "region_code")
    return labelled.select(
        "orderid", "total_revenue", "total_items", "unique_items", "avg_unit_price", "userid",
        "totalbasket", "month", "age", "usergender", "region", "profitable", "gender_code",
        "region_code")


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")


def rfm_by_lines(sales: DataFrame) -> DataFrame:
    """Recency from the latest sale, frequency in lines, monetary value per customer."""
    as_of = sales.select(F.max("date_")).scalar()
    g = sales.where(F.col("userid").isNotNull()).groupBy("userid").agg(
        F.max("date_").alias("_last"),
        F.count("orderid").alias("frequency"),
        revenue_sum().alias("monetary"))
    return g.select("userid", _days(as_of, F.col("_last")).alias("recency_days"),
                    "frequency", "monetary")


def rfm_by_orders(sales: DataFrame) -> DataFrame:
    """Recency from the day after the latest sale, frequency in distinct orders."""
    as_of = sales.select(F.date_add(F.max("date_"), 1)).scalar()
    g = sales.where(F.col("userid").isNotNull()).groupBy("userid").agg(
        F.max("date_").alias("_last"),
        F.count_distinct("orderid").alias("frequency"),
        revenue_sum().alias("monetary"))
    return g.select("userid", _days(as_of, F.col("_last")).alias("recency_days"),
                    "frequency", "monetary")


def customer_profit_label(sales: DataFrame, alpha: float = 0.7) -> DataFrame:
    """rfm_by_lines plus whether the customer ever bought a profitable line."""
    as_of = sales.select(F.max("date_")).scalar()
    flag = profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    g = sales.where(F.col("userid").isNotNull()).groupBy("userid").agg(
        F.max("date_").alias("_last"),
        F.count("orderid").alias("frequency"),
        revenue_sum().alias("monetary"),
        F.max(flag).cast("int").alias("is_profit"))
    return g.select("userid", _days(as_of, F.col("_last")).alias("recency_days"),
                    "frequency", "monetary", "is_profit")


def recency_churn_label(sales: DataFrame, days: int = 180) -> DataFrame:
    rfm = rfm_by_orders(sales)
    return rfm.withColumn("churn", F.when(F.col("recency_days") > days, 1).otherwise(0))


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("date_").isNotNull() & F.col("userid").isNotNull())


def snapshot_cutoff(sales: DataFrame, days_back: int = 365) -> Column:
    """The latest order date minus ``days_back`` days, as a scalar subquery."""
    return _dated(sales).select(F.date_sub(F.max("date_"), days_back)).scalar()


def rfm_snapshot(sales: DataFrame, days_back: int = 365) -> DataFrame:
    """Customer features from the sales on or before the snapshot cutoff."""
    cutoff = snapshot_cutoff(sales, days_back)
    past = _dated(sales).where(F.col("date_") <= cutoff)
    g = past.groupBy("userid").agg(
        F.max("date_").alias("_last"),
        F.count_distinct("orderid").alias("frequency"),
        revenue_sum().alias("monetary"),
        F.avg(F.col("totalprice").cast("double")).alias("avg_basket_size"),
        F.count_distinct("itemid").alias("num_items"))
    return g.select("userid", cutoff.alias("cutoff"),
                    _days(cutoff, F.col("_last")).alias("recency_days"),
                    "frequency", "monetary", "avg_basket_size", "num_items")


def future_labels(sales: DataFrame, horizon: int = 90, days_back: int = 365) -> DataFrame:
    """Orders and revenue of each snapshot customer in the ``horizon`` days after the cutoff."""
    snap = rfm_snapshot(sales, days_back).select("userid", "cutoff")
    cutoff = snapshot_cutoff(sales, days_back)
    ahead = _dated(sales).where((F.col("date_") > cutoff)
                                & (F.col("date_") <= F.date_add(cutoff, horizon)))
    fut = ahead.groupBy("userid").agg(F.count_distinct("orderid").alias("future_orders"),
                                      revenue_sum().alias("future_revenue"))
    joined = snap.join(fut, "userid", "left")
    orders = F.coalesce(F.col("future_orders"), F.lit(0)).cast("bigint")
    purchase = F.when(orders > 0, 1).otherwise(0)
    return joined.select(
        "userid", orders.alias("future_orders"),
        F.coalesce(F.col("future_revenue"), F.lit(0)).cast("decimal(28,2)").alias("future_revenue"),
        purchase.alias("purchase_next90"), (1 - purchase).alias("churn90"))


def repeated_snapshots(sales: DataFrame, step: int = 90) -> DataFrame:
    """Customer features and the next purchase at cutoffs ``step`` days apart, counted back from the latest sale.

    Sales are summed once by customer and stretch of ``step`` days. What was known
    at a cutoff is the running total of the stretches before it, so each sale is
    read once, not once for every cutoff. A product counts from its first purchase.
    """
    dated = _dated(sales)
    latest = dated.select(F.max("date_")).scalar()
    dated = dated.withColumn("back", F.floor(F.date_diff(latest, "date_") / step).cast("int"))
    stretches = dated.groupBy("userid", "back").agg(
        F.max("date_").alias("last"), F.count_distinct("orderid").alias("orders"), F.sum("totalprice").alias("revenue"),
        F.count("totalprice").alias("priced"))
    items = dated.where("itemid is not null").groupBy("userid", "itemid").agg(F.max("back").alias("back")).groupBy(
        "userid", "back").agg(F.count("*").alias("items"))
    grid = dated.groupBy("userid").agg(F.max("back").alias("first")).where("first > 0").select(
        "userid", F.explode(F.sequence(F.lit(0), "first")).alias("back"))
    rows = grid.join(stretches, ["userid", "back"], "left").join(items, ["userid", "back"], "left")
    time = Window.partitionBy("userid").orderBy(F.desc("back"))
    known = time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cutoff = F.date_sub(latest, F.col("back") * step)
    revenue = F.coalesce(F.sum("revenue").over(known), F.lit(0)).cast("decimal(28,2)")
    return rows.select(
        "userid", cutoff.alias("cutoff"), F.date_diff(cutoff, F.max("last").over(known)).alias("recency_days"),
        F.sum("orders").over(known).alias("frequency"), revenue.alias("monetary"),
        F.try_divide(revenue.cast("double"), F.sum("priced").over(known)).alias("avg_basket_size"),
        F.coalesce(F.sum("items").over(known), F.lit(0)).alias("num_items"),
        (F.coalesce(F.lead("orders").over(time), F.lit(0)) > 0).cast("int").alias("purchase_next"), "back").where("back > 0").drop("back")


def clv_target(sales: DataFrame, pct: float = 0.99) -> DataFrame:
    """Future revenue clipped to [0, p99] and its log1p, with the adjusted frequency."""
    labels = future_labels(sales)
    snap = rfm_snapshot(sales).select("userid", "frequency")
    p99 = quantile_row(labels, "future_revenue", [pct], ["p"]).scalar()
    clv = F.least(F.greatest(F.col("future_revenue").cast("double"), F.lit(0.0)), p99)
    return (labels.join(snap, "userid", "left")
            .select("userid", clv.alias("clv"), F.log1p(clv).alias("log_clv"),
                    F.when(F.col("frequency") == 0, F.lit(1)).otherwise(F.col("frequency"))
                    .cast("bigint").alias("frequency_adj")))


def clv_segments(sales: DataFrame) -> DataFrame:
    """Four value segments at the exact quartiles of frequency x mean line value."""
    snap = rfm_snapshot(sales).withColumn(
        "clv_estimated", F.col("frequency") * F.col("avg_basket_size"))
    q = quantile_row(snap, "clv_estimated", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    q25, q50, q75 = (q.select(c).scalar() for c in ("q25", "q50", "q75"))
    v = F.col("clv_estimated")
    def pick(values):
        return (F.when(v.isNull(), F.lit(None)).when(v <= q25, values[0]).when(v <= q50, values[1])
                .when(v <= q75, values[2]).otherwise(values[3]))

    no = pick([F.lit(i) for i in (1, 2, 3, 4)])
    label = pick([F.lit(s) for s in SEGMENT_LABELS])
    return snap.select("userid", "clv_estimated", label.alias("segment"),
                       no.cast("int").alias("segment_no"))


def churn_risk(sales: DataFrame) -> DataFrame:
    """High churn risk when recency is at or above its exact 75th percentile."""
    snap = rfm_snapshot(sales)
    threshold = quantile_row(snap, "recency_days", [0.75], ["t"]).scalar()
    high = F.when(F.col("recency_days") >= threshold, 1).otherwise(0)
    return snap.select("userid", "recency_days", threshold.alias("threshold"),
                       high.alias("high_risk"),
                       F.when(high == 1, HIGH_RISK_LABEL).otherwise(STABLE_LABEL).alias("churn_risk"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in every later month, and for how much.

    Rows are summed by customer and month first, so a customer has as many rows
    as months at most. Months without purchases are listed with zeros.
    """
    months = sales.where("date_ is not null and userid is not null").groupBy(
        "userid", F.trunc("date_", "month").alias("month")).agg(F.sum("totalprice").alias("revenue"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("userid")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    seen = months.groupBy("cohort_month", since).agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    last = months.select(F.max("month")).scalar()
    cohorts = seen.where("months_since = 0").select("cohort_month", F.col("active").alias("cohort_size"), F.explode(F.sequence(
        F.lit(0), F.months_between(last, "cohort_month").cast("int"))).alias("months_since"))
    active = F.coalesce("active", F.lit(0))
    return cohorts.join(seen, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", active.alias("active"), (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
