"""Figures for planning: why revenue changed, how much stock to hold, and what was reported when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import parse_day_first_date, parse_money
from shopmetrics.operators.cleaning import current_version


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Each region's change in revenue from year to year, split into price, quantity and assortment.

    Lines are summed by region, product and year once. Each of these sums then
    counts for its own year and, as the year before, for the next one, so no
    year is joined to another.
    """
    sold = sales.dropna(subset=["region", "itemcode", "date_", "amount", "totalprice"])
    yearly = sold.groupBy("region", "itemcode", F.year("date_").alias("sold_in")).agg(
        F.sum("amount").alias("q"), F.sum("totalprice").alias("r"))
    both = yearly.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))

    def total(column: str, later: int, name: str):
        return F.sum(F.when(F.col("later") == later, F.col(column))).alias(name)

    items = both.groupBy("region", "itemcode", (F.col("sold_in") + F.col("later")).alias("year")).agg(
        total("q", 1, "q0"), total("r", 1, "r0"), total("q", 0, "q1"), total("r", 0, "r1"))
    r0, r1 = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("r0", "r1"))
    comparable = F.coalesce((F.col("q0") > 0) & (F.col("q1") > 0), F.lit(False))
    at_old_prices = r0 * F.col("q1") / F.when(comparable, F.col("q0"))

    def effect(when, value, name: str):
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0.0)).alias(name)

    regions = items.groupBy("region", "year").agg(
        F.sum("r1").cast("decimal(28,2)").alias("revenue"), F.sum("r0").cast("decimal(28,2)").alias("previous_revenue"),
        effect(comparable, r1 - at_old_prices, "price_effect"), effect(comparable, at_old_prices - r0, "quantity_effect"),
        effect(~comparable, r1 - r0, "assortment_effect"))
    return regions.where("revenue is not null and previous_revenue is not null")


def stock_targets(sales: DataFrame, weeks: int = 2, z: float = 1.645, period: int = 52) -> DataFrame:
    """Pieces of each product that a branch should hold to cover ``weeks`` of demand with the certainty behind ``z``.

    Demand is taken from the last ``period`` weeks. Weeks without sales count as
    zero without being listed: mean and deviation follow from the sums of the
    weekly demands and of their squares, which are whole numbers and so exact.
    """
    sold = sales.dropna(subset=["branch_id", "itemcode", "amount", "date_"])
    latest = sold.select(F.max("date_")).scalar()
    weekly = sold.where(F.date_diff(latest, "date_") < 7 * period).groupBy(
        F.upper("branch_id").alias("branch"), "itemcode", F.floor(F.date_diff(latest, "date_") / 7)).agg(
        F.sum("amount").cast("decimal(19,0)").alias("demand"))
    sums = weekly.groupBy("branch", "itemcode").agg(F.sum("demand").alias("s"), F.sum(F.col("demand") * F.col("demand")).alias("s2"))
    mean = F.col("s").cast("double") / period
    deviation = F.sqrt((F.col("s2") * period - F.col("s") * F.col("s")).cast("double")) / period
    return sums.select("branch", "itemcode", mean.alias("weekly_mean"), deviation.alias("weekly_deviation")).withColumn(
        "target", F.greatest(F.ceil(weeks * F.col("weekly_mean") + z * F.col("weekly_deviation") * F.sqrt(F.lit(weeks))), F.lit(0)))


def _monthly_versions(raw: DataFrame, key: str) -> DataFrame:
    """The version of each record at the end of every month that changed it, and the month in which it was replaced."""
    loaded = F.trunc("loaded_at", "month")
    keyed = raw.where(F.col(key).isNotNull()).withColumn("version", F.struct(F.col(key).alias("key"), loaded.alias("since")))
    latest = current_version(keyed, "version", latest="loaded_at")
    by_month = Window.partitionBy(key).orderBy("version.since")
    return latest.select("*", F.col("version.since").alias("since"), F.lead("version.since").over(by_month).alias("until"))


def revenue_restatements(raw_lines: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Revenue of each order month as it stood at the end of every month in which records arrived.

    A line counts from the first month end at which both it and its dated header
    were there in their then current versions, until either is replaced. Each
    such stretch adds its revenue in one month and takes it back in another;
    only these changes, summed by month, meet the list of report months.
    """
    lines = _monthly_versions(raw_lines, "orderdetailid").select(
        "orderid", parse_money("totalprice").alias("price"), F.col("since").alias("a1"), F.col("until").alias("b1"))
    headers = _monthly_versions(raw_headers, "orderid").select(
        "orderid", F.trunc(parse_day_first_date("date_"), "month").alias("order_month"), F.col("since").alias("a2"), F.col("until").alias("b2"))
    stretches = lines.join(headers.where("order_month is not null"), "orderid").select(
        "order_month", "price", F.greatest("a1", "a2").alias("since"), F.least("b1", "b2").alias("until")).where(
        "until is null or since < until")
    changes = stretches.select("order_month", "price", F.inline(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))))
    changes = changes.where("month is not null").groupBy("order_month", "month").agg(
        F.sum("sign").alias("lines"), F.sum(F.col("price") * F.col("sign")).alias("revenue"))

    months = raw_lines.select("loaded_at").unionByName(raw_headers.select("loaded_at")).where("loaded_at is not null").select(
        F.trunc("loaded_at", "month").alias("report_month")).distinct()
    # One row per calendar month, so neither the window nor the broadcast grows with the sales.
    months = months.withColumn("number", F.row_number().over(Window.orderBy("report_month")))
    reports = changes.join(F.broadcast(months), F.col("month") <= F.col("report_month")).groupBy(
        "order_month", "report_month", "number").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue")).where("lines > 0")
    before = Window.partitionBy("order_month").orderBy("number")
    earlier = F.when(F.lag("number").over(before) == F.col("number") - 1, F.lag("revenue").over(before))
    return reports.select("report_month", "order_month", "lines", "revenue",
                          (F.col("revenue") - F.coalesce(earlier, F.lit(0))).cast("decimal(28,2)").alias("change"))
