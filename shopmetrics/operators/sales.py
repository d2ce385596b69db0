"""The sales table: one typed row per order line with its order and customer.

Everything downstream reads this table. ``build_sales`` is lazy; ``write_sales``
stores it as Parquet partitioned by year so later jobs prune whole years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import estimated_cost, estimated_profit, profit_flag
from shopmetrics.operators.cleaning import clean_order_headers, clean_order_lines, clean_shoppers
from shopmetrics.operators.ranking import quantile_row, with_position

SALES_COLUMNS = (
    "orderid", "orderdetailid", "amount", "unitprice", "totalprice", "itemid", "itemcode",
    "branch_id", "date_", "userid", "namesurname", "totalbasket", "username_", "status_",
    "usergender", "userbirthdate", "region", "city", "town", "district", "addresstext",
    "year", "month", "age")
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def build_sales(raw_lines: DataFrame, raw_headers: DataFrame, raw_shoppers: DataFrame,
                as_of_year: int = 2024) -> DataFrame:
    """Join current order lines to their header and the header's customer.

    Lines without a header (or whose header has no known customer) keep null
    order or customer columns; headers without lines vanish. The name is the
    one typed on the order. ``age`` is ``as_of_year`` minus the birth year.
    """
    return join_sales(clean_order_lines(raw_lines).drop("loaded_at", "versions"),
                      clean_order_headers(raw_headers).drop("loaded_at"),
                      clean_shoppers(raw_shoppers).drop("records"), as_of_year)


def join_sales(lines: DataFrame, headers: DataFrame, shoppers: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """The sales table of typed lines, headers and customers, one row per key each.

    Orders get their customer first, so that the many lines are shuffled for one join only.
    """
    orders = headers.join(shoppers.drop("namesurname"), "userid", "left")
    joined = lines.join(orders, "orderid", "left")
    derived = joined.select(
        "*",
        F.year("date_").alias("year"),
        F.month("date_").alias("month"),
        (F.lit(as_of_year) - F.year("userbirthdate")).cast("int").alias("age"))
    return derived.select(*SALES_COLUMNS)


def write_sales(sales: DataFrame, path: str) -> None:
    """Store the sales table as Parquet partitioned by year, replacing any previous output.

    A task keeps the files of several years open, so the wide rows need no sort by year.
    """
    conf = sales.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "30")
    try:
        (sales.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("year").parquet(path))
    finally:
        conf.set(_OPEN_FILES, before)


def read_sales(spark, path: str) -> DataFrame:
    """Read a stored sales table back in its canonical column order."""
    return spark.read.parquet(path).select(*SALES_COLUMNS)


def add_calendar(sales: DataFrame) -> DataFrame:
    """Year, month, English weekday and month names, and a running month index.

    ``time_index = (year - min_year) * 12 + month`` with the earliest year over
    the whole table, computed once as a scalar subquery.
    """
    min_year = sales.select(F.min(F.year("date_"))).scalar()
    return sales.select(
        "orderdetailid", "date_",
        F.year("date_").alias("year"),
        F.month("date_").alias("month"),
        F.date_format("date_", "EEEE").alias("weekday"),
        F.date_format("date_", "MMMM").alias("month_name"),
        ((F.year("date_") - min_year) * 12 + F.month("date_")).cast("int").alias("time_index"))


def with_profit(sales: DataFrame, alpha: float = 0.7) -> DataFrame:
    """Add ``estimated_cost``, ``profit`` (exact decimals) and the ``is_profit`` flag."""
    return sales.withColumns({
        "estimated_cost": estimated_cost(F.col("unitprice"), F.col("amount"), alpha),
        "profit": estimated_profit(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha),
        "is_profit": profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha),
    })


def add_profit(sales: DataFrame, alpha: float = 0.7) -> DataFrame:
    """Estimated cost, profit and profit flag for every sales line."""
    return with_profit(sales, alpha).select("orderdetailid", "estimated_cost", "profit", "is_profit")


def label_above_median(sales: DataFrame) -> DataFrame:
    """Flag lines whose order total is strictly above the median over all lines."""
    median = quantile_row(sales, "totalbasket", [0.5], ["median"]).scalar()
    return sales.select(
        "orderdetailid", "totalbasket", median.alias("median"),
        F.when(F.col("totalbasket").cast("double") > median, 1).otherwise(0).alias("high_value"))


def _seeded_hash(seed: int, *cols: Column) -> Column:
    """A 64-bit pseudo-random but repeatable key for each row."""
    return F.xxhash64(F.lit(seed), *cols)


def _hash_uniform(seed: int, col: Column) -> Column:
    """A repeatable uniform value in (0, 1) per row, from a seeded hash."""
    bits = F.pmod(_seeded_hash(seed, col), F.lit(1 << 53)).cast("double")
    return (bits + 0.5) / float(1 << 53)


def _hash_normal(seed: int, col: Column) -> Column:
    """A repeatable standard normal value per row (Box-Muller on hashed uniforms)."""
    u1 = _hash_uniform(seed, col)
    u2 = _hash_uniform(seed + 1_000_003, col)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def sample_orders(sales: DataFrame, n: int = 12000, cap: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Seeded sample of whole orders, then a seeded cap on the resulting rows.

    Orders are ranked by a seeded hash of their id (a uniform random order that
    does not depend on partitioning) and the first ``n`` kept; rows are then
    capped the same way. Both cuts are distributed top-k selections.
    """
    orders = (sales.where(F.col("orderid").isNotNull()).select("orderid").distinct()
              .withColumn("_h", _seeded_hash(seed, F.col("orderid"))))
    chosen = orders.orderBy("_h", "orderid").limit(n).select("orderid")
    rows = sales.join(chosen, "orderid", "left_semi")
    # the cap is a distributed rank on a second seeded hash, so no single task
    # ever holds the capped rows
    ranked = with_position(rows.withColumn("_h", _seeded_hash(seed + 1, F.col("orderdetailid"))),
                           "_h", tie_cols=["orderdetailid"], out="_pos")
    capped = ranked.where(F.col("_pos") <= cap)
    return capped.select("orderdetailid", "orderid", "userid", "itemcode", "totalprice", "date_")


def preview_rows(sales: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` rows with the smallest line key."""
    return sales.orderBy("orderdetailid").limit(n).select(
        "orderdetailid", "orderid", "totalprice", "date_", "userid", "city")


def filter_iqr_outliers(sales: DataFrame) -> DataFrame:
    """Keep rows whose order total and line total lie inside the 1.5 x IQR fences."""
    qb = quantile_row(sales, "totalbasket", [0.25, 0.75], ["q1", "q3"])
    qp = quantile_row(sales, "totalprice", [0.25, 0.75], ["q1", "q3"])
    basket, price = (q.select(F.struct("q1", "q3")).scalar() for q in (qb, qp))

    def inside(c: str, q1: Column, q3: Column) -> Column:
        v = F.col(c).cast("double")
        iqr = q3 - q1
        return v.isNotNull() & (v >= q1 - 1.5 * iqr) & (v <= q3 + 1.5 * iqr)

    keep = inside("totalbasket", basket["q1"], basket["q3"]) & inside("totalprice", price["q1"], price["q3"])
    flagged = sales.withColumn("_keep", F.coalesce(keep, F.lit(False)))
    share = flagged.select(
        (F.count_if(~F.col("_keep")) / F.count("*")).cast("double")).scalar()
    return (flagged.where("_keep")
            .select("orderdetailid", "totalbasket", "totalprice", share.alias("removed_share")))


JITTER_COLUMNS = ("amount", "unitprice", "totalprice", "totalbasket")


def resample_with_jitter(sales: DataFrame, n: int = 150000, jitter: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """Draw ``n`` rows with replacement and add Gaussian noise to the measures.

    Every source row gets a dense 1-based position (a distributed global rank
    on a seeded hash); each sample number draws a uniform position from a
    hash, and an equi-join on position fetches the row. Noise has standard
    deviation ``jitter`` times the column's sample deviation; columns without
    negative source values are clipped at 0.
    """
    spark = sales.sparkSession
    src = sales.select("orderdetailid", *JITTER_COLUMNS).withColumn(
        "_h", _seeded_hash(seed, F.col("orderdetailid")))
    src = with_position(src, "_h", tie_cols=["orderdetailid"], out="_pos").drop("_h")
    stats = sales.select(F.count("*").alias("n"), *[
        F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}") for c in JITTER_COLUMNS
    ], *[F.min(F.col(c)).alias(f"min_{c}") for c in JITTER_COLUMNS])
    stats = stats.select(F.struct("*")).scalar()
    draws = (spark.range(1, n + 1).withColumnRenamed("id", "sample_no")
             .withColumn("_pos", (F.pmod(_seeded_hash(seed, F.col("sample_no")), stats["n"]) + 1)))
    picked = draws.join(src, "_pos", "inner")
    cols = [F.col("sample_no"), F.col("orderdetailid")]
    for i, c in enumerate(JITTER_COLUMNS):
        sd = F.coalesce(stats[f"sd_{c}"], F.lit(0.0))
        nonneg = stats[f"min_{c}"] >= 0
        noise = _hash_normal(seed + 17 * (i + 1), F.col("sample_no")) * F.lit(jitter) * sd
        v = F.col(c).cast("double") + noise
        v = F.when(F.col(c).isNull(), None).when(F.coalesce(nonneg, F.lit(False)),
                                                 F.greatest(v, F.lit(0.0))).otherwise(v)
        cols.append(v.alias(c))
    return picked.select(*cols)


