"""Multi-table runs: the exploration report, the dashboard refresh and retraining on upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators import customers, dashboard, profiling
from shopmetrics.plans.jobs import load_sales
from shopmetrics.session import job_dir

# Every dashboard metric table, by the name it is stored under.
DASHBOARD_METRICS = {
    "overall_stats": dashboard.overall_stats, "sales_over_time": dashboard.sales_over_time,
    "revenue_by_region": dashboard.revenue_by_region, "revenue_by_city": dashboard.revenue_by_city,
    "revenue_by_town": dashboard.revenue_by_town, "revenue_by_district": dashboard.revenue_by_district,
    "top_products": dashboard.top_products, "branch_performance": dashboard.branch_performance,
    "revenue_by_year": dashboard.revenue_by_year, "sales_by_weekday": dashboard.sales_by_weekday,
    "monthly_seasonality": dashboard.monthly_seasonality,
    "profitability_by_city": dashboard.profitability_by_city,
    "profit_analysis": dashboard.profit_analysis, "basket_distribution": dashboard.basket_distribution,
    "gender_distribution": dashboard.gender_distribution, "age_distribution": dashboard.age_distribution,
    "age_revenue": dashboard.age_revenue, "age_pyramid": dashboard.age_pyramid,
    "pareto_curve": dashboard.pareto_curve, "pareto_summary": dashboard.pareto_summary,
}


def dashboard_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Recompute every dashboard table from the current sales table and store each one."""
    base = output or job_dir(spark, "dashboard")
    sales = load_sales(spark, data_dir)
    rows = []
    for name, metric in DASHBOARD_METRICS.items():
        path = f"{base}/{name}"
        metric(sales).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "metric string, rows long, path string")


def eda_report(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    """Profit class counts, box summaries and monthly and yearly profit in one long table."""
    sales = load_sales(spark, data_dir)
    classes = dashboard.profit_analysis(sales, alpha).select(
        F.lit("profit_classes").alias("section"), F.col("label").alias("name"),
        F.lit("line_count").alias("measure"), F.col("line_count").cast("double").alias("value"))
    boxes = profiling.box_stats(sales, alpha)
    box_long = boxes.select(
        F.lit("box_stats").alias("section"),
        F.concat_ws("|", "feature", F.col("is_profit").cast("string")).alias("name"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                           for c in ("count", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                     "outliers")])))
    trend = profiling.profit_trend(sales, alpha).select(
        F.concat(F.lit("profit_by_"), "period_type").alias("section"),
        F.col("period").cast("string").alias("name"), F.lit("profit").alias("measure"),
        F.col("profit").alias("value"))
    return classes.unionByName(box_long).unionByName(trend)


def retrain_on_upload(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    """Rebuild sales with all uploaded rows merged in, then retrain the customer profit model.

    Uploaded order lines, order headers and customer records replace stored rows
    of the same key. Keeps the rows it trained on beside its models and returns the
    new model comparison.
    """
    from shopmetrics.plans import learning as L
    from shopmetrics.plans.models import RFM, _doubles
    from shopmetrics.operators import splits
    from shopmetrics.operators.sales import write_sales
    from shopmetrics.session import cut_lineage

    base = job_dir(spark, "retrain_on_upload")
    sales = load_sales(spark, data_dir, uploaded=True)
    write_sales(sales, f"{base}/sales")
    labelled = customers.customer_profit_label(sales, alpha)
    data = _doubles(labelled, RFM).withColumn("label", F.col("is_profit").cast("double")).dropna(subset=RFM)
    data = cut_lineage(L.balanced_weights(splits.random_split(data, "userid", 0.2, L.SEED), "label"))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    n = train.count()
    table, fitted = L.run_comparison(train, test, L.preprocessing(RFM, impute=False), {
        "random_forest": lambda: L.forest(100, L.MAX_DEPTH, "weight"),
        "logistic_regression": lambda: L.logistic(n),
    })
    for name, model in fitted.items():
        model.write().overwrite().save(f"{base}/models/{name}")
    return table
