"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw Parquet tables it needs from ``data_dir``, builds the
sales table (or another cleaned table) lazily, and returns the result as a
DataFrame. Jobs that must leave files behind write them under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators import (baskets as basket_ops, cleaning, customers, dashboard, evaluation,
                                   faults, features, planning, profiling, sales as sales_ops, sharing, splits, timeseries,
                                   uploads_merge)
from shopmetrics.session import cut_lineage, job_dir
from shopmetrics.sources import export, reports, uploads
from shopmetrics.sources.raw import read_raw_tables, read_table, table_path


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw retail tables by name, typed as declared."""
    return {t: read_table(spark, data_dir, t) for t in profiling.RAW_TABLES}


# Session setting that says whether jobs read the sales table with all uploads applied ("true") or without them.
UPLOADS_SETTING = "shopmetrics.sales.uploads"


def with_uploads(spark: SparkSession) -> bool:
    return spark.conf.get(UPLOADS_SETTING, "false").lower() == "true"


def build_sales(spark: SparkSession, data_dir: str, as_of_year: int = 2024, uploaded: bool | None = None) -> DataFrame:
    """The sales table built lazily from the raw tables in ``data_dir``, and from the uploads if asked for."""
    if with_uploads(spark) if uploaded is None else uploaded:
        return sales_ops.join_sales(*_updated_tables(spark, data_dir), as_of_year)
    lines, headers, shoppers = read_raw_tables(spark, data_dir)
    return sales_ops.build_sales(lines, headers, shoppers, as_of_year)


def _parsed_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fields of all uploaded rows, and the name of each file."""
    raw = read_table(spark, data_dir, "upload_lines")
    return cut_lineage(uploads.parse_upload_files(raw)), raw.select("file_id", "file_name").distinct()


def _updated_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return uploads_merge.updated_tables(raw_tables(spark, data_dir), *_parsed_uploads(spark, data_dir))


def _raw_fingerprint(spark: SparkSession, data_dir: str, uploaded: bool | None = None) -> str:
    """A digest of the paths, sizes and modification times of the files behind the sales table (a file listing)."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    parts = []
    uploaded = with_uploads(spark) if uploaded is None else uploaded
    for t in [*profiling.RAW_TABLES, *(["upload_lines"] if uploaded else [])]:
        root = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t))
        fs = root.getFileSystem(conf)
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def job_dir_for(spark: SparkSession, data_dir: str, name: str) -> str:
    """A job's output folder for the present version of the raw files in ``data_dir``."""
    return job_dir(spark, f"{name}/{_raw_fingerprint(spark, data_dir)}")


def _sales_store(spark: SparkSession, data_dir: str, as_of_year: int, uploaded: bool | None = None) -> str:
    return job_dir(spark, f"sales_store/{_raw_fingerprint(spark, data_dir, uploaded)}-{as_of_year}")


# Part of the path of stored results; raise it when a change of code changes results.
RESULTS_VERSION = 6


def stored_result(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A job result stored once per version of the raw files and read back afterwards.

    ``build`` returns the DataFrame to store; jobs that consume another job's
    output (a report of a model comparison, a ranking of scores) reuse the
    stored copy instead of training again.
    """
    path = job_dir(spark, f"results/v{RESULTS_VERSION}/{name}/{_raw_fingerprint(spark, data_dir)}")
    try:
        spark.read.text(f"{path}/_SUCCESS").count()
    except AnalysisException:
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_sales(spark: SparkSession, data_dir: str, as_of_year: int = 2024,
               reuse: bool = True, uploaded: bool | None = None) -> DataFrame:
    """The sales table for the raw tables in ``data_dir``, with or without uploads (by default as the session says).

    The table is built once per version of the raw files and stored as Parquet
    (partitioned by year) in the shared folder; later jobs read the stored
    copy, which also cuts the lineage of the cleaning and joins. With
    ``reuse=False`` the lazily built table is returned instead.
    """
    if not reuse:
        return build_sales(spark, data_dir, as_of_year, uploaded)
    path = _sales_store(spark, data_dir, as_of_year, uploaded)
    try:
        spark.read.text(f"{path}/_SUCCESS").count()
    except AnalysisException:
        sales_ops.write_sales(build_sales(spark, data_dir, as_of_year, uploaded), path)
    return sales_ops.read_sales(spark, path)


# -- cleaning and the sales table -------------------------------------------------------------

def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_lines(read_table(spark, data_dir, "order_lines"))


def clean_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_headers(read_table(spark, data_dir, "order_headers"))


def clean_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_shoppers(read_table(spark, data_dir, "shoppers"))


def find_faulty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return faults.find_faulty_records(*(read_table(spark, data_dir, t) for t in ("order_lines", "order_headers", "shoppers")))


def build_sales_table(spark: SparkSession, data_dir: str, as_of_year: int = 2024,
                      output: str | None = None) -> DataFrame:
    """Build the sales table, store it partitioned by year, and return the stored rows."""
    path = output or _sales_store(spark, data_dir, as_of_year)
    sales_ops.write_sales(build_sales(spark, data_dir, as_of_year), path)
    return sales_ops.read_sales(spark, path)


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_ops.add_calendar(load_sales(spark, data_dir))


def add_profit(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    return sales_ops.add_profit(load_sales(spark, data_dir), alpha)


def label_above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_ops.label_above_median(load_sales(spark, data_dir))


def sample_orders(spark: SparkSession, data_dir: str, n: int = 12000, cap: int = 1_000_000,
                  seed: int = 42) -> DataFrame:
    return sales_ops.sample_orders(load_sales(spark, data_dir), n, cap, seed)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return sales_ops.preview_rows(load_sales(spark, data_dir), n)


def filter_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_ops.filter_iqr_outliers(load_sales(spark, data_dir))


def resample_with_jitter(spark: SparkSession, data_dir: str, n: int = 150000,
                         jitter: float = 0.01, seed: int = 42) -> DataFrame:
    return sales_ops.resample_with_jitter(load_sales(spark, data_dir), n, jitter, seed)


# -- dashboard ------------------------------------------------------------------------------

def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overall_stats(load_sales(spark, data_dir))


def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sales_over_time(load_sales(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_region(load_sales(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_city(load_sales(spark, data_dir))


def revenue_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_town(load_sales(spark, data_dir))


def revenue_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_district(load_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_products(load_sales(spark, data_dir))


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.branch_performance(load_sales(spark, data_dir))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_year(load_sales(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sales_by_weekday(load_sales(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_seasonality(load_sales(spark, data_dir))


def profitability_by_city(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    return dashboard.profitability_by_city(load_sales(spark, data_dir), alpha)


def profit_analysis(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    return dashboard.profit_analysis(load_sales(spark, data_dir), alpha)


def basket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.basket_distribution(load_sales(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.gender_distribution(load_sales(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.age_distribution(load_sales(spark, data_dir))


def age_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.age_revenue(load_sales(spark, data_dir))


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.age_pyramid(load_sales(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.pareto_curve(load_sales(spark, data_dir))


def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.pareto_summary(load_sales(spark, data_dir))


# -- orders and customers ---------------------------------------------------------------------

def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_features(load_sales(spark, data_dir))


def order_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_dataset(load_sales(spark, data_dir))


def rfm_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_by_lines(load_sales(spark, data_dir))


def rfm_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_by_orders(load_sales(spark, data_dir))


def customer_profit_label(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    return customers.customer_profit_label(load_sales(spark, data_dir), alpha)


def recency_churn_label(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    return customers.recency_churn_label(load_sales(spark, data_dir), days)


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_snapshot(load_sales(spark, data_dir))


def future_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.future_labels(load_sales(spark, data_dir))


def clv_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_target(load_sales(spark, data_dir))


def clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_segments(load_sales(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_risk(load_sales(spark, data_dir))


# -- profiling and exploration ----------------------------------------------------------------

def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(load_sales(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_describe_numeric(load_sales(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(raw_tables(spark, data_dir))


def repair_audit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Audit the type repair and store the report as one JSON document."""
    report = profiling.repair_audit(raw_tables(spark, data_dir))
    profiling.write_json_document(report, output or job_dir(spark, "repair_audit"))
    return report


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_counts(load_sales(spark, data_dir), raw_tables(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, include_nulls: bool = False) -> DataFrame:
    return profiling.value_counts(load_sales(spark, data_dir), include_nulls)


def profit_trend(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    return profiling.profit_trend(load_sales(spark, data_dir), alpha)


def profit_rate_by_month(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    return profiling.profit_rate_by_month(load_sales(spark, data_dir), alpha)


def box_stats(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    return profiling.box_stats(load_sales(spark, data_dir), alpha)


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return profiling.histogram(load_sales(spark, data_dir), bins)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_curve(load_sales(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(load_sales(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(load_sales(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    return profiling.approx_top_items(load_sales(spark, data_dir), share)


# -- time series ----------------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_revenue(load_sales(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.lag_features(load_sales(spark, data_dir))


def region_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.region_forecast(load_sales(spark, data_dir))


def region_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.region_forecast_backtest(load_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(load_sales(spark, data_dir))


def region_item_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.region_item_panel(load_sales(spark, data_dir))


# -- market baskets -------------------------------------------------------------------------

def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.baskets(load_sales(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    return basket_ops.frequent_itemsets(basket_ops.baskets(load_sales(spark, data_dir)), min_support)


def association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                      min_lift: float = 1.2) -> DataFrame:
    sets = basket_ops.frequent_itemsets(basket_ops.baskets(load_sales(spark, data_dir)), min_support)
    return basket_ops.association_rules(sets, min_lift)


def co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.co_occurrence(basket_ops.baskets(load_sales(spark, data_dir)))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.recommend_products(load_sales(spark, data_dir), co_occurrence(spark, data_dir))


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_ops.item_frequency(basket_ops.baskets(load_sales(spark, data_dir)))


# -- evaluation of scored tables --------------------------------------------------------------

def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(evaluation.recency_scores(load_sales(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(evaluation.recency_scores(load_sales(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(evaluation.recency_scores(load_sales(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(evaluation.recency_scores(load_sales(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(evaluation.recency_scores(load_sales(spark, data_dir)))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.regression_metrics(evaluation.spend_forecast_pairs(load_sales(spark, data_dir)))


# -- feature preparation, splits and folds ----------------------------------------------------

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def standardize(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Population z-scores of RFM features; the fitted statistics are stored for new rows."""
    rfm = customers.rfm_by_lines(load_sales(spark, data_dir))
    stats = features.scaling_stats(rfm, RFM_FEATURES)
    path = output or job_dir_for(spark, data_dir, "standardize/stats")
    stats.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    scaled = features.apply_scaling(rfm, stored, RFM_FEATURES,
                                    ["z_recency", "z_frequency", "z_monetary"])
    return scaled.select("userid", "z_recency", "z_frequency", "z_monetary")


IMPUTE_NUMERIC = ("avg_unit_price", "age", "month", "totalbasket")
IMPUTE_CATEGORICAL = ("usergender", "region")


def impute(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Median and most-frequent fills of the order table; fill values are stored for reuse."""
    orders = customers.order_dataset(load_sales(spark, data_dir))
    fills = features.fill_values(orders, IMPUTE_NUMERIC, IMPUTE_CATEGORICAL)
    path = output or job_dir_for(spark, data_dir, "impute/fills")
    fills.write.mode("overwrite").parquet(path)
    filled = features.apply_fill(orders, spark.read.parquet(path), IMPUTE_NUMERIC, IMPUTE_CATEGORICAL)
    return filled.select("orderid", *IMPUTE_NUMERIC, *IMPUTE_CATEGORICAL)


def one_hot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Region indicators for every sales row; the category list is stored for new rows."""
    sales = load_sales(spark, data_dir)
    path = output or job_dir_for(spark, data_dir, "one_hot/regions")
    features.category_list(sales, "region").write.mode("overwrite").parquet(path)
    return features.one_hot(sales, "region", "orderdetailid", spark.read.parquet(path))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = cleaning.clean_shoppers(read_table(spark, data_dir, "shoppers"))
    coded = features.label_encode(shoppers, ["usergender", "region", "city"], "userid")
    return coded.select("userid", F.col("_usergender_code").alias("gender_code"),
                        F.col("_region_code").alias("region_code"), F.col("_city_code").alias("city_code"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = customers.customer_profit_label(load_sales(spark, data_dir))
    return features.class_weights(labels, "is_profit")


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.handle_missing(customers.order_dataset(load_sales(spark, data_dir)))


def random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    rfm = customers.rfm_by_lines(load_sales(spark, data_dir)).select("userid")
    return splits.random_split(rfm, "userid", test_size, seed)


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    labels = customers.customer_profit_label(load_sales(spark, data_dir)).select("userid", "is_profit")
    return splits.stratified_split(labels, "is_profit", "userid", test_size, seed).select(
        "userid", "is_profit", "split")


def group_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    orders = customers.order_dataset(load_sales(spark, data_dir)).select("orderid", "userid")
    return splits.group_split(orders, "userid", test_size, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    labels = customers.customer_profit_label(load_sales(spark, data_dir)).select("userid", "is_profit")
    return splits.stratified_folds(labels, "is_profit", "userid", k, seed).select(
        "userid", "is_profit", "fold")


def group_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    orders = customers.order_dataset(load_sales(spark, data_dir)).select("orderid", "userid")
    return splits.group_folds(orders, "userid", k)


# -- uploaded files, reports and exports ------------------------------------------------------

def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.detect_delimiters(read_table(spark, data_dir, "upload_lines"))


def parse_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_upload_files(read_table(spark, data_dir, "upload_lines"))


def recover_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.recover_ragged_rows(read_table(spark, data_dir, "upload_lines"))


def repair_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.repair_with_header(read_table(spark, data_dir, "upload_lines"))


def read_model_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.read_model_reports(read_table(spark, data_dir, "model_reports"))


def export_sales_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the sales table as semicolon-delimited text and return the files read back."""
    path = output or job_dir(spark, "export/sales_csv")
    export.write_delimited(load_sales(spark, data_dir), path)
    back = export.read_delimited(spark, path)
    return back.select("orderdetailid", "orderid", "totalprice", "date_", "namesurname", "addresstext")


def merge_uploaded_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge order lines from uploaded detail files into the stored line table.

    Uploaded rows override stored rows of the same line key (latest file, then
    latest line, wins). The merged table is written under ``output`` (a rerun
    with the same files writes the same rows); files whose rows could not be
    parsed are reported beside it.
    """
    from shopmetrics.operators.uploads_merge import merge_lines, unparsed_files

    raw = read_table(spark, data_dir, "upload_lines")
    parsed = uploads.parse_upload_files(raw)
    names = raw.select("file_id", "file_name").distinct()
    stored = cleaning.clean_order_lines(read_table(spark, data_dir, "order_lines"))
    merged = merge_lines(stored, parsed, names)
    base = output or job_dir(spark, "line_table")
    merged.write.mode("overwrite").parquet(f"{base}/lines")
    unparsed_files(parsed, names).write.mode("overwrite").parquet(f"{base}/unparsed_files")
    return spark.read.parquet(f"{base}/lines")


def apply_uploads(spark: SparkSession, data_dir: str, as_of_year: int = 2024, output: str | None = None) -> DataFrame:
    """Apply all uploaded files to the stored records and show every order as it then stands.

    Stores the updated tables and the rejected upload rows under ``output``, and
    the new sales table where all jobs find it in sessions that set
    ``shopmetrics.sales.uploads`` to true. Sessions without it go on with the
    sales table of the raw files alone.
    """
    base = output or job_dir(spark, f"apply_uploads/{_raw_fingerprint(spark, data_dir, True)}")
    parsed, names = _parsed_uploads(spark, data_dir)
    uploads_merge.rejected_rows(parsed, names).write.mode("overwrite").parquet(f"{base}/rejected_rows")
    tables = []
    for name, table in zip(profiling.RAW_TABLES, uploads_merge.updated_tables(raw_tables(spark, data_dir), parsed, names)):
        table.write.mode("overwrite").parquet(f"{base}/{name}")
        tables.append(spark.read.parquet(f"{base}/{name}"))
    sales_ops.write_sales(sales_ops.join_sales(*tables, as_of_year), _sales_store(spark, data_dir, as_of_year, True))
    return uploads_merge.orders_as_they_stand(*tables)


# -- planning and sharing ---------------------------------------------------------------------

def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.revenue_bridge(load_sales(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.revenue_restatements(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "order_headers"))


def stock_targets(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the stock target of every branch and product, replacing those of the last run, and return them."""
    path = output or job_dir(spark, "stock_targets")
    planning.stock_targets(load_sales(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def share_safe_sales(spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None) -> DataFrame:
    """Write a copy of the sales rows for outsiders and return how exactly it describes each customer."""
    base, sales = output or job_dir(spark, "share_safe_sales"), load_sales(spark, data_dir)
    sharing.coarsened_customers(sales, k).write.mode("overwrite").parquet(f"{base}/internal")
    coarse = spark.read.parquet(f"{base}/internal")
    sharing.shareable_sales(sales, coarse).write.mode("overwrite").parquet(f"{base}/for_sharing")
    return coarse


# -- streaming --------------------------------------------------------------------------------

def stream_line_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the order-line upsert stream over the raw lines and return the current table."""
    from shopmetrics.streaming import line_upsert

    base = target or job_dir(spark, "stream_line_upsert", run_unique=True)
    query = line_upsert.run_upsert(spark, table_path(data_dir, "order_lines"), f"{base}/table",
                                   f"{base}/checkpoint")
    query.awaitTermination()
    return line_upsert.current_table(spark, f"{base}/table")


def stream_monthly_revenue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the stream that keeps monthly revenue current and return the last published months."""
    from shopmetrics.streaming import line_upsert

    base = target or job_dir(spark, "stream_monthly_revenue", run_unique=True)
    headers = cleaning.clean_order_headers(read_table(spark, data_dir, "order_headers"))
    query = line_upsert.run_upsert(spark, table_path(data_dir, "order_lines"), f"{base}/table",
                                   f"{base}/checkpoint", headers=headers)
    query.awaitTermination()
    return line_upsert.latest_months(spark, f"{base}/table")
