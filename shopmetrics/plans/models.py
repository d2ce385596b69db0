"""Customer-level model jobs: profit classifiers, model comparison, snapshot
models for purchase, value and churn, clustering and projection.

Each job reads the raw tables, builds its training table with the operators,
splits it with the seeded splitters, fits ``pyspark.ml`` pipelines and returns
a DataFrame. Fitted models and reports are written under the shared folder.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators import customers, evaluation, profiling, splits
from shopmetrics.operators.features import ColumnStandardizer
from shopmetrics.operators.histogram_trees import HistogramTrees
from shopmetrics.operators.stumps import adaboost_scores
from shopmetrics.plans import learning as L
from shopmetrics.plans.jobs import load_sales, stored_result
from shopmetrics.plans.model_store import load_models, save_models
from shopmetrics.session import cut_lineage, job_dir
from shopmetrics.sources import reports

RFM = list(L.RFM)
SNAPSHOT = ["recency_days", "frequency", "monetary", "avg_basket_size", "num_items"]


def _doubles(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


# -- customer profit label ---------------------------------------------------------------------

def customer_profit_data(spark: SparkSession, data_dir: str, alpha: float = 0.7,
                         test_size: float = 0.2, seed: int = L.SEED) -> DataFrame:
    """Customers with RFM features and profit label, without missing features, split seeded."""
    labelled = customers.customer_profit_label(load_sales(spark, data_dir), alpha)
    data = _doubles(labelled, RFM).withColumn("label", F.col("is_profit").cast("double"))
    data = data.dropna(subset=RFM)
    data = splits.random_split(data, "userid", test_size, seed)
    return L.balanced_weights(data, "label")


def _save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def customer_profit_model(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    """Forest and logistic models of the customer profit label on scaled RFM features."""
    data = cut_lineage(customer_profit_data(spark, data_dir, alpha))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    n = train.count()
    stages = L.preprocessing(RFM, impute=False)
    table, fitted = L.run_comparison(train, test, stages, {
        "random_forest": lambda: L.forest(100, L.MAX_DEPTH, "weight"),
        "logistic_regression": lambda: L.logistic(n),
    })
    save_models(spark, data_dir, "customer_profit_model", fitted)
    profiling.write_json_document(table, f"{job_dir(spark, 'customer_profit_model')}/comparison")
    return table


# -- comparison of ten classifiers ------------------------------------------------------------

def _rff_columns(dims: int, width: int = 100, gamma: float | None = None, seed: int = L.SEED):
    """Random Fourier features approximating an RBF kernel (Rahimi and Recht, 2007)."""
    g = gamma if gamma is not None else 1.0 / dims
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, math.sqrt(2 * g), size=(width, dims))
    offsets = rng.uniform(0, 2 * math.pi, size=width)
    x = vector_to_array(F.col("features"))
    basis = F.array(*[F.struct(F.array(*[F.lit(float(v)) for v in weights[j]]).alias("w"),
                               F.lit(float(offsets[j])).alias("b")) for j in range(width)])

    def feature(wb):
        dot = F.aggregate(F.zip_with(wb["w"], x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return F.lit(math.sqrt(2.0 / width)) * F.cos(dot + wb["b"])

    return array_to_vector(F.transform(basis, feature))


def _svm_scores(train: DataFrame, test: DataFrame, dims: int) -> DataFrame:
    """Stand-in for a kernel SVM: linear SVM on random Fourier features, Platt-scaled."""
    # Fitting reads the rows many times, which must not compute their features again.
    tr, te = (cut_lineage(rows.select("label", _rff_columns(dims).alias("features"))) for rows in (train, test))
    svm = L.linear_svc(tr.count()).fit(tr)
    margin = vector_to_array(F.col("rawPrediction")).getItem(1)
    cal_in = svm.transform(tr).select("label", array_to_vector(F.array(margin)).alias("features"))
    platt = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(cal_in)
    scored = svm.transform(te).select("label", "prediction", array_to_vector(F.array(margin)).alias("m"))
    prob = platt.transform(scored.withColumnRenamed("prediction", "svm_pred").withColumnRenamed("m", "features"))
    return prob.select("label", F.col("svm_pred").alias("prediction"),
                       L.positive_probability().alias("score"))


GROWN_FROM_SUMS = {
    "extra_trees": {"trees": 100, "depth": L.MAX_DEPTH, "some_columns": True, "random_cuts": True, "seed": L.SEED},
    "weighted_boosting": {"trees": 300, "depth": 6, "boosted": True, "rate": 0.1, "second_order": True, "penalty": 1.0,
                          "seed": L.SEED},
}
COMPARED = ("logistic_regression", "knn", "decision_tree", "random_forest", "gradient_boosting",
            "weighted_boosting", "adaboost", "extra_trees", "naive_bayes", "svm")


def compare_models(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    """Fit ten classifiers on one customer split; a failing model is reported, not fatal.

    The comparison is stored per version of the raw files, so the metrics report
    reads it instead of training the ten models again.
    """
    return _fitted_comparison(spark, data_dir, alpha).drop("params")


def _fitted_comparison(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    """The comparison with the parameters (``params``) that each model was fitted with."""
    return stored_result(spark, data_dir, f"compare_models/depth={L.MAX_DEPTH}/alpha={alpha}",
                         lambda: _compare_models(spark, data_dir, alpha))


def _parameters(fitted) -> dict[str, str]:
    return {param.name: str(value) for param, value in fitted.extractParamMap().items()}


def _compare_models(spark: SparkSession, data_dir: str, alpha: float) -> DataFrame:
    from shopmetrics.operators.neighbors import knn_scores

    data = cut_lineage(customer_profit_data(spark, data_dir, alpha))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    n = train.count()
    prep = Pipeline(stages=L.preprocessing(RFM, impute=False)).fit(train)
    tr, te = cut_lineage(prep.transform(train)), cut_lineage(prep.transform(test))
    rows = []
    for name in COMPARED:
        try:
            if name == "knn":
                scored, params = knn_scores(tr, te, "features", "userid", k=5), {"k": "5"}
            elif name == "adaboost":
                scored, params = adaboost_scores(tr, te, [f"{c}__z" for c in RFM], rounds=50), {"rounds": "50", "maxDepth": "1"}
            elif name == "svm":
                scored, params = _svm_scores(tr, te, len(RFM)), _parameters(L.linear_svc(n))
            else:
                weight = {"weightCol": "weight"} if name == "weighted_boosting" else {}
                model = (HistogramTrees(numberCols=[f"{c}__z" for c in RFM], codeCols=[], growth=GROWN_FROM_SUMS[name], **weight)
                         if name in GROWN_FROM_SUMS else L.classifier(name, n, "weight")).fit(tr)
                scored, params = model.transform(te), _parameters(model)
                scored = scored.withColumn("score", L.positive_probability() if "probability" in scored.columns
                                           else F.col("prediction"))
            # Metrics read the scores several times, which must not score again.
            row = L.metrics_row(cut_lineage(scored.select("label", "prediction", "score")), name).first()
            rows.append((name, "ok", None, row["accuracy"], row["precision"], row["recall"], row["f1"], row["auc"],
                         params))
        except Exception as exc:  # a failing model is reported and the others still run
            rows.append((name, "failed", f"{type(exc).__name__}: {exc}", None, None, None, None, None, None))
    table = spark.createDataFrame(rows, "model string, status string, message string, accuracy double, "
                                        "precision double, recall double, f1 double, auc double, "
                                        "params map<string,string>")
    base = job_dir(spark, "compare_models")
    profiling.write_json_document(table.drop("params"), f"{base}/comparison")
    table.unpivot(["model"], list(reports.METRICS), "metric", "value").write.mode("overwrite").parquet(f"{base}/metrics")
    return table


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the comparison's metrics and parameters as JSON and read them back in long form."""
    path = job_dir(spark, "write_metrics/report")
    reports.write_metrics_report(_fitted_comparison(spark, data_dir), path)
    return reports.read_metrics_report(spark, path)


def differing_scores(first: PipelineModel, second: PipelineModel, rows: DataFrame, key: str) -> tuple[int, int]:
    """How many rows two models score, and on how many their class or probability differs."""
    def scores(model, name):
        scored = model.transform(rows)
        chance = L.positive_probability() if "probability" in scored.columns else F.lit(None).cast("double")
        return scored.select(key, F.struct("prediction", chance.alias("probability")).alias(name))

    joined = scores(first, "a").join(scores(second, "b"), key, "full")
    return tuple(joined.agg(F.count("*"), F.count_if(~F.col("a").eqNullSafe(F.col("b")))).first())


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the models of the two profit jobs again, reload them, and count test rows that they score differently."""
    from shopmetrics.plans.line_models import line_data, line_profit_model

    rows = []
    base = job_dir(spark, "model_roundtrip", run_unique=True)
    for job, train, data, key in (("customer_profit_model", customer_profit_model, customer_profit_data, "userid"),
                                  ("line_profit_model", line_profit_model, line_data, "orderdetailid")):
        test = cut_lineage(data(spark, data_dir).where("split = 'test'"))
        for name, model in load_models(spark, data_dir, job, train).items():
            again = PipelineModel.load(_save(model, f"{base}/{job}/{name}"))
            rows.append((f"{job}/{name}", *differing_scores(model, again, test, key)))
    return spark.createDataFrame(rows, "model string, rows_scored long, mismatches long")


# -- snapshot models: purchase, value, churn ------------------------------------------------------

def snapshot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot features joined to 90-day outcomes and the value target."""
    sales = load_sales(spark, data_dir)
    snap = _doubles(customers.rfm_snapshot(sales), SNAPSHOT)
    labels = customers.future_labels(sales)
    target = customers.clv_target(sales).select("userid", "clv", "log_clv")
    return snap.join(labels, "userid").join(target, "userid")


def _scaled_features(train: DataFrame, rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    prep = Pipeline(stages=L.preprocessing(SNAPSHOT, impute=True)).fit(train)
    return prep, prep.transform(rows)


def purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced logistic model of buying again within 90 days."""
    data = cut_lineage(snapshot_data(spark, data_dir).withColumn("label", F.col("purchase_next90").cast("double")))
    data = L.balanced_weights(splits.stratified_split(data, "label", "userid", 0.3, L.SEED), "label")
    train = data.where("split = 'train'")
    n = train.count()
    model = Pipeline(stages=[*L.preprocessing(SNAPSHOT), L.logistic(n, "weight")]).fit(train)
    _save(model, job_dir(spark, "purchase_model/model"))
    scored = model.transform(data)
    prob = _one_class_safe(scored, train)
    return scored.select("userid", "split", prob.alias("purchase_prob"),
                         F.when(prob >= 0.5, 1).otherwise(0).alias("purchase_pred"))


def _one_class_safe(scored: DataFrame, train: DataFrame):
    """P(class 1); with a single training class it is that class's indicator."""
    classes = train.select(F.count_distinct("label")).scalar()
    only = train.select(F.max("label")).scalar()
    return F.when(classes < 2, only).otherwise(L.positive_probability()).cast("double")


def purchase_backtest(spark: SparkSession, data_dir: str, step: int = 90) -> DataFrame:
    """How well the purchase model, fitted on the customers ``step`` days earlier, told buyers at every past cutoff.

    The outcomes it learns from end at the cutoff it is judged at, so no later
    sale can help it.
    """
    snapshots = _doubles(customers.repeated_snapshots(load_sales(spark, data_dir), step), SNAPSHOT)
    data = cut_lineage(snapshots.withColumn("label", F.col("purchase_next").cast("double")))
    cutoffs = [r.cutoff for r in data.select("cutoff").distinct().orderBy("cutoff").collect()]

    def judge(pair) -> tuple:
        train, test = (data.where(F.col("cutoff") == cutoff) for cutoff in pair)
        train = cut_lineage(L.balanced_weights(train, "label"))
        model = Pipeline(stages=[*L.preprocessing(SNAPSHOT), L.logistic(train.count(), "weight")]).fit(train)
        scored = cut_lineage(model.transform(test).select("label", _one_class_safe(model.transform(test), train).alias("score")))
        m = L.metrics_row(scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int")), "purchase").first()
        return pair[1], m.test_rows, scored.where("label = 1").count(), m.auc, m.precision, m.recall

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(judge, zip(cutoffs, cutoffs[1:])))
    return spark.createDataFrame(rows, "cutoff date, customers long, buyers long, auc double, precision double, recall double")


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced 200-tree forest of making no order in the next 90 days."""
    data = cut_lineage(snapshot_data(spark, data_dir).withColumn("label", F.col("churn90").cast("double")))
    data = L.balanced_weights(splits.stratified_split(data, "label", "userid", 0.3, L.SEED), "label")
    train = data.where("split = 'train'")
    model = Pipeline(stages=[*L.preprocessing(SNAPSHOT), L.forest(200, L.MAX_DEPTH, "weight", SNAPSHOT)]).fit(train)
    _save(model, job_dir(spark, "churn_model/model"))
    scored = model.transform(data)
    prob = _one_class_safe(scored, train)
    return scored.select("userid", "split", prob.alias("churn_prob"),
                         F.when(prob >= 0.5, 1).otherwise(0).alias("churn_pred"))


def clv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted boosted regression trees on log value (stand-in for LightGBM)."""
    data = cut_lineage(snapshot_data(spark, data_dir))
    data = splits.random_split(data, "userid", 0.3, L.SEED)
    w = F.lit(1.0) / (1.0 + F.col("clv"))
    train = data.where("split = 'train'")
    mean_w = train.select(F.avg(w)).scalar()
    data = data.withColumn("weight", w / mean_w)
    gbt = GBTRegressor(featuresCol="features", labelCol="log_clv", weightCol="weight", maxIter=100,
                       stepSize=0.05, maxDepth=3, minInstancesPerNode=20, seed=L.SEED)
    model = Pipeline(stages=[*L.preprocessing(SNAPSHOT), gbt]).fit(data.where("split = 'train'"))
    _save(model, job_dir(spark, "clv_model/model"))
    scored = model.transform(data)
    return scored.select("userid", "split", F.col("prediction").alias("pred_log_clv"),
                         F.expm1("prediction").alias("pred_clv"))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase, value and churn scores beside what happened in the next 90 days.

    The scored table is stored per version of the raw files and reused by the
    outreach ranking.
    """
    return stored_result(spark, data_dir, "score_customers", lambda: _score_customers(spark, data_dir))


def _score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    purchase = purchase_model(spark, data_dir)
    value = clv_model(spark, data_dir)
    churn = churn_model(spark, data_dir)
    labels = customers.future_labels(load_sales(spark, data_dir))
    scored = (purchase.withColumnRenamed("split", "s1")
              .join(value.withColumnRenamed("split", "s2"), "userid")
              .join(churn.withColumnRenamed("split", "s3"), "userid")
              .join(labels, "userid"))
    table = scored.select(
        "userid", "purchase_prob", "purchase_pred", "pred_clv", "churn_prob", "churn_pred",
        F.col("purchase_next90").alias("actual_purchase"), F.col("churn90").alias("actual_churn"),
        F.col("future_revenue").alias("actual_revenue"),
        ((F.col("s1") == "test") | (F.col("s2") == "test") | (F.col("s3") == "test")).alias("holdout"))
    base = job_dir(spark, "score_customers")
    table = cut_lineage(table)
    table.write.mode("overwrite").parquet(f"{base}/scores")
    hold = table.where("holdout")
    acc = hold.agg(F.avg((F.col("purchase_pred") == F.col("actual_purchase")).cast("double")).alias("purchase_accuracy"),
                   F.avg((F.col("churn_pred") == F.col("actual_churn")).cast("double")).alias("churn_accuracy"))
    reg = evaluation.regression_metrics(hold.select(F.col("actual_revenue").alias("actual"),
                                                    F.col("pred_clv").alias("forecast")))
    report = acc.select("*", *[reg.select(c).scalar().alias(c) for c in reg.columns])
    profiling.write_json_document(report, f"{base}/holdout_report")
    return table


def top_at_risk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Customers with the highest predicted value, then churn probability."""
    from shopmetrics.operators.ranking import top_k

    scores = score_customers(spark, data_dir)
    top = top_k(scores, [F.col("pred_clv").desc(), F.col("churn_prob").desc(), F.col("userid").asc()], k)
    return top.select("rank", "userid", "pred_clv", "churn_prob")


# -- clustering and projection -----------------------------------------------------------------

def _standardised_snapshot(spark: SparkSession, data_dir: str, complete_only: bool = False,
                           save_scaler: str | None = None) -> DataFrame:
    snap = _doubles(customers.rfm_snapshot(load_sales(spark, data_dir)), SNAPSHOT)
    if complete_only:
        snap = snap.dropna(subset=SNAPSHOT)
    scaler = ColumnStandardizer(inputCols=SNAPSHOT, outputCols=[f"{c}__z" for c in SNAPSHOT]).fit(snap)
    if save_scaler:
        scaler.write().overwrite().save(save_scaler)
    scaled = scaler.transform(snap)
    # a missing feature sits at the mean (0 after scaling)
    scaled = scaled.fillna(0.0, subset=[f"{c}__z" for c in SNAPSHOT])
    return VectorAssembler(inputCols=[f"{c}__z" for c in SNAPSHOT], outputCol="features").transform(scaled)


def customer_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-means on scaled snapshot features, clusters numbered by centroid recency, then frequency."""
    base = job_dir(spark, "customer_clusters")
    data = cut_lineage(_standardised_snapshot(spark, data_dir, save_scaler=f"{base}/scaler"))
    model = KMeans(k=k, seed=L.SEED, maxIter=300, featuresCol="features").fit(data)
    centers = model.clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: (centers[i][0], centers[i][1], i))
    renumber = {old: new for new, old in enumerate(order)}
    model.write().overwrite().save(f"{base}/kmeans")
    spark.createDataFrame([(renumber[i], [float(x) for x in c]) for i, c in enumerate(centers)],
                          "cluster int, centroid array<double>").write.mode("overwrite").parquet(f"{base}/centroids")
    mapping = F.create_map(*[x for o, nw in renumber.items() for x in (F.lit(o), F.lit(nw))])
    return model.transform(data).select("userid", mapping[F.col("prediction")].cast("int").alias("cluster"))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled snapshot features and member count per customer cluster."""
    clusters = customer_clusters(spark, data_dir)
    snap = _doubles(customers.rfm_snapshot(load_sales(spark, data_dir)), SNAPSHOT)
    joined = snap.join(clusters, "userid")
    return joined.groupBy("cluster").agg(F.count("*").alias("customers"),
                                         *[F.avg(c).alias(c) for c in SNAPSHOT])


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..9."""
    data = cut_lineage(_standardised_snapshot(spark, data_dir)).select("features")
    rows = []
    for k in range(2, 10):
        model = KMeans(k=k, seed=L.SEED, maxIter=300, featuresCol="features").fit(data)
        rows.append((k, float(model.summary.trainingCost)))
    return spark.createDataFrame(rows, "k int, inertia double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the scaled, complete snapshot features."""
    data = cut_lineage(_standardised_snapshot(spark, data_dir, complete_only=True))
    pcs = PCA(k=2, inputCol="features").fit(data).pc.toArray()
    comps = []
    for j in range(2):
        v = pcs[:, j]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    x = vector_to_array(F.col("features"))

    def dot(v):
        return sum(F.lit(float(v[i])) * x.getItem(i) for i in range(len(v)))

    return data.select("userid", dot(comps[0]).alias("pc1"), dot(comps[1]).alias("pc2"))


# -- nearest-neighbour customer classifier -----------------------------------------------------

def _knn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = customers.customer_profit_label(load_sales(spark, data_dir))
    data = _doubles(labelled, RFM).dropna(subset=RFM).withColumn("label", F.col("is_profit").cast("double"))
    # customers whose id is divisible by five are the held-out set
    return data.withColumn("split", F.when(F.col("userid") % 5 == 0, "test").otherwise("train"))


def _scale_for_knn(train: DataFrame, rows: DataFrame) -> DataFrame:
    model = ColumnStandardizer(inputCols=RFM, outputCols=[f"{c}__z" for c in RFM]).fit(train)
    return model.transform(rows).withColumn("features", F.array(*[F.col(f"{c}__z") for c in RFM]))


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5, weights: str = "uniform") -> DataFrame:
    """Profit label of held-out customers from their k nearest training customers."""
    from shopmetrics.operators.neighbors import nearest_neighbors, vote

    data = cut_lineage(_knn_split(spark, data_dir))
    train = data.where("split = 'train'")
    scaled = cut_lineage(_scale_for_knn(train, data))
    nb = nearest_neighbors(scaled.where("split = 'train'"), scaled.where("split = 'test'"),
                           "features", "userid", k)
    return vote(nb, k, weights).select(F.col("qkey").alias("userid"), "prob", "prediction")


def grid_search(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Neighbour count and weighting chosen by three-fold stratified cross-validated F1."""
    from shopmetrics.operators.neighbors import nearest_neighbors, vote

    train_all = cut_lineage(_knn_split(spark, data_dir).where("split = 'train'").drop("split"))
    with_folds = cut_lineage(splits.stratified_folds(train_all, "label", "userid", folds, L.SEED))
    grid = [(k, w) for k in (3, 5, 7, 9) for w in ("uniform", "distance")]
    scores = {g: [] for g in grid}
    for f in range(folds):
        fit_part = with_folds.where(F.col("fold") != f)
        scaled = cut_lineage(_scale_for_knn(fit_part, with_folds))
        nb = cut_lineage(nearest_neighbors(scaled.where(F.col("fold") != f), scaled.where(F.col("fold") == f),
                                           "features", "userid", 9))
        truth = scaled.where(F.col("fold") == f).select(F.col("userid").alias("qkey"), "label")
        for k, w in grid:
            pred = vote(nb, k, w).join(truth, "qkey").select(
                "label", F.col("prediction").cast("double"), F.col("prob").alias("score"))
            scores[(k, w)].append(L.metrics_row(pred, "knn").first()["f1"])
    rows = [(k, w, float(sum(v) / len(v))) for (k, w), v in scores.items()]
    ordered = sorted(rows, key=lambda r: (-r[2], r[0], 0 if r[1] == "distance" else 1))
    ranked = [(k, w, m, i + 1) for i, (k, w, m) in enumerate(ordered)]
    best_k, best_w = ordered[0][0], ordered[0][1]
    base = job_dir(spark, "grid_search")
    scaled_all = _scale_for_knn(train_all, train_all)
    scaled_all.select("userid", "features", "label").write.mode("overwrite").parquet(f"{base}/best_model/points")
    spark.createDataFrame([(best_k, best_w)], "k int, weights string").write.mode("overwrite").parquet(
        f"{base}/best_model/params")
    return spark.createDataFrame(ranked, "k int, weights string, mean_f1 double, rank int")
