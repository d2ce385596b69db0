"""Line-, order- and panel-level model jobs.

Line models predict the profit flag of a sales line from quantity, price,
age, month and four location and product categories. Preprocessing is fitted
once per training set, the prepared rows are cut from their lineage, and
every model reuses them.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.functions.cleaning import profit_flag
from shopmetrics.operators import customers, evaluation, profiling, sales as sales_ops, splits, timeseries
from shopmetrics.operators.features import ColumnStandardizer
from shopmetrics.operators.fixed_effects import fit_effects
from shopmetrics.operators.histogram_trees import HistogramTrees, HistogramTreesModel
from shopmetrics.operators.line_neighbors import LineNeighbors
from shopmetrics.operators.neighbors import panel_neighbors
from shopmetrics.plans import learning as L
from shopmetrics.plans.jobs import job_dir_for, load_sales, stored_result
from shopmetrics.plans.model_store import load_models, save_models
from shopmetrics.session import cut_lineage, job_dir
from shopmetrics.sources.export import write_delimited

LINE_NUMERIC = ["amount", "unitprice", "age", "month"]
LINE_CATEGORICAL = ["city", "district", "itemcode", "branch_id"]
LINE_TREES = {
    "decision_tree": {"depth": L.MAX_DEPTH},
    "random_forest": {"trees": 200, "depth": 12, "bootstrap": True, "some_columns": True},
    "gradient_boosting": {"trees": 100, "depth": 3, "boosted": True, "rate": 0.1},
}
LINE_MODELS = ("logistic_regression", "knn", "decision_tree", "random_forest", "gradient_boosting")


def line_data(spark: SparkSession, data_dir: str, alpha: float = 0.7) -> DataFrame:
    sales = load_sales(spark, data_dir)
    flag = profit_flag(F.col("totalprice"), F.col("unitprice"), F.col("amount"), alpha)
    data = sales.select("orderdetailid", *LINE_NUMERIC, *LINE_CATEGORICAL,
                        flag.cast("double").alias("label"))
    data = data.withColumns({c: F.col(c).cast("double") for c in LINE_NUMERIC})
    return splits.stratified_split(data, "label", "orderdetailid", 0.2, L.SEED)


def _line_estimator(name: str, n: int):
    if name == "logistic_regression":
        return L.logistic(n)
    if name == "knn":
        return LineNeighbors(numberCols=[f"{c}__z" for c in LINE_NUMERIC],
                             codeCols=[f"{c}__idx" for c in LINE_CATEGORICAL], keyCol="orderdetailid", k=5)
    return HistogramTrees(numberCols=[f"{c}__z" for c in LINE_NUMERIC], codeCols=[f"{c}__idx" for c in LINE_CATEGORICAL],
                          growth={**LINE_TREES[name], "seed": L.SEED})


def _prepared(train: DataFrame, test: DataFrame):
    prep = Pipeline(stages=L.preprocessing(LINE_NUMERIC, LINE_CATEGORICAL)).fit(train)
    return prep, cut_lineage(prep.transform(train)), cut_lineage(prep.transform(test))


def _fit_models(names, n, tr, te):
    """Fit the models concurrently (Spark runs jobs from several threads side by side)."""
    def fit(name):
        return name, _line_estimator(name, n).fit(tr)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        fitted = dict(pool.map(fit, names))
    # Metrics read the scores several times, which must not search the neighbours again.
    scored = {name: cut_lineage(fitted[name].transform(te).select(
        "label", "prediction", L.positive_probability().alias("score"))) for name in names}
    rows = [L.metrics_row(scored[name], name) for name in names]
    return fitted, L.union_all(rows)


def line_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line classifiers on a stratified split; save the best by F1 and a JSON report."""
    data = cut_lineage(line_data(spark, data_dir))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    prep, tr, te = _prepared(train, test)
    fitted, table = _fit_models(LINE_MODELS, tr.count(), tr, te)
    table = cut_lineage(table)
    base = job_dir_for(spark, data_dir, "line_profit_model")
    profiling.write_json_document(table, f"{base}/comparison")
    best = table.orderBy(F.col("f1").desc_nulls_last(), "model").first()["model"]
    save_models(spark, data_dir, "line_profit_model", {"best": PipelineModel(stages=[*prep.stages, fitted[best]])})
    return table


def feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The most important encoded features of the line-profit forest."""
    data = cut_lineage(line_data(spark, data_dir))
    prep, tr, _ = _prepared(data.where("split = 'train'"), data.where("split = 'test'"))
    known = {stage.getOutputCol().removesuffix("__idx"): stage.labels for stage in prep.stages if isinstance(stage, StringIndexerModel)}
    names = {(f"{c}__z", -1): c for c in LINE_NUMERIC} | {
        (f"{c}__idx", i): f"{c}={value}" for c, values in known.items() for i, value in enumerate(values)}
    gains = _line_estimator("random_forest", 0).fit(tr).importances()
    rows = sorted(((names[key], gain) for key, gain in gains.items()), key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved best line-profit model to every sales row."""
    model = load_models(spark, data_dir, "line_profit_model", line_profit_model)["best"]
    sales = load_sales(spark, data_dir).select("orderdetailid", *LINE_NUMERIC, *LINE_CATEGORICAL)
    sales = sales.withColumns({c: F.col(c).cast("double") for c in LINE_NUMERIC})
    scored = model.transform(sales)
    prob = L.positive_probability() if "probability" in scored.columns else F.lit(None).cast("double")
    # A learner without probabilities decides by its own prediction.
    return scored.select("orderdetailid", F.coalesce((prob >= 0.5).cast("int"), F.col("prediction").cast("int"))
                         .alias("prediction"),
                         prob.alias("probability"))


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five stratified folds over the training lines, preprocessing refitted per fold."""
    data = cut_lineage(line_data(spark, data_dir).where("split = 'train'").drop("split"))
    folds = cut_lineage(splits.stratified_folds(data, "label", "orderdetailid", k, L.SEED))
    def run_fold(f):
        train, held = folds.where(F.col("fold") != f), folds.where(F.col("fold") == f)
        prep, tr, te = _prepared(train, held)
        fitted, table = _fit_models(LINE_MODELS, tr.count(), tr, te)
        return [(m["model"], f, m["accuracy"], m["f1"], m["auc"]) for m in table.collect()]

    # folds are independent: their fits run concurrently
    with ThreadPoolExecutor(max_workers=k) as pool:
        rows = [r for fold_rows in pool.map(run_fold, range(k)) for r in fold_rows]
    table = spark.createDataFrame(rows, "model string, fold int, accuracy double, f1 double, auc double")
    means = table.groupBy("model").agg(F.lit(-1).alias("fold"), F.avg("accuracy").alias("accuracy"),
                                       F.avg("f1").alias("f1"), F.avg("auc").alias("auc"))
    return table.unionByName(means)


def high_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the above-median order-total label of a line from customer and line attributes."""
    sales = load_sales(spark, data_dir)
    labelled = sales_ops.label_above_median(sales).select("orderdetailid", "high_value")
    numeric, categorical = ["age", "amount", "month"], ["usergender", "region"]
    data = (sales.join(labelled, "orderdetailid")
            .select("orderdetailid", *[F.col(c).cast("double").alias(c) for c in numeric], *categorical,
                    F.col("high_value").cast("double").alias("label")))
    data = cut_lineage(splits.stratified_split(data, "label", "orderdetailid", 0.2, L.SEED))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    n = train.count()
    table, _ = L.run_comparison(train, test, L.preprocessing(numeric, categorical), {
        "logistic_regression": lambda: L.logistic(n),
        "random_forest": lambda: HistogramTrees(
            numberCols=[f"{c}__z" for c in numeric], codeCols=[f"{c}__idx" for c in categorical],
            growth={"trees": 100, "depth": L.MAX_DEPTH, "bootstrap": True, "some_columns": True, "seed": L.SEED}),
    })
    table = cut_lineage(table)
    profiling.write_json_document(table, f"{job_dir(spark, 'high_value_model')}/comparison")
    return table


def recency_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict recency-based churn from frequency and spend (recency itself left out)."""
    labelled = customers.recency_churn_label(load_sales(spark, data_dir))
    feats = ["frequency", "monetary"]
    data = labelled.select("userid", *[F.col(c).cast("double").alias(c) for c in feats],
                           F.col("churn").cast("double").alias("label"))
    data = cut_lineage(splits.stratified_split(data, "label", "userid", 0.2, L.SEED))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    n = train.count()
    table, _ = L.run_comparison(train, test, L.preprocessing(feats, impute=True), {
        "logistic_regression": lambda: L.logistic(n),
        "random_forest": lambda: L.forest(100, L.MAX_DEPTH, numbers=feats),
    })
    table = cut_lineage(table)
    profiling.write_json_document(table, f"{job_dir(spark, 'recency_churn_model')}/comparison")
    return table


# -- panel regressions and forecasts ---------------------------------------------------------

PANEL_KEY = ["region", "itemcode", "year", "month"]


def _panel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = timeseries.region_item_panel(load_sales(spark, data_dir)).withColumn(
        "label", F.col("revenue").cast("double"))
    keyed = panel.withColumn("panel_key", F.concat_ws("|", *[F.col(c).cast("string") for c in PANEL_KEY]))
    split = splits.random_split(keyed, "panel_key", 0.2, L.SEED)
    # Typed from here on, so that ties put month 9 before month 10.
    return split.withColumn("panel_key", F.struct(*PANEL_KEY))


def _panel_linear(train: DataFrame):
    """The scaler of the month index and the exact least-squares fit on region, product and scaled month."""
    scaler = ColumnStandardizer(inputCols=["time_index"], outputCols=["z"]).fit(train)
    return scaler, fit_effects(scaler.transform(train), "region", "itemcode", "z", "label")


def region_item_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Least-squares and nearest-neighbour regressions of monthly panel revenue."""
    data = cut_lineage(_panel_split(spark, data_dir))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    scaler, linear = _panel_linear(train)
    base = job_dir(spark, "region_item_regression")
    scaler.write().overwrite().save(f"{base}/scaler")
    linear.save(f"{base}/linear_regression")
    z_train, z_test = scaler.transform(train), scaler.transform(test)
    lin = linear.predict(z_test).select(F.col("label").alias("actual"), F.col("prediction").alias("forecast"))
    z_train.select("panel_key", "region", "itemcode", "z", "label").write.mode("overwrite").parquet(
        f"{base}/knn_regressor/points")
    nb = panel_neighbors(z_train, z_test, ["region", "itemcode"], "z", "panel_key", k)
    knn = (nb.groupBy("qkey").agg(F.avg("n_label").alias("forecast"))
           .join(z_test.select(F.col("panel_key").alias("qkey"), F.col("label").alias("actual")), "qkey"))
    rows = []
    for name, pairs in (("linear_regression", lin), ("knn_regressor", knn)):
        m = evaluation.regression_metrics(cut_lineage(pairs)).first()
        rows.append((name, m["rows"], m["r2"], m["mae"], m["rmse"], m["smape"]))
    return spark.createDataFrame(rows, "model string, test_rows long, r2 double, mae double, "
                                       "rmse double, smape double")


def region_item_forecast(spark: SparkSession, data_dir: str, steps: int = 6) -> DataFrame:
    """Six-month revenue forecast for every region and product pair from the panel regression."""
    data = cut_lineage(_panel_split(spark, data_dir))
    scaler, linear = _panel_linear(data.where("split = 'train'"))
    last = data.select(F.max("time_index")).scalar()
    pairs = data.select("region", "itemcode").distinct()
    future = pairs.select("region", "itemcode", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    future = future.withColumn("time_index", (last + F.col("step")).cast("int"))
    scored = linear.predict(scaler.transform(future))
    raw = F.col("prediction")
    total = F.floor(F.sum(raw).over(Window.partitionBy("region", "itemcode"))).cast("bigint")
    return scored.select("region", "itemcode", F.col("step").cast("int"), "time_index",
                         F.greatest(raw, F.lit(0.0)).alias("predicted"), total.alias("six_month_total"))


def lag_forecast(spark: SparkSession, data_dir: str, holdout: int = 6) -> DataFrame:
    """Back-test a 100-tree forest on lagged monthly revenue over the last six months."""
    mr = timeseries.monthly_revenue(load_sales(spark, data_dir)).withColumn(
        "revenue", F.col("revenue").cast("double"))
    # one row per calendar month: windows over a few dozen rows
    w = Window.orderBy("month_end")
    feats = mr.select("month_end", "revenue", F.lag("revenue", 1).over(w).alias("lag_1"),
                      F.lag("revenue", 2).over(w).alias("lag_2"),
                      F.avg("revenue").over(w.rowsBetween(-3, -1)).alias("lagged_mean_3"),
                      F.row_number().over(w).alias("_n"),
                      F.row_number().over(Window.orderBy(F.col("month_end").desc())).alias("_back"))
    feats = cut_lineage(feats.where(F.col("_n") > 2))
    train, test = feats.where(F.col("_back") > holdout), feats.where(F.col("_back") <= holdout)
    assembler = VectorAssembler(inputCols=["lag_1", "lag_2", "lagged_mean_3"], outputCol="features")
    rf = RandomForestRegressor(featuresCol="features", labelCol="revenue", numTrees=100, maxDepth=L.MAX_DEPTH,
                               seed=L.SEED)
    model = Pipeline(stages=[assembler, rf]).fit(train)
    return model.transform(test).select("month_end", F.col("revenue").alias("actual"),
                                        F.col("prediction").alias("predicted"))


# -- order-value model with seeded random search ----------------------------------------------

ORDER_FEATURES = ["total_items", "unique_items", "avg_unit_price", "month", "age", "gender_code",
                  "region_code"]
# Hyperparameter grids searched per model family.
SEARCH_GRIDS = {
    "random_forest": {"trees": [100, 200, 300, 500], "depth": [3, 5, 7, 10]},
    "gradient_boosting": {"trees": [100, 200, 300, 500], "depth": [3, 5, 7, 10], "rate": [0.05, 0.1, 0.2]},
}


def order_value_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled orders after the missing-value rules, held out by whole customers."""
    orders = customers.order_dataset(load_sales(spark, data_dir)).where(F.col("userid").isNotNull())
    filled = orders.fillna({"usergender": "NA", "region": "NA"}).fillna(
        0, subset=["avg_unit_price", "month", "age", "totalbasket"])
    data = filled.select("orderid", "userid", *[F.col(c).cast("double").alias(c) for c in ORDER_FEATURES],
                         F.col("profitable").cast("double").alias("label"))
    return splits.group_split(data, "userid", 0.2, L.SEED)


def _family_estimator(family: str, params: dict) -> HistogramTrees:
    kind = {"bootstrap": True, "some_columns": True} if family == "random_forest" else {"boosted": True}
    return HistogramTrees(numberCols=ORDER_FEATURES, codeCols=[], growth={**kind, **params, "seed": L.SEED})


def sample_candidates(grid: dict, n_iter: int, seed: int) -> list[dict]:
    """Seeded sample without replacement of the grid's combinations (all of them if fewer)."""
    import itertools
    import random

    keys = sorted(grid)
    combos = [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]
    return random.Random(seed).sample(combos, min(n_iter, len(combos)))


def _shared_fits(family: str, candidates: list[dict]) -> list[tuple[dict, list[int]]]:
    """The fits that cover all candidates, with the numbers of the candidates that are part of each.

    The first trees of a model are those of a smaller one. Trees of a forest can also be cut at any depth.
    """
    groups: dict[tuple, list[int]] = {}
    for i, params in enumerate(candidates):
        groups.setdefault(() if family == "random_forest" else (params["depth"], params["rate"]), []).append(i)
    return [({**candidates[members[0]], **{p: max(candidates[i][p] for i in members) for p in ("trees", "depth")}}, members)
            for members in groups.values()]


def random_search(spark: SparkSession, train: DataFrame, folds: DataFrame, grids: dict | None = None,
                  n_iter: int = 30, seed: int = L.SEED) -> tuple[DataFrame, dict]:
    """Grouped cross-validation of sampled candidates per family; accuracy per fold.

    ``folds`` maps ``orderid`` to a fold number. Returns one row per candidate and
    the best parameters per family (highest mean accuracy, first sampled on ties).
    Candidates that are part of a larger one are scored on its fit, whose time they report.
    """
    data = cut_lineage(train.join(folds.select("orderid", "fold"), "orderid"))
    top_fold = data.select(F.max("fold")).first()[0]
    k = int(top_fold) + 1 if top_fold is not None else 0
    candidates = {family: sample_candidates(grid, n_iter, seed) for family, grid in (grids or SEARCH_GRIDS).items()}
    fits = [(family, params, members, fold) for family, sampled in candidates.items()
            for params, members in _shared_fits(family, sampled) for fold in range(k)]

    def run(fit):
        family, params, members, fold = fit
        began = time.time()
        model = _family_estimator(family, params).fit(data.where(F.col("fold") != fold))
        seconds = time.time() - began
        parts = [(candidates[family][i]["trees"], candidates[family][i]["depth"] if family == "random_forest" else None)
                 for i in members]
        found = model.accuracies(data.where(F.col("fold") == fold), parts)
        return {(family, i, fold): (accuracy, seconds) for i, accuracy in zip(members, found)}

    # The longest fits start first, so that none is left running alone at the end.
    fits.sort(key=lambda fit: -fit[1]["trees"] * fit[1]["depth"])
    with ThreadPoolExecutor(max_workers=spark.sparkContext.defaultParallelism) as pool:
        results = {key: value for part in pool.map(run, fits) for key, value in part.items()}
    rows, best = [], {}
    for family, sampled in candidates.items():
        scores = [[results[family, i, fold][0] for fold in range(k)] for i in range(len(sampled))]
        means = [sum(s) / k if k else 0.0 for s in scores]
        for i, params in enumerate(sampled):
            spread = (sum((s - means[i]) ** 2 for s in scores[i]) / k) ** 0.5 if k else 0.0
            seconds = sum(results[family, i, fold][1] for fold in range(k)) / k if k else 0.0
            rows.append((family, i, json.dumps(params, sort_keys=True), scores[i], means[i], spread,
                         1 + sum(other > means[i] for other in means), seconds))
        best[family] = sampled[means.index(max(means))]
    table = spark.createDataFrame(rows, "family string, candidate int, params string, fold_scores array<double>, "
                                        "mean_score double, std_score double, rank int, fit_seconds double")
    return table, best


def order_value_search(spark: SparkSession, data_dir: str, n_iter: int = 30) -> DataFrame:
    """Seeded random search of forest and boosting settings on grouped folds of the training orders.

    Writes the candidates as a delimited report and saves the best model of each family, refitted on all
    training orders. All this is done once per version of the raw files.
    """
    def search() -> DataFrame:
        train = cut_lineage(order_value_data(spark, data_dir).where("split = 'train'"))
        folds = splits.group_folds(train.select("orderid", "userid"), "userid", 5)
        table, best = random_search(spark, train, folds, n_iter=n_iter)
        base = job_dir_for(spark, data_dir, f"random_search/{n_iter}")
        write_delimited(table.withColumn("fold_scores", F.array_join(F.col("fold_scores").cast("array<string>"), "|")),
                        f"{base}/candidates")
        for family, params in best.items():
            _family_estimator(family, params).fit(train).write().overwrite().save(f"{base}/best/{family}")
        return table

    return stored_result(spark, data_dir, f"random_search/{n_iter}", search)


def order_value_model(spark: SparkSession, data_dir: str, n_iter: int = 30) -> DataFrame:
    """Forest and boosting models of the above-median order label, tuned on training orders."""
    table = order_value_search(spark, data_dir, n_iter)
    best = table.where("rank = 1").groupBy("family").agg(F.min_by("params", "candidate").alias("params"))
    test = cut_lineage(order_value_data(spark, data_dir).where("split = 'test'"))
    base = job_dir_for(spark, data_dir, "order_value_model")
    rows = []
    for family in SEARCH_GRIDS:
        model = HistogramTreesModel.load(f"{job_dir_for(spark, data_dir, f'random_search/{n_iter}')}/best/{family}")
        model.write().overwrite().save(f"{base}/models/{family}")
        scored = cut_lineage(model.transform(test).select("label", "prediction", L.positive_probability().alias("score")))
        rows.append(L.metrics_row(scored, family))
    result = cut_lineage(L.union_all(rows))
    profiling.write_json_document(result.join(best.withColumnRenamed("family", "model"), "model"), f"{base}/test_metrics")
    return result
