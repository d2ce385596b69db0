"""Shared pieces of the model-training jobs.

Training runs as ``pyspark.ml`` pipelines on Spark; only fitted parameters and
metric rows reach the driver. Test metrics are computed by the distributed
evaluation operators on the scored test rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators import evaluation
from shopmetrics.operators.features import ColumnStandardizer, FillMissing
from shopmetrics.operators.histogram_trees import HistogramTrees
from shopmetrics.session import cut_lineage

SEED = 42
# Trees that may grow without a limit grow to this depth.
MAX_DEPTH = 30
# Customer features of the profit models.
RFM = ("recency_days", "frequency", "monetary")


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Add n / (classes * class rows) as a row weight, counted over the training rows of a ``split``."""
    train = df.where("split = 'train'") if "split" in df.columns else df
    counts = train.groupBy(label).agg(F.count("*").alias("_nc"))
    n = train.select(F.count("*")).scalar()
    c = counts.select(F.count("*")).scalar()
    weights = counts.select(label, (n / (c * F.col("_nc"))).cast("double").alias(out))
    return df.join(F.broadcast(weights), label, "left")


def preprocessing(numeric: Sequence[str], categorical: Sequence[str] = (), impute: bool = True,
                  features: str = "features") -> list:
    """Imputation, population scaling and one-hot encoding stages ending in one vector.

    Numbers are median-filled and standardised; categories are filled with the
    most frequent value and one-hot encoded with one slot per training value
    (an unseen value encodes as all zeros).
    """
    stages: list = []
    if impute:
        stages.append(FillMissing(numericCols=list(numeric), categoricalCols=list(categorical)))
    scaled = [f"{c}__z" for c in numeric]
    stages.append(ColumnStandardizer(inputCols=list(numeric), outputCols=scaled))
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__oh", dropLast=True))
        encoded.append(f"{c}__oh")
    stages.append(VectorAssembler(inputCols=scaled + encoded, outputCol=features, handleInvalid="keep"))
    return stages


def logistic(n_train: int, weight: str | None = None, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression with penalty 1 / (C * n), the per-row form of C = 1."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000,
                            regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                            standardization=False)
    return lr.setWeightCol(weight) if weight else lr


def trees_on(numbers: Sequence[str], weight: str | None = None, **growth) -> HistogramTrees:
    """Trees on numbers that ``preprocessing`` has scaled."""
    return HistogramTrees(numberCols=[f"{c}__z" for c in numbers], codeCols=[], growth={**growth, "seed": SEED}, weightCol=weight)


def forest(trees: int, depth: int = 12, weight: str | None = None, numbers: Sequence[str] = RFM) -> HistogramTrees:
    """A bootstrapped forest that tries the square root of all columns at each node."""
    return trees_on(numbers, weight, trees=trees, depth=depth, bootstrap=True, some_columns=True)


def classifier(name: str, n_train: int, weight: str | None = None):
    """The estimator behind each model name of the comparisons."""
    if name == "logistic_regression":
        return logistic(n_train, weight)
    if name == "decision_tree":
        return trees_on(RFM, depth=MAX_DEPTH)
    if name == "random_forest":
        return forest(100, MAX_DEPTH, weight)
    if name == "gradient_boosting":
        return trees_on(RFM, trees=100, depth=3, boosted=True, rate=0.1)
    if name == "naive_bayes":
        return NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian")
    raise ValueError(f"unknown classifier {name}")


def metrics_row(scored: DataFrame, model: str, has_probability: bool = True) -> DataFrame:
    """Accuracy, class-1 precision, recall, F1 and ROC AUC of scored test rows, one row."""
    s = scored.select(F.col("label").cast("int").alias("label"),
                      F.col("prediction").cast("int").alias("prediction"),
                      (F.col("score") if has_probability else F.col("prediction")).cast("double").alias("score"))
    m = evaluation.classification_metrics(s)
    return m.select(F.lit(model).alias("model"), F.col("rows").alias("test_rows"),
                    "accuracy", "precision", "recall", "f1", "auc")


def fit_score(stages: list, estimator, train: DataFrame, test: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit preprocessing and model on ``train``; score ``test`` with class and P(class 1)."""
    model = Pipeline(stages=[*stages, estimator]).fit(train)
    scored = model.transform(test)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", positive_probability())
    else:
        scored = scored.withColumn("score", F.col("prediction").cast("double"))
    return model, scored


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def run_comparison(train: DataFrame, test: DataFrame, stages: list,
                   models: dict[str, Callable[[], object]]) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit each model on the same split; one metrics row per model."""
    rows, fitted = [], {}
    for name, make in models.items():
        model, scored = fit_score(stages, make(), train, test)
        fitted[name] = model
        # Metrics read the scores several times, which must not walk the trees again.
        rows.append(metrics_row(cut_lineage(scored.select("label", "prediction", "score")), name))
    return union_all(rows), fitted


def linear_svc(n_train: int) -> LinearSVC:
    return LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1),
                     maxIter=200)
