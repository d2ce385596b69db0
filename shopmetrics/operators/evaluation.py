"""Evaluation of scored tables: classification metrics, curves and regression errors.

A scored table has a 0/1 ``label``, a numeric ``score`` and a 0/1
``prediction``. Curves and the rank-based ROC area are computed over the
distinct scores with bucketed running sums, so no single task sorts the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.customers import future_labels, rfm_snapshot
from shopmetrics.operators.ranking import with_position


def recency_scores(sales: DataFrame) -> DataFrame:
    """Stand-in scores for snapshot customers: 1 / (1 + recency_days / 30).

    The label is whether the customer bought in the following 90 days and the
    prediction thresholds the score at 0.5. Used to exercise the evaluation
    jobs without a trained model.
    """
    snap = rfm_snapshot(sales).select("userid", "recency_days")
    labels = future_labels(sales).select("userid", F.col("purchase_next90").alias("label"))
    score = 1.0 / (1.0 + F.col("recency_days").cast("double") / 30.0)
    return (snap.join(labels, "userid").select(
        "userid", F.col("label").cast("int"), score.alias("score"),
        F.when(score >= 0.5, 1).otherwise(0).alias("prediction")))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b).otherwise(0.0)


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, with running totals from the top."""
    per = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    return with_position(per, "score", descending=True, weight="pos", out="cum_pos",
                         extra_sums=[("neg", "cum_neg")])


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> Column:
    """Probability a random positive outscores a random negative (ties count half), as a scalar."""
    sc = score_counts(scored, label, score)
    # negatives strictly below a score = all negatives - negatives at or above it
    tot = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n"))
    p, n = tot.select("p").scalar(), tot.select("n").scalar()
    terms = sc.select((F.col("pos") * ((n - F.col("cum_neg")) + 0.5 * F.col("neg"))).alias("_t"))
    num = terms.agg(F.sum("_t").alias("u")).select("u").scalar()
    return F.when((p > 0) & (n > 0), num / (p * n))


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                           score: str | None = "score") -> DataFrame:
    """Rows, accuracy and positive-class precision, recall, F1, plus ROC area when scored."""
    y, yhat = F.col(label), F.col(prediction)
    agg = scored.agg(
        F.count("*").alias("rows"), F.count_if(y == yhat).alias("_ok"),
        F.count_if((y == 1) & (yhat == 1)).alias("tp"), F.count_if((y != 1) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat != 1)).alias("fn"))
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    auc = roc_auc(scored, label, score) if score else F.lit(None).cast("double")
    return agg.select("rows", _safe_div(F.col("_ok"), F.col("rows")).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                      auc.cast("double").alias("auc"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) pair in {0, 1} x {0, 1}, zeros included."""
    y, yhat = F.col(label), F.col(prediction)
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = scored.agg(*[F.count_if((y == a) & (yhat == p)).alias(f"c{a}{p}") for a, p in cells])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("count"))
        for a, p in cells])))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    y, yhat = F.col(label), F.col(prediction)
    agg = scored.agg(F.count("*").alias("n"), F.count_if(y == yhat).alias("ok"), *[
        x for c in (0, 1) for x in (
            F.count_if((y == c) & (yhat == c)).alias(f"tp{c}"),
            F.count_if(yhat == c).alias(f"pp{c}"),
            F.count_if(y == c).alias(f"s{c}"))])
    rows = []
    for c in (0, 1):
        p = _safe_div(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = _safe_div(F.col(f"tp{c}"), F.col(f"s{c}"))
        f = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
        agg = agg.withColumns({f"p{c}": p, f"r{c}": r, f"f{c}": f})
    n = F.col("n")

    def mean(m: str) -> Column:
        return (F.col(f"{m}0") + F.col(f"{m}1")) / 2.0

    def weighted(m: str) -> Column:
        return _safe_div(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), n)

    for c in (0, 1):
        rows.append(F.struct(F.lit(str(c)).alias("class"), F.col(f"p{c}").alias("precision"),
                             F.col(f"r{c}").alias("recall"), F.col(f"f{c}").alias("f1"),
                             F.col(f"s{c}").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         _safe_div(F.col("ok"), n).alias("f1"), n.alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("class"), mean("p").alias("precision"),
                         mean("r").alias("recall"), mean("f").alias("f1"), n.alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("class"), weighted("p").alias("precision"),
                         weighted("r").alias("recall"), weighted("f").alias("f1"), n.alias("support")))
    return agg.select(F.inline(F.array(*rows)))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(fpr, tpr) at every distinct score threshold, from the top; point 0 is the origin."""
    sc = score_counts(scored, label, score)
    tot = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n"))
    p, n = tot.select("p").scalar(), tot.select("n").scalar()
    ordered = with_position(sc.select("score", "cum_pos", "cum_neg"), "score", descending=True,
                            out="point_no")
    valid = (p > 0) & (n > 0)
    points = ordered.select(
        F.col("point_no").cast("int"), F.col("score").alias("threshold"),
        F.when(valid, F.col("cum_neg") / n).alias("fpr"),
        F.when(valid, F.col("cum_pos") / p).alias("tpr"))
    origin = tot.select(F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct threshold with step-wise average precision."""
    sc = score_counts(scored, label, score)
    p = scored.select(F.count_if(F.col(label) == 1)).scalar()
    ordered = with_position(sc, "score", descending=True, out="point_no")
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    ap = ordered.select(F.sum(F.col("pos") / p * precision)).scalar()
    return ordered.select(
        F.col("point_no").cast("int"), F.col("score").alias("threshold"),
        precision.cast("double").alias("precision"),
        F.when(p > 0, F.col("cum_pos") / p).alias("recall"),
        F.when(p > 0, ap).alias("average_precision"))


EPS = 2.220446049250313e-16


def regression_metrics(pairs: DataFrame, actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """R2, MAE, RMSE, MAPE and SMAPE, plus MAPE and RMSE on the log1p scale."""
    a, f = F.col(actual).cast("double"), F.col(forecast).cast("double")
    la, lf = F.log1p(F.greatest(a, F.lit(0.0))), F.log1p(F.greatest(f, F.lit(0.0)))
    err = a - f
    agg = pairs.agg(
        F.count("*").alias("rows"),
        F.sum(err * err).alias("sse"), (F.var_pop(a) * F.count(a)).alias("sst"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (100 * F.avg(F.abs(err) / F.greatest(F.abs(a + 1e-6), F.lit(EPS)))).alias("mape"),
        (100 * F.avg(2 * F.abs(f - a) / (F.abs(a) + F.abs(f) + 1e-8))).alias("smape"),
        (100 * F.avg(F.abs(la - lf) / F.greatest(F.abs(la), F.lit(EPS)))).alias("log_mape"),
        F.sqrt(F.avg((la - lf) * (la - lf))).alias("log_rmse"))
    return agg.select("rows", F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
                      "mae", "rmse", "mape", "smape", "log_mape", "log_rmse")


def spend_forecast_pairs(sales: DataFrame) -> DataFrame:
    """Stand-in value forecast: past spend scaled to 90 days, against actual 90-day revenue."""
    snap = rfm_snapshot(sales).select("userid", "monetary")
    labels = future_labels(sales).select("userid", "future_revenue")
    return snap.join(labels, "userid").select(
        "userid", F.col("future_revenue").cast("double").alias("actual"),
        (F.col("monetary").cast("double") * 90.0 / 365.0).alias("forecast"))
