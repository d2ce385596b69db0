"""Feature preparation: scaling, imputation, encodings and class weights.

The fitted pieces (means and deviations, fill values, category lists) are
small tables computed by one aggregation each; they are applied with
built-in column expressions or a broadcast join, and can be stored as
Parquet for reuse on new rows. ``ColumnStandardizer`` and ``FillMissing``
are ``pyspark.ml`` estimators so they can sit inside saved pipelines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.operators.customers import sorted_codes
from shopmetrics.operators.ranking import exact_quantiles


# -- population z-scores ----------------------------------------------------------------------

def scaling_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: mean and population standard deviation of its non-null values."""
    agg = df.agg(*[x for c in cols for x in (
        F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
        F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"),
                 F.col(f"s_{c}").alias("std")) for c in cols])))


def zscore(x: Column, mean, std) -> Column:
    """(x - mean) / std, 0 when std is 0, null when x is null."""
    return F.when(x.isNull(), None).when(std == 0, 0.0).otherwise((x.cast("double") - mean) / std)


def apply_scaling(df: DataFrame, stats: DataFrame, cols: Sequence[str],
                  names: Sequence[str] | None = None) -> DataFrame:
    """Scale ``cols`` with stored statistics (a one-row pivot broadcast to every row)."""
    names = list(names or cols)
    wide = stats.groupBy().agg(*[x for c in cols for x in (
        F.max(F.when(F.col("column_name") == c, F.col("mean"))).alias(f"_m_{c}"),
        F.max(F.when(F.col("column_name") == c, F.col("std"))).alias(f"_s_{c}"))])
    out = df
    for c, name in zip(cols, names):
        out = out.withColumn(name, zscore(F.col(c), wide.select(f"_m_{c}").scalar(),
                                          wide.select(f"_s_{c}").scalar()))
    return out


class _StandardizerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale",
                      typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "scaled column names",
                       typeConverter=TypeConverters.toListString)


class ColumnStandardizerModel(Model, _StandardizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted means and population deviations to numeric columns."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations",
                 typeConverter=TypeConverters.toListFloat)

    def __init__(self):
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, outs = self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols)
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        return dataset.withColumns({o: zscore(F.col(c), F.lit(m), F.lit(s))
                                    for c, o, m, s in zip(cols, outs, means, stds)})


class ColumnStandardizer(Estimator, _StandardizerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores with the population deviation; a constant column scales to 0."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnStandardizerModel:
        cols = self.getOrDefault(self.inputCols)
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else cols
        row = dataset.agg(*[x for c in cols for x in (
            F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double")))]).first()
        model = ColumnStandardizerModel()
        model._set(inputCols=cols, outputCols=outs,
                   means=[float(row[2 * i] or 0.0) for i in range(len(cols))],
                   stds=[float(row[2 * i + 1] or 0.0) for i in range(len(cols))])
        return model


# -- imputation -------------------------------------------------------------------------------

def fill_values(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """One row per column: exact median (numbers) or most frequent value (categories)."""
    parts = []
    if numeric:
        long = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
            [], list(numeric), "column_name", "value")
        med = exact_quantiles(long, "value", [0.5], group_cols=["column_name"])
        names = df.sparkSession.createDataFrame([(c,) for c in numeric], "column_name string")
        parts.append(names.join(med, "column_name", "left").select(
            "column_name", F.col("value").alias("number"), F.lit(None).cast("string").alias("text")))
    for c in categorical:
        top = (df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("v"))
               .agg(F.count("*").alias("n")))
        best = top.agg(F.min_by("v", F.struct(-F.col("n"), F.col("v"))).alias("text"))
        parts.append(best.select(F.lit(c).alias("column_name"),
                                 F.lit(None).cast("double").alias("number"), "text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_fill(df: DataFrame, fills: DataFrame, numeric: Sequence[str],
               categorical: Sequence[str]) -> DataFrame:
    wide = fills.groupBy().agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("number"))).alias(f"_n_{c}") for c in numeric
    ], *[F.max(F.when(F.col("column_name") == c, F.col("text"))).alias(f"_t_{c}") for c in categorical])
    out = df
    for c in numeric:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), wide.select(f"_n_{c}").scalar()))
    for c in categorical:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), wide.select(f"_t_{c}").scalar()))
    return out


EMPTY_CATEGORY = "(empty)"


class _FillParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "median-filled columns",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "mode-filled columns",
                            typeConverter=TypeConverters.toListString)


class FillMissingModel(Model, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls with fitted medians and most frequent values."""

    numberFills = Param(Params._dummy(), "numberFills", "medians", typeConverter=TypeConverters.toListFloat)
    textFills = Param(Params._dummy(), "textFills", "modes", typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nums, cats = self.getOrDefault(self.numericCols), self.getOrDefault(self.categoricalCols)
        nf, tf = self.getOrDefault(self.numberFills), self.getOrDefault(self.textFills)
        cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in zip(nums, nf)}
        # an empty text stays its own category, under a printable name
        cols.update({c: F.when(F.col(c) == "", EMPTY_CATEGORY).otherwise(
            F.coalesce(F.col(c).cast("string"), F.lit(v))) for c, v in zip(cats, tf)})
        return dataset.withColumns(cols)


class FillMissing(Estimator, _FillParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median imputation for numbers, most-frequent (smallest on ties) for categories."""

    @keyword_only
    def __init__(self, numericCols: list[str] | None = None, categoricalCols: list[str] | None = None):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FillMissingModel:
        nums, cats = self.getOrDefault(self.numericCols), self.getOrDefault(self.categoricalCols)
        # one row per column: a short list of fill values
        rows = {r["column_name"]: r for r in fill_values(dataset, nums, cats).collect()}
        model = FillMissingModel()
        model._set(numericCols=nums, categoricalCols=cats,
                   numberFills=[float(rows[c]["number"]) if rows[c]["number"] is not None else 0.0
                                for c in nums],
                   textFills=[rows[c]["text"] if rows[c]["text"] is not None else "NA" for c in cats])
        return model


# -- encodings and weights --------------------------------------------------------------------

def one_hot(df: DataFrame, col: str, key: str, categories: DataFrame | None = None) -> DataFrame:
    """Index in ascending binary order of known values and an indicator array; unknown -> zeros."""
    cats = categories if categories is not None else category_list(df, col)
    k = cats.select(F.count("*")).scalar()
    joined = df.join(F.broadcast(cats.select(F.col("value").alias(col), F.col("index"))), col, "left")
    idx = F.col("index")
    zeros = F.array_repeat(F.lit(0), k.cast("int"))
    hot = F.concat(F.array_repeat(F.lit(0), idx), F.array(F.lit(1)),
                   F.array_repeat(F.lit(0), (k - idx - 1).cast("int")))
    return joined.select(key, idx.cast("int").alias(f"{col}_index"),
                         F.when(idx.isNull(), zeros).otherwise(hot).alias(f"{col}_onehot"))


def category_list(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based position in binary order."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    # one row per category: a small table
    return vals.withColumn("index", (F.row_number().over(Window.orderBy("value")) - 1).cast("int"))


def label_encode(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Zero-based codes in ascending binary order per column, null read as 'nan'."""
    out = df.select(key, *cols)
    for c in cols:
        codes = sorted_codes(df, c, f"_{c}_code")
        out = (out.withColumn("_k", F.coalesce(F.col(c).cast("string"), F.lit("nan")))
               .join(F.broadcast(codes.withColumnRenamed(c, "_k")), "_k", "left").drop("_k"))
    return out


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight n / (classes * rows) per class and negatives / positives."""
    counts = df.groupBy(label).agg(F.count("*").alias("rows"))
    totals = counts.agg(F.sum("rows").alias("n"), F.count("*").alias("c"),
                        F.sum(F.when(F.col(label) == 1, F.col("rows"))).alias("pos"),
                        F.sum(F.when(F.col(label) == 0, F.col("rows"))).alias("neg"))
    n, c = totals.select("n").scalar(), totals.select("c").scalar()
    pos, neg = totals.select("pos").scalar(), totals.select("neg").scalar()
    return counts.select(
        F.col(label).cast("int").alias(label), "rows",
        (n / (c * F.col("rows"))).cast("double").alias("weight"),
        F.when(F.coalesce(pos, F.lit(0)) > 0, F.coalesce(neg, F.lit(0)) / pos).cast("double")
        .alias("scale_pos_weight"))


def handle_missing(orders: DataFrame) -> DataFrame:
    """Drop orders without a customer; 'NA' for missing categories, 0 for missing numbers."""
    kept = orders.where(F.col("userid").isNotNull())
    return kept.select(
        "orderid", "userid",
        F.coalesce("usergender", F.lit("NA")).alias("usergender"),
        F.coalesce("region", F.lit("NA")).alias("region"),
        F.coalesce("avg_unit_price", F.lit(0.0)).alias("avg_unit_price"),
        F.coalesce("totalbasket", F.lit(0).cast("decimal(18,2)")).alias("totalbasket"),
        F.coalesce("month", F.lit(0)).cast("int").alias("month"),
        F.coalesce("age", F.lit(0)).cast("int").alias("age"))
