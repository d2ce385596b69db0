"""Tree classifiers grown from sums per node and value.

Numbers are cut into bins and categories stay single indices, so a row has one
small integer for each column instead of thousands of indicators. For every
level, each task adds up its rows by node and value, the sums are shuffled by
node, and only the best split of each node reaches the driver. A category split
sets one category apart from all others, which is the split of its indicator
column. All trees of a forest grow at once; boosted trees grow one by one.
Training sets small enough for one task grow all their trees there by the same
steps, so that many settings can be fitted side by side.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.session import cut_lineage

BINS = 32
ROUNDS_PER_STORE = 20
ROWS_PER_TASK = 100_000
ROWS_DRAWN_SINGLY = 100_000  # above, a bootstrapped tree draws once for all equal rows
ROWS_AT_ONCE = 500_000  # counted once for each tree
_SPLIT = "node bigint, column int, cut int, gain double, left array<double>, total array<double>"
_SPLIT_FIELDS = pa.schema([("node", pa.int64()), ("column", pa.int32()), ("cut", pa.int32()), ("gain", pa.float64()),
                           ("left", pa.list_(pa.float64())), ("total", pa.list_(pa.float64()))])


class Growth(NamedTuple):
    """How trees grow. ``boosted`` trees correct the ones before them; others vote."""
    trees: int = 1
    depth: int = 30
    boosted: bool = False
    rate: float = 0.1
    second_order: bool = False   # splits and leaves weigh rows by curvature, with ``penalty``
    penalty: float = 0.0
    min_rows: float = 1.0
    some_columns: bool = False   # each node tries the square root of all columns, indicators counted singly
    bootstrap: bool = False
    share: float = 1.0           # of rows for each boosted tree
    random_cuts: bool = False    # one cut per node and number, drawn inside the node's range
    seed: int = 42


class Columns(NamedTuple):
    """Cut points of each number and how many categories each code has."""
    bounds: list[np.ndarray]
    categories: np.ndarray

    def offsets(self) -> np.ndarray:
        """First cell of each column in a node's sums; the last entry is the cell of its totals."""
        return np.r_[0, np.cumsum([*(len(b) + 1 for b in self.bounds), *self.categories])].astype(np.int64)

    def binned(self, numbers: np.ndarray, codes: np.ndarray) -> np.ndarray:
        binned = [np.searchsorted(bounds, numbers[:, i]) for i, bounds in enumerate(self.bounds)]
        return np.column_stack([*binned, codes]).astype(np.int32)


class Trees:
    """Nodes of all trees in one table: split column (-1: leaf), cut, first child (the second follows), value."""

    def __init__(self, numbers: int):
        self.numbers, self.roots = numbers, np.empty(0, np.int64)
        self.column, self.cut, self.child = (np.empty(0, np.int64) for _ in range(3))
        self.value, self.gain = np.empty(0), np.empty(0)
        self.tree = np.empty(0, np.int64)   # root of each node's tree
        self.mark = np.empty(0, np.uint64)  # names a node's place in its tree, for draws that don't depend on other trees

    def add(self, values: np.ndarray, marks: np.ndarray, trees: np.ndarray | None = None) -> np.ndarray:
        """Append leaves of the given trees, or roots; returns their numbers."""
        first, count = len(self.column), len(values)
        self.tree = np.concatenate([self.tree, np.arange(first, first + count) if trees is None else trees])
        self.mark = np.concatenate([self.mark, marks])
        for name, fill in (("column", -1), ("cut", -1), ("child", -1), ("value", values), ("gain", 0.0)):
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, np.full(count, fill, old.dtype) if np.isscalar(fill) else fill]))
        return np.arange(first, first + count)

    def leaves(self, bins: np.ndarray, roots: np.ndarray, depth: int | None = None) -> np.ndarray:
        """The leaf of each row in each of the trees that start at ``roots``, or its node at ``depth`` if that is higher."""
        node, level = np.tile(roots, len(bins)), 0
        place = np.flatnonzero(self.column[node] >= 0)
        row, at = place // max(len(roots), 1), node[place]
        while len(row) and level != depth:
            level += 1
            column, cut = self.column[at], self.cut[at]
            value = bins[row, column]
            at = self.child[at] + np.where(column < self.numbers, value > cut, value != cut)
            node[place] = at
            inner = self.column[at] >= 0
            place, row, at = place[inner], row[inner], at[inner]
        return node.reshape(len(bins), len(roots))

    @classmethod
    def joined(cls, blocks: list[Trees]) -> Trees:
        """All trees of the blocks in one table, in their order."""
        whole = cls(blocks[0].numbers)
        firsts = np.cumsum([0, *(len(b.column) for b in blocks[:-1])])
        for name in ("column", "cut", "value", "gain", "mark"):
            setattr(whole, name, np.concatenate([getattr(b, name) for b in blocks]))
        whole.child = np.concatenate([np.where(b.child < 0, -1, b.child + first) for b, first in zip(blocks, firsts)])
        for name in ("tree", "roots"):
            setattr(whole, name, np.concatenate([getattr(b, name) + first for b, first in zip(blocks, firsts)]))
        return whole


def _draws(*parts: np.ndarray | int) -> np.ndarray:
    """Repeatable random 64-bit numbers for each combination of the parts."""
    mixed = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for part in parts:
            mixed = (mixed ^ np.asarray(part).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            mixed = mixed ^ (mixed >> np.uint64(32))
    return mixed


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -score))


def _poisson(mean: float, draw: np.ndarray) -> np.ndarray:
    """The Poisson numbers that belong to uniform draws."""
    if mean == 1:  # nearly all rows: no more than 7
        return np.searchsorted(np.cumsum(np.exp(-1) / np.array([1, 1, 2, 6, 24, 120, 720])), draw)
    reach = 10 * mean ** 0.5
    values = np.arange(max(int(mean - reach), 0), int(mean + reach) + 10)
    chance = np.cumsum(np.r_[0.0, np.log(mean / values[1:])])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return values[np.searchsorted(chance[:-1] / chance[-1], draw)]


def _copies(keys: np.ndarray, times: np.ndarray, trees: np.ndarray, growth: Growth) -> np.ndarray:
    """How often each tree sees each row: a bootstrap draw, or a share of the rows. ``trees`` holds the marks of roots.

    The draws of ``times`` equal rows add up to one Poisson number with that mean.
    """
    if not growth.bootstrap and growth.share >= 1:
        return np.ones((len(keys), len(trees)))
    draw = _draws(keys[:, None], trees[None, :], growth.seed) / 2.0 ** 64
    if not growth.bootstrap:
        return (draw < growth.share).astype(float)
    copies = np.empty(draw.shape)
    for count in np.unique(times):
        copies[times == count] = _poisson(count, draw[times == count])
    return copies


def _tried(marks: np.ndarray, columns: Columns, growth: Growth) -> np.ndarray | None:
    """Sorted (place in ``marks``, column) pairs that each open node may split on; None: all of them."""
    if not growth.some_columns:
        return None
    count = len(columns.bounds) + int(columns.categories.sum())
    drawn = _draws(marks[:, None], np.arange(int(np.ceil(np.sqrt(count))))[None, :], growth.seed + 1) % np.uint64(count)
    return np.unique(np.arange(len(marks))[:, None] * count + drawn.astype(np.int64))


def _grouped(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells below ``size`` in order, and the place of each entry among them."""
    if size > 4 * len(cells):
        return np.unique(cells, return_inverse=True)
    found = np.bincount(cells, minlength=size) > 0
    return np.flatnonzero(found), (np.cumsum(found) - 1)[cells]


def _level_sums(trees: Trees, roots: np.ndarray, done: np.ndarray, nodes: np.ndarray, columns: Columns, growth: Growth):
    """Rows, gradients and curvatures by open node and value, for the rows of one task."""
    offsets, numbers = columns.offsets(), len(columns.bounds)
    width, count = offsets[-1] + 1, numbers + int(columns.categories.sum())
    place = np.full(len(trees.column), -1)
    place[nodes] = np.arange(len(nodes))
    tried = _tried(trees.mark[nodes], columns, growth)
    # Numbers count as one column each, and so does every single category.
    singles = np.r_[np.arange(numbers), numbers + offsets[numbers:-1] - offsets[numbers]]
    step = max(ROWS_AT_ONCE // len(roots), 1)

    def add_up(batches):
        for batch in (whole.slice(i, step) for whole in batches for i in range(0, whole.num_rows, step)):
            bins = batch["bins"].flatten().to_numpy().reshape(batch.num_rows, -1)
            label, weight, score = (batch[c].to_numpy() for c in ("label", "weight", "score"))
            slope, curve = label, np.ones(len(label))
            if growth.boosted:
                share = _sigmoid(score + trees.value[trees.leaves(bins, done)].sum(axis=1))
                slope, curve = label - share, share * (1 - share)
            at = place[trees.leaves(bins, roots)]
            copies = _copies(batch["key"].to_numpy(), batch["times"].to_numpy(), trees.mark[roots], growth) * weight[:, None]
            row, tree = np.nonzero((at >= 0) & (copies > 0))
            at, copies = at[row, tree], copies[row, tree]
            value = bins[row]
            known = value < np.diff(offsets)
            if tried is not None:
                wanted = at[:, None] * count + singles + np.where(np.arange(len(singles)) < numbers, 0, value)
                known &= tried[np.minimum(np.searchsorted(tried, wanted), len(tried) - 1)] == wanted
            cells = np.column_stack([at[:, None] * width + offsets[:-1] + value, at * width + offsets[-1]])
            cells, rows = cells.ravel(), np.repeat(np.arange(len(at)), len(offsets))
            if not known.all():
                known = np.column_stack([known, np.ones(len(at), bool)]).ravel()
                cells, rows = cells[known], rows[known]
            cells, inverse = _grouped(cells, len(nodes) * width)
            sums = [np.bincount(inverse, (copies * part)[rows], len(cells))
                    for part in (np.ones(len(row)), slope[row], curve[row])]
            yield pa.RecordBatch.from_arrays([pa.array(cells // width), pa.array(cells), *map(pa.array, sums)],
                                             ["place", "cell", "rows", "slope", "curve"])

    return add_up


def _best_splits(nodes: np.ndarray, marks: np.ndarray, columns: Columns, growth: Growth):
    """The best split of each node whose sums reach this task."""
    offsets, numbers = columns.offsets(), len(columns.bounds)
    width = offsets[-1] + 1

    def choose(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        cells, inverse = _grouped(table["cell"].to_numpy(), len(nodes) * width)
        if not len(cells):
            return
        sums = np.stack([np.bincount(inverse, table[c].to_numpy(), len(cells)) for c in ("rows", "slope", "curve")])
        at, value = np.divmod(cells, width)
        is_total = value == width - 1
        total = sums[:, is_total][:, np.searchsorted(at[is_total], at)]
        column = np.searchsorted(offsets, value, side="right") - 1
        group = at * len(offsets) + column
        starts = np.r_[True, group[1:] != group[:-1]]
        first = np.flatnonzero(starts)[np.cumsum(starts) - 1]
        running = np.concatenate([np.zeros((3, 1)), np.cumsum(sums, axis=1)], axis=1)
        number = column < numbers
        left = np.where(number, running[:, 1:] - running[:, first], sums)
        cut = value - offsets[np.minimum(column, len(offsets) - 1)]
        allowed = ~is_total
        if growth.random_cuts:
            last = np.searchsorted(group, group, side="right") - 1
            span = cut[last] - cut[first]
            drawn = cut[first] + (_draws(marks[at], column, growth.seed + 2) % np.maximum(span, 1).astype(np.uint64)).astype(np.int64)
            following = np.r_[cut[1:], 0]
            allowed &= ~number | ((cut <= drawn) & (np.arange(len(cut)) < last) & (following > drawn))
            cut = np.where(number, drawn, cut)
        right = total - left
        by = 2 if growth.second_order else 0

        def worth(part):
            return part[1] ** 2 / np.maximum(part[by] + growth.penalty, 1e-12)

        gain = np.where(allowed & (left[0] >= growth.min_rows) & (right[0] >= growth.min_rows - 1e-9) & (right[0] > 1e-9),
                        worth(left) + worth(right) - worth(total), -1)
        starts = np.r_[True, at[1:] != at[:-1]]
        most = np.maximum.reduceat(gain, np.flatnonzero(starts))
        most = (most - 1e-9 * np.abs(most))[np.cumsum(starts) - 1]
        best = np.flatnonzero(gain >= most)  # the first of equal splits, however their sums were rounded
        best = best[np.r_[True, at[best][1:] != at[best][:-1]]]
        best = best[gain[best] > 1e-9]
        yield pa.RecordBatch.from_arrays([
            pa.array(nodes[at[best]]), pa.array(column[best].astype(np.int32)), pa.array(cut[best].astype(np.int32)),
            pa.array(gain[best]), *(pa.ListArray.from_arrays(np.arange(0, 3 * len(best) + 1, 3, dtype=np.int32), part[:, best].T.ravel())
                                    for part in (left, total))], ["node", "column", "cut", "gain", "left", "total"])

    return choose


def grow(data: DataFrame, columns: Columns, growth: Growth, one_task: bool = False) -> tuple[Trees, float]:
    """Grow trees on binned rows (``bins``, ``label`` 0 or 1, ``weight``, ``key``); returns them with the first score.

    A bootstrapped row can stand for several equal ones, whose number is in ``times``.
    With ``one_task`` all rows go to one task, which grows all trees without a job per level.
    """
    if "times" not in data.columns:
        data = data.withColumn("times", F.lit(1))
    whole = F.col("weight") * F.col("times")
    mean = data.agg(F.sum(F.col("label") * whole) / F.sum(whole)).first()[0] or 0.0
    start = float(np.log(max(mean, 1e-9) / max(1 - mean, 1e-9))) if growth.boosted else 0.0
    data = data.withColumn("score", F.lit(start))
    if not one_task:
        return _grow(data, columns, growth, mean, _splits_by_jobs, _scored_by_job, ROUNDS_PER_STORE), start

    def grow_here(batches):
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()
        trees = _grow(rows, columns, growth, mean, lambda rows, sums, choose: pa.Table.from_batches(
            choose(sums(rows)), _SPLIT_FIELDS), lambda rows, add: list(add(rows)), 1)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(trees)], pa.binary())], ["trees"])

    return pickle.loads(data.coalesce(1).mapInArrow(grow_here, "trees binary").collect()[0][0]), start


def _splits_by_jobs(data: DataFrame, sums: Callable, choose: Callable) -> pa.Table:
    added = data.mapInArrow(sums, "place bigint, cell bigint, rows double, slope double, curve double")
    return added.repartition("place").mapInArrow(choose, _SPLIT).toArrow()


def _scored_by_job(data: DataFrame, add: Callable) -> DataFrame:
    return cut_lineage(data.mapInArrow(add, data.schema))


def _grow(data, columns: Columns, growth: Growth, mean: float, best_splits: Callable, scored: Callable, keep: int) -> Trees:
    """Grow trees level by level. ``best_splits`` runs the two steps of a level on the rows, and ``scored`` adds
    the scores of the last ``keep`` boosted trees to them."""
    blocks = [Trees(len(columns.bounds))]
    for number in range(growth.trees if growth.boosted else 1):
        if growth.boosted and len(blocks[-1].roots) == keep:
            data = scored(data, _adds_scores(blocks[-1]))
            blocks.append(Trees(len(columns.bounds)))
        trees = blocks[-1]
        together = np.arange(number, number + (1 if growth.boosted else growth.trees))
        roots = nodes = trees.add(np.full(len(together), 0.0 if growth.boosted else mean), _draws(together))
        for _ in range(growth.depth):
            if not len(nodes):
                break
            splits = best_splits(data, _level_sums(trees, np.unique(trees.tree[nodes]), trees.roots, nodes, columns, growth),
                                 _best_splits(nodes, trees.mark[nodes], columns, growth))
            nodes = _split(trees, splits, growth)
        trees.roots = np.concatenate([trees.roots, roots])
    return Trees.joined(blocks)


def _split(trees: Trees, splits: pa.Table, growth: Growth) -> np.ndarray:
    """Turn leaves into inner nodes; returns the new leaves that can be split again."""
    splits = splits.sort_by("node")
    at = splits["node"].to_numpy()
    left, total = (splits[part].combine_chunks().flatten().to_numpy().reshape(-1, 3) for part in ("left", "total"))
    parts = np.stack([left, total - left], axis=1).reshape(-1, 3)
    rows, slope, curve = parts.T
    values = growth.rate * slope / np.maximum(curve + growth.penalty, 1e-9) if growth.boosted else slope / rows
    children = trees.add(values, _draws(np.repeat(trees.mark[at], 2), np.tile([0, 1], len(at))),
                         np.repeat(trees.tree[at], 2))
    trees.column[at], trees.cut[at] = splits["column"].to_numpy(), splits["cut"].to_numpy()
    trees.child[at], trees.gain[at] = children[::2], splits["gain"].to_numpy()
    mixed = np.ones(len(rows), bool) if growth.boosted else (slope > 1e-9) & (slope < rows - 1e-9)
    return children[mixed & (rows >= 2 * growth.min_rows)]


def _adds_scores(trees: Trees) -> Callable:
    def add(batches):
        for batch in batches:
            bins = batch["bins"].flatten().to_numpy().reshape(batch.num_rows, -1)
            score = batch["score"].to_numpy() + trees.value[trees.leaves(bins, trees.roots)].sum(axis=1)
            yield batch.set_column(batch.schema.get_field_index("score"), "score", pa.array(score))

    return add


class _TreeParams(Params):
    numberCols = Param(Params._dummy(), "numberCols", "numbers", typeConverter=TypeConverters.toListString)
    codeCols = Param(Params._dummy(), "codeCols", "category indices", typeConverter=TypeConverters.toListString)
    weightCol = Param(Params._dummy(), "weightCol", "row weight", typeConverter=TypeConverters.toString)
    growth = Param(Params._dummy(), "growth", "the fields of Growth", typeConverter=TypeConverters.identity)


def probabilities(trees: Trees, columns: Columns, start: float, boosted: bool, numbers: np.ndarray, codes: np.ndarray,
                  parts: list[tuple[int, int | None]]) -> np.ndarray:
    """Probability of label 1 for each row and part of the model: its first trees, cut at a depth (None: whole trees)."""
    bins, roots = columns.binned(numbers, codes), trees.roots[:max(count for count, _ in parts)]
    votes = {depth: np.cumsum(trees.value[trees.leaves(bins, roots, depth)], axis=1) for depth in {d for _, d in parts}}
    sums = np.column_stack([votes[depth][:, count - 1] for count, depth in parts])
    return _sigmoid(start + sums) if boosted else sums / np.array([count for count, _ in parts])


def probability(trees: Trees, columns: Columns, start: float, boosted: bool, numbers: np.ndarray, codes: np.ndarray,
                count: int | None = None) -> np.ndarray:
    """Probability of label 1 for each row, from the first ``count`` trees or all of them."""
    return probabilities(trees, columns, start, boosted, numbers, codes, [(count or len(trees.roots), None)])[:, 0]


class HistogramTreesModel(Model, _TreeParams, MLReadable, MLWritable):
    """Adds ``probability`` and ``prediction``. A category that training did not see differs from all others."""

    def __init__(self, trees: Trees, columns: Columns, start: float):
        super().__init__()
        self.trees, self.columns, self.start = trees, columns, start

    def _transform(self, dataset: DataFrame) -> DataFrame:
        number_cols, code_cols = self.getOrDefault(self.numberCols), self.getOrDefault(self.codeCols)
        boosted, width = self.getOrDefault(self.growth)["boosted"], len(number_cols)
        model = dataset.sparkSession.sparkContext.broadcast((self.trees, self.columns, self.start, boosted))

        @F.pandas_udf("double")
        def share(*values: pd.Series) -> pd.Series:
            rows = np.column_stack(values)
            return pd.Series(probability(*model.value, rows[:, :width], rows[:, width:]))

        scored = dataset.withColumn("_share", share(*number_cols, *code_cols))
        return scored.withColumns({
            "probability": array_to_vector(F.array(1 - F.col("_share"), F.col("_share"))),
            "prediction": (F.col("_share") > 0.5).cast("double")}).drop("_share")

    def accuracies(self, dataset: DataFrame, parts: list[tuple[int, int | None]]) -> list[float]:
        """Share of rows whose ``label`` each part of the model predicts: its first trees, cut at a depth.

        Equals the accuracy of models with as many trees of that depth; boosted trees can't be cut.
        """
        number_cols, code_cols = self.getOrDefault(self.numberCols), self.getOrDefault(self.codeCols)
        boosted, width = self.getOrDefault(self.growth)["boosted"], len(number_cols)
        if boosted and any(depth is not None for _, depth in parts):
            raise ValueError("boosted trees depend on the full depth of the trees before them")
        model = dataset.sparkSession.sparkContext.broadcast((self.trees, self.columns, self.start, boosted))

        @F.pandas_udf("array<boolean>")
        def hits(label: pd.Series, *values: pd.Series) -> pd.Series:
            rows = np.column_stack(values)
            shares = probabilities(*model.value, rows[:, :width], rows[:, width:], parts)
            return pd.Series(list((shares > 0.5) == (label.to_numpy() > 0.5)[:, None]))

        hit = dataset.select(hits("label", *number_cols, *code_cols).alias("hit"))
        found = hit.agg(*(F.avg(F.col("hit")[i].cast("double")) for i in range(len(parts)))).first()
        return [0.0 if share is None else share for share in found]

    def importances(self) -> dict[tuple[str, int], float]:
        """Share of each number (category -1) and single category in what all splits gained."""
        inner = self.trees.column >= 0
        names = [*self.getOrDefault(self.numberCols), *self.getOrDefault(self.codeCols)]
        total: dict[tuple[str, int], float] = {}
        for column, cut, gain in zip(self.trees.column[inner], self.trees.cut[inner], self.trees.gain[inner]):
            key = names[column], int(cut) if column >= self.trees.numbers else -1
            total[key] = total.get(key, 0.0) + float(gain)
        return {key: gain / sum(total.values()) for key, gain in total.items()}

    def write(self) -> MLWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreesReader()


_NODE_FIELDS = ("column", "cut", "child", "value", "gain")


class _TreesWriter(MLWriter):
    def __init__(self, model: HistogramTreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model, spark = self.model, self.sparkSession
        DefaultParamsWriter.saveMetadata(model, path, spark, extraMetadata={
            "start": model.start, "bounds": [b.tolist() for b in model.columns.bounds],
            "categories": model.columns.categories.tolist()})
        nodes = pa.table({"node": np.arange(len(model.trees.column)), **{f: getattr(model.trees, f) for f in _NODE_FIELDS},
                          "is_root": np.isin(np.arange(len(model.trees.column)), model.trees.roots)})
        spark.createDataFrame(nodes).write.parquet(f"{path}/nodes")


class _TreesReader(MLReader):
    def load(self, path: str) -> HistogramTreesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        bounds = [np.array(b, float) for b in metadata["bounds"]]
        nodes, trees = self.sparkSession.read.parquet(f"{path}/nodes").orderBy("node").toArrow(), Trees(len(bounds))
        for field in _NODE_FIELDS:
            setattr(trees, field, nodes[field].to_numpy())
        trees.roots = np.flatnonzero(nodes["is_root"].to_numpy())
        model = HistogramTreesModel(trees, Columns(bounds, np.array(metadata["categories"], np.int64)), metadata["start"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class HistogramTrees(Estimator, _TreeParams):
    """Fits a ``HistogramTreesModel`` on rows with a ``label`` of 0 or 1. ``growth`` takes the fields of ``Growth``."""

    @keyword_only
    def __init__(self, numberCols: list[str], codeCols: list[str], growth: dict, weightCol: str | None = None):
        super().__init__()
        self._set(numberCols=numberCols, codeCols=codeCols, growth=Growth(**growth)._asdict())
        if weightCol:
            self._set(weightCol=weightCol)

    def _fit(self, dataset: DataFrame) -> HistogramTreesModel:
        numbers, codes = self.getOrDefault(self.numberCols), self.getOrDefault(self.codeCols)
        cuts = dataset.approxQuantile(numbers, [i / BINS for i in range(1, BINS)], 0.001) if numbers else []
        most = dataset.agg(F.count("*"), *(F.max(c) for c in codes)).first()[1:]
        columns = Columns([np.unique(np.array(c, float)) for c in cuts], np.array([int(-1 if m is None else m) + 1 for m in most], np.int64))
        weight = F.col(self.getOrDefault(self.weightCol)) if self.isDefined(self.weightCol) else F.lit(1.0)

        def bins(batches):
            for batch in batches:
                values = [np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in names]) if names else
                          np.empty((batch.num_rows, 0)) for names in (numbers, codes)]
                rows = columns.binned(*values)
                ends = np.arange(0, rows.size + 1, max(rows.shape[1], 1), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, rows.ravel()), batch["label"], batch["weight"],
                                                  batch["key"]], ["bins", "label", "weight", "key"])

        rows = dataset.select(*numbers, *codes, F.col("label").cast("double").alias("label"), weight.cast("double").alias("weight"),
                              F.monotonically_increasing_id().alias("key"))
        data = cut_lineage(rows.mapInArrow(bins, "bins array<int>, label double, weight double, key bigint"))
        growth = Growth(**self.getOrDefault(self.growth))
        # A level is a short job, so small inputs get few tasks; large ones keep the partitions they have, or more.
        count = data.count()
        if count > (ROWS_DRAWN_SINGLY if growth.bootstrap else ROWS_PER_TASK) and growth.share >= 1:
            # Equal rows take the same way through every tree, so one row stands for them: with their whole weight,
            # or with their number where each tree draws how many of them it sees.
            merged = (data.groupBy("bins", "label", "weight").agg(F.count("*").alias("times"), F.min("key").alias("key"))
                      if growth.bootstrap else
                      data.groupBy("bins", "label").agg(F.sum("weight").alias("weight"), F.min("key").alias("key")))
            data = cut_lineage(merged)
            count = data.count()
        work = count * (1 if growth.boosted else growth.trees)
        spread = min(dataset.sparkSession.sparkContext.defaultParallelism, 1 + work // ROWS_PER_TASK)
        if data.rdd.getNumPartitions() < spread:
            data = cut_lineage(data.repartition(spread))
        trees, start = grow(data, columns, growth, one_task=0 < count and work <= ROWS_PER_TASK)
        return self._copyValues(HistogramTreesModel(trees, columns, start))
