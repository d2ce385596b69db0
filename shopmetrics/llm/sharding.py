"""Uniform shuffle of a table into shards of exact sizes.

A shuffle that draws each row's shard independently gives shards of uneven
size. Here the number of rows that every input partition sends to every shard
is drawn first, from the multivariate hypergeometric law, so the totals are
exact and still distributed as in a true uniform shuffle. Each partition then
deals its rows out in random order, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
ROWS_PER_SORT = 10_000


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard totals differ by one at most."""
    total = sum(partition_rows)
    free = np.full(shards, total // shards, np.int64)
    free[:total % shards] += 1
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for partition, rows in enumerate(partition_rows):
        matrix[partition] = draw.multivariate_hypergeometric(free, rows, method="marginals")
        free -= matrix[partition]
    return matrix


def _deal(row_counts: np.ndarray, partition: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and sort key of every row of one partition, in the partition's order."""
    draw = np.random.default_rng([seed, partition])
    shard = draw.permutation(np.repeat(np.arange(len(row_counts), dtype=np.int32), row_counts))
    return shard, draw.integers(0, 1 << 62, len(shard))


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Deal all rows into ``shards`` shards in uniformly random order.

    Returns the columns of ``df`` with ``shard`` (0 up) and ``slot`` (the row's
    place in its shard, gapless from 0); columns that already have these names
    are replaced. Shard sizes differ by one row at most. Nulls, empty texts and
    repeated rows are rows like any other, and an empty table gives an empty
    result. The same stored table, read with the same split size, gives the
    same result again.

    ``df`` is read twice and must split into the same partitions both times, as
    stored tables do; the job fails if it does not. Only one number for each
    pair of input partition and shard passes through the driver.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    counted = dict(df.groupBy(F.spark_partition_id()).count().collect())
    partition_rows = [counted.get(i, 0) for i in range(max(counted, default=-1) + 1)]
    matrix = spark.sparkContext.broadcast(communication_matrix(partition_rows, shards, seed))
    ranges = max(1, sum(partition_rows) // shards // ROWS_PER_SORT)

    def deal(batches):
        partition = TaskContext.get().partitionId()
        known = matrix.value[partition] if partition < len(matrix.value) else np.zeros(shards, np.int64)
        shard, key = _deal(known, partition, seed)
        done = 0
        for batch in batches:
            upto = done + batch.num_rows
            if upto > len(shard):
                break
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shard[done:upto]), pa.array(key[done:upto])],
                ["row", "shard", "key"])
            done = upto
        if done != len(shard) or next(batches, None) is not None:
            raise RuntimeError("the input split into other partitions on its second read; store it first")

    def sizes(batches):
        for batch in batches:
            for partition in batch.column(0).to_pylist():
                shard, key = _deal(matrix.value[partition], partition, seed)
                place, rows = np.unique(shard.astype(np.int64) * ranges + _range(key), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(rows)], ["place", "rows"])

    def _range(key):
        return key // ((1 << 62) // ranges + 1)

    in_range = F.expr(f"cast(shard as bigint) * {ranges} + key div {(1 << 62) // ranges + 1}")
    dealt = (df.select(F.struct("*").alias("row"))
             .mapInArrow(deal, _schema(df, "shard int, key bigint")).withColumn("place", in_range))
    before = (spark.range(len(partition_rows)).mapInArrow(sizes, "place bigint, rows bigint")
              .groupBy("place").agg(F.sum("rows").alias("rows"))
              .withColumn("shard", F.expr(f"place div {ranges}"))
              .select("place", (F.sum("rows").over(Window.partitionBy("shard").orderBy("place"))
                                - F.col("rows")).alias("before")))
    in_place = F.row_number().over(Window.partitionBy("place").orderBy("key"))
    return (dealt.join(before, "place").withColumn("slot", F.col("before") + in_place - 1)
            .select("row.*", "shard", "slot"))


def _schema(df: DataFrame, more: str) -> str:
    return f"row {df.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}, {more}"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training shards of the documents table, with what a loader needs to check them.

    ``size`` is the document's UTF-8 length plus 16 bytes of framing,
    ``text_crc32`` the checksum of its text (null counts as empty).
    ``grown_shard`` stays null: shards of a uniform shuffle are redrawn, not grown.
    """
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
