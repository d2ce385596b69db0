"""A trie of conversations that begin alike, for reusing what a model computed for shared turns.

The trie is held as compacted nodes: a node stands for an edge, a stretch of
turns without branches. Each is filed under its handle, the prefix whose length
is the "two-fattest" number on the edge, the one divisible by the highest power
of two. Where a conversation leaves the trie is found by a binary search over
these lengths, with one lookup per step. Conversations are added in batches: of
those that leave the trie with the same next turn, one is added and the others
follow with the next batch.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
EMPTY_SHA256 = hashlib.sha256().hexdigest()

_KEY = "decimal(38,0)"


def _root() -> Column:
    return F.lit(0).cast(_KEY)


def two_fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, zeros), zeros)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as ``path``, a key for every prefix, and ``words``, the words up to there.

    A key joins hashes of all turns up to its own (123 bits), so equal keys mean
    equal prefixes. Only hashes of the texts are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
                         F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.sum("words").over(upto).alias("words"),
        F.bit_xor(F.xxhash64("depth", "a", "b")).over(upto).alias("a"), F.bit_xor(F.xxhash64("depth", "b", "a")).over(upto).alias("b"))
    key = F.col("a").cast("decimal(19,0)") * F.lit(10 ** 18).cast("decimal(19,0)") + F.abs(F.col("b") % 10 ** 18)
    steps = F.array_sort(F.collect_list(F.struct("depth", key.cast(_KEY).alias("key"), "words")))
    paths = turns.groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.col("steps.key").alias("path"), F.col("steps.words").alias("words"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
            "conv_id", F.coalesce("path", F.array().cast(f"array<{_KEY}>")).alias("path"),
            F.coalesce("words", F.array().cast("array<bigint>")).alias("words"))
    return paths.withColumn("key", F.coalesce(F.try_element_at("path", F.lit(-1)), _root()))


def _exits(waiting: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Where each waiting path leaves the trie: after ``matched`` turns, within the edge of node ``exit``.

    The search ends at the last node that the path runs through whole, or at one
    whose handle it still shares. From the former, one more lookup by the next
    turn finds the edge on which the path goes on.
    """
    handles = nodes.select(F.col("handle_size").alias("h"), F.col("handle").alias("hk"), F.col("key").alias("found"),
                           F.col("path").alias("edge"))
    hit = F.col("h").isNotNull()
    common = F.when(hit, F.size(F.array_intersect("path", "edge")))
    state = waiting.withColumns({"low": F.col("matched"), "high": F.size("path"), "exit": F.lit(None).cast(_KEY),
                                 "exit_size": F.lit(None).cast("int")})
    for _ in range(steps):
        searching = F.col("low") < F.col("high")
        state = state.withColumn("probe", F.when(searching, two_fattest(F.col("low"), F.col("high"))).otherwise(0)).withColumn(
            "probe_key", F.when(searching, F.get("path", F.col("probe") - 1)).otherwise(F.col("key")))
        state = state.join(handles, (F.col("probe") == F.col("h")) & (F.col("probe_key") == F.col("hk")), "left").withColumn(
            "common", common).select(
            "path", "words", "key", F.coalesce("common", "low").alias("low"),
            F.when(hit & (F.col("common") < F.size("edge")), F.col("common")).when(hit, F.col("high"))
            .otherwise(F.greatest(F.col("probe") - 1, "low")).alias("high"),
            F.coalesce("found", "exit").alias("exit"), F.coalesce(F.size("edge"), "exit_size").alias("exit_size"))
    edges = nodes.select(F.get("path", F.col("begin")).alias("hk"), F.lit(True).alias("h"), F.col("key").alias("found"),
                         F.col("path").alias("edge"))
    leaves_node = (F.col("low") < F.size("path")) & ~(F.col("low") < F.coalesce("exit_size", F.lit(0)))
    state = state.withColumn("probe_key", F.when(leaves_node, F.get("path", F.col("low"))).otherwise(-F.col("key")))
    return state.join(edges, F.col("probe_key") == F.col("hk"), "left").select(
        "path", "words", "key", F.coalesce(common, "low").alias("matched"), F.coalesce("found", "exit").alias("exit"),
        F.coalesce(F.size("edge"), "exit_size").alias("exit_size"))


def _with_handles(nodes: DataFrame) -> DataFrame:
    size = two_fattest(F.col("begin"), F.size("path"))
    return nodes.select("key", "begin", "path", "words", size.alias("handle_size"), F.get("path", size - 1).alias("handle"))


def compacted_trie(paths: DataFrame) -> DataFrame:
    """Nodes of the compacted trie of all ``path``s: ``key``, ``path`` and ``words`` up to the end of the edge, and its ``begin``.

    An edge covers the turns after ``begin`` up to the end of ``path``; it ends
    where conversations end or go on differently.
    """
    waiting = stored(paths.where(F.size("path") > 0).groupBy("key").agg(
        F.first("path").alias("path"), F.first("words").alias("words")).withColumn("matched", F.lit(0)), "trie-waiting")
    nodes = None
    while steps := (waiting.agg(F.max(F.size("path") - F.col("matched"))).first()[0] or 0):
        if nodes is None:
            left = waiting.withColumns({"exit": F.lit(None).cast(_KEY), "exit_size": F.lit(None).cast("int")})
        else:
            left = stored(_exits(waiting, nodes, int(steps).bit_length() + 1), "trie-exits")
            cuts = left.where("matched < exit_size").groupBy(F.col("exit").alias("cut_key")).agg(
                F.array_sort(F.collect_set("matched")).alias("cuts"))
            ends = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array(F.size("path")))
            parts = F.transform(ends, lambda end, i: F.struct(
                F.when(i == 0, F.col("begin")).otherwise(F.get(ends, i - 1)).alias("begin"), end.alias("end")))
            nodes = nodes.join(cuts, nodes["key"] == cuts["cut_key"], "left").select("path", "words", F.inline(parts)).select(
                F.get("path", F.col("end") - 1).alias("key"), "begin", F.slice("path", 1, F.col("end")).alias("path"),
                F.slice("words", 1, F.col("end")).alias("words"))
        left = left.where(F.col("matched") < F.size("path")).withColumn("next", F.get("path", F.col("matched")))
        first = left.groupBy(F.col("next").alias("next_key")).agg(F.min("key").alias("first"), F.count("*").alias("n"))
        judged = stored(left.join(first, F.col("next") == F.col("next_key")).select("key", "path", "words", "matched", "first"),
                        "trie-batch")
        leaves = judged.where("key = first").select("key", F.col("matched").alias("begin"), "path", "words")
        nodes = stored(_with_handles(leaves if nodes is None else nodes.unionByName(leaves)), "trie-nodes")
        waiting = judged.where("key != first").select("key", "path", "words", "matched")
    return _with_handles(waiting.withColumn("begin", F.lit(0))) if nodes is None else nodes


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are first joined within ranges, so that a node where very many
    conversations end sends a few long rows to the task that hashes them.
    """
    blocks = (paths.select("key", "conv_id").repartitionByRange("key", "conv_id")
              .groupBy("key", F.spark_partition_id().alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if state is not None and own == key:
                    state.update(b",")
                else:
                    done += [(key, state.hexdigest())] if state is not None else []
                    key, state = own, hashlib.sha256()
                state.update((ids or "").encode())
            yield _digest_rows(done)
        if state is not None:
            yield _digest_rows([(key, state.hexdigest())])

    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInArrow(digest, f"end_key {_KEY}, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key for key, _ in rows], pa.decimal128(38, 0)),
                                       pa.array([digest for _, digest in rows], pa.string())], ["end_key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, one for each different sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    lists all ids where some may have no turns. Turns are ordered by ``turn``
    (null first), then a hash. Null roles and texts count as empty; repeated rows
    are turns of their own.

    Returns for each node: ``conv_id``, the smallest of its members, which are
    the conversations that start with it; ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``, the
    nodes without children at or below it; ``saved_tokens``, the words that need
    not be computed again at or below it when every node is computed once;
    ``ends_sha256``, a checksum of the ids that end here. The root has depth 0.
    An empty table has no nodes.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    top = paths.agg(F.count("*").alias("n")).where("n > 0").select(
        _root().alias("key"), F.lit(0).alias("begin"), F.array().cast(f"array<{_KEY}>").alias("path"),
        F.array().cast("array<bigint>").alias("words"))
    nodes = compacted_trie(paths).select("key", "begin", "path", "words").unionByName(top)
    parent = F.when(F.col("begin") > 0, F.get("path", F.col("begin") - 1)).when(F.size("path") > 0, _root())
    total = F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(0))
    before = F.when(F.col("begin") > 0, F.get("words", F.col("begin") - 1)).otherwise(0)
    nodes = nodes.withColumns({"parent": parent, "total": total, "before": before})
    children = nodes.groupBy(F.col("parent").alias("child_of")).agg(F.count("*").alias("children"))
    own = paths.groupBy(F.col("key").alias("own_key")).agg(F.min("conv_id").alias("least"), F.count("*").alias("ending"))
    nodes = stored(nodes.join(children, F.col("key") == F.col("child_of"), "left").join(own, F.col("key") == F.col("own_key"), "left")
                   .join(_end_digests(paths), F.col("key") == F.col("end_key"), "left")
                   .drop("child_of", "own_key", "end_key"), "trie")

    # What lies below a node reaches it in as many rounds as there are edges between; equal nodes are summed in each.
    rising = nodes.select("key", "parent", "least", F.coalesce("ending", F.lit(0)).alias("n_convs"),
                          F.col("children").isNull().cast("long").alias("n_leaves"),
                          (F.coalesce("ending", F.lit(0)) * F.col("total")).alias("all_words"),
                          (F.col("total") - F.col("before")).alias("own_words"))
    sums = ("n_convs", "n_leaves", "all_words", "own_words")
    rounds, parents = [rising], nodes.select(F.col("key").alias("up"), F.col("parent").alias("next"))
    while not (below := rounds[-1].where("parent is not null")).isEmpty():
        merged = below.groupBy(F.col("parent").alias("key")).agg(F.min("least").alias("least"), *(F.sum(c).alias(c) for c in sums))
        rounds.append(stored(merged.join(parents, F.col("key") == F.col("up")).select(
            "key", F.col("next").alias("parent"), "least", *sums), "trie-sums"))
    everything = rounds[0]
    for more in rounds[1:]:
        everything = everything.unionByName(more)
    sums = stored(everything.groupBy(F.col("key").alias("sum_key")).agg(
        F.min("least").alias("conv_id"), *(F.sum(c).alias(c) for c in sums)), "trie-totals")
    return _expanded(nodes, sums)


def _expanded(nodes: DataFrame, sums: DataFrame) -> DataFrame:
    """One row for every depth on every edge."""
    root = F.broadcast(sums.where(F.col("sum_key") == _root()).select(F.col("conv_id").alias("root_conv_id")))
    above = sums.select(F.col("sum_key").alias("above_key"), F.col("conv_id").alias("above_conv_id")).where(F.col("above_key") != _root())
    nodes = nodes.join(sums, F.col("key") == F.col("sum_key")).join(above, F.col("parent") == F.col("above_key"), "left").join(root)
    size = F.size("path")
    depths = F.when(size > 0, F.sequence(F.col("begin") + 1, size)).otherwise(F.array(F.lit(0)))
    rows = nodes.withColumn("end", size).withColumn("depth", F.explode(depths))
    earlier = F.when(F.col("depth") > 1, F.get("words", F.col("depth") - 2)).otherwise(0)
    at_end = F.col("depth") == F.col("end")
    return rows.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == 0, None).when(F.col("depth") > F.col("begin") + 1, F.col("conv_id"))
        .when(F.col("begin") == 0, F.col("root_conv_id")).otherwise(F.col("above_conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(at_end, F.coalesce("children", F.lit(0))).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("all_words") - F.col("n_convs") * earlier - F.col("own_words") + earlier - F.col("before")).alias("saved_tokens"),
        F.when(at_end, F.coalesce("ends_sha256", F.lit(EMPTY_SHA256))).otherwise(EMPTY_SHA256).alias("ends_sha256"))
