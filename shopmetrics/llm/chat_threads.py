"""Conversations for training, one for each way through a tree of replies.

Messages name the message they reply to. Self-joins follow these names: first
messages that are the only reply to another are strung into chains, where each
join doubles the reach; then the way from each last message up to the first is
read chain by chain. Branches are ranked by the mean score of their messages
and written with a template that can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored

TRAINED_ROLE = "assistant"
OPEN, CLOSE = "<turn>", "</turn>\n"

# A text that holds a control string gets a backslash after the "<"; one that has backslashes there gets one more.
_CONTROL, _ESCAPED = r"<(\\*/?turn>)", r"<\\(\\*/?turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"<\\$1")


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, r"<\1", text)


def _joined(left: DataFrame, right: DataFrame, how: str = "inner", **keys: str) -> DataFrame:
    """Join on ``tree_id`` and the named pairs of columns, nulls being equal. The keys of ``right`` are dropped."""
    pairs = {"tree_id": "tree_id", **keys}
    right = right.withColumnsRenamed({other: f"right_{other}" for other in pairs.values()})
    condition = F.lit(True)
    for name, other in pairs.items():
        condition &= F.col(name).eqNullSafe(F.col(f"right_{other}"))
    return left.join(right, condition, how).drop(*(f"right_{other}" for other in pairs.values()))


def reply_chains(replies: DataFrame) -> DataFrame:
    """The chain of each message: its first message ``head``, and the message's ``place`` in it from 0.

    ``replies`` has a row for each ``tree_id`` and ``id``, with ``parent_id`` and
    ``score``. A message continues the chain of its parent if that has no other
    reply. Heads keep the message ``above`` them. Messages in a loop of replies
    have no first message and are left out.
    """
    only = F.count("*").over(Window.partitionBy("tree_id", "parent_id")) == 1
    follows = F.col("parent_id").isNotNull() & only
    rest = stored(replies.select("tree_id", "id", F.when(follows, F.col("parent_id")).otherwise(F.col("id")).alias("head"),
                                 follows.cast("int").alias("place"), F.when(~follows, F.col("parent_id")).alias("above"), "score"),
                  "replies")
    done, rest, known = rest.where("place = 0"), rest.where("place > 0"), -1
    while (count := rest.count()) and count != known:
        known = count
        heads = done.unionByName(rest).select("tree_id", F.col("id").alias("head_id"), F.col("head").alias("first"),
                                              F.col("place").alias("before"))
        joined = stored(_joined(rest, heads, "left", head="head_id").select(
            "tree_id", "id", F.when(F.col("before").isNull(), F.col("id")).otherwise(F.col("first")).alias("head"),
            F.when(F.col("before").isNull(), 0).otherwise(F.col("place") + F.col("before")).alias("place"), "above", "score",
            (F.coalesce("before", F.lit(0)) == 0).alias("is_done")), "chains")
        done = done.unionByName(joined.where("is_done").drop("is_done"))
        rest = joined.where("not is_done").drop("is_done")
    return done


def branches(members: DataFrame, best: int | None) -> DataFrame:
    """Chains on the way to each last message: ``leaf``, ``head``, and how many messages are ``below`` the chain.

    Only the ``best`` branches below each first message are returned, by mean score, then length, then ``leaf``.
    """
    chains = stored(members.groupBy("tree_id", "head").agg(
        (F.max("place") + 1).alias("size"), F.sum("score").alias("score"), F.max("above").alias("above")), "chain-sizes")
    forks = chains.where("above is not null")
    if forks.isEmpty():
        chains = chains.withColumn("up", F.lit(None).cast(dict(chains.dtypes)["head"]))
        steps = [chains.withColumn("leaf", F.col("head")).withColumn("below", F.lit(0).cast("long"))]
    else:
        ends = members.select("tree_id", "id", F.col("head").alias("up"))
        parents = _joined(forks, ends, above="id").select("tree_id", F.col("head").alias("child"), "up")
        chains = stored(_joined(chains, parents, "left", head="child"), "chain-tree")
        inner = chains.where("up is not null").select("tree_id", F.col("up").alias("inner")).distinct()
        steps = [stored(_joined(chains, inner, "left_anti", head="inner")
                        .withColumn("leaf", F.col("head")).withColumn("below", F.lit(0).cast("long")), "branch-steps")]
        while not (last := steps[-1].where("up is not null")).isEmpty():
            last = last.select("tree_id", "leaf", F.col("up").alias("next"), (F.col("below") + F.col("size")).alias("below"))
            steps.append(stored(_joined(last, chains.withColumn("start", F.col("head")), next="start").drop("next"), "branch-steps"))
    ways = steps[0]
    for step in steps[1:]:
        ways = ways.unionByName(step)
    if len(steps) == 1 or best is None:
        return ways.select("tree_id", "leaf", "head", "size", "below")
    totals = ways.groupBy("tree_id", "leaf").agg(
        F.max(F.when(F.col("up").isNull(), F.col("head"))).alias("root"),
        (F.sum("score") / F.sum("size")).alias("mean"), F.sum("size").alias("length"))
    rank = F.row_number().over(Window.partitionBy("tree_id", "root").orderBy(
        F.desc_nulls_last("mean"), F.desc("length"), "leaf"))
    chosen = totals.withColumn("rank", rank).where(F.col("rank") <= best).select("tree_id", F.col("leaf").alias("kept"))
    return _joined(ways, chosen, leaf="kept").select("tree_id", "leaf", "head", "size", "below")


def format_threads(messages: DataFrame, replies: DataFrame, best: int | None = 1) -> DataFrame:
    """One training text for each of the ``best`` branches of every tree of replies (None: all).

    ``messages`` has ``tree_id``, ``id``, ``role`` and ``text``; ``replies`` has
    ``tree_id``, ``id``, ``parent_id`` and ``score``. Returns ``tree_id``, ``leaf``
    (the first message of the branch's last chain), ``n_turns``, ``formatted`` and
    ``loss``, the places (start, end, in characters) of the texts of assistants,
    which a trainer learns from.

    A message whose parent is null or missing starts a tree of its own. Null
    roles and texts count as empty, null scores as none. Rows that repeat an id
    within a tree count once. Messages that reply to each other in a loop are
    left out. Texts travel once: all messages of a tree meet in one task, which
    sorts them on disk.
    """
    first = F.min(F.struct("parent_id", F.col("score").cast("double").alias("score"))).alias("first")
    members = reply_chains(replies.groupBy("tree_id", "id").agg(first).select("tree_id", "id", "first.*"))
    ways = branches(members, best)
    places = _joined(members, ways, head="head").select(
        "tree_id", "id", "leaf", (F.col("place") - F.col("size") - F.col("below")).alias("turn"))

    rows = messages.select("tree_id", "id", F.struct("role", "text").alias("message")).unionByName(
        places, allowMissingColumns=True).repartition("tree_id")
    same_id = Window.partitionBy("tree_id", "id").orderBy(F.col("turn").isNotNull(), F.xxhash64("message")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    turns = rows.withColumn("message", F.first("message", ignorenulls=True).over(same_id)).where("turn is not null").withColumn(
        "message", F.coalesce("message", F.raise_error(F.lit("a reply has no message of its id"))))
    role, text = (F.coalesce(F.col(f"message.{name}"), F.lit("")) for name in ("role", "text"))
    role_line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))
    turns = turns.select("tree_id", "leaf", "turn", F.concat(F.lit(OPEN), escape(role_line), F.lit("\n")).alias("head"),
                         escape(text).alias("body"), (role == TRAINED_ROLE).alias("trained"))
    before = Window.partitionBy("tree_id", "leaf").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("head") + F.length("body") + len(CLOSE)).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("span", F.struct(begin.alias("start"), (begin + F.length("body")).alias("end")))
    piece = F.struct("turn", F.concat("head", "body", F.lit(CLOSE)).alias("piece"))
    return turns.groupBy("tree_id", "leaf").agg(
        F.count("*").alias("n_turns"), F.array_join(F.array_sort(F.collect_list(piece))["piece"], "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), F.col("span")))).alias("loss"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, exactly as they were."""
    turns = []
    for piece in formatted.split(CLOSE)[:-1]:
        role, text = piece.removeprefix(OPEN).split("\n", 1)
        turns.append((unescape(role).replace("\\n", "\n").replace("\\s", "\\"), unescape(text)))
    return turns


def _digests(batches):
    for batch in batches:
        columns = {"turns_sha256": [], "loss_chars": [], "loss_sha256": [], "formatted_chars": []}
        for formatted, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist()):
            turns = hashlib.sha256()
            for role, text in read_turns(formatted):
                turns.update(f"{role}\n{text}\n".encode())
            trained = [unescape(formatted[span["start"]:span["end"]]) for span in loss]
            columns["turns_sha256"].append(turns.hexdigest())
            columns["loss_chars"].append(sum(map(len, trained)))
            columns["loss_sha256"].append(hashlib.sha256("".join(trained).encode()).hexdigest())
            columns["formatted_chars"].append(len(formatted))
        yield pa.RecordBatch.from_pydict({"conv_id": batch["tree_id"], "n_turns": batch["n_turns"], **columns})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and read them back: what a loader would see of each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn replies
    to the one before it, by ``turn`` (null first), then role, the start of the
    text and its hash. Rows are numbered twice, so the table must split into the same
    partitions both times, as stored tables do.
    """
    turns = turns.select(F.col("conv_id").alias("tree_id"), F.monotonically_increasing_id().alias("id"), "turn", "role", "text")
    in_order = Window.partitionBy("tree_id").orderBy("turn", "role", "text_start", "hash", "id")
    replies = turns.select("tree_id", "id", "turn", "role", F.substring("text", 1, 8).alias("text_start"), F.xxhash64("text").alias("hash")).select(
        "tree_id", "id", F.lag("id").over(in_order).alias("parent_id"), F.lit(None).cast("double").alias("score"))
    return format_threads(turns.select("tree_id", "id", "role", "text"), replies).mapInArrow(_digests, (
        f"conv_id {dict(turns.dtypes)['tree_id']}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"))
