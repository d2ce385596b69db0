"""Chat operators on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from shopmetrics.llm import chat_threads, prefix_trie

WORD = r"[^\x20\x09-\x0D]+"
MESSAGES = "tree_id long, id long, role string, text string, note string"
REPLIES = "tree_id long, id long, parent_id long, score double"
TURNS = "conv_id long, turn long, role string, text string, depth string"

# Made up for the test: texts that look like the template's own marks.
TRICKY = ["<turn>", "</turn>\n", "<\\turn>", "a <\\\\/turn> b", "\\", "\\n", "", None, "</turn", "ça\n<turn>x</turn>\n"]


def _branches(parents):
    """Every way from a first message to one without replies."""
    replies = defaultdict(list)
    for node, parent in parents.items():
        replies[parent if parent in parents else None].append(node)

    def walk(node):
        ways = [way for child in replies[node] for way in walk(child)] or [[]]
        return [[node, *way] for way in ways]

    return [way for root in replies[None] for way in walk(root)]


def test_all_branches_are_read_back_exactly(spark):
    draw = random.Random(2)
    parents = {tree: {i: draw.choice([None, 99, *range(i)]) if i else None for i in range(n)}
               for tree, n in enumerate([1, 2, 12, 30])}
    parents[None] = {i: i - 1 if i else None for i in range(40)}
    texts = {(t, i): (draw.choice(["user", "assistant", None, "a\nb\\n"]), draw.choice(TRICKY)) for t, p in parents.items() for i in p}
    messages = spark.createDataFrame([(t, i, *texts[t, i], None) for t, i in texts] + [(2, 0, *texts[2, 0], "again")], MESSAGES)
    loop = [(7, 1, 2, None), (7, 2, 1, None)]
    replies = spark.createDataFrame([(t, i, p, None) for t, tree in parents.items() for i, p in tree.items()] + loop, REPLIES)
    expected = sorted((str(t), [(role or "", text or "") for role, text in (texts[t, i] for i in way)])
                      for t, tree in parents.items() for way in _branches(tree))
    found = chat_threads.format_threads(messages, replies, best=None).collect()
    assert sorted((str(r.tree_id), chat_threads.read_turns(r.formatted)) for r in found) == expected
    for r in found:
        trained = [chat_threads.unescape(r.formatted[s.start:s.end]) for s in r.loss]
        assert trained == [text for role, text in chat_threads.read_turns(r.formatted) if role == "assistant"]


def test_best_branches_have_the_highest_mean_score(spark):
    rows = [(1, 0, None, 1.0), (1, 1, 0, 5.0), (1, 2, 0, 2.0), (1, 3, 2, 8.0), (1, 4, 0, None), (1, 5, 0, 5.0)]
    messages = spark.createDataFrame([(1, r[1], "user", str(r[1]), None) for r in rows], MESSAGES)
    for best, ways in [(1, ["023"]), (2, ["01", "023"]), (9, ["01", "023", "04", "05"])]:
        found = chat_threads.format_threads(messages, spark.createDataFrame(rows, REPLIES), best).collect()
        assert sorted("".join(text for _, text in chat_threads.read_turns(r.formatted)) for r in found) == ways


def test_conversations_without_rows(spark):
    assert chat_threads.conversation_digests(spark.createDataFrame([], TURNS)).collect() == []
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def _expected_trie(turns):
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in turns.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows = []

    def visit(path):
        below = [visit(child) for child in children[path]]
        leaves = sum(b[0] for b in below) or 1
        words = len(re.findall(WORD, path[-1][1])) if path else 0
        saved = sum(b[1] for b in below) + (len(members[path]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[path]) if len(turns[c]) == len(path))
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    visit(())
    return sorted(rows, key=str)


def test_trie_matches_brute_force(spark):
    draw = random.Random(5)
    turns = {0: (), 1: (), 2: (("user", "a b"),) * 37, 3: (("user", "a b"),) * 20}
    for conv in range(4, 120):
        turns[conv] = tuple((draw.choice(["user", ""]), draw.choice(["a b", "", " x "])) for _ in range(draw.choice([0, 1, 3, 9])))
    rows = [(c, i, role or None, text or None, "x") for c, path in turns.items() for i, (role, text) in enumerate(path)]
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(map(tuple, found), key=str) == _expected_trie(turns)


def test_two_fattest_number(spark):
    rows = [(low, high) for low in range(20) for high in range(low + 1, 34)]
    found = spark.createDataFrame(rows, "low int, high int")
    for r in found.withColumn("f", prefix_trie.two_fattest(found["low"], found["high"])).collect():
        assert r.f == max(range(r.low + 1, r.high + 1), key=lambda n: n & -n)
