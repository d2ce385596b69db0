from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus_rows import SCHEMA, corpus
from shopmetrics.llm import near_duplicates, suffix_dedup, window_dedup
from shopmetrics.llm.components import components
from shopmetrics.llm.suffix_array import common_prefixes, suffix_array


def _documents(rows):
    """Rows in the order the operators use: by id, nulls first; repeats of a row count as one document."""
    return sorted({(row[0], row[1]) for row in rows}, key=lambda r: (r[0] is not None, r[0] or 0))


def test_repeated_windows_match_brute_force(spark):
    rows = [row for row in corpus() if row[:2] != (5, "another text under a known id")]
    expected, seen = {}, set()
    for doc_id, text in _documents(rows):
        words, gone = (text or "").encode().split(), set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected[doc_id, text] = (len(words), len(gone), kept)
    found = window_dedup.remove_repeated_windows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert sum(n for _, n, _ in expected.values()) > 100
    for r in found:
        assert (r.n_words, r.n_removed, r.kept_text) == expected[r.row.doc_id, r.row.text]


@pytest.mark.parametrize("per_anchor", [2, 2000])
def test_repeated_strings_match_brute_force(spark, per_anchor):
    rows = corpus()
    texts = [(row[1] or "").encode() for row in rows]
    count = Counter(text[i:i + 400] for text in texts for i in range(len(text) - 399))
    expected = {}
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        expected[text] = len(text), int(gone.sum()), int((np.diff(np.r_[0, gone]) > 0).sum()), kept
    found = suffix_dedup.remove_repeated_strings(
        spark.createDataFrame(rows, SCHEMA), stretches_per_anchor=per_anchor).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[(r.row.text or "").encode()]


def test_suffix_array_sorts_all_suffixes():
    draw = np.random.default_rng(4)
    for size, symbols in [(1, 2), (2, 1), (60, 1), (300, 2), (300, 3), (2000, 2), (2000, 200)]:
        data = draw.integers(50, 50 + symbols, size).astype(np.uint8)
        text = data.tobytes()
        order = suffix_array(data)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        shared = common_prefixes(data, order, 40)
        for a, b in zip(order[:-1], order[1:]):
            pairs = zip(text[a:a + 40], text[b:b + 40])
            assert shared[b] == next((i for i, (x, y) in enumerate(pairs) if x != y), min(40, size - max(a, b)))


def _grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [3, 512])
def test_similar_documents_match_brute_force(spark, block):
    rows = corpus() + [(100 + i, corpus()[0][1] + " end" * i, "web", None, None) for i in range(12)]
    different = {tuple((row[1] or "").split()): row[1] for row in rows}
    links = defaultdict(set)
    for a, x in different.items():
        for b, y in different.items():
            p, q = _grams(x), _grams(y)
            if a != b and p and q and len(p & q) >= 0.8 * len(p | q):
                links[a].add(b)
    found = near_duplicates.similar_documents(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    texts = defaultdict(list)
    for row in rows:
        texts[row[0]].append(tuple((row[1] or "").split()))
    assert len(found) == len(rows) and any(links.values())
    classes = {}
    for r in found:
        if len(set(texts[r.doc_id])) == 1:
            words = texts[r.doc_id][0]
            assert r.n_links == len(links[words])
            classes[words] = r.class_id
    for words in classes:
        for other in links[words] & set(classes):
            assert classes[words] == classes[other]
    assert len(set(classes.values())) > 20


def test_chains_are_compared_band_by_band(spark):
    """Each text shares most words with the next one only, so the whole chain is a set of few links."""
    words = [f"w{i * 7919 % 10007}" for i in range(900)]
    rows = [(i, " ".join(words[i * 6:i * 6 + 100])) for i in range(130)]
    found = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), block=4).collect()
    grams = [_grams(text) for _, text in rows]
    expected = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(grams)) for i, a in enumerate(grams)}
    assert {r.doc_id: r.n_links for r in found} == expected
    assert {r.class_id for r in found} == {0}


def test_one_of_each_class_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.drop_similar_documents(docs)
    assert kept.columns == docs.columns
    found = Counter(tuple((r.text or "").split()) for r in kept.collect())
    different = {tuple((row[1] or "").split()) for row in rows}
    alike = lambda a, b: len(_grams(" ".join(a)) & _grams(" ".join(b))) >= 0.8 * len(_grams(" ".join(a)) | _grams(" ".join(b)))
    assert max(found.values()) == 1
    assert not any(alike(a, b) for a in found for b in found if a != b and a and b)
    assert all(words in found or any(alike(words, other) for other in found) for words in different)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert window_dedup.remove_repeated_windows(none).count() == 0
    assert suffix_dedup.remove_repeated_strings(none).count() == 0
    assert near_duplicates.similar_documents(none).count() == 0


def test_bands_reach_the_wanted_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.998)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.998


def test_removed_passages_of_the_stored_table(spark, data_root):
    found = window_dedup.dedupe_windows(spark, f"{data_root}/sf0.001").collect()
    assert all(len(r.kept_sha256) == 64 for r in found)
    untouched = next(r for r in found if r.n_removed == 0)
    text = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where(f"doc_id = {untouched.doc_id}").first().text
    assert untouched.kept_sha256 == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
