"""The run search against a comparison of all words at all distances."""

from __future__ import annotations

import random
import re

import numpy as np

from corpus_rows import SCHEMA, corpus
from shopmetrics.llm import periodic_runs


def _runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_codes_match_brute_force():
    draw = random.Random(1)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randint(1, 90))]
        first, period = draw.randrange(len(words)), draw.randint(1, 9)
        for i in range(first + period, min(len(words), first + draw.randint(1, 60))):
            words[i] = words[i - period]
        cut = draw.choice([0, draw.randrange(len(words))])
        expected = _runs(words[:cut]) + [(s + cut, e + cut, p) for s, e, p in _runs(words[cut:])]
        found = periodic_runs.find_runs(np.array(words), np.arange(len(words)) >= cut)
        assert list(map(tuple, found.tolist())) == expected


def test_thue_morse_words_are_told_apart():
    # This sequence misleads hashes modulo powers of two.
    words = np.array([bin(i).count("1") % 2 for i in range(1 << 13)])
    assert list(map(tuple, periodic_runs.find_runs(words, np.zeros(len(words), int)).tolist())) == _runs(words.tolist())


def test_texts_lose_all_but_the_first_period(spark):
    loops = ["x " + "a b c " * 9 + "a\n d", "w v " * 20, "a " * 11, "a " * 12, ("a b " * 6 + "c ") * 5]
    rows = [*corpus(), *((2000 + i, text, None, None, None) for i, text in enumerate(loops))]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert sum(len(r.runs) > 0 for r in found) > 5
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")
        runs = _runs(words)
        assert r.n_words == len(words)
        assert [(run.start, run.start + run.length, run.period) for run in r.runs] == runs
        gone = {i for start, end, period in runs for i in range(start + period, end)}
        assert r.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_no_documents(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], SCHEMA)).collect() == []
