from __future__ import annotations

import re
from collections import Counter

import pytest

from corpus_rows import SCHEMA, corpus, sentence
from shopmetrics.llm import decontamination, licenses, mixing, quality, sharding

SPACE = r"[^\x20\x09-\x0D]+"


def _base_counts(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 3))
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_base_counts_match_brute_force(spark):
    rows = [*corpus(), (900, "a b c a b c\n\na b c\n \nx # $\x0b|\nx # $\x0b|", "web", None, None),
            (901, "\n".join(["same line here"] * 40), "web", None, None)]
    docs = quality.with_base_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(docs) == len(rows)
    for r in docs:
        counts = _base_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_verdict_agrees_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    fitted = labels.where("doc_id % 2 = 0")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = quality.judge(docs, fitted).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    right = judged.selectExpr("avg(cast(kept = (quality = 1) as int))").first()[0]
    assert right > 0.98


def test_verdict_without_labels_and_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(corpus(), SCHEMA)
    assert all(r.kept != r.base_failed for r in quality.judge(docs, none).collect())
    assert quality.judge(docs.limit(0), none).count() == 0
    assert quality.drop_low_quality(docs, none).columns == docs.columns


def test_licences_by_sentence(spark):
    apache = ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in\n'
              "# compliance with the License.\n")
    texts = {
        "Some text. Released under the MIT License. More text.": ["MIT"],
        "no full stop here\nLicensed under CC BY-NC 4.0.\nand on": ["CC-BY-NC-4.0"],
        apache + "\nAll rights reserved.": ["Apache-2.0", "proprietary"],
        "This work is licensed under the GNU General Public License, version 3.\nReleased under the MIT License.":
            ["GPL-3.0", "MIT"],
        "We talk about the MIT License here.": [], "": [], None: []}
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    found = {r.text: r.licenses for r in licenses.recognise_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == texts
    part = spark.createDataFrame([(1, licenses.SENTENCES[12])], "doc_id long, text string")
    assert licenses.recognise_licenses(part).first().license_sentences == [12]


BSD = """Copyright (c) 1990, 1993
 *      The Regents of the University of Anywhere.  All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer in the
 *    documentation and/or other materials provided with the distribution.
"""
THIRD = """ * {} Neither the name of {} nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission.
"""
ADVERTISING = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement:
 *      This product includes software developed by the University.
"""


def test_notices_as_projects_write_them(spark):
    gpl = ("This {} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License{} "
           "as\n# published by the Free Software Foundation{}.")
    texts = {
        BSD: ["BSD-2-Clause"], BSD + THIRD.format("3.", "the University"): ["BSD-3-Clause"],
        BSD + THIRD.format("3.", "Example Inc."): ["BSD-3-Clause"], BSD + ADVERTISING + THIRD.format("4.", "the University"): ["BSD-4-Clause"],
        gpl.format("program", " version 2", ""): ["GPL-2.0"], gpl.format("file", ", version 2,", ""): ["GPL-2.0"],
        gpl.format("module", "", "; version 2 of the License"): ["GPL-2.0"],
        "Copyright 2020 Ada. All rights reserved.\nReleased under the MIT License.": ["MIT"],
        "Released under the MIT License.\nThe pictures: all rights reserved. Do not copy. All rights reserved.": ["MIT", "proprietary"],
    }
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.recognise_licenses(rows).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_notices_among_other_sentences(spark):
    """Whatever stands between the notices, each is found once and in order."""
    import random

    draw = random.Random(4)
    notices = {f"Licensed under {names[-1]}.": names[0] for names in licenses.NAMES.values()}
    rows, want = [], []
    for i in range(60):
        parts, names = [], []
        for _ in range(draw.randrange(12)):
            if draw.random() < 0.4:
                notice = draw.choice(list(notices))
                parts.append(notice)
                names += [notices[notice]] if notices[notice] not in names else []
            else:
                parts.append(sentence(draw, draw.randrange(1, 9)).capitalize() + draw.choice(".!?"))
        rows.append((i, draw.choice([" ", "\n", "\n\n"]).join(parts)))
        want.append(names)
    found = licenses.recognise_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == want


def test_common_licences_are_known(spark):
    texts = {"Licensed under the MIT License.": "MIT", "This project is licensed under the MIT License.": "MIT",
             "Licensed under CC BY 4.0.": "CC-BY-4.0", "Released under CC BY-SA 4.0.": "CC-BY-SA-4.0",
             "// SPDX-License-Identifier: BSD-3-Clause\nint x": "BSD-3-Clause",
             "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0"}
    texts |= {f"Some text. Distributed under the terms of the {name}. More text.": names[0]
              for names in licenses.NAMES.values() for name in names if not name.startswith("The ")}
    single = {numbers[0]: name for name, numbers in licenses.RULES if len(numbers) == 1}
    texts |= {sentence: single[n] for n, sentence in licenses.SENTENCES.items() if n in single}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.text: r.licenses for r in licenses.recognise_licenses(rows).collect()}
    assert found == {text: [name] for text, name in texts.items()}


def _water_fill(sizes, share=1.5, weights=(5, 2, 1)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


def test_mix_reaches_its_targets(spark):
    rows = [(i, i % 7 and f"s{i % 7}" or None, (i * 37) % 90) for i in range(2500)] + [(3, "s3", 5), (3, "s3", 5), (None, "s1", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(df).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r["size"] or 0
        taken[r.source] += r.copies * (r["size"] or 0)
        assert 0 <= r.copies <= 2
    targets = _water_fill(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 45 * 3 + 1e-6
    again = mixing.mix_sources(df.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_repeated_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    mixed = mixing.repeat_to_targets(docs)
    assert mixed.columns == docs.columns
    known = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in mixed.collect()} <= known


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = corpus() * 5
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = sharding.shuffle_into_shards(docs, 8).collect()
    assert Counter((r.doc_id, r.text, r.source, r.row) for r in found) == Counter((a, b, c, e) for a, b, c, _, e in rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(map(str, found)) == Counter(map(str, sharding.shuffle_into_shards(docs, 8).collect()))
    assert sharding.shuffle_into_shards(docs.where("doc_id < 0"), 8).count() == 0


def test_communication_matrix_is_exact():
    matrix = sharding.communication_matrix([10, 0, 33, 7], 4, 1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 33, 7]
    assert sorted(matrix.sum(axis=0).tolist()) == [12, 12, 13, 13]


def test_benchmark_items_are_found_reordered_and_cut(spark):
    import random

    draw = random.Random(8)
    items = [sentence(draw, 40) for _ in range(5)] + ["three short words", "", None]
    first = items[0].split()
    reordered = " ".join(first[20:] + ["between"] + first[:20]).upper()
    docs = [(1, f"{sentence(draw, 200)} {items[1]} {sentence(draw, 9)}"), (2, reordered.replace("RÉ", "Ré").lower()),
            (3, " ".join(items[2].split()[:10])), (4, sentence(draw, 500)), (5, None), (6, ""),
            (7, "all Three, short words!"), (1, items[3])]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block_bytes=300).collect()
    assert [(r.row.doc_id, [m.item_id for m in r.matches]) for r in found] == [
        (1, [1]), (2, [0]), (3, []), (4, []), (5, []), (6, []), (7, [5]), (1, [3])]
    assert found[1].matches[0].n_tiles == 2 and found[1].matches[0].coverage == 1


def test_tiles_take_the_longest_run_first():
    assert decontamination.tile([(0, 0, 10), (20, 4, 12)], 3) == [(20, 4, 12), (0, 0, 4)]


def tiled(text: list[str], item: list[str], length: int) -> tuple[int, int]:
    """Words covered and tiles, by looking for the longest free common run again and again."""
    text, item, covered, tiles = list(text), list(item), 0, 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] is not None and text[i + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < length:
            return covered, tiles
        text[i:i + n], item[j:j + n] = [None] * n, [None] * n
        covered, tiles = covered + n, tiles + 1


def test_tiling_equals_brute_force():
    import random
    from types import SimpleNamespace

    import pyarrow as pa

    draw = random.Random(3)
    for letters in ("a", "ab", "abcd"):
        texts, items = ([[draw.choice(letters) for _ in range(draw.randrange(40))] for _ in range(25)] for _ in range(2))
        index = decontamination._Items([SimpleNamespace(item_id=k, text=" ".join(t)) for k, t in enumerate(items)], 5)
        found = index.matches(pa.array([" ".join(t) for t in texts]), 0.3)
        for text, matches in zip(texts, found):
            want = []
            for k, item in enumerate(items):
                covered, tiles = tiled(text, item, min(5, len(item))) if item else (0, 0)
                if item and covered >= 0.3 * len(item):
                    want.append((k, covered / len(item), tiles))
            assert sorted((m["item_id"], m["coverage"], m["n_tiles"]) for m in matches) == want


def test_one_repeated_word_is_no_burden():
    import time
    from types import SimpleNamespace

    import pyarrow as pa

    words = " ".join(["na"] * 20_000)
    start = time.monotonic()
    found = decontamination._Items([SimpleNamespace(item_id=1, text=words)], 5).matches(pa.array([words + " na"]), 0.5)
    assert found == [[{"item_id": 1, "coverage": 1.0, "n_tiles": 1}]] and time.monotonic() - start < 20


def test_empty_benchmark(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    none = spark.createDataFrame([], "item_id long, text string")
    kept = decontamination.drop_benchmark_passages(docs, none)
    assert kept.columns == docs.columns and kept.count() == docs.count()
