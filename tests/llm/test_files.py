from __future__ import annotations

import base64
import hashlib
import os

import numpy as np

from corpus_rows import SCHEMA, corpus
from shopmetrics.llm import token_counts, warc


def _write(spark, rows, folder, **sizes):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, shard string")
    return warc.write_archives(pages, folder, **sizes)


PAGES = [(i, f"http://example.org/{i}\r\nX: y", f"<p>{i % 40}</p>" + "é" * i, "a") for i in range(60)] + [
    (100 + i, None, "<p>same</p>", "b") for i in range(9)] + [(200, "u", None, None), (201, "u", "", None),
    (100, None, "<p>same</p>", "b"), (300, "twice", "<i>twice</i>", None), (300, "twice", "<i>twice</i>", None),
    (None, "no id", "<b>none</b>", None)]


def test_archives_return_every_page(spark, tmp_path):
    folder = f"file://{tmp_path}/a"
    found = warc.read_archives(_write(spark, PAGES, folder, shard_bytes=500, file_bytes=3000), folder).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == sorted(
        (str(p), len((html or "").encode()), digest(html)) for p, _, html, _ in PAGES)
    by_digest = {}
    for r in found:
        by_digest.setdefault(r.payload_digest, []).append(r)
    for group in by_digest.values():
        responses = [r for r in group if r.record_type == "response"]
        largest = max((r.page_id for r in group if r.page_id is not None), default=None)
        assert [(r.page_id, r.refers_to) for r in responses] == [(largest, None)]
        assert all(r.refers_to == largest for r in group if r.record_type == "revisit")


def test_archives_are_the_same_each_time(spark, tmp_path):
    for name, rows in (("a", PAGES), ("b", PAGES[::-1])):
        _write(spark, rows, f"file://{tmp_path}/{name}", shard_bytes=500, file_bytes=3000)
    files = sorted(f for f in os.listdir(tmp_path / "a") if f.endswith(".gz"))
    assert len(files) > 3 and files == sorted(f for f in os.listdir(tmp_path / "b") if f.endswith(".gz"))
    assert all((tmp_path / "a" / f).read_bytes() == (tmp_path / "b" / f).read_bytes() for f in files)


def test_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    assert warc.read_archives(_write(spark, [], folder), folder).count() == 0


def test_tokens_are_counted_across_blocks(spark, tmp_path):
    end = token_counts.END_OF_DOCUMENT
    files = {"a": [1, 2, end, end, 3, 4, 5, 6, 7, 8, 9, end, 1], "b": [end], "c": [5] * 11, "d": []}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    table = spark.createDataFrame([(k, len(v)) for k, v in files.items()], "file string, file_tokens long")
    found = token_counts.count_tokens(table, f"file://{tmp_path}", block_tokens=3).orderBy("file", "ordinal").collect()
    assert [tuple(r) for r in found] == [
        ("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 7), ("a", 3, 12, 1), ("b", 0, 0, 0), ("c", 0, 0, 11)]


def test_token_files_hold_the_texts(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder, rows = f"file://{tmp_path}/tokens", corpus()
    written = token_counts.write_token_files(spark.createDataFrame(rows, SCHEMA), folder, ranks)
    encoding = token_counts.load_encoding(ranks)
    files = written.select("file", "file_tokens").distinct()
    found = token_counts.count_tokens(files, folder, block_tokens=100).join(written, ["file", "ordinal"]).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in found) == sorted(
        (str(row[0]), len(encoding.encode_ordinary(row[1] or ""))) for row in rows)
    assert token_counts.write_token_files(spark.createDataFrame([], SCHEMA), folder, ranks).count() == 0
