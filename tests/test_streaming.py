"""The streaming upsert reproduces the batch cleaner whatever the batch boundaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from shopmetrics.operators.cleaning import clean_order_headers, clean_order_lines
from shopmetrics.plans import jobs
from shopmetrics.sources.raw import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_single_batch_equals_batch_cleaner(spark):
    folder = data_dir("odd")
    got = jobs.stream_line_upsert(spark, folder)
    _same(got, clean_order_lines(read_table(spark, folder, "order_lines")))


@pytest.fixture()
def split_source(spark, tmp_path):
    """The odd lines cut into six files out of arrival order, plus exact repeats."""
    raw = read_table(spark, data_dir("odd"), "order_lines")
    src = tmp_path / "src"
    parts = raw.withColumn("_p", F.pmod(F.xxhash64("orderdetailid", "loaded_at"), F.lit(6)))
    for i in (3, 0, 5, 1, 4, 2):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(str(src / f"part{i}"))
    files = []
    for d in sorted(os.listdir(src)):
        for f in os.listdir(src / d):
            if f.endswith(".parquet"):
                files.append(src / d / f)
    return raw, files, tmp_path
