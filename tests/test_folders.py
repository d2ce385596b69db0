"""Jobs that store something beside their result must not mix up data folders."""

from __future__ import annotations

import numpy as np
import pytest
from shopmetrics.plans import jobs


@pytest.mark.parametrize("job", [jobs.standardize, jobs.one_hot, jobs.impute])
def test_results_of_two_folders_hold_side_by_side(spark, data_root, job):
    first = job(spark, f"{data_root}/sf0.001")
    rows = first.count()
    columns = first.columns
    second = job(spark, f"{data_root}/sf0.01")
    assert second.count() > rows
    assert len(first.collect()) == rows and first.columns == columns
