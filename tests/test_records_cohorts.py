"""Faulty records, cohorts, recommendations and forecasts of the past against DuckDB statements."""

from __future__ import annotations

import pytest

from oracle import assert_same, data_dir
from shopmetrics.operators import baskets_sql, customers_sql, sales_sql, timeseries_sql
from shopmetrics.plans import jobs

CASES = {
    "find_faulty_records": sales_sql.FIND_FAULTY_RECORDS_SQL,
    "cohort_retention": customers_sql.COHORT_RETENTION_SQL,
    "recommend_products": baskets_sql.RECOMMEND_PRODUCTS_SQL,
    "region_forecast_backtest": timeseries_sql.REGION_FORECAST_BACKTEST_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), CASES[name], folder)
