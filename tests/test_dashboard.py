"""Dashboard metrics against independent DuckDB statements, on clean and odd data."""

from __future__ import annotations

import pytest

from oracle import assert_same, data_dir
from shopmetrics.operators import dashboard_sql as q
from shopmetrics.plans import jobs

CASES = [
    ("overall_stats", q.OVERALL_STATS_SQL),
    ("sales_over_time", q.SALES_OVER_TIME_SQL),
    ("revenue_by_region", q.REVENUE_BY_REGION_SQL),
    ("revenue_by_city", q.REVENUE_BY_CITY_SQL),
    ("revenue_by_town", q.REVENUE_BY_TOWN_SQL),
    ("revenue_by_district", q.REVENUE_BY_DISTRICT_SQL),
    ("top_products", q.TOP_PRODUCTS_SQL),
    ("branch_performance", q.BRANCH_PERFORMANCE_SQL),
    ("revenue_by_year", q.REVENUE_BY_YEAR_SQL),
    ("sales_by_weekday", q.SALES_BY_WEEKDAY_SQL),
    ("monthly_seasonality", q.MONTHLY_SEASONALITY_SQL),
    ("profitability_by_city", q.PROFITABILITY_BY_CITY_SQL),
    ("profit_analysis", q.PROFIT_ANALYSIS_SQL),
    ("basket_distribution", q.BASKET_DISTRIBUTION_SQL),
    ("gender_distribution", q.GENDER_DISTRIBUTION_SQL),
    ("age_distribution", q.AGE_DISTRIBUTION_SQL),
    ("age_revenue", q.AGE_REVENUE_SQL),
    ("age_pyramid", q.AGE_PYRAMID_SQL),
    ("pareto_curve", q.PARETO_CURVE_SQL),
    ("pareto_summary", q.PARETO_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)
