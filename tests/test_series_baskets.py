"""Monthly series, trends and basket analyses against DuckDB statements."""

from __future__ import annotations

import pytest

from oracle import assert_same, data_dir
from shopmetrics.operators import baskets_sql as b
from shopmetrics.operators import timeseries_sql as t
from shopmetrics.plans import jobs

CASES = [
    ("monthly_revenue", t.MONTHLY_REVENUE_SQL),
    ("lag_features", t.LAG_FEATURES_SQL),
    ("region_forecast", t.REGION_FORECAST_SQL),
    ("region_item_panel", t.REGION_ITEM_PANEL_SQL),
    ("add_calendar", t.ADD_CALENDAR_SQL),
    ("baskets", b.BASKETS_SQL),
    ("frequent_itemsets", b.FREQUENT_ITEMSETS_SQL),
    ("association_rules", b.ASSOCIATION_RULES_SQL),
    ("co_occurrence", b.CO_OCCURRENCE_SQL),
    ("item_frequency", b.ITEM_FREQUENCY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def test_rules_at_lower_support(spark):
    folder = data_dir("sf0.01")
    rules = jobs.association_rules(spark, folder, min_support=0.003, min_lift=1.0)
    assert_same(rules, b._rules(0.003, 1.0), folder)
