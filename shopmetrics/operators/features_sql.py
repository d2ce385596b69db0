"""DuckDB statements of the feature-preparation jobs, used in tests."""

from __future__ import annotations

from shopmetrics.operators.customers_sql import CUSTOMER_PROFIT_LABEL_SQL, ORDER_DATASET_SQL, RFM_BY_LINES_SQL
from shopmetrics.operators.sales_sql import CLEAN_SHOPPERS_SQL, over_sales


def _z(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT stddev_pop(CAST({c} AS DOUBLE)) FROM r) = 0 THEN 0.0 "
            f"ELSE (CAST({c} AS DOUBLE) - (SELECT avg(CAST({c} AS DOUBLE)) FROM r)) "
            f"/ (SELECT stddev_pop(CAST({c} AS DOUBLE)) FROM r) END")


STANDARDIZE_SQL = f"""WITH r AS ({RFM_BY_LINES_SQL})
SELECT userid, {_z('recency_days')} AS z_recency, {_z('frequency')} AS z_frequency,
       {_z('monetary')} AS z_monetary FROM r"""


def _mode(c: str) -> str:
    return (f"(SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM o WHERE {c} IS NOT NULL "
            f"GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)")


def _median(c: str) -> str:
    return f"(SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM o)"


IMPUTE_SQL = f"""WITH o AS ({ORDER_DATASET_SQL})
SELECT orderid,
       coalesce(CAST(avg_unit_price AS DOUBLE), {_median('avg_unit_price')}) AS avg_unit_price,
       coalesce(CAST(age AS DOUBLE), {_median('age')}) AS age,
       coalesce(CAST(month AS DOUBLE), {_median('month')}) AS month,
       coalesce(CAST(totalbasket AS DOUBLE), {_median('totalbasket')}) AS totalbasket,
       coalesce(usergender, {_mode('usergender')}) AS usergender,
       coalesce(region, {_mode('region')}) AS region
FROM o"""

ONE_HOT_SQL = over_sales("""
WITH c AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS idx
           FROM (SELECT DISTINCT region AS value FROM sales WHERE region IS NOT NULL)),
k AS (SELECT count(*) AS k FROM c)
SELECT s.orderdetailid, c.idx AS region_index,
       list_transform(range(k.k), lambda i: CASE WHEN c.idx IS NOT NULL AND i = c.idx THEN 1 ELSE 0 END)
         AS region_onehot
FROM sales s LEFT JOIN c ON s.region = c.value CROSS JOIN k""")


def _code(c: str) -> str:
    return (f"(SELECT code FROM (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code "
            f"FROM (SELECT DISTINCT coalesce({c}, 'nan') AS v FROM s)) WHERE v = coalesce(s.{c}, 'nan'))")


LABEL_ENCODE_SQL = f"""WITH s AS ({CLEAN_SHOPPERS_SQL})
SELECT userid, {_code('usergender')} AS gender_code, {_code('region')} AS region_code,
       {_code('city')} AS city_code FROM s"""

CLASS_WEIGHTS_SQL = f"""WITH l AS ({CUSTOMER_PROFIT_LABEL_SQL}),
c AS (SELECT is_profit, count(*) AS rows FROM l GROUP BY is_profit),
t AS (SELECT sum(rows) AS n, count(*) AS k, sum(rows) FILTER (WHERE is_profit = 1) AS pos,
             sum(rows) FILTER (WHERE is_profit = 0) AS neg FROM c)
SELECT CAST(is_profit AS INTEGER) AS is_profit, rows, n / (k * rows) AS weight,
       CASE WHEN coalesce(pos, 0) > 0 THEN coalesce(neg, 0) / pos END AS scale_pos_weight FROM c, t"""

HANDLE_MISSING_SQL = f"""WITH o AS ({ORDER_DATASET_SQL})
SELECT orderid, userid, coalesce(usergender, 'NA') AS usergender, coalesce(region, 'NA') AS region,
       coalesce(avg_unit_price, 0.0) AS avg_unit_price, coalesce(totalbasket, 0) AS totalbasket,
       CAST(coalesce(month, 0) AS INTEGER) AS month, CAST(coalesce(age, 0) AS INTEGER) AS age
FROM o WHERE userid IS NOT NULL"""
