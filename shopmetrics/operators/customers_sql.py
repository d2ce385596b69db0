"""DuckDB statements of the order and customer features, used to test the Spark jobs."""

from __future__ import annotations

from shopmetrics.operators.sales_sql import over_sales

_REV = "CAST(coalesce(sum(totalprice), 0) AS DECIMAL(28,2))"
_FLAG = ("(CASE WHEN CAST(totalprice AS DECIMAL(38,4)) - CAST(unitprice * CAST(amount AS DECIMAL(19,0)) "
         "* CAST('0.7' AS DECIMAL(20,10)) AS DECIMAL(38,4)) > 0 THEN 1 ELSE 0 END)")

ORDER_FEATURES_SQL = over_sales(f"""
SELECT orderid, {_REV} AS total_revenue, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_items,
       count(DISTINCT itemcode) AS unique_items, avg(CAST(unitprice AS DOUBLE)) AS avg_unit_price
FROM sales WHERE orderid IS NOT NULL GROUP BY orderid""")


def _first(c: str) -> str:
    return f"arg_min({c}, orderdetailid) FILTER (WHERE {c} IS NOT NULL) AS {c}"


ORDER_DATASET_SQL = over_sales(f"""
WITH o AS (
  SELECT orderid, {_REV} AS total_revenue, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_items,
         count(DISTINCT itemcode) AS unique_items, avg(CAST(unitprice AS DOUBLE)) AS avg_unit_price,
         {_first('userid')}, {_first('totalbasket')}, {_first('month')}, {_first('age')},
         {_first('usergender')}, {_first('region')}
  FROM sales WHERE orderid IS NOT NULL GROUP BY orderid),
m AS (SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.5) AS med FROM o),
g AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT coalesce(usergender, 'nan') AS v FROM o)),
r AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT coalesce(region, 'nan') AS v FROM o))
SELECT o.orderid, o.total_revenue, o.total_items, o.unique_items, o.avg_unit_price, o.userid,
       o.totalbasket, o.month, o.age, o.usergender, o.region,
       CASE WHEN CAST(o.total_revenue AS DOUBLE) > m.med THEN 1 ELSE 0 END AS profitable,
       g.code AS gender_code, r.code AS region_code
FROM o CROSS JOIN m
LEFT JOIN g ON coalesce(o.usergender, 'nan') = g.v
LEFT JOIN r ON coalesce(o.region, 'nan') = r.v""")

RFM_BY_LINES_SQL = over_sales(f"""
SELECT userid, CAST((SELECT max(date_) FROM sales) - max(date_) AS INTEGER) AS recency_days,
       count(orderid) AS frequency, {_REV} AS monetary
FROM sales WHERE userid IS NOT NULL GROUP BY userid""")

RFM_BY_ORDERS_SQL = over_sales(f"""
SELECT userid, CAST((SELECT max(date_) + 1 FROM sales) - max(date_) AS INTEGER) AS recency_days,
       count(DISTINCT orderid) AS frequency, {_REV} AS monetary
FROM sales WHERE userid IS NOT NULL GROUP BY userid""")

CUSTOMER_PROFIT_LABEL_SQL = over_sales(f"""
SELECT userid, CAST((SELECT max(date_) FROM sales) - max(date_) AS INTEGER) AS recency_days,
       count(orderid) AS frequency, {_REV} AS monetary, CAST(max({_FLAG}) AS INTEGER) AS is_profit
FROM sales WHERE userid IS NOT NULL GROUP BY userid""")

RECENCY_CHURN_LABEL_SQL = over_sales(f"""
SELECT *, CASE WHEN recency_days > 180 THEN 1 ELSE 0 END AS churn FROM (
SELECT userid, CAST((SELECT max(date_) + 1 FROM sales) - max(date_) AS INTEGER) AS recency_days,
       count(DISTINCT orderid) AS frequency, {_REV} AS monetary
FROM sales WHERE userid IS NOT NULL GROUP BY userid)""")

_SNAPSHOT = f"""
d AS (SELECT * FROM sales WHERE date_ IS NOT NULL AND userid IS NOT NULL),
c AS (SELECT CAST(max(date_) - INTERVAL 365 DAY AS DATE) AS cutoff FROM d),
snap AS (
  SELECT userid, c.cutoff, CAST(c.cutoff - max(date_) AS INTEGER) AS recency_days,
         count(DISTINCT orderid) AS frequency, {_REV} AS monetary,
         avg(CAST(totalprice AS DOUBLE)) AS avg_basket_size, count(DISTINCT itemid) AS num_items
  FROM d, c WHERE date_ <= c.cutoff GROUP BY userid, c.cutoff),
fut AS (
  SELECT s.userid, coalesce(f.n, 0) AS future_orders,
         CAST(coalesce(f.rev, 0) AS DECIMAL(28,2)) AS future_revenue,
         CASE WHEN coalesce(f.n, 0) > 0 THEN 1 ELSE 0 END AS purchase_next90,
         CASE WHEN coalesce(f.n, 0) > 0 THEN 0 ELSE 1 END AS churn90
  FROM snap s LEFT JOIN (
    SELECT userid, count(DISTINCT orderid) AS n, sum(totalprice) AS rev FROM d, c
    WHERE date_ > c.cutoff AND date_ <= CAST(c.cutoff + INTERVAL 90 DAY AS DATE) GROUP BY userid
  ) f USING (userid))"""

RFM_SNAPSHOT_SQL = over_sales(f"WITH {_SNAPSHOT}\nSELECT * FROM snap")
FUTURE_LABELS_SQL = over_sales(f"WITH {_SNAPSHOT}\nSELECT * FROM fut")

CLV_TARGET_SQL = over_sales(f"""WITH {_SNAPSHOT},
p AS (SELECT quantile_cont(CAST(future_revenue AS DOUBLE), 0.99) AS p99 FROM fut)
SELECT f.userid, least(greatest(CAST(f.future_revenue AS DOUBLE), 0.0), p.p99) AS clv,
       ln(1 + least(greatest(CAST(f.future_revenue AS DOUBLE), 0.0), p.p99)) AS log_clv,
       CAST(CASE WHEN s.frequency = 0 THEN 1 ELSE s.frequency END AS BIGINT) AS frequency_adj
FROM fut f CROSS JOIN p JOIN snap s USING (userid)""")

CLV_SEGMENTS_SQL = over_sales(f"""WITH {_SNAPSHOT},
e AS (SELECT userid, frequency * avg_basket_size AS v FROM snap),
q AS (SELECT quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
             quantile_cont(v, 0.75) AS q75 FROM e)
SELECT userid, v AS clv_estimated,
       CASE WHEN v IS NULL THEN NULL WHEN v <= q25 THEN 'Thấp' WHEN v <= q50 THEN 'Trung bình'
            WHEN v <= q75 THEN 'Cao' ELSE 'Rất cao' END AS segment,
       CAST(CASE WHEN v IS NULL THEN NULL WHEN v <= q25 THEN 1 WHEN v <= q50 THEN 2
            WHEN v <= q75 THEN 3 ELSE 4 END AS INTEGER) AS segment_no
FROM e CROSS JOIN q""")

CHURN_RISK_SQL = over_sales(f"""WITH {_SNAPSHOT},
t AS (SELECT quantile_cont(CAST(recency_days AS DOUBLE), 0.75) AS threshold FROM snap)
SELECT userid, recency_days, threshold,
       CASE WHEN recency_days >= threshold THEN 1 ELSE 0 END AS high_risk,
       CASE WHEN recency_days >= threshold THEN 'Nguy cơ cao' ELSE 'Ổn định' END AS churn_risk
FROM snap CROSS JOIN t""")

COHORT_RETENTION_SQL = over_sales("""
WITH d AS (SELECT userid, date_trunc('month', date_) AS m, totalprice FROM sales WHERE date_ IS NOT NULL AND userid IS NOT NULL),
c AS (SELECT userid, min(m) AS c FROM d GROUP BY userid),
s AS (SELECT c, count(*) AS n FROM c GROUP BY c),
g AS (SELECT c, n, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM d)) + 1)) AS k FROM s),
a AS (SELECT c, date_diff('month', c, m) AS k, count(DISTINCT userid) AS active, sum(totalprice) AS revenue
      FROM d JOIN c USING (userid) GROUP BY 1, 2)
SELECT CAST(c AS DATE) AS cohort_month, CAST(k AS INTEGER) AS months_since, n AS cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / n AS retention, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM g LEFT JOIN a USING (c, k)""")
