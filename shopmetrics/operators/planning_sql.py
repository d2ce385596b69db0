"""DuckDB statements of the planning figures, used in tests."""

from __future__ import annotations

from shopmetrics.operators.sales_sql import _HEADER_COLS, _LINE_COLS, over_sales, sql_date, sql_money

REVENUE_BRIDGE_SQL = over_sales("""
WITH s AS (SELECT region, itemcode, year(date_) AS y, sum(amount) AS q, sum(totalprice) AS r FROM sales
           WHERE region IS NOT NULL AND itemcode IS NOT NULL AND date_ IS NOT NULL AND amount IS NOT NULL
             AND totalprice IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT region, y FROM s),
pairs AS (SELECT a.region, a.y FROM years a JOIN years b ON a.region = b.region AND a.y = b.y + 1),
items AS (SELECT p.region, p.y, i.itemcode, coalesce(n.q, 0) AS q1, coalesce(n.r, 0) AS r1, coalesce(o.q, 0) AS q0,
                 coalesce(o.r, 0) AS r0
          FROM pairs p JOIN (SELECT DISTINCT region, itemcode FROM s) i USING (region)
          LEFT JOIN s n ON n.region = p.region AND n.itemcode = i.itemcode AND n.y = p.y
          LEFT JOIN s o ON o.region = p.region AND o.itemcode = i.itemcode AND o.y = p.y - 1),
e AS (SELECT *, q0 > 0 AND q1 > 0 AS c, CAST(r0 AS DOUBLE) * q1 / nullif(q0, 0) AS moved FROM items)
SELECT region, CAST(y AS INTEGER) AS year, CAST(sum(r1) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(r0) AS DECIMAL(28,2)) AS previous_revenue,
       coalesce(sum(r1 - moved) FILTER (c), 0) AS price_effect, coalesce(sum(moved - r0) FILTER (c), 0) AS quantity_effect,
       CAST(coalesce(sum(r1 - r0) FILTER (NOT c), 0) AS DOUBLE) AS assortment_effect
FROM e GROUP BY ALL""")

STOCK_TARGETS_SQL = over_sales("""
WITH s AS (SELECT upper(branch_id) AS branch, itemcode, amount, date_ FROM sales
           WHERE branch_id IS NOT NULL AND itemcode IS NOT NULL AND amount IS NOT NULL AND date_ IS NOT NULL),
w AS (SELECT branch, itemcode, (date_diff('day', date_, (SELECT max(date_) FROM s)) // 7) AS week, amount FROM s),
recent AS (SELECT * FROM w WHERE week < 52),
grid AS (SELECT * FROM (SELECT DISTINCT branch, itemcode FROM recent), (SELECT unnest(range(52)) AS week)),
d AS (SELECT branch, itemcode, week, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS demand
      FROM grid LEFT JOIN recent USING (branch, itemcode, week) GROUP BY ALL)
SELECT branch, itemcode, avg(demand) AS weekly_mean, stddev_pop(demand) AS weekly_deviation,
       CAST(greatest(ceil(round(2 * avg(demand) + 1.645 * stddev_pop(demand) * sqrt(2), 9)), 0) AS BIGINT) AS target
FROM d GROUP BY ALL""")


def _as_of_each_month(table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in columns)
    return (f"SELECT report_month, t.* FROM months JOIN {table} t ON date_trunc('month', loaded_at) <= report_month "
            f"WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY report_month, {key} ORDER BY loaded_at DESC, {order}) = 1")


REVENUE_RESTATEMENTS_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS report_month
                FROM (SELECT loaded_at FROM order_lines UNION ALL SELECT loaded_at FROM order_headers)),
l AS ({_as_of_each_month('order_lines', 'orderdetailid', _LINE_COLS)}),
h AS ({_as_of_each_month('order_headers', 'orderid', _HEADER_COLS)}),
dated AS (SELECT report_month, orderid, CAST(date_trunc('month', {sql_date('date_')}) AS DATE) AS order_month FROM h),
r AS (SELECT report_month, order_month, count(*) AS lines, coalesce(sum({sql_money('totalprice')}), 0) AS revenue
      FROM l JOIN dated USING (report_month, orderid) WHERE order_month IS NOT NULL GROUP BY ALL),
previous AS (SELECT report_month, lag(report_month) OVER (ORDER BY report_month) AS earlier FROM months)
SELECT r.report_month, r.order_month, r.lines, CAST(r.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(r.revenue - coalesce(o.revenue, 0) AS DECIMAL(28,2)) AS change
FROM r JOIN previous USING (report_month)
LEFT JOIN r o ON o.report_month = previous.earlier AND o.order_month = r.order_month"""
