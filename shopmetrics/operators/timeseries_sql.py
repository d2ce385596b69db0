"""DuckDB statements of the monthly series and trends, used in tests."""

from __future__ import annotations

from shopmetrics.operators.sales_sql import over_sales

MONTHLY_REVENUE_SQL = over_sales("""
WITH d AS (SELECT * FROM sales WHERE date_ IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', date_) AS DATE) AS m, sum(totalprice) AS rev FROM d GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(date_)) AS DATE),
                                           CAST(date_trunc('month', max(date_)) AS DATE),
                                           INTERVAL 1 MONTH)) AS DATE) AS m FROM d)
SELECT last_day(cal.m) AS month_end, CAST(coalesce(m.rev, 0) AS DECIMAL(28,2)) AS revenue
FROM cal LEFT JOIN m USING (m)""")

LAG_FEATURES_SQL = over_sales("""
WITH d AS (SELECT * FROM sales WHERE date_ IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', date_) AS DATE) AS m, sum(totalprice) AS rev FROM d GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(date_)) AS DATE),
                                           CAST(date_trunc('month', max(date_)) AS DATE),
                                           INTERVAL 1 MONTH)) AS DATE) AS m FROM d),
s AS (SELECT last_day(cal.m) AS month_end, CAST(coalesce(m.rev, 0) AS DOUBLE) AS revenue
      FROM cal LEFT JOIN m USING (m)),
l AS (SELECT month_end, revenue, lag(revenue, 1) OVER w AS lag_1, lag(revenue, 2) OVER w AS lag_2,
             avg(revenue) OVER (ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean_3,
             row_number() OVER w AS n
      FROM s WINDOW w AS (ORDER BY month_end))
SELECT month_end, revenue, lag_1, lag_2, rolling_mean_3 FROM l WHERE n > 2""")

REGION_FORECAST_SQL = over_sales("""
WITH d AS (SELECT * FROM sales WHERE date_ IS NOT NULL),
y AS (SELECT min(year(date_)) AS y0 FROM d),
t AS (SELECT region, (year(date_) - y0) * 12 + month(date_) AS t, totalprice FROM d, y),
big AS (SELECT max(t) AS L FROM t),
p AS (SELECT region, t, CAST(sum(totalprice) AS DOUBLE) AS v FROM t WHERE region IS NOT NULL GROUP BY 1, 2),
f AS (SELECT region, count(*) AS points, regr_slope(v, t) AS b, regr_intercept(v, t) AS a FROM p GROUP BY region)
SELECT region, points, b AS trend, greatest(0.0, 3 * a + b * (3 * L + 6)) AS forecast_3m,
       greatest(0.0, 6 * a + b * (6 * L + 21)) AS forecast_6m
FROM f, big WHERE points >= 2""")

REGION_FORECAST_BACKTEST_SQL = over_sales("""
WITH d AS (SELECT *, year(date_) * 12 + month(date_) AS t FROM sales WHERE date_ IS NOT NULL),
o AS (SELECT h.h, t AS o, last_day(min(date_)) AS month_end FROM d, (VALUES (3), (6)) h(h)
      GROUP BY h.h, t HAVING t + h.h <= (SELECT max(t) FROM d)),
p AS (SELECT region, t, CAST(sum(totalprice) AS DOUBLE) AS v FROM d WHERE region IS NOT NULL GROUP BY 1, 2),
f AS (SELECT h, o, month_end, region, regr_slope(v, t) AS b, regr_intercept(v, t) AS a
      FROM o JOIN p ON t <= o GROUP BY ALL HAVING count(*) >= 2)
SELECT CAST(h AS INTEGER) AS horizon, month_end, region,
       greatest(0.0, h * a + b * (h * o + h * (h + 1) / 2)) AS forecast,
       CAST(coalesce((SELECT sum(totalprice) FROM d WHERE d.region = f.region AND t > o AND t <= o + h), 0) AS DECIMAL(28,2)) AS actual,
       CAST(coalesce((SELECT sum(totalprice) FROM d WHERE d.region = f.region AND t > o - h AND t <= o), 0) AS DECIMAL(28,2)) AS naive
FROM f""")

REGION_ITEM_PANEL_SQL = over_sales("""
WITH y AS (SELECT min(year(date_)) AS y0 FROM sales WHERE date_ IS NOT NULL)
SELECT region, itemcode, CAST(year(date_) AS INTEGER) AS year, CAST(month(date_) AS INTEGER) AS month,
       CAST((year(date_) - y0) * 12 + month(date_) AS INTEGER) AS time_index,
       CAST(coalesce(sum(totalprice), 0) AS DECIMAL(28,2)) AS revenue
FROM sales, y WHERE region IS NOT NULL AND itemcode IS NOT NULL AND date_ IS NOT NULL
GROUP BY region, itemcode, year(date_), month(date_), y0""")

ADD_CALENDAR_SQL = over_sales("""
WITH y AS (SELECT min(year(date_)) AS y0 FROM sales)
SELECT orderdetailid, date_, CAST(year(date_) AS INTEGER) AS year, CAST(month(date_) AS INTEGER) AS month,
       dayname(date_) AS weekday, monthname(date_) AS month_name,
       CAST((year(date_) - y0) * 12 + month(date_) AS INTEGER) AS time_index
FROM sales, y""")
