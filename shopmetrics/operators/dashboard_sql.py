"""DuckDB statements of the dashboard metrics, used to test the Spark jobs."""

from __future__ import annotations

from shopmetrics.operators.sales_sql import over_sales

_REV = "CAST(coalesce(sum(totalprice), 0) AS DECIMAL(28,2))"


def _profit_flag(alpha: float = 0.7) -> str:
    return (f"(CASE WHEN CAST(totalprice AS DECIMAL(38,4)) - CAST(unitprice * CAST(amount AS DECIMAL(19,0)) "
            f"* CAST('{alpha}' AS DECIMAL(20,10)) AS DECIMAL(38,4)) > 0 THEN 1 ELSE 0 END)")


def _revenue_by(key: str, k: int | None) -> str:
    limit = f"WHERE rank <= {k}" if k else ""
    return over_sales(f"""
SELECT {key}, revenue, rank FROM (
  SELECT {key}, {_REV} AS revenue,
         CAST(row_number() OVER (ORDER BY {_REV} DESC, {key} ASC) AS INTEGER) AS rank
  FROM sales WHERE {key} IS NOT NULL GROUP BY {key}) {limit}""")


OVERALL_STATS_SQL = over_sales(f"""
SELECT {_REV} AS total_revenue, count(DISTINCT orderid) AS total_orders,
       count(DISTINCT userid) AS total_customers,
       CASE WHEN count(DISTINCT orderid) > 0
            THEN CAST({_REV} AS DOUBLE) / count(DISTINCT orderid) ELSE 0.0 END AS avg_order_value
FROM sales""")

SALES_OVER_TIME_SQL = over_sales(f"""
SELECT printf('%04d-%02d', year, month) AS period, {_REV} AS revenue
FROM sales WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month""")

REVENUE_BY_REGION_SQL = _revenue_by("region", None)
REVENUE_BY_CITY_SQL = _revenue_by("city", 10)
REVENUE_BY_TOWN_SQL = _revenue_by("town", 10)
REVENUE_BY_DISTRICT_SQL = _revenue_by("district", 10)
BRANCH_PERFORMANCE_SQL = _revenue_by("branch_id", 10)

TOP_PRODUCTS_SQL = over_sales(f"""
SELECT itemcode, 'Product ' || itemcode AS label, revenue, rank FROM (
  SELECT itemcode, {_REV} AS revenue,
         CAST(row_number() OVER (ORDER BY {_REV} DESC, itemcode ASC) AS INTEGER) AS rank
  FROM sales WHERE itemcode IS NOT NULL GROUP BY itemcode) WHERE rank <= 10""")

REVENUE_BY_YEAR_SQL = over_sales(f"""
SELECT CAST(year(date_) AS INTEGER) AS year, {_REV} AS revenue
FROM sales WHERE date_ IS NOT NULL GROUP BY 1""")

SALES_BY_WEEKDAY_SQL = over_sales(f"""
WITH d(weekday, weekday_no) AS (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3),
  ('Thursday', 4), ('Friday', 5), ('Saturday', 6), ('Sunday', 7)),
r AS (SELECT CAST(isodow(date_) AS INTEGER) AS weekday_no, {_REV} AS revenue
      FROM sales WHERE date_ IS NOT NULL GROUP BY 1)
SELECT d.weekday, CAST(d.weekday_no AS INTEGER) AS weekday_no,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM d LEFT JOIN r USING (weekday_no)""")

MONTHLY_SEASONALITY_SQL = over_sales(f"""
WITH d AS (SELECT CAST(m AS INTEGER) AS month_no, monthname(make_date(2000, m, 1)) AS month_name
           FROM range(1, 13) t(m)),
r AS (SELECT CAST(month(date_) AS INTEGER) AS month_no, {_REV} AS revenue
      FROM sales WHERE date_ IS NOT NULL GROUP BY 1)
SELECT d.month_name, d.month_no, CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM d LEFT JOIN r USING (month_no)""")

PROFITABILITY_BY_CITY_SQL = over_sales(f"""
WITH c AS (SELECT city, count(*) AS line_count, avg({_profit_flag()}) AS profit_rate
           FROM sales WHERE city IS NOT NULL GROUP BY city
           ORDER BY line_count DESC, city ASC LIMIT 10)
SELECT city, line_count, profit_rate,
       CAST(row_number() OVER (ORDER BY profit_rate DESC, city ASC) AS INTEGER) AS rank FROM c""")

PROFIT_ANALYSIS_SQL = over_sales(f"""
SELECT CAST(f AS INTEGER) AS is_profit, CASE WHEN f = 1 THEN 'Profit' ELSE 'No Profit' END AS label,
       count(*) AS line_count, count(*) / (SELECT count(*) FROM sales) AS share
FROM (SELECT {_profit_flag()} AS f FROM sales) GROUP BY f""")


def _bands_sql(value: str, bands, closed: str, label: str, agg: str, agg_name: str,
               where: str = "TRUE") -> str:
    cases = []
    for i, (name, lo, hi) in enumerate(bands):
        if closed == "right":
            cond = f"{value} > {lo}" + (f" AND {value} <= {hi}" if hi is not None else "")
        else:
            cond = f"{value} >= {lo}" + (f" AND {value} < {hi}" if hi is not None else "")
        cases.append(f"WHEN {cond} THEN {i + 1}")
    values = ", ".join(f"('{name}', {i + 1})" for i, (name, _, _) in enumerate(bands))
    return over_sales(f"""
WITH d({label}, band_no) AS (VALUES {values}),
b AS (SELECT CASE {' '.join(cases)} END AS band_no, * FROM sales WHERE {where}),
r AS (SELECT band_no, {agg} AS v FROM b WHERE band_no IS NOT NULL GROUP BY band_no)
SELECT d.{label}, CAST(d.band_no AS INTEGER) AS band_no, {agg_name}
FROM d LEFT JOIN r USING (band_no)""")


_BASKET = (("0-50k", 0, 50000), ("50k-100k", 50000, 100000), ("100k-150k", 100000, 150000),
           ("150k-200k", 150000, 200000), ("200k-300k", 200000, 300000),
           ("300k-500k", 300000, 500000), ("500k+", 500000, None))
_AGE_R = (("<18", 0, 18), ("18-25", 18, 25), ("26-35", 25, 35), ("36-45", 35, 45),
          ("46-55", 45, 55), ("56-65", 55, 65), ("65+", 65, 100))
_AGE_REV = (("<25", 0, 25), ("25-35", 25, 35), ("35-45", 35, 45), ("45-55", 45, 55),
            ("55-65", 55, 65), ("65+", 65, 100))

BASKET_DISTRIBUTION_SQL = _bands_sql("totalbasket", _BASKET, "right", "band", "count(*)",
                                     "coalesce(r.v, 0) AS line_count")
AGE_DISTRIBUTION_SQL = _bands_sql("age", _AGE_R, "right", "age_band", "count(*)",
                                  "coalesce(r.v, 0) AS line_count")
AGE_REVENUE_SQL = _bands_sql("age", _AGE_REV, "left", "age_band", _REV,
                             "CAST(coalesce(r.v, 0) AS DECIMAL(28,2)) AS revenue")

AGE_PYRAMID_SQL = over_sales("""
WITH d(age_band, band_no) AS (VALUES ('<18', 1), ('18-25', 2), ('26-35', 3), ('36-45', 4),
  ('46-55', 5), ('56-65', 6), ('65+', 7)),
g AS (SELECT CASE WHEN upper(usergender) IN ('K', 'F', 'FEMALE') THEN 'Female'
                  WHEN upper(usergender) IN ('E', 'M', 'MALE') THEN 'Male' END AS gender,
             CASE WHEN age >= 0 AND age < 18 THEN 1 WHEN age >= 18 AND age < 25 THEN 2
                  WHEN age >= 25 AND age < 35 THEN 3 WHEN age >= 35 AND age < 45 THEN 4
                  WHEN age >= 45 AND age < 55 THEN 5 WHEN age >= 55 AND age < 65 THEN 6
                  WHEN age >= 65 AND age < 100 THEN 7 END AS band_no FROM sales),
r AS (SELECT band_no, count(*) FILTER (WHERE gender = 'Male') AS male,
             count(*) FILTER (WHERE gender = 'Female') AS female
      FROM g WHERE band_no IS NOT NULL GROUP BY band_no)
SELECT d.age_band, CAST(d.band_no AS INTEGER) AS band_no, coalesce(r.male, 0) AS male,
       coalesce(r.female, 0) AS female FROM d LEFT JOIN r USING (band_no)""")

GENDER_DISTRIBUTION_SQL = over_sales("""
SELECT gender, line_count,
       CAST(row_number() OVER (ORDER BY line_count DESC, gender ASC) AS INTEGER) AS rank
FROM (SELECT CASE WHEN usergender IS NULL THEN 'Unknown' WHEN usergender = 'K' THEN 'Female'
                  WHEN usergender = 'E' THEN 'Male' ELSE usergender END AS gender,
             count(*) AS line_count FROM sales GROUP BY 1)""")

PARETO_CURVE_SQL = over_sales(f"""
WITH c AS (SELECT userid, {_REV} AS revenue FROM sales WHERE userid IS NOT NULL GROUP BY userid),
t AS (SELECT sum(revenue) AS total FROM c),
r AS (SELECT userid, revenue,
             row_number() OVER (ORDER BY revenue DESC, userid ASC) AS rank,
             sum(revenue) OVER (ORDER BY revenue DESC, userid ASC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c)
SELECT CAST(rank AS INTEGER) AS rank, userid, revenue,
       CASE WHEN coalesce(t.total, 0) = 0 THEN 0.0
            ELSE CAST(run AS DOUBLE) * 100.0 / CAST(t.total AS DOUBLE) END AS cumulative_pct
FROM r, t WHERE rank <= 50""")

PARETO_SUMMARY_SQL = over_sales(f"""
WITH c AS (SELECT userid, {_REV} AS revenue FROM sales WHERE userid IS NOT NULL GROUP BY userid),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, userid ASC) AS pos,
             count(*) OVER () AS n FROM c)
SELECT count(*) AS customers, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(floor(count(*) * 0.2) AS BIGINT) AS top_count,
       CASE WHEN count(*) <= 5 OR coalesce(sum(revenue), 0) = 0 THEN 0.0 ELSE
         CAST(coalesce(sum(revenue) FILTER (WHERE pos <= floor(n * 0.2) + 1), 0) AS DOUBLE) * 100.0
         / CAST(sum(revenue) AS DOUBLE) END AS reported_share,
       CASE WHEN count(*) <= 5 OR coalesce(sum(revenue), 0) = 0 THEN 0.0 ELSE
         CAST(coalesce(sum(revenue) FILTER (WHERE pos <= floor(n * 0.2)), 0) AS DOUBLE) * 100.0
         / CAST(sum(revenue) AS DOUBLE) END AS exact_share
FROM r""")
