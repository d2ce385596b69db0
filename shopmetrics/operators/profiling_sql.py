"""DuckDB statements of the profiles and exploratory statistics, used in tests."""

from __future__ import annotations

from shopmetrics.operators.sales_sql import (over_sales, sql_date, sql_money, sql_quantity,
                                             sql_sanitize)
from shopmetrics.sources.raw import SCHEMAS

_NUM = ("amount", "unitprice", "totalprice", "totalbasket", "age", "year", "month")
_FLAG = ("(CASE WHEN CAST(totalprice AS DECIMAL(38,4)) - CAST(unitprice * CAST(amount AS DECIMAL(19,0)) "
         "* CAST('0.7' AS DECIMAL(20,10)) AS DECIMAL(38,4)) > 0 THEN 1 ELSE 0 END)")
_PROFIT = ("CAST(CAST(totalprice AS DECIMAL(38,4)) - CAST(unitprice * CAST(amount AS DECIMAL(19,0)) "
           "* CAST('0.7' AS DECIMAL(20,10)) AS DECIMAL(38,4)) AS DECIMAL(38,4))")


def _long(cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM sales" for c in cols)


DESCRIBE_NUMERIC_SQL = over_sales(f"""
WITH l AS ({_long(_NUM)})
SELECT column_name, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY column_name""")

_RAW = ("order_lines", "order_headers", "shoppers")


def _null_rows() -> str:
    parts = []
    for t in _RAW:
        for f in SCHEMAS[t].fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM {t}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = f"""
WITH p AS ({_null_rows()})
SELECT table_name, column_name, data_type, row_count, null_count,
       CASE WHEN row_count > 0 THEN round_even(null_count * 100.0 / row_count, 2) ELSE 0.0 END AS null_pct,
       CAST(row_number() OVER (ORDER BY CASE WHEN row_count > 0 THEN round_even(null_count * 100.0 / row_count, 2) ELSE 0.0 END DESC,
                               table_name, column_name) AS INTEGER) AS rank
FROM p"""


def _rule(c: str, dtype: str) -> tuple[str, str]:
    if c == "amount":
        return sql_quantity(c), "bigint"
    if c in ("unitprice", "totalprice", "totalbasket"):
        return sql_money(c), "decimal(18,2)"
    if c in ("date_", "userbirthdate"):
        return sql_date(c), "date"
    if dtype == "string":
        return sql_sanitize(c), "string"
    return c, dtype


def _audit_rows() -> str:
    parts = []
    for t in _RAW:
        for f in SCHEMAS[t].fields:
            dtype = f.dataType.simpleString()
            expr, after = _rule(f.name, dtype)
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{dtype}' AS type_before, "
                f"'{after}' AS type_after, count(*) AS rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_before, "
                f"count(*) FILTER (WHERE ({expr}) IS NULL) AS null_after FROM {t}")
    return " UNION ALL ".join(parts)


REPAIR_AUDIT_SQL = _audit_rows()

DUPLICATE_COUNTS_SQL = over_sales("""
SELECT 'sales.orderid' AS checked_key, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT orderid FROM sales)) AS distinct_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT orderid FROM sales)) AS duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales)) AS exact_repeats FROM sales
UNION ALL
SELECT 'sales.userid', count(*), (SELECT count(*) FROM (SELECT DISTINCT userid FROM sales)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userid FROM sales)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales)) FROM sales
UNION ALL
SELECT 'order_lines.orderdetailid', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT orderdetailid FROM order_lines)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT orderdetailid FROM order_lines)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
UNION ALL
SELECT 'order_headers.orderid', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT orderid FROM order_headers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT orderid FROM order_headers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) FROM order_headers
UNION ALL
SELECT 'shoppers.userid', count(*), (SELECT count(*) FROM (SELECT DISTINCT userid FROM shoppers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userid FROM shoppers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) FROM shoppers""")

VALUE_COUNTS_SQL = over_sales("""
WITH l AS (
  SELECT 'usergender' AS column_name, usergender AS value FROM sales UNION ALL
  SELECT 'region', region FROM sales UNION ALL
  SELECT 'month', CAST(month AS VARCHAR) FROM sales UNION ALL
  SELECT 'status_', status_ FROM sales UNION ALL
  SELECT 'city', city FROM sales UNION ALL
  SELECT 'weekday', dayname(date_) FROM sales UNION ALL
  SELECT 'year', CAST(year AS VARCHAR) FROM sales),
c AS (SELECT column_name, value, count(*) AS line_count FROM l WHERE value IS NOT NULL
      GROUP BY column_name, value)
SELECT column_name, value, line_count,
       line_count / sum(line_count) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY line_count DESC, value ASC NULLS LAST)
            AS INTEGER) AS rank
FROM c""")

PROFIT_TREND_SQL = over_sales(f"""
WITH p AS (SELECT month(date_) AS m, year(date_) AS y, {_PROFIT} AS p FROM sales WHERE date_ IS NOT NULL)
SELECT 'month' AS period_type, CAST(m AS INTEGER) AS period, CAST(coalesce(sum(p), 0) AS DOUBLE) AS profit
FROM p GROUP BY m
UNION ALL
SELECT 'year', CAST(y AS INTEGER), CAST(coalesce(sum(p), 0) AS DOUBLE) FROM p GROUP BY y""")

PROFIT_RATE_BY_MONTH_SQL = over_sales(f"""
SELECT month, count(*) AS line_count, avg({_FLAG}) AS profit_rate
FROM sales WHERE month IS NOT NULL GROUP BY month""")

BOX_STATS_SQL = over_sales(f"""
WITH l AS (
  SELECT 'amount' AS feature, {_FLAG} AS is_profit, CAST(amount AS DOUBLE) AS v FROM sales UNION ALL
  SELECT 'unitprice', {_FLAG}, CAST(unitprice AS DOUBLE) FROM sales UNION ALL
  SELECT 'age', {_FLAG}, CAST(age AS DOUBLE) FROM sales),
q AS (SELECT feature, is_profit, count(v) AS count, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM l WHERE v IS NOT NULL GROUP BY feature, is_profit)
SELECT q.feature, CAST(q.is_profit AS INTEGER) AS is_profit, q.count, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q USING (feature, is_profit) WHERE v IS NOT NULL
GROUP BY q.feature, q.is_profit, q.count, q.q1, q.median, q.q3""")

HISTOGRAM_SQL = over_sales(f"""
WITH r AS (SELECT CAST(age AS DOUBLE) AS age, {_FLAG} AS is_profit FROM sales WHERE age IS NOT NULL),
s AS (SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo,
             CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi FROM r),
c AS (SELECT is_profit, CAST(least(floor((age - lo) / ((hi - lo) / 30)) + 1, 30) AS INTEGER) AS bin_no,
             count(*) AS n FROM r, s GROUP BY ALL),
g AS (SELECT DISTINCT is_profit, CAST(b AS INTEGER) AS bin_no FROM r, range(1, 31) t(b))
SELECT CAST(g.is_profit AS INTEGER) AS is_profit, g.bin_no, lo + (g.bin_no - 1) * ((hi - lo) / 30) AS bin_lo,
       lo + g.bin_no * ((hi - lo) / 30) AS bin_hi, coalesce(c.n, 0) AS line_count
FROM g CROSS JOIN s LEFT JOIN c USING (is_profit, bin_no)""")

DENSITY_CURVE_SQL = over_sales("""
WITH a AS (SELECT CAST(age AS DOUBLE) AS a FROM sales WHERE age IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(a) * pow(count(*), -0.2) AS h, min(a) AS lo, max(a) AS hi FROM a),
g AS (SELECT CAST(p AS INTEGER) AS point_no,
             (lo - 3 * h) + (p - 1) * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x FROM s, range(1, 201) t(p)
      WHERE n >= 2 AND h > 0)
SELECT g.point_no, g.x, sum(exp(-pow(g.x - a.a, 2) / (2 * s.h * s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, a, s GROUP BY g.point_no, g.x, s.n, s.h""")

_CORR = ("amount", "unitprice", "totalprice", "totalbasket", "age", "month")

CORRELATION_MATRIX_SQL = over_sales(" UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS pairs,
       CASE WHEN regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) >= 2
             AND regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
             AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
            THEN regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
                 / sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
                        * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))) END AS corr FROM sales"""
    for a in _CORR for b in _CORR))

APPROX_TOP_ITEMS_SQL = over_sales("""
SELECT itemcode, count(*) AS est_lines FROM sales WHERE itemcode IS NOT NULL GROUP BY itemcode
HAVING count(*) >= 0.005 * (SELECT count(*) FROM sales WHERE itemcode IS NOT NULL)""")
