"""DuckDB statements of the evaluation jobs on the recency stand-in scores, for tests."""

from __future__ import annotations

from shopmetrics.operators.customers_sql import _SNAPSHOT
from shopmetrics.operators.sales_sql import over_sales

_SCORED = f"""{_SNAPSHOT},
sc AS (SELECT s.userid, CAST(f.purchase_next90 AS INTEGER) AS label,
              1.0 / (1.0 + CAST(s.recency_days AS DOUBLE) / 30.0) AS score
       FROM snap s JOIN fut f USING (userid)),
scored AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM sc),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n FROM scored),
ds AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM scored GROUP BY score),
cum AS (SELECT score, pos, neg,
               sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
               sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
               row_number() OVER (ORDER BY score DESC) AS point_no FROM ds)"""

CLASSIFICATION_METRICS_SQL = over_sales(f"""WITH {_SCORED},
m AS (SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS ok,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn FROM scored),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM m),
auc AS (SELECT CASE WHEN p > 0 AND n > 0 THEN
          (SELECT sum(pos * ((n - cum_neg) + 0.5 * neg)) FROM cum) / (p * n) END AS auc FROM tot)
SELECT rows, CASE WHEN rows > 0 THEN ok / rows ELSE 0.0 END AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       auc.auc FROM pr, auc""")

CONFUSION_MATRIX_SQL = over_sales(f"""WITH {_SCORED},
cells AS (SELECT a, p FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted,
       (SELECT count(*) FROM scored WHERE label = a AND prediction = p) AS count FROM cells""")

CLASSIFICATION_REPORT_SQL = over_sales(f"""WITH {_SCORED},
cls AS (SELECT c, count(*) FILTER (WHERE label = c AND prediction = c) AS tp,
             count(*) FILTER (WHERE prediction = c) AS pp, count(*) FILTER (WHERE label = c) AS s
      FROM scored, (VALUES (0), (1)) v(c) GROUP BY c),
m AS (SELECT c, s, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS p,
             CASE WHEN s > 0 THEN tp / s ELSE 0.0 END AS r FROM cls),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM m),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS ok FROM scored)
SELECT CAST(c AS VARCHAR) AS class, p AS precision, r AS recall, f1, s AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN ok / n ELSE 0.0 END, n FROM n
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN (SELECT n FROM n) > 0 THEN sum(p * s) / (SELECT n FROM n) ELSE 0.0 END,
                 CASE WHEN (SELECT n FROM n) > 0 THEN sum(r * s) / (SELECT n FROM n) ELSE 0.0 END,
                 CASE WHEN (SELECT n FROM n) > 0 THEN sum(f1 * s) / (SELECT n FROM n) ELSE 0.0 END,
                 (SELECT n FROM n) FROM f""")

ROC_CURVE_SQL = over_sales(f"""WITH {_SCORED}
SELECT 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(point_no AS INTEGER), score, CASE WHEN p > 0 AND n > 0 THEN cum_neg / n END,
       CASE WHEN p > 0 AND n > 0 THEN cum_pos / p END FROM cum, tot""")

PR_CURVE_SQL = over_sales(f"""WITH {_SCORED},
ap AS (SELECT sum(pos / p * (cum_pos / (cum_pos + cum_neg))) AS ap FROM cum, tot)
SELECT CAST(point_no AS INTEGER) AS point_no, score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision,
       CASE WHEN p > 0 THEN cum_pos / p END AS recall, CASE WHEN p > 0 THEN ap END AS average_precision
FROM cum, tot, ap""")

REGRESSION_METRICS_SQL = over_sales(f"""WITH {_SNAPSHOT},
x AS (SELECT CAST(f.future_revenue AS DOUBLE) AS a, CAST(s.monetary AS DOUBLE) * 90.0 / 365.0 AS f
      FROM snap s JOIN fut f USING (userid)),
y AS (SELECT a, f, ln(1 + greatest(a, 0.0)) AS la, ln(1 + greatest(f, 0.0)) AS lf FROM x)
SELECT count(*) AS rows,
       CASE WHEN sum(pow(a - (SELECT avg(a) FROM y), 2)) <> 0
            THEN 1 - sum(pow(a - f, 2)) / sum(pow(a - (SELECT avg(a) FROM y), 2)) END AS r2,
       avg(abs(a - f)) AS mae, sqrt(avg(pow(a - f, 2))) AS rmse,
       100 * avg(abs(a - f) / greatest(abs(a + 1e-6), 2.220446049250313e-16)) AS mape,
       100 * avg(2 * abs(f - a) / (abs(a) + abs(f) + 1e-8)) AS smape,
       100 * avg(abs(la - lf) / greatest(abs(la), 2.220446049250313e-16)) AS log_mape,
       sqrt(avg(pow(la - lf, 2))) AS log_rmse
FROM y""")
