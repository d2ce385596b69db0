"""DuckDB statements of the basket analyses, used in tests.

Frequent sets are enumerated up to three products, which covers every set
that reaches one percent of the baskets in the test tables.
"""

from __future__ import annotations

from shopmetrics.operators.sales_sql import over_sales

_BASKETS = """
b AS (SELECT orderid, list_sort(list(DISTINCT itemcode)) AS items FROM sales
      WHERE orderid IS NOT NULL AND itemcode IS NOT NULL GROUP BY orderid),
bi AS (SELECT DISTINCT orderid, itemcode AS item FROM sales
       WHERE orderid IS NOT NULL AND itemcode IS NOT NULL)"""

BASKETS_SQL = over_sales(f"""WITH {_BASKETS}
SELECT orderid, items, CAST(len(items) AS INTEGER) AS item_count FROM b""")


def _itemsets(min_support: float) -> str:
    return f"""{_BASKETS},
n AS (SELECT count(*) AS n FROM b),
s1 AS (SELECT [item] AS items, count(*) AS freq FROM bi GROUP BY item
       HAVING count(*) >= {min_support} * (SELECT n FROM n)),
s2 AS (SELECT [x.item, y.item] AS items, count(*) AS freq FROM bi x JOIN bi y
       ON x.orderid = y.orderid AND x.item < y.item GROUP BY x.item, y.item
       HAVING count(*) >= {min_support} * (SELECT n FROM n)),
s3 AS (SELECT [x.item, y.item, z.item] AS items, count(*) AS freq FROM bi x
       JOIN bi y ON x.orderid = y.orderid AND x.item < y.item
       JOIN bi z ON y.orderid = z.orderid AND y.item < z.item
       GROUP BY x.item, y.item, z.item HAVING count(*) >= {min_support} * (SELECT n FROM n)),
fs AS (SELECT items, CAST(len(items) AS INTEGER) AS size, freq, freq / (SELECT n FROM n) AS support
       FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3))"""


FREQUENT_ITEMSETS_SQL = over_sales(f"""WITH {_itemsets(0.01)}
SELECT items, size, freq, support,
       CAST(row_number() OVER (ORDER BY support DESC, size ASC, array_to_string(items, ',') ASC) AS INTEGER) AS rank
FROM fs""")


def _rules(min_support: float, min_lift: float) -> str:
    return over_sales(f"""WITH {_itemsets(min_support)},
splits AS (
  SELECT fs.items, fs.support, m,
         list_filter(fs.items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(fs.items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent
  FROM fs, range(1, 8) t(m) WHERE fs.size >= 2 AND m <= (1 << fs.size) - 2),
r AS (SELECT s.antecedent, s.consequent, s.support, s.support / a.support AS confidence,
             s.support / a.support / c.support AS lift
      FROM splits s JOIN fs a ON a.items = s.antecedent JOIN fs c ON c.items = s.consequent)
SELECT antecedent, consequent, support, confidence, lift,
       CAST(row_number() OVER (ORDER BY lift DESC, array_to_string(antecedent, ',') ASC,
                               array_to_string(consequent, ',') ASC) AS INTEGER) AS rank
FROM r WHERE lift >= {min_lift}""")


ASSOCIATION_RULES_SQL = _rules(0.01, 1.2)

CO_OCCURRENCE_SQL = over_sales(f"""WITH {_BASKETS},
p AS (SELECT x.item AS item, y.item AS partner, count(*) AS orders
      FROM bi x JOIN bi y USING (orderid) GROUP BY 1, 2)
SELECT item, partner, orders, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY orders DESC, partner ASC) AS rank FROM p)
WHERE rank <= 6""")

ITEM_FREQUENCY_SQL = over_sales(f"""WITH {_BASKETS}
SELECT itemcode, orders, CAST(rank AS INTEGER) AS rank FROM (
  SELECT item AS itemcode, count(*) AS orders,
         row_number() OVER (ORDER BY count(*) DESC, item ASC) AS rank FROM bi GROUP BY item)
WHERE rank <= 20""")

RECOMMEND_PRODUCTS_SQL = over_sales("""
WITH own AS (SELECT DISTINCT userid, itemcode FROM sales WHERE userid IS NOT NULL AND itemcode IS NOT NULL),
b AS (SELECT DISTINCT orderid, itemcode FROM sales WHERE orderid IS NOT NULL AND itemcode IS NOT NULL),
n AS (SELECT x.itemcode AS item, y.itemcode AS partner, count(*) AS orders FROM b x JOIN b y USING (orderid) GROUP BY 1, 2),
top AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY item ORDER BY orders DESC, partner) <= 6),
s AS (SELECT userid, partner AS itemcode, CAST(sum(orders) AS BIGINT) AS score FROM own JOIN top ON itemcode = item AND partner <> item
      GROUP BY 1, 2)
SELECT userid, CAST(row_number() OVER (PARTITION BY userid ORDER BY score DESC, itemcode) AS INTEGER) AS rank, itemcode, score
FROM s ANTI JOIN own USING (userid, itemcode) QUALIFY rank <= 10""")
