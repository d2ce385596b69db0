"""DuckDB SQL that states the cleaning and sales-table rules independently.

These statements are written against the raw tables registered as views
(``order_lines``, ``order_headers``, ``shoppers``) and state the expected
results the Spark jobs are tested against.
"""

from __future__ import annotations

_WS = r"[\s\x{0B}\x{85}\pZ]"


def sql_money(x: str) -> str:
    """Money text to DECIMAL(18,2) by the shop system's rules."""
    s1 = f"(CASE WHEN contains({x}, '.') AND contains({x}, ',') THEN replace({x}, '.', '') ELSE {x} END)"
    s2 = f"replace(regexp_replace({s1}, '{_WS}', '', 'g'), ',', '.')"
    return (f"(CASE WHEN regexp_matches({s2}, '^-?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(ROUND(TRY_CAST({s2} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END)")


def sql_quantity(x: str) -> str:
    m = sql_money(x)
    return f"(CASE WHEN {m} = floor({m}) THEN TRY_CAST({m} AS BIGINT) END)"


def _sql_ymd(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"


def sql_date(x: str) -> str:
    """Day-first date text to DATE (ISO, then d/M/yyyy, then d/M/yy with a 1970 pivot)."""
    iso = r"'^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T].*)?$'"
    dl = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    ds = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$'"

    def g(p: str, i: int) -> str:
        return f"CAST(regexp_extract({x}, {p}, {i}) AS INTEGER)"

    yy = g(ds, 3)
    return (f"(CASE WHEN regexp_matches({x}, {iso}) THEN {_sql_ymd(g(iso, 1), g(iso, 2), g(iso, 3))} "
            f"WHEN regexp_matches({x}, {dl}) THEN {_sql_ymd(g(dl, 3), g(dl, 2), g(dl, 1))} "
            f"WHEN regexp_matches({x}, {ds}) THEN "
            f"{_sql_ymd(f'(CASE WHEN {yy} < 70 THEN {yy} + 2000 ELSE {yy} + 1900 END)', g(ds, 2), g(ds, 1))} "
            f"END)")


def sql_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_sanitize(x: str) -> str:
    s = f"replace(translate({x}, chr(13) || chr(10) || chr(9), '   '), chr(0), '')"
    s = f"regexp_replace({s}, '\"+', '\"', 'g')"
    return sql_trim(s)


def _latest(table: str, key: str, cols: list[str], latest: bool) -> str:
    order = (["loaded_at DESC"] if latest else []) + [
        f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in cols]
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY "
            f"{', '.join(order)}) AS _rn FROM {table} WHERE {key} IS NOT NULL) WHERE _rn = 1")


_LINE_COLS = ["orderid", "orderdetailid", "amount", "unitprice", "totalprice", "itemid",
              "itemcode", "loaded_at"]
_HEADER_COLS = ["orderid", "branch_id", "date_", "userid", "namesurname", "totalbasket",
                "loaded_at"]
_SHOPPER_COLS = ["userid", "username_", "namesurname", "status_", "usergender",
                 "userbirthdate", "region", "city", "town", "district", "addresstext"]

CLEAN_ORDER_LINES_SQL = f"""
SELECT l.orderdetailid, l.orderid, {sql_quantity('l.amount')} AS amount,
       {sql_money('l.unitprice')} AS unitprice, {sql_money('l.totalprice')} AS totalprice,
       l.itemid, NULLIF({sql_trim('l.itemcode')}, '') AS itemcode, l.loaded_at,
       CAST(v.versions AS INTEGER) AS versions
FROM ({_latest('order_lines', 'orderdetailid', _LINE_COLS, True)}) l
JOIN (SELECT orderdetailid, count(*) AS versions
      FROM (SELECT DISTINCT * FROM order_lines WHERE orderdetailid IS NOT NULL)
      GROUP BY orderdetailid) v USING (orderdetailid)
"""

CLEAN_ORDER_HEADERS_SQL = f"""
SELECT orderid, {sql_sanitize('branch_id')} AS branch_id, {sql_date('date_')} AS date_,
       userid, {sql_sanitize('namesurname')} AS namesurname,
       {sql_money('totalbasket')} AS totalbasket, loaded_at
FROM ({_latest('order_headers', 'orderid', _HEADER_COLS, True)})
"""

CLEAN_SHOPPERS_SQL = f"""
SELECT s.userid, {sql_sanitize('s.username_')} AS username_,
       {sql_sanitize('s.namesurname')} AS namesurname, {sql_sanitize('s.status_')} AS status_,
       {sql_sanitize('s.usergender')} AS usergender, {sql_date('s.userbirthdate')} AS userbirthdate,
       {sql_sanitize('s.region')} AS region, {sql_sanitize('s.city')} AS city,
       {sql_sanitize('s.town')} AS town, {sql_sanitize('s.district')} AS district,
       {sql_sanitize('s.addresstext')} AS addresstext, CAST(r.records AS INTEGER) AS records
FROM ({_latest('shoppers', 'userid', _SHOPPER_COLS, False)}) s
JOIN (SELECT userid, count(*) AS records
      FROM (SELECT DISTINCT * FROM shoppers WHERE userid IS NOT NULL)
      GROUP BY userid) r USING (userid)
"""


def sales_sql(as_of_year: int = 2024) -> str:
    return f"""
SELECT l.orderid, l.orderdetailid, l.amount, l.unitprice, l.totalprice, l.itemid, l.itemcode,
       h.branch_id, h.date_, h.userid, h.namesurname, h.totalbasket, s.username_, s.status_,
       s.usergender, s.userbirthdate, s.region, s.city, s.town, s.district, s.addresstext,
       CAST(year(h.date_) AS INTEGER) AS year, CAST(month(h.date_) AS INTEGER) AS month,
       CAST({as_of_year} - year(s.userbirthdate) AS INTEGER) AS age
FROM ({CLEAN_ORDER_LINES_SQL}) l
LEFT JOIN ({CLEAN_ORDER_HEADERS_SQL}) h ON l.orderid = h.orderid
LEFT JOIN ({CLEAN_SHOPPERS_SQL}) s ON h.userid = s.userid
"""


SALES_SQL = sales_sql()


def over_sales(query: str, as_of_year: int = 2024) -> str:
    """Prefix ``query`` with a ``sales`` CTE built from the raw tables."""
    body = query.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH sales AS ({sales_sql(as_of_year)}),\n{body[5:]}"
    return f"WITH sales AS ({sales_sql(as_of_year)})\n{body}"


BUILD_SALES_TABLE_SQL = SALES_SQL


def _unreadable(table: str, key: str, column: str, parsed: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS record_key, 'unreadable' AS fault, '{column}' AS column_name, "
            f"{column} AS raw_value FROM {table[:-1]} WHERE {column} IS NOT NULL AND {parsed} IS NULL")


FIND_FAULTY_RECORDS_SQL = f"""
WITH order_line AS ({_latest('order_lines', 'orderdetailid', _LINE_COLS, True)}),
order_header AS ({_latest('order_headers', 'orderid', _HEADER_COLS, True)}),
shopper AS ({_latest('shoppers', 'userid', _SHOPPER_COLS, False)}),
sums AS (SELECT orderid, coalesce(sum({sql_money('totalprice')}), 0) AS total FROM order_line GROUP BY orderid)
{_unreadable('order_lines', 'orderdetailid', 'amount', sql_quantity('amount'))}
UNION ALL {_unreadable('order_lines', 'orderdetailid', 'unitprice', sql_money('unitprice'))}
UNION ALL {_unreadable('order_lines', 'orderdetailid', 'totalprice', sql_money('totalprice'))}
UNION ALL {_unreadable('order_headers', 'orderid', 'totalbasket', sql_money('totalbasket'))}
UNION ALL {_unreadable('order_headers', 'orderid', 'date_', sql_date('date_'))}
UNION ALL {_unreadable('shoppers', 'userid', 'userbirthdate', sql_date('userbirthdate'))}
UNION ALL SELECT 'order_lines', orderdetailid, 'no header', 'orderid', CAST(orderid AS VARCHAR)
FROM order_line WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.orderid = order_line.orderid)
UNION ALL SELECT 'order_headers', orderid, 'no customer', 'userid', CAST(userid AS VARCHAR)
FROM order_header WHERE NOT EXISTS (SELECT 1 FROM shopper s WHERE s.userid = order_header.userid)
UNION ALL SELECT 'order_headers', orderid, 'no lines', 'orderid', CAST(orderid AS VARCHAR)
FROM order_header WHERE NOT EXISTS (SELECT 1 FROM sums s WHERE s.orderid = order_header.orderid)
UNION ALL SELECT 'order_headers', orderid, 'total differs', 'totalbasket', totalbasket
FROM order_header JOIN sums USING (orderid) WHERE {sql_money('totalbasket')} <> total
"""
