"""Column expressions that type the shop system's text exports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space including no-break and other Unicode spaces.
_WS = r"(?U)\s"
_MONEY_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T].*)?$"
_DMY_LONG = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_DMY_SHORT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """Normalise a money text to a plain ``-123.45`` shape (not yet validated).

    When both '.' and ',' occur the dots are thousands separators and are
    dropped; then all white space goes and the decimal comma becomes a point.
    """
    s = _col(c)
    s = F.when(s.contains(".") & s.contains(","), F.translate(s, ".", "")).otherwise(s)
    s = F.regexp_replace(s, _WS, "")
    return F.translate(s, ",", ".")


def parse_money(c: Column | str) -> Column:
    """Money text to ``decimal(18,2)``, rounded half up; junk becomes null."""
    s = money_text(c)
    value = F.round(s.try_cast("decimal(38,10)"), 2)
    return F.when(s.rlike(_MONEY_SHAPE), value).try_cast("decimal(18,2)")


def parse_quantity(c: Column | str) -> Column:
    """Quantity text by the money rule; null unless the value is whole."""
    d = parse_money(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def _date_from_parts(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_day_first_date(c: Column | str) -> Column:
    """Parse a date text: ISO (time ignored), else d/M/yyyy, else d/M/yy.

    Two-digit years 00-69 fall in 2000-2069 and 70-99 in 1970-1999.
    Impossible dates, other patterns and empty text give null.
    """
    s = _col(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx).try_cast("int")

    iso = _date_from_parts(part(_ISO_DATE, 1), part(_ISO_DATE, 2), part(_ISO_DATE, 3))
    long_ = _date_from_parts(part(_DMY_LONG, 3), part(_DMY_LONG, 2), part(_DMY_LONG, 1))
    yy = part(_DMY_SHORT, 3)
    short = _date_from_parts(F.when(yy < 70, yy + 2000).otherwise(yy + 1900),
                             part(_DMY_SHORT, 2), part(_DMY_SHORT, 1))
    return (F.when(s.rlike(_ISO_DATE), iso)
            .when(s.rlike(_DMY_LONG), long_)
            .when(s.rlike(_DMY_SHORT), short))


def trim_ws(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def sanitize_text(c: Column | str) -> Column:
    """Make a text safe for one-line delimited output.

    CR, LF and tab become spaces, NUL is dropped, runs of '"' become one,
    then surrounding white space is trimmed. Nulls stay null.
    """
    s = F.translate(_col(c), "\r\n\t\u0000", "   ")
    s = F.regexp_replace(s, '"+', '"')
    return trim_ws(s)


def blank_to_null(c: Column | str) -> Column:
    s = _col(c)
    return F.when(s != "", s)


def normalize_gender(c: Column | str) -> Column:
    """Gender code to 'Female', 'Male' or 'Other', ignoring case."""
    u = F.upper(_col(c))
    return (F.when(u.isin("K", "F", "FEMALE"), "Female")
            .when(u.isin("E", "M", "MALE"), "Male")
            .otherwise("Other"))


def profit_flag(totalprice: Column, unitprice: Column, amount: Column, alpha: float) -> Column:
    """1 when totalprice - unitprice * amount * alpha > 0, else 0 (also for nulls)."""
    profit = estimated_profit(totalprice, unitprice, amount, alpha)
    return F.when(profit > 0, 1).otherwise(0)


def estimated_cost(unitprice: Column, amount: Column, alpha: float) -> Column:
    """unitprice * amount * alpha as an exact decimal(38,4)."""
    return (unitprice * amount.cast("decimal(19,0)") * F.lit(str(alpha)).cast("decimal(20,10)")
            ).cast("decimal(38,4)")


def estimated_profit(totalprice: Column, unitprice: Column, amount: Column, alpha: float) -> Column:
    return (totalprice.cast("decimal(38,4)") - estimated_cost(unitprice, amount, alpha)
            ).cast("decimal(38,4)")
