"""Text and money column expressions.  All are Spark built-ins, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip understands it: the \s class in
# Unicode mode plus the information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# A plain decimal numeral: optional sign, then digits with at most one point before, among or after them.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Currency symbols removed from scraped book prices.
CURRENCY_SYMBOLS = "£$€"


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space (tab, newline, no-break space...) at both ends.

    Spark's ``trim`` only removes the ASCII space, so a regular expression is used.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def comparable(c: Column | str) -> Column:
    """Text in lower case, without white space at the ends and with each inner run of it as one space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(strip_ws(col), rf"(?U){_WS}+", " "))


def strip_currency(c: Column | str, symbols: str = CURRENCY_SYMBOLS) -> Column:
    """Delete every listed currency symbol from a text value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col.cast("string"), symbols, "")


def is_plain_decimal(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(PLAIN_DECIMAL)


def parse_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Read a plain decimal numeral as ``decimal(precision, scale)`` rounding half
    up; anything else (``N/A``, ``12,50``, ``1e3``, ``NaN``) gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_plain_decimal(col), col.try_cast(f"decimal({precision},{scale})"))


def drop_first_char(c: Column | str) -> Column:
    """Remove the first character, whatever it is."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 2, 1 << 30)


def last_path_segment(c: Column | str) -> Column:
    """Text after the last '/'; empty after a trailing slash."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "/", -1)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity x unit price as decimal(38,2); NULL when the price is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(20,0)") * p).cast("decimal(38,2)")


def money_sum(c: Column | str) -> Column:
    """Sum of money values as decimal(38,2); NULL when all are NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("decimal(38,2)")
