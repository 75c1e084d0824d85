"""Column expressions used across the operators.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a JavaScript ``trim`` or ``\s`` sees it: ASCII white space,
# every Unicode space separator, line and paragraph separators, and the BOM.
JS_SPACE = r"\s\p{Z}\x{FEFF}"

# A well-formed e-mail as the sign-up form checks it, over the whole value.
EMAIL_PATTERN = rf"^[^{JS_SPACE}@]+@[^{JS_SPACE}@]+\.[^{JS_SPACE}@]+\z"

# Stock bands: 1-20 critical, 21-40 low, 41 and up normal, else out-of-stock.
CRITICAL_MAX = 20
LOW_MAX = 40


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stock_band(stock: str | Column) -> Column:
    """Band a stock level: null, zero or negative is out-of-stock."""
    s = col(stock)
    return (
        F.when(s.isNull() | (s <= 0), F.lit("out-of-stock"))
        .when(s <= CRITICAL_MAX, F.lit("critical"))
        .when(s <= LOW_MAX, F.lit("low"))
        .otherwise(F.lit("normal"))
    )


def folded(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces (SQL-side equality)."""
    return F.lower(F.rtrim(col(c)))


def js_trim(c: str | Column) -> Column:
    """Trim white space at both ends the way JavaScript's ``trim`` does."""
    return F.regexp_replace(col(c), rf"^[{JS_SPACE}]+|[{JS_SPACE}]+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Empty string becomes null; everything else is kept."""
    x = col(c)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def is_blank(c: str | Column) -> Column:
    """Null, empty or only white space."""
    x = col(c)
    return x.isNull() | (js_trim(x) == "")


def leading_int(c: str | Column) -> Column:
    """The integer at the start of a text after leading white space, like ``parseInt``.

    ``'12abc'`` and ``'12.7'`` give 12; text without leading digits gives null.
    """
    digits = F.regexp_extract(col(c), rf"^[{JS_SPACE}]*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def leading_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """The number at the start of a text, like ``parseFloat``, as a decimal."""
    number = F.regexp_extract(
        col(c), rf"^[{JS_SPACE}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", 1
    )
    return F.when(number != "", number.try_cast(f"decimal({precision},{scale})"))


def numeric_text(c: str | Column, to: str = "int") -> Column:
    """A JSON number or numeric text as a number; anything else is null."""
    x = F.trim(col(c))
    return F.coalesce(x.try_cast(to), x.try_cast("decimal(38,6)").try_cast(to))


def truthy_number(c: str | Column, to: str = "bigint") -> Column:
    """A value that JavaScript would treat as a true number: null for missing or 0."""
    n = numeric_text(c, to)
    return F.when(n != 0, n)


def iso_date(c: str | Column) -> Column:
    """A valid calendar date written exactly as YYYY-MM-DD, else null."""
    x = col(c)
    return F.when(x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(x, "yyyy-MM-dd"))


def valid_email(c: str | Column) -> Column:
    return col(c).rlike(EMAIL_PATTERN)
