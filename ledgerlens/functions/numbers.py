"""Lenient reading of numeric text and USD valuation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation: optional sign, digits with an optional point
# and fraction (or a bare fraction), optional exponent such as e+21.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity in any letter case, optionally signed: inf, +Inf, -INFINITY.
INFINITY_PATTERN = r"^(?i)[+-]?inf(inity)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True where the text spells a number in decimal, exponent or infinity notation."""
    c = _col(c)
    return c.rlike(DECIMAL_PATTERN) | c.rlike(INFINITY_PATTERN)


def lenient_number(c: Column | str) -> Column:
    """Read numeric text as a double; anything unreadable becomes 0.

    Accepts decimal and exponent notation and +-infinity.  Null, empty text,
    junk such as ``n/a`` or ``1.2.3``, ``NaN`` and Java-style suffixes such
    as ``1d`` all give 0.0, so a malformed value never drops its row.
    Numeric input columns are taken as they are (NaN still becomes 0).
    """
    c = _col(c)
    text = c.cast("string")
    value = (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(
            text.rlike(INFINITY_PATTERN),
            F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
    )
    return F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(0.0))


def usd_value(amount: Column | str, price: Column | str) -> Column:
    """Amount times price, NULL where the product is not a number (inf * 0).

    Spark's ``sum`` skips NULL but not NaN, so mapping NaN to NULL makes such
    a row add nothing to totals while it is still counted.
    """
    product = _col(amount) * _col(price)
    return F.nanvl(product, F.lit(None).cast("double"))


def finite_or_zero(c: Column | str) -> Column:
    """Replace NULL, NaN and +-infinity with 0.0."""
    c = _col(c).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def safe_log1p(c: Column | str) -> Column:
    """ln(1 + x), with 0 where the logarithm is undefined (x <= -1)."""
    c = _col(c)
    return F.when(c > -1.0, F.log1p(c)).otherwise(F.lit(0.0))
