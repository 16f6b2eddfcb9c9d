"""Money arithmetic: line totals and cent rounding for storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse money column: at most 99,999,999.99 in absolute value.
MONEY_TYPE = "decimal(10,2)"
# The smallest amount that rounds to more than that.
MONEY_END = 99_999_999.995
# Exact sums of money columns.
MONEY_SUM_TYPE = "decimal(20,2)"


def line_total(quantity: Column, price: Column) -> Column:
    """Quantity times the unrounded unit price, as a double."""
    return quantity.cast("double") * price.cast("double")


def to_cents(x: Column) -> Column:
    """Round a double to cents, half away from zero on its shortest decimal text.

    Spark's double-to-decimal cast rounds the value's decimal representation
    HALF_UP, so 1.005 becomes 1.01 and 0.001 becomes 0.00. Values that do not
    fit the money column become null.
    """
    return x.try_cast(MONEY_TYPE)


def finite_or_null(x: Column) -> Column:
    """A double with NaN and the infinities replaced by null."""
    d = x.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _rounded_ratio(part: Column, whole: Column) -> Column:
    """part / whole as the nearest whole number, halves away from zero; null if ``whole`` is 0. Exact on longs."""
    nearest = F.call_function("div", F.abs(part) * 2 + whole, F.nullif(whole * 2, F.lit(0)))
    return F.signum(part.cast("double")).cast("long") * nearest


def percent(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` rows in percent, rounded once to two decimals; 0 without rows."""
    hundredths = _rounded_ratio(part.cast("long") * 10_000, whole.cast("long"))
    return F.coalesce(hundredths.cast("double") / 100, F.lit(0.0))


def mean_money(total: Column, rows: Column) -> Column:
    """A money column's exact sum over ``rows`` rows as their mean, rounded once to cents; 0 without rows."""
    cents = _rounded_ratio((total * 100).cast("long"), rows.cast("long"))
    return F.coalesce(cents.cast("double") / 100, F.lit(0.0))
