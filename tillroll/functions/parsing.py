"""Typed readings of cleaned text: quantities, unit prices and invoice dates.

Each reader returns the parsed value and a reason string. Reasons are
``ok``, ``missing``, ``not_numeric``, ``not_integer``, ``not_positive``,
``out_of_range`` and ``not_timestamp``. ANSI mode stays on, so every cast here
is a ``try_cast`` guarded by a pattern: a bad value becomes a reason, never an
exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_END

# Optional sign, digits, optional '.' fraction; no exponent, separators or units.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# As above with an optional exponent, or a signed infinity in any case.
FLOAT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"
# The two accepted invoice date layouts.
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
US_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"

INT_MAX_TEXT = "2147483647"


def quantity_number(s: Column) -> Column:
    """The quantity text read as a double when it is a plain decimal number."""
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def quantity_reason(s: Column, number: Column) -> Column:
    """Why a stripped quantity text is not a whole number above zero, or ``ok``.

    ``number`` is its ``quantity_number``, which is null unless the text fits
    the pattern; the integer and fraction digits come from one split at the
    decimal point.
    """
    parts = F.split(s, r"\.", 2)
    integer = F.ltrim(parts.getItem(0), F.lit("+-0"))
    fraction = F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))
    too_big = (F.length(integer) > len(INT_MAX_TEXT)) | (
        (F.length(integer) == len(INT_MAX_TEXT)) & (integer > F.lit(INT_MAX_TEXT)))
    return (F.when(s.isNull(), "missing")
            .when(number.isNull(), "not_numeric")
            .when(F.rtrim(fraction, F.lit("0")) != "", "not_integer")
            .when(s.startswith("-") | (integer == ""), "not_positive")
            .when(too_big, "out_of_range")
            .otherwise("ok"))


def quantity_int(number: Column) -> Column:
    """The integer of a quantity number; only meaningful where the reason is ``ok``, so that it is whole and fits."""
    return number.try_cast("int")


def price_number(s: Column) -> Column:
    """The unit price text read as a double when it is numeric, else null."""
    infinite = F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (F.when(s.rlike(INFINITY_PATTERN), infinite)
            .when(s.rlike(FLOAT_PATTERN), s.try_cast("double")))


def exceeds_money(x: Column) -> Column:
    """True when a finite or infinite double does not fit the money column; null stays null.

    Cents are rounded half away from zero, so ``MONEY_END`` is the smallest amount that is too large.
    """
    return F.abs(x).between(F.lit(MONEY_END), F.lit(float("inf")))


def price_reason(s: Column, price: Column) -> Column:
    """Why a stripped unit price text is not a storable number above zero, or ``ok``."""
    return (F.when(s.isNull(), "missing")
            .when(price.isNull(), "not_numeric")
            .when(price <= 0, "not_positive")
            .when(exceeds_money(price), "out_of_range")
            .otherwise("ok"))


def invoice_timestamp(s: Column) -> Column:
    """Wall-clock timestamp of a stripped date text in one of the two layouts.

    The layout is recognised by pattern. The other layout is rewritten in the
    ISO one, so that one cast reads both and rejects impossible dates and times.
    """
    iso = F.when(s.rlike(ISO_PATTERN), s).when(s.rlike(US_PATTERN), F.regexp_replace(s, US_PATTERN, "$3-$1-$2 $4:$5:00"))
    return iso.try_cast("timestamp_ntz")


def date_reason(s: Column, ts: Column) -> Column:
    """``missing``, ``not_timestamp`` or ``ok`` for a date text and its parse."""
    return F.when(s.isNull(), "missing").when(ts.isNull(), "not_timestamp").otherwise("ok")
