"""Column expressions that normalise raw invoice text.

Every function maps ``Column -> Column`` and stays inside Spark's generated
code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that a CSV reader with default settings treats as missing: the empty
# string and these tokens, compared exactly (case and spaces as written).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

GUEST_CUSTOMER = "GUEST_USER"

# The characters Python's str.strip() removes: Unicode white space plus the
# separators U+001C..U+001F (29 code points). Spark's trim() removes spaces only.
WHITE_SPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
ASCII_WHITE_SPACE = "".join(c for c in WHITE_SPACE if c.isascii())


def missing_to_null(c: Column) -> Column:
    """Null for empty cells and null tokens; every other value unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def white_space_in(*texts: Column) -> Column:
    """The white space that may occur in the texts: the short ASCII list if they have as many bytes as characters."""
    joined = F.concat_ws("", *texts)
    return F.when(F.octet_length(joined) == F.char_length(joined), F.lit(ASCII_WHITE_SPACE)).otherwise(F.lit(WHITE_SPACE))


def strip(c: Column, white_space: Column | None = None) -> Column:
    """Remove outer white space; inner text, case and nulls are kept.

    ``btrim`` walks code points from both ends, with no regular expression. It
    compares them with every character of ``white_space``, so a short list from
    ``white_space_in`` saves most of its time.
    """
    return F.btrim(c, F.lit(WHITE_SPACE) if white_space is None else white_space)


def clean_text(c: Column, white_space: Column | None = None) -> Column:
    """Null-token mapping followed by stripping."""
    return strip(missing_to_null(c), white_space)


def upper_key(c: Column, white_space: Column | None = None) -> Column:
    """Upper-cased (full Unicode mapping) and stripped key text."""
    return strip(F.upper(missing_to_null(c)), white_space)


def customer_key(c: Column, white_space: Column | None = None) -> Column:
    """Customer key with every kind of missing customer mapped to the guest key."""
    key = upper_key(c, white_space)
    return F.when(key.isNull() | (key == "") | (key == "NAN"), F.lit(GUEST_CUSTOMER)).otherwise(key)


def ensure_columns(df, names, optional=()):
    """Add absent optional columns as null text; fail fast on absent required ones."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    for name in optional:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df
