"""Column expressions for light text cleaning.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; Unicode normalisation calls the ICU library that ships with
Spark through ``reflect`` instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in the bank's CSV snapshots (compared exactly,
# case-sensitive, after trimming).
MISSING_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "NaN", "nan", "None", "#N/A", "<NA>")

# Characters trimmed from both ends of a cell: space and tab.
PAD_CHARS = " \t"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_pad(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` alone keeps tabs)."""
    return F.btrim(as_col(c), F.lit(PAD_CHARS))


def null_if_token(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null when the value is exactly one of the missing-value tokens."""
    c = as_col(c)
    return F.when(~c.isin(*tokens), c)


def clean_cell(c: Column | str) -> Column:
    """Trim spaces and tabs, then turn missing-value tokens into null."""
    return null_if_token(trim_pad(c))


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string; null stays null.

    ``com.ibm.icu.text.Normalizer.compose(s, false)`` is canonical composition,
    i.e. NFC, and ICU is on Spark's classpath.
    """
    c = as_col(c)
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")), F.lit(False))
    return F.when(c.isNotNull(), composed)


def is_blank_key(c: Column | str) -> Column:
    """A key is blank when it is null, empty after trimming, or exactly ``NULL``."""
    t = trim_pad(c)
    return t.isNull() | (t == "") | (t == "NULL")
