"""Schema and cell comparison between two copies of a table.

Type families follow how a CSV reader infers types: a text column is
``integer`` when every non-null cell is an optionally signed digit string,
``float`` when every one is a decimal number, and ``text`` otherwise; an
all-null column is ``float``.  A stored column's family comes from its Spark
type.  Cells of the numeric families compare as numbers, text never equals a
number, and NaN is treated as null so that it never equals itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, FractionalType, IntegralType

from ledgerline.functions.parse import FLOAT_RE, INTEGER_RE, PLAIN_DECIMAL_RE

INTEGER, FLOAT, BOOLEAN, TEXT = "integer", "float", "boolean", "text"
NUMERIC = (INTEGER, FLOAT)


def stored_family(dtype: DataType) -> str:
    if isinstance(dtype, IntegralType):
        return INTEGER
    if isinstance(dtype, (FractionalType, DecimalType)):
        return FLOAT
    if isinstance(dtype, BooleanType):
        return BOOLEAN
    return TEXT


def infer_text_families(df: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    """Family of each text column, from one aggregate pass over ``df``.

    Only three counts per column reach the driver.
    """
    columns = columns or df.columns
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("string")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(INTEGER_RE)).alias(f"i{i}"),
            F.count_if(v.rlike(FLOAT_RE)).alias(f"f{i}"),
        ]
    row = df.agg(*aggs).first()
    families = {}
    for i, c in enumerate(columns):
        n, ints, floats = row[f"n{i}"], row[f"i{i}"], row[f"f{i}"]
        if n == 0:
            families[c] = FLOAT
        elif ints == n:
            families[c] = INTEGER
        elif floats == n:
            families[c] = FLOAT
        else:
            families[c] = TEXT
    return families


def typed_by_family(c: Column, family: str) -> Column:
    """The value a text cell takes under its inferred family."""
    if family == INTEGER:
        return c.try_cast(DecimalType(38, 0))
    if family == FLOAT:
        return F.nanvl(c.try_cast("double"), F.lit(None).cast("double"))
    return c


def _numeric(c: Column) -> Column:
    d = c.cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def cell_differs(left: Column, right: Column, left_family: str, right_family: str, nullsafe: bool) -> Column:
    """True when two typed cells differ.

    With ``nullsafe`` false a null is unequal to everything, itself included;
    with it true, null equals null.  Text never equals a number.
    """
    if left_family in NUMERIC and right_family in NUMERIC:
        a, b = _numeric(left), _numeric(right)
    elif left_family == right_family:
        a, b = left, right
    else:
        if nullsafe:
            return ~(left.isNull() & right.isNull())
        return F.lit(True)
    if nullsafe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(True))


def text_differs(left: Column, right: Column, nullsafe: bool) -> Column:
    """Stored-text comparison of two cells."""
    if nullsafe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(True))


def money_text_differs(left_text: Column, right_number: Column) -> Column:
    """Left text against a right number, null equal to null.

    Left text that is a plain decimal equals the right number when both agree
    to the cent; any other non-null left text differs.
    """
    plain = left_text.rlike(PLAIN_DECIMAL_RE)
    cents_l = left_text.try_cast(DecimalType(38, 2))
    cents_r = right_number.cast(DecimalType(38, 2))
    both_null = left_text.isNull() & right_number.isNull()
    equal = F.when(both_null, F.lit(True)).when(
        left_text.isNotNull() & right_number.isNotNull() & plain, cents_l == cents_r
    ).otherwise(F.lit(False))
    return ~equal
