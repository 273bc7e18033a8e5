"""Strict text-to-type conversions used by the loaders and reports.

Spark's own casts trim spaces and accept forms such as ``2013`` for a date or
``1d`` for a double. The loaders must not, so each conversion first checks the
text against an exact pattern and only then casts. Everything stays a JVM
expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact text forms accepted for each declared type ("\z" is the true end of text).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Plain unsigned decimal, used for component measurements and weights.
MEASURE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"

# Boolean spellings accepted by the loader, compared ignoring case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_strict(c) -> Column:
    """``yyyy-MM-dd`` naming a real day, else NULL."""
    c = _c(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def to_long_strict(c) -> Column:
    """Optional minus and digits within 64 bits, else NULL."""
    c = _c(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(T.LongType()))


def to_double_strict(c) -> Column:
    """Decimal text with optional sign, point and exponent, else NULL."""
    c = _c(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(T.DoubleType()))


def to_boolean_word(c) -> Column:
    """One of the boolean words in any case, else NULL."""
    low = F.lower(_c(c))
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(
        low.isin(*FALSE_WORDS), F.lit(False)
    )


def to_measure(c) -> Column:
    """Unsigned decimal measurement (``12``, ``0.25``) as a double, else NULL."""
    c = _c(c)
    return F.when(c.rlike(MEASURE_PATTERN), c.try_cast(T.DoubleType()))


def to_type_strict(c, dtype: T.DataType) -> Column:
    """Convert text to ``dtype`` by the loader's rules; empty text gives NULL."""
    c = _c(c)
    if isinstance(dtype, T.StringType):
        return F.when(c != "", c)
    if isinstance(dtype, T.DateType):
        return to_date_strict(c)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return to_long_strict(c).cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return to_double_strict(c)
    if isinstance(dtype, T.BooleanType):
        return to_boolean_word(c)
    raise ValueError(f"no strict conversion to {dtype.simpleString()}")


def is_unparsable(c, dtype: T.DataType) -> Column:
    """True when the text is present (not NULL, not empty) but does not convert."""
    c = _c(c)
    present = c.isNotNull() & (c != "")
    return present & to_type_strict(c, dtype).isNull()


def failing_columns(columns_and_types) -> Column:
    """Array of the names, in the given order, whose text fails to convert."""
    return F.array_compact(
        F.array(
            *[
                F.when(is_unparsable(name, dtype), F.lit(name))
                for name, dtype in columns_and_types
            ]
        )
    )
