"""Row validation: required columns and the bad-record budget of a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_columns(columns) -> Column:
    """Names, in the given order, whose value is NULL or empty text."""
    return F.array_compact(
        F.array(*[F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(c)) for c in columns])
    )
