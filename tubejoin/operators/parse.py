"""Positional parsing, key filtering and schema conformance of text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubejoin.functions.casts import failing_columns, to_type_strict
from tubejoin.functions.text import naive_fields


def parse_positional(
    lines: DataFrame,
    names,
    line_col: str = "line",
    keep=("src_file", "line_no"),
    fail_short: bool = False,
) -> DataFrame:
    """Split each line on every comma and bind the pieces to ``names`` by position.

    Quotes get no special meaning, extra pieces are ignored and missing ones
    are NULL; values are neither trimmed nor cast. ``field_count`` is the
    number of pieces (an empty line has one). With ``fail_short`` a line with
    fewer pieces than names fails the job, as the original text job did.
    """
    names = list(names)
    fields = naive_fields(line_col)
    keep = [c for c in keep if c in lines.columns]
    out = lines.select(
        *keep,
        F.size(fields).alias("field_count"),
        *[F.get(fields, i).alias(n) for i, n in enumerate(names)],
    )
    if fail_short:
        out = out.where(
            F.assert_true(
                F.col("field_count") >= len(names),
                F.lit(f"line with fewer than {len(names)} fields"),
            ).isNull()
        )
    return out


def filter_by_key(df: DataFrame, field: str, value: str) -> DataFrame:
    """Rows whose ``field`` equals ``value`` as exact text; NULL never equals.

    An unknown field is an error rather than an empty result.
    """
    if field not in df.columns:
        raise ValueError(f"unknown field {field!r}; columns are {df.columns}")
    return df.where(F.col(field) == F.lit(value))


def conform_schema(df: DataFrame, schema: T.StructType, errors_col: str | None = "errors") -> DataFrame:
    """Select, order and type ``df``'s text columns to ``schema``.

    Conversion follows the strict loader rules; a value that fails becomes
    NULL and its column name enters ``errors_col``, in schema order. Empty or
    NULL text is NULL without error. Columns not in the schema are dropped.
    """
    cols = [to_type_strict(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    if errors_col:
        typed = [(f.name, f.dataType) for f in schema.fields if not isinstance(f.dataType, T.StringType)]
        cols.append(failing_columns(typed).alias(errors_col))
    return df.select(*cols)
