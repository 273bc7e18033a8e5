"""Line-level text expressions: the two field-splitting dialects and record
rendering. All are built-in Spark expressions, evaluated in the JVM.

Two dialects coexist in the feeds:

* the bare split of the join jobs: every comma separates, quotes are text;
* real CSV, as the table loaders read it: commas inside double quotes do not
  separate, surrounding quotes are removed and a doubled quote is one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: plain characters or quoted runs, where
# an unclosed quote runs to the end of the line. Possessive repeats never step
# back, so fields may be of any length.
CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(line) -> Column:
    """Drop one carriage return at the very end of a line, if present."""
    return F.regexp_replace(_c(line), r"\r\z", "")


def naive_fields(line) -> Column:
    """Split on every comma, keeping empty pieces; an empty line is one field."""
    return F.split(_c(line), ",", -1)


def csv_raw_fields(line) -> Column:
    """Split on commas outside double quotes, keeping each field's quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove a field's surrounding quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line) -> Column:
    """CSV field values of a line: quote-aware split, then unquoting."""
    return F.transform(csv_raw_fields(line), unquote)


def field_at(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a field array, NULL when the line is short."""
    return F.get(fields, i)


def _escape_single_quoted(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))


def dict_record(columns) -> Column:
    """Render columns as one dictionary-style line, ``{'name': 'value', ...}``.

    NULL columns are left out, as a record that lacks the key. Names and values
    are single-quoted; backslash and single quote are escaped by a backslash.
    """
    pairs = [
        F.when(
            F.col(name).isNotNull(),
            F.concat(
                F.lit("'" + name.replace("\\", "\\\\").replace("'", "\\'") + "': '"),
                _escape_single_quoted(F.col(name)),
                F.lit("'"),
            ),
        )
        for name in columns
    ]
    return F.concat(F.lit("{"), F.concat_ws(", ", *pairs), F.lit("}"))


def json_record(columns) -> Column:
    """Render columns as one JSON object; NULL columns are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))
