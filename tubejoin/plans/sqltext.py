"""Building blocks for the reference SQL texts (DuckDB dialect) that state
what several jobs return. The strict typing rules are spelled out here once,
in the same patterns the Spark expressions use."""

from __future__ import annotations

from tubejoin.schemas import QUOTE_FIELDS

_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INT_RE = "-?[0-9]+"
_DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MEASURE_RE = r"[0-9]+(\.[0-9]+)?"


def sql_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_DATE_RE}') THEN TRY_CAST({c} AS DATE) END)"


def sql_long(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_INT_RE}') THEN TRY_CAST({c} AS BIGINT) END)"


def sql_double(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_DEC_RE}') THEN TRY_CAST({c} AS DOUBLE) END)"


def sql_measure(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_MEASURE_RE}') THEN TRY_CAST({c} AS DOUBLE) END)"


def sql_bool(c: str) -> str:
    return (
        f"(CASE WHEN lower({c}) IN ('true','t','yes','y','1') THEN true "
        f"WHEN lower({c}) IN ('false','f','no','n','0') THEN false END)"
    )


SQL_TYPERS = {
    "quote_date": sql_date,
    "annual_usage": sql_long,
    "min_order_quantity": sql_long,
    "bracket_pricing": sql_bool,
    "quantity": sql_long,
    "cost": sql_double,
}


def sql_typed(c: str, alias: str | None = None) -> str:
    """The typed value of quote field ``c`` (qualified by ``alias`` if given)."""
    ref = f"{alias}.{c}" if alias else c
    if c in SQL_TYPERS:
        return SQL_TYPERS[c](ref)
    return f"(CASE WHEN {ref} <> '' THEN {ref} END)"


def sql_unparsable(c: str, alias: str | None = None) -> str:
    ref = f"{alias}.{c}" if alias else c
    return f"({ref} IS NOT NULL AND {ref} <> '' AND {sql_typed(c, alias)} IS NULL)"


def sql_bad_columns(alias: str | None = None) -> str:
    """List of the quote fields that fail typing, in field order."""
    parts = ", ".join(
        f"CASE WHEN {sql_unparsable(c, alias)} THEN '{c}' END" for c in QUOTE_FIELDS if c in SQL_TYPERS
    )
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


def sql_any_unparsable(alias: str | None = None) -> str:
    return "(" + " OR ".join(sql_unparsable(c, alias) for c in QUOTE_FIELDS if c in SQL_TYPERS) + ")"


def sql_current(table: str, key: str) -> str:
    """The current row per key of a landed table."""
    return (
        f"(SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1)"
    )


def sql_distinct_lines(table: str) -> str:
    """One row per (src_file, src_line); such rows are copies of each other."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1)"
