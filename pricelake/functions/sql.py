"""The parsing rules of ``parsing`` written as plain SQL text (DuckDB dialect).

The SQL statements of what the jobs return are built from these, so each
rule is stated twice, independently: once with Spark column expressions and
once in SQL, and tests compare the two.
"""

from __future__ import annotations

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LOOSE_RE = r"\$?[+-]?([0-9][0-9,]*\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_TIME_RE = r"^([^ T]+)(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?$"


def symbol_key(x: str) -> str:
    return f"upper(rtrim({x}))"


def blank(x: str) -> str:
    return f"(rtrim({x}) = '')"


def parse_id(x: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
        f"AND TRY_CAST({t} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({t} AS BIGINT) END)"
    )


def _date_of(t: str) -> str:
    return (
        f"COALESCE("
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def parse_date(x: str) -> str:
    return _date_of(f"trim({x})")


def parse_number(x: str) -> str:
    t = f"trim({x})"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


def parse_timestamp(x: str) -> str:
    t = f"trim({x})"
    d = _date_of(f"regexp_extract({t}, '{DATE_TIME_RE}', 1)")
    tod = f"regexp_extract({t}, '{DATE_TIME_RE}', 2)"
    return (
        f"(CASE WHEN regexp_matches({t}, '{DATE_TIME_RE}') AND {d} IS NOT NULL THEN "
        f"CASE WHEN {tod} = '' THEN CAST({d} AS TIMESTAMP) "
        f"ELSE TRY_CAST(CAST({d} AS VARCHAR) || ' ' || {tod} AS TIMESTAMP) END END)"
    )


def fails(x: str, parsed: str) -> str:
    return f"({x} IS NOT NULL AND NOT {blank(x)} AND {parsed} IS NULL)"


def loose_numeric(x: str) -> str:
    return f"COALESCE(regexp_full_match(trim({x}), '{LOOSE_RE}'), false)"


def years_before(date_literal: str) -> str:
    """SQL date one calendar year before a literal date (29 Feb -> 28 Feb)."""
    return f"(DATE '{date_literal}' - INTERVAL 1 YEAR)"
