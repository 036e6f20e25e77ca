"""Column expressions for typing staged market data."""

from pricelake.functions.parsing import (
    add_years,
    blank_to_null,
    date_fails,
    id_fails,
    is_blank,
    is_loose_numeric,
    is_missing,
    number_fails,
    parse_date,
    parse_id,
    parse_number,
    parse_timestamp,
    symbol_key,
    timestamp_fails,
    to_char,
    to_varchar,
    year_start,
)

__all__ = [
    "add_years", "blank_to_null", "date_fails", "id_fails", "is_blank",
    "is_loose_numeric", "is_missing", "number_fails", "parse_date", "parse_id",
    "parse_number", "parse_timestamp", "symbol_key", "timestamp_fails",
    "to_char", "to_varchar", "year_start",
]
