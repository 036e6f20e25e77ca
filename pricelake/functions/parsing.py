"""Column expressions that type staged text.

Every parser returns NULL for blank input and for text it cannot read; a
matching ``*_fails`` predicate tells the two apart, so callers can quarantine
bad fields instead of failing a whole job. All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional sign and digits: the accepted form of a permanent id.
ID_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits, optional decimal point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The loose numeric test: optional $, optional sign, digits with optional
# thousands commas, optional decimal part, optional exponent.
LOOSE_NUMBER_PATTERN = r"^\$?[+-]?([0-9][0-9,]*\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Accepted date layouts, as datetime patterns: yyyy-mm-dd, yyyymmdd and m/d/yyyy.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "M/d/yyyy")
# Their texts have four-digit years, from 0001 on.
DATE_PATTERN = r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})$"
# A date in one of those layouts, optionally followed by a time of day.
DATE_TIME = r"^([^ T]+)(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?$"
# The same with a yyyy-mm-dd date, which Spark's cast reads as it stands.
ISO_DATE_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

LEGACY_DATE = "1900-01-01"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def symbol_key(c: ColumnOrName) -> Column:
    """Symbols compare upper-cased and without trailing spaces; leading spaces count."""
    return F.upper(F.rtrim(_col(c)))


def is_blank(c: ColumnOrName) -> Column:
    """True for empty or all-space text, NULL for NULL."""
    return F.rtrim(_col(c)) == F.lit("")


def is_missing(c: ColumnOrName) -> Column:
    """True for NULL, empty or all-space text."""
    c = _col(c)
    return c.isNull() | is_blank(c)


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty or all-space text becomes NULL; other text is kept untrimmed."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def is_loose_numeric(c: ColumnOrName) -> Column:
    """1 when the text passes the loose numeric test, else 0 (NULL gives 0)."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(LOOSE_NUMBER_PATTERN), F.lit(False)).cast("int")


def parse_id(c: ColumnOrName) -> Column:
    """A trimmed optional sign and digits within the 32-bit range, as bigint."""
    t = F.trim(_col(c))
    v = t.try_cast("bigint")
    return F.when(t.rlike(ID_PATTERN) & v.between(INT32_MIN, INT32_MAX), v)


def id_fails(c: ColumnOrName) -> Column:
    """True when non-blank text is not a valid id."""
    c = _col(c)
    return c.isNotNull() & ~is_blank(c) & parse_id(c).isNull()


def _date_from_text(t: Column) -> Column:
    # Each layout is parsed strictly, so 2019-02-30 or 2023-5-30 give NULL.
    # Of the three, a cast reads only yyyy-mm-dd, and much faster than by pattern.
    return F.when(t.rlike(DATE_PATTERN), F.coalesce(t.try_cast("date"), *(F.try_to_date(t, fmt) for fmt in DATE_FORMATS[1:])))


def parse_date(c: ColumnOrName, blank: str = "null") -> Column:
    """A trimmed yyyy-mm-dd, yyyymmdd or m/d/yyyy text naming a real day.

    ``blank="zero"`` reads empty or all-space text as 1900-01-01, the way a
    legacy database load did; NULL stays NULL either way.
    """
    c = _col(c)
    parsed = _date_from_text(F.trim(c))
    if blank == "zero":
        return F.when(is_blank(c), F.lit(LEGACY_DATE).cast("date")).otherwise(parsed)
    return parsed


def date_fails(c: ColumnOrName) -> Column:
    """True when non-blank text is not a readable date."""
    c = _col(c)
    return c.isNotNull() & ~is_blank(c) & parse_date(c).isNull()


def parse_timestamp(c: ColumnOrName, blank: str = "null") -> Column:
    """A date as in ``parse_date`` with an optional hh:mm:ss time, as timestamp_ntz.

    A bare date means midnight. ``blank="zero"`` reads blank text as
    1900-01-01 00:00:00.
    """
    c = _col(c)
    t = F.trim(c)
    d = _date_from_text(F.regexp_extract(t, DATE_TIME, 1))
    tod = F.regexp_extract(t, DATE_TIME, 2)
    parsed = F.when(t.rlike(ISO_DATE_TIME), t.try_cast("timestamp_ntz")).when(
        t.rlike(DATE_TIME) & d.isNotNull(),
        F.when(tod == "", d.cast("timestamp_ntz")).otherwise(
            F.concat(d.cast("string"), F.lit(" "), tod).try_cast("timestamp_ntz")
        ),
    )
    if blank == "zero":
        return F.when(is_blank(c), F.lit(LEGACY_DATE + " 00:00:00").cast("timestamp_ntz")).otherwise(parsed)
    return parsed


def timestamp_fails(c: ColumnOrName) -> Column:
    """True when non-blank text is not a readable date and time."""
    c = _col(c)
    return c.isNotNull() & ~is_blank(c) & parse_timestamp(c).isNull()


def parse_number(c: ColumnOrName, blank: str = "null") -> Column:
    """A trimmed optional sign, digits, optional point and exponent, as a finite double.

    NaN, Infinity, thousands commas and other text give NULL. ``blank="zero"``
    reads blank text as 0.0.
    """
    c = _col(c)
    t = F.trim(c)
    v = t.try_cast("double")
    parsed = F.when(t.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)
    if blank == "zero":
        return F.when(is_blank(c), F.lit(0.0)).otherwise(parsed)
    return parsed


def number_fails(c: ColumnOrName) -> Column:
    """True when non-blank text is not a readable number."""
    c = _col(c)
    return c.isNotNull() & ~is_blank(c) & parse_number(c).isNull()


def to_varchar(c: ColumnOrName, width: int) -> Column:
    """Cut text to ``width`` characters, as a varchar column silently does."""
    return F.substring(_col(c), 1, width)


def to_char(c: ColumnOrName, width: int) -> Column:
    """Cut or space-pad text to exactly ``width`` characters; empty text becomes blanks."""
    return F.rpad(_col(c), width, " ")


def add_years(d: ColumnOrName, years: int) -> Column:
    """Shift a date by calendar years; 29 February lands on 28 February."""
    return F.add_months(_col(d), 12 * years)


def year_start(as_of: ColumnOrName) -> Column:
    """First day of the trailing calendar year ending on ``as_of``."""
    return add_years(as_of, -1)
