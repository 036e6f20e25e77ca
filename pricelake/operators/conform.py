"""Symbol resolution and typing of staged feeds.

Staged rows are text exactly as delivered. Resolution gives each price row the
permanent id of every master security whose symbol matches; typing turns text
into the declared column types and flags fields that cannot be read, so the
loads can quarantine them.

The master side of the symbol join is small (one row per security), so the
planner broadcasts it when its measured size is under the broadcast threshold
and falls back to a shuffle join, with adaptive skew splitting for hot
symbols, when it is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import (
    date_fails,
    id_fails,
    is_blank,
    number_fails,
    parse_date,
    parse_id,
    parse_number,
    parse_timestamp,
    symbol_key,
    timestamp_fails,
    to_char,
    to_varchar,
)
from pricelake.functions import sql as _sql
from pricelake.sources.tables import spread_small_input
from pricelake.specs import (
    MASTER_COLUMNS,
    MASTER_NAMES,
    MASTER_REQUIRED,
    PRICE_COLUMNS,
    PRICE_NAMES,
    PRICE_STAGED_NAMES,
)

SYMBOL = "_symbol"


def master_symbols(master: DataFrame) -> DataFrame:
    """(permaticker, _symbol) for every master row with a symbol."""
    return master.select(
        F.col("permaticker").cast("bigint").alias("permaticker"),
        symbol_key("ticker").alias(SYMBOL),
    ).where(F.col(SYMBOL).isNotNull())


def resolve_symbols(staged_prices: DataFrame, master: DataFrame) -> DataFrame:
    """Pair each staged price row with every master security holding its symbol.

    Unknown and NULL symbols give no row; a symbol held by two securities gives
    two rows. Output: permaticker, then the ten staged columns unchanged.
    """
    prices = spread_small_input(staged_prices).select(*PRICE_STAGED_NAMES, symbol_key("ticker").alias(SYMBOL))
    return prices.join(master_symbols(master), SYMBOL, "inner").select(
        "permaticker", *PRICE_STAGED_NAMES
    )


def unmatched_prices(staged_prices: DataFrame, master: DataFrame) -> DataFrame:
    """Staged price rows whose symbol no master security holds, NULL symbols included."""
    prices = staged_prices.select(*PRICE_STAGED_NAMES, symbol_key("ticker").alias(SYMBOL))
    known = master_symbols(master).select(SYMBOL)
    return prices.join(known, SYMBOL, "left_anti").select(*PRICE_STAGED_NAMES)


def distinct_unmatched_symbols(unmatched: DataFrame) -> DataFrame:
    """Each unmatched symbol once, upper-cased and right-trimmed; NULL kept as one row."""
    return unmatched.select(symbol_key("ticker").alias("ticker")).distinct()


# ---------------------------------------------------------------- master typing


def _master_field(spec, blank: str) -> Column:
    c = F.col(spec.name)
    if spec.kind == "id":
        return parse_id(c)
    if spec.kind == "date":
        return parse_date(c, blank=blank) if not spec.nullable else parse_date(c)
    if spec.nullable:
        c = F.when(~is_blank(c), c)
    if spec.kind == "char":
        return to_char(c, spec.width)
    return to_varchar(c, spec.width)


def master_field_failures(staged: DataFrame) -> DataFrame:
    """Add ``_failed_fields``: names of id and date fields whose text cannot be typed."""
    checks = [F.when(id_fails("permaticker"), F.lit("permaticker"))]
    checks += [
        F.when(date_fails(c.name), F.lit(c.name)) for c in MASTER_COLUMNS if c.kind == "date"
    ]
    return staged.withColumn("_failed_fields", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def type_securities(staged: DataFrame, blank: str = "null", keep: tuple[str, ...] = ()) -> DataFrame:
    """Type all 28 staged master columns, keeping ``_failed_fields`` and, in a
    struct column ``_staged``, the staged text of the ``keep`` columns.

    ``_missing_fields`` names the required columns typing leaves NULL.
    Blanks become NULL only in the 15 nullable columns; required text stays as
    delivered (cut to width), and a blank required id or date is NULL. The
    staged text travels as one struct rather than as column aliases, which
    keeps the optimizer's constraint inference linear in the column count.
    """
    flagged = master_field_failures(staged).withColumn("_missing_fields", missing_required_text())
    typed = [_master_field(c, blank).alias(c.name) for c in MASTER_COLUMNS]
    extra = [F.struct(*keep).alias("_staged")] if keep else []
    return flagged.select(*typed, *extra, "_failed_fields", "_missing_fields")


def conform_securities(staged: DataFrame) -> DataFrame:
    """Typed master rows; rows whose id or a non-blank date cannot be read are left out."""
    typed = type_securities(staged)
    return typed.where(F.size("_failed_fields") == 0).select(*MASTER_NAMES)


def missing_required(typed: DataFrame) -> Column:
    """Array of required master columns that are NULL after typing."""
    return F.filter(
        F.array(*(F.when(F.col(n).isNull(), F.lit(n)) for n in MASTER_REQUIRED)),
        lambda x: x.isNotNull(),
    )


def missing_required_text() -> Column:
    """The same array judged from staged text, for rows whose fields all type.

    Typing leaves required text NULL only when it is NULL, and a required id
    or date NULL when its text is NULL or blank. Judging the text lets
    filters avoid referring to the typed expressions, which keeps the
    optimizer's constraint inference cheap.
    """
    def gone(spec) -> Column:
        c = F.col(spec.name)
        if spec.kind in ("id", "date"):
            return c.isNull() | is_blank(c)
        return c.isNull()

    return F.filter(
        F.array(*(F.when(gone(c), F.lit(c.name)) for c in MASTER_COLUMNS if not c.nullable)),
        lambda x: x.isNotNull(),
    )


# ----------------------------------------------------------------- price typing

def price_field_failures(staged: DataFrame, require_date: bool) -> Column:
    """Array of staged price field names whose text cannot be typed.

    With ``require_date`` a blank or NULL date also fails, as the history
    requires one.
    """
    date_bad = (
        parse_date("date").isNull() if require_date else date_fails("date")
    )
    checks = [F.when(date_bad, F.lit("date"))]
    checks += [
        F.when(number_fails(c.source), F.lit(c.source))
        for c in PRICE_COLUMNS
        if c.kind == "number"
    ]
    checks.append(F.when(timestamp_fails("lastupdated"), F.lit("lastupdated")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def typed_price_columns(blank: str = "null") -> list[Column]:
    """The ten history columns computed from a resolved staged row."""
    out = []
    for c in PRICE_COLUMNS:
        if c.kind == "id":
            out.append(F.col("permaticker").cast("bigint").alias(c.name))
        elif c.kind == "date":
            out.append(parse_date(c.source, blank=blank).alias(c.name))
        elif c.kind == "number":
            out.append(parse_number(c.source, blank=blank).alias(c.name))
        else:
            out.append(parse_timestamp(c.source, blank=blank).alias(c.name))
    return out


def conform_prices(resolved: DataFrame, blank: str = "null") -> DataFrame:
    """Type resolved staged prices to the history's ten columns.

    Rows with a field that holds unreadable text are left out; blank fields
    give NULL, or zero and 1900-01-01 with ``blank="zero"``.

    Each row is typed once into a struct together with its failed fields,
    and ``inline`` over a one-element array emits the struct only when
    nothing failed. Unlike a filter, this is not pushed below the input's
    repartitioning, so typing runs on every core, and no field is parsed
    twice (once to test, once to keep).
    """
    failed = price_field_failures(resolved, require_date=False).alias("_failed")
    row = F.struct(*typed_price_columns(blank), failed)
    kept = F.filter(F.array(row), lambda r: F.size(r["_failed"]) == 0)
    return resolved.select(F.inline(kept)).select(*PRICE_NAMES)


def latest_per_key(typed: DataFrame, keys=("permaticker", "date"), first_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the one with the latest lastupdated, NULL counting oldest.

    Columns in ``first_by`` outrank the delivery time, highest first, and are
    returned after the history's columns.

    A grouped ``max`` over a struct ordered by (has time, time, values) keeps
    map-side partial aggregation, so a bar delivered many times is reduced
    before the shuffle.
    """
    values = [n for n in PRICE_NAMES if n not in keys]
    ordered = ["lastupdated"] + [v for v in values if v != "lastupdated"]
    best = F.max(
        F.struct(
            *first_by,
            F.col("lastupdated").isNotNull().alias("_has_time"),
            *(F.col(v) for v in ordered),
        )
    ).alias("_best")
    reduced = typed.groupBy(*keys).agg(best)
    return reduced.select(*keys, *(F.col(f"_best.{v}").alias(v) for v in (*values, *first_by))).select(*PRICE_NAMES, *first_by)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------- results as SQL
# Plain-SQL statements of what the typing jobs return, over tables registered
# under their own names; tests compare the jobs with them.


_STAGED = ", ".join(f"p.{n}" for n in PRICE_STAGED_NAMES)
_MATCH = f"{_sql.symbol_key('p.ticker')} = {_sql.symbol_key('m.ticker')}"

RESOLVE_PRICE_SYMBOLS_SQL = f"""
SELECT m.permaticker, {_STAGED}
FROM stg_prices p JOIN security_master m ON {_MATCH}
"""

UNMATCHED_PRICE_ROWS_SQL = f"""
SELECT {_STAGED} FROM stg_prices p
WHERE NOT EXISTS (SELECT 1 FROM security_master m WHERE {_MATCH})
"""

DISTINCT_UNMATCHED_SYMBOLS_SQL = f"""
SELECT DISTINCT {_sql.symbol_key('ticker')} AS ticker FROM ({UNMATCHED_PRICE_ROWS_SQL}) u
"""


def _typed_prices_sql(blank: str) -> str:
    def num(src: str) -> str:
        parsed = _sql.parse_number(f"r.{src}")
        return f"CASE WHEN {_sql.blank(f'r.{src}')} THEN 0.0 ELSE {parsed} END" if blank == "zero" else parsed

    date = _sql.parse_date("r.date")
    ts = _sql.parse_timestamp("r.lastupdated")
    if blank == "zero":
        date = f"CASE WHEN {_sql.blank('r.date')} THEN DATE '1900-01-01' ELSE {date} END"
        ts = f"CASE WHEN {_sql.blank('r.lastupdated')} THEN TIMESTAMP '1900-01-01 00:00:00' ELSE {ts} END"
    numbers = ", ".join(f"{num(c.source)} AS {c.name}" for c in PRICE_COLUMNS if c.kind == "number")
    failed = " OR ".join(
        [_sql.fails("r.date", _sql.parse_date("r.date")), _sql.fails("r.lastupdated", _sql.parse_timestamp("r.lastupdated"))]
        + [_sql.fails(f"r.{c.source}", _sql.parse_number(f"r.{c.source}")) for c in PRICE_COLUMNS if c.kind == "number"]
    )
    return f"""
SELECT CAST(r.permaticker AS BIGINT) AS permaticker, {date} AS date, {numbers}, {ts} AS lastupdated
FROM ({RESOLVE_PRICE_SYMBOLS_SQL}) r
WHERE NOT ({failed})
"""


CONFORM_PRICES_SQL = _typed_prices_sql("null")
CONFORM_PRICES_LEGACY_BLANKS_SQL = _typed_prices_sql("zero")


def _typed_master_column(name: str, src: str = "s") -> str:
    c = next(spec for spec in MASTER_COLUMNS if spec.name == name)
    x = f'{src}."{c.name}"'
    if c.kind == "id":
        return _sql.parse_id(x)
    if c.kind == "date":
        return _sql.parse_date(x)
    v = f"CASE WHEN {_sql.blank(x)} THEN NULL ELSE {x} END" if c.nullable else x
    if c.kind == "char":
        return f"rpad(left({v}, {c.width}), {c.width}, ' ')"
    return f"left({v}, {c.width})"


def _typed_master_columns(src: str = "s") -> str:
    return ", ".join(f'{_typed_master_column(c.name, src)} AS "{c.name}"' for c in MASTER_COLUMNS)


def _master_failed(src: str = "s") -> str:
    parts = [_sql.fails(f"{src}.permaticker", _sql.parse_id(f"{src}.permaticker"))]
    parts += [_sql.fails(f'{src}."{c.name}"', _sql.parse_date(f'{src}."{c.name}"')) for c in MASTER_COLUMNS if c.kind == "date"]
    return "(" + " OR ".join(parts) + ")"


def _master_missing(t: str = "t") -> str:
    return "(" + " OR ".join(f'{t}."{n}" IS NULL' for n in MASTER_REQUIRED) + ")"


_MASTER_COLS = ", ".join(f'"{n}"' for n in MASTER_NAMES)

CONFORM_SECURITIES_SQL = f"""
SELECT {_typed_master_columns()} FROM stg_tickers s WHERE NOT {_master_failed()}
"""
