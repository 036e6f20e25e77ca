"""Audits of staged feeds and constraint checks of typed tables.

Each check returns the offending rows, one row per violation, so an empty
result means the input passes. Grouped checks aggregate with map-side partial
counts, so a symbol that holds a large share of the rows is reduced before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelake.functions import sql as _sql
from pricelake.functions import (
    id_fails,
    is_blank,
    is_loose_numeric,
    parse_date,
    parse_id,
    symbol_key,
)
from pricelake.operators.conform import (
    CONFORM_PRICES_SQL,
    UNMATCHED_PRICE_ROWS_SQL,
    _master_failed,
    _typed_master_column,
    SYMBOL,
    master_symbols,
    missing_required,
    price_field_failures,
    type_securities,
    union_all,
)
from pricelake.specs import (
    MASTER_COLUMNS,
    MASTER_DATES,
    MASTER_NAMES,
    MASTER_REQUIRED,
    PRICE_STAGED_NAMES,
)


def _explode_named(checks: list[Column]) -> Column:
    """Explode the non-NULL entries of an array of structs."""
    return F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull()))


# ------------------------------------------------------------ staged master


def non_numeric_ids(staged: DataFrame, column: str = "permaticker") -> DataFrame:
    """Staged rows whose id fails the loose numeric test: (flag 0, the id text)."""
    flag = is_loose_numeric(column)
    return staged.where(flag != 1).select(flag.alias("flag"), F.col(column).alias(column))


def duplicate_symbols(staged: DataFrame) -> DataFrame:
    """Symbols staged more than once, compared upper-cased and right-trimmed."""
    return (
        staged.groupBy(symbol_key("ticker").alias("ticker"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def duplicate_ids(staged: DataFrame) -> DataFrame:
    """Id texts staged more than once, compared as exact text."""
    return (
        staged.groupBy("permaticker")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def audit_staged_securities(staged: DataFrame) -> DataFrame:
    """The three staged-master audits as one table of (check, value, n)."""
    staged = staged.select("permaticker", "ticker")
    return union_all([
        non_numeric_ids(staged).select(
            F.lit("non_numeric_id").alias("check"),
            F.col("permaticker").alias("value"),
            F.lit(1).cast("bigint").alias("n"),
        ),
        duplicate_symbols(staged).select(
            F.lit("repeated_symbol").alias("check"), F.col("ticker").alias("value"), "n"
        ),
        duplicate_ids(staged).select(
            F.lit("repeated_id").alias("check"), F.col("permaticker").alias("value"), "n"
        ),
    ])


def master_parse_errors(staged: DataFrame) -> DataFrame:
    """One row per staged master row and id or date field that cannot be typed."""
    checks = [
        F.when(id_fails("permaticker"), F.struct(F.lit("permaticker").alias("field"), F.col("permaticker").alias("value")))
    ]
    checks += [
        F.when(
            F.col(name).isNotNull() & ~is_blank(name) & parse_date(name).isNull(),
            F.struct(F.lit(name).alias("field"), F.col(name).alias("value")),
        )
        for name in MASTER_DATES
    ]
    return staged.select(
        F.col("permaticker").alias("permaticker_text"), _explode_named(checks).alias("e")
    ).select("permaticker_text", "e.field", "e.value")


def truncated_master_values(staged: DataFrame) -> DataFrame:
    """Staged text longer than its declared width, which typing would cut."""
    checks = [
        F.when(
            ~is_blank(c.name) & (F.length(c.name) > c.width),
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.length(c.name).cast("int").alias("length"),
                F.lit(c.width).alias("width"),
            ),
        )
        for c in MASTER_COLUMNS
        if c.kind in ("text", "char")
    ]
    return staged.select(
        F.col("permaticker").alias("permaticker_text"), _explode_named(checks).alias("e")
    ).select("permaticker_text", "e.column_name", "e.length", "e.width")


def master_not_null_violations(staged: DataFrame) -> DataFrame:
    """One row per typed master row and required column left NULL.

    Rows whose id or a non-blank date cannot be typed are left out, as typing
    drops them; a blank id or date is NULL and reported.
    """
    typed = type_securities(staged, keep=("permaticker",))
    return typed.where(F.size("_failed_fields") == 0).select(
        F.col("_staged.permaticker").alias("permaticker_text"),
        F.explode(missing_required(typed)).alias("column_name"),
    )


def master_key_violations(staged: DataFrame) -> DataFrame:
    """Typed ids held by more than one staged row, with row and distinct-row counts.

    Exact repeats are first reduced to one group per distinct staged row, so
    the second aggregate sees at most one row per distinct text.
    """
    keyed = staged.select(parse_id("permaticker").alias("_id"), *MASTER_NAMES).where(
        F.col("_id").isNotNull()
    )
    per_row = keyed.groupBy("_id", *MASTER_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(F.col("_id").alias("permaticker"))
        .agg(F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("n") > 1)
    )


# ------------------------------------------------------------ staged prices


def price_parse_errors(staged: DataFrame) -> DataFrame:
    """One row per staged price row and field that cannot be typed; a blank date fails."""
    return staged.select(
        *PRICE_STAGED_NAMES, F.explode(price_field_failures(staged, require_date=True)).alias("field")
    )


def price_not_null_violations(staged: DataFrame, master: DataFrame) -> DataFrame:
    """Matched staged price rows whose date is NULL, empty or all spaces."""
    prices = staged.select(*PRICE_STAGED_NAMES, symbol_key("ticker").alias(SYMBOL)).where(
        F.col("date").isNull() | is_blank("date")
    )
    return prices.join(master_symbols(master).select(SYMBOL), SYMBOL, "left_semi").select(
        *PRICE_STAGED_NAMES
    )


def price_key_violations(typed: DataFrame) -> DataFrame:
    """(permaticker, date) keys held by more than one typed row, with the number
    of distinct lastupdated values among them (NULL counting as one value)."""
    return (
        typed.groupBy("permaticker", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (
                F.count_distinct("lastupdated")
                + F.max(F.col("lastupdated").isNull().cast("int"))
            ).cast("bigint").alias("versions"),
        )
        .where(F.col("n") > 1)
    )


def exact_duplicate_price_rows(staged: DataFrame) -> DataFrame:
    """Staged price rows occurring more than once as exact text, with copy counts."""
    return (
        staged.groupBy(*PRICE_STAGED_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unmatched_symbol_summary(unmatched: DataFrame) -> DataFrame:
    """Per unmatched symbol: staged row count and first and last readable date."""
    d = parse_date("date")
    return unmatched.groupBy(symbol_key("ticker").alias("ticker")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


def reused_symbols(master: DataFrame) -> DataFrame:
    """Master rows whose symbol another security also holds."""
    keyed = master.select(
        symbol_key("ticker").alias("ticker"), "permaticker", "name", "isdelisted",
        "firstpricedate", "lastpricedate",
    ).where(F.col("ticker").isNotNull())
    shared = (
        keyed.groupBy("ticker")
        .agg(F.count_distinct("permaticker").alias("_holders"))
        .where(F.col("_holders") > 1)
        .select("ticker")
    )
    return keyed.join(shared, "ticker", "left_semi")


def shared_symbol_fanout(staged: DataFrame, master: DataFrame) -> DataFrame:
    """For symbols held by several master rows: staged rows and the rows the
    symbol join makes from them."""
    shared = (
        master_symbols(master)
        .groupBy(SYMBOL)
        .agg(F.count(F.lit(1)).alias("securities"))
        .where(F.col("securities") > 1)
    )
    staged_counts = (
        staged.select(symbol_key("ticker").alias(SYMBOL))
        .join(shared.select(SYMBOL), SYMBOL, "left_semi")
        .groupBy(SYMBOL)
        .agg(F.count(F.lit(1)).alias("staged_rows"))
    )
    joined = shared.join(staged_counts, SYMBOL, "left")
    rows = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col(SYMBOL).alias("ticker"),
        F.col("securities").cast("bigint").alias("securities"),
        rows.alias("staged_rows"),
        (rows * F.col("securities")).alias("joined_rows"),
    )


# ------------------------------------------------------------ stored tables


def orphan_prices(history: DataFrame, master: DataFrame) -> DataFrame:
    """History rows whose non-NULL permaticker has no master row."""
    keys = master.select(F.col("permaticker").cast("bigint").alias("permaticker"))
    return (
        history.select("permaticker", "date")
        .where(F.col("permaticker").isNotNull())
        .join(keys, "permaticker", "left_anti")
    )


def validate_price_history(history: DataFrame, master: DataFrame) -> DataFrame:
    """Every violation of the history's not-null, key and master constraints."""
    rows = history.select("permaticker", "date")
    not_null = rows.where(F.col("permaticker").isNull() | F.col("date").isNull()).select(
        F.lit("not_null").alias("constraint"), "permaticker", "date", F.lit(1).cast("bigint").alias("n")
    )
    primary = (
        rows.groupBy("permaticker", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("primary_key").alias("constraint"), "permaticker", "date", "n")
    )
    foreign = orphan_prices(rows, master).select(
        F.lit("foreign_key").alias("constraint"), "permaticker", "date", F.lit(1).cast("bigint").alias("n")
    )
    return union_all([not_null, primary, foreign])


def price_coverage_check(master: DataFrame, history: DataFrame) -> DataFrame:
    """Each master security's declared first and last price dates beside the
    dates actually stored."""
    seen = history.groupBy("permaticker").agg(
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count(F.lit(1)).alias("price_rows"),
    )
    joined = master.select("permaticker", "firstpricedate", "lastpricedate").join(
        seen, "permaticker", "left"
    )
    matches = F.coalesce(
        (F.col("first_seen") == F.col("firstpricedate")) & (F.col("last_seen") == F.col("lastpricedate")),
        F.lit(False),
    )
    return joined.select(
        "permaticker", "firstpricedate", "lastpricedate", "first_seen", "last_seen",
        F.coalesce(F.col("price_rows"), F.lit(0)).cast("bigint").alias("price_rows"),
        matches.alias("matches"),
    )


def price_history_gaps(history: DataFrame) -> DataFrame:
    """Market dates inside each security's stored date range with no stored bar.

    The market calendar is every date on which some security has a stored
    bar, so exchange holidays are not reported. Its dates are numbered in
    order (one row per date, so one task numbers them all); a security has a
    gap where the numbers of two neighbouring bars are more than one apart,
    and only those gaps are expanded to dates.
    """
    rows = history.select("permaticker", "date").where(F.col("permaticker").isNotNull() & F.col("date").isNotNull())
    calendar = rows.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date")))
    before = F.lag("_day").over(Window.partitionBy("permaticker").orderBy("_day"))
    gaps = rows.join(calendar, "date").withColumn("_before", before).where(F.col("_day") - F.col("_before") > 1)
    missing = gaps.select("permaticker", F.explode(F.sequence(F.col("_before") + 1, F.col("_day") - 1)).alias("_day"))
    return missing.join(calendar, "_day").select("permaticker", "date")


# Prices are published to this many decimals; a factor is trusted only as far
# as rounding each price by half a unit of the last decimal allows.
PRICE_DECIMALS = 4


def adjustment_breaks(history: DataFrame, price_decimals: int = PRICE_DECIMALS) -> DataFrame:
    """Neighbouring stored bars whose price adjustment factors break the rules.

    Two factors are read off each bar: ``dividend`` = adjusted close / close
    and ``split`` = unadjusted close / close. A fully restated history only
    loses dividend adjustment going forward in time, so a dividend factor
    that falls from one stored date to the next means earlier bars were not
    restated (``dividend_factor_fell``). A split factor that changes between
    neighbouring dates marks a split the vendor applied between them
    (``split_factor_changed``); each one should be matched by a corporate
    action.

    Published prices are rounded, so a factor f = a / c is only known to
    within e = h * (1 + |f|) / (|c| - h), h being half a unit of the last
    published decimal; a bar whose close is within h of zero carries no
    factor. A change is reported only when the factors of the two dates
    cannot be reconciled within these bounds. Repeated bars of one (security,
    date) are all kept: a break is reported when some bar of the date is
    below (for splits: apart from) some bar of the previous date that has the
    same factor, beyond rounding; the result shows the lowest and highest
    factor of both dates.

    Bars are reduced per (security, factor, date) with map-side partial
    aggregation before the first exchange, so repeated copies of a bar are
    folded where they are read; the date-ordered window then shuffles one row
    per security, factor and date, bounded by the trading calendar however
    many copies a security's bars have.
    """
    half_unit = 0.5 * 10.0 ** -price_decimals
    close = F.col("close_price")

    def factor(kind: str, price: str) -> Column:
        f = F.col(price) / close
        err = F.lit(half_unit) * (1 + F.abs(f)) / (F.abs(close) - F.lit(half_unit))
        return F.struct(F.lit(kind).alias("kind"), f.alias("factor"), err.alias("err"))

    factors = (
        history.select("permaticker", "date", "close_price", "close_price_adjusted", "close_price_unadjusted")
        .where(F.col("permaticker").isNotNull() & F.col("date").isNotNull() & (F.abs(close) > half_unit))
        .select(
            "permaticker", "date",
            F.explode(F.array(factor("dividend", "close_price_adjusted"), factor("split", "close_price_unadjusted"))).alias("f"),
        )
        .select("permaticker", "date", "f.kind", "f.factor", "f.err")
        .where(F.col("factor").isNotNull())
    )
    per_date = factors.groupBy("permaticker", "kind", "date").agg(
        F.min("factor").alias("factor_low"),
        F.max("factor").alias("factor_high"),
        F.min(F.col("factor") + F.col("err")).alias("_low_upper"),
        F.max(F.col("factor") - F.col("err")).alias("_high_lower"),
    )
    order = Window.partitionBy("permaticker", "kind").orderBy("date")
    paired = per_date.select(
        "*",
        *[F.lag(c).over(order).alias(f"prev{c}" if c.startswith("_") else f"prev_{c}")
          for c in ("date", "factor_low", "factor_high", "_low_upper", "_high_lower")],
    ).where(F.col("prev_date").isNotNull())
    fell = F.col("_low_upper") < F.col("prev_high_lower")
    changed = F.greatest("_high_lower", "prev_high_lower") > F.least("_low_upper", "prev_low_upper")
    check = (F.when((F.col("kind") == "dividend") & fell, F.lit("dividend_factor_fell"))
             .when((F.col("kind") == "split") & changed, F.lit("split_factor_changed")))
    return paired.select(
        "permaticker", check.alias("check"), "prev_date", "date",
        "prev_factor_low", "prev_factor_high", "factor_low", "factor_high",
    ).where(F.col("check").isNotNull())


def bar_consistency_violations(history: DataFrame) -> DataFrame:
    """One row per stored bar and broken bar rule, as (permaticker, date, rule).

    The rules: every price is positive, the low is not above the high, the
    open and the close lie within [low, high], and the volume is not
    negative. A NULL value breaks no rule. Each bar is judged on its own, so
    the check is a filter over the scan with no shuffle; a bar that breaks
    no rule leaves at the filter.
    """
    o, h, lo, c = (F.col(n) for n in ("open_price", "high_price", "low_price", "close_price"))
    rules = [
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (F.col("close_price_adjusted") <= 0)
         | (F.col("close_price_unadjusted") <= 0)),
        ("low_above_high", lo > h),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("negative_volume", F.col("volume") < 0),
    ]
    broken = [F.coalesce(cond, F.lit(False)) for _, cond in rules]
    any_broken = broken[0]
    for b in broken[1:]:
        any_broken = any_broken | b
    checks = [F.when(b, F.lit(name)) for (name, _), b in zip(rules, broken)]
    # Valid bars are dropped by a plain filter, so only broken ones are exploded.
    return history.where(any_broken).select("permaticker", "date", _explode_named(checks).alias("rule"))


_BAR_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")


def repeated_bar_runs(history: DataFrame) -> DataFrame:
    """Runs of consecutive stored bars that repeat the bar before them.

    A feed that re-sends yesterday's bar leaves a run of dates with the same
    open, high, low, close and volume. Bars are compared in date order per
    security (distinct bars of one date ordered by their values, exact copies
    counted once); a run is reported as (permaticker, first_date, last_date,
    bars, close_price) when it holds at least two bars. Bars without a close
    are not compared.

    Exact copies are removed with map-side partial aggregation before the
    first exchange; the window and the per-run grouping share the
    partitioning by security.
    """
    bars = (
        history.select("permaticker", "date", *_BAR_VALUES)
        .where(F.col("permaticker").isNotNull() & F.col("date").isNotNull() & F.col("close_price").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("permaticker").orderBy("date", *_BAR_VALUES)
    same = F.lag("date").over(order).isNotNull()
    for c in _BAR_VALUES:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(order))
    flagged = bars.select("permaticker", "date", *_BAR_VALUES, (~same).cast("int").alias("_starts"))
    runs = flagged.select(
        "permaticker", "date", "close_price",
        F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
    )
    return (
        runs.groupBy("permaticker", "_run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("bars"),
            F.first("close_price").alias("close_price"),
        )
        .where(F.col("bars") > 1)
        .select("permaticker", "first_date", "last_date", "bars", "close_price")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of each named table, as (table_name, n)."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        for name, df in tables.items()
    ])


# ------------------------------------------------------------- results as SQL
# Plain-SQL statements of what the checks return; tests compare them.

_STAGED_PRICE_COLS = ", ".join(PRICE_STAGED_NAMES)

NON_NUMERIC_IDS_SQL = f"""
SELECT 0 AS flag, permaticker FROM stg_tickers WHERE NOT {_sql.loose_numeric('permaticker')}
"""

DUPLICATE_SYMBOLS_SQL = f"""
SELECT {_sql.symbol_key('ticker')} AS ticker, count(*) AS n FROM stg_tickers GROUP BY 1 HAVING count(*) > 1
"""

DUPLICATE_IDS_SQL = """
SELECT permaticker, count(*) AS n FROM stg_tickers GROUP BY 1 HAVING count(*) > 1
"""

AUDIT_STAGED_SECURITIES_SQL = f"""
SELECT 'non_numeric_id' AS "check", permaticker AS value, 1 AS n FROM ({NON_NUMERIC_IDS_SQL}) a
UNION ALL SELECT 'repeated_symbol', ticker, n FROM ({DUPLICATE_SYMBOLS_SQL}) b
UNION ALL SELECT 'repeated_id', permaticker, n FROM ({DUPLICATE_IDS_SQL}) c
"""

MASTER_KEY_VIOLATIONS_SQL = f"""
WITH keyed AS (SELECT {_sql.parse_id('permaticker')} AS id, * FROM stg_tickers)
SELECT id AS permaticker, count(*) AS n, count(DISTINCT row({", ".join(f'"{n}"' for n in MASTER_NAMES)})) AS distinct_rows
FROM keyed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

TRUNCATED_MASTER_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT permaticker AS permaticker_text, '{c.name}' AS column_name, CAST(length("{c.name}") AS INTEGER) AS length, {c.width} AS width
FROM stg_tickers WHERE NOT {_sql.blank(f'"{c.name}"')} AND length("{c.name}") > {c.width}"""
    for c in MASTER_COLUMNS if c.kind in ("text", "char")
)

MASTER_PARSE_ERRORS_SQL = " UNION ALL ".join(
    [f"""SELECT permaticker AS permaticker_text, 'permaticker' AS field, permaticker AS value FROM stg_tickers
WHERE {_sql.fails('permaticker', _sql.parse_id('permaticker'))}"""]
    + [f"""SELECT permaticker, '{d}', "{d}" FROM stg_tickers WHERE {_sql.fails(f'"{d}"', _sql.parse_date(f'"{d}"'))}"""
       for d in MASTER_DATES]
)

PRICE_PARSE_ERRORS_SQL = " UNION ALL ".join(
    [f"SELECT {_STAGED_PRICE_COLS}, 'date' AS field FROM stg_prices WHERE {_sql.parse_date('date')} IS NULL"]
    + [f"SELECT {_STAGED_PRICE_COLS}, '{c}' FROM stg_prices WHERE {_sql.fails(c, _sql.parse_number(c))}"
       for c in ("open", "high", "low", "close", "volume", "closeadj", "closeunadj")]
    + [f"SELECT {_STAGED_PRICE_COLS}, 'lastupdated' FROM stg_prices WHERE {_sql.fails('lastupdated', _sql.parse_timestamp('lastupdated'))}"]
)

PRICE_NOT_NULL_VIOLATIONS_SQL = f"""
SELECT {", ".join("p." + n for n in PRICE_STAGED_NAMES)} FROM stg_prices p
WHERE (p.date IS NULL OR {_sql.blank('p.date')})
AND EXISTS (SELECT 1 FROM security_master m WHERE {_sql.symbol_key('p.ticker')} = {_sql.symbol_key('m.ticker')})
"""

PRICE_KEY_VIOLATIONS_SQL = f"""
SELECT permaticker, date, count(*) AS n,
       count(DISTINCT lastupdated) + max(CASE WHEN lastupdated IS NULL THEN 1 ELSE 0 END) AS versions
FROM ({CONFORM_PRICES_SQL}) c GROUP BY permaticker, date HAVING count(*) > 1
"""

EXACT_DUPLICATE_PRICE_ROWS_SQL = f"""
SELECT {_STAGED_PRICE_COLS}, count(*) AS copies FROM stg_prices GROUP BY ALL HAVING count(*) > 1
"""

UNMATCHED_SYMBOL_SUMMARY_SQL = f"""
SELECT {_sql.symbol_key('ticker')} AS ticker, count(*) AS staged_rows,
       min({_sql.parse_date('date')}) AS first_date, max({_sql.parse_date('date')}) AS last_date
FROM ({UNMATCHED_PRICE_ROWS_SQL}) u GROUP BY 1
"""

REUSED_SYMBOLS_SQL = f"""
WITH k AS (SELECT {_sql.symbol_key('ticker')} AS ticker, permaticker, name, isdelisted, firstpricedate, lastpricedate
           FROM security_master WHERE ticker IS NOT NULL)
SELECT * FROM k WHERE ticker IN (SELECT ticker FROM k GROUP BY ticker HAVING count(DISTINCT permaticker) > 1)
"""

SHARED_SYMBOL_FANOUT_SQL = f"""
WITH s AS (SELECT {_sql.symbol_key('ticker')} AS ticker, count(*) AS securities FROM security_master
           WHERE ticker IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
     p AS (SELECT {_sql.symbol_key('ticker')} AS ticker, count(*) AS staged_rows FROM stg_prices GROUP BY 1)
SELECT s.ticker, s.securities, COALESCE(p.staged_rows, 0) AS staged_rows,
       COALESCE(p.staged_rows, 0) * s.securities AS joined_rows
FROM s LEFT JOIN p ON s.ticker = p.ticker
"""

ORPHAN_PRICES_SQL = """
SELECT permaticker, date FROM price_history h
WHERE permaticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM security_master m WHERE m.permaticker = h.permaticker)
"""

VALIDATE_PRICE_HISTORY_SQL = f"""
SELECT 'not_null' AS "constraint", permaticker, date, 1 AS n FROM price_history WHERE permaticker IS NULL OR date IS NULL
UNION ALL
SELECT 'primary_key', permaticker, date, count(*) FROM price_history GROUP BY permaticker, date HAVING count(*) > 1
UNION ALL
SELECT 'foreign_key', permaticker, date, 1 FROM ({ORPHAN_PRICES_SQL}) o
"""

PRICE_COVERAGE_CHECK_SQL = """
SELECT m.permaticker, m.firstpricedate, m.lastpricedate, s.first_seen, s.last_seen,
       COALESCE(s.price_rows, 0) AS price_rows,
       COALESCE(s.first_seen = m.firstpricedate AND s.last_seen = m.lastpricedate, false) AS matches
FROM security_master m
LEFT JOIN (SELECT permaticker, min(date) AS first_seen, max(date) AS last_seen, count(*) AS price_rows
           FROM price_history GROUP BY permaticker) s ON s.permaticker = m.permaticker
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}"
    for t in ("stg_tickers", "stg_prices", "security_master", "price_history", "symbol_history", "feed_archives")
)

MASTER_NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT s.permaticker AS permaticker_text, '{n}' AS column_name
FROM stg_tickers s WHERE NOT {_master_failed()} AND {_typed_master_column(n)} IS NULL"""
    for n in MASTER_REQUIRED
)

UNMATCHED_SYMBOL_COUNTS_SQL = f"""
SELECT {_sql.symbol_key('ticker')} AS ticker, count(*) AS rows FROM ({UNMATCHED_PRICE_ROWS_SQL}) u GROUP BY 1
"""

PRICE_HISTORY_GAPS_SQL = """
WITH cal AS (SELECT DISTINCT date FROM price_history WHERE permaticker IS NOT NULL AND date IS NOT NULL),
spans AS (SELECT permaticker, min(date) AS f, max(date) AS l FROM price_history
          WHERE permaticker IS NOT NULL AND date IS NOT NULL GROUP BY permaticker)
SELECT s.permaticker, c.date FROM spans s JOIN cal c ON c.date BETWEEN s.f AND s.l
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.permaticker = s.permaticker AND h.date = c.date)
"""

ADJUSTMENT_BREAKS_SQL = f"""
WITH bars AS (
  SELECT permaticker, date, close_price AS c, close_price_adjusted / close_price AS dividend,
         close_price_unadjusted / close_price AS split
  FROM price_history
  WHERE permaticker IS NOT NULL AND date IS NOT NULL AND abs(close_price) > {0.5 * 10.0 ** -PRICE_DECIMALS!r}),
f AS (SELECT permaticker, date, 'dividend' AS kind, dividend AS factor, c FROM bars WHERE dividend IS NOT NULL
      UNION ALL SELECT permaticker, date, 'split', split, c FROM bars WHERE split IS NOT NULL),
e AS (SELECT *, {0.5 * 10.0 ** -PRICE_DECIMALS!r} * (1 + abs(factor)) / (abs(c) - {0.5 * 10.0 ** -PRICE_DECIMALS!r}) AS err FROM f),
d AS (SELECT permaticker, kind, date, min(factor) AS lo, max(factor) AS hi,
             min(factor + err) AS lo_up, max(factor - err) AS hi_down FROM e GROUP BY 1, 2, 3),
p AS (SELECT *, lag(date) OVER w AS prev_date, lag(lo) OVER w AS prev_lo, lag(hi) OVER w AS prev_hi,
             lag(lo_up) OVER w AS prev_lo_up, lag(hi_down) OVER w AS prev_hi_down
      FROM d WINDOW w AS (PARTITION BY permaticker, kind ORDER BY date))
SELECT permaticker,
       CASE WHEN kind = 'dividend' THEN 'dividend_factor_fell' ELSE 'split_factor_changed' END AS "check",
       prev_date, date, prev_lo AS prev_factor_low, prev_hi AS prev_factor_high, lo AS factor_low, hi AS factor_high
FROM p
WHERE prev_date IS NOT NULL AND (
  (kind = 'dividend' AND lo_up < prev_hi_down)
  OR (kind = 'split' AND greatest(hi_down, prev_hi_down) > least(lo_up, prev_lo_up)))
"""

BAR_CONSISTENCY_VIOLATIONS_SQL = """
SELECT permaticker, date, rule FROM (
  SELECT permaticker, date, 'non_positive_price' AS rule FROM price_history
  WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
     OR close_price_adjusted <= 0 OR close_price_unadjusted <= 0
  UNION ALL SELECT permaticker, date, 'low_above_high' FROM price_history WHERE low_price > high_price
  UNION ALL SELECT permaticker, date, 'open_outside_range' FROM price_history WHERE open_price < low_price OR open_price > high_price
  UNION ALL SELECT permaticker, date, 'close_outside_range' FROM price_history WHERE close_price < low_price OR close_price > high_price
  UNION ALL SELECT permaticker, date, 'negative_volume' FROM price_history WHERE volume < 0)
"""

REPEATED_BAR_RUNS_SQL = """
WITH b AS (SELECT DISTINCT permaticker, date, open_price, high_price, low_price, close_price, volume FROM price_history
           WHERE permaticker IS NOT NULL AND date IS NOT NULL AND close_price IS NOT NULL),
l AS (SELECT *, CASE WHEN lag(date) OVER w IS NOT NULL
                      AND open_price IS NOT DISTINCT FROM lag(open_price) OVER w
                      AND high_price IS NOT DISTINCT FROM lag(high_price) OVER w
                      AND low_price IS NOT DISTINCT FROM lag(low_price) OVER w
                      AND close_price IS NOT DISTINCT FROM lag(close_price) OVER w
                      AND volume IS NOT DISTINCT FROM lag(volume) OVER w THEN 0 ELSE 1 END AS starts
      FROM b WINDOW w AS (PARTITION BY permaticker ORDER BY date, open_price, high_price, low_price, close_price, volume)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY permaticker ORDER BY date, open_price, high_price, low_price, close_price, volume
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM l)
SELECT permaticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars, min(close_price) AS close_price
FROM r GROUP BY permaticker, run HAVING count(*) > 1
"""
