"""Trailing-year price statistics over the stored price history.

The report for one date is a filtered scan, a grouped aggregate with map-side
partial aggregation, one shuffle on permaticker and a join to the master's
symbol and name. Both period bounds are plain date literals, so they reach the
Parquet scan as pushed filters.

A security has at most one row per date, so a window partitioned by
permaticker over one year holds at most 367 rows; windows here never collect
an unbounded group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelake.specs import SHORT_HISTORY_ROWS, SHORT_HISTORY_WARNING

REPORT_COLUMNS = (
    "permaticker", "ticker", "name", "close_price_adjusted", "avg_price",
    "min_price", "max_price", "price_count", "Comment",
)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def years_before(day: dt.date, years: int = 1) -> dt.date:
    """The same calendar day ``years`` earlier; 29 February becomes 28 February."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def period_bounds(as_of) -> tuple[dt.date, dt.date]:
    end = as_date(as_of)
    return years_before(end), end


def prices_in_period(history: DataFrame, start, end) -> DataFrame:
    """History rows dated from ``start`` to ``end``, both included.

    When the history is stored split by a ``year`` column (the clustered
    layout), the year bounds are added as well, so whole years outside the
    period are pruned before any file is opened.
    """
    start, end = as_date(start), as_date(end)
    cond = (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
    if "year" in history.columns:
        cond = cond & F.col("year").between(start.year, end.year)
    return history.where(cond)


def comment(count: Column, threshold: int = SHORT_HISTORY_ROWS, message: str = SHORT_HISTORY_WARNING) -> Column:
    return F.when(count < threshold, F.lit(message)).otherwise(F.lit(""))


def security_names(master: DataFrame) -> DataFrame:
    return master.select(F.col("permaticker").cast("bigint").alias("permaticker"), "ticker", "name")


def period_aggregates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Latest, mean, lowest and highest adjusted close and the row count per key."""
    return rows.groupBy(*keys).agg(
        F.max_by("close_price_adjusted", "date").alias("close_price_adjusted"),
        F.avg("close_price_adjusted").alias("avg_price"),
        F.min("close_price_adjusted").alias("min_price"),
        F.max("close_price_adjusted").alias("max_price"),
        F.count(F.lit(1)).cast("int").alias("price_count"),
    )


def trailing_price_stats(
    history: DataFrame,
    master: DataFrame,
    as_of,
    threshold: int = SHORT_HISTORY_ROWS,
    message: str = SHORT_HISTORY_WARNING,
) -> DataFrame:
    """Per security: latest, mean, lowest and highest adjusted close over the
    calendar year up to ``as_of``, with the row count and a short-history warning.

    Securities without a row in the period or without a master row are left
    out; delisted ones are kept. The latest close is that of the newest row
    even when it is NULL; the other statistics skip NULL prices.
    """
    start, end = period_bounds(as_of)
    stats = period_aggregates(
        prices_in_period(history, start, end).select("permaticker", "date", "close_price_adjusted"),
        ["permaticker"],
    )
    return stats.join(security_names(master), "permaticker", "inner").select(
        "permaticker", "ticker", "name", "close_price_adjusted", "avg_price",
        "min_price", "max_price", "price_count",
        comment(F.col("price_count"), threshold, message).alias("Comment"),
    )


def period_stats_per_row(history: DataFrame, as_of) -> DataFrame:
    """Each history row of the trailing year with its rank from newest and its
    security's whole-period count, mean, lowest and highest adjusted close.
    """
    start, end = period_bounds(as_of)
    rows = prices_in_period(history, start, end).select("permaticker", "date", "close_price_adjusted")
    whole = Window.partitionBy("permaticker")
    newest_first = whole.orderBy(F.col("date").desc())
    return rows.select(
        "permaticker", "date", "close_price_adjusted",
        F.row_number().over(newest_first).alias("rn"),
        F.count(F.lit(1)).over(whole).cast("int").alias("price_count"),
        F.avg("close_price_adjusted").over(whole).alias("avg_price"),
        F.min("close_price_adjusted").over(whole).alias("min_price"),
        F.max("close_price_adjusted").over(whole).alias("max_price"),
    )


def latest_price_per_security(history: DataFrame, as_of) -> DataFrame:
    """Each security's newest row dated on or before ``as_of``."""
    # Dates are unique per security, so each max_by reads the same newest row;
    # plain columns keep the aggregate hash-based with map-side partials.
    return (
        history.where(F.col("date") <= F.lit(as_date(as_of)))
        .groupBy("permaticker")
        .agg(
            F.max("date").alias("date"),
            F.max_by("close_price", "date").alias("close_price"),
            F.max_by("close_price_adjusted", "date").alias("close_price_adjusted"),
        )
    )


def history_with_security(history: DataFrame, master: DataFrame) -> DataFrame:
    """Each history row with its security's current symbol and name."""
    return history.select("permaticker", "date", "close_price_adjusted").join(
        security_names(master), "permaticker", "inner"
    )


def month_ends(first_month: str, last_month: str) -> list[dt.date]:
    """Last calendar day of every month from ``yyyy-mm`` to ``yyyy-mm``, inclusive."""
    y, m = (int(p) for p in first_month.split("-")[:2])
    ly, lm = (int(p) for p in last_month.split("-")[:2])
    out = []
    while (y, m) <= (ly, lm):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def trailing_stats_month_ends(
    history: DataFrame,
    master: DataFrame,
    first_month: str,
    last_month: str,
    threshold: int = SHORT_HISTORY_ROWS,
    message: str = SHORT_HISTORY_WARNING,
) -> DataFrame:
    """The trailing-year report for every month end in a range, keyed by as_of.

    Rather than copying every price row into each of the twelve or thirteen
    reports it belongs to, rows are first reduced to one partial aggregate per
    security, month and side of the report start, and only those partials are
    fanned out to report dates. The month-end list is generated on executors
    from the month key, so it never passes through the driver as data.

    For a report on the last day E of month M, the period starts at
    add_months(E, -12): every row of months M-11..M belongs, and a row of
    month M-12 belongs when its date is on or after that start. A row in month
    m therefore feeds the month ends of m..m+11, plus m+12 when its date is on
    or after add_months(last_day(m + 12 months), -12).
    """
    ends = month_ends(first_month, last_month)
    lo, hi = ends[0], ends[-1]
    start_lo = years_before(lo)
    rows = prices_in_period(history, start_lo, hi).select("permaticker", "date", "close_price_adjusted")
    month = F.trunc("date", "month")
    thirteenth_end = F.last_day(F.add_months(F.col("date"), 12))
    reaches_thirteenth = F.col("date") >= F.add_months(thirteenth_end, -12)
    partial = rows.groupBy(
        "permaticker", month.alias("month"), reaches_thirteenth.alias("reach13")
    ).agg(
        F.max("date").alias("latest_date"),
        F.max_by("close_price_adjusted", "date").alias("latest_close"),
        F.sum("close_price_adjusted").alias("sum_price"),
        F.count("close_price_adjusted").alias("n_price"),
        F.min("close_price_adjusted").alias("min_price"),
        F.max("close_price_adjusted").alias("max_price"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    offsets = F.sequence(F.lit(0), F.when(F.col("reach13"), 12).otherwise(11))
    fanned = partial.select(
        "*", F.explode(offsets).alias("_k")
    ).select(
        "*", F.last_day(F.add_months("month", F.col("_k"))).alias("as_of")
    ).where((F.col("as_of") >= F.lit(lo)) & (F.col("as_of") <= F.lit(hi)))
    stats = fanned.groupBy("as_of", "permaticker").agg(
        F.max_by("latest_close", "latest_date").alias("close_price_adjusted"),
        F.try_divide(F.sum("sum_price"), F.sum("n_price")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("n_rows").cast("int").alias("price_count"),
    )
    return stats.join(security_names(master), "permaticker", "inner").select(
        "as_of", "permaticker", "ticker", "name", "close_price_adjusted", "avg_price",
        "min_price", "max_price", "price_count",
        comment(F.col("price_count"), threshold, message).alias("Comment"),
    )


def running_year_stats(history: DataFrame) -> DataFrame:
    """For every history row, its security's statistics over the calendar year
    ending on that row's date, both ends included.

    A RANGE frame of one calendar year on the date ordering gives a sliding
    window per security; the frame start uses calendar-year arithmetic, so
    29 February looks back to 28 February.
    """
    frame = (
        "OVER (PARTITION BY permaticker ORDER BY date "
        "RANGE BETWEEN INTERVAL '1' YEAR PRECEDING AND CURRENT ROW)"
    )
    return history.selectExpr(
        "permaticker",
        "date",
        f"CAST(count(1) {frame} AS INT) AS price_count",
        f"avg(close_price_adjusted) {frame} AS avg_price",
        f"min(close_price_adjusted) {frame} AS min_price",
        f"max(close_price_adjusted) {frame} AS max_price",
    )


# ------------------------------------------------------------- results as SQL
# Plain-SQL statements of what the reports return for their default
# parameters, over tables registered under their own names.

_REPORT_SELECT = """
SELECT s.permaticker, m.ticker, m.name, s.close_price_adjusted, s.avg_price, s.min_price, s.max_price,
       s.price_count,
       CASE WHEN s.price_count < 250 THEN 'WARNING: Less that a year of data is available' ELSE '' END AS "Comment"
"""


def trailing_price_stats_sql(as_of: str, history: str = "price_history", master: str = "security_master") -> str:
    """The trailing-year report for ``as_of`` in SQL, over named relations."""
    return f"""
WITH s AS (
  SELECT permaticker, arg_max_null(close_price_adjusted, date) AS close_price_adjusted,
         avg(close_price_adjusted) AS avg_price, min(close_price_adjusted) AS min_price,
         max(close_price_adjusted) AS max_price, CAST(count(*) AS INTEGER) AS price_count
  FROM {history}
  WHERE date BETWEEN CAST(DATE '{as_of}' - INTERVAL 1 YEAR AS DATE) AND DATE '{as_of}'
  GROUP BY permaticker)
{_REPORT_SELECT}
FROM s JOIN {master} m ON m.permaticker = s.permaticker
"""


TRAILING_PRICE_STATS_SQL = trailing_price_stats_sql("2024-12-31")

PERIOD_STATS_PER_ROW_SQL = """
SELECT permaticker, date, close_price_adjusted,
       CAST(row_number() OVER (PARTITION BY permaticker ORDER BY date DESC) AS INTEGER) AS rn,
       CAST(count(*) OVER (PARTITION BY permaticker) AS INTEGER) AS price_count,
       avg(close_price_adjusted) OVER (PARTITION BY permaticker) AS avg_price,
       min(close_price_adjusted) OVER (PARTITION BY permaticker) AS min_price,
       max(close_price_adjusted) OVER (PARTITION BY permaticker) AS max_price
FROM price_history
WHERE date BETWEEN CAST(DATE '2024-12-31' - INTERVAL 1 YEAR AS DATE) AND DATE '2024-12-31'
"""

LATEST_PRICE_PER_SECURITY_SQL = """
SELECT permaticker, date, close_price, close_price_adjusted FROM (
  SELECT *, row_number() OVER (PARTITION BY permaticker ORDER BY date DESC) AS rn
  FROM price_history WHERE date <= DATE '2024-06-28') t
WHERE rn = 1
"""

PRICES_IN_PERIOD_SQL = """
SELECT * FROM price_history WHERE date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
"""

HISTORY_WITH_SECURITY_SQL = """
SELECT h.permaticker, h.date, h.close_price_adjusted, m.ticker, m.name
FROM price_history h JOIN security_master m ON m.permaticker = h.permaticker
"""

TRAILING_STATS_MONTH_ENDS_SQL = """
WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS as_of
  FROM generate_series(DATE '2017-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
s AS (
  SELECT e.as_of, h.permaticker, arg_max_null(h.close_price_adjusted, h.date) AS close_price_adjusted,
         avg(h.close_price_adjusted) AS avg_price, min(h.close_price_adjusted) AS min_price,
         max(h.close_price_adjusted) AS max_price, CAST(count(*) AS INTEGER) AS price_count
  FROM ends e JOIN price_history h
    ON h.date BETWEEN CAST(e.as_of - INTERVAL 1 YEAR AS DATE) AND e.as_of
  GROUP BY e.as_of, h.permaticker)
SELECT s.as_of, s.permaticker, m.ticker, m.name, s.close_price_adjusted, s.avg_price, s.min_price, s.max_price,
       s.price_count,
       CASE WHEN s.price_count < 250 THEN 'WARNING: Less that a year of data is available' ELSE '' END AS "Comment"
FROM s JOIN security_master m ON m.permaticker = s.permaticker
"""

RUNNING_YEAR_STATS_SQL = """
SELECT permaticker, date,
       CAST(count(*) OVER w AS INTEGER) AS price_count,
       avg(close_price_adjusted) OVER w AS avg_price,
       min(close_price_adjusted) OVER w AS min_price,
       max(close_price_adjusted) OVER w AS max_price
FROM price_history
WINDOW w AS (PARTITION BY permaticker ORDER BY date RANGE BETWEEN INTERVAL 1 YEAR PRECEDING AND CURRENT ROW)
"""
