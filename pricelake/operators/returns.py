"""Returns and falls of stored securities, from their adjusted closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_prices(history: DataFrame) -> DataFrame:
    """permaticker, date and price of the rows whose adjusted close is a finite number above 0."""
    price = F.col("close_price_adjusted")
    return history.where((price > 0) & (price < float("inf"))).select("permaticker", "date", price.alias("price"))


def max_drawdowns(history: DataFrame) -> DataFrame:
    """Each security's deepest fall from an earlier high, with the dates of high, low and recovery.

    A date whose price is the highest so far starts an episode, which lasts
    until the next such date: the recovery. Each episode is reduced to its
    deepest fall (the earliest date, if several are as deep), and each
    security to its deepest episode. All steps share one shuffle by security.
    """
    by_date = Window.partitionBy("permaticker").orderBy("date")
    rows = usable_prices(history).withColumn("high", F.max("price").over(by_date))
    peak = F.last(F.when(F.col("price") == F.col("high"), F.col("date")), ignorenulls=True).over(by_date)
    rows = rows.select("permaticker", peak.alias("peak_date"), (1 - F.col("price") / F.col("high")).alias("fall"), "date")
    earliest = (-F.unix_date("date")).alias("early")
    episodes = rows.groupBy("permaticker", "peak_date").agg(F.max(F.struct("fall", earliest, F.col("date").alias("trough_date"))).alias("low"))
    episodes = episodes.withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy("permaticker").orderBy("peak_date")))
    deepest = episodes.groupBy("permaticker").agg(F.max(F.struct("low.fall", "low.early", "low.trough_date", "peak_date", "recovery_date")).alias("d"))
    fell = F.col("d.fall") > 0
    return deepest.select("permaticker", F.col("d.fall").alias("drawdown"), *(F.when(fell, F.col(f"d.{c}")).alias(c) for c in ("peak_date", "trough_date", "recovery_date")))


def sector_monthly_returns(history: DataFrame, master: DataFrame) -> DataFrame:
    """Mean, lowest and highest monthly return of each sector's securities.

    A security's return is its last price of a month against its last price of
    the calendar month before; a month without a price breaks the chain. Bars
    are reduced to one price for each security and month before any shuffle.
    """
    monthly = usable_prices(history).groupBy("permaticker", F.trunc("date", "month").alias("month")).agg(F.max_by("price", "date").alias("price"))
    by_month = Window.partitionBy("permaticker").orderBy("month")
    earlier = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("price").over(by_month))
    returns = monthly.select("permaticker", "month", (F.col("price") / earlier - 1).alias("return")).where(F.col("return").isNotNull())
    return (returns.join(master.select("permaticker", "sector"), "permaticker").groupBy("month", "sector")
            .agg(F.count("*").alias("securities"), F.avg("return").alias("mean_return"), F.min("return").alias("min_return"), F.max("return").alias("max_return")))


def year_range_backtest(history: DataFrame, groups: int = 5) -> DataFrame:
    """Next month's mean return of securities grouped by where their price lay between the year's low and high.

    Each month's securities form ``groups`` of nearly equal size, the first
    nearest the low; a security whose low equals its high is left out. A month
    without a price gives no next return.

    Bars are reduced to one row for each security and month before any shuffle.
    The year up to a month's last day covers twelve months and the last day or
    two of the month before them, whose low and high are kept apart.
    """
    rows = usable_prices(history).withColumn("month", F.trunc("date", "month"))
    year_later = F.last_day(F.add_months("month", 12))
    late = F.when(F.col("date") >= F.add_months(year_later, -12), F.col("price"))
    monthly = rows.groupBy("permaticker", "month").agg(
        F.max_by("price", "date").alias("price"), F.min("price").alias("low"), F.max("price").alias("high"), F.min(late).alias("late_low"), F.max(late).alias("late_high"))
    by_month = Window.partitionBy("permaticker").orderBy(F.year("month") * 12 + F.month("month"))
    year, before = by_month.rangeBetween(-11, 0), by_month.rangeBetween(-12, -12)
    following = F.when(F.lead("month").over(by_month) == F.add_months("month", 1), F.lead("price").over(by_month))
    ranges = monthly.select(
        "permaticker", "month", "price", (following / F.col("price") - 1).alias("next_return"),
        F.least(F.min("low").over(year), F.min("late_low").over(before)).alias("low"),
        F.greatest(F.max("high").over(year), F.max("late_high").over(before)).alias("high"))
    placed = ranges.where("high > low").select("permaticker", "month", "next_return", ((F.col("price") - F.col("low")) / (F.col("high") - F.col("low"))).alias("place"))
    grouped = placed.withColumn("range_group", F.ntile(groups).over(Window.partitionBy("month").orderBy("place", "permaticker")))
    return grouped.groupBy("month", "range_group").agg(
        F.count("*").alias("securities"), F.avg("place").alias("mean_place"), F.count("next_return").alias("returns"), F.avg("next_return").alias("mean_next_return"))


# ------------------------------------------------------------- results as SQL

USABLE_PRICES_SQL = "SELECT permaticker, date, close_price_adjusted AS price FROM price_history WHERE close_price_adjusted > 0 AND isfinite(close_price_adjusted)"

MAX_DRAWDOWNS_SQL = f"""
WITH p AS (SELECT *, max(price) OVER (PARTITION BY permaticker ORDER BY date) AS high FROM ({USABLE_PRICES_SQL}) u),
f AS (SELECT *, row_number() OVER (PARTITION BY permaticker ORDER BY 1 - price / high DESC, date) AS depth FROM p)
SELECT t.permaticker, 1 - t.price / t.high AS drawdown,
       CASE WHEN t.price < t.high THEN (SELECT max(e.date) FROM p e WHERE e.permaticker = t.permaticker AND e.date < t.date AND e.price = t.high) END AS peak_date,
       CASE WHEN t.price < t.high THEN t.date END AS trough_date,
       CASE WHEN t.price < t.high THEN (SELECT min(e.date) FROM p e WHERE e.permaticker = t.permaticker AND e.date > t.date AND e.price >= t.high) END AS recovery_date
FROM f t WHERE t.depth = 1
"""

SECTOR_MONTHLY_RETURNS_SQL = f"""
WITH m AS (SELECT permaticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(price, date) AS price FROM ({USABLE_PRICES_SQL}) u GROUP BY ALL),
r AS (SELECT b.permaticker, b.month, b.price / a.price - 1 AS r FROM m a JOIN m b ON b.permaticker = a.permaticker AND b.month = a.month + INTERVAL 1 MONTH)
SELECT r.month, s.sector, count(*) AS securities, avg(r.r) AS mean_return, min(r.r) AS min_return, max(r.r) AS max_return
FROM r JOIN security_master s ON s.permaticker = r.permaticker GROUP BY r.month, s.sector
"""

YEAR_RANGE_BACKTEST_SQL = f"""
WITH u AS ({USABLE_PRICES_SQL}),
m AS (SELECT permaticker, CAST(date_trunc('month', date) AS DATE) AS month, last_day(date) AS ends, arg_max(price, date) AS price FROM u GROUP BY ALL),
y AS (SELECT m.*, min(u.price) AS low, max(u.price) AS high FROM m JOIN u ON u.permaticker = m.permaticker AND u.date BETWEEN m.ends - INTERVAL 1 YEAR AND m.ends GROUP BY ALL),
p AS (SELECT y.*, (y.price - low) / (high - low) AS place, n.price / y.price - 1 AS r
      FROM y LEFT JOIN m n ON n.permaticker = y.permaticker AND n.month = y.month + INTERVAL 1 MONTH WHERE high > low),
g AS (SELECT *, CAST(ntile(5) OVER (PARTITION BY month ORDER BY place, permaticker) AS INTEGER) AS range_group FROM p)
SELECT month, range_group, count(*) AS securities, avg(place) AS mean_place, count(r) AS returns, avg(r) AS mean_next_return
FROM g GROUP BY month, range_group
"""
