"""Securities that move alike: correlations of daily returns between all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.returns import USABLE_PRICES_SQL, usable_prices

#: Securities are compared in blocks of about this size; two blocks of ten years of prices take about 100 MB.
BLOCK = 512


def return_matrix(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Daily returns, a row for each security and a column for each day; NaN where there is none."""
    found = np.full((len(rows), len(days)), np.nan)
    for i, (dates, prices) in enumerate(zip(rows["days"], rows["prices"])):
        found[i, np.searchsorted(days, dates[1:])] = prices[1:] / prices[:-1] - 1
    return found


def correlations(a: np.ndarray, b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b`` over their common columns, and how many those are.

    NaN where they have fewer than ``least`` in common or one of them is constant there.
    """
    def parts(x):
        # Centred and scaled rows correlate alike, and their sums of squares lose no digits.
        x = x - np.nanmean(x, axis=1, keepdims=True)
        x = x / np.maximum(np.sqrt(np.nanmean(x**2, axis=1, keepdims=True)), 1e-300)
        return np.isfinite(x).astype(float), np.nan_to_num(x, nan=0.0)

    (in_a, x), (in_b, y) = parts(a), parts(b)
    common = in_a @ in_b.T
    n = np.maximum(common, 1)
    sum_x, sum_y, square_x, square_y = x @ in_b.T, in_a @ y.T, x**2 @ in_b.T, in_a @ (y**2).T
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    enough = common >= least
    # Rows that hardly vary on the common days are compared directly.
    for i, j in np.argwhere(enough & ((spread_x <= 1e-6 * n) | (spread_y <= 1e-6 * n))):
        both = np.isfinite(a[i]) & np.isfinite(b[j])
        u, v = a[i, both], b[j, both]
        found[i, j] = np.nan if np.ptp(u) == 0 or np.ptp(v) == 0 else np.corrcoef(u, v)[0, 1]
    return np.where(enough, found, np.nan), common.astype(np.int64)


def closest_movers(history: DataFrame, peers: int = 10, least: int = 250, block: int = BLOCK) -> DataFrame:
    """Each security's ``peers`` others with the highest correlation of daily returns, over at least ``least`` common dates.

    A return is a usable price against the security's previous one. Ties, which
    are correlations equal to twelve digits, go to the smaller id. Every two blocks of securities meet in one task as a
    matrix product, which gives on only the best ``peers`` of each security;
    no pair of bars is ever joined.
    """
    prices = usable_prices(history)
    blocks = -(-prices.agg(F.approx_count_distinct("permaticker")).first()[0] // block) or 1
    series = prices.groupBy("permaticker").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "price"))).alias("bars"))
    series = series.where(F.size("bars") > least)
    own, other = F.pmod(F.xxhash64("permaticker"), F.lit(blocks)).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    meeting = series.select("permaticker", F.col("bars.day").alias("days"), F.col("bars.price").alias("prices"), own, other)
    meeting = meeting.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("permaticker")
        days = np.unique(np.concatenate(rows["days"].to_numpy()))
        low, high = rows[rows["own"] == key[0]], rows[rows["own"] == key[1]]
        found, common = correlations(return_matrix(low, days), return_matrix(high, days), least)
        sides = [(low, high, found, common), (high, low, found.T, common.T)]
        if key[0] == key[1]:
            # Both halves of the square take the same figures.
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
            sides = [(low, high, found, common)]
        best = []
        for mine, theirs, values, counts in sides:
            at = np.argsort(-values.round(12), axis=1, kind="stable")[:, :peers]
            best.append(pd.DataFrame({
                "permaticker": np.repeat(mine["permaticker"].to_numpy(), at.shape[1]), "peer": theirs["permaticker"].to_numpy()[at.ravel()],
                "correlation": np.take_along_axis(values, at, 1).ravel(), "common_dates": np.take_along_axis(counts, at, 1).ravel()}))
        return pd.concat(best).dropna()

    best = meeting.groupBy("low", "high").applyInPandas(compare, "permaticker long, peer long, correlation double, common_dates long")
    position = F.row_number().over(Window.partitionBy("permaticker").orderBy(F.round("correlation", 12).desc(), "peer"))
    return best.withColumn("position", position).where(F.col("position") <= peers).select("permaticker", "peer", "position", "correlation", "common_dates")


# ------------------------------------------------------------- results as SQL

CLOSEST_MOVERS_SQL = f"""
WITH r AS (SELECT permaticker, date, price / lag(price) OVER (PARTITION BY permaticker ORDER BY date) - 1 AS r FROM ({USABLE_PRICES_SQL}) u),
c AS (SELECT a.permaticker, b.permaticker AS peer, corr(a.r, b.r) AS correlation, count(*) AS common_dates
      FROM r a JOIN r b ON b.date = a.date AND b.permaticker <> a.permaticker WHERE a.r IS NOT NULL AND b.r IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 250 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT permaticker, peer, CAST(position AS INTEGER) AS position, correlation, common_dates
FROM (SELECT *, row_number() OVER (PARTITION BY permaticker ORDER BY round(correlation, 12) DESC, peer) AS position FROM c) ranked WHERE position <= 10
"""
