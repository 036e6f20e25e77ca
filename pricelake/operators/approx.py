"""Cheap summaries of the staged feed and the history.

Distinct counts and medians use mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary behind ``percentile_approx``), so each
executor summarises its rows and only the small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import parse_date, symbol_key
from pricelake.operators.stats import period_bounds, prices_in_period


def approx_distinct_symbols_per_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per readable staged date, an estimate of its distinct symbol count.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps nearly
    every estimate within 5% of the exact count.
    """
    return (
        staged.select(parse_date("date").alias("date"), symbol_key("ticker").alias("symbol"))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    )


def approx_period_median_price(history: DataFrame, as_of, accuracy: int = 10000) -> DataFrame:
    """Per security, the exact count and an approximate median of its non-NULL
    adjusted closes over the trailing year; the rank error is at most n/accuracy."""
    start, end = period_bounds(as_of)
    rows = prices_in_period(history, start, end).select("permaticker", "date", "close_price_adjusted").where(
        F.col("close_price_adjusted").isNotNull()
    )
    return rows.groupBy("permaticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("close_price_adjusted", 0.5, accuracy).alias("median_price"),
    )


def heavy_symbols(staged: DataFrame, share: float = 0.0075) -> DataFrame:
    """Symbols holding more than ``share`` of the staged rows, with their counts.

    The count per symbol is aggregated map-side before the shuffle, so the
    hot symbol costs one partial count per task; the result has at most
    1/share rows. The default share lies between the must-report (1%) and
    must-not-report (0.5%) bounds.
    """
    total = staged.count()
    return (
        staged.groupBy(symbol_key("ticker").alias("ticker"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > F.lit(share * total))
    )
