"""Scoring stored bars for the likelihood of a bad print.

The model is learned per security from its own history: the median and the
median absolute deviation (MAD) of daily log returns of the adjusted close.
A bad print shows as a jump away from the previous close followed by a jump
back at the next close, so a bar's score is the smaller of its two robust
z-scores when they point in opposite directions; a bar that moves and stays
(a real move) scores low on the way back. Bars that break the bar's own
geometry (low above high, close outside [low, high], non-positive prices)
are flagged as well.

Per-security windows are bounded by the security's trading days, and the
robust statistics use ``percentile_approx`` sketches, so the job needs one
shuffle on permaticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# 1.4826 * MAD estimates a standard deviation for normally distributed returns.
MAD_SCALE = 1.4826


def price_returns(history: DataFrame) -> DataFrame:
    """Every stored bar with its log return from the last usable price and that to the next one."""
    w = Window.partitionBy("permaticker").orderBy("date")
    px = F.col("close_price_adjusted")
    usable = px.isNotNull() & (px > 0)
    bars = history.select(
        "permaticker", "date", "open_price", "high_price", "low_price", "close_price", "close_price_adjusted",
    ).withColumn("_px", F.when(usable, px))
    prev_px = F.last("_px", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    # The next price is the last one before it in reverse order: a running frame, which takes one pass.
    back = Window.partitionBy("permaticker").orderBy(F.desc("date"))
    next_px = F.last("_px", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    return bars.select(
        "*",
        F.log(F.col("_px") / prev_px).alias("log_return"),
        F.log(next_px / F.col("_px")).alias("_next_return"),
    )


def price_outlier_scores(bars: DataFrame, threshold: float = 6.0, pooled_returns: int = 20) -> DataFrame:
    """Every bar of a history, or of its ``price_returns``, with its robust return z-scores, a score and a flag.

    Columns: permaticker, date, close_price_adjusted, log_return, z_in,
    z_out, spike_score, bad_geometry, score (0 to 1), is_outlier.
    A security's median and spread are mixed with those of all securities'
    returns, which weigh as much as ``pooled_returns`` returns of its own;
    without any spread of its own, only the common figures count. The rows are
    read five times, so a caller with many should write their returns first.
    """
    with_returns = bars if "log_return" in bars.columns else price_returns(bars)
    model = (
        with_returns.where(F.col("log_return").isNotNull())
        .groupBy("permaticker")
        .agg(
            F.percentile_approx("log_return", 0.5).alias("_median"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    deviations = (
        with_returns.join(model, "permaticker")
        .where(F.col("log_return").isNotNull())
        .groupBy("permaticker")
        .agg(F.percentile_approx(F.abs(F.col("log_return") - F.col("_median")), 0.5).alias("_mad"))
    )
    scored = with_returns.join(model, "permaticker", "left").join(deviations, "permaticker", "left")
    returns = with_returns.where(F.col("log_return").isNotNull())
    median = returns.agg(F.percentile_approx("log_return", 0.5)).first()[0] or 0.0
    spread = returns.agg(F.percentile_approx(F.abs(F.col("log_return") - median), 0.5)).first()[0]
    own = F.when(F.col("_mad") > 0, F.col("_n") / (F.col("_n") + pooled_returns)).otherwise(0.0)
    mixed = lambda figure, common: own * F.coalesce(figure, F.lit(0.0)) + (1 - own) * common
    center = mixed("_median", median)
    scale = F.nullif(mixed("_mad", spread or 0.0), F.lit(0.0)) * MAD_SCALE
    z_in = (F.col("log_return") - center) / scale
    z_out = (F.col("_next_return") - center) / scale
    geometry = (
        (F.col("low_price") > F.col("high_price"))
        | (F.col("close_price") > F.col("high_price"))
        | (F.col("close_price") < F.col("low_price"))
        | (F.col("close_price") <= 0)
        | (F.col("close_price_adjusted") <= 0)
    )
    out = scored.select(
        "permaticker", "date", "close_price_adjusted", "log_return",
        z_in.alias("z_in"), z_out.alias("z_out"),
        F.coalesce(geometry, F.lit(False)).alias("bad_geometry"),
    )
    reverting = F.signum("z_in") * F.signum("z_out") < 0
    spike = F.when(reverting, F.least(F.abs("z_in"), F.abs("z_out"))).otherwise(F.lit(0.0))
    out = out.withColumn("spike_score", F.coalesce(spike, F.lit(0.0)))
    score = F.when(F.col("bad_geometry"), F.lit(1.0)).otherwise(
        1.0 - F.exp(-F.pow(F.col("spike_score") / threshold, 2) * F.log(F.lit(2.0)))
    )
    return out.select(
        "*",
        score.alias("score"),
        (F.col("bad_geometry") | (F.col("spike_score") >= threshold)).alias("is_outlier"),
    )
