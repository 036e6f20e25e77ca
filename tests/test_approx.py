import pandas as pd
from pyspark.sql import functions as F

from pricelake.operators import approx
from pricelake.operators.stats import period_bounds


def test_distinct_symbols_within_five_percent(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/stg_prices.parquet")
    est = approx.approx_distinct_symbols_per_day(staged).toPandas()
    from pricelake.functions import parse_date, symbol_key

    exact = (
        staged.select(parse_date("date").alias("date"), symbol_key("ticker").alias("s"))
        .where("date IS NOT NULL").groupBy("date").agg(F.count_distinct("s")).toPandas()
    )
    exact.columns = ["date", "exact"]
    both = est.merge(exact, on="date", how="outer")
    assert len(both) == len(est) == len(exact)
    within = (both.symbols - both.exact).abs() <= 0.05 * both.exact
    assert within.mean() >= 0.95


def test_median_rank_within_one_percent(spark, sf001):
    history = spark.read.parquet(f"{sf001}/price_history.parquet")
    got = approx.approx_period_median_price(history, "2024-12-31").toPandas()
    start, end = period_bounds("2024-12-31")
    rows = history.where(f"date BETWEEN '{start}' AND '{end}' AND close_price_adjusted IS NOT NULL").toPandas()
    for r in got.itertuples():
        values = sorted(rows[rows.permaticker == r.permaticker].close_price_adjusted)
        assert r.n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_price]
        tolerance = max(1, 0.01 * r.n)
        assert any(abs(k - r.n / 2) <= tolerance for k in ranks)


def test_heavy_symbols_bounds(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/stg_prices.parquet")
    got = {r.ticker: r.rows for r in approx.heavy_symbols(staged).collect()}
    pdf = staged.select("ticker").toPandas()
    keys = pdf.ticker.str.rstrip(" ").str.upper()
    exact = keys.value_counts(dropna=False)
    n = len(pdf)
    for sym, count in exact.items():
        sym = None if pd.isna(sym) else sym
        if count > 0.01 * n:
            assert sym in got
        if count < 0.005 * n:
            assert sym not in got
        if sym in got:
            assert abs(got[sym] - count) <= 0.001 * n
