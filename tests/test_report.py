import datetime as dt

import pandas as pd
import pytest

from pricelake.operators import stats
from pricelake.specs import MASTER_SCHEMA, PRICE_SCHEMA, SHORT_HISTORY_WARNING
from pricelake.sql_routines import register_price_stats_routine

AS_OF = "2023-05-30"


def master_rows(spark, keys):
    rows = []
    for k in keys:
        values = {f.name: None for f in MASTER_SCHEMA}
        values.update(permaticker=k, ticker=f"T{k}", name=f"Security {k}")
        rows.append(tuple(values[f.name] for f in MASTER_SCHEMA))
    return spark.createDataFrame(rows, MASTER_SCHEMA)


def price_rows(spark, points):
    """points: (permaticker, date, adjusted close)."""
    rows = [(k, d, None, None, None, None, None, p, None, None) for k, d, p in points]
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def consecutive(key, n, end):
    return [(key, end - dt.timedelta(days=n - 1 - i), float(i + 1)) for i in range(n)]


@pytest.fixture(scope="module")
def report_inputs(spark):
    d = dt.date
    points = [
        (1, d(2022, 5, 29), 999.0), (1, d(2022, 5, 30), 10.0), (1, d(2022, 12, 1), 40.0),
        (1, d(2023, 5, 30), 25.0), (1, d(2023, 5, 31), 999.0),
        (2, d(2023, 1, 3), 4.0), (2, d(2023, 1, 4), 8.0), (2, d(2023, 1, 5), None),
        (3, d(2023, 2, 1), None),
        (6, d(2021, 1, 4), 5.0),
        (8, d(2023, 5, 30), 5.0),
    ]
    points += consecutive(4, 249, d(2023, 5, 30)) + consecutive(5, 250, d(2023, 5, 30))
    return price_rows(spark, points), master_rows(spark, [1, 2, 3, 4, 5, 6, 7])


EXPECTED = {
    1: (25.0, 25.0, 10.0, 40.0, 3, SHORT_HISTORY_WARNING),
    2: (None, 6.0, 4.0, 8.0, 3, SHORT_HISTORY_WARNING),
    3: (None, None, None, None, 1, SHORT_HISTORY_WARNING),
    4: (249.0, 125.0, 1.0, 249.0, 249, SHORT_HISTORY_WARNING),
    5: (250.0, 125.5, 1.0, 250.0, 250, ""),
}


def as_dict(df):
    return {
        r.permaticker: (r.close_price_adjusted, r.avg_price, r.min_price, r.max_price, r.price_count, r.Comment)
        for r in df.collect()
    }


def test_report_cases(report_inputs):
    history, master = report_inputs
    report = stats.trailing_price_stats(history, master, AS_OF)
    assert report.columns == list(stats.REPORT_COLUMNS)
    assert as_dict(report) == EXPECTED


def test_sql_routine_matches(spark, report_inputs):
    history, master = report_inputs
    history.createOrReplaceTempView("case_history")
    master.createOrReplaceTempView("case_master")
    name = register_price_stats_routine(spark, "case_history", "case_master", name="case_price_stats")
    first = spark.sql(f"SELECT * FROM {name}(DATE '{AS_OF}')")
    again = spark.sql(f"SELECT * FROM {name}(DATE '{AS_OF}')")
    assert as_dict(first) == EXPECTED == as_dict(again)


def test_window_form_agrees_with_aggregate(report_inputs):
    history, master = report_inputs
    per_row = stats.period_stats_per_row(history, AS_OF)
    newest = per_row.where("rn = 1").select(
        "permaticker", "close_price_adjusted", "avg_price", "min_price", "max_price", "price_count"
    )
    got = {r[0]: tuple(r[1:]) for r in newest.collect()}
    want = {k: v[:5] for k, v in EXPECTED.items()}
    want[8] = (5.0, 5.0, 5.0, 5.0, 1)
    assert got == want


def test_report_plan_pushes_dates_and_has_no_window(spark, sf001):
    history = spark.read.parquet(f"{sf001}/price_history.parquet")
    master = spark.read.parquet(f"{sf001}/security_master.parquet")
    plan = stats.trailing_price_stats(history, master, "2024-12-31")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2023-12-31)" in plan
    assert "partial_max_by" in plan or "partial_max_by" in plan.replace(" ", "")


def test_month_ends_equal_reports_per_date(spark, sf001):
    history = spark.read.parquet(f"{sf001}/price_history.parquet")
    master = spark.read.parquet(f"{sf001}/security_master.parquet")
    got = stats.trailing_stats_month_ends(history, master, "2023-11", "2024-03").toPandas()
    for as_of in stats.month_ends("2023-11", "2024-03"):
        want = stats.trailing_price_stats(history, master, as_of).toPandas().set_index("permaticker").sort_index()
        part = got[got.as_of == as_of].drop(columns="as_of").set_index("permaticker").sort_index()
        pd.testing.assert_frame_equal(part, want, check_dtype=False, rtol=1e-9)


def test_running_year_stats_brute_force(spark):
    d = dt.date
    points = [(1, d(2023, 2, 28), 1.0), (1, d(2023, 3, 1), 2.0), (1, d(2024, 2, 28), None),
              (1, d(2024, 2, 29), 4.0), (1, d(2025, 2, 28), 8.0), (2, d(2024, 1, 1), 3.0)]
    got = {(r.permaticker, r.date): (r.price_count, r.avg_price, r.min_price, r.max_price)
           for r in stats.running_year_stats(price_rows(spark, points)).collect()}
    for k, day, _ in points:
        start = stats.years_before(day)
        window = [p for kk, dd, p in points if kk == k and start <= dd <= day]
        vals = [p for p in window if p is not None]
        want = (len(window), sum(vals) / len(vals) if vals else None, min(vals, default=None), max(vals, default=None))
        assert got[(k, day)] == want, (k, day)


def test_latest_price_keeps_null(spark):
    d = dt.date
    history = price_rows(spark, [(1, d(2024, 1, 2), 5.0), (1, d(2024, 1, 3), None), (1, d(2024, 1, 4), 7.0)])
    row = stats.latest_price_per_security(history, "2024-01-03").collect()[0]
    assert (row.permaticker, row.date, row.close_price_adjusted) == (1, d(2024, 1, 3), None)


def test_price_history_gaps_brute_force(spark):
    from pricelake.operators.quality import price_history_gaps

    d = dt.date
    points = [(1, d(2024, 1, 2), 1.0), (1, d(2024, 1, 5), 1.0), (2, d(2024, 1, 2), 1.0), (2, d(2024, 1, 3), 1.0),
              (2, d(2024, 1, 4), 1.0), (2, d(2024, 1, 5), 1.0), (3, d(2024, 1, 4), 1.0)]
    got = {(r.permaticker, r.date) for r in price_history_gaps(price_rows(spark, points)).collect()}
    calendar = {p[1] for p in points}
    want = set()
    for k in {p[0] for p in points}:
        dates = {p[1] for p in points if p[0] == k}
        want |= {(k, c) for c in calendar if min(dates) <= c <= max(dates) and c not in dates}
    assert got == want == {(1, d(2024, 1, 3)), (1, d(2024, 1, 4))}
