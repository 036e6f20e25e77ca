"""Comovement, range groups, settling times, reports as known and shared symbols against plain loops. All rows are made up for the tests."""

import calendar
import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from pricelake.operators import comovement, returns, versions
from pricelake.operators.stats import trailing_price_stats, years_before
from pricelake.plans import prices as price_plans
from pricelake.specs import MASTER_NAMES, MASTER_SCHEMA, PRICE_SCHEMA, PRICE_STAGED_NAMES, PRICE_STAGED_SCHEMA

at = dt.datetime


def history(spark, bars):
    """bars: (permaticker, date, adjusted close)."""
    return spark.createDataFrame([(k, d, 1.0, 1.0, 1.0, 1.0, 1.0, p, 1.0, None) for k, d, p in bars], PRICE_SCHEMA).repartition(3)


def master_rows(*rows):
    return [tuple(({"table": "SEP", "isdelisted": "N"} | r).get(n) for n in MASTER_NAMES) for r in rows]


def staged(spark, *rows):
    blank = dict.fromkeys(PRICE_STAGED_NAMES, "1")
    return spark.createDataFrame([tuple((blank | r)[n] for n in PRICE_STAGED_NAMES) for r in rows], PRICE_STAGED_SCHEMA).repartition(3)


@pytest.mark.parametrize("block", [3, 512])
def test_closest_movers_equal_a_loop_over_pairs(spark, block):
    rng = random.Random(1)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    market = [rng.gauss(0, 0.02) for _ in days]
    series = {}
    for k in range(1, 12):
        price, series[k] = 10.0 * k, {}
        for d, m in zip(days, market):
            price *= 1 + m * (k % 3) + rng.gauss(0, 0.01)
            if rng.random() < 0.9:
                series[k][d] = price
    series[12] = {d: 5.0 for d in days}  # never moves
    series[13] = {d: p * 4 for d, p in series[2].items()}  # moves exactly like 2
    series[14] = {days[0]: 1.0}
    moves = {k: {d: s[d] / s[e] - 1 for e, d in zip(sorted(s), sorted(s)[1:])} for k, s in series.items()}
    want = {}
    for a in moves:
        found = []
        for b in moves:
            both = sorted(moves[a].keys() & moves[b].keys())
            x, y = [moves[a][d] for d in both], [moves[b][d] for d in both]
            if a != b and len(both) >= 25 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-np.corrcoef(x, y)[0, 1].round(12), b, len(both)))
        want |= {(a, i): f for i, f in enumerate(sorted(found)[:4], 1)}
    bars = [(k, d, p) for k, s in series.items() for d, p in s.items()] + [(1, dt.date(2024, 3, 1), None), (1, dt.date(2024, 3, 2), float("nan"))]
    rows = comovement.closest_movers(history(spark, bars), peers=4, least=25, block=block).collect()
    assert {(r.permaticker, r.position): (r.peer, r.common_dates) for r in rows} == {k: (b, n) for k, (_, b, n) in want.items()}
    assert all(r.correlation == pytest.approx(-want[r.permaticker, r.position][0], abs=1e-9) for r in rows)
    sides = {(r.permaticker, r.peer): r.correlation for r in rows}
    assert all(sides.get((b, a), c) == c for (a, b), c in sides.items())


def test_no_movers_without_prices(spark):
    assert comovement.closest_movers(history(spark, [(1, dt.date(2024, 1, 1), None)])).count() == 0


def test_range_groups_equal_a_loop_over_months(spark):
    rng = random.Random(2)
    first = dt.date(2022, 12, 1)
    bars = {(k, first + dt.timedelta(days=i)): float(rng.randint(1, 60)) for k in range(7) for i in range(0, 860) if rng.random() < (0.5 if k else 0.02)}
    # The year up to 28 February 2025 begins on 28 February 2024, a day before that month's end.
    bars |= {(1, dt.date(2024, 2, 28)): 500.0, (2, dt.date(2024, 2, 29)): 0.5, (3, dt.date(2024, 2, 27)): 900.0}
    newest = {}
    for (k, d), p in sorted(bars.items()):
        newest[k, d.year, d.month] = p
    placed = defaultdict(list)
    for (k, y, m), price in newest.items():
        end = dt.date(y, m, calendar.monthrange(y, m)[1])
        year = [p for (j, d), p in bars.items() if j == k and years_before(end) <= d <= end]
        later = newest.get((k, y + m // 12, m % 12 + 1))
        if max(year) > min(year):
            placed[dt.date(y, m, 1)].append(((price - min(year)) / (max(year) - min(year)), k, later and later / price - 1))
    want = {}
    for month, rows in placed.items():
        for g, members in enumerate(np.array_split(np.array(sorted(rows), dtype=object), 5), 1):
            if len(members):
                after = [r for *_, r in members if r is not None]
                want[month, g] = (len(members), np.mean([p for p, *_ in members]), len(after), np.mean(after) if after else None)
    found = {(r.month, r.range_group): r[2:] for r in returns.year_range_backtest(history(spark, [(k, d, p) for (k, d), p in bars.items()])).collect()}
    assert found.keys() == want.keys()
    for key, row in found.items():
        assert row == pytest.approx(want[key]), key


def test_a_bar_settles_with_the_last_change_of_its_close(spark):
    day = dt.date(2024, 1, 5)
    closes = {1: [1.0], 2: [1.0, 2.0, 1.0, 1.0], 3: [None, None, 3.0], 4: [3.0, None, None], 5: [2.0, 2.0]}
    rows = [(k, day, None, None, None, c, None, float(i), None, at(2024, 1, 4 + i, 23)) for k, states in closes.items() for i, c in enumerate(states)]
    found = versions.price_settling_times(versions.price_bar_versions(spark.createDataFrame(rows, PRICE_SCHEMA).repartition(3)))
    assert [tuple(r) for r in found.orderBy("days").collect()] == [(-1, 2, 0.4), (0, 1, 0.6), (1, 2, 1.0)]


def test_reports_as_known_equal_a_load_and_report_for_each_version(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    prices, masters = read("stg_prices"), read("master_versions")
    found = versions.reports_as_known(price_plans.deliveries_by_symbol(prices), masters).cache()
    times = sorted(r[0] for r in masters.select("published").distinct().collect())
    for published in (times[0], times[len(times) // 2], times[-1]):
        master = masters.where(masters.published == published).drop("published")
        deliveries = price_plans.load_ready_deliveries(price_plans.classify_staged_prices(prices, master))
        known = price_plans.latest_per_key(deliveries.where(deliveries.lastupdated <= published))
        want = {r.permaticker: tuple(r) for r in trailing_price_stats(known, master, published.date()).collect()}
        got = {r.permaticker: tuple(r)[1:] for r in found.where(found.published == published).collect()}
        assert want and got.keys() == want.keys()
        for key, row in got.items():
            assert row == pytest.approx(want[key]), key


def test_later_deliveries_do_not_change_an_earlier_report(spark):
    rows = [{"ticker": "AB ", "date": "2024-01-05", "closeadj": "2", "lastupdated": "2024-01-06"}, {"ticker": "AB", "date": "2024-01-08", "closeadj": "4", "lastupdated": "2024-01-09"},
            {"ticker": "ab", "date": "2024-01-05", "closeadj": "9", "lastupdated": "2024-02-01"}, {"ticker": "ab", "date": "2024-01-09", "lastupdated": ""}, {"ticker": None, "date": "2024-01-05"}]
    schema = "published timestamp_ntz, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MASTER_SCHEMA)
    masters = spark.createDataFrame([(t, *row) for t in (at(2024, 1, 10), at(2024, 2, 2)) for row in master_rows({"permaticker": 1, "ticker": "AB"}, {"permaticker": 2, "ticker": None})], schema)
    found = versions.reports_as_known(price_plans.deliveries_by_symbol(staged(spark, *rows)), masters).orderBy("published").collect()
    assert [(r.published, r.permaticker, r.close_price_adjusted, r.avg_price, r.price_count) for r in found] == [(at(2024, 1, 10), 1, 4.0, 3.0, 2), (at(2024, 2, 2), 1, 4.0, 6.5, 2)]


def test_shared_symbols_keep_bars_of_the_security_that_traded(spark, scratch):
    day = lambda n: dt.date(2024, 1, n)
    listed = lambda k, ticker, first, last, gone: {"permaticker": k, "ticker": ticker, "firstpricedate": day(first), "lastpricedate": day(last), "isdelisted": gone}
    rows = master_rows(listed(1, "AB", 2, 4, "Y"), listed(2, "ab ", 7, 8, "N"), listed(3, "C", 5, 5, "Y"), {"permaticker": 4}, {"permaticker": 5})
    spark.createDataFrame(rows, MASTER_SCHEMA).write.parquet(f"{scratch}/master")
    history(spark, [(k, day(n), 1.0) for k in range(1, 6) for n in range(1, 11)]).write.parquet(f"{scratch}/history")
    bars, master = spark.read.schema(PRICE_SCHEMA).parquet(f"{scratch}/history"), spark.read.parquet(f"{scratch}/master")
    kept, removed = price_plans.repair_reused_symbols(bars, master, f"{scratch}/repaired")
    dates = defaultdict(list)
    for r in kept.orderBy("date").collect():
        dates[r.permaticker].append(r.date.day)
    every = list(range(1, 11))
    assert dates == {1: [2, 3, 4], 2: [7, 8, 9, 10], 3: every, 4: every, 5: every}
    assert removed.count() == 13
    again, nothing = price_plans.repair_reused_symbols(kept, master, f"{scratch}/repaired")
    assert again.count() == kept.count() and nothing.count() == 0
