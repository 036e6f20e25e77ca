"""Master and bar versions, falls, sector returns and symbol evidence against plain loops. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from pricelake.operators import matching, returns, versions
from pricelake.plans import prices as price_plans
from pricelake.specs import MASTER_NAMES, MASTER_SCHEMA, PRICE_SCHEMA, PRICE_STAGED_SCHEMA

START = dt.date(2023, 12, 28)


def day(n):
    return START + dt.timedelta(days=n)


def history(spark, bars):
    """bars: (permaticker, date, adjusted close)."""
    return spark.createDataFrame([(k, d, 1.0, 1.0, 1.0, 1.0, 1.0, p, 1.0, None) for k, d, p in bars], PRICE_SCHEMA).repartition(3)


def master_rows(spark, *rows):
    return spark.createDataFrame([tuple(r.get(n) for n in MASTER_NAMES) for r in rows], MASTER_SCHEMA)


def test_every_master_version_can_be_rebuilt(spark):
    rng = random.Random(3)
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(days=5 * i) for i in range(12)]
    states = [(t, k, rng.choice(["A", "a", None])) for t in times for k in range(6) if rng.random() < 0.8]
    base = dict.fromkeys(MASTER_NAMES)
    rows = [(t, *(base | {"permaticker": k, "ticker": "T", "sector": s}).values()) for t, k, s in states]
    table = spark.createDataFrame(rows, "published timestamp_ntz, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MASTER_SCHEMA)).repartition(3)
    found = versions.master_history_versions(table).collect()
    for t in times:
        held = sorted((r.permaticker, str(r.sector)) for r in found if r.valid_from <= t and (r.valid_to is None or r.valid_to > t))
        assert held == sorted((k, str(s)) for at, k, s in states if at == t)
    by_key = defaultdict(dict)
    for t, k, s in states:
        by_key[k][t] = s
    runs = sum(i == 0 or times[i - 1] not in held or held[times[i - 1]] != held[t] for held in by_key.values() for i, t in enumerate(times) if t in held)
    assert len(found) == runs


def test_one_bar_version_holds_at_any_moment(spark):
    at = lambda h: dt.datetime(2024, 1, 5, h)
    typed = [(1, day(0), 1.0, 1.0, 1.0, c, None, 1.0, 1.0, t) for c, t in ((1.0, at(1)), (1.0, at(1)), (2.0, at(1)), (2.0, at(4)), (3.0, at(9)), (9.0, None))]
    typed += [(2, day(0), *[None] * 7, None), (1, day(1), *[None] * 7, at(2))]
    rows = versions.price_bar_versions(spark.createDataFrame(typed, PRICE_SCHEMA).repartition(3)).collect()
    assert sorted((r.permaticker, r.date, r.known_from, r.known_to, r.close_price) for r in rows if r.date == day(0)) == [
        (1, day(0), at(1), at(4), 2.0), (1, day(0), at(4), at(9), 2.0), (1, day(0), at(9), None, 3.0)]
    assert [(r.known_from, r.known_to) for r in rows if r.date == day(1)] == [(at(2), None)]


def plain_drawdown(series):
    best, high = (0.0, None, None, None), (0.0, None)
    for i, (d, p) in enumerate(series):
        if p >= high[0]:
            high = (p, d)
        fall = 1 - p / high[0]
        if fall > best[0]:
            best = (fall, high[1], d, next((e for e, q in series[i + 1 :] if q >= high[0]), None))
    return best


def test_drawdowns_equal_a_plain_loop(spark):
    rng = random.Random(7)
    bars = [(k, day(i), float(rng.choice([1, 2, 3, 4, 5]))) for k in range(40) for i in range(rng.randrange(1, 25))]
    bars += [(100, day(i), float(p)) for i, p in enumerate([5, 5, 4, 5, 4, 5])] + [(101, day(i), float(i + 1)) for i in range(5)]
    odd = [(0, day(90), None), (0, day(91), float("nan")), (0, day(92), float("inf")), (0, day(93), -1.0), (0, day(94), 0.0), (102, day(0), None)]
    found = {r[0]: tuple(r)[1:] for r in returns.max_drawdowns(history(spark, bars + odd)).collect()}
    series = defaultdict(list)
    for k, d, p in bars:
        series[k].append((d, p))
    assert found == {k: plain_drawdown(s) for k, s in series.items()}
    assert found[100] == (pytest.approx(0.2), day(1), day(2), day(3)) and found[101] == (0.0, None, None, None)


def test_month_without_price_gives_no_return(spark):
    d = dt.date
    bars = [(1, d(2024, 1, 30), 9.0), (1, d(2024, 1, 31), 10.0), (1, d(2024, 2, 1), 11.0), (1, d(2024, 4, 1), 20.0), (1, d(2024, 5, 2), 10.0),
            (2, d(2023, 12, 29), 4.0), (2, d(2024, 1, 2), 5.0), (2, d(2024, 2, 2), 4.0), (2, d(2024, 2, 3), None), (3, d(2024, 1, 2), 1.0), (3, d(2024, 2, 2), 3.0), (4, d(2024, 1, 2), 1.0), (4, d(2024, 2, 2), 2.0)]
    master = master_rows(spark, {"permaticker": 1, "sector": "S"}, {"permaticker": 2, "sector": "S"}, {"permaticker": 3, "sector": None})
    found = {(r[0], r[1]): tuple(r)[2:] for r in returns.sector_monthly_returns(history(spark, bars), master).collect()}
    near = lambda *x: tuple(pytest.approx(v) for v in x)
    assert found == {(d(2024, 1, 1), "S"): near(1, 0.25, 0.25, 0.25), (d(2024, 2, 1), "S"): near(2, -0.05, -0.2, 0.1),
                     (d(2024, 2, 1), None): near(1, 2, 2, 2), (d(2024, 5, 1), "S"): near(1, -0.5, -0.5, -0.5)}


def staged(spark, *rows):
    return spark.createDataFrame([tuple(map(str, r)) if None not in r else r for r in rows], PRICE_STAGED_SCHEMA)


def bar(ticker, date, o, close, updated="2024-02-01", volume="100"):
    return (ticker, date, o, "9", "1", close, volume, close, close, updated)


def test_renamed_security_is_found_by_its_bars(spark):
    stored = [(k, day(i), float(i), 9.0, 1.0, c, v, c, c, None) for k, c, v in ((1, 5.0, 100.0), (2, 6.0, None)) for i in range(4)] + [(3, day(0), 0.0, 9.0, 1.0, 5.0, 100.0, 1.0, 1.0, None)]
    rows = [bar("old ", str(day(i)), str(i), "5") for i in range(3)] + [bar("OLD", str(day(1)), "1", "5"), bar("OLD", str(day(3)), "3", "7"), bar("OLD", str(day(8)), "3", "5")]
    rows += [bar("NOT", str(day(0)), "0", "6", volume=""), bar("BAD", str(day(0)), "N/A", "5"), bar("BAD", "", "0", "5"), bar(None, str(day(0)), "0", "5")]
    found = matching.identify_unmatched_symbols(staged(spark, *rows), spark.createDataFrame(stored, PRICE_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("OLD", 1, 3, 4, day(0), day(2)), ("OLD", 3, 1, 1, day(0), day(0))]


def test_bars_under_a_former_symbol_reach_their_security(spark, scratch):
    master = master_rows(spark, {"permaticker": 1, "ticker": "NEW"}, {"permaticker": 2, "ticker": "TAKEN"})
    spans = spark.createDataFrame([(1, "old", day(0), day(5)), (1, "OLD", day(3), day(9)), (2, "OLD", day(9), None), (7, "OLD", day(0), None), (1, "TAKEN", day(0), None)],
                                  "permaticker long, ticker string, start_date date, end_date date")
    rows = [bar("OLD ", str(day(4)), "1", "1"), bar("NEW", str(day(4)), "2", "2", "2024-03-01"), bar("Old", str(day(9)), "3", "3"), bar("TAKEN", str(day(1)), "4", "4"),
            bar("OLD", "", "5", "5"), bar("GONE", str(day(1)), "6", "6"), bar("OLD", str(day(5)), "N/A", "7"), bar(None, str(day(1)), "8", "8")]
    load = price_plans.load_prices(staged(spark, *rows), master, scratch, spans)
    assert sorted((r.permaticker, r.date, r.open_price) for r in load.history.collect()) == [(1, day(4), 2.0), (1, day(9), 3.0), (2, day(1), 4.0), (2, day(9), 3.0)]
    assert [(r.permaticker, r.failed_fields) for r in load.quarantine.collect()] == [(1, "open")]
    assert sorted(r.open for r in load.unmatched.collect()) == ["5", "6", "8"]
    plain = price_plans.load_prices(staged(spark, *rows), master, scratch, spans.where("permaticker < 0"))
    assert {(r.permaticker, r.date) for r in plain.history.collect()} == {(1, day(4)), (2, day(1))}
