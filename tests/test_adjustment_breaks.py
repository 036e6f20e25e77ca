import datetime as dt
from collections import Counter

from pricelake.operators.quality import PRICE_DECIMALS, adjustment_breaks
from pricelake.specs import PRICE_SCHEMA


def bars(spark, points):
    """points: (permaticker, date, close, adjusted close, unadjusted close)."""
    rows = [(k, d, None, None, None, c, None, a, u, None) for k, d, c, a, u in points]
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def brute_force(points, decimals=PRICE_DECIMALS):
    """Pair each date with the previous date that has the factor, by plain loops.

    Each factor a / c carries the rounding bound h * (1 + |f|) / (|c| - h).
    """
    h = 0.5 * 10.0 ** -decimals
    want = set()
    for kind, pos in (("dividend", 3), ("split", 4)):
        per_date = {}
        for p in points:
            k, d, c = p[0], p[1], p[2]
            if k is None or d is None or c is None or abs(c) <= h or p[pos] is None:
                continue
            f = p[pos] / c
            per_date.setdefault((k, d), []).append((f, h * (1 + abs(f)) / (abs(c) - h)))
        for k in {key for key, _ in per_date}:
            dates = sorted(d for kk, d in per_date if kk == k)
            for prev, cur in zip(dates, dates[1:]):
                a, b = per_date[(k, prev)], per_date[(k, cur)]
                shown = (min(f for f, _ in a), max(f for f, _ in a), min(f for f, _ in b), max(f for f, _ in b))
                if kind == "dividend" and any(fb + eb < fa - ea for fa, ea in a for fb, eb in b):
                    want.add((k, "dividend_factor_fell", prev, cur, *shown))
                both = a + b
                if kind == "split" and any(fx - ex > fy + ey for fx, ex in both for fy, ey in both):
                    want.add((k, "split_factor_changed", prev, cur, *shown))
    return want


def test_adjustment_breaks_brute_force(spark):
    d = dt.date
    points = [
        # a clean history: dividend factor rising to 1, no split
        (1, d(2024, 1, 2), 10.0, 9.0, 10.0), (1, d(2024, 1, 3), 10.0, 9.5, 10.0), (1, d(2024, 1, 4), 10.0, 10.0, 10.0),
        # a dividend factor that falls, then a 2-for-1 split between 5 and 8 January
        (2, d(2024, 1, 2), 20.0, 20.0, 40.0), (2, d(2024, 1, 5), 20.0, 18.0, 40.0), (2, d(2024, 1, 8), 20.0, 18.0, 20.0),
        # repeated keys disagreeing with each other, a zero close and a NULL adjusted close
        (3, d(2024, 1, 2), 10.0, 10.0, 10.0), (3, d(2024, 1, 2), 10.0, 10.0, 10.0), (3, d(2024, 1, 3), 10.0, 9.0, 10.0),
        (3, d(2024, 1, 3), 10.0, 10.0, 10.0), (3, d(2024, 1, 4), 0.0, 5.0, 5.0), (3, d(2024, 1, 5), 10.0, None, 10.0),
        (3, d(2024, 1, 8), 10.0, 10.0, 10.0),
        # NULL key and NULL date rows are left out
        (None, d(2024, 1, 2), 1.0, 0.5, 1.0), (4, None, 1.0, 0.5, 1.0), (4, d(2024, 1, 2), 1.0, 1.0, 1.0),
        # prices rounded to 4 decimals: factors that differ only by rounding are not breaks
        (5, d(2016, 1, 4), 32.0246, 32.0246, 96.0739), (5, d(2016, 1, 5), 31.6267, 31.6266, 94.8801),
        # a small fall far beyond rounding, and a close within rounding of zero that carries no factor
        (6, d(2024, 1, 2), 100.0, 99.0, 100.0), (6, d(2024, 1, 3), 100.0, 98.99, 100.0),
        (6, d(2024, 1, 4), 0.00004, 1.0, 1.0), (6, d(2024, 1, 5), 100.0, 99.0, 100.0),
    ]
    got = {tuple(r) for r in adjustment_breaks(bars(spark, points)).collect()}
    want = brute_force(points)
    assert got == want
    assert {(r[0], r[1], r[3]) for r in want} == {
        (2, "dividend_factor_fell", d(2024, 1, 5)),
        (2, "split_factor_changed", d(2024, 1, 8)),
        (3, "dividend_factor_fell", d(2024, 1, 3)),
        (6, "dividend_factor_fell", d(2024, 1, 3)),
    }


def test_adjustment_breaks_reduces_before_shuffling(spark):
    points = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0, 9.0 + i / 10, 10.0) for k in range(4) for i in range(5)]
    plan = adjustment_breaks(bars(spark, points))._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "partial_min" in plan[first_exchange:], plan
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_bar_consistency_violations_brute_force(spark):
    from pricelake.operators.quality import bar_consistency_violations

    d = dt.date
    rows = [
        (1, d(2024, 1, 2), 10.0, 11.0, 9.0, 10.5, 100.0, 10.5, 10.5, None),  # a valid bar
        (1, d(2024, 1, 3), 12.0, 11.0, 9.0, 8.0, -1.0, 8.0, 8.0, None),  # open above high, close below low, negative volume
        (2, d(2024, 1, 2), 0.0, 1.0, 2.0, 1.5, 5.0, 1.5, 1.5, None),  # zero open, low above high, open and close below low
        (2, d(2024, 1, 3), None, None, None, None, None, None, None, None),  # all NULL: no rule broken
        (2, d(2024, 1, 3), 1.0, None, 1.0, 1.0, None, -1.0, 1.0, None),  # repeated key, negative adjusted close
        (None, None, 5.0, 4.0, 3.0, 3.5, 1.0, 3.5, 3.5, None),  # NULL key still checked
    ]
    got = Counter(tuple(r) for r in bar_consistency_violations(spark.createDataFrame(rows, PRICE_SCHEMA)).collect())

    def broken(r):
        _, _, o, h, lo, c, v, a, u, _ = r
        gt = lambda x, y: x is not None and y is not None and x > y
        out = []
        if any(x is not None and x <= 0 for x in (o, h, lo, c, a, u)):
            out.append("non_positive_price")
        if gt(lo, h):
            out.append("low_above_high")
        if gt(lo, o) or gt(o, h):
            out.append("open_outside_range")
        if gt(lo, c) or gt(c, h):
            out.append("close_outside_range")
        if v is not None and v < 0:
            out.append("negative_volume")
        return [(r[0], r[1], rule) for rule in out]

    want = Counter(x for r in rows for x in broken(r))
    assert got == want
    assert sum(want.values()) == 9


def test_repeated_bar_runs_brute_force(spark):
    from pricelake.operators.quality import repeated_bar_runs

    d = dt.date

    def bar(k, day, c, v=100.0, o=1.0):
        return (k, d(2024, 1, day), o, 5.0, 0.5, c, v, c, c, None)

    rows = [
        bar(1, 2, 2.0), bar(1, 3, 2.0), bar(1, 4, 2.0), bar(1, 5, 3.0), bar(1, 8, 3.0),  # runs 2-4 and 5-8
        bar(1, 8, 3.0),  # an exact copy counts once
        bar(2, 2, 2.0), bar(2, 3, 2.0, v=101.0), bar(2, 4, 2.0),  # volume differs: no run
        bar(3, 2, 4.0), bar(3, 2, 4.0, o=2.0), bar(3, 3, 4.0, o=2.0),  # two bars on one date, the second repeated
        bar(4, 2, None), bar(4, 3, None),  # no close: not compared
        bar(None, 2, 1.0), bar(None, 3, 1.0),  # NULL key left out
    ]
    got = {tuple(r) for r in repeated_bar_runs(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()}

    want = set()
    usable = sorted({r[:7] for r in rows if r[0] is not None and r[1] is not None and r[5] is not None})
    for k in {r[0] for r in usable}:
        seq = [r for r in usable if r[0] == k]
        run = [seq[0]]
        for prev, cur in zip(seq, seq[1:]):
            if cur[2:] == prev[2:]:
                run.append(cur)
            else:
                if len(run) > 1:
                    want.add((k, run[0][1], run[-1][1], len(run), run[0][5]))
                run = [cur]
        if len(run) > 1:
            want.add((k, run[0][1], run[-1][1], len(run), run[0][5]))
    assert got == want == {
        (1, d(2024, 1, 2), d(2024, 1, 4), 3, 2.0),
        (1, d(2024, 1, 5), d(2024, 1, 8), 2, 3.0),
        (3, d(2024, 1, 2), d(2024, 1, 3), 2, 4.0),
    }
