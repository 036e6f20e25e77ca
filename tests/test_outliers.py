import datetime as dt
import math
import random

from pricelake.operators.outliers import price_outlier_scores, price_returns
from pricelake.specs import PRICE_SCHEMA


def test_injected_bad_prints_are_found(spark):
    """Held-out check: a made-up random walk with bad prints planted at known dates."""
    rng = random.Random(7)
    rows, planted = [], set()
    for key in (1, 2, 3):
        price = 50.0
        day = dt.date(2020, 1, 1)
        for i in range(600):
            day += dt.timedelta(days=1)
            price *= math.exp(rng.gauss(0, 0.01))
            shown = price
            if i > 30 and i % 97 == 0:
                shown = price * (1.4 if i % 2 else 0.6)
                planted.add((key, day))
            rows.append((key, day, shown, shown * 1.01, shown * 0.99, shown, 1000.0, shown, shown, None))
    scores = price_outlier_scores(price_returns(spark.createDataFrame(rows, PRICE_SCHEMA))).collect()
    flagged = {(r.permaticker, r.date) for r in scores if r.is_outlier}
    assert planted <= flagged
    assert len(flagged - planted) <= 0.01 * len(rows)
    assert all(0.0 <= r.score <= 1.0 for r in scores)


def test_short_and_flat_histories_are_judged_by_the_common_spread(spark):
    """Made-up bars: one security moves about 1 % a day, one never but for a bad print, one has three bars."""
    rng, day = random.Random(5), lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    bar = lambda key, i, price: (key, day(i), price, price, price, price, 1.0, price, price, None)
    rows = [bar(1, i, 50 * math.exp(rng.gauss(0, 0.01))) for i in range(300)]
    rows += [bar(2, i, 30.0 if i == 50 else 20.0) for i in range(100)]
    rows += [bar(3, 0, 10.0), bar(3, 1, 15.0), bar(3, 2, 10.0), bar(4, 0, 10.0), bar(5, 0, None)]
    scores = price_outlier_scores(price_returns(spark.createDataFrame(rows, PRICE_SCHEMA))).collect()
    assert len(scores) == len(rows)
    assert {(r.permaticker, r.date) for r in scores if r.is_outlier and r.permaticker > 1} == {(2, day(50)), (3, day(1))}
