import datetime as dt
from collections import Counter

from pricelake.plans import daily
from pricelake.specs import PRICE_NAMES, PRICE_SCHEMA, PRICE_STAGED_NAMES
from tests.test_feeds import files_df, price_csv
from tests.test_loads import typed_master

# Made-up deliveries for these tests.
A, B, C, BROKEN = "in/1/PRICES.csv", "in/2/PRICES.csv", "in/3/PRICES.csv", "in/4/PRICES.csv"


def bar(ticker, date, close, delivered):
    return [ticker, date, "1", "2", "0.5", str(close), "100", str(close), str(close), delivered]


DELIVERED = {
    A: [bar("AAA", "2024-01-02", 10, "2024-01-03"), bar("AAA", "2023-12-29", 9, "2024-01-03")],
    # Corrects a bar of A and of the stored history, and alone holds one of 2022, sent twice.
    B: [bar("AAA", "2024-01-02", 11, "2024-01-04"), bar("AAA", "2021-03-01", 5, "2024-01-04"),
        bar("AAA", "2022-05-02", 7, ""), bar("aaa ", "2022-05-02", 8, "2024-01-04"), bar("ZZZ", "2022-05-02", 8, "")],
    C: [bar("AAA", "2024-01-02", 12, "2024-01-02")],
}


def content(spark, *paths):
    files = [(p, price_csv(PRICE_STAGED_NAMES, DELIVERED[p]).encode()) for p in paths]
    return files_df(spark, files + [(BROKEN, b"ticker,ticker\n1,2\n")])


def stored_history(spark):
    old = [(1, dt.date(2021, 3, 1)) + (4.0,) * 7 + (None,), (1, dt.date(2020, 3, 2)) + (3.0,) * 7 + (None,), (9, dt.date(2021, 3, 1)) + (None,) * 8]
    return spark.createDataFrame(old, PRICE_SCHEMA)


def bars(history):
    return Counter(tuple(r) for r in history.select(*PRICE_NAMES).collect())


def test_withdrawn_file_leaves_the_history_of_a_load_without_it(spark, scratch):
    master, history = typed_master(spark, {"permaticker": "1", "ticker": "AAA"}), stored_history(spark)
    load = lambda name, *paths: daily.daily_feed_load(content(spark, *paths), master, history, f"{scratch}/{name}")
    without_b, without_ab = bars(load("ac", A, C)), bars(load("c", C))
    full = bars(load("abc", A, B, C))
    assert full != without_b
    assert daily.newest_price_file(content(spark, A, B, C), f"{scratch}/abc") == C

    withdraw = lambda *paths: bars(daily.withdraw_deliveries(list(paths), history, f"{scratch}/abc"))
    assert withdraw(BROKEN, "in/never-seen/PRICES.csv") == full
    assert withdraw(B) == without_b
    assert withdraw(B) == without_b
    assert bars(load("abc", A, B, C)) == without_b  # a later load skips the file
    assert withdraw(A) == without_ab
    assert withdraw(A, B, C) == bars(history)


def test_withdrawal_between_loads_keeps_the_last_load_on_top(spark, scratch):
    master, history = typed_master(spark, {"permaticker": "1", "ticker": "AAA"}), stored_history(spark).limit(0)
    for path in (A, B, C):
        daily.daily_feed_load(content(spark, path), master, history, f"{scratch}/days")
    day = dt.date(2024, 1, 2)
    close = lambda df: [r.close_price for r in df.where(df.date == day).collect()]
    assert close(daily.withdraw_deliveries([B], history, f"{scratch}/days")) == [12.0]
    assert close(daily.withdraw_deliveries([C], history, f"{scratch}/days")) == [10.0]
    assert daily.withdraw_deliveries([A], history, f"{scratch}/days").isEmpty()
