import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelake.operators import conform, quality
from pricelake.plans import prices as price_plans
from pricelake.plans import securities as security_plans
from pricelake.sources import store
from pricelake.specs import MASTER_NAMES, MASTER_STAGED_SCHEMA, PRICE_STAGED_SCHEMA

# A made-up security whose staged fields all type; tests override single fields.
VALID = {
    "table": "SEP", "permaticker": "1", "ticker": "AAA", "name": "Alpha Inc", "exchange": "NYSE",
    "isdelisted": "N", "category": "Domestic", "currency": "USD", "lastupdated": "2024-01-02",
    "firstadded": "2020-01-01", "firstpricedate": "2020-01-02", "lastpricedate": "2024-01-02",
    "secfilings": "https://example.com/1", "sector": "Tech",
}


def staged_master(spark, *overrides):
    rows = []
    for o in overrides:
        values = {n: "" for n in MASTER_NAMES}
        values.update(VALID)
        values.update(o)
        rows.append(tuple(values[n] for n in MASTER_NAMES))
    return spark.createDataFrame(rows, MASTER_STAGED_SCHEMA)


def staged_prices(spark, *rows):
    """rows: (ticker, date, closeadj, lastupdated)."""
    full = [(t, d, "1", "2", "0.5", "1.5", "100", c, "1.5", u) for t, d, c, u in rows]
    return spark.createDataFrame(full, PRICE_STAGED_SCHEMA)


def typed_master(spark, *overrides):
    return conform.conform_securities(staged_master(spark, *overrides))


def test_upsert_replaces_inserts_and_keeps(spark, scratch):
    target = typed_master(spark, {"permaticker": "1", "sector": "a"}, {"permaticker": "2", "sector": "b"})
    source = typed_master(spark, {"permaticker": "2", "sector": ""}, {"permaticker": "3", "sector": "c"})
    first = spark.read.parquet(*security_plans.upsert_checked(target, source, ["permaticker"], f"{scratch}/m"))
    expected = {(1, "a"), (2, None), (3, "c")}
    assert {(r.permaticker, r.sector) for r in first.collect()} == expected
    again = spark.read.parquet(*security_plans.upsert_checked(first, source, ["permaticker"], f"{scratch}/m"))
    assert {(r.permaticker, r.sector) for r in again.collect()} == expected


def test_keys_that_collide_once_typed(spark, scratch):
    staged = staged_master(spark, {"permaticker": "7"}, {"permaticker": "007"})
    assert quality.duplicate_ids(staged).count() == 0
    assert [(r.permaticker, r.n, r.distinct_rows) for r in quality.master_key_violations(staged).collect()] == [(7, 2, 2)]
    root = f"{scratch}/m"
    target = typed_master(spark, {"permaticker": "1"})
    security_plans.upsert_checked(target, target, ["permaticker"], root)
    before = store.current_segments(spark, root)
    with pytest.raises(store.ConstraintViolation):
        security_plans.upsert_checked(target, conform.conform_securities(staged), ["permaticker"], root)
    assert store.current_segments(spark, root) == before


def test_numeric_but_not_integer_id(spark):
    staged = staged_master(spark, {"permaticker": "1.5"}, {"permaticker": "X12"}, {"permaticker": " 007"})
    assert [r.permaticker for r in quality.non_numeric_ids(staged).collect()] == ["X12"]
    assert [r.permaticker for r in conform.conform_securities(staged).collect()] == [7]
    errors = {(r.permaticker_text, r.field) for r in quality.master_parse_errors(staged).collect()}
    assert errors == {("1.5", "permaticker"), ("X12", "permaticker")}


def test_blank_required_columns(spark):
    staged = staged_master(spark, {"permaticker": "1", "name": ""}, {"permaticker": "2", "firstadded": " "})
    typed = {r.permaticker: r for r in conform.conform_securities(staged).collect()}
    assert typed[1].name == "" and typed[2].firstadded is None
    violations = {(r.permaticker_text, r.column_name) for r in quality.master_not_null_violations(staged).collect()}
    assert violations == {("2", "firstadded")}


def test_load_securities_sets_aside_with_reasons(spark, scratch):
    staged = staged_master(
        spark,
        {"permaticker": "1"}, {"permaticker": "1"},          # exact repeat: counts once
        {"permaticker": "2"}, {"permaticker": "002", "name": "Other"},  # same typed id: both aside
        {"permaticker": "3", "lastupdated": "2019-02-30"},  # impossible date
        {"permaticker": "4", "firstadded": ""},              # required date missing
    )
    target = typed_master(spark, {"permaticker": "9"})
    load = security_plans.load_securities(staged, target, f"{scratch}/sec")
    assert sorted(r.permaticker for r in load.master.collect()) == [1, 9]
    reasons = {(r.permaticker, r.reason.split(":")[0]) for r in load.set_aside.collect()}
    assert reasons == {("2", "repeated id"), ("002", "repeated id"), ("3", "unparseable"), ("4", "missing required")}
    assert load.row_count == 2


def test_shared_and_unmatched_symbols(spark):
    master = typed_master(spark, {"permaticker": "1", "ticker": "AAA"}, {"permaticker": "2", "ticker": "aaa "})
    prices = staged_prices(spark, ("AAA", "2024-01-02", "1", ""), ("ZZZ", "2024-01-02", "1", ""),
                           ("ZZZ", "2024-01-02", "1", ""), (None, "2024-01-02", "1", ""))
    assert sorted(r.permaticker for r in conform.resolve_symbols(prices, master).collect()) == [1, 2]
    unmatched = conform.unmatched_prices(prices, master)
    assert unmatched.count() == 3
    assert {r.ticker for r in conform.distinct_unmatched_symbols(unmatched).collect()} == {"ZZZ", None}
    fanout = quality.shared_symbol_fanout(prices, master).collect()
    assert [(r.ticker, r.securities, r.staged_rows, r.joined_rows) for r in fanout] == [("AAA", 2, 1, 2)]


def test_latest_delivery_wins_null_oldest(spark):
    master = typed_master(spark, {"permaticker": "1", "ticker": "AAA"})
    prices = staged_prices(
        spark,
        ("AAA", "2024-01-02", "1", ""),
        ("AAA", "2024-01-02", "2", "2024-01-03"),
        ("AAA", "2024-01-02", "3", "2024-01-05 10:00:00"),
        ("AAA", "2024-01-02", "4", "2024-01-04"),
        ("AAA", "2024-01-03", "N/A", "2024-01-04"),
        ("AAA", "", "5", "2024-01-04"),
    )
    frames = price_plans.price_load_frames(prices, master)
    history = frames["history"].collect()
    assert [(r.date, r.close_price_adjusted) for r in history] == [(dt.date(2024, 1, 2), 3.0)]
    assert sorted(r.failed_fields for r in frames["quarantine"].collect()) == ["closeadj", "date"]


def test_repeated_append_is_rejected_whole(spark, scratch):
    master = typed_master(spark, {"permaticker": "1", "ticker": "AAA"})
    batch = price_plans.load_ready_prices(
        staged_prices(spark, ("AAA", "2024-01-02", "1", ""), ("AAA", "2024-01-03", "1", "")), master
    )
    empty = spark.createDataFrame([], batch.schema)
    root = f"{scratch}/history"
    assert price_plans.append_prices_checked(batch, empty, root).count() == 0
    assert store.read_current(spark, root).count() == 2
    collisions = price_plans.append_prices_checked(batch, empty, root)
    assert collisions.count() == 2
    assert store.read_current(spark, root).count() == 2


def test_price_load_restarts_cleanly(spark, scratch):
    master = typed_master(spark, {"permaticker": "1", "ticker": "AAA"})
    prices_path = f"{scratch}/stg"
    staged_prices(spark, ("AAA", "2024-01-02", "1", ""), ("ZZZ", "2024-01-02", "1", "")).write.parquet(prices_path)
    staged = spark.read.parquet(prices_path)
    root = f"{scratch}/load"
    run_root = f"{root}/runs/run-{store.inputs_fingerprint(staged, master)}"
    # A stopped attempt left partial output behind; it must never be read.
    spark.range(3).write.parquet(f"{run_root}/attempt-stopped/history")
    first = price_plans.load_prices(staged, master, root)
    assert "attempt-stopped" not in first.attempt
    second = price_plans.load_prices(staged, master, root)
    assert second.attempt == first.attempt
    assert first.history.count() == 1 and first.unmatched.count() == 1


def test_price_loads_of_other_rows_are_runs_of_their_own(spark, scratch):
    master = typed_master(spark, {"permaticker": "1", "ticker": "AAA"})
    staged_prices(spark, ("AAA", "2024-01-02", "1", ""), ("AAA", "2024-01-03", "1", "")).write.parquet(f"{scratch}/stg")
    stored = spark.read.parquet(f"{scratch}/stg")
    inputs = [stored.where(f"date = '2024-01-0{n}'") for n in (2, 3)] + [staged_prices(spark, ("AAA", f"2024-01-0{n}", "1", "")) for n in (4, 5)]
    loads = [price_plans.load_prices(staged, master, f"{scratch}/load") for staged in inputs]
    assert [[r.date.day for r in load.history.collect()] for load in loads] == [[2], [3], [4], [5]]
    assert price_plans.load_prices(inputs[0], master, f"{scratch}/load").attempt == loads[0].attempt


def test_restate_refuses_out_of_range_ids(spark, scratch):
    rows = spark.createDataFrame(
        [(2**31, dt.date(2024, 1, 2), None, None, None, None, None, 1.0, None, None)],
        price_plans.PRICE_SCHEMA,
    )
    with pytest.raises(store.ConstraintViolation):
        price_plans.restate_permaticker_not_null(rows, f"{scratch}/h")
    assert store.read_current(spark, f"{scratch}/h") is None
    ok = price_plans.restate_permaticker_not_null(rows.withColumn("permaticker", F.lit(5).cast("bigint")), f"{scratch}/h")
    assert not ok.schema["permaticker"].nullable


def test_merge_rewrites_only_touched_years(spark, scratch):
    d = dt.date
    rows = [(1, d(y, 6, 3), None, None, None, 10.0, None, 10.0, None, None) for y in (2021, 2022, 2023)]
    history = spark.createDataFrame(rows, price_plans.PRICE_SCHEMA)
    root = f"{scratch}/history"
    price_plans.merge_price_delta(history.limit(0), history, root)
    before = store.current_segments(spark, root)
    delta = spark.createDataFrame(
        [(1, d(2023, 6, 3), None, None, None, 11.0, None, 11.0, None, None),
         (1, d(2023, 6, 4), None, None, None, 12.0, None, 12.0, None, None)],
        price_plans.PRICE_SCHEMA,
    )
    merged = price_plans.merge_price_delta(delta, history, root)
    after = store.current_segments(spark, root)
    untouched = [s for s in before if not s.endswith("year=2023")]
    assert untouched and all(s in after for s in untouched)
    assert not any(s in after for s in before if s.endswith("year=2023"))
    assert sorted((r.date.year, r.close_price) for r in merged.collect()) == [(2021, 10.0), (2022, 10.0), (2023, 11.0), (2023, 12.0)]


def test_cluster_layout(spark, scratch):
    d = dt.date
    rows = [(k, d(y, 1, day), None, None, None, 1.0, None, 1.0, None, None)
            for k in (1, 2, 3) for y in (2023, 2024) for day in (3, 2)]
    history = spark.createDataFrame(rows, price_plans.PRICE_SCHEMA)
    out = price_plans.cluster_price_history(history, f"{scratch}/clustered", 2, "clustered_layout_test")
    assert out.count() == len(rows)
    assert {r.year for r in out.select("year").distinct().collect()} == {2023, 2024}
    segment = store.current_segments(spark, f"{scratch}/clustered")[0]
    assert sorted(store.list_names(spark, segment))[-2:] == ["year=2023", "year=2024"]
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED clustered_layout_test").collect()}
    assert info.get("Num Buckets") == "2" and "permaticker" in info.get("Bucket Columns", "")
