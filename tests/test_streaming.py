from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricelake.plans.prices import load_ready_prices, price_load_frames
from pricelake.sources import store
from pricelake.sources.tables import spread_small_input
from pricelake.streaming.prices import PriceIngest, run_unmatched_symbol_counts, staged_price_stream


@pytest.fixture()
def inputs(spark, sf001, scratch):
    staged = spark.read.parquet(f"{sf001}/stg_prices.parquet")
    source = f"{scratch}/source"
    staged.repartition(5).write.parquet(source)
    return staged, f"{sf001}/security_master.parquet", source


def rows(df):
    return Counter(tuple(r) for r in df.collect())


class StopsOnce(PriceIngest):
    """Fails in the middle of one batch, after part of its writes."""

    def __init__(self, stop_at, **kw):
        super().__init__(**kw)
        self.stop_at = stop_at

    def process_batch(self, batch, batch_id):
        if batch_id == self.stop_at:
            frames = price_load_frames(batch, self.master(batch.sparkSession))
            store.append_once(frames["quarantine"], f"{self.root}/quarantine", f"b{batch_id:010d}")
            raise RuntimeError("stopped")
        super().process_batch(batch, batch_id)


def test_stream_equals_batch_after_restarts(spark, inputs, scratch):
    staged, master_path, source = inputs
    master = spark.read.parquet(master_path)
    common = dict(master_paths=[master_path], root=f"{scratch}/sink")
    checkpoint = f"{scratch}/checkpoint"
    with pytest.raises(StreamingQueryException):
        StopsOnce(2, **common).run(staged_price_stream(spark, source, max_files_per_trigger=1), checkpoint)
    final = PriceIngest(**common)
    final.run(staged_price_stream(spark, source, max_files_per_trigger=1), checkpoint)
    assert rows(final.history(spark)) == rows(load_ready_prices(staged, master))
    batch = price_load_frames(staged, master)
    for side in ("unmatched", "quarantine"):
        streamed = spark.read.parquet(*store.current_segments(spark, f"{scratch}/sink/{side}"))
        assert rows(streamed) == rows(batch[side])


def test_unmatched_counts_stream(spark, inputs, scratch):
    staged, master_path, source = inputs
    master = spark.read.parquet(master_path)
    counts = run_unmatched_symbol_counts(
        staged_price_stream(spark, source, max_files_per_trigger=2), master, f"{scratch}/counts", f"{scratch}/ck"
    )
    unmatched = price_load_frames(staged, master)["unmatched"]
    from pricelake.functions import symbol_key

    want = unmatched.groupBy(symbol_key("ticker").alias("ticker")).count()
    assert rows(counts) == rows(want)


def test_ticker_files_streamed_from_landing_folder(spark, scratch):
    import os

    from pricelake.specs import MASTER_NAMES
    from pricelake.streaming.securities import SecurityDeliveries, landing_file_stream
    from tests.test_loads import VALID, typed_master

    def ticker_csv(overrides):
        values = {n: "" for n in MASTER_NAMES}
        values.update(VALID)
        values.update(overrides)
        return ",".join(MASTER_NAMES) + "\n" + ",".join(values[n] for n in MASTER_NAMES) + "\n"

    landing = f"{scratch}/landing"
    # Made-up deliveries: two days of one-record ticker files.
    for day, name in (("20250101", "First"), ("20250102", "Second")):
        os.makedirs(f"{landing}/{day}")
        with open(f"{landing}/{day}/TICKERS.csv", "w") as out:
            out.write(ticker_csv({"permaticker": "1", "name": name}))
        os.utime(f"{landing}/{day}/TICKERS.csv", (int(day) % 100 * 1000, int(day) % 100 * 1000))
    master_path = f"{scratch}/master"
    typed_master(spark, {"permaticker": "1", "name": "Stored"}, {"permaticker": "2"}).write.parquet(master_path)
    sink = SecurityDeliveries([master_path], f"{scratch}/sink")
    result = sink.run(landing_file_stream(spark, landing), f"{scratch}/checkpoint")
    assert {(r.permaticker, r.name) for r in result.collect()} == {(1, "Second"), (2, "Alpha Inc")}


def test_rows_of_one_large_file_are_typed_by_several_tasks(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/stg_prices.parquet").coalesce(1).write.parquet(f"{scratch}/one")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        staged = spark.read.parquet(f"{scratch}/one")
        assert staged.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        held = [r["count"] for r in spread_small_input(staged).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sum(held) == staged.count() and max(held) < sum(held) / 2
