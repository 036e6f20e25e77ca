from pricelake import jobs
from pricelake.plans.prices import price_load_frames
from pricelake.sources.feeds import decode_files

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow", "FlatMapGroupsInPandas")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_join_broadcasts_small_master(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/stg_prices.parquet")
    master = spark.read.parquet(f"{sf001}/security_master.parquet")
    plan = physical(price_load_frames(staged, master)["history"])
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_max" in plan


def test_only_feed_decoding_runs_python(spark, sf001):
    for name in ("trailing_price_stats", "conform_prices", "conform_securities", "price_parse_errors",
                 "running_year_stats", "trailing_stats_month_ends", "resolve_symbols_as_of"):
        plan = physical(getattr(jobs, name)(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), name
    # A scan decodes once while it lands the files, and its result reads what was landed.
    decoding = physical(decode_files(spark.read.parquet(f"{sf001}/feed_archives.parquet")))
    assert any(node in decoding for node in PYTHON_NODES)
    assert not any(node in physical(jobs.zip_csv_scan(spark, sf001)) for node in PYTHON_NODES)


def test_month_end_series_has_no_window_and_prunes_columns(spark, sf001):
    plan = physical(jobs.trailing_stats_month_ends(spark, sf001))
    assert "Window" not in plan
    assert "ReadSchema: struct<permaticker:bigint,date:date,close_price_adjusted:double>" in plan


def test_report_prunes_year_partitions_of_clustered_history(spark, sf001, scratch):
    from pricelake.operators import stats
    from pricelake.plans.prices import cluster_price_history

    history = spark.read.parquet(f"{sf001}/price_history.parquet")
    master = spark.read.parquet(f"{sf001}/security_master.parquet")
    clustered = cluster_price_history(history, f"{scratch}/clustered", 4, "clustered_pruning_test")
    plan = physical(stats.trailing_price_stats(clustered, master, "2024-12-31"))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    def rounded(df):
        return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}

    want = rounded(stats.trailing_price_stats(history, master, "2024-12-31"))
    got = rounded(stats.trailing_price_stats(clustered, master, "2024-12-31"))
    assert got == want
