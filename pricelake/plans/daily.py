"""One day's load from delivered files, master first, then prices; and taking a bad price file back."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from pricelake.operators.conform import latest_per_key, union_all
from pricelake.plans.ingest import file_report, land_records, master_from_deliveries
from pricelake.plans.prices import (
    classify_staged_prices,
    frames_from_classified,
    load_ready_deliveries,
    merge_into_history,
    merge_price_delta,
)
from pricelake.sources import feeds, store
from pricelake.specs import PRICE_KEY, PRICE_NAMES, PRICE_SCHEMA

#: Every delivered bar that a load could use, with its file and the number of the load.
DELIVERIES_SCHEMA = StructType([*PRICE_SCHEMA, StructField("path", StringType()), StructField("load", IntegerType())])
WITHDRAWN_DDL = "path string"


def daily_feed_load(files: DataFrame, master: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Apply the day's ticker deliveries to the master, then merge the day's
    price records into the history; return the merged history.

    Writes under ``root``: the new master, the merged history, each file's
    outcome with the reason of a rejection, unmatched and quarantined price
    records, the bars that each file delivered, and row counts per step. Each
    table is published only after its write and check succeed. Files that
    ``withdraw_deliveries`` took back are skipped.
    """
    spark = files.sparkSession
    withdrawn = store.read_current(spark, f"{root}/withdrawn_files", WITHDRAWN_DDL)
    if withdrawn is not None:
        files = files.join(withdrawn, "path", "left_anti")
    new_master, decoded = master_from_deliveries(files, master, root)
    store.write_checked_version(file_report(feeds.file_verdicts(decoded)), f"{root}/file_report")
    records = land_records(decoded, "PRICES", root)
    classified = classify_staged_prices(records, new_master, keep=("path",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = frames_from_classified(classified)
        for name in ("quarantine", "unmatched"):
            store.write_checked_version(frames[name], f"{root}/{name}")
        delivered = record_deliveries(load_ready_deliveries(classified, keep=("path",)), f"{root}/price_deliveries")
    finally:
        classified.unpersist()
    merged = merge_price_delta(latest_per_key(delivered), history, f"{root}/price_history")
    steps = {
        "price_records": records,
        "master_rows": new_master,
        "quarantined": spark.read.parquet(*store.current_segments(spark, f"{root}/quarantine")),
        "unmatched": spark.read.parquet(*store.current_segments(spark, f"{root}/unmatched")),
        "history_rows": merged,
    }
    counts = union_all([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(step).alias("step"), "n") for step, df in steps.items()
    ])
    store.write_checked_version(counts, f"{root}/step_counts")
    return merged


def record_deliveries(bars: DataFrame, root: str) -> DataFrame:
    """Append one load's delivered bars to the table at ``root``, split by year; return those of this load."""
    spark = bars.sparkSession
    earlier, stored = store.newest_version(spark, root), store.current_segments(spark, root)
    added = store.write_partitions(bars.withColumn("load", F.lit(earlier + 1)), root, "year", F.year("date"))
    store.publish(spark, root, stored + added, earlier)
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(*added) if added else spark.createDataFrame([], DELIVERIES_SCHEMA)


def withdraw_deliveries(paths: list[str], history: DataFrame, root: str) -> DataFrame:
    """Take price files back from the history that daily loads keep at ``root``, as if they had never come; return it.

    ``history`` is the table that the loads started from. Only bars that the
    files delivered are looked at: each becomes what the last load without
    these files made of it, else what ``history`` holds, else it goes. The
    files are recorded first, so later loads skip them, and a withdrawal that
    was stopped half-way is finished by repeating it. The master stays.
    """
    spark = history.sparkSession
    gone_root, bars_root, history_root = f"{root}/withdrawn_files", f"{root}/price_deliveries", f"{root}/price_history"
    known = store.read_current(spark, gone_root, WITHDRAWN_DDL)
    named = spark.createDataFrame([(p,) for p in sorted(set(paths))], WITHDRAWN_DDL)
    new = named if known is None else named.join(known, "path", "left_anti")
    if not new.isEmpty():
        store.write_checked_version(new, gone_root, append=True)
    withdrawn = store.read_current(spark, gone_root, WITHDRAWN_DDL)

    keys, segments = list(PRICE_KEY), store.current_segments(spark, bars_root)
    read = lambda folders: spark.read.schema(DELIVERIES_SCHEMA).parquet(*folders)
    years = []
    if segments:
        bars = read(segments).where(F.col("path").isin(paths)).select(*keys).distinct()
        years = [r[0] for r in bars.select(F.year("date")).distinct().collect()]
    if years:
        delivered = read(store.partition_segments(segments, "year", years)).join(withdrawn, "path", "left_anti").drop("path")
        before = history.select(*PRICE_NAMES, F.lit(0).alias("load")).where(F.year("date").isin(years))
        # A bar that nothing else holds is left with this row, which only says that it goes.
        nothing = bars.withColumn("load", F.lit(-1))
        held = delivered.unionByName(before).join(bars, keys, "left_semi")
        restated = latest_per_key(held.unionByName(nothing, allowMissingColumns=True), first_by=("load",))
        replace = lambda stored, rows: stored.join(rows, keys, "left_anti").unionByName(rows.where("load >= 0").select(*PRICE_NAMES))
        return merge_into_history(restated, history_root, replace, initial=history, keep=("load",))
    stored = store.read_current(spark, history_root, PRICE_SCHEMA)
    return history.select(*PRICE_NAMES) if stored is None else stored


def newest_price_file(files: DataFrame, root: str) -> str | None:
    """The price file with records that was delivered last, of those the newest load at ``root`` accepted."""
    report = store.read_current(files.sparkSession, f"{root}/file_report")
    accepted = report.where("target = 'PRICES' AND status = 'loaded' AND records > 0").select("path")
    return files.select("path", "modified").join(accepted, "path").agg(F.max_by("path", F.struct("modified", "path"))).first()[0]
