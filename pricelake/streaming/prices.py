"""Streaming price ingest, unmatched-symbol counts and a live trailing report.

The history sink keeps, per (permaticker, date), the row with the latest
lastupdated (NULL oldest): each micro-batch is reduced to that form and
merged with the stored history by the same newest-wins rule, so merging is
idempotent and order-free; late rows are never dropped, and a late row older
than the stored one changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import symbol_key
from pricelake.operators.conform import SYMBOL, latest_per_key, master_symbols
from pricelake.operators.stats import trailing_price_stats
from pricelake.plans.prices import classify_staged_prices, frames_from_classified, merge_into_history
from pricelake.sources import store
from pricelake.specs import PRICE_SCHEMA, PRICE_STAGED_SCHEMA


def staged_price_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged price files arriving in ``folder`` as a stream of text rows."""
    reader = spark.readStream.schema(PRICE_STAGED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def merge_newest(rows: DataFrame, root: str) -> DataFrame:
    """Merge typed rows into the history at ``root``, newest lastupdated winning.

    Only the calendar years the rows touch are rewritten.
    """
    return merge_into_history(
        rows, root, lambda stored, new: latest_per_key(stored.unionByName(new.select(*stored.columns)))
    )


@dataclass
class PriceIngest:
    """Applies micro-batches of staged prices to a history and its side outputs.

    ``root`` holds ``history``, ``unmatched`` and ``quarantine``; the master
    is read from ``master_paths`` in each batch's own session.
    """

    master_paths: list[str]
    root: str
    report_as_of: str | None = None

    def master(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*self.master_paths)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        master = self.master(spark)
        classified = classify_staged_prices(batch, master).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            frames = frames_from_classified(classified)
            tag = f"b{batch_id:010d}"
            store.append_once(frames["unmatched"], f"{self.root}/unmatched", tag)
            store.append_once(frames["quarantine"], f"{self.root}/quarantine", tag)
            merge_newest(frames["history"], f"{self.root}/history")
        finally:
            classified.unpersist()
        if self.report_as_of is not None:
            history = store.read_current(spark, f"{self.root}/history", PRICE_SCHEMA)
            store.write_checked_version(
                trailing_price_stats(history, master, self.report_as_of), f"{self.root}/report"
            )

    def history(self, spark: SparkSession) -> DataFrame:
        current = store.read_current(spark, f"{self.root}/history", PRICE_SCHEMA)
        return current if current is not None else spark.createDataFrame([], PRICE_SCHEMA)

    def report(self, spark: SparkSession) -> DataFrame | None:
        return store.read_current(spark, f"{self.root}/report")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        writer = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        return writer.start()

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Consume everything available now, then stop."""
        self.start(stream, checkpoint).awaitTermination()


def unmatched_symbol_counts(stream: DataFrame, master: DataFrame) -> DataFrame:
    """Running count of streamed rows per symbol the master does not know.

    A stream-static anti join with the master's symbols, then a streaming
    aggregation whose state is one count per unmatched symbol.
    """
    known = master_symbols(master).select(SYMBOL)
    return (
        stream.select(symbol_key("ticker").alias(SYMBOL))
        .join(known, SYMBOL, "left_anti")
        .groupBy(F.col(SYMBOL).alias("ticker"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def run_unmatched_symbol_counts(stream: DataFrame, master: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Maintain the counts in complete output mode; each batch publishes the
    full, current table as a new version."""
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write_checked_version(batch, root)

    (
        unmatched_symbol_counts(stream, master)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    current = store.read_current(spark, root)
    return current if current is not None else spark.createDataFrame([], "ticker string, rows bigint")
