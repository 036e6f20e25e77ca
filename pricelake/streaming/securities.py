"""Applying delivered ticker files to the master as they arrive.

The maintained master carries each row's delivery key (modified, path,
record); a delivered record replaces the stored row only when its delivery
is later, so batches may be replayed or arrive in any grouping and the
result is the master with every delivery applied in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.plans.ingest import land_decoded, land_records, latest_deliveries, typed_deliveries
from pricelake.sources import store
from pricelake.specs import MASTER_KEY, MASTER_NAMES, MASTER_SCHEMA

DELIVERY = "_delivery"
DELIVERY_DDL = "struct<modified: timestamp, path: string, record: int>"


def delivered_file_stream(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Delivered files (path, modified, length, content) arriving in a folder of Parquet listings."""
    reader = spark.readStream.schema("path string, modified timestamp, length bigint, content binary")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def landing_file_stream(spark: SparkSession, folder: str, file_glob: str = "TICKERS.*") -> DataFrame:
    """Raw delivered files appearing anywhere under ``folder`` as a stream of
    (path, modified, length, content), read with the ``binaryFile`` source."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified"), "length", "content")
    )


class SecurityDeliveries:
    """foreachBatch sink applying ticker files to a versioned master at ``root``."""

    def __init__(self, base_master_paths: list[str], root: str) -> None:
        self.base_master_paths = base_master_paths
        self.root = root

    def current(self, spark: SparkSession) -> DataFrame:
        stored = store.read_current(spark, f"{self.root}/master")
        if stored is not None:
            return stored
        base = spark.read.schema(MASTER_SCHEMA).parquet(*self.base_master_paths)
        return base.select(*MASTER_NAMES, F.lit(None).cast(DELIVERY_DDL).alias(DELIVERY))

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        work = f"{self.root}/batches/b{batch_id:010d}"
        decoded = land_decoded(files, work)
        records = land_records(decoded, "TICKERS", work).join(files.select("path", "modified"), "path")
        usable, aside = typed_deliveries(records)
        store.append_once(aside, f"{self.root}/set_aside", f"b{batch_id:010d}")
        incoming = latest_deliveries(usable)
        stored = self.current(spark)
        both = stored.unionByName(incoming.select(*MASTER_NAMES, DELIVERY))
        # A NULL delivery (the stored base row) orders before any delivery.
        newest = both.groupBy(MASTER_KEY).agg(
            F.max_by(F.struct(*MASTER_NAMES, DELIVERY), F.struct(F.col(DELIVERY).isNotNull(), DELIVERY)).alias("_row")
        ).select("_row.*")
        store.write_checked_version(newest, f"{self.root}/master")

    def master(self, spark: SparkSession) -> DataFrame:
        return self.current(spark).select(*MASTER_NAMES)

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
        return self.master(stream.sparkSession)
