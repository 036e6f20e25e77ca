"""Staging delivered files, and applying ticker deliveries to the master.

Decoding is the costly, Python-side step, so each ingest decodes its files
once and lands the decoded rows as Parquet; verdicts and records for both
targets are then read from that landing copy.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.conform import type_securities
from pricelake.plans.securities import repeated_keys, upsert
from pricelake.sources import feeds, store
from pricelake.sources.csvzip import DECODED_DDL
from pricelake.specs import (
    MASTER_KEY,
    MASTER_NAMES,
    MASTER_STAGED_SCHEMA,
    PRICE_STAGED_SCHEMA,
    MASTER_SCHEMA,
)

STAGING_SCHEMAS = {"PRICES": PRICE_STAGED_SCHEMA, "TICKERS": MASTER_STAGED_SCHEMA}
LOG_DDL = "path string, target string, status string, records bigint, reason string, segment string"
LOG_COLUMNS = ("path", "target", "status", "records", "reason", "segment")


def land_decoded(files: DataFrame, root: str) -> DataFrame:
    """Decode ``files`` once and read the decoded rows back from Parquet."""
    spark = files.sparkSession
    path = f"{root}/decoded/seg-{uuid.uuid4().hex[:16]}"
    feeds.decode_files(files).write.mode("errorifexists").parquet(path)
    return spark.read.schema(DECODED_DDL).parquet(path)


def file_report(verdicts: DataFrame) -> DataFrame:
    """path, target, status ('loaded' or 'rejected'), records, reason."""
    loaded = F.col("reason").isNull()
    return verdicts.select(
        "path",
        "target",
        F.when(loaded, "loaded").otherwise("rejected").alias("status"),
        F.when(loaded, F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
        "reason",
    )


@dataclass
class Ingest:
    report: DataFrame
    staging: dict[str, DataFrame]


def ingest_feeds(files: DataFrame, root: str) -> Ingest:
    """Stage every delivered file by header name and report each file's outcome.

    Each run publishes new versions of ``<root>/STG_PRICES`` and
    ``<root>/STG_TICKERS`` holding the accepted records of this run's files,
    so a rerun replaces staging rather than doubling it; rejected files and
    their reasons go to ``<root>/file_report``.
    """
    spark = files.sparkSession
    decoded = land_decoded(files, root)
    verdicts = feeds.file_verdicts(decoded)
    staging = {}
    for target, schema in STAGING_SCHEMAS.items():
        records = feeds.feed_records(decoded, verdicts, target).select(*schema.names)
        paths = store.write_checked_version(records, f"{root}/STG_{target}")
        staging[target] = spark.read.schema(schema).parquet(*paths)
    report_paths = store.write_checked_version(file_report(verdicts), f"{root}/file_report")
    return Ingest(report=spark.read.parquet(*report_paths), staging=staging)


def staging_append(files: DataFrame, root: str) -> DataFrame:
    """Append the records of every acceptable PRICES file to a new, empty text
    staging table, matching columns by header name; return the table.
    """
    spark = files.sparkSession
    table = f"{root}/table-{uuid.uuid4().hex[:12]}"
    store.write_checked_version(spark.createDataFrame([], PRICE_STAGED_SCHEMA), table)
    decoded = land_decoded(files, root)
    records = feeds.feed_records(decoded, feeds.file_verdicts(decoded), "PRICES")
    store.write_checked_version(records.select(*PRICE_STAGED_SCHEMA.names), table, append=True)
    return store.read_current(spark, table, PRICE_STAGED_SCHEMA)


def incremental_ingest(files: DataFrame, root: str) -> DataFrame:
    """Stage only files the durable file log has not seen; return the log.

    The log at ``<root>/file_log`` is the commit point: a run writes the new
    files' records as unpublished segments, then publishes one log version
    naming each file and the segment holding its records. A run stopped
    before that leaves segments nobody reads, and its files are staged again
    by the next run; a file in the log is never staged twice.
    """
    spark = files.sparkSession
    log_root = f"{root}/file_log"
    log = store.read_current(spark, log_root, LOG_DDL)
    pending = files if log is None else files.join(log.select("path"), "path", "left_anti")
    if not pending.isEmpty():
        decoded = land_decoded(pending, root)
        verdicts = feeds.file_verdicts(decoded)
        segment_of = {}
        for target, schema in STAGING_SCHEMAS.items():
            records = feeds.feed_records(decoded, verdicts, target).select(*schema.names)
            segment_of[target] = store.write_segment(records, f"{root}/STG_{target}")
        segment = F.when(F.col("target") == "PRICES", F.lit(segment_of["PRICES"])).when(
            F.col("target") == "TICKERS", F.lit(segment_of["TICKERS"])
        )
        entries = file_report(verdicts).withColumn(
            "segment", F.when(F.col("status") == "loaded", segment)
        )
        store.write_checked_version(entries.select(*LOG_COLUMNS), log_root, append=True)
        log = store.read_current(spark, log_root, LOG_DDL)
    return log.select("path", "target", "status", "records")


def staged_from_log(spark: SparkSession, root: str, target: str) -> DataFrame:
    """The staging table of ``target`` as recorded by the incremental file log."""
    log = store.read_current(spark, f"{root}/file_log", LOG_DDL)
    schema = STAGING_SCHEMAS[target]
    if log is None:
        return spark.createDataFrame([], schema)
    segments = [
        r.segment
        for r in log.where((F.col("target") == target) & F.col("segment").isNotNull())
        .select("segment").distinct().collect()
    ]
    if not segments:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*segments)


# ------------------------------------------------------------ ticker deliveries


def typed_deliveries(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type delivered ticker records; return (usable rows, set-aside rows).

    ``records`` holds the 28 master columns as text plus ``modified``,
    ``path`` and ``record``, which order deliveries. A record is set aside
    when its id or a non-blank date cannot be typed or a required column is
    NULL after typing.
    """
    typed = type_securities(records, keep=("modified", "path", "record", *MASTER_NAMES))
    bad = (F.size("_failed_fields") > 0) | (F.size("_missing_fields") > 0)
    flagged = typed.withColumn("_bad", bad)
    usable = flagged.where(~F.col("_bad")).select(
        *MASTER_NAMES, F.col("_staged.modified").alias("modified"),
        F.col("_staged.path").alias("path"), F.col("_staged.record").alias("record"),
    )
    aside = flagged.where(F.col("_bad")).select("_staged.*")
    return usable, aside


def latest_deliveries(usable: DataFrame) -> DataFrame:
    """One row per permaticker: the record from the latest delivery, ordered by
    (modified, path, record), so within a file the last record wins."""
    order = F.struct("modified", "path", "record")
    best = F.max_by(F.struct(*MASTER_NAMES), order).alias("_row")
    return usable.groupBy(MASTER_KEY).agg(best, F.max(order).alias("_delivery")).select("_row.*", "_delivery")


def apply_ticker_deliveries(master: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The master with every delivered record applied in delivery order, and
    the set-aside records."""
    usable, aside = typed_deliveries(records)
    latest = latest_deliveries(usable).select(*MASTER_NAMES)
    return upsert(master.select(*MASTER_NAMES), latest, [MASTER_KEY]), aside


def land_records(decoded: DataFrame, target: str, root: str) -> DataFrame:
    """Records of good ``target`` files mapped by header name, landed as Parquet.

    Typing reads the landed text columns rather than the by-name mapping
    expressions, which keeps typing plans small.
    """
    spark = decoded.sparkSession
    records = feeds.feed_records(decoded, feeds.file_verdicts(decoded), target)
    path = store.write_segment(records, f"{root}/records_{target}")
    return spark.read.parquet(path)


def ticker_delivery_records(files: DataFrame, decoded: DataFrame, root: str) -> DataFrame:
    """Landed records of good TICKERS files with their file's modification time."""
    records = land_records(decoded, "TICKERS", root)
    return records.join(files.select("path", "modified"), "path", "inner")


def master_from_deliveries(files: DataFrame, master: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Decode the files, apply ticker deliveries and publish the new master."""
    spark = files.sparkSession
    decoded = land_decoded(files, root)
    updated, aside = apply_ticker_deliveries(master, ticker_delivery_records(files, decoded, root))
    paths = store.write_checked_version(updated, f"{root}/master", check=lambda df: repeated_keys(df, [MASTER_KEY]))
    store.write_checked_version(aside, f"{root}/set_aside")
    return spark.read.schema(MASTER_SCHEMA).parquet(*paths), decoded
