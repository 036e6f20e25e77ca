"""Delivered feed files as DataFrames: file verdicts, records, header schemas.

Input is a DataFrame of files with ``path`` and ``content`` (the landing
folder's listing, as ``spark.read.format("binaryFile")`` gives it) or with
``path`` only, in which case executors open each file themselves. Files are
spread over tasks by path and decoded in ``mapInArrow``; one file's records
are produced by one task, but no task holds a whole file in memory.

A file's verdict is the first problem that applies, in this order:
``unreadable`` (not a valid or complete archive or CSV), ``missing_member``
(the archive lacks PRICES.csv or TICKERS.csv), ``bad_header`` (a blank,
repeated or unknown column name) and ``bad_record`` (a record whose field
count differs from the header's). Records of a file with any verdict are
dropped; the per-file verdicts are small and are joined to the records.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources import csvzip
from pricelake.sources.csvzip import DECODED_DDL, decode_batches
from pricelake.specs import MASTER_NAMES, PRICE_STAGED_NAMES

TARGET_COLUMNS = {"PRICES": PRICE_STAGED_NAMES, "TICKERS": MASTER_NAMES}


def landing_files(spark: SparkSession, folder: str, with_content: bool = False) -> DataFrame:
    """List delivered files under a landing folder (recursively) as (path, modified, length[, content])."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .withColumnRenamed("modificationTime", "modified")
    )
    cols = ["path", "modified", "length"] + (["content"] if with_content else [])
    return listing.select(*cols)


def target_column(path: Column) -> Column:
    """PRICES or TICKERS from the file name; NULL for other files."""
    name = F.element_at(F.split(path, "/"), -1)
    return (
        F.when(name.isin("PRICES.zip", "PRICES.csv"), F.lit("PRICES"))
        .when(name.isin("TICKERS.zip", "TICKERS.csv"), F.lit("TICKERS"))
    )


def decode_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode every file into header, record and end rows (see ``csvzip``)."""
    # Ship the decoder by value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(csvzip)
    cols = ["path", "content"] if "content" in files.columns else ["path"]
    spread = files.select(*cols)
    cores = files.sparkSession.sparkContext.defaultParallelism
    if partitions:
        spread = spread.repartition(partitions, "path")
    elif "content" not in cols and spread.rdd.getNumPartitions() < cores:
        # A path listing small enough to arrive in few partitions may still
        # name many large files: give each core its share of files, by path.
        # Listings that carry content are left as read, since spreading them
        # would move the file bytes; Spark already packs those by size.
        spread = spread.repartition(cores, "path")
    return spread.mapInArrow(decode_batches, DECODED_DDL)


def _header_problem(header: Column, target: Column, check_names: bool) -> Column:
    blank = F.exists(header, lambda h: F.trim(h) == "")
    repeated = F.size(F.array_distinct(header)) != F.size(header)
    bad = blank | repeated
    if check_names:
        known = F.when(target == "PRICES", F.array(*map(F.lit, PRICE_STAGED_NAMES))).when(
            target == "TICKERS", F.array(*map(F.lit, MASTER_NAMES))
        )
        unknown = F.coalesce(F.size(F.array_except(header, known)) > 0, F.lit(True))
        bad = bad | unknown
    return bad


def file_verdicts(decoded: DataFrame) -> DataFrame:
    """One row per file: path, target, header, records, reason (NULL when the file is good).

    Built from the small header and end rows only.
    """
    ends = decoded.where(F.col("kind") == "end").select(
        "path", F.col("record").cast("bigint").alias("records"), F.col("detail").alias("_read_problem")
    )
    headers = decoded.where(F.col("kind") == "header").select("path", F.col("fields").alias("header"))
    files = ends.join(headers, "path", "left").withColumn("target", target_column(F.col("path")))
    reason = (
        F.when(F.col("_read_problem").isin("unreadable", "missing_member"), F.col("_read_problem"))
        .when(F.col("header").isNull(), F.lit("unreadable"))
        .when(_header_problem(F.col("header"), F.col("target"), True), F.lit("bad_header"))
        .when(F.col("_read_problem") == "bad_record", F.lit("bad_record"))
    )
    return files.select("path", "target", "header", "records", reason.alias("reason"))


def feed_records(decoded: DataFrame, verdicts: DataFrame, target: str) -> DataFrame:
    """Records of good ``target`` files, fields mapped to columns by header name.

    Output: path, record, then the target's columns as text; a column the
    file's header lacks is NULL.
    """
    good = verdicts.where(F.col("reason").isNull() & (F.col("target") == target)).select("path", "header")
    records = decoded.where(F.col("kind") == "record").select("path", "record", "fields")
    by_name = F.map_from_arrays("header", "fields")
    mapped = records.join(good, "path", "inner").select("path", "record", by_name.alias("_m"))
    return mapped.select(
        "path", "record", *(F.element_at("_m", F.lit(c)).alias(c) for c in TARGET_COLUMNS[target])
    )


def header_schemas(decoded: DataFrame) -> DataFrame:
    """Each file's text schema from its header: one row per column, in file order.

    A file with a blank or repeated name gives one ``bad_header`` row, and an
    unreadable file or missing member one ``unreadable`` row, both at
    position 0.
    """
    verdicts = file_verdicts(decoded)
    unreadable = F.col("reason").isin("unreadable", "missing_member") | F.col("header").isNull()
    status = (
        F.when(unreadable, F.lit("unreadable"))
        .when(_header_problem(F.col("header"), F.col("target"), False), F.lit("bad_header"))
        .otherwise(F.lit("ok"))
    )
    judged = verdicts.withColumn("status", status)
    ok = judged.where(F.col("status") == "ok").select(
        "path", F.posexplode("header").alias("_pos", "column_name"), "status"
    ).select(
        "path", (F.col("_pos") + 1).cast("int").alias("position"), "column_name",
        F.lit("string").alias("data_type"), "status",
    )
    bad = judged.where(F.col("status") != "ok").select(
        "path", F.lit(0).alias("position"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("data_type"), "status",
    )
    return ok.unionByName(bad)
