"""Reading the stored and staged tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "stg_tickers", "stg_prices", "security_master", "price_history",
    "symbol_history", "feed_archives",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input over all cores when it comes from fewer files than that.

    Spark cuts a file into partitions by its bytes, but reads each row group
    in one task only. A file with a single row group, or a micro-batch of one
    file, thus has many partitions with all rows in one of them, and row-by-row
    typing runs on one core. An input with at least as many files and
    partitions as the cluster has cores is returned unchanged.
    """
    cores, partitions = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if partitions >= cores and len(df.inputFiles()) >= cores:
        return df
    # Hash all columns: no pre-sort as with round-robin, and one hot symbol
    # still spreads over its many dates.
    return df.repartition(max(cores, partitions), *df.columns)
