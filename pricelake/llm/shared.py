"""Intermediate results that outlive the executors that made them, and membership maps of fixed size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of a membership map, as a power of two; more values only make it less selective.
MAP_BITS = 27


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder in the session's shared folder and read them back."""
    spark = rows.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{shared}/{name}-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """A table as ``written`` gives it, removed again at the end; what is still needed of it must be written by then."""
    held = written(rows, name)
    try:
        yield held
    finally:
        for path in {file.rsplit("/", 1)[0] for file in held.inputFiles()}:
            folder = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def membership_map(rows: DataFrame, column: str) -> np.ndarray:
    """A bitmap of at most 16 MB in which every value of a long column is found, and few others are."""
    slot = F.col(column).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    words = rows.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), dtype="<i8")
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    words_kept = 1 << min(MAP_BITS - 6, max(4, int(words.num_rows).bit_length() - 1))
    return np.bitwise_or.reduce(out.reshape(-1, words_kept), axis=0).view(np.uint8)


def in_map(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``values`` may be in the map; never false for one that is."""
    slot = (values & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def only_mapped(rows: DataFrame, column: str, bits: np.ndarray) -> DataFrame:
    """Rows whose long ``column`` may be in the map: a filter before a join, so that the join moves little else."""
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(column)
            yield batch.filter(pa.array(in_map(shared.value, values.fill_null(0).to_numpy().view(np.uint64)) & ~values.is_null().to_numpy(zero_copy_only=False)))

    return rows.mapInArrow(keep, rows.schema)
