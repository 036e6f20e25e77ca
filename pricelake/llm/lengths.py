"""Token counts of a corpus for every context limit, from an exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.shared import written
from pricelake.llm.text import text_slices
from pricelake.llm.tokens import word_ids


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(tokens) of every document's whole text; 0 for a null or empty one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_path)
        for part in text_slices(batches):
            lengths = np.array([len(x) for x in encoder.encode(part.column("text").to_pylist())], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(lengths)], names=["tokens"])

    return docs.select("text").mapInArrow(measure, "tokens long")


def context_limit_counts(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """Answers for every context limit at which they change, one row per encoded length.

    Row ``context_limit`` = L holds: documents of exactly L tokens, documents
    and tokens beyond or at L (suffix sums), the tokens kept when every
    document is cut to L, the share of documents that fit whole (L is that
    quantile), and the corpus totals. Between two rows the kept tokens grow by
    ``documents_longer`` per token of limit, so any other limit follows
    exactly. An empty table gives no rows.

    Lengths are summed within blocks first, so no task sorts all of them.
    """
    counts = lengths.groupBy(F.col("tokens").alias("context_limit")).agg(F.count("*").alias("documents"))
    counts = written(counts, "length-counts").withColumn("block", F.floor(F.col("context_limit") / block))  # used twice, measured once
    tokens = F.col("documents") * F.col("context_limit")
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_later"),
                           F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later"),
                           F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("all_tokens"))
    onward = Window.partitionBy("block").orderBy(F.desc("context_limit"))
    reach = counts.join(blocks, "block").select(
        "context_limit", "documents",
        (F.sum("documents").over(onward) + F.col("d_later")).alias("documents_at_least"),
        (F.sum(tokens).over(onward) + F.col("t_later")).alias("tokens_at_least"), "all_documents", "all_tokens")
    longer = F.col("documents_at_least") - F.col("documents")
    kept = F.col("all_tokens") - F.col("tokens_at_least") + F.col("documents_at_least") * F.col("context_limit")
    return reach.select("context_limit", "documents", "documents_at_least", longer.alias("documents_longer"), "tokens_at_least",
                        kept.alias("truncated_tokens"), ((F.col("all_documents") - longer) / F.col("all_documents")).alias("share_whole"),
                        F.col("all_documents").alias("total_documents"), F.col("all_tokens").alias("total_tokens"))
