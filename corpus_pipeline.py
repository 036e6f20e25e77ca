"""Turn a documents table into packed training sequences, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages
repeated across documents are cut out, the sources are mixed to target
weights, and the mix is packed into token sequences. ``run`` writes every
stage as Parquet in the shared folder and reads it again for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import mixing, ngram_join, packing, repeats, toxicity
from pricelake.llm.shared import written
from pricelake.llm.tokens import tokenizer_file

#: Near copies share at least 80 % of their runs of five words.
NEAR_COPIES = ngram_join.Similarity(n=5, percent=80)
#: Repeated passages of over 50 words are cut out.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, doesn't call toxic."""
    model = toxicity.train_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.grade_toxicity(docs, model).where(~F.col("toxic")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest doc_id, and all rows that have none.

    Rows are told apart by a number of their own, as a doc_id may be null or repeat.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = ngram_join.similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), NEAR_COPIES)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    groups = written(groups, "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(groups.join(kept, "row", "left_anti").select("row"), "row", "left_anti").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words, or of 400 bytes, that occur more than once; a document may end up empty."""
    found = repeats.remove_repeats(docs, whole_characters=True, words=PASSAGE_WORDS)
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select([changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of its source takes it."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, each placed in a sequence of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}-{name}")
        docs = spark.read.parquet(f"{folder}/{place}-{name}")
    return docs
