"""Corpus jobs as functions of (spark, tables_dir), each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import attention_lm, fingerprints, infill, language, lengths, mixing, neighbours, ngram_join, packing, repeats, sketch_join, token_pairs, toxicity
from pricelake.llm.tokens import tokenizer_file


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def split_of(parts: int) -> Column:
    """Which of ``parts`` equal splits a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that a mix of all sources takes, with sources weighed 5, 2, 1 in turn and at most 3 epochs."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")), size=F.col("words"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity (0 to 3) of every document, and whether it counts as toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train_severity(docs, table(spark, tables_dir, "labels"))
    return toxicity.grade_toxicity(docs, model).select("doc.doc_id", "expected_severity", "toxic")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language(docs, split_of(3) != 1)
    held_out = (split_of(3) == 1).alias("held_out")
    return language.predict_language(docs, model).select("doc_id", held_out, "lang_pred", "score", "rejected")


def context_limit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    return lengths.context_limit_counts(lengths.token_lengths(table(spark, tables_dir, "documents"), tokenizer_file()))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every vector whose vec_id is divisible by 50."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version edited with the next document's text, and how alike they are."""
    return fingerprints.fingerprint_edits(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 of their 4-word shingles."""
    return ngram_join.similar_documents(table(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that also occur elsewhere."""
    found = repeats.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under an attention model and a word baseline; a seventh is held out."""
    return attention_lm.score_documents(table(spark, tables_dir, "documents"), split_of(7) == 2, tokenizer_file())


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rewritten so that its middle comes last, with digests of the output and of the text rebuilt from it."""
    found = infill.fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                        digest(infill.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer go together in every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = token_pairs.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.select("doc.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies by their 3-word shingles, and the one document of each that stays."""
    return sketch_join.near_duplicates(table(spark, tables_dir, "documents"), ngram_join.Similarity(n=3, percent=85))
