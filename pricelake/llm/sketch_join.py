"""Find near copies through SetSketch registers.

A register holds how low the lowest exponential hash of a document's n-grams
is, on an exponentially spaced scale that is cut off at both ends. The
register of a union is the larger of its parts' registers, so long texts are
sketched piece by piece. Documents with equal registers throughout one band
meet; how likely their registers are at each similarity, given the sizes of
both sets, says which pairs are worth reading, and those are judged on their
whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.blocks import linked_by_key, spanning_pairs
from pricelake.llm.ngram_join import Similarity, WordHashes, compared, distinct_sets, ngram_set, only_shared, verified_links, with_components
from pricelake.llm.shared import written
from pricelake.llm.text import text_slices

#: Ratio of neighbouring steps of the registers' scale, and the lowest hash that it still tells apart.
BASE, LOWEST_RATE = 1.001, 20.0
#: Two sets of similarity 0.8 agree in no band with a probability of 1 in 10,000, of 0.85 in 1 in a million.
BANDS, BAND_REGISTERS = 24, 5
#: Pairs are read if their likeliest similarity is at most this far below the limit: over five standard errors.
MARGIN = 0.2
MULTIPLIERS = np.random.default_rng(23).integers(1 << 20, 1 << 31, BANDS * BAND_REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def sketch(grams: np.ndarray, at_once: int = 2048) -> np.ndarray:
    """The registers of a set of 64-bit hashes."""
    lowest = np.full(len(MULTIPLIERS), np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), at_once):
        np.minimum(lowest, (short[start : start + at_once] * MULTIPLIERS).min(axis=1), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential / LOWEST_RATE) / log(BASE)), 0, (1 << 16) - 1).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of registers."""
    bands = registers.reshape(len(registers), BANDS, BAND_REGISTERS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_REGISTERS):
        key = (key ^ bands[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def likely_similar(registers: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of rows have their likeliest Jaccard similarity at ``similarity`` or above.

    Given both sizes, each register of a pair is higher on one side, on the
    other, or equal, with probabilities that depend on the similarity alone.
    The likelihood has one peak, so its slope at ``similarity`` tells on
    which side the peak lies.
    """
    higher = np.concatenate([(registers[i : i + 1, None] > registers[None]).sum(-1) for i in range(len(registers))])
    share = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    possible = np.minimum(share, share.T) >= similarity * np.maximum(share, share.T)
    scale = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = 1 - np.maximum(x, 1e-12) * scale
        return -np.log(rest) / log(BASE), scale / rest / log(BASE)

    (up, up_slope), (down, down_slope) = chance(share - share.T * similarity), chance(share.T - share * similarity)
    equal = registers.shape[1] - higher - higher.T
    slope = equal * (share.T * up_slope + share * down_slope) / np.maximum(1 - up - down, 1e-12) - higher * share.T * up_slope / up - higher.T * share * down_slope / down
    return possible & (slope >= 0)


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the whole set, its registers and its band keys."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        words = WordHashes()
        for part in text_slices(batches):
            sets = [ngram_set(text, n, words) for text in part.column("text").to_pylist()]
            registers = np.stack([sketch(grams) for grams in sets])
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32)), pa.array(band_keys(registers).ravel()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                                              pa.array([x.tobytes() for x in registers], pa.binary()), bands], names=["doc_id", "n_shingles", "digest", "registers", "bands"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(n=5, percent=80)) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept (whether that is its own) for every document.

    ``docs`` needs doc_id (unique where not null) and text. Upper-case A-Z
    reads as lower case. A document without words, or with a null text, is
    linked with nothing and kept; so is a row with a null doc_id, which gets no
    component. Documents with equal sets are linked without a sketch. An empty
    table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = written(sketches(docs, rule.n), "set-sketches")
    shared = only_shared(distinct_sets(profiles), "bands")
    keyed = written(shared.select("id", F.col("id").alias("part"), F.col("n_shingles").alias("weight"), F.explode("bands").alias("key")), "shared-bands")
    held = profiles.where("doc_id is not null").select(F.col("doc_id").alias("id"), F.struct("registers", "n_shingles").alias("held"))

    def pairs(ids: np.ndarray, rows: list[dict], parts: np.ndarray) -> list[tuple[int, int]]:
        registers = np.frombuffer(b"".join(r["registers"] for r in rows), np.uint16).reshape(len(rows), -1)
        near = likely_similar(registers, np.array([r["n_shingles"] for r in rows], dtype=np.float64), rule.percent / 100 - MARGIN)
        return spanning_pairs(ids, near, parts)

    near = linked_by_key(keyed, lambda placed: compared(placed, held, pairs))
    found = with_components(profiles, verified_links(docs, near, profiles, rule))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
