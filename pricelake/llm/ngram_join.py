"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Documents with equal sets are one row from the start. Two sets can only be
similar if they share one of the first few of their n-grams, in any order
that holds for all sets; how few follows from the set's size. Sets that share
an early n-gram meet in blocks, where a document by n-gram incidence matrix
times its transpose gives their overlaps, and pairs below the overlap that
their sizes require are discarded. That is done twice: first with n-grams
folded into a few columns, which bounds every overlap from above and moves
only short bitmaps, then with the texts of the documents that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.blocks import linked_by_key, spanning_pairs
from pricelake.llm.shared import in_map, membership_map, only_mapped, written
from pricelake.llm.text import bounded_sample, text_slices
from pricelake.operators.components import connected_components

ODD = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                                  0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]
#: n-grams that the documents of one block hold together, about.
BLOCK_NGRAMS = 400_000
#: Rows of a block's matrix that are judged at once, which bounds the memory for it.
ROWS_AT_ONCE = 256


class WordHashes(dict):
    def __missing__(self, word: bytes) -> bytes:
        import xxhash

        value = self[word] = xxhash.xxh3_64_digest(word)
        return value


def ngram_set(text: str | None, n: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``n`` words; all words as one run if there are fewer."""
    if len(words) > 300_000:
        words.clear()
    found = np.frombuffer(b"".join(map(words.__getitem__, (text or "").encode("utf-8", "replace").lower().split())), dtype=">u8").astype(np.uint64)
    if not len(found):
        return found
    width = min(n, len(found))
    total = np.full(len(found) - width + 1, np.uint64(width))
    for i in range(width):
        total = (total ^ found[i : len(found) - width + 1 + i]) * ODD[i % len(ODD)]
        total ^= total >> np.uint64(29)
    return np.unique(total)


@dataclass(frozen=True)
class Similarity:
    """Sets of n-grams link when 100 * overlap >= percent * union."""

    n: int = 4
    percent: int = 85

    def early(self, size: int) -> int:
        """So many first n-grams of a set hold one of any linked set's first n-grams."""
        return size - -(-size * self.percent // 100) + 1

    def linked(self, overlap, size_a, size_b):
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def overlaps(sets: list[np.ndarray], rows: np.ndarray, columns_at_once: int = 1024) -> np.ndarray:
    """Overlap counts of the sets numbered in ``rows`` with all sets.

    Those rows of the incidence matrix times the whole matrix's transpose, summed over blocks of n-grams.
    """
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.full(len(sets), -1)
    place[rows] = np.arange(len(rows))
    wanted = place[owner] >= 0
    seen = (np.bincount(column) > 1) & (np.bincount(column[wanted], minlength=int(column.max()) + 1) > 0)  # others add nothing between two sets
    owner, column = owner[seen[column]], (np.cumsum(seen) - 1)[column[seen[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(rows), len(sets)), dtype=np.float32)
    for first in range(0, int(seen.sum()), columns_at_once):
        a, b = np.searchsorted(column, [first, first + columns_at_once])
        part = np.zeros((len(sets), min(columns_at_once, int(seen.sum()) - first)), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        total += part[rows] @ part.T
    return total


def folded_row(grams: np.ndarray) -> bytes:
    """A set's row of the incidence matrix with its columns folded into 2 to 4 bits for each n-gram, and 64 at least."""
    columns = 1 << max(6, (2 * len(grams) - 1).bit_length())
    row = np.zeros(columns, dtype=bool)
    row[(grams & np.uint64(columns - 1)).astype(np.int64)] = True
    return np.packbits(row, bitorder="little").tobytes()


def may_link(rows: list[bytes], sizes: np.ndarray, rule: Similarity, columns_at_once: int = 1024) -> np.ndarray:
    """Which pairs of sets their folded rows allow to link; true for every pair that does.

    An n-gram in a column that the other set leaves empty isn't shared, so
    overlaps are at most the set's size less the number of such columns.
    Linked sets differ so little in size that one is folded once more at most.
    """
    near = np.zeros((len(rows), len(rows)), dtype=bool)
    widths = np.array([len(r) for r in rows])
    for width in np.unique(widths):
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        both = np.concatenate([own, wider])
        packed = np.frombuffer(b"".join(rows[i] for i in both), np.uint8)
        packed = np.concatenate([packed[: len(own) * width].reshape(-1, width), np.bitwise_or(*packed[len(own) * width :].reshape(-1, 2, width).transpose(1, 0, 2))])
        shared = np.zeros((len(own), len(both)), dtype=np.float32)
        for first in range(0, width, columns_at_once // 8):
            part = np.unpackbits(packed[:, first : first + columns_at_once // 8], axis=1).astype(np.float32)
            shared += part[: len(own)] @ part.T
        filled = np.bitwise_count(packed).sum(axis=1, dtype=np.float32)
        for first in range(0, len(own), ROWS_AT_ONCE):
            at = slice(first, min(first + ROWS_AT_ONCE, len(own)))
            a, b = sizes[own[at], None], sizes[None, both]
            found = rule.linked(np.minimum(a - filled[at, None], b - filled[None, :]) + shared[at], a, b)
            near[np.ix_(own[at], both)] |= found
            near[np.ix_(both, own[at])] |= found.T
    return near


def links_in_block(ids: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, rule: Similarity) -> list[tuple[int, int]]:
    """Pairs that join the block's linked documents, at most two for each (not every link of it).

    Documents with equal ``parts`` are known to be joined, so those of the
    block's largest part are compared only with the others.
    """
    _, part, members = np.unique(parts, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(part != members.argmax())
    if not len(rows):
        return []
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    near = np.zeros((len(sets), len(sets)), dtype=bool)
    shared = overlaps(sets, rows)
    for first in range(0, len(rows), ROWS_AT_ONCE):
        at = slice(first, first + ROWS_AT_ONCE)
        near[rows[at]] = rule.linked(shared[at].astype(np.float64), sizes[rows[at], None], sizes[None, :])
    return spanning_pairs(ids, near, parts)


def ngram_profiles(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Per row: doc_id, n_shingles, a digest of the whole set, its first n-grams and its folded row.

    The order puts n-grams that are frequent in a sample last, so that
    passages common to many documents do not bring them together. Any order
    gives the same links; a better one gives fewer comparisons.
    """
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for part in text_slices(batches):
            found = np.concatenate([ngram_set(t, rule.n, words) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["gram"])

    sample = bounded_sample(docs.select("doc_id", "text"), F.col("doc_id"), 10_000).select("text")
    often = (sample.mapInArrow(grams, "gram long").groupBy("gram").count().where("count >= 4").orderBy(F.desc("count"), "gram").limit(200_000).toArrow())
    frequent = docs.sparkSession.sparkContext.broadcast(np.sort(often["gram"].to_numpy().view(np.uint64)))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        words, late = WordHashes(), frequent.value
        for part in text_slices(batches):
            sizes, digests, firsts, folded = [], [], [], []
            for text in part.column("text").to_pylist():
                found = ngram_set(text, rule.n, words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                folded.append(folded_row(found))
                if len(late):
                    common = late[np.minimum(np.searchsorted(late, found), len(late) - 1)] == found
                    found = np.concatenate([found[~common], found[common]])
                firsts.append(found[: rule.early(len(found)) if len(found) else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(firsts, pa.list_(pa.int64())), pa.array(folded, pa.binary())], names=["doc_id", "n_shingles", "digest", "early", "folded"])

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, digest binary, early array<long>, folded binary")


def only_shared(sets: DataFrame, column: str = "early") -> DataFrame:
    """(id, n_shingles, ``column``) with only those of the column's values that another set has among its own."""
    counts = sets.select(F.explode(column).alias("value")).groupBy("value").count().where("count > 1")
    shared = sets.sparkSession.sparkContext.broadcast(membership_map(counts, "value"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ends = batch.column(column).flatten().to_numpy(), np.cumsum(batch.column(column).value_lengths().to_numpy())
            keep = in_map(shared.value, values.view(np.uint64))
            offsets = pa.array(np.concatenate([[0], np.concatenate([[0], np.cumsum(keep)])[ends]]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_shingles"), pa.ListArray.from_arrays(offsets, pa.array(values[keep]))],
                                             names=["id", "n_shingles", column])

    return sets.select("id", "n_shingles", column).mapInArrow(reduce, f"id long, n_shingles long, {column} array<long>")


def distinct_sets(profiles: DataFrame) -> DataFrame:
    """The profiles with n-grams and an id, one for each distinct set, under the smallest ``id`` that has it."""
    own = profiles.where("n_shingles > 0 and doc_id is not null")
    return own.withColumnRenamed("doc_id", "id").join(own.groupBy("digest").agg(F.min("doc_id").alias("id")).select("id"), "id", "left_semi")


def with_components(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every profile, from links between distinct sets."""
    groups = connected_components(links, "a", "b")
    own = profiles.where("n_shingles > 0 and doc_id is not null")
    parts = own.groupBy("digest").agg(F.min("doc_id").alias("id")).join(groups, F.col("id") == F.col("node"), "left")
    found = own.select("doc_id", "digest").join(parts.select("digest", F.coalesce("component", "id").alias("part")), "digest")
    return (profiles.select("doc_id", "n_shingles").join(found.select(F.col("doc_id").alias("own_id"), "part"), F.col("doc_id") == F.col("own_id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("component_id")))


def similar_documents(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) for every document.

    ``docs`` needs doc_id (unique where not null) and text. Upper-case A-Z
    reads as lower case. A document without words, or with a null text, has no
    n-grams and is linked with nothing. Rows with a null doc_id keep their
    count and get no component. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = written(ngram_profiles(docs, rule), "ngram-profiles")
    rows = profiles.where("doc_id is not null").select(F.col("doc_id").alias("id"), F.struct("folded", "n_shingles").alias("held"))
    kept = written(only_shared(distinct_sets(profiles)), "ngram-sets")

    # First by two shared n-grams of each set, which joins most groups of near copies; then what their other early n-grams bring together.
    compare = lambda placed: compared(placed, rows, lambda ids, held, parts: spanning_pairs(
        ids, may_link([h["folded"] for h in held], np.array([h["n_shingles"] for h in held], dtype=np.float64), rule), parts))
    sets = kept.select("id", F.col("id").alias("part"), F.col("n_shingles").alias("weight"), F.explode(F.slice("early", 1, 2)).alias("key"))
    near = linked_by_key(fitting(sets, rule), compare)
    sets = (kept.join(connected_components(near, "a", "b"), F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("part"), F.col("n_shingles").alias("weight"), F.explode("early").alias("key")))
    apart = sets.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("key")
    near = near.unionByName(linked_by_key(fitting(written(sets.join(apart, "key", "left_semi"), "early-ngrams"), rule), compare))
    return with_components(profiles, verified_links(docs, near, profiles, rule))


def verified_links(docs: DataFrame, near: DataFrame, sizes: DataFrame, rule: Similarity) -> DataFrame:
    """Links between documents that the pairs (a, b) of ``near`` connect, judged on their whole sets; they join all that link.

    ``sizes`` has doc_id and n_shingles. A document's text moves to one block, unless its group fills several.
    """
    keyed = connected_components(near, "a", "b").join(sizes, F.col("node") == F.col("doc_id"))
    keyed = written(keyed.select(F.col("node").alias("id"), F.col("node").alias("part"), F.col("n_shingles").alias("weight"), F.col("component").alias("key")), "near-groups")
    words = WordHashes()
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("held"))
    return linked_by_key(keyed, lambda placed: compared(placed, texts, lambda ids, held, parts: links_in_block(
        ids, [ngram_set(text, rule.n, words) for text in held], parts, rule)), BLOCK_NGRAMS)


def fitting(keyed: DataFrame, rule: Similarity) -> DataFrame:
    """Leave out sets for which no other set with the same key has a size that allows a link."""
    by_size = Window.partitionBy("key").orderBy("weight", "id")
    fits = lambda small, large: F.coalesce(100 * small >= rule.percent * large, F.lit(False))
    size = F.col("weight")
    return (keyed.withColumn("smaller", F.lag("weight").over(by_size)).withColumn("larger", F.lead("weight").over(by_size))
            .where(fits(F.col("smaller"), size) | fits(size, F.col("larger"))).drop("smaller", "larger"))


def compared(placed: DataFrame, held: DataFrame, pairs: Callable[[np.ndarray, list, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that ``pairs`` finds in each block of ``placed`` (id, part, block) between what ``held`` (id, held) has of its members."""
    placed = written(placed.groupBy("id", "part").agg(F.collect_set("block").alias("blocks")), "placed")

    def join(block: pa.Table) -> pa.Table:
        found = pairs(block["id"].to_numpy(), block["held"].to_pylist(), block["part"].to_numpy())
        return pa.table([pa.array([p[0] for p in found], pa.int64()), pa.array([p[1] for p in found], pa.int64())], names=["a", "b"])

    rows = only_mapped(held, "id", membership_map(placed, "id")).join(placed, "id")
    return (rows.select("id", "part", "held", F.explode("blocks").alias("block")).select("id", "part", "held", "block.*")
            .groupBy("key", "i", "j").applyInArrow(join, "a long, b long").distinct())
