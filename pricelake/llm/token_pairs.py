"""Align two tokenizers' tokens and count, over all documents, which token ids go together.

Both tokenizers cut the same bytes. Wherever tokens of both end, a group ends,
and every token of one tokenizer is linked with every token of the other in
its group. The ids that ever get linked are few against the corpus, so a
minimal perfect hash numbers them without gaps: tasks count in dense vectors,
vectors are summed as a tree, and a second pass over the documents looks its
links up by the same hash, where the stored id pair proves each hit.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm.shared import written
from pricelake.llm.text import text_slices

#: Id pairs of one table; with more, the documents are read once for each table.
TABLE_PAIRS = 1 << 22
#: Counts that travel in one row while vectors are summed.
CHUNK = 1 << 15
#: Bytes of token ids that a Python task aligns at once.
SLICE_IDS = 1 << 19
#: Links of one group from which on equal tokens are counted instead of listed.
LARGE_GROUP = 1 << 10
#: A blank after white space, where a text can't be cut without changing its tokens.
JOINED_BLANK = re.compile(r"\s ")
CUT = re.compile(r"(?<=\S)(?= )")


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class TokenPairCodec:
    """Ids of both tokenizers for whole texts, each preceded by a blank.

    Neither tokenizer joins characters across a blank that follows a
    character other than white space, so texts are cut there and the pieces'
    ids remembered, within ``held_chars``.
    """

    def __init__(self, byte_level_file: str, piece_file: str, held_chars: int = 4_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        values = byte_level_values()
        self.a_bytes = [bytes(values[c] for c in token) if (token := self.a.id_to_token(i)) and all(c in values for c in token) else b"" for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.IsByte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.b.IdToPiece, range(self.b.GetPieceSize())))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table], dtype=np.int32) for table in (self.a_bytes, self.b_bytes))
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.changed: set[str] = set()
        self.again: set[str] = set()
        self.held, self.held_chars = 0, held_chars

    def pieces(self, text: str) -> list[str]:
        """The text's pieces, each without the blank that it starts with."""
        if JOINED_BLANK.search(" " + text):
            return [piece[1:] for piece in CUT.split(" " + text)]
        return text.split(" ")

    def learn(self, pieces: set[str]) -> None:
        if self.held > self.held_chars:  # keep what has been met again
            self.known_a, self.known_b = ({p: known[p] for p in self.again} for known in (self.known_a, self.known_b))
            self.changed &= self.again
            self.held, self.again = sum(map(len, self.known_a)), set()
            if self.held > self.held_chars // 2:
                self.known_a, self.known_b, self.changed, self.held = {}, {}, set(), 0
        self.again |= pieces & self.known_a.keys()
        new = list(pieces - self.known_a.keys())
        for start in range(0, len(new), 4096):
            part = new[start : start + 4096]
            for piece, a, b in zip(part, self.a.encode_batch_fast([" " + p for p in part], add_special_tokens=False), self.b.encode(part, num_threads=1)):
                b = b if piece else [self.b.PieceToId("▁")]  # no blank is put before an empty text
                data = (" " + piece).encode()
                if b"".join(map(self.a_bytes.__getitem__, a.ids)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
                    self.changed.add(piece)
                self.known_a[piece], self.known_b[piece] = array("I", a.ids).tobytes(), array("I", b).tobytes()
                self.held += len(piece)

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Both tokenizers' ids (little-endian, 32 bits) of each text; none for an empty text or one that either doesn't keep."""
        split = [self.pieces(text) if text else [] for text in texts]
        distinct = set().union(*split)
        self.learn(distinct)
        if not distinct.isdisjoint(self.changed):
            split = [pieces if self.changed.isdisjoint(pieces) else [] for pieces in split]
        return tuple([b"".join(map(known.__getitem__, pieces)) for pieces in split] for known in (self.known_a, self.known_b))


@lru_cache(maxsize=1)
def codec(byte_level_file: str, piece_file: str) -> TokenPairCodec:
    """The worker's shared codec of two tokenizer files."""
    return TokenPairCodec(byte_level_file, piece_file)


@dataclass
class Alignment:
    """Both tokenizers' tokens of several documents in a row, cut into groups."""

    a: np.ndarray
    b: np.ndarray
    doc_a: np.ndarray
    doc_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray

    @classmethod
    def of(cls, a: list[bytes], b: list[bytes], a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
        ids = [np.frombuffer(b"".join(x), "<u4") for x in (a, b)]
        docs = [np.repeat(np.arange(len(x)), [len(y) // 4 for y in x]) for x in (a, b)]
        ends = [np.cumsum(sizes[i], dtype=np.int64) for sizes, i in zip((a_sizes, b_sizes), ids)]
        total = int(ends[0][-1]) if len(ends[0]) else 0
        ended = np.zeros((2, total + 1), dtype=bool)
        for mark, end in zip(ended, ends):
            mark[end] = True
        return cls(*ids, *docs, ended[1][ends[0]], ended[0][ends[1]])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, id pair, times) of every link; an id pair is a * 2**32 + b."""
        group_a, group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        in_a, in_b = (np.bincount(g) if len(g) else np.zeros(0, np.int64) for g in (group_a, group_b))
        large = in_a * in_b > LARGE_GROUP
        times = np.where(large, 0, in_b)[group_a]
        at = np.repeat((np.cumsum(in_b) - in_b)[group_a], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        key = (np.repeat(self.a, times).astype(np.int64) << 32) | self.b[at]
        parts = [(np.repeat(self.doc_a, times), key, np.ones(len(key), dtype=np.int64))]
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        for g in np.flatnonzero(large):
            a, n = np.unique(self.a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
            b, m = np.unique(self.b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
            key = ((a.astype(np.int64) << 32)[:, None] | b).ravel()
            parts.append((np.full(len(key), self.doc_a[first_a[g]]), key, np.outer(n, m).ravel()))
        return tuple(map(np.concatenate, zip(*parts)))

    def texts(self, count: int, words: list[str]) -> list[str]:
        """For each of ``count`` documents, its groups as 'a1,a2|b1;a3|b2,b3' in decimal ids; ``words`` are the ``numerals``."""
        before_a, before_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        upto_a, upto_b = np.flatnonzero(self.last_a) + 1, np.flatnonzero(self.last_b) + 1
        codes = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        codes[np.arange(len(self.a)) + np.concatenate([[0], upto_b])[before_a]] = self.a * np.int64(4) + self.last_a
        codes[np.arange(len(self.b)) + upto_a[before_b]] = self.b * np.int64(4) + 2 + self.last_b
        ends = np.cumsum(np.bincount(self.doc_a, minlength=count) + np.bincount(self.doc_b, minlength=count)).tolist()
        marked = codes.tolist()
        return ["".join(map(words.__getitem__, marked[start:end]))[:-1] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def numerals(count: int) -> list[str]:
    """Decimal ids with each mark that can follow: ',' or '|' for the first tokenizer, ',' or ';' for the second."""
    return [f"{i}{mark}" for i in range(count) for mark in ",|,;"]


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps or collisions.

    Each level hashes the keys that are left into a bitmap and keeps those
    that are alone in their slot; a key's number is the count of set bits
    before its own. Keys are stored by number, to tell others from them.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, numbered = keys, 0
        while len(left):
            slots = self.slots(left, len(self.levels), 64 * (len(left) // 32 + 1))
            alone = np.bincount(slots, minlength=64 * (len(left) // 32 + 1)) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, np.cumsum(counts) - counts + numbered))
            numbered += int(counts.sum())
            left = left[~alone[slots]]
        self.keys = np.zeros(0, dtype=np.int64)
        stored = np.empty(numbered, dtype=np.int64)
        stored[self.numbers(keys, verify=False)] = keys
        self.keys = stored

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0x94D049BB133111EB)
        return ((x >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    def numbers(self, keys: np.ndarray, verify: bool = True) -> np.ndarray:
        """Each key's number; -1 for one that isn't stored."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            slot = self.slots(keys[open_], level, 64 * len(bits))
            word, bit = bits[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) > 0
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[hit]] = before[slot[hit] >> 6] + np.bitwise_count(lower[hit])
            open_ = open_[~hit]
            if not len(open_):
                break
        if verify and len(self.keys):
            out[(out < 0) | (self.keys[out] != keys)] = -1
        return out


def encoded(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Every row's other columns as a struct ``doc``, with both tokenizers' ids of its text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(byte_level_file, piece_file)
        for part in text_slices(batches, limit=2 << 20):
            a, b = tokens.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["doc", "a", "b"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"), "text")
    return rows.mapInArrow(encode, f"doc {rows.schema['doc'].dataType.simpleString()}, a binary, b binary")


def linked_pairs(tokens: DataFrame, sizes: tuple) -> DataFrame:
    """Every id pair that some document links, once."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for part in text_slices(batches, "a", SLICE_IDS):
            found = np.unique(Alignment.of(part.column("a").to_pylist(), part.column("b").to_pylist(), *sizes).links()[1])
            at = np.searchsorted(seen, found)
            new = found[(at == len(seen)) | (seen[np.minimum(at, len(seen) - 1)] != found)] if len(seen) else found
            # What a task has sent is remembered within a bound; sending a pair again does no harm.
            seen = np.union1d(seen, new) if len(seen) < TABLE_PAIRS else found
            yield pa.RecordBatch.from_arrays([pa.array(new)], names=["pair"])

    return tokens.select("a", "b").mapInArrow(pairs, "pair long").distinct()


def table_ranges(pairs: DataFrame) -> list[tuple[int, int]]:
    """Ranges of the first tokenizer's ids whose pairs fill tables of about TABLE_PAIRS."""
    by_id = pairs.groupBy(F.shiftright("pair", 32).alias("a")).count().orderBy("a").toArrow()  # a row for each id of a vocabulary
    a, table = by_id["a"].to_numpy(), np.cumsum(by_id["count"].to_numpy()) // TABLE_PAIRS
    return [(int(a[table == t][0]), int(a[table == t][-1])) for t in np.unique(table)] or [(0, 0)]


def document_counts(tokens: DataFrame, table, sizes: tuple, count: int) -> np.ndarray:
    """How many documents link each pair of a table, by the pair's number."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-count // CHUNK) * CHUNK, dtype="<i8")
        for part in text_slices(batches, "a", SLICE_IDS):
            doc, key, _ = Alignment.of(part.column("a").to_pylist(), part.column("b").to_pylist(), *sizes).links()
            number = table.value.numbers(key)
            once = np.unique(doc[number >= 0] * count + number[number >= 0]) % count
            total += np.bincount(once, minlength=len(total))
        chunks = total.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([chunks[i].tobytes() for i in used], pa.binary())], names=["chunk", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(CHUNK, dtype="<i8")
        for counts in rows["counts"]:
            total += np.frombuffer(counts.as_py(), "<i8")
        return pa.table({"chunk": rows["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = tokens.select("a", "b").mapInArrow(vectors, "chunk int, counts binary").withColumn("branch", F.spark_partition_id() % 32)
    # A chunk's vectors are first summed in up to 32 branches, so no task gets those of all partitions.
    branches = parts.groupBy("chunk", "branch").applyInArrow(add, "chunk int, counts binary")
    summed = branches.groupBy("chunk").applyInArrow(add, "chunk int, counts binary").toArrow().to_pydict()
    out = np.zeros((-(-count // CHUNK), CHUNK), dtype=np.int64)
    for chunk, counts in zip(summed["chunk"], summed["counts"]):
        out[chunk] = np.frombuffer(counts, "<i8")
    return out.ravel()[:count]


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How two tokenizers' tokens go together in every document, with corpus-wide counts.

    Returns every row of ``docs`` (which needs doc_id and text) with its columns other than text as a
    struct ``doc``; both tokenizers' ids ``a`` and ``b``, 32 bits each; their
    numbers n_a and n_b; n_groups and the ``groups`` as text like
    'a1,a2|b1;a3|b2'; n_links; n_best, the links whose id pair is the most
    frequent one of its id of the first tokenizer, ties included; and
    count_sum, the links' counts added up. A pair's count is the number of rows
    that link it. A null or empty text, or one that either tokenizer changes,
    has no tokens: numbers are 0 and ``groups`` is empty. Repeated rows count
    each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    tokens = written(encoded(docs, byte_level_file, piece_file), "token-ids")
    vocabularies = codec(byte_level_file, piece_file)
    sizes = vocabularies.a_sizes, vocabularies.b_sizes
    pairs = written(linked_pairs(tokens, sizes), "token-pairs")
    found = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    ranges = table_ranges(pairs)
    for first, last in ranges:
        table = PerfectHash(pairs.where(F.shiftright("pair", 32).between(first, last)).toArrow()["pair"].to_numpy())
        shared = spark.sparkContext.broadcast(table)
        counts = document_counts(tokens, shared, sizes, len(table.keys))
        highest = np.zeros(len(vocabularies.a_sizes), dtype=np.int64)
        np.maximum.at(highest, table.keys >> 32, counts)
        known = spark.sparkContext.broadcast((counts, counts == highest[table.keys >> 32]))
        found = looked_up(found, shared, known, sizes, describe=last == ranges[-1][1])
        if last != ranges[-1][1]:
            found = written(found, "token-links")
    return found


def looked_up(tokens: DataFrame, table, known, sizes: tuple, describe: bool) -> DataFrame:
    """Add a table's links to n_best and count_sum and, with ``describe``, each document's groups and numbers."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = known.value
        for part in text_slices(batches, "a", SLICE_IDS):
            rows = len(part)
            aligned = Alignment.of(part.column("a").to_pylist(), part.column("b").to_pylist(), *sizes)
            doc, key, times = aligned.links()
            number = table.value.numbers(key)
            held = number >= 0
            total = lambda values: np.bincount(doc[held], values[number[held]] * times[held], rows).astype(np.int64)
            columns = [*(part.column(c) for c in ("doc", "a", "b")), *(pa.array(part.column(c).to_numpy() + total(v)) for c, v in (("n_best", best), ("count_sum", counts)))]
            if describe:
                numbers = [np.bincount(x, minlength=rows) for x in (aligned.doc_a, aligned.doc_b, aligned.doc_a[aligned.last_a])]
                columns += map(pa.array, (*numbers, np.bincount(doc, times, rows).astype(np.int64)))
                columns.append(pa.array(aligned.texts(rows, numerals(max(map(len, sizes)))), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    described = [*(T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")), T.StructField("groups", T.StringType())]
    schema = T.StructType([*tokens.schema.fields, *(described if describe else [])])
    return tokens.mapInArrow(look, schema)
