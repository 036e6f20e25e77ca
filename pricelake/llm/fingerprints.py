"""Document fingerprints that can be subtracted to see what an edit changed.

A text's paragraphs, cut further at sentence ends, are hashed to 64-bit
digests and added to the cells of an invertible Bloom lookup table. The cells
of two versions subtract; what both share cancels out, and peeling cells that
hold a single digest recovers the digests that differ. When too many differ
for the cells, both versions are sketched again with four times as many.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import text_slices

CELLS = 24
HASHES = 3
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0xD6E8FEB86659FD93))


def paragraph_digests(text: str) -> np.ndarray:
    """Distinct digests of a text's pieces; the n-th copy of a piece has a digest of its own."""
    pieces = text.replace(". ", ".\n").replace("! ", "!\n").replace("? ", "?\n").split("\n")
    digests = np.sort(np.array([xxhash.xxh3_64_intdigest(p) for p in pieces if p], dtype=np.uint64))
    if len(digests) > 1:
        first = np.concatenate([[True], digests[1:] != digests[:-1]])
        if not first.all():
            places = np.arange(len(digests))
            digests = digests + (places - np.maximum.accumulate(np.where(first, places, 0))).astype(np.uint64) * MIX[0]
    return digests


def mixed(digests: np.ndarray, which: int) -> np.ndarray:
    out = digests * MIX[which]
    return (out ^ (out >> np.uint64(31))) * MIX[(which + 1) % 4]


@dataclass
class Sketch:
    """Per cell: how many digests, their sum, and the sum of their checks (sums wrap at 64 bits)."""

    counts: np.ndarray
    sums: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, digests: np.ndarray, cells: int = CELLS) -> Sketch:
        sketch = cls(np.zeros(cells, np.int64), np.zeros(cells, np.uint64), np.zeros(cells, np.uint64))
        sketch.add(digests, 1)
        return sketch

    def add(self, digests: np.ndarray, sign: int) -> None:
        part = len(self.counts) // HASHES
        check = mixed(digests, 3)
        for which in range(HASHES):  # each hash has its own third of the cells
            cell = ((mixed(digests, which) >> np.uint64(33)) % np.uint64(part)).astype(np.int64) + which * part
            np.add.at(self.counts, cell, sign)
            for cells, values in ((self.sums, digests), (self.checks, check)):
                (np.add if sign > 0 else np.subtract).at(cells, cell, values)

    def minus(self, other: Sketch) -> Sketch:
        return Sketch(self.counts - other.counts, self.sums - other.sums, self.checks - other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Digests only the first and only the second version has; None if the cells hold too many."""
        mine: list[np.ndarray] = []
        theirs: list[np.ndarray] = []
        while True:
            more = False
            for sign, found in ((1, mine), (-1, theirs)):
                with np.errstate(over="ignore"):
                    alone = np.flatnonzero(self.counts == sign)
                    digests = self.sums[alone] * np.uint64(sign % (1 << 64))
                    digests = np.unique(digests[self.checks[alone] * np.uint64(sign % (1 << 64)) == mixed(digests, 3)])
                if len(digests):
                    found.append(digests)
                    self.add(digests, -sign)
                    more = True
            if not more:
                break
        if self.counts.any() or self.sums.any() or self.checks.any():
            return None
        join = lambda found: np.concatenate(found) if found else np.empty(0, np.uint64)
        return join(mine), join(theirs)

    def text(self) -> str:
        return base64.b85encode(self.counts.astype("<i4").tobytes() + self.sums.tobytes() + self.checks.astype("<u4").tobytes()).decode()


def changed_digests(a: np.ndarray, b: np.ndarray, sketches: tuple[Sketch, Sketch] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Digests only ``a`` and only ``b`` has, from subtracted sketches that grow until they can be peeled."""
    cells = CELLS
    while True:
        if abs(len(a) - len(b)) < cells:  # at least so many differ
            first, second = sketches if sketches and cells == CELLS else (Sketch.of(a, cells), Sketch.of(b, cells))
            if (found := first.minus(second).peel()) is not None:
                return found
        cells *= 4


def likeness(a: np.ndarray, b: np.ndarray, sketches: tuple[Sketch, Sketch] | None = None) -> float:
    """Shared digests over all digests, 0 to 1; two texts without any are alike."""
    differ = sum(map(len, changed_digests(a, b, sketches)))
    return 1.0 if not len(a) + len(b) else (len(a) + len(b) - differ) / (len(a) + len(b) + differ)


def beside_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents to ``parts`` partitions by ranges of doc_id, in order, each closed by the next range's first row.

    Returns (closing, doc_id, text); the last range is closed by the first
    document of all. Each text moves once, and one more per partition.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text")
    cuts = rows.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 100 * parts)).first()[0] or []
    inner = F.array(*map(F.lit, sorted(set(cuts))[:-1])).cast("array<long>")
    rows = rows.withColumn("part", F.size(F.filter(inner, lambda cut: cut < F.col("doc_id"))))
    firsts = sorted(map(tuple, rows.groupBy("part").agg(F.min("doc_id")).collect()))  # a row per partition
    closes = F.array(*[F.struct(F.lit(first).alias("doc_id"), F.lit(firsts[i - 1][0]).alias("part")) for i, (_, first) in enumerate(firsts)])
    if not firsts:
        return rows.select(F.lit(False).alias("closing"), "doc_id", "text")
    before = F.get(F.filter(closes, lambda x: x["doc_id"] == F.col("doc_id")), 0)["part"]
    places = F.array(F.struct(F.lit(False).alias("closing"), F.col("part").alias("part")), F.struct(F.lit(True).alias("closing"), before.alias("part")))
    return (rows.withColumn("place", F.explode(F.filter(places, lambda x: x["part"].isNotNull())))
            .repartitionById(parts, F.col("place.part")).select("place.closing", "doc_id", "text")
            .sortWithinPartitions("closing", "doc_id", "text"))


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document and an edited version that runs into the next document.

    The edit replaces the last floor(n_chars / 2) code points by the first as
    many of the next document by doc_id (all, if it is shorter); the first
    document follows the last. A null text counts as empty. Documents that
    share a doc_id are ordered by text; a null doc_id comes first and is
    returned as null. An empty table gives no rows.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in text_slices(batches):
            out = []
            for closing, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("closing", "doc_id", "text"))):
                text = text or ""
                digests = paragraph_digests(text)
                row = (doc_id, text, digests, Sketch.of(digests))
                if last is not None:
                    old_id, old, old_digests, old_sketch = last
                    half = len(old) // 2
                    edited = old[: len(old) - half] + text[:half]
                    edited_digests = paragraph_digests(edited)
                    edited_sketch = Sketch.of(edited_digests)
                    out.append((None if old_id == -(1 << 63) else old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_sketch.text(), edited_sketch.text(),
                                likeness(old_digests, edited_digests, (old_sketch, edited_sketch)), likeness(old_digests, digests, (old_sketch, row[3]))))
                last = row
                if closing:  # only the first closing row follows the last document
                    last = None
                    break
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(FIELDS.names, x)) for x in out], schema=FIELDS)
            if last is None:
                break
        for _ in batches:
            pass

    return beside_next(docs, parts).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                               "edited_fingerprint string, near_edited double, near_next double")


FIELDS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
