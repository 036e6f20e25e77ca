"""Remove byte passages that occur more than once in a corpus.

A passage is any string of ``length`` bytes. Its bytes are removed wherever
an equal string also starts somewhere else. Suffixes are not sorted: they are
put into intervals with a common prefix, and a round refines only intervals
that are still undecided. Passages can also be measured in words: each word is then
one symbol, its hash, and takes the place of a byte in what follows.

Each string belongs to one anchor inside it, the place with the lowest hash
of a few bytes; equal strings have their anchors at the same place. The
strings of one anchor whose starts lie close together form a unit. All
strings of a unit share their middle (``core``), and all lie in one stretch
(``hull``). A core found once means that none of its strings repeats; a core
whose hulls are all equal means that all do; the rest is cut into smaller
units, down to single strings. Texts are read again in each round instead of
being shuffled; a bitmap of fixed size says which units to cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.ngram_join import WordHashes
from pricelake.llm.shared import held_table, in_map, membership_map, only_mapped, written
from pricelake.llm.text import text_slices

#: Bytes of the grams that anchors are chosen by.
GRAM = 24
#: Words of the grams that anchors are chosen by where words are the symbols.
WORD_GRAM = 8
BLANKS = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
#: String starts handled at once.
STEP = 1 << 19
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
UNIT = "row long, start int, stop int, core long, hull long"


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


class Stretches:
    """Hashes of any stretches of a buffer of bytes or 64-bit symbols, from one running sum."""

    def __init__(self, data: np.ndarray, most: int) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = byte_values()[data] if data.dtype == np.uint8 else data
        np.cumsum(values * powers(BASE, most)[: len(data)], out=self.sums[1:])
        self.back = powers(pow(BASE, -1, 1 << 64), most + 1)

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        total = (self.sums[stop] - self.sums[start]) * self.back[start]
        total ^= total >> np.uint64(32)
        total *= np.uint64(0xD6E8FEB86659FD93)
        return total ^ (total >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest value of each run of ``width`` values, from minima within blocks of that width."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:count], upto[width - 1 : width - 1 + count])


def units(data: np.ndarray, starts: np.ndarray, length: int, gram: int, widths: tuple[int, ...],
          undecided: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """(first start, last start, core, hull) of the smallest units that ``widths`` cut a buffer's strings into.

    ``starts`` marks where a string of ``length`` symbols may start. Of each
    larger unit's smaller ones, only those are made whose core is in the
    bitmap of undecided ones for that width.
    """
    for begin in range(0, len(data) - length + 1, STEP):
        part = data[begin : begin + STEP + length - 1]
        start = np.flatnonzero(starts[begin : begin + len(part) - length + 1])
        if not len(start):
            continue
        stretches = Stretches(part, STEP + length)
        place = np.arange(len(part) - gram + 1)
        # Of equal grams the last one wins: places count down in the low bits.
        low = (1 << 24) - 1
        ranked = (stretches.hashes(place, place + gram) & np.uint64(MASK ^ low)) | (low - place).astype(np.uint64)
        anchor = low - (window_minima(ranked, length - gram + 1)[start] & np.uint64(low)).astype(np.int64)
        for level, width in enumerate(widths):
            cell = (anchor - start) // width
            new = (start[1:] != start[:-1] + 1) | (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])
            first = np.flatnonzero(np.concatenate([[True], new]))
            last = np.concatenate([first[1:], [len(start)]]) - 1
            latest = anchor[first] - cell[first] * width  # where the unit's last string starts if none is cut off
            core = stretches.hashes(latest, latest - width + 1 + length)
            if level == len(undecided):
                yield start[first] + begin, start[last] + begin, core, stretches.hashes(start[first], start[last] + length)
                break
            keep = np.repeat(in_map(undecided[level], core), last - first + 1)
            start, anchor = start[keep], anchor[keep]
            if not len(start):
                break


def text_symbols(text: bytes, words: WordHashes | None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """A text's bytes or, given ``words``, its words' hashes and the byte ranges (from, to) of the words."""
    data = np.frombuffer(text, np.uint8)
    if words is None:
        return data, None, None
    if len(words) > 300_000:
        words.clear()
    edges = np.flatnonzero(np.diff(BLANKS[data], prepend=True, append=True))
    return np.frombuffer(b"".join(map(words.__getitem__, text.split())), dtype=">u8").astype(np.uint64), edges[::2], edges[1::2]


def corpus_units(rows: DataFrame, length: int, gram: int, widths: tuple[int, ...], undecided: list[np.ndarray], by_words: bool) -> DataFrame:
    """The units of all texts of ``rows`` (row, text), as byte ranges of their text."""
    shared = rows.sparkSession.sparkContext.broadcast(undecided)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes() if by_words else None
        for part in text_slices(batches):
            symbols, opens, closes = zip(*(text_symbols(t.encode() if t else b"", words) for t in part.column("text").to_pylist()))
            sizes = np.array([len(x) for x in symbols])
            ends = np.cumsum(sizes)
            data = np.concatenate(symbols)
            starts = np.ones(len(data), bool)
            for end, size in zip(ends, sizes):
                starts[max(end - length + 1, end - size) : end] = False
            if by_words:
                opens, closes = np.concatenate(opens), np.concatenate(closes)
            for first, last, core, hull in units(data, starts, length, gram, widths, shared.value):
                doc = np.searchsorted(ends, first, side="right")
                before = (ends - sizes)[doc]
                start, stop = (opens[first], closes[last + length - 1]) if by_words else (first - before, last + length - before)
                yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(doc)), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                                                  pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))], names=["row", "start", "stop", "core", "hull"])

    return rows.mapInArrow(cut, UNIT)


def repeated_ranges(rows: DataFrame, length: int, by_words: bool = False, cells: tuple[int, ...] = (48, 8)) -> DataFrame:
    """(row, start, stop) byte ranges, overlapping, that cover exactly the strings of ``length`` bytes or words found more than once."""
    gram = min(WORD_GRAM, length) if by_words else GRAM
    widths = (length - gram + 1, *(c for c in cells if 2 * c < length - gram + 1), 1)
    undecided: list[np.ndarray] = []
    ranges = []
    for level in range(len(widths)):
        units_of_level = corpus_units(rows, length, gram, widths[: level + 1], list(undecided), by_words)
        with held_table(units_of_level, f"repeat-units-{widths[level]}") as found:
            groups = found.groupBy("core").agg(F.count("*").alias("n"), F.min("hull").alias("low"), F.max("hull").alias("high")).where("n > 1")
            groups = written(groups.select("core", F.expr("low = high").alias("settled")), "repeat-cores")
            settled = groups.where("settled").select("core")
            repeated = only_mapped(found.select("row", "start", "stop", "core"), "core", membership_map(settled, "core"))
            ranges.append(written(repeated.join(settled, "core").select("row", "start", "stop"), "repeat-ranges"))
            if level < len(widths) - 1:
                undecided.append(membership_map(groups.where("not settled"), "core"))
    out = ranges[0]
    for more in ranges[1:]:
        out = out.unionByName(more)
    return out


def remove_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False, words: int | None = None) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with n_bytes, n_removed, spans and the ``kept`` bytes of its UTF-8 text.

    ``length`` (at least 24) is in bytes. With ``words``, runs of so many words
    found more than once go as well, however few bytes they have and whatever
    white space parts them. ``spans`` lists the removed runs as
    (start, stop). All strings are judged on the input, so every occurrence
    goes, also the first; repeated rows are removed whole. An empty table
    gives no rows. A null text counts as empty; texts shorter than both measures stay as they are. With
    ``whole_characters``, ``kept`` leaves out characters that a run cut through.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"), "text")
    ranges = repeated_ranges(rows.select("row", "text"), length)
    if words is not None:
        ranges = ranges.unionByName(repeated_ranges(rows.select("row", "text"), words, by_words=True))
    ranges = ranges.groupBy(F.col("row").alias("of")).agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    # Only ``doc`` carries the text through the join.
    joined = rows.select("doc", "row").join(ranges, F.col("row") == F.col("of"), "left").select("doc", "ranges.start", "ranges.stop")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (pa.RecordBatch.from_arrays([*b.columns, pc.struct_field(b.column("doc"), "text")], names=["doc", "start", "stop", "text"]) for b in batches)
        for part in text_slices(with_text):
            out = []
            for text, start, stop in zip(*(part.column(c).to_pylist() for c in ("text", "start", "stop"))):
                data, spans = (text or "").encode(), merged(start, stop) if start else []
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed = len(data) - len(kept)
                kept = kept.decode("utf-8", "ignore").encode() if whole_characters and removed else kept
                out.append((len(data), removed, [{"start": a, "stop": b} for a, b in spans], kept))
            sizes, removed, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array(kept, pa.binary())],
                                             names=["doc", "n_bytes", "n_removed", "spans", "kept"])

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, spans array<struct<start: int, stop: int>>, kept binary"
    return joined.mapInArrow(cut, schema)


def merged(start: list[int], stop: list[int]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges as maximal runs, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(start, stop)):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out
