"""Rewrite documents so that a model learns to fill in their middle.

A text is cut at two token boundaries into prefix, middle and suffix, and the
parts are written in an order that puts the middle last. Where the boundary of
a given rank lies is answered by a learned index over all boundary offsets of
a batch of texts: straight lines predict the offset from the rank within a
fixed error, and a stored one-byte residual corrects each prediction exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest error of a line's prediction, so that residuals fit in one byte.
ERROR_BOUND = 127
#: Ranks that the first lines span; those that miss the bound are halved.
FIRST_SPAN = 1 << 12


class RankIndex:
    """Offsets by rank as straight lines with bounded error, plus residuals; lookups are exact."""

    def __init__(self, offsets: np.ndarray) -> None:
        low = np.arange(0, len(offsets), FIRST_SPAN)
        high = np.minimum(low + FIRST_SPAN, len(offsets))
        self.residuals = np.zeros(len(offsets), dtype=np.int8)
        lines = []
        while len(low):
            slope = (offsets[high - 1] - offsets[low]) / np.maximum(high - 1 - low, 1)
            sizes = high - low
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rank = np.repeat(low, sizes) + within
            missed = offsets[rank] - (np.repeat(offsets[low], sizes) + np.rint(np.repeat(slope, sizes) * within).astype(np.int64))
            fits = np.maximum.reduceat(np.abs(missed), np.cumsum(sizes) - sizes) <= ERROR_BOUND
            kept = np.repeat(fits, sizes)
            self.residuals[rank[kept]] = missed[kept]
            lines.append((low[fits], offsets[low[fits]], slope[fits]))
            low, high = low[~fits], high[~fits]
            half = (low + high) // 2  # a line over two ranks or one never misses
            low, high = np.concatenate([low, half]), np.concatenate([half, high])
        first, base, slope = map(np.concatenate, zip(*lines))
        order = np.argsort(first)
        self.first, self.base, self.slope = first[order], base[order], slope[order]

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, side="right") - 1
        return self.base[line] + np.rint(self.slope[line] * (ranks - self.first[line])).astype(np.int64) + self.residuals[ranks]


def token_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens start in the joined UTF-8 texts, with their total length at the end, and each text's number of tokens.

    A token is a longest run of letters A-Z and a-z, or any other single character.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    letter = ((data | 32) - np.uint8(97)) < 26
    starts = ~letter & ((data & 0xC0) != 0x80)
    starts[1:] |= letter[1:] & ~letter[:-1]
    starts[begins[sizes > 0]] = True
    found = np.flatnonzero(starts)
    counts = np.searchsorted(found, begins + sizes) - np.searchsorted(found, begins)
    return np.append(found, len(data)), counts


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers of 32 bits that depend only on the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))


def fill_in_middle(docs: DataFrame, seed: int = 1, changed_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with n, form, prefix_chars, middle_chars and output.

    ``docs`` needs doc_id and text. ``n`` counts the text's tokens. ``form`` is
    'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain',
    where output is the text itself and the two lengths, in characters, are
    null. A text stays plain if it is null or empty, holds one of the three
    marks, or isn't among the ``changed_percent``; of the others,
    ``suffix_first_percent`` become 'spm'. Draws depend on doc_id and seed
    alone: reruns agree, and rows with equal or null ids get equal draws. A
    null text counts as empty. An empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [(t or "").encode() for t in part.column("text").to_pylist()]
            boundaries, counts = token_starts(texts)
            drawn = [draws(doc_id, seed) for doc_id in part.column("doc_id").to_pylist()]
            picked = np.array(drawn, dtype=np.int64)[:, :2] % (counts + 1)[:, None]
            ranks = (np.cumsum(counts) - counts)[:, None] + np.sort(picked, axis=1)
            index = RankIndex(boundaries)
            begins = np.cumsum([0, *map(len, texts)])[:-1, None]
            cuts = index.offsets(ranks.ravel()).reshape(-1, 2) - begins
            out = []
            for text, n, (_, _, h3, h4), (a, b) in zip(texts, counts.tolist(), drawn, cuts.tolist()):
                if not text or h3 % 100 >= changed_percent or any(m in text for m in marks):
                    out.append((n, "plain", None, None, text))
                    continue
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                first = h4 % 100 < suffix_first_percent
                pieces = (marks[1], suffix, marks[0], prefix) if first else (marks[0], prefix, marks[1], suffix)
                out.append((n, "spm" if first else "psm", len(prefix.decode()), len(middle.decode()), b"".join((*pieces, marks[2], middle))))
            n, form, prefix_chars, middle_chars, output = zip(*out)
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()),
                                              pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                                             names=["doc", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(rewrite, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from; empty where it was null."""
    before, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    prefix_first = F.concat(F.substring_index(F.substring_index(before, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(before, SUFFIX, -1))
    suffix_first = F.concat(F.substring_index(before, PREFIX, -1), middle, F.substring_index(F.substring_index(before, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
