"""Pack tokenized documents into training sequences with balanced attention cost.

Token ids are packed in groups of documents, each within one task. A group's
ids fill sequences of ``max_tokens``; what is left over fills sequences whose
lengths are powers of two, which need no padding either. Pieces are placed
longest first, each into the sequence with room for it whose estimated cost
(linear plus quadratic in piece length, as attention stays within a document)
is lowest; a piece is cut only when no sequence has room for all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import text_slices
from pricelake.llm.tokens import word_ids

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def sequence_lengths(tokens: int, max_tokens: int) -> np.ndarray:
    """Lengths that sum to ``tokens``: full sequences, then distinct powers of two, largest first."""
    full, rest = divmod(tokens, max_tokens)
    return np.array([max_tokens] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], dtype=np.int64)


def place(lengths: list[int], max_tokens: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """Assign documents of these token counts to sequences.

    Returns (document, start, length, sequence, offset) pieces that cover each
    token once and fill every sequence of ``sequence_lengths`` without gaps.
    """
    room = sequence_lengths(sum(lengths), max_tokens)
    size, cost = room.copy(), np.zeros(len(room))
    pieces, opened = [], 0
    waiting: list[tuple[int, int, int]] = []
    for doc, length in enumerate(lengths):  # whole sequences of long documents come first
        start = 0
        while length - start >= max_tokens:
            pieces.append((doc, start, max_tokens, opened, 0))
            room[opened], cost[opened] = 0, np.inf
            start, opened = start + max_tokens, opened + 1
        if length > start:
            waiting.append((length - start, doc, start))
    waiting.sort(key=lambda x: (-x[0], x[1]))
    for length, doc, start in waiting:
        while length:
            fits = np.where(room >= length, cost, np.inf)
            best = int(fits.argmin())
            if fits[best] == np.inf:
                best = int(room.argmax())
            part = min(length, int(room[best]))
            pieces.append((doc, start, part, best, int(size[best] - room[best])))
            room[best] -= part
            cost[best] = cost[best] + linear * part + quadratic * part * part if room[best] else np.inf
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, each placed in a training sequence.

    ``docs`` needs doc_id and text; other columns are ignored. A document is
    the ids of its whole text followed by ``end_id``; a null or empty text is
    that id alone. Every row is a document of its own, also where doc_id is
    null or repeats. ``ids`` holds a piece's little-endian unsigned 32-bit
    ids. Sequence ids are unique over the table, not consecutive. An empty
    table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_path), np.array([end_id], dtype="<u4")
        next_sequence = TaskContext.get().partitionId() << 36
        for part in text_slices(batches):
            ids = [np.concatenate([x, end]) for x in encoder.encode(part.column("text").to_pylist())]
            pieces = place([len(x) for x in ids], max_tokens)
            doc, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array([ids[d][s : s + n].tobytes() for d, s, n, _, _ in pieces], pa.binary()),
                pa.array(np.array([len(x) for x in ids], dtype=np.int64)[doc]),
                pa.array(sequence + next_sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_sequence += int(sequence.max()) + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
