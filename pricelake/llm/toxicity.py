"""Grade documents by toxicity with a cumulative-link ordinal regression.

Features are whole words and the beginnings of words (which catch inflected
forms), lower-cased and hashed. One weight per feature is shared by all
severity thresholds. The model is fitted in numpy on a bounded sample of
labelled documents; whole texts of all documents are then graded in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import bounded_sample, text_slices

LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
#: Distinct words a Python task remembers the features of.
HELD_WORDS = 400_000


def word_features(word: str) -> set[int]:
    """Hashed features of the letter runs in one space-separated piece of text."""
    found = set()
    for run in LETTERS.findall(word.lower()):
        found.add(zlib.crc32(run.encode()))
        found.update(zlib.crc32(f"{run[:n]}*".encode()) for n in PREFIXES if len(run) >= n)
    return found


class WordLookup(dict):
    """Packed feature numbers by word; ``places`` (if given) keeps and numbers only its features."""

    def __init__(self, places: dict[int, int] | None = None) -> None:
        self.places = places

    def __missing__(self, word: str) -> bytes:
        found = word_features(word)
        if self.places is not None:
            found = [self.places[f] for f in found if f in self.places]
        packed = self[word] = np.array(sorted(found), dtype="<u4").tobytes()
        return packed

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct features and how often each occurs."""
        if len(self) > HELD_WORDS:
            self.clear()
        return np.unique(np.frombuffer(b"".join(map(self.__getitem__, (text or "").split())), dtype="<u4"), return_counts=True)


@dataclass(frozen=True)
class SeverityModel:
    """Grades 0..len(thresholds): P(grade <= j) = sigmoid(thresholds[j] - score)."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > j) per score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def screen_features(docs: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray, most: int, least_documents: int = 4) -> np.ndarray:
    """The features whose document shares differ most between positive and other documents, in standard errors."""
    ids, inverse = np.unique(np.concatenate([f for f, _ in docs]), return_inverse=True)
    owner = np.repeat(np.arange(len(docs)), [len(f) for f, _ in docs])
    n1, n0 = positive.sum(), (~positive).sum()
    with_1 = np.bincount(inverse, weights=positive[owner], minlength=len(ids))
    with_0 = np.bincount(inverse, minlength=len(ids)) - with_1
    p1, p0 = (with_1 + 0.5) / (n1 + 1), (with_0 + 0.5) / (n0 + 1)
    z = np.abs(np.log(p1 / p0)) / np.sqrt(1 / (with_1 + 0.5) + 1 / (with_0 + 0.5))
    z[with_1 + with_0 < least_documents] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(ids[best[z[best] > 3]])


def fit_severity(docs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, most_features: int = 2000,
                 steps: int = 400, ridge: float = 1e-3) -> SeverityModel:
    """Fit on documents' (features, counts) and 0/1 labels.

    Labelled toxic documents get the grades 1, 2 and 3 by how densely they
    carry features that are typical of toxic ones, cut at the thirds.
    """
    toxic = toxic.astype(bool)
    if not toxic.any() or toxic.all():
        return SeverityModel(np.empty(0, "u4"), np.empty(0), np.full(3, 50.0))
    features = screen_features(docs, toxic, most_features)
    place = [np.isin(f, features) for f, _ in docs]
    rows = np.repeat(np.arange(len(docs)), [p.sum() for p in place])
    columns = np.searchsorted(features, np.concatenate([f[p] for (f, _), p in zip(docs, place)]))
    values = np.log1p(np.concatenate([c[p] for (_, c), p in zip(docs, place)]))
    seen_toxic = np.bincount(columns, weights=toxic[rows], minlength=len(features)) / toxic.sum()
    seen_clean = np.bincount(columns, weights=~toxic[rows], minlength=len(features)) / (~toxic).sum()
    typical = seen_toxic > 10 * seen_clean
    density = np.bincount(rows, weights=values * typical[columns], minlength=len(docs)) / np.array([np.log1p(c.sum()) for _, c in docs]).clip(1)
    grade = np.where(toxic, 1 + np.searchsorted(np.quantile(density[toxic], [1 / 3, 2 / 3]), density), 0)

    # Thresholds are a first value plus positive steps, so they stay in order.
    def thresholds(free: np.ndarray) -> np.ndarray:
        return free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])

    weights, free = np.zeros(len(features)), np.array([1.0, 0.0, 0.0])
    moments = [np.zeros(len(features) + 3), np.zeros(len(features) + 3)]
    every = np.arange(len(docs))
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights=values * weights[columns], minlength=len(docs))
        cuts = np.concatenate([[-np.inf], thresholds(free), [np.inf]])
        upto = 1 / (1 + np.exp(-np.clip(cuts[None, :] - score[:, None], -50, 50)))
        slope = upto * (1 - upto)
        chance = np.maximum(upto[every, grade + 1] - upto[every, grade], 1e-12)
        by_score = (slope[every, grade + 1] - slope[every, grade]) / chance / len(docs)
        by_cut = np.zeros((len(docs), 5))
        by_cut[every, grade + 1] -= slope[every, grade + 1] / chance / len(docs)
        by_cut[every, grade] += slope[every, grade] / chance / len(docs)
        by_cut = by_cut.sum(0)[1:4]
        by_free = np.array([by_cut.sum(), by_cut[1:].sum() * np.exp(free[1]), by_cut[2] * np.exp(free[2])])
        gradient = np.concatenate([np.bincount(columns, weights=values * by_score[rows], minlength=len(features)) + ridge * weights / len(features), by_free])
        for moment, decay, value in zip(moments, (0.9, 0.99), (gradient, gradient**2)):
            moment += (1 - decay) * (value - moment)
        change = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights, free = weights - change[:-3], free - change[-3:]
    return SeverityModel(features, weights, thresholds(free))


def train_severity(docs: DataFrame, labels: DataFrame, sample_per_class: int = 5000) -> SeverityModel:
    """Fit on at most twice ``sample_per_class`` toxic and as many clean labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1); rows with a null in either are left out.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("doc_id").isNotNull())
    picked = [bounded_sample(labels.where(F.col("toxic") == value), F.col("doc_id"), sample_per_class) for value in (0, 1)]
    picked = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordLookup()
        for part in text_slices(batches):
            found = [words.of(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array([f.tobytes() for f, _ in found], pa.binary()),
                                              pa.array([c.astype("<u4").tobytes() for _, c in found], pa.binary())], names=["toxic", "f", "c"])

    # The sample's ids and labels are at most 4 * sample_per_class short rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text").mapInArrow(
        features, "toxic int, f binary, c binary").toArrow()
    if not rows.num_rows:
        return fit_severity([], np.empty(0))
    pairs = [(np.frombuffer(f, "<u4"), np.frombuffer(c, "<u4")) for f, c in zip(rows["f"].to_pylist(), rows["c"].to_pylist())]
    return fit_severity(pairs, np.array(rows["toxic"].to_pylist()))


def grade_toxicity(docs: DataFrame, model: SeverityModel, reject_from: float = 0.2) -> DataFrame:
    """All columns of ``docs`` in a struct ``doc``, with expected_severity (0 to 3) and toxic.

    ``toxic`` is true where a grade above 0 has at least the chance
    ``reject_from``. A null or empty text has no features and so gets the
    grade of a text without any sign of toxicity; repeated rows get equal grades.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        words = WordLookup({int(f): i for i, f in enumerate(known.features)})
        for part in text_slices(batches):
            found = [words.of(text) for text in part.column("text").to_pylist()]
            above = known.above(np.array([float(known.weights[f] @ np.log1p(c)) for f, c in found]))
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(above.sum(1)), pa.array(above[:, 0] >= reject_from)],
                                             names=["doc", "expected_severity", "toxic"])

    rows = docs.select(F.struct("*").alias("doc"), F.col("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, expected_severity double, toxic boolean"
    return rows.mapInArrow(grade, schema)
