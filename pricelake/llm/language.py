"""Identify the language of documents.

Overlapping pieces of a text's lower-cased bytes (three and four bytes long,
anything but letters read as a blank) are hashed to embeddings; a document is
their average, and a linear softmax over it gives the languages. Training is
stochastic gradient descent in numpy on a bounded sample of each language; the
scores are then calibrated with a temperature on documents kept out of the
training, and weighed by how common the languages are. The documents kept out
also set the score below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import text_slices

BUCKETS = 1 << 15
#: Bytes as training and prediction see them: lower case, blanks for ASCII other than letters.
SEEN = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)
#: Bytes whose pieces are hashed at once.
STEP = 1 << 20


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """Buckets of the 3- and 4-byte pieces of a text given as bytes; two per starting byte."""
    seen = SEEN[np.concatenate([[32], data, [32, 32, 32]]).astype(np.uint8)]
    three = (seen[:-3] * 961 + seen[1:-2] * 31 + seen[2:-1]) * np.uint32(2654435761)
    four = (three ^ seen[3:]) * np.uint32(2246822519)
    return np.concatenate([three >> np.uint32(17), four >> np.uint32(17)])


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's logits: its embedding times the softmax weights."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def chances(self, text: str) -> np.ndarray:
        """Calibrated probabilities of the languages for a whole text."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, max(1, len(data)), STEP):
            hashed = piece_hashes(data[start : start + STEP])
            total += self.table[hashed].sum(0, dtype=np.float64)
            count += len(hashed)
        return softmax((total / count + self.bias)[None] / self.temperature)[0]


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def fit_language(pieces: list[tuple[np.ndarray, np.ndarray]], languages: list[str], totals: dict[str, int], width: int = 12, epochs: int = 6,
                 rate: float = 20.0, seed: int = 5) -> LanguageModel:
    """Train on documents' (buckets, shares) and their languages; every tenth document calibrates.

    ``totals`` has each language's number of documents where these were sampled from.
    """
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    truth = np.array([names.index(x) for x in languages])
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, width))
    weights, bias = random.normal(0, 0.1, (width, len(names))), np.zeros(len(names))
    order = random.permutation(len(truth))
    kept_out, order = (order[::10], np.delete(order, np.s_[::10])) if len(order) >= 20 else (order, order)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(order):
            buckets, shares = pieces[i]
            mean = shares @ embeddings[buckets]
            off = softmax((mean @ weights + bias)[None])[0]
            off[truth[i]] -= 1
            embeddings[buckets] -= step * shares[:, None] * (weights @ off)
            weights -= 0.02 * step * np.outer(mean, off)
            bias -= 0.001 * step * off
    table = embeddings @ weights
    logits = np.array([shares @ table[buckets] + bias for buckets, shares in (pieces[i] for i in kept_out)])
    losses = [(-np.log(softmax(logits / t)[np.arange(len(kept_out)), truth[kept_out]] + 1e-12).mean(), t) for t in np.geomspace(0.05, 20, 60)]
    temperature = min(losses)[1]
    # A document of the sample stands for so many of its language.
    stands_for = np.array([totals[n] for n in names]) / np.bincount(truth, minlength=len(names))
    more = temperature * np.log(stands_for / stands_for.max())
    best = softmax((logits + more) / temperature)
    right = best.argmax(1) == truth[kept_out]
    return LanguageModel(names, table.astype(np.float32), bias + more, temperature, rejection_score(best.max(1), right, stands_for[truth[kept_out]]))


def rejection_score(scores: np.ndarray, right: np.ndarray, weight: np.ndarray, precision: float = 0.99) -> float:
    """The lowest score from which on at least ``precision`` of the predictions are right, each counted by its weight."""
    order = np.argsort(-scores)
    share = np.cumsum((right * weight)[order]) / np.cumsum(weight[order])
    good = np.flatnonzero(share >= precision)
    return float(scores[order[good[-1]]]) if len(good) else 1.0


def sample_languages(rows: DataFrame, totals: dict[str, int], most: int) -> DataFrame:
    """About ``most`` different documents of each language, picked by a hash; all of a language that has no more."""
    scale = 1 << 62
    limits = rows.sparkSession.createDataFrame([(k, min(scale, scale * most // n)) for k, n in totals.items()], "lang string, below long")
    picked = rows.withColumn("pick", F.xxhash64(F.lit(11), "doc_id", "text")).join(F.broadcast(limits), "lang")
    return picked.where(F.col("pick").bitwiseAND(F.lit(scale - 1)) < F.col("below")).dropDuplicates(["lang", "pick"])


def train_language(docs: DataFrame, use: Column, sample: int = 4000, least: int = 200) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of documents for which ``use`` holds.

    Each language has an equal part of about ``sample`` documents, but at
    least ``least``, or all it has; so rare languages are learned as well.
    Without labelled documents the model knows no language.
    """
    rows = docs.where(use & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    rows = sample_languages(rows, totals, max(least, sample // max(1, len(totals))))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = []
            for text in part.column("text").to_pylist():
                data, counts = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), np.zeros(BUCKETS, np.int64)
                for start in range(0, max(1, len(data)), STEP):
                    counts += np.bincount(piece_hashes(data[start : start + STEP]), minlength=BUCKETS)
                used = np.flatnonzero(counts)
                found.append((used.astype("<u4").tobytes(), (counts[used] / counts.sum()).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([f for f, _ in found], pa.binary()),
                                              pa.array([s for _, s in found], pa.binary())], names=["lang", "b", "s"])

    found = rows.select("lang", "text").mapInArrow(pieces, "lang string, b binary, s binary").toArrow().sort_by([("lang", "ascending"), ("b", "ascending")])
    pairs = [(np.frombuffer(b, "<u4"), np.frombuffer(s, "<f4").astype(float)) for b, s in zip(found["b"].to_pylist(), found["s"].to_pylist())]
    return fit_language(pairs, found["lang"].to_pylist(), totals)


def predict_language(docs: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """doc_id, lang_pred, score and rejected for every document's whole text.

    Only ``text`` is an input. A text that is null or has no letter, and any
    text where the model knows no language, gets ``unknown`` with score 0 and is rejected; ``rejected`` otherwise marks
    scores below the model's calibrated limit. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in text_slices(batches):
            names, scores = [], []
            for text in part.column("text").to_pylist():
                if known.languages and text and any(map(str.isalpha, text)):
                    chances = known.chances(text)
                    names.append(known.languages[int(chances.argmax())])
                    scores.append(float(chances.max()))
                else:
                    names.append(unknown)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array([s < known.reject_below or n == unknown for s, n in zip(scores, names)], pa.bool_())],
                                             names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id"), "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")
