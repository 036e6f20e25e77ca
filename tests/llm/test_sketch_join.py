"""Near copies by sketches against brute force; all texts here are made up for the tests."""

import random

import numpy as np
import pytest

from pricelake.llm import blocks
from pricelake.llm.ngram_join import Similarity, similar_documents
from pricelake.llm.sketch_join import likely_similar, near_duplicates, sketch


def shingles(text, n):
    w = (text or "").lower().split()
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute_force(texts, rule):
    sets = {k: shingles(t, rule.n) for k, t in texts.items()}
    part = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b])]
    for _ in range(len(sets)):
        if all(part[a] == part[b] for a, b in links):
            break
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return {k: (len(s), part[k]) for k, s in sets.items()}


@pytest.fixture(scope="module")
def texts():
    """Chains of ever more changed copies, exact copies, and texts without words."""
    rng = random.Random(12)
    out = []
    for _ in range(12):
        text = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 400))]
        for _ in range(12):
            out.append(" ".join(text))
            for _ in range(rng.randrange(0, max(2, len(text) // 40))):
                text[rng.randrange(len(text))] = f"w{rng.randrange(3000)}"
    out += [out[0].upper(), out[5] + "\n", None, "", " \t", "one", "one", "one two", "é " * 30, "Ünï cödé"]
    return dict(enumerate(out, 1))


@pytest.mark.parametrize("most", [2000, 7])
@pytest.mark.parametrize("job", [near_duplicates, similar_documents])
def test_groups_equal_brute_force(spark, texts, monkeypatch, job, most):
    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", most)
    rule = Similarity(n=3, percent=85)
    docs = spark.createDataFrame([*texts.items(), (None, "one")], "doc_id long, text string").repartition(3)
    rows = job(docs, rule).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id} == brute_force(texts, rule)
    assert len(rows) == len(texts) + 1
    if job is near_duplicates:
        assert all(r.kept == (r.doc_id in (None, r.component_id)) for r in rows)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(8)
    grams = rng.integers(0, 1 << 63, 30_000).astype(np.uint64)
    assert (sketch(grams) == np.maximum(sketch(grams[:9000]), sketch(grams[9000:]))).all()
    held = {0.6: 0, 0.85: 0}
    for start in range(0, 20_000, 100):
        for true in held:
            shared = round(200 * true / (1 + true))
            a, b = grams[start : start + 100], grams[start + 100 - shared : start + 200 - shared]
            held[true] += likely_similar(np.stack([sketch(a), sketch(b)]), np.array([100.0, 100.0]), 0.72)[0, 1]
    assert held[0.85] >= 199 and held[0.6] <= 4
