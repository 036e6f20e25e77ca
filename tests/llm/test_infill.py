"""Fill-in-middle rewriting against a plain version; all texts here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from pricelake.llm.infill import RankIndex, fill_in_middle, restored_text


def plain_version(doc_id, text, seed=1):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_index_answers_every_rank():
    rng = np.random.default_rng(5)
    for steps in (np.ones(9000), rng.integers(1, 400, 20_000), rng.pareto(0.5, 3000) * 50 + 1, np.array([7]), np.array([3, 1 << 40])):
        offsets = np.cumsum(steps.astype(np.int64))
        index = RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex(np.arange(0, 90_000, 9)).first) == 3


def test_rewriting_equals_plain_version_and_restores(spark):
    rng = random.Random(4)
    letters = ["a", "Zz", " ", "\n", "é", "漢", "🙂", "7", "<", "P", "S>", "word", "́"]
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.randrange(1, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "x"), (303, "has <M> in it"), (304, "long word " * 50_000), (5, rows[5][1]), (305, "\x00\r\n"), (306, "<S"), (307, ">")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, output string").repartition(3)
    out = fill_in_middle(docs)
    found = out.select("doc.doc_id", "doc.text", "n", "form", "prefix_chars", "middle_chars", "output", restored_text(F.col("output"), F.col("form")).alias("restored"), "doc.output").collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[2:7] == plain_version(r.doc_id, r.text)
        assert r.restored == (r.text or "") and r[8] == "kept"


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    a, b = fill_in_middle(docs).select("form", "output").collect()
    assert a == b
    assert fill_in_middle(docs.where("doc_id > 0")).count() == 0
