"""Tokenizer alignment against a plain version; all texts here are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from pricelake.llm import token_pairs
from pricelake.llm.tokens import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_tokens(texts):
    """Both tokenizers' (id, bytes) of each whole text, encoded at once."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte = token_pairs.byte_level_values()
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
    out = []
    for text in texts:
        if not text:
            out.append(([], []))
            continue
        x = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, piece(b.IdToPiece(i))) for i in b.encode(text)]
        same = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (x, y))
        out.append((x, y) if same else ([], []))
    return out


def plain_groups(a, b):
    groups, at = [([], [])], [0, 0]
    sides, place = (a, b), [0, 0]
    while place[0] < len(a) or place[1] < len(b):
        side = 0 if at[0] <= at[1] and place[0] < len(a) else 1
        token, data = sides[side][place[side]]
        groups[-1][side].append(token)
        at[side] += len(data)
        place[side] += 1
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    bits = ["the", "Anly", "ing ", " ", "  ", "\n", "\n\n ", "\t", "don't", "1234", "漢字", "é", "🙂", "===", "<s>", "<|endoftext|>", "x", ",", "\xa0", "  \n", "\x1c", "été", "\r\n"]
    out = ["".join(rng.choice(bits) + rng.choice(["", " ", "", "a"]) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    return [*out, None, "", " ", "   ", "has ▁ in it", "a" + "=" * 5001, "-" * 3000, out[0], "word " * 30_000, "\x00", " lead", "trail "]


def test_pieces_encode_like_whole_texts(texts):
    codec = token_pairs.TokenPairCodec(*FILES, held_chars=200)
    for text, (a, b) in zip(texts, plain_tokens(texts)):
        found = [np.frombuffer(x[0], "<u4").tolist() for x in codec.encode([text])]
        assert found == [[i for i, _ in a], [i for i, _ in b]], repr(text)


@pytest.mark.parametrize("table_pairs", [1 << 22, 200])
def test_alignment_equals_plain_version(spark, texts, monkeypatch, table_pairs):
    monkeypatch.setattr(token_pairs, "TABLE_PAIRS", table_pairs)
    groups = [plain_groups(a, b) for a, b in plain_tokens(texts)]
    links = [[(x, y) for a, b in found for x in a for y in b] for found in groups]
    counts = collections.Counter(pair for found in links for pair in set(found))
    highest = collections.defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    rows = token_pairs.align_tokenizers(docs, *FILES).drop("a", "b").collect()
    assert len(rows) == len(texts)
    for r in rows:
        own, linked = groups[r.doc.doc_id], links[r.doc.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(linked))
        assert r.n_best == sum(counts[p] == highest[p[0]] for p in linked)
        assert r.count_sum == sum(counts[p] for p in linked)
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert r.doc.groups == "kept"


def test_no_rows_and_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert token_pairs.align_tokenizers(docs.where("doc_id > 5"), *FILES).count() == 0
    assert [tuple(r)[3:] for r in token_pairs.align_tokenizers(docs, *FILES).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_perfect_hash_numbers_keys_without_gaps():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 1 << 48, 50_000))
    table = token_pairs.PerfectHash(keys)
    assert sorted(table.numbers(keys)) == list(range(len(keys)))
    assert (table.numbers(keys + (1 << 50)) == -1).all()
    assert len(token_pairs.PerfectHash(keys[:0]).numbers(keys)) == len(keys)
