"""Corpus operators against plain computations; all texts and vectors here are made up for the tests."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelake.llm import attention_lm, fingerprints, language, lengths, mixing, neighbours, ngram_join, packing, repeats, toxicity
from pricelake.llm.tokens import WordIds, tokenizer_file

DOCS = "doc_id long, text string, source string, lang string, size string"


def words(rng, n, stems=("lorem", "dolor", "amet", "sit", "tempor", "magna", "quis", "nisi")):
    return [rng.choice(stems) + str(rng.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, a shared passage, a null, empty, one-word and long text, and a column named like an output."""
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(5, 200))) for _ in range(40)]
    passage = " ".join(words(rng, 90))
    for i in range(8):
        near = texts[20].split()
        near[i % len(near)] = f"changed{i}"
        texts.append(" ".join(near))
    texts += [texts[0], texts[0].upper(), f"{texts[1]} {passage}", f"{passage}\n{texts[2]}", None, "", "word", " ".join(words(rng, 20_000)), "été çà " * 80]
    rows = [(i, t, (None, "a", "b", "c")[i % 4], "en", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_source_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken", "copies").collect()
    again = mixing.mix_sources(docs.repartition(5)).select("doc.doc_id", "taken").collect()
    assert {r.doc_id: r.taken for r in rows} == dict(map(tuple, again))
    sizes = {k: len((t or "").split()) for k, t in texts_of(docs).items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(sizes.values()))
    for source, (target, size) in targets.items():
        mine = [r for r in rows if r.source == source]
        assert target <= 3 * size * (1 + 1e-9)
        assert abs(sum(r.taken for r in mine) - target) <= max(r["size"] for r in mine)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_clamped_excess_goes_to_open_sources(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 1000, 1.0), ("c", 500, 1.0), ("d", 7, None), ("e", 0, 1.0)], "source string, source_size long, weight double")
    target = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert target == pytest.approx({"a": 30, "b": (1517 - 30) / 2, "c": (1517 - 30) / 2, "d": 0, "e": 0})


def test_repeats_equal_brute_force(docs):
    length, texts = 60, {k: t.encode() for k, t in texts_of(docs).items()}
    seen = collections.Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for row in repeats.remove_repeats(docs, length).select("doc.doc_id", "n_bytes", "n_removed", "kept", F.size("spans").alias("n")).collect():
        data = texts[row.doc_id]
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = True
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(data), gone.sum(), bytes(np.frombuffer(data, np.uint8)[~gone]))
        assert row.n == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_repeats_in_words_equal_brute_force(docs):
    size, texts = 12, {k: t.encode() for k, t in texts_of(docs).items()}
    seen = collections.Counter(tuple(w[i : i + size]) for w in (t.split() for t in texts.values()) for i in range(len(w) - size + 1))
    for row in repeats.remove_repeats(docs, 1 << 18, words=size).select("doc.doc_id", "kept").collect():
        own, gone = texts[row.doc_id].split(), set()
        for i in range(len(own) - size + 1):
            if seen[tuple(own[i : i + size])] > 1:
                gone.update(range(i, i + size))
        assert bytes(row.kept).split() == [w for i, w in enumerate(own) if i not in gone]


def test_corpus_loses_short_passages_of_over_50_words(spark):
    rng = random.Random(8)
    own = lambda: " ".join(words(rng, 30))
    passage, short = (" ".join(f"{chr(97 + i % 26)}{i}" for i in range(first, first + n)) for first, n in ((0, 51), (100, 50)))
    rows = [(i, f"{own()} {passage} {own()} {short.replace(' ', blank)} {own()}") for i, blank in enumerate((" ", "  "))]
    kept = [r.text for r in corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()]
    assert len(passage) < 400 and len(kept) == 2
    assert not any("a0 " in t or "y50" in t for t in kept) and all(short.split()[0] in t and short.split()[-1] in t for t in kept)


def test_one_row_stays_of_copies_with_null_or_repeated_ids(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(words(rng, 80)) for _ in range(3))
    rows = [(None, a), (4, a), (1, a), (2, b), (2, b), (None, c), (None, c), (3, None), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(1, a), (2, b), (None, c), (3, None), (None, None)])


def test_ngram_join_equals_brute_force(docs):
    sets = {}
    for k, text in texts_of(docs).items():
        w = text.lower().split()
        sets[k] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    part = {k: k for k in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {k: (len(sets[k]), part[k]) for k in sets}


def test_neighbours_are_exact_and_mostly_found(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype("f4")
    vectors[10:20] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16), (1100, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = []
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, lambda i: i % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 600, 50))
    for q, near in found.items():
        scores = unit @ unit[q]
        assert len(near) == 5 and all(s == pytest.approx(scores[v]) for v, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        scores[q] = -2
        hits.append(len({v for v, _ in near} & set(np.argsort(-scores, kind="stable")[:5])) / 5)
    assert np.mean(hits) >= 0.9
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), lambda i: i == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]


def test_fingerprints_follow_the_next_document(docs):
    texts = texts_of(docs)
    ids = sorted(texts)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, parts=7).collect()}
    assert sorted(rows) == ids
    for place, k in enumerate(ids):
        after, half = texts[ids[(place + 1) % len(ids)]], len(texts[k]) // 2
        edited = texts[k][: len(texts[k]) - half] + after[:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].n_chars == len(texts[k]) and 0 <= rows[k].near_next <= 1
    assert rows[0].fingerprint == rows[48].fingerprint != rows[1].fingerprint


@pytest.mark.parametrize("changed", [0, 1, 9, 300])
def test_peeling_recovers_changed_paragraphs(changed):
    old = [f"paragraph {i}" for i in range(400)] + ["again"] * 3
    new = [f"new {i}" for i in range(changed)] + old[changed:]
    a, b = (fingerprints.paragraph_digests("\n".join(x)) for x in (old, new))
    mine, theirs = fingerprints.changed_digests(a, b)
    assert set(mine) == set(a) - set(b) and set(theirs) == set(b) - set(a)
    assert fingerprints.likeness(a, b) == pytest.approx(len(set(a) & set(b)) / len(set(a) | set(b)))


def test_packing_covers_every_token_once(docs):
    encoder = WordIds(tokenizer_file())
    rows = packing.pack_documents(docs, tokenizer_file(), max_tokens=256).collect()
    own, place = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        own[r.doc_id].append((r.start, bytes(r.ids)))
        place[r.sequence_id].append((r.offset, r.length))
    for k, text in texts_of(docs).items():
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(x for _, x in sorted(own[k])), "<u4").tolist() == expected
    for pieces in place.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and (end & (end - 1)) == 0


def test_words_are_encoded_together_and_forgotten_within_a_bound(monkeypatch):
    encoder, plain = WordIds(tokenizer_file(), held_chars=4000), WordIds(tokenizer_file()).tokenizer

    class Counted:
        texts = 0

        def encode_batch_fast(self, texts, **how):
            self.texts += len(texts)
            return plain.encode_batch_fast(texts, **how)

    monkeypatch.setattr(encoder, "tokenizer", Counted())
    for part in range(20):
        texts = [" ".join(f"word{chr(97 + i % 26)}{part}x{i}," for i in range(start, start + 50)) for start in range(0, 200, 50)]
        assert [x.tolist() for x in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(encoder.known) + len(encoder.older) <= 800
    assert encoder.tokenizer.texts <= 20 * 200 / 40


def test_odd_words_are_encoded_as_in_their_text():
    encoder = WordIds(tokenizer_file())
    # Made-up texts with control characters, combining marks, the tokenizer's own markers and several kinds of white space.
    texts = ["a\x01b \x01 !\x01 \x01! c", "x \u0301y \u0338= \u0130, don't 'table ..'t", "a<|endoftext|>, b <|startoftext|>", " \t\na\r\n\x0b b\u00a0c\u2003d\x1fe ", "", None, " ", "\u00c9te\u0301 \u4e2d\u6587 12,5"]
    for some in (texts, texts[1:3], texts[4:6], []):
        assert [x.tolist() for x in encoder.encode(some)] == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]


def test_plain_words_are_encoded_as_by_the_whole_tokenizer():
    encoder, rng = WordIds(tokenizer_file()), random.Random(8)
    assert encoder.plain is not None
    # Made-up words of any printable ASCII characters, some with the tokenizer's own markers.
    made_up = ["".join(rng.choices([chr(x) for x in range(33, 127)] + list("abcdeABCDE12") * 10, k=rng.randrange(1, 12))) for _ in range(5000)]
    text = " ".join([*made_up, "it's", "<|endoftext|>", "A<|STARTOFTEXT|>b", "<|startoftext|>x1", "\u0101", "e\u0304"])
    assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_context_limits_equal_plain_sums(spark):
    counts = [0, 0, 5, 5, 9, 1024, 3000]
    for r in lengths.context_limit_counts(spark.createDataFrame([(n,) for n in counts], "tokens long")).collect():
        limit = r.context_limit
        assert r.truncated_tokens == sum(min(n, limit) for n in counts)
        assert (r.documents_at_least, r.tokens_at_least) == (sum(n >= limit for n in counts), sum(n for n in counts if n >= limit))
        assert r.share_whole == pytest.approx(sum(n <= limit for n in counts) / len(counts))


def test_toxicity_and_language_on_held_out_rows(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(400):
        stems = ("lorem", "dolor", "amet") if i % 2 else ("über", "straße", "nicht")
        text, toxic = words(rng, 60, stems), i % 5 == 0
        if toxic:
            for place in rng.sample(range(60), rng.randrange(3, 9)):
                text[place] = f"insultword{rng.choice('abcdef')}"
        rows.append((i, " ".join(text), "x" if i % 2 else "y"))
        labels.append((i, int(toxic)))
    rows += [(500, None, None), (501, "123 !?", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = toxicity.train_severity(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    graded = {r.doc_id: r.toxic for r in toxicity.grade_toxicity(docs, model).select("doc.doc_id", "toxic").collect()}
    assert graded == {i: i % 5 == 0 and i < 500 for i in graded}
    model = language.train_language(docs, F.col("doc_id") < 300)
    found = {r.doc_id: r.lang_pred for r in language.predict_language(docs, model).collect()}
    assert found == {i: ("und" if i >= 500 else "x" if i % 2 else "y") for i in found}


def test_rare_language_is_learned_from_a_large_table(spark):
    rng, stems = random.Random(6), {"x": ("lorem", "dolor", "amet"), "y": ("über", "straße", "nicht"), "z": ("việt", "người", "được")}
    names = ["z" if i % 500 == 7 else "xy"[i % 2] for i in range(6000)]
    docs = spark.createDataFrame([(i, " ".join(words(rng, 30, stems[n])), n) for i, n in enumerate(names)], "doc_id long, text string, lang string")
    model = language.train_language(docs, F.col("doc_id") < 5000, sample=200)
    assert model.languages == ("x", "y", "z")
    found = {r.doc_id: r.lang_pred for r in language.predict_language(docs.where("doc_id >= 5000"), model).collect()}
    assert found == {i: names[i] for i in range(5000, 6000)}


def test_each_id_is_scored_in_one_window():
    texts = [np.arange(n, dtype="<u4") + 1 for n in (0, 1, 47, 48, 200)]
    seen = collections.defaultdict(list)
    for _, _, _, target, counted, owner in attention_lm.windows(texts, at_once=3):
        for ids, use, own in zip(target, counted, owner):
            seen[own].extend(ids[use])
    assert {k: v for k, v in seen.items()} == {i: [*t, attention_lm.END] for i, t in enumerate(texts)}


def test_attention_gradients_follow_the_slope_of_the_score():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 50, n) for n in (5, 70, 200)]
    counts = np.bincount(np.concatenate(texts), minlength=attention_lm.IDS).astype(float)
    model = attention_lm.first_model(counts, np.zeros((attention_lm.IDS, attention_lm.PRECEDING + 1), np.float32), [])
    model.group = np.arange(attention_lm.IDS) % attention_lm.CLASSES
    _, seen, valid, target, counted, _ = next(attention_lm.windows(texts, 100))
    gradients = attention_lm.Training(model).gradients(seen, valid, target, counted)
    for name, gradient in gradients.items():
        start, step = getattr(model, name), 0.3 * gradient / np.linalg.norm(gradient)
        setattr(model, name, (start - step).astype(np.float32))
        down = model.score(texts).sum()
        setattr(model, name, (start + step).astype(np.float32))
        slope = (down - model.score(texts).sum()) / counted.sum() / 0.6
        setattr(model, name, start)
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.3), name


def test_attention_chances_add_up_to_one():
    values = np.linspace(-50, 50, 2001, dtype=np.float32)
    power = attention_lm.power(values * attention_lm.UNIT + attention_lm.ZERO)
    assert (np.diff(power) > 0).all() and np.abs(np.log(power) - values).max() < 0.07
    none = np.zeros((attention_lm.IDS, attention_lm.PRECEDING + 1), np.float32)
    model = attention_lm.first_model(np.ones(attention_lm.IDS), none, [])
    tables = model.tables()
    for _, seen, valid, _, _, _ in attention_lm.windows([np.array([3, 9, 4])]):
        raised = tables.attend(model.place[seen], valid).raised
        assert (raised > 0).all() and np.isfinite(raised).all()
        assert (raised / (raised @ attention_lm.ONES)[:, None]).sum(1) == pytest.approx(1, abs=1e-4)


def test_attention_model_learns_from_every_partition(spark):
    rng = np.random.default_rng(4)
    # Made-up ids: the sample never holds 500 to 519, where each id is followed by the next one.
    sampled = [rng.integers(0, 20, 300) for _ in range(4)]
    others = [500 + (np.arange(300) + i) % 20 for i in range(200)]
    rows = spark.createDataFrame([(bytearray(t.astype("<u2").tobytes()),) for t in sampled + others], "ids binary").repartition(3)
    counts = np.bincount(np.concatenate(sampled + others), minlength=attention_lm.IDS).astype(float)
    counts[attention_lm.END] = len(sampled + others)
    before = attention_lm.preceding_counts(attention_lm.pair_counts(rows), counts)
    assert before.sum() == counts.sum() and (before.sum(1) == counts).all()
    first = attention_lm.first_model(counts, before, sampled, steps=50)
    assert len(set(first.group[500:520])) == 20
    trained = attention_lm.train_everywhere(rows, first, batch=16)
    assert trained.score(others[:1])[0] > first.score(others[:1])[0] + 100


def test_followers_share_out_each_class(spark):
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 50, 3000)
    text = spark.createDataFrame([(bytearray(part.astype("<u2").tobytes()),) for part in np.split(ids, 3)], "ids binary")
    pairs = attention_lm.pair_counts(text)
    want = collections.Counter(p for part in np.split(ids, 3) for p in zip([attention_lm.END, *part], [*part, attention_lm.END]))
    assert {divmod(r.pair, attention_lm.IDS): r.n for r in pairs.collect()} == want
    group = np.arange(attention_lm.IDS) % attention_lm.CLASSES % 5
    within = -np.log(np.bincount(group, minlength=attention_lm.CLASSES)[group])
    few, none = attention_lm.frequent_pairs(pairs, 500), attention_lm.frequent_pairs(pairs, 0)
    assert 0 < len(few[0]) <= 500 and few[1].min() > 1 and len(none[0]) == 0
    every = np.arange(attention_lm.IDS)
    for known in (attention_lm.frequent_pairs(pairs), few, none):
        followers = attention_lm.Followers.of(*known, group, within)
        for before in (0, 7, attention_lm.END, 20_000):
            chance = np.exp(followers.log_chance(np.full(attention_lm.IDS, before), every, group, within))
            assert np.bincount(group, weights=chance)[:5] == pytest.approx(1, abs=1e-4)


def test_model_beats_the_word_baseline_on_held_out_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = attention_lm.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, tokenizer_file())
    model, baseline = rows.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert model > baseline


def test_word_baseline_counts_all_training_documents(docs):
    held_out = F.col("doc_id") % 7 == 2
    rows = attention_lm.score_documents(docs, held_out, tokenizer_file()).collect()
    tokens = {k: [*t.lower().split(), None] for k, t in texts_of(docs).items()}
    counts = collections.Counter(w for k, t in tokens.items() if k % 7 != 2 for w in t)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0


def test_pairs_outside_memory_count_the_same(docs):
    held_out = F.col("doc_id") % 7 == 2
    scores = [{r.doc_id: r.score for r in attention_lm.score_documents(docs, held_out, tokenizer_file(), pairs_in_memory=most).collect()}
              for most in (attention_lm.PAIRS, 300, 0)]
    assert scores[1] == pytest.approx(scores[0], rel=1e-4) and scores[2] == pytest.approx(scores[0], rel=1e-4)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    path = tokenizer_file()
    for result in (mixing.mix_sources(none), repeats.remove_repeats(none), ngram_join.similar_documents(none), fingerprints.fingerprint_edits(none, parts=3),
                   packing.pack_documents(none, path), lengths.context_limit_counts(lengths.token_lengths(none, path)),
                   attention_lm.score_documents(none, F.lit(False), path)):
        assert result.count() == 0


def test_every_job_takes_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    model = language.train_language(docs, F.lit(True))
    for out in (mixing.mix_sources(docs), repeats.remove_repeats(docs), neighbours.nearest_neighbours(vectors, lambda i: i % 50 == 0),
                toxicity.grade_toxicity(docs, toxicity.train_severity(docs, labels)), language.predict_language(docs, model),
                packing.pack_documents(docs, tokenizer_file()), ngram_join.similar_documents(docs)):
        assert out.count() == 0


def test_no_labelled_text_gives_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language.train_language(docs, F.lit(True))
    assert {tuple(r) for r in language.predict_language(docs, model).collect()} == {(1, "und", 0.0, True), (2, "und", 0.0, True)}


def test_pipeline_stages_keep_clashing_columns(spark, tmp_path):
    rng = random.Random(31)
    clashing = ["kept", "kept_text", "row", "doc", "copies", "spans", "id", "part", "a", "size"]
    rows = [(i, " ".join(words(rng, 60)), "ab"[i % 2], "en", *clashing) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, " + ", ".join(f"{c} string" for c in clashing))
    spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and {tuple(r)[4:] for r in out.collect()} <= {tuple(clashing)}, name


def test_pipeline_runs_from_end_to_end(spark, tmp_path):
    rng = random.Random(32)
    rows = [(i, " ".join(words(rng, 60)), "ab"[i % 2], "en") for i in range(60)]
    rows += [(60, rows[1][1], "a", "en"), (61, None, None, None), (62, "", "b", "en")]
    schema = "doc_id long, text string, source string, lang string"
    for name, table in (("documents", spark.createDataFrame(rows, schema)), ("labels", spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in range(60)], "doc_id long, quality int, toxic int"))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    filled = collections.defaultdict(list)
    for piece in packed:
        filled[piece.sequence_id].append((piece.offset, piece.length))
    for parts in filled.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert ends[:-1] == [a for a, _ in sorted(parts)] and ends[-1] <= 2048
    assert len({p.doc_id for p in packed}) > 40 and 60 not in {p.doc_id for p in packed}
