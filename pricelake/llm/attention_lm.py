"""Score documents with a small causal self-attention language model, next to a word-frequency baseline.

The model reads subword ids. Attention over the context predicts the class of
the next id; how often ids of that class followed the last id predicts which
one it is. Its id classes, those frequencies and the ones behind the baseline
(of words) come from all training documents. Its weights start from a small sample; then every partition trains
them on all of its windows, and the results are averaged. Long texts are scored in overlapping
context windows, many at a time; each id is scored in exactly one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.shared import in_map, membership_map, written
from pricelake.llm.text import bounded_sample, text_slices
from pricelake.llm.tokens import word_ids

#: The id that starts a text's context and ends the text.
END = 49407
IDS = 49408
WIDTH, CLASSES, INPUTS = 16, 128, 4096
#: A window scores SCORED ids, each with at least BEFORE ids of context where the text has them.
BEFORE, SCORED = 16, 48
#: Ids are told apart by which of so many most frequent ids, or any other, comes before them.
PRECEDING = 256
#: About so many of the most frequent pairs of neighbouring ids are looked up in memory, the rest in a join.
PAIRS = 4_000_000
#: The arrays of a model that training changes.
WEIGHTS = ("embed", "query", "key", "value", "near", "out", "bias")
#: Word baseline: so many of the most frequent words are looked up in memory, the rest in a join.
FREQUENT_WORDS = 200_000
#: The end of a text as a baseline token.
END_WORD = 0


def places(pairs: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The number of each pair's (id before, class of the id)."""
    return pairs // IDS * CLASSES + group[pairs % IDS]


#: Pairs are below 2**32, and a product with an odd number gives each its own key.
MOST, SPREAD = (1 << 32) - 1, np.uint32(0x9E3779B1)


def pair_keys(pairs: np.ndarray) -> np.ndarray:
    return pairs.astype(np.uint32) * SPREAD


@dataclass
class Followers:
    """log P(id | its class, the id before it), from counted pairs of neighbouring ids.

    A pair's count is mixed with the id's share of its class, which weighs
    more where many different ids of the class have followed. The chances of
    a class add up to 1 after any id.
    """

    keys: np.ndarray  # sorted keys of the pairs, and one more
    chance: np.ndarray  # of each pair
    begin: np.ndarray  # where the keys with the same first bits begin
    unseen: np.ndarray  # (id before, class) -> added to an unseen id's log share of the class

    @classmethod
    def of(cls, pairs: np.ndarray, times: np.ndarray, group: np.ndarray, within: np.ndarray, totals: tuple[np.ndarray, np.ndarray] | None = None) -> Followers:
        """``totals`` has how many different pairs, and how many in all, each (id before, class) has, where ``pairs`` are not all of them."""
        keys = pair_keys(pairs)
        order = np.argsort(keys)
        keys, pairs, times = keys[order], pairs[order], times[order]
        place = places(pairs, group)
        different, often = totals or (np.bincount(place, minlength=IDS * CLASSES), np.bincount(place, weights=times, minlength=IDS * CLASSES))
        shared = different + 0.5
        total = often + shared
        chance = np.log((times + shared[place] * np.exp(within[pairs % IDS])) / total[place])
        bits = max(1, len(keys).bit_length() - 1) if len(keys) else 1
        begin = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint32) << np.uint32(32 - bits)).astype(np.int32)
        return cls(np.append(keys, np.uint32(MOST)), np.append(chance, 0).astype(np.float32), begin, np.log(shared / total).astype(np.float32).reshape(IDS, CLASSES))

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair's key is, if anywhere, and whether it is there.

        Keys are spread evenly, so those with the same first bits are few.
        """
        keys = pair_keys(pairs)
        at = self.begin[keys >> np.uint32(33 - len(self.begin).bit_length())]
        later = np.flatnonzero(self.keys[at] < keys)
        while len(later):
            at[later] += 1
            later = later[self.keys[at[later]] < keys[later]]
        return at, (self.keys[at] == keys) & (at < len(self.keys) - 1)

    def log_chance(self, before: np.ndarray, ids: np.ndarray, group: np.ndarray, within: np.ndarray) -> np.ndarray:
        return self.chances(before * IDS + ids, group, within)[0]

    def chances(self, pairs: np.ndarray, group: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log P of each pair's id, and the places of the pairs that are not held."""
        at, held = self.find(pairs)
        chance, others = self.chance[at], np.flatnonzero(~held)
        before, ids = np.divmod(pairs[others], IDS)
        chance[others] = within[ids] + self.unseen[before, group[ids]]
        return chance, others


@dataclass
class AttentionModel:
    """P(id | context) = P(class of id | context) * P(id | its class, the id before it)."""

    place: np.ndarray  # id -> row of the input tables; all rare ids share the last
    group: np.ndarray  # id -> class
    within: np.ndarray  # log P(id | class)
    embed: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    near: np.ndarray  # attention bias by distance
    out: np.ndarray
    bias: np.ndarray
    followers: Followers | None = None  # without them, an id has its share of its class

    def tables(self) -> Tables:
        column = lambda value: np.full((len(self.embed), 1), value, np.float32)
        query, key = self.embed @ self.query * (SCALE * UNIT), self.embed @ self.key
        return Tables(self.embed, np.hstack([query, column(1)]), np.hstack([key, column(ZERO)]), np.hstack([self.embed @ self.value, column(1)]),
                      (np.exp(np.clip(self.near, -30, 30))[DISTANCE] * CAUSAL).astype(np.float32),
                      np.vstack([self.out * UNIT, self.bias * UNIT + ZERO]), longest(query) * longest(key) < LIMIT)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each id array followed by the end."""
        return self.score_pairs(texts, text_pairs(texts))[0]

    def score_pairs(self, texts: list[np.ndarray], pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of texts with these ``text_pairs``, and the places of those pairs that are scored as unseen ones."""
        totals, tables = np.zeros(len(texts)), self.tables()
        for _, seen, valid, target, counted, owner in windows(texts, TOGETHER):
            raised = tables.attend(self.place[seen], valid).raised
            chance = np.log(raised[np.arange(len(raised)), self.group[target].ravel()] / (raised @ ONES)).reshape(target.shape)
            totals += np.bincount(owner, weights=(chance * counted).sum(1, dtype=np.float64), minlength=len(texts))
        if self.followers is None:
            chance, others = self.within[pairs % IDS], np.arange(len(pairs))
        else:
            chance, others = self.followers.chances(pairs, self.group, self.within)
        begin = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        return totals + np.add.reduceat(chance, begin, dtype=np.float64), others


#: In the width of the other arrays: a wider number would make every later step work on wider ones.
SCALE = np.float32(WIDTH**-0.5)
DISTANCE = np.maximum(np.arange(BEFORE, BEFORE + SCORED)[:, None] - np.arange(BEFORE + SCORED)[None, :], 0)
CAUSAL = (np.arange(BEFORE, BEFORE + SCORED)[:, None] >= np.arange(BEFORE + SCORED)[None, :]).astype(np.float32)
ONES = np.ones(CLASSES, np.float32)
#: So many windows at once keep their arrays in a core's cache.
TOGETHER = 64
#: ``power`` takes x as x * UNIT + ZERO: from 512 to 1024, a number's last bits count steps of 2**-14.
UNIT, ZERO = np.float32(1 / np.log(2)), np.float32(512 + 127)
#: How far from ZERO it may be.
LIMIT = np.float32(60 / np.log(2))


def longest(rows: np.ndarray) -> float:
    """Length of the longest row; no product of two rows exceeds that of their lengths."""
    return float(np.sqrt(np.einsum("ij,ij->i", rows, rows).max()))


def power(x: np.ndarray, within_limit: bool = False) -> np.ndarray:
    """exp(x) where that is a power of two, and straight lines between those points; changes ``x``.

    The model uses it wherever others use exp, which takes most of their time.
    Chances are shares of a sum of these values, so they add up to 1 all the same.
    """
    if not within_limit:
        np.clip(x, ZERO - LIMIT, ZERO + LIMIT, out=x)
    bits = x.view(np.uint32)
    bits <<= np.uint32(9)  # the whole steps of 1 become the exponent
    return x


@dataclass
class Attended:
    """What attention computes for the last SCORED places of each window."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    weights: np.ndarray  # not yet divided by their total
    total: np.ndarray
    context: np.ndarray
    state: np.ndarray  # one row a place, with a last column of ones
    raised: np.ndarray  # each class's share of a place, not yet divided by their sum


@dataclass
class Tables:
    """Per id: embedding, query, key and value, the last three with a column for sums; then attention by distance, and classes."""

    embed: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    near: np.ndarray
    out: np.ndarray
    small: bool  # no query and key exceed the limit of ``power``

    def attend(self, seen: np.ndarray, valid: np.ndarray) -> Attended:
        late = seen[:, BEFORE:]
        query, key, value = self.query.take(late, 0), self.key.take(seen, 0), self.value.take(seen, 0)
        value[valid == 0] = 0
        weights = power(query @ key.transpose(0, 2, 1), self.small)
        weights *= self.near
        mixed = weights @ value
        total = mixed[:, :, WIDTH:] + np.float32(1e-9)
        context = mixed[:, :, :WIDTH] / total
        state = np.ones((late.size, WIDTH + 1), np.float32)
        np.add(self.embed.take(late, 0), context, out=state[:, :WIDTH].reshape(context.shape))
        return Attended(query, key, value, weights, total, context, state, power(state @ self.out))


def windows(texts: list[np.ndarray], at_once: int = 512) -> Iterator[tuple]:
    """Batches of overlapping windows over the texts: (first window, seen ids, valid, targets, counted, text of each)."""
    lengths = np.array([len(t) + 1 for t in texts])
    flat = np.concatenate([x for t in texts for x in ([END], t)] + [[END]]).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    per_text = -(-lengths // SCORED)
    owner = np.repeat(np.arange(len(texts)), per_text)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * SCORED
    for i in range(0, len(owner), at_once):
        own, at = owner[i : i + at_once], first[i : i + at_once]
        place = at[:, None] + np.arange(-BEFORE, SCORED)[None, :]
        valid = ((place >= 0) & (place < lengths[own][:, None]))
        where = begin[own][:, None] + np.where(valid, place, 0)
        # The id after a place is its target; the next text's start doubles as this one's end.
        yield i, flat[where], valid.astype(np.float32), flat[where[:, BEFORE:] + 1], valid[:, BEFORE:], own


def preceding_columns(counts: np.ndarray) -> np.ndarray:
    """Each id's column in a table of preceding ids; all but the most frequent ids share the last."""
    column = np.full(IDS, PRECEDING)
    column[np.argsort(-counts, kind="stable")[:PRECEDING]] = np.arange(PRECEDING)
    return column


def id_classes(before: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Group ids that follow similar ids: k-means over ``before``, how often each id comes after each column's ids."""
    times = before.sum(1)
    seen = np.flatnonzero(times >= 3)
    group = np.full(IDS, CLASSES - 1)
    if len(seen) <= CLASSES:
        group[seen] = np.arange(len(seen)) % CLASSES
        return group
    weight = times[seen]
    profile = np.sqrt(before[seen] / weight[:, None], dtype=np.float32)
    order = np.argsort(-weight, kind="stable")
    centre = profile[order[: CLASSES - 1]]
    for _ in range(rounds):
        label = (profile @ centre.T - (centre**2).sum(1) / 2).argmax(1)
        for c in np.unique(label):
            centre[c] = np.average(profile[label == c], axis=0, weights=weight[label == c])
    group[seen] = label
    return group


class Training:
    """Adam steps that change a model's weights."""

    def __init__(self, model: AttentionModel) -> None:
        self.model, self.steps = model, 0
        self.first, self.second = ({n: np.zeros_like(getattr(model, n)) for n in WEIGHTS} for _ in range(2))

    def gradients(self, seen: np.ndarray, valid: np.ndarray, target: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        model, tables, rows = self.model, self.model.tables(), lambda a: a.reshape(-1, a.shape[-1])
        seen, group, share = model.place[seen], model.group[target], (counted / counted.sum()).astype(np.float32)
        by_query_weights, by_others = np.zeros_like(model.query), np.zeros((WIDTH, 2 * WIDTH), np.float32)
        by_near, by_out, by_x = np.zeros_like(tables.near), np.zeros_like(tables.out), np.empty((*seen.shape, WIDTH), np.float32)
        query_back, others_back = model.query.T * SCALE, np.vstack([model.value.T, model.key.T / UNIT])
        for i in range(0, len(seen), TOGETHER):
            part = slice(i, i + TOGETHER)
            at, place = tables.attend(seen[part], valid[part]), seen[part]
            # Each place's error is its row of ``error`` times its ``scale``; the shorter arrays are multiplied by that.
            error, sums = at.raised, at.raised @ ONES
            scale = (share[part].ravel() / sums)[:, None]
            error[np.arange(len(error)), group[part].ravel()] -= sums
            # Sums over one window at a time are much faster than one over all places.
            by_window = lambda a: a.reshape(len(place), SCORED, -1)
            by_out += (by_window(at.state * scale).transpose(0, 2, 1) @ by_window(error)).sum(0)
            back = by_window((error @ model.out.T) * scale)
            # The last column takes the mean over all places off each place's part.
            spread_back = np.empty((*back.shape[:2], WIDTH + 1), np.float32)
            np.divide(back, at.total, out=spread_back[:, :, :WIDTH])
            np.einsum("ijk,ijk->ij", spread_back[:, :, :WIDTH], -at.context, out=spread_back[:, :, WIDTH])
            by_value_and_key = np.empty((*place.shape, 2 * WIDTH), np.float32)
            np.matmul(at.weights.transpose(0, 2, 1), spread_back[:, :, :WIDTH], out=by_value_and_key[:, :, :WIDTH])
            by_value_and_key[valid[part] == 0] = 0
            by_score = at.weights
            by_score *= spread_back @ at.value.transpose(0, 2, 1)
            by_near += by_score.sum(0)
            np.matmul(by_score.transpose(0, 2, 1), at.query[:, :, :WIDTH], out=by_value_and_key[:, :, WIDTH:])
            by_query, x = by_score @ at.key[:, :, :WIDTH], model.embed.take(place, 0)
            by_query_weights += (x[:, BEFORE:].transpose(0, 2, 1) @ by_query).sum(0)
            by_others += (x.transpose(0, 2, 1) @ by_value_and_key).sum(0)
            np.matmul(rows(by_value_and_key), others_back, out=rows(by_x[part]))
            back += (rows(by_query) @ query_back).reshape(back.shape)
            by_x[part, BEFORE:] += back
        # Places are below 2**16, and numbers that short are sorted much faster.
        by_embed, flat = np.zeros_like(model.embed), seen.ravel().astype(np.uint16)
        order = np.argsort(flat, kind="stable")
        begin = np.flatnonzero(np.diff(flat[order].astype(np.int64), prepend=-1))
        by_embed[flat[order[begin]]] = np.add.reduceat(rows(by_x).take(order, 0), begin)
        return {"query": by_query_weights * SCALE, "key": by_others[:, WIDTH:] / UNIT, "value": by_others[:, :WIDTH], "embed": by_embed, "near": np.bincount(DISTANCE.ravel(), weights=by_near.ravel(), minlength=BEFORE + SCORED), "out": by_out[:WIDTH], "bias": by_out[WIDTH]}

    def step(self, seen: np.ndarray, valid: np.ndarray, target: np.ndarray, counted: np.ndarray, rate: float) -> None:
        """Learn from a batch of windows."""
        self.steps += 1
        for name, gradient in self.gradients(seen, valid, target, counted).items():
            self.first[name] += 0.1 * (gradient - self.first[name])
            self.second[name] += 0.02 * (gradient**2 - self.second[name])
            change = self.first[name] / (1 - 0.9**self.steps) / (np.sqrt(self.second[name] / (1 - 0.98**self.steps)) + 1e-8)
            setattr(self.model, name, (getattr(self.model, name) - rate * change).astype(np.float32))


def first_model(counts: np.ndarray, before: np.ndarray, texts: list[np.ndarray], steps: int = 600, batch: int = 64, rate: float = 0.02, seed: int = 2) -> AttentionModel:
    """Classes and frequencies from all training documents (``counts`` of ids, the end included, and ``before``), weights from sampled texts."""
    random = np.random.default_rng(seed)
    group = id_classes(before)
    smooth = counts + 0.5
    within = np.log(smooth / np.bincount(group, weights=smooth, minlength=CLASSES)[group])
    place = np.full(IDS, INPUTS - 1)
    often = np.argsort(-counts, kind="stable")[: INPUTS - 1]
    place[often] = np.arange(len(often))
    normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    share = np.bincount(group, weights=smooth, minlength=CLASSES) + 1e-9
    model = AttentionModel(place, group, within.astype(np.float32), normal(INPUTS, WIDTH), normal(WIDTH, WIDTH), normal(WIDTH, WIDTH), normal(WIDTH, WIDTH),
                           np.zeros(BEFORE + SCORED, np.float32), normal(WIDTH, CLASSES), np.log(share / share.sum()).astype(np.float32))
    if not texts:
        return model
    training = Training(model)
    _, seen, valid, target, counted, _ = next(windows(texts, 1 << 30))
    for step in range(1, steps + 1):
        pick = random.integers(0, len(seen), batch)
        training.step(seen[pick], valid[pick], target[pick], counted[pick], rate * (1 - step / (steps + 1)))
    return model


def text_pairs(texts: list[np.ndarray]) -> np.ndarray:
    """All pairs of neighbouring ids, text by text; the end stands before and after each text."""
    flat = np.concatenate([[END], *(x for ids in texts for x in (ids, [END]))]).astype(np.int64)
    return flat[:-1] * IDS + flat[1:]


def pair_counts(encoded: DataFrame) -> DataFrame:
    """(pair, n): how often each id follows another, over all encoded texts; a pair is the id before * IDS + the id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            found, times = np.unique(text_pairs([np.frombuffer(x, "<u2") for x in part.column("ids").to_pylist()]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["pair", "n"])

    return encoded.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def preceding_counts(pairs: DataFrame, counts: np.ndarray) -> np.ndarray:
    """How often each id (row) comes after each column's ids."""
    top = np.flatnonzero(preceding_columns(counts) < PRECEDING)
    columns = pairs.sparkSession.createDataFrame([(int(i), int(c)) for i, c in zip(top, preceding_columns(counts)[top])], "previous int, place int")
    rows = pairs.select((F.col("pair") % IDS).alias("id"), F.floor(F.col("pair") / IDS).cast("int").alias("previous"), "n").join(F.broadcast(columns), "previous", "left")
    cell = F.col("id") * (PRECEDING + 1) + F.coalesce("place", F.lit(PRECEDING))
    cells = rows.groupBy(cell.alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    before = np.zeros(IDS * (PRECEDING + 1), np.float32)
    before[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return before.reshape(IDS, PRECEDING + 1)


def frequent_pairs(pairs: DataFrame, most: int = PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs and their counts: all, or those of the highest steps of frequency that hold at most ``most``."""
    step = F.floor(8 * F.log2("n"))
    steps = sorted(pairs.groupBy(step.alias("step")).count().collect(), reverse=True)
    kept = np.cumsum([r["count"] for r in steps]) <= most
    least = min((r["step"] for r, k in zip(steps, kept) if k), default=1 << 30)
    found = pairs.where(step >= least).toArrow()
    return found["pair"].to_numpy(), found["n"].to_numpy()


def class_totals(pairs: DataFrame, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different pairs, and how many in all, each (id before, class of the id) has."""
    shared = pairs.sparkSession.sparkContext.broadcast(group)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(places(batch.column("pair").to_numpy(), shared.value)), batch.column("n")], names=["place", "n"])

    found = pairs.select("pair", "n").mapInArrow(place, "place long, n long").groupBy("place").agg(F.count("*").alias("different"), F.sum("n").alias("often")).toArrow()
    different, often = np.zeros(IDS * CLASSES), np.zeros(IDS * CLASSES)
    different[found["place"].to_numpy()], often[found["place"].to_numpy()] = found["different"].to_numpy(), found["often"].to_numpy()
    return different, often


def gains(pairs: DataFrame, different: np.ndarray, model: AttentionModel) -> DataFrame:
    """(pair, gain): what each pair adds to the log10 probability that ``model`` gives it as an unseen one."""
    shared = pairs.sparkSession.sparkContext.broadcast(((different + 0.5).astype(np.float32), model.group, model.within))

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, group, within = shared.value
        for batch in batches:
            found = batch.column("pair").to_numpy()
            more = np.log1p(batch.column("n").to_numpy() / (weight[places(found, group)] * np.exp(within[found % IDS].astype(float)))) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("pair"), pa.array(more)], names=["pair", "gain"])

    return pairs.select("pair", "n").mapInArrow(gain, "pair long, gain double")


def train_everywhere(encoded: DataFrame, model: AttentionModel, batch: int = 256, rate: float = 0.004, seed: int = 3) -> AttentionModel:
    """Each partition goes on training ``model`` with every window of its texts; returns the mean, weighted by scored ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training, random, total = Training(replace(shared.value)), np.random.default_rng(seed), 0
        for part in text_slices(batches, "ids"):
            for _, seen, valid, target, counted, _ in windows([np.frombuffer(x, "<u2") for x in part.column("ids").to_pylist()], 1 << 14):
                order = random.permutation(len(seen))
                for pick in np.array_split(order, -(-len(order) // batch)):
                    training.step(seen[pick], valid[pick], target[pick], counted[pick], rate)
                total += int(counted.sum())
        if total:
            weights = np.concatenate([getattr(training.model, n).ravel() for n in WEIGHTS])
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([weights.astype("<f4").tobytes()], pa.binary())], names=["n", "weights"])

    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    total, weights = (encoded.mapInArrow(train, "n long, weights binary").rdd
                      .map(lambda r: (r.n, r.n * np.frombuffer(r.weights, "<f4").astype(float))).treeAggregate((0, 0.0), add, add))
    if not total:
        return model
    shapes = [getattr(model, n).shape for n in WEIGHTS]
    parts = np.split((weights / total).astype(np.float32), np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    return replace(model, **{n: p.reshape(s) for n, p, s in zip(WEIGHTS, parts, shapes)})


def spread(ids: np.ndarray, runs: int = 64, length: int = 64) -> np.ndarray:
    """The ids of a sampled text, or of a very long one so many runs from all over it."""
    if len(ids) <= runs * length:
        return ids
    whole = ids[: len(ids) // length * length].reshape(-1, length)
    return whole[np.linspace(0, len(whole) - 1, runs).astype(int)].ravel()


@dataclass
class SliceWords:
    """The words of some texts, A-Z lower-cased, and each text's end."""

    token: np.ndarray  # hashes of the different words, then the end
    number: np.ndarray  # of each word in ``token``; the ends come last
    owner: np.ndarray  # the text of each word

    @classmethod
    def of(cls, texts: pa.Array) -> SliceWords:
        import xxhash

        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        number, owner = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        if b"" in different:  # stands before or after outer white space
            real = number != different.index(b"")
            number, owner = number[real], owner[real]
        token = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, different)), dtype=">i8")
        return cls(np.append(token, END_WORD).astype(np.int64), np.append(number, np.full(len(texts), len(token))), np.append(owner, np.arange(len(texts))))


def score_documents(docs: DataFrame, held_out: Column, tokenizer_path: str, sample: int = 400, pairs_in_memory: int = PAIRS) -> DataFrame:
    """Score every whole text by the model and by the word baseline, learning from rows that are not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those met
    in training), train_tokens, base_score and score, both log10
    probabilities. The baseline gives a token (c + 1) / (N + V + 1), where c
    is its count, N all tokens and V distinct ones in training. A null text
    counts as empty and has only its end. Each row is a document, also where
    doc_id is null or repeats. The model's weights start from about ``sample``
    documents and are then trained on all; they depend a little on how Spark
    splits the table. Every pair of neighbouring ids counts in the scores: about
    ``pairs_in_memory`` frequent ones are looked up in memory, the rest in a join.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    training = rows.where(~F.coalesce("held_out", F.lit(False)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = SliceWords.of(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(words.token), pa.array(np.bincount(words.number, minlength=len(words.token)))], names=["token", "n"])

    words = training.select("text").mapInArrow(count, "token long, n long").where("n > 0").groupBy("token").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = word_ids(tokenizer_path).encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([x.astype("<u2").tobytes() for x in found], pa.binary())], names=["doc_id", "held_out", "text", "ids"])

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros(IDS, np.int64)
        for part in text_slices(batches, "ids"):
            ids += np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u2"), minlength=IDS)
            ids[END] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(IDS)), pa.array(ids)], names=["id", "n"])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            yield pa.RecordBatch.from_arrays([pa.array([spread(np.frombuffer(x, "<u2")).tobytes() for x in part.column("ids").to_pylist()], pa.binary())], names=["ids"])

    # Every text is encoded once, for training and for scoring.
    held = written(rows.mapInArrow(encode, "doc_id long, held_out boolean, text string, ids binary"), "encoded-texts")
    encoded = held.where(~F.coalesce("held_out", F.lit(False)))
    id_rows, counts = encoded.select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow(), np.zeros(IDS)
    counts[id_rows["id"].to_numpy()] = id_rows["n"].to_numpy()
    sampled = bounded_sample(encoded, F.col("doc_id"), sample).select("ids").mapInArrow(shorten, "ids binary").toArrow()["ids"].to_pylist()
    pairs = pair_counts(encoded.select("ids")).checkpoint()
    model = first_model(counts, preceding_counts(pairs, counts), [np.frombuffer(x, "<u2") for x in sorted(sampled)])
    model = train_everywhere(encoded.select("ids"), model)
    totals, (held_pairs, times) = class_totals(pairs, model.group), frequent_pairs(pairs, pairs_in_memory)
    model = replace(model, followers=Followers.of(held_pairs, times, model.group, model.within, totals))
    # Whole steps of frequency are held, so the rest are all rarer.
    rest = pairs.where(F.col("n") < int(times.min())) if len(times) else pairs
    top = words.orderBy(F.desc("n"), "token").limit(FREQUENT_WORDS).toArrow().sort_by("token")
    shared = docs.sparkSession.sparkContext.broadcast((model, membership_map(rest, "pair"), top["token"].to_numpy(), top["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_model, rest_map, tokens, frequency = shared.value
        logs = np.append(np.log10(frequency + 1.0), 0)
        for part in text_slices(batches, limit=1 << 20):
            ids = [np.frombuffer(x, "<u2") for x in part.column("ids").to_pylist()]
            seen = text_pairs(ids)
            scores, others = known_model.score_pairs(ids, seen)
            others = others[in_map(rest_map, seen[others].view(np.uint64))]
            starts = np.searchsorted(others, np.cumsum([0, *(len(x) + 1 for x in ids)]))
            words, count = SliceWords.of(part.column("text")), len(ids)
            at = np.searchsorted(tokens, words.token)
            common = np.append(tokens, 0)[at] == words.token
            common &= at < len(tokens)
            is_common = common[words.number]
            sums = np.bincount(words.owner, weights=np.where(common, logs[at], 0)[words.number], minlength=count)
            # Each text's different rare words, text by text.
            rare, times = np.unique(words.owner[~is_common] * len(common) + words.number[~is_common], return_counts=True)
            begin = pa.array(np.searchsorted(rare, np.arange(count + 1) * len(common)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(np.bincount(words.owner, minlength=count)), pa.array(np.bincount(words.owner[is_common], minlength=count)),
                 pa.array(sums), pa.array(scores / np.log(10)), pa.ListArray.from_arrays(begin, pa.array(words.token[rare % len(common)])), pa.ListArray.from_arrays(begin, pa.array(times)),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(seen[others]))],
                names=["doc_id", "held_out", "n_tokens", "known", "logs", "score", "rare", "times", "pairs"])

    scored = (held.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double, rare array<long>, times array<long>, pairs array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("token"), F.col("x.times").alias("times"))
    found = (rare.join(words, "token").groupBy(F.col("row").alias("of"))
             .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_logs")))
    gained = (scored.select("row", F.explode("pairs").alias("pair")).join(gains(rest, totals[0], model), "pair")
              .groupBy(F.col("row").alias("to")).agg(F.sum("gain").alias("gain")))
    filled = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(found, F.col("row") == F.col("of"), "left").join(gained, F.col("row") == F.col("to"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + filled("more_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + filled("more_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("score") + filled("gain")).alias("score"))
