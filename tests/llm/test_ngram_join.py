import tracemalloc

import numpy as np

from pricelake.llm import ngram_join


def peak_bytes(work):
    tracemalloc.start()
    try:
        found = work()
        return found, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_full_block_is_compared_in_little_memory():
    rule, n = ngram_join.Similarity(n=5, percent=80), 2000
    random = np.random.default_rng(1)
    sets = [np.unique(random.integers(0, 1 << 62, 100, dtype=np.uint64)) for _ in range(n - 1)]
    sets.append(np.unique(np.concatenate([sets[0][:95], random.integers(0, 1 << 62, 5, dtype=np.uint64)])))
    ids, sizes = np.arange(n), np.array([len(s) for s in sets], dtype=np.float64)
    folded = [ngram_join.folded_row(s) for s in sets]
    near, most = peak_bytes(lambda: ngram_join.may_link(folded, sizes, rule))
    assert near[0, n - 1] and near[n - 1, 0] and most < 16 * n * n
    links, most = peak_bytes(lambda: ngram_join.links_in_block(ids, sets, ids, rule))
    assert {frozenset(pair) for pair in links} == {frozenset((0, n - 1))} and most < 20 * n * n
