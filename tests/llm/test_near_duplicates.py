import random

import numpy as np

from migralake.llm.components import connected_components
from migralake.llm.near_duplicates import band_shape, estimate, group_near_duplicates, parity, registers

from .corpus import documents, odd_texts


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def expected(texts, similarity=85):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= similarity * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def near_copies(seed, n, words, edits):
    """Copies of one made-up text with a few words replaced, at different places."""
    rnd = random.Random(seed)
    base = [f"b{rnd.randrange(500)}" for _ in range(words)]
    out = []
    for _ in range(n):
        own = base[:]
        for _ in range(rnd.randrange(edits + 1)):
            own[rnd.randrange(words)] = f"n{rnd.randrange(9999)}"
        out.append(" ".join(own))
    return out


def test_groups_match_all_pairs(spark):
    texts = [t for s in range(3) for t in odd_texts(s)] + near_copies(1, 120, 150, 4) + near_copies(2, 60, 40, 2) + near_copies(3, 40, 9, 1)
    texts += [t.upper() for t in near_copies(1, 5, 150, 4)] + ["one two", "ONE  two", "two one"]
    random.Random(5).shuffle(texts)
    got = {r.doc_id: r for r in group_near_duplicates(documents(spark, texts, n="x", component="x", band=1)).collect()}
    want = expected(texts)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_estimate_is_close():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    for shared in (0.2, 0.5, 0.9):
        n = int(4000 * shared)
        rest = (4000 - n) // 2
        one, two = np.sort(pool[:n + rest]), np.sort(np.concatenate([pool[:n], pool[n + rest:]]))
        assert abs(estimate(registers(one), registers(two), len(one)) - shared) < 0.12


def test_parity_never_exceeds_the_difference():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for n, m in ((0, 5), (30, 0), (400, 3), (900, 600), (5, 2000)):
        one, two = np.unique(pool[:n]), np.unique(pool[m:n + 2 * m])
        bits = int(np.unpackbits((parity(one) ^ parity(two)).view(np.uint8)).sum())
        assert bits <= len(np.setxor1d(one, two))
    assert np.unpackbits((parity(pool[:50]) ^ parity(pool[40:90])).view(np.uint8)).sum() > 50


def test_much_edited_copies_in_one_group(spark):
    texts = near_copies(4, 250, 120, 9)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(spark, texts)).collect()}
    assert got == expected(texts)


def test_lower_limit_links_looser_copies(spark):
    texts = near_copies(6, 80, 100, 6) + near_copies(7, 40, 60, 3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(spark, texts), similarity=80).collect()}
    assert got == expected(texts, 80) != expected(texts)


def test_bands_miss_next_to_nothing_at_the_limit():
    assert band_shape(85) == (32, 6)
    for similarity in (70, 80, 90):
        n, size = band_shape(similarity)
        assert (1 - (similarity / 100) ** size) ** n < 1e-6


def test_components(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, rnd.randrange(8, 60)) for _ in range(40)] + [(500, 501), (501, 500), (9, 9)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i for i, c in got.items() if c == 100} == set(range(101, 161))
    assert {i for i, c in got.items() if c == 7} == {b for a, b in links if a == 7}
    assert got[501] == 500 and 9 not in got or got.get(9) == 7


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert [(r.n_shingles, r.kept) for r in group_near_duplicates(documents(spark, [None, ""])).collect()] == [(0, True)] * 2
