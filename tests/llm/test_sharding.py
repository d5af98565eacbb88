import zlib
from collections import defaultdict

import pytest

from migralake.llm.sharding import best_fit_decreasing, pack_shards

from .corpus import documents, odd_texts


def test_shards_are_even_whole_and_numbered(spark):
    texts = [t for s in range(20) for t in odd_texts(s)[:60]] + [None, "", "", "x" * 3000]
    got = pack_shards(documents(spark, texts, shard="x", part=1), shards=5).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    shards, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        value = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(value) + 8, zlib.crc32(value))
        shards[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    by_text = defaultdict(set)
    for r in got:
        by_text[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())


def test_a_giant_group_leaves_the_others_even(spark):
    texts = ["copy " * 50] * 300 + [f"text {i} " * 9 for i in range(900)]
    got = pack_shards(documents(spark, texts), shards=6).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r.size
    rest = sorted(sizes.values())[:-1]
    assert len(sizes) == 6
    assert rest[-1] < 1.05 * rest[0]


def test_best_fit_is_tight():
    assert len(set(best_fit_decreasing({i: s for i, s in enumerate([6, 5, 4, 3, 2])}, 2).values())) == 2
    placed = best_fit_decreasing({i: s for i, s in enumerate([7, 6, 5, 4, 3, 3, 2])}, 3)
    loads = defaultdict(int)
    for i, s in enumerate([7, 6, 5, 4, 3, 3, 2]):
        loads[placed[i]] += s
    assert sorted(loads.values()) == [10, 10, 10]


@pytest.mark.parametrize("texts", [[], [None]])
def test_tiny_tables(spark, texts):
    assert [(r.size, r.slot) for r in pack_shards(documents(spark, texts)).collect()] == [(8, 0)] * len(texts)
