import hashlib
import random
from collections import Counter, defaultdict

import pytest

from migralake.llm import regions
from migralake.llm.byte_dedup import remove_repeated_bytes
from migralake.llm.word_dedup import _earlier_windows, _word_units, remove_earlier_passages

from .corpus import documents, odd_texts


def words_left(rows, k=13):
    first = {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        w = (t or "").encode().split()
        for a in range(len(w) - k + 1):
            first.setdefault(tuple(w[a:a + k]), i)
    out = {}
    for i, t in rows:
        w = (t or "").encode().split()
        gone = {a + j for a in range(len(w) - k + 1) if first[tuple(w[a:a + k])] < i for j in range(k)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def bytes_left(rows, k):
    places = defaultdict(int)
    for _, t in rows:
        b = (t or "").encode()
        for a in range(len(b) - k + 1):
            places[b[a:a + k]] += 1
    out = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for a in range(len(b) - k + 1):
            if places[b[a:a + k]] > 1:
                gone[a:a + k] = b"\1" * k
        runs = len([1 for x in bytes(gone).split(b"\0") if x])
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out[i] = (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_earlier_passages_match_brute_force(spark, seed):
    texts = odd_texts(seed)
    ids = [(37 * i) % 1009 for i in range(len(texts))]
    got = remove_earlier_passages(documents(spark, texts, ids, n="x", first_doc=1)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == words_left(list(zip(ids, texts, strict=True)))
    assert sum(r.n_removed for r in got) > 100


@pytest.mark.parametrize(("seed", "match"), [(3, 200), (4, 40)])
def test_repeated_bytes_match_brute_force(spark, seed, match):
    texts = odd_texts(seed, words=120) + ["\0" * 450, "x" + "\0" * 250 + "y"]
    got = remove_repeated_bytes(documents(spark, texts, spans="x"), match=match).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == bytes_left(list(enumerate(texts)), match)
    assert sum(r.n_removed for r in got) > 1000


def test_common_line_does_not_fill_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(regions, "CROWD", 8)
    rnd = random.Random(7)
    other = lambda n: " ".join(f"{rnd.randrange(10**6)}" for _ in range(n))
    line = " ".join(f"common{i}" for i in range(12))
    # The line alone is shorter than a window; some texts go on alike behind it.
    texts = [f"{other(20)} {line} {'and on ' * (i % 3)}{other(20)}" for i in range(90)] + odd_texts(6, n=20)
    docs, rows = documents(spark, texts), list(enumerate(texts))

    def judge(table):
        most = max(Counter(table.column("minimiser").to_pylist()).values())
        if most > 16:
            raise ValueError(f"{most} regions of one minimiser in a bucket")
        return _earlier_windows(13)(table)

    finish = lambda ids, texts, windows: {"n": [len(w) for w in windows]}
    assert regions.remove_repeats(docs, _word_units, judge, finish, "n long", 13, 5).where("n > 0").count() > 50
    got = remove_earlier_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == words_left(rows)
    got = remove_repeated_bytes(docs, match=110).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == bytes_left(rows, 110)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert remove_earlier_passages(none).collect() == []
    assert remove_repeated_bytes(none).collect() == []
