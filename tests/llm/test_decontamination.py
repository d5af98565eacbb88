import re

import numpy as np

from migralake.llm.decontamination import FMIndex, find_contamination, suffix_order

from .corpus import documents, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_suffix_order_and_search_match_brute_force():
    rng = np.random.default_rng(3)
    text = np.concatenate([rng.integers(0, 4, 300), np.tile([1, 2], 60), [0]])
    assert suffix_order(text + 1).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    index = FMIndex(text, 3)
    phrases = rng.integers(1, 4, (50, 5))
    lengths = rng.integers(1, 6, 50)
    for phrase, n, low, high in zip(phrases, lengths, *index.search(phrases, lengths), strict=True):
        expected = [i for i in range(len(text) - n + 1) if (text[i:i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


def test_hits_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("migralake.llm.decontamination.PHRASE_BLOCK_BYTES", 300)
    texts = [(t or "") and t.replace("w1", "W1-") for t in odd_texts(5)] + [None]
    items = [(i, " ".join((texts[i] or "").split()[:30])) for i in (1, 3, 6, 11, 16)] + [(90, "w5 w6"), (91, "É,W3"), (92, None), (93, "..")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_contamination(documents(spark, texts, items="x", n_hit=1), bench).collect()}
    assert len(got) == len(texts)
    hits = 0
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            for a in range(max(min(1, len(w)), len(w) - 12)):
                phrase = w[a:a + 13]
                for p in range(len(own) - len(phrase) + 1):
                    if own[p:p + len(phrase)] == phrase:
                        hit |= set(range(p, p + len(phrase)))
                        found.add(str(item))
        r = got[i]
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(own))
        hits += r.contaminated
    assert hits > 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents(spark, []), none).collect() == []
    assert [r.contaminated for r in find_contamination(documents(spark, ["a b", None]), none).collect()] == [False, False]
