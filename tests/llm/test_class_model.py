import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from migralake.llm import class_model
from migralake.llm.class_model import exchange_classes, score_texts

from .corpus import documents, odd_texts


def tokens(text):
    return [*"".join(c.lower() if c.isascii() else c for c in text or "").encode().split(), None]


def two_languages(seed, n):
    """Made-up texts, each in one of two vocabularies, where nouns follow articles."""
    rnd = random.Random(seed)
    return [" ".join(f"{language}{kind}{min(int(rnd.expovariate(0.1)), 60)}" for _ in range(rnd.randrange(10, 40)) for kind in ("art", "noun"))
            for language in rnd.choices("xy", k=n)]


def test_scores(spark):
    texts = two_languages(1, 300) + odd_texts(2)
    docs = documents(spark, texts, block=1, training="x")
    got = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    counts = Counter(t for i, text in enumerate(texts) if i % 5 for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 != 0, len(own), sum(counts[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in got if r.doc_id < 300 and not r.training]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_words_far_from_the_frequent_ones_get_fitting_classes(spark, monkeypatch):
    # One source has all frequent words; the made-up texts of the other one share no word with it.
    monkeypatch.setattr(class_model, "FIRST_WORDS", 50)
    rnd = random.Random(4)
    hot = [" ".join(f"hot{rnd.randrange(50)}" for _ in range(200)) for _ in range(150)]
    other = [" ".join(f"{kind}{rnd.randrange(60)}" for _ in range(30) for kind in ("art", "noun", "verb")) for _ in range(200)]
    rows = score_texts(documents(spark, hot + other), F.col("doc_id") % 5 != 0).where("doc_id >= 150 and not training").collect()
    # Telling the source is worth about half a digit a word, and knowing which of three kinds comes next as much again.
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.8


def test_exchange_separates_word_kinds():
    rng, kinds = np.random.default_rng(1), 4
    follows = np.zeros((41, 41), np.int64)
    for a in range(40):
        for b in range(40):
            follows[a, b] = rng.poisson(20 if (a % 10 // 3 + 1) % kinds == b % 10 // 3 else 1)
    own, pairs = exchange_classes(follows, kinds)
    assert pairs.sum() == follows.sum()
    groups = {frozenset(np.flatnonzero(own == c).tolist()) for c in range(kinds)}
    assert groups == {frozenset(w for w in range(40) if w % 10 // 3 == k) for k in range(4)}


def test_tiny_tables(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
    rows = score_texts(documents(spark, [None, "a b"]), F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
