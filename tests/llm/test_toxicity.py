import random

from migralake.llm.toxicity import fit_toxicity, plain

from .corpus import documents


def corpus(seed, n):
    """Made-up texts; toxic ones hold one of a few insults, at times with letters disguised."""
    rnd = random.Random(seed)
    texts, toxic = [], []
    for _ in range(n):
        words = [rnd.choice(["the", "a", "you", "market", "river", "house", "walks", "sings"]) for _ in range(rnd.randrange(5, 60))]
        bad = rnd.random() < 0.3
        if bad:
            for _ in range(rnd.randrange(1, 4)):
                words.insert(rnd.randrange(len(words)), rnd.choice(["loser", "l0ser!", "clownish", "clowny", "Moron"]))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


def test_held_out_accuracy(spark):
    texts, toxic = corpus(1, 600)
    labels = spark.createDataFrame([*enumerate(toxic), (5000, 1), (2, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts, half=1, toxic="x"), labels)
    new, expected = corpus(2, 300)
    odd = [None, "", "!!! ???", "word " * 30_000]
    rows = model.score(documents(spark, new + odd, score="x", features="x", prediction="x")).select("doc.*", "score").toDF(
        "doc_id", "text", "own", "features", "prediction", "score").collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == 304 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == t for i, t in enumerate(expected)) >= 285
    assert scores[300] < 0.5 and scores[301] < 0.5


def test_without_labels_all_scores_are_equal(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, ["a", None]), none)
    assert len({r.score for r in model.score(documents(spark, ["a", None])).collect()}) == 1
    assert model.score(documents(spark, [])).collect() == []
    one = spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    assert fit_toxicity(documents(spark, ["a", None]), one).score(documents(spark, ["b"])).first().score > 0.5


def test_disguise_is_removed():
    assert plain(b"l0s-er") == b"loser"
