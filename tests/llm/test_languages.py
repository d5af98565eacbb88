import numpy as np
import pytest
from pyspark.sql import functions as F

from migralake.llm import languages
from migralake.llm.languages import fit_languages, grams, identify, pieces, run_language_predictions

from .corpus import documents

SAMPLES = {"en": "the cat sat on the mat and then it went home", "de": "der Hund läuft über die Straße und bellt laut", "ja": "猫が好きです 犬も好きです"}


def brute_force(text, bits):
    """Every n-gram of every word with a blank on each side, but for lone blanks."""
    words = "".join(c if languages.letter_table()[ord(c)] else " " for c in text.lower()).split()
    found = []
    for order in languages.ORDERS:
        for word in words:
            padded = [ord(c) for c in f" {word} "]
            for i in range(len(padded) - order + 1):
                gram, value = padded[i:i + order], 0
                if gram != [32]:
                    for c in gram:
                        value = (value + c) * languages.HASH_FACTOR % (1 << 32)
                    found.append(value >> 32 - bits)
    return sorted(found)


def test_grams_match_brute_force_however_texts_are_cut(monkeypatch):
    texts = ["Ab cd-ef", "", "É!!", "x", "12 34", "  two  words ", "İstanbul 漢字", "word " * 30 + "z" * 40]
    for size in (5, 1 << 20):
        monkeypatch.setattr(languages, "PIECE_BYTES", size)
        found = {i: [] for i in range(len(texts))}
        for numbers, parts in pieces([t.encode() for t in texts]):
            for owner, bucket in grams(numbers, parts, 10):
                for o, b in zip(owner.tolist(), bucket.tolist(), strict=True):
                    found[o].append(b)
        assert {i: sorted(b) for i, b in found.items()} == {i: brute_force(t, 10) for i, t in enumerate(texts)}


def test_odd_texts_and_labels(spark):
    rows = [(i, t, k) for i, (k, t) in enumerate(list(SAMPLES.items()) * 3)] + [(90, "no label", None), (91, None, "xx")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "ja"]
    docs = documents(spark, ["the mat", "die Straße", "犬", None, "", "12 + 3", "the mat"], ids=[1, 2, 3, 4, 5, 6, 1], lang_pred="clash", score="clash")
    got = sorted((r.doc_id, r.lang_pred) for r in identify(docs, model).collect())
    assert got == [(1, "en"), (1, "en"), (2, "de"), (3, "ja"), (4, "und"), (5, "und"), (6, "und")]
    nothing = fit_languages(documents(spark, ["a"]).withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in identify(docs, nothing).collect()} == {("und", 0.0)}
    assert identify(docs.limit(0), model).collect() == []


def test_more_languages_mean_fewer_buckets(spark, monkeypatch):
    monkeypatch.setattr(languages, "CELLS", 256)
    model = fit_languages(spark.createDataFrame([(t, k) for k, t in SAMPLES.items()], "text string, lang string"))
    assert model.weights.shape == (64, 3) and np.allclose(np.exp(model.weights).sum(0), 1, atol=1e-4)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_held_out_accuracy(spark, data_root, folder):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = run_language_predictions(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    asked = [r for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert asked and np.mean([truth[r.doc_id] == r.lang_pred for r in asked]) > 0.95
