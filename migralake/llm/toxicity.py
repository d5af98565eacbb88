"""Score texts for toxicity with gradient-boosted trees over dense text features.

Features are densities of words from a learned lexicon, how close such words stand to
words that address the reader, and rates of capitals, punctuation and disguised spelling.
An isotonic fit on rows that the trees never saw turns their output into probabilities.

The lexicon comes from the labelled texts too: words and word beginnings that toxic texts
hold far more often than others. Training rows are described with a lexicon learned from
the other half of them, so the trees see it perform as it will on new texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import STEP_BYTES, as_bytes, documents, lower_ascii, slices, text_column, written

# Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 20_000
LEXICON_TERMS = 5_000
# How many toxic texts must hold a term, and how much likelier than others.
MIN_TOXIC_TEXTS = 3
MIN_LOG_ODDS = 1.5
BEGINNINGS = (4, 5, 6)
TREES, TREE_DEPTH = 20, 3

# Words that address the reader, in English, German, French and Spanish.
ADDRESS = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine deiner euch euer ihr sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro").split())

_STOPS = bytes(32 if chr(b) in " \t\n\r\x0b\x0c.,;:!?\"()[]{}<>/" else b for b in range(256))
# Characters that stand in for letters.
_PLAIN = bytes.maketrans(b"013457@$", b"oieastas")
_FILLERS = b"*-_.~+#"
_DISGUISED = frozenset(b"0123456789@$*#_")


def terms(word: bytes) -> list[bytes]:
    """What stands for ``word`` in the lexicon: itself and its beginnings."""
    return [word] + [word[:n] + b"~" for n in BEGINNINGS if len(word) > n]


def plain(word: bytes) -> bytes:
    """``word`` without disguise, as in "l0s-er" for "loser"."""
    return word.translate(_PLAIN, _FILLERS) if not word.isalpha() else word


class Lexicon(dict):
    """Marks words: 1 for address, 2 for disguise, and the toxic weight in steps of 4."""

    LIMIT = 1 << 17

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> int:
        disguised = any(b in _DISGUISED for b in word[1:-1]) and any(97 <= b <= 122 for b in word) and not word.isdigit()
        weight = max(self.weights.get(t, 0.0) for t in terms(plain(word)))
        value = self[word] = (word in ADDRESS) + 2 * disguised + 4 * round(100 * weight)
        return value

    def features(self, text: bytes | None) -> list[float]:
        text = text or b""
        if len(self) > self.LIMIT:
            self.clear()
        words = lower_ascii(text).translate(_STOPS).split()
        marks = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        weight = (marks >> 2) / 100
        toxic, address = np.flatnonzero(weight), np.flatnonzero(marks & 1)
        n, size = max(1, len(words)), max(1, len(text))
        if len(toxic) and len(address):
            at = np.searchsorted(address, toxic)
            gap = np.minimum(np.abs(toxic - address[np.minimum(at, len(address) - 1)]), np.abs(toxic - address[np.maximum(at - 1, 0)]))
            near = float((weight[toxic] / (1 + gap)).max())
        else:
            near = 0.0
        byte = np.bincount(np.frombuffer(text, np.uint8), minlength=128)
        capitals, letters = int(byte[65:91].sum()), int(byte[65:91].sum() + byte[97:123].sum())
        return [math.log1p(len(words)), len(toxic) / n, float(weight.sum()) / n, float(weight.max(initial=0)), float(min(len(toxic), 50)),
                float(np.sort(weight)[-3:].sum()), near, len(address) / n, capitals / max(1, letters), int(byte[33]) / size,
                int(byte[63]) / size, int(byte[33:48].sum() + byte[58:65].sum()) / size, int(np.count_nonzero(marks & 2)) / n]


def _term_counts(rows: DataFrame) -> DataFrame:
    """For each term and half of the labelled rows, how many toxic and other texts hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", STEP_BYTES):
            held: Counter = Counter()
            for text, toxic, half in zip(as_bytes(part.column("text")), part.column("toxic").to_pylist(), part.column("half").to_pylist(), strict=True):
                words = {plain(w) for w in set(lower_ascii(text or b"").translate(_STOPS).split())}
                held.update((t, half, toxic) for t in {t for w in words for t in terms(w)})
            keys = list(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.binary()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([k[2] for k in keys], pa.int32()), pa.array(list(held.values()), pa.int64())], names=["term", "half", "toxic", "texts"])

    n = lambda half, toxic: F.sum(F.when((F.col("half") == half) & (F.col("toxic") == toxic), F.col("texts")).otherwise(0)).alias(f"n{half}{toxic}")
    return (rows.select("text", "toxic", "half").mapInArrow(count, "term binary, half int, toxic int, texts long")
            .groupBy("term").agg(*[n(h, t) for h in (0, 1) for t in (0, 1)]))


def _weights(counts: DataFrame, toxic: Column, other: Column, n_toxic: int, n_other: int) -> dict[bytes, float]:
    """The terms that mark toxic texts best, with their log odds; at most ``LEXICON_TERMS``."""
    odds = F.log((toxic + 0.1) / (n_toxic + 1)) - F.log((other + 0.1) / (n_other + 1))
    best = (counts.where((toxic >= MIN_TOXIC_TEXTS)).withColumn("odds", odds).where(F.col("odds") >= MIN_LOG_ODDS)
            .orderBy(F.desc(F.col("odds") * toxic), "term").limit(LEXICON_TERMS))
    return {bytes(r["term"]): r["odds"] for r in best.select("term", "odds").collect()}


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees and their calibration; ``constant`` where the labels taught nothing."""

    weights: dict[bytes, float]
    trees: object = None
    calibration: object = None
    constant: float = 0.0

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` as the column ``doc`` (a struct of all its columns), with ``score`` from 0 to 1."""
        given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text).alias("text"))
        if self.trees is None:
            return given.select("doc", F.lit(self.constant).alias("score"))
        shown = _described(given, self.weights, keep=("doc",))
        return self.calibration.transform(_margins(self.trees, shown)).select("doc", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(
            "probability_of_toxic") * 0.999 + F.lit(0.001) / (1 + F.exp(-F.col("margin"))))).alias("score"))


def _describer(weights: dict[bytes, float]) -> Callable:
    lexicon = Lexicon(weights)
    return lambda texts: [lexicon.features(t) for t in texts]


def _described(rows: DataFrame, weights: dict[bytes, float], keep: tuple[str, ...]) -> DataFrame:
    shown = text_column(_describer(weights), "array<double>")
    return rows.select(*keep, shown("text").alias("features")).withColumn("features", array_to_vector("features"))


def _margins(trees, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("prediction", "rawPrediction", "probability")


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 0 or 1, ``TRAINING_ROWS`` of them at most (chosen by hash of the id).

    With texts of one class only, the model scores every text alike.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
    # The chosen rows stay under a bound, so joining them does not depend on the size of the corpus.
    marks = marks.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    group = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(8))
    rows = written(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(marks), "id")
                   .withColumn("half", (group % 2).cast("int")).withColumn("held", group >= 6), "toxicity-training")
    n = {(r["half"], r["toxic"]): r["count"] for r in rows.groupBy("half", "toxic").count().collect()}
    size = lambda toxic, *halves: sum(n.get((h, toxic), 0) for h in halves)
    if not size(1, 0, 1) or not size(0, 0, 1) or not rows.where("not held").select("toxic").distinct().count() == 2:
        return ToxicityModel({}, constant=(size(1, 0, 1) + 0.01) / (size(1, 0, 1) + size(0, 0, 1) + 1))
    counts = written(_term_counts(rows), "toxicity-terms")
    of = lambda toxic, *halves: sum((F.col(f"n{h}{toxic}") for h in halves), F.lit(0))
    learned = lambda *halves: _weights(counts, of(1, *halves), of(0, *halves), size(1, *halves), size(0, *halves))
    shown = written(_described(rows.where("half = 0"), learned(1), keep=("toxic", "held"))
                    .union(_described(rows.where("half = 1"), learned(0), keep=("toxic", "held")))
                    .withColumn("features", vector_to_array("features")), "toxicity-features").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.2, seed=5).fit(shown.where("not held"))
    held = _margins(trees, shown.where("held")).withColumn("toxic", F.col("toxic").cast("double"))
    if held.select("toxic").distinct().count() < 2:
        held = _margins(trees, shown).withColumn("toxic", F.col("toxic").cast("double"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="probability_of_toxic").fit(held)
    return ToxicityModel(learned(0, 1), trees, calibration)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one id in five."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_on_corpus(spark: SparkSession, docs: DataFrame, source_dir: str) -> ToxicityModel:
    """A model from the corpus' own labels, without the held-out ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit_toxicity(docs, labels)


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = documents(spark, source_dir)
    scored = fit_on_corpus(spark, docs, source_dir).score(docs.select("doc_id", "text"))
    return scored.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
