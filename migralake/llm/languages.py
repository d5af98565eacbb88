"""Tell the language of a text by multinomial naive Bayes over hashed character n-grams.

Letters in lower case, with one blank around each word, give n-grams of one to four
characters, hashed into buckets. Training counts the buckets of each language over all labelled
texts. The log probabilities form one small matrix that every worker gets; a batch of
texts is scored by picking the matrix cells of its n-grams and adding them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import as_bytes, documents, map_texts, slices

ORDERS = (1, 2, 3, 4)
HASH_FACTOR = 0x9E3779B1
# Cells of the matrix (languages times buckets), and the logarithm of the number of buckets, at most. The
# matrix takes 16 MB at most; beyond 64 languages, there are fewer buckets.
CELLS, BUCKET_BITS = 1 << 22, 16
# Added to the count of each bucket, so that an n-gram new to a language doesn't rule it out.
SMOOTHING = 0.5
# Bytes of text whose n-grams are looked at together. Longer texts are cut at a blank, which no n-gram spans.
PIECE_BYTES = 1 << 17
UNKNOWN = "und"


@lru_cache(1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter or a mark inside a word."""
    import unicodedata

    return np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), bool, 0x110000)


def pieces(texts: list[bytes | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in lower case in groups of about ``PIECE_BYTES``, each part with the number of its text."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = at + PIECE_BYTES
            if end < len(text):
                blank = text.find(b" ", end)
                end = blank if blank > 0 else len(text)
            parts.append(text[at:end].decode().lower())
            numbers.append(i)
            size += end - at
            at = end
            if size >= PIECE_BYTES:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


def grams(numbers: list[int], parts: list[str], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the text number and the bucket (of 2**``bits``) of every n-gram, in the order of the texts."""
    chars = np.frombuffer(f" {' '.join(parts)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(p) + 1 for p in parts])
    sizes[0] += 1
    owner = np.repeat(np.array(numbers), sizes)
    letter = letter_table()[chars]
    # Of each run of other characters, only the last one stays, as a blank.
    kept = letter.copy()
    kept[:-1] |= letter[1:]
    kept[-1] = True
    letter, owner = letter[kept], owner[kept]
    chars = np.where(letter, chars[kept], np.uint32(32))
    # Each n-gram belongs to the text of its first letter.
    owner[:-1] = np.where(letter[:-1], owner[:-1], owner[1:])
    value, inner = np.zeros(len(chars), np.uint32), np.ones(len(chars), bool)
    for order in range(1, max(ORDERS) + 1):
        n = max(0, len(chars) - order + 1)
        value = (value[:n] + chars[order - 1:order - 1 + n]) * np.uint32(HASH_FACTOR)
        # An n-gram lies in one word and the blanks around it: all but its first and last character are letters.
        if order > 2:
            inner = inner[:n] & letter[order - 2:order - 2 + n]
        good = letter if order == 1 else inner[:n]
        if order in ORDERS:
            yield owner[:n][good], (value[good] >> np.uint32(32 - bits)).astype(np.intp)


@dataclass
class LanguageModel:
    """Languages, their log prior and, for each bucket, its log probability in each language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; ``UNKNOWN`` and 0 for texts without a letter."""
        total, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        for numbers, parts in pieces(texts):
            for owner, bucket in grams(numbers, parts, len(self.weights).bit_length() - 1):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                if len(first):
                    seen[owner[first]] = True
                    total[owner[first]] += np.add.reduceat(self.weights.take(bucket, 0), first, axis=0)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        total += self.prior
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, seen, strict=True)], np.where(seen, score, 0.0).tolist()


def _count(batches: Iterator[pa.RecordBatch], number: dict[str, int], bits: int) -> Iterator[pa.RecordBatch]:
    total, waiting = np.zeros(len(number) << bits, np.int64), []
    for part in slices(batches, "text"):
        own = np.array([number[x] for x in part.column("lang").to_pylist()])
        for numbers, parts in pieces(as_bytes(part.column("text"))):
            for owner, bucket in grams(numbers, parts, bits):
                waiting.append((own[owner] << bits) + bucket)
            # Counted once there are about as many n-grams as cells.
            if sum(map(len, waiting)) >= len(total):
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting = []
    total += np.bincount(np.concatenate([np.zeros(0, np.intp), *waiting]), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn the languages of the column ``lang`` from all texts that have one."""
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("lang is not null and text is not null")
    found = labelled.groupBy("lang").count().orderBy("lang").collect()
    bits = max(0, min(BUCKET_BITS, (CELLS // max(1, len(found))).bit_length() - 1))
    counts = labelled.mapInArrow(partial(_count, number={r["lang"]: i for i, r in enumerate(found)}, bits=bits), "cell long, n long")
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(found) << bits)
    total[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    total = total.reshape(len(found), 1 << bits) + SMOOTHING
    texts = np.array([r["count"] for r in found], float)
    return LanguageModel([r["lang"] for r in found], np.log(texts / texts.sum()) if found else texts,
                         np.ascontiguousarray(np.log(total / total.sum(1, keepdims=True)).T.astype(np.float32)))


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every row, by its whole text.

    Null and empty texts and those without a letter get ``und`` and 0, and so does every
    text if nothing was learned. Repeated rows are scored alike; ties go to the language
    that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes | None]) -> dict:
        languages, scores = shared.value.predict(texts)
        return {"lang_pred": languages, "score": scores}

    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(given, predict, "lang_pred string, score double")


def run_language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from two labelled documents in three."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify(docs, fit_languages(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
