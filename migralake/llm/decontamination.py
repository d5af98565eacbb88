"""Find benchmark passages in training documents with an FM-index per shard of texts.

A shard's words become numbers, its suffixes are sorted once, and the last column of the
sorted rotations goes into a wavelet matrix. Backward search then narrows the range of
suffixes that begin with a phrase, one word at a time, for all phrases of the benchmark
together. Sampled suffix positions tell where in the shard each occurrence lies.

Only runs of benchmark words that are as long as the shortest phrase enter the index;
an occurrence cannot lie anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import documents, text_column

WINDOW_WORDS = 13
# A document is contaminated if at least this share of its words lies in benchmark passages.
CONTAMINATED_SHARE = 0.05
# Benchmark text that is searched for in one pass, in bytes.
PHRASE_BLOCK_BYTES = 16 << 20
SAMPLED_POSITIONS = 8

# Words are runs of digits, letters a-z (after lower-casing) and characters beyond ASCII.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order, by prefix doubling.

    Each round sorts only the suffixes whose rank is still shared.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    new = np.concatenate([[True], text[order][1:] != text[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    span = 1
    while True:
        first = np.flatnonzero(new)
        tied = np.repeat(np.diff(np.append(first, n)) > 1, np.diff(np.append(first, n)))
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        own = order[at]
        follow = np.where(own + span < n, rank[np.minimum(own + span, n - 1)] + 1, 0)
        key = rank[own] * (n + 1) + follow
        moved = np.argsort(key, kind="stable")
        own, key = own[moved], key[moved]
        order[at] = own
        new[at] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[own] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[at]
        span *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, bit by bit of the symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class FMIndex:
    """Searches phrases in a sequence of symbols from 1 to ``largest``; 0 stands between texts."""

    def __init__(self, text: np.ndarray, largest: int):
        text = np.append(text, -1) + 1  # the end sorts before every symbol
        self.order = suffix_order(text)
        self.last = text[self.order - 1]
        self.matrix = WaveletMatrix(self.last, largest + 1)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 2))])
        # Only positions divisible by SAMPLED_POSITIONS stay; others are reached by stepping back.
        self.sampled = np.where(self.order % SAMPLED_POSITIONS == 0, self.order, -1)
        del self.order

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase (a row of symbols, filled up on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for i in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((lengths > i) & (low < high))
            symbol = phrases[live, i] + 1
            low[live] = self.smaller[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.matrix.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, from the nearest sampled one before each."""
        out, steps, rows = np.full(len(rows), -1, np.int64), 0, rows.copy()
        open_ = np.arange(len(rows))
        while len(open_):
            at = self.sampled[rows]
            out[open_[at >= 0]] = at[at >= 0] + steps
            open_, rows = open_[at < 0], rows[at < 0]
            symbol = self.last[rows]
            rows, steps = self.smaller[symbol] + self.matrix.rank(symbol, rows), steps + 1
        return out


class Phrases:
    """The windows of some benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        found: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = plain_words(text)
            for i in range(max(min(len(words), 1), len(words) - window + 1)):
                found.setdefault(tuple(words[i:i + window]), set()).add(item)
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for phrase in found for w in phrase}))}
        self.items = list(found.values())
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.words = np.zeros((len(found), window), np.int64)
        for row, phrase in enumerate(found):
            self.words[row, :len(phrase)] = [self.number[w] for w in phrase]

    def find(self, texts: list[bytes | None]) -> tuple[list[int], list[list], list[list[str]]]:
        """Words of each text, the stretches that occurrences cover, and the items they come from."""
        numbers, lengths = [], []
        for text in texts:
            words = plain_words(text)
            numbers += map(self.number.get, words, repeat(0))
            lengths.append(len(words))
            numbers.append(0)
        spans: list[list] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        symbols = np.array(numbers, np.int64)
        if len(self.items) and len(symbols):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols != 0, [0]])))
            start, end = edges[0::2], edges[1::2]
            long = end - start >= self.lengths.min()
            start, size = start[long], (end - start)[long] + 1  # with the 0 behind each run
            kept = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
            if len(kept):
                index = FMIndex(symbols[kept], len(self.number))
                low, high = index.search(self.words, self.lengths)
                phrase = np.repeat(np.arange(len(low)), high - low)
                rows = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
                place = kept[index.locate(rows)]
                first = np.cumsum([0, *(n + 1 for n in lengths)])
                text = np.searchsorted(first, place, side="right") - 1
                for p, t, at in zip(phrase.tolist(), text.tolist(), (place - first[text]).tolist(), strict=True):
                    spans[t].append((at, at + int(self.lengths[p])))
                    items[t] |= self.items[p]
        return lengths, [merge(s) for s in spans], [sorted(i) for i in items]


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches joined, in order."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(set(spans)):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def phrase_blocks(benchmark: DataFrame, window: int, item_id: str, text: str) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of bounded size; an item without an id counts as the item ''."""
    block, size = [], 0
    for row in benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text).toLocalIterator():
        value = (row[1] or "").encode()
        if block and size + len(value) > PHRASE_BLOCK_BYTES:
            yield Phrases(block, window)
            block, size = [], 0
        block.append((row[0], value))
        size += len(value)
    yield Phrases(block, window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document shares with a benchmark.

    A phrase is ``window`` consecutive words of an item, or all words of a shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``items``
    (ids as text, in order), ``spans`` (merged stretches of words) and ``contaminated``:
    at least one word is hit and hits make ``CONTAMINATED_SHARE`` of the words. Null and
    empty texts have no words and are never contaminated; an empty benchmark hits nothing.
    The benchmark is searched for in blocks, so it may be of any size.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(None).cast(_FOUND).alias("found"))
    for phrases in phrase_blocks(benchmark, window, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def search(texts: list[bytes | None], earlier: list, shared=shared) -> list[dict]:
            out = []
            for n, more, names, before in zip(*shared.value.find(texts), earlier, strict=True):
                before = before or {"spans": [], "items": []}
                spans = merge([(s["lo"], s["hi"]) for s in before["spans"]] + more)
                out.append({"n_words": n, "n_hit": sum(b - a for a, b in spans), "spans": [{"lo": a, "hi": b} for a, b in spans],
                            "items": sorted({*before["items"], *names})})
            return out

        found = found.select("doc_id", "text", text_column(search, _FOUND)("text", "found").alias("found"))
    return found.select("doc_id", "found.*").select("doc_id", "n_words", "n_hit", "items", "spans", _contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


_FOUND = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<lo:int,hi:int>>,items:array<string>>"


def _contaminated(hit, words):
    return (hit > 0) & (hit * round(1 / CONTAMINATED_SHARE) >= words)


def run_benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items in each document of a corpus."""
    found = find_contamination(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
