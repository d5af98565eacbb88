"""Remove word passages that an earlier document already holds."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .regions import covered, remove_repeats
from .texts import RollingHash, WordHashes, documents

WINDOW_WORDS = 13
MINIMISER_WORDS = 5


WORDS = WordHashes()


def _hashes(words: list[bytes]) -> np.ndarray:
    return WORDS.of(words)


def _word_units(texts: list[bytes | None]):
    """Hashes of the words of a slice, words per text, and a cutter of packed word strings."""
    split = [(t or b"").split() for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    words = [w for ws in split for w in ws]
    packed = b" ".join(words)
    at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)]).tolist()
    return _hashes(words), lengths, lambda a, b: packed[at[a]:at[b] - 1]


def _earlier_windows(k: int):
    """Judge of a bucket: windows that occur more than once, with the smallest document that has them."""

    def judge(rows: pa.Table) -> dict:
        n = rows.column("n").to_numpy().astype(np.int64)
        units = _hashes(b" ".join(rows.column("string").to_pylist()).split())
        string = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(units)) - np.repeat(np.cumsum(n) - n, n)
        whole = at + k <= n[string]
        one = RollingHash(units).windows(k)
        place = np.flatnonzero(whole[:len(one)])
        order = np.argsort(one[place], kind="stable")
        place = place[order]
        # A second, independent hash makes the sort key 128 bits wide where the first repeats.
        key = one[place]
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[1:] == key[:-1]
        again = same[1:] | same[:-1]
        copies, first = rows.column("copies").to_numpy(), rows.column("first_doc").to_numpy()
        again |= copies[string[place]] > 1
        place, key = place[again], key[again]
        if not len(place):
            return {c: [] for c in ("region", "from_window", "to_window", "first_doc")}
        two = RollingHash(units ^ (units >> np.uint64(29)), base=0xC2B2AE3D27D4EB4F).windows(k)[place]
        order = np.lexsort((two, key))
        place, key, two = place[order], key[order], two[order]
        new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (two[1:] != two[:-1])]))
        size = np.diff(np.append(new, len(place)))
        least = np.repeat(np.minimum.reduceat(first[string[place]], new), size)
        total = np.repeat(np.add.reduceat(copies[string[place]], new), size)
        place, least = place[total > 1], least[total > 1]
        order = np.argsort(place)
        place, least = place[order], least[order]
        # Neighbouring windows with the same first document make one row.
        cut = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(least) != 0) | (np.diff(string[place]) != 0)])
        start = np.flatnonzero(cut)[:len(place)]
        stop = np.append(start[1:], len(place)) - 1 if len(place) else start
        own = string[place[start]]
        return {"region": rows.column("region").to_numpy()[own],
                "from_window": at[place[start]], "to_window": at[place[stop]], "first_doc": least[start]}

    return judge


def remove_earlier_passages(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Drop every word inside a window of ``window`` words that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared as they are. Windows are judged
    on the texts as given, and repeats inside one document do not count. Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by
    one blank) and ``kept_text``. A null or blank text has no words; texts shorter than a
    window stay whole; an empty table gives an empty result.
    Documents without an id stay whole and are not compared with.
    """
    def keep(ids: list, texts: list[bytes | None], windows: list[list]) -> dict:
        out = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
        for own, value, found in zip(ids, texts, windows, strict=True):
            words, n = (value or b"").split(), 0
            earlier = [w for w in found if w[2] < own]
            if earlier:
                gone = covered(len(words), earlier, window)
                n = int(gone.sum())
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
            else:
                kept = b" ".join(words)
            out["n_words"].append(len(words))
            out["n_removed"].append(n)
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept_text"].append(kept.decode("utf-8", "replace"))
        return out

    return remove_repeats(docs, _word_units, _earlier_windows(window), keep, "n_words long, n_removed long, kept_sha256 string, kept_text string",
                          window, MINIMISER_WORDS, doc_id, text)


def run_word_passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and digest of each document without passages that earlier documents hold."""
    return remove_earlier_passages(documents(spark, source_dir)).drop("kept_text")
