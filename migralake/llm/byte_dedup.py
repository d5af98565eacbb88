"""Remove byte strings that occur more than once in a corpus, by induced suffix sorting.

Suffixes are sorted only where they start at an anchor, the minimiser of a region (see
``regions``). All other suffixes of a window follow by induction to the left: suffixes
ordered by what follows the anchor keep that order within every group that has the same
byte in front, and the common prefix of two new neighbours is the smallest one between
them in the old order. Each step carries the order and the common-prefix values one byte
further and drops the suffixes that can no longer match.

Suffixes are sorted in memory, one bucket at a time. Spark deals them out to the buckets,
whose number grows with the corpus, so a corpus may be far larger than memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .regions import covered, remove_repeats
from .texts import documents

MATCH_BYTES = 200
MINIMISER_BYTES = 16

# One random 64-bit value for each byte value.
BYTE_HASHES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _byte_units(texts: list[bytes | None]):
    """Hashes of the bytes of a slice, bytes per text, and a cutter of byte strings."""
    lengths = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
    packed = b"".join(t or b"" for t in texts)
    return BYTE_HASHES[np.frombuffer(packed, np.uint8)], lengths, lambda a, b: packed[a:b]


def _gather(data: np.ndarray, start: np.ndarray, step: int, length: np.ndarray, width: int) -> np.ndarray:
    """A row of ``width`` bytes for each start, read forwards or backwards, zero behind its length."""
    offset = np.arange(width)
    index = np.clip(start[:, None] + step * offset, 0, max(0, len(data) - 1))
    return np.where(offset < length[:, None], data[index], 0).astype(np.uint8)


def _between(common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest of ``common[left + 1 .. right]`` for each pair of positions in the order."""
    if not len(left):
        return common[:0]
    edges = np.empty(2 * len(left), np.int64)
    edges[0::2], edges[1::2] = left + 1, right + 1
    return np.minimum.reduceat(np.append(common, 0), edges)[::2]


def repeated_windows(right: np.ndarray, left: np.ndarray, n_right: np.ndarray, n_left: np.ndarray,
                     group: np.ndarray, k: int) -> np.ndarray:
    """Which windows of ``k`` bytes also occur in another row.

    Row i holds ``n_right[i]`` bytes from its anchor on and ``n_left[i]`` bytes in front of
    it, nearest first. Rows are compared within their ``group``. The result has a row of
    flags by the distance of the window's start from the anchor.
    """
    rows = len(group)
    found = np.zeros((rows, int(n_left.max(initial=0)) + 1), bool)
    text = np.concatenate([group.astype(">u4").view(np.uint8).reshape(rows, 4), right], axis=1)
    order = np.argsort(np.ascontiguousarray(text).view(f"S{text.shape[1]}").ravel(), kind="stable")
    a, b = order[:-1], order[1:]
    differ = right[a] != right[b]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), right.shape[1])
    common = np.minimum(common, np.minimum(n_right[a], n_right[b]))
    # Minus one stands between suffixes that have different groups or different bytes in front.
    common = np.concatenate([[-1], np.where(group[a] == group[b], common, -1)])
    for distance in range(found.shape[1]):
        best = np.maximum(common, np.append(common[1:], -1))
        start_here = (n_left[order] >= distance) & (n_right[order] + distance >= k)
        found[order[start_here & (best + distance >= k)], distance] = True
        keep = np.flatnonzero((n_left[order] > distance) & (best + n_left[order] >= k))
        if len(keep) < 2:
            break
        common = np.concatenate([[-1], _between(common, keep[:-1], keep[1:])])
        order = order[keep]
        classes = np.cumsum(common < 0)
        front = left[order, distance]
        moved = np.argsort(classes * 256 + front, kind="stable")
        a, b = moved[:-1], moved[1:]
        together = (classes[a] == classes[b]) & (front[a] == front[b])
        induced = np.full(len(moved), -1, np.int64)
        induced[1:][together] = _between(common, a[together], b[together])
        order, common = order[moved], induced
    return found


def _repeats(k: int):
    """Judge of a bucket: windows of ``k`` bytes that occur at two places or more."""

    def judge(rows: pa.Table) -> dict:
        n, anchor = (rows.column(c).to_numpy().astype(np.int64) for c in ("n", "anchor"))
        data = np.frombuffer(b"".join(rows.column("string").to_pylist()), np.uint8)
        start = np.cumsum(n) - n
        minimiser, copies = rows.column("minimiser").to_numpy(), rows.column("copies").to_numpy()
        n_right = np.minimum(n - anchor, k)
        # A minimiser that one region alone has cannot hold a repeat.
        _, group, size = np.unique(minimiser, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(size[group] > 1)
        s = start[shared] + anchor[shared]
        flags = np.zeros((len(n), int(anchor.max(initial=0)) + 2), bool)
        if len(shared):
            hit = repeated_windows(_gather(data, s, 1, n_right[shared], k),
                                   _gather(data, s - 1, -1, anchor[shared], int(anchor[shared].max()) + 1),
                                   n_right[shared], anchor[shared], group[shared], k)
            flags[shared, :hit.shape[1]] = hit
        distance = np.arange(flags.shape[1])
        flags |= (copies > 1)[:, None] & (distance <= anchor[:, None]) & (distance >= (k - (n - anchor))[:, None])
        # Window 0 starts farthest from the anchor.
        edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, near = np.nonzero(edge == 1)
        far = np.nonzero(edge == -1)[1] - 1
        return {"region": rows.column("region").to_numpy()[row],
                "from_window": anchor[row] - far, "to_window": anchor[row] - near, "first_doc": np.zeros(len(row), np.int64)}

    return judge


def remove_repeated_bytes(docs: DataFrame, match: int = MATCH_BYTES, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Drop every byte inside a string of ``match`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes; a match lies within one document, its other place may
    be in the same one and may overlap it. All places of a repeated string go. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256``
    and ``kept`` (binary, as a cut may split a character). A null text counts as empty;
    an empty table gives an empty result.
    Documents without an id stay whole and are not compared with.
    """
    def keep(ids: list, texts: list[bytes | None], windows: list[list]) -> dict:
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
        for value, found in zip(texts, windows, strict=True):
            kept, n, runs = value or b"", len(value or b""), 0
            if found:
                gone = covered(n, found, match)
                runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1))
                kept = np.frombuffer(kept, np.uint8)[~gone].tobytes()
            out["n_bytes"].append(n)
            out["n_removed"].append(n - len(kept))
            out["n_spans"].append(runs)
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept)
        return out

    return remove_repeats(docs, _byte_units, _repeats(match), keep, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
                          match, MINIMISER_BYTES, doc_id, text)


def run_repeated_byte_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, removed spans and digest of each document without repeated byte strings."""
    return remove_repeated_bytes(documents(spark, source_dir)).drop("kept")
