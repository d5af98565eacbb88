"""Minimiser regions: long runs of overlapping windows that travel as one string.

A window is ``k`` consecutive units (words or bytes) of one document. Its minimiser is
the ``m`` units in it whose hash is smallest, the leftmost of equals. Consecutive
windows that share a minimiser make a region. Equal windows have equal minimisers, so a
table dealt out by minimiser has all copies of a window in one bucket, while a unit is
sent about three times and not ``k`` times.

``remove_repeats`` runs the whole exchange between blocks of documents (see ``blocks``):

1. each block asks which of its minimisers occur anywhere else. Most don't, and a region
   whose minimiser is unique cannot hold a repeated window;
2. the other regions travel to buckets as strings, each distinct one once per block with
   the smallest document that has it. A bucket says which of their windows repeat (the
   the smallest document that has it. A bucket says which of their windows repeat (the
   caller's function). A minimiser with very many different regions, such as a common line
   amid different text, would fill its bucket. Its windows are dealt out one by one
   instead, as hashes of 128 bits: equal windows still meet, and no bucket outgrows the others;
3. each block finds the reported windows in its documents and finishes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from .blocks import ask, from_blocks, pack_blocks, to_block
from .texts import RollingHash, as_bytes, text_bytes

# Text for which there is one bucket.
BUCKET_BYTES = 8 << 20
# From about so many different regions on, a minimiser's windows are dealt out one by one.
CROWD = 1 << 14
# Low bits of a minimiser that make room for how often a block has it.
COUNT_BITS = 6


@dataclass
class Regions:
    """Regions of the documents in a slice; positions count units over the whole slice."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    minimiser: np.ndarray
    region: np.ndarray
    doc: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:][:n])


def cut_regions(units: np.ndarray, lengths: np.ndarray, k: int, m: int) -> Regions:
    """The regions of documents that lie one behind the other in ``units``."""
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    none = np.zeros(0, np.int64)
    if len(units) < k:
        return Regions(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    hashes = RollingHash(units)
    grams = hashes.windows(m)
    keys = grams & np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    least = sliding_min(keys, k - m + 1)
    inside = np.zeros(len(least) + 1, bool)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= k:
            inside[a:b - k + 1] = True
    change = np.empty(len(least) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(least[1:], least[:-1], out=change[1:-1])
    change[1:] |= inside[1:] != inside[:-1]
    # Two documents never share a minimiser position unless a window spans both, so a
    # change of document between valid windows always changes the minimiser too.
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:]
    good = inside[first]
    first, last = first[good], last[good]
    end = last + k - 1
    anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return Regions(start=first, end=end, anchor=anchor, minimiser=grams[anchor], region=hashes.stretches(first, end),
                   doc=np.searchsorted(bounds, first, side="right") - 1)


def find_regions(packed: bytes, units: Callable, k: int, m: int) -> tuple[Regions, list, list, np.ndarray, Callable, np.ndarray]:
    """The regions of a block's documents, the ids and texts of those, where their units start, a cutter of strings, and the units."""
    rows = from_blocks([packed])
    ids, texts = rows.column("doc_id").to_pylist(), as_bytes(rows.column("text").combine_chunks())
    hashes, lengths, string = units([t if i is not None else None for i, t in zip(ids, texts, strict=True)])
    return cut_regions(hashes, lengths, k, m), ids, texts, np.cumsum(lengths) - lengths, string, hashes


def _deal(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its keys."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield int(bucket[order[a]]), order[a:b]


def _seen_elsewhere(messages: list[bytes], crowd: int) -> list[bytes]:
    """For each list of keys, which of them occur again, and then which have about ``crowd`` different regions or more.

    The lowest bit of a key says whether the block has it twice, the next ones the binary
    logarithm of how many different regions the block has for it.
    """
    parts = [np.frombuffer(m, np.uint64) for m in messages]
    sent = np.concatenate(parts)
    keys, own = np.unique(sent >> np.uint64(COUNT_BITS), return_inverse=True)
    times = np.bincount(own, 1 + (sent & np.uint64(1)).astype(np.int64), len(keys))
    regions = np.bincount(own, np.exp2((sent >> np.uint64(1)) & np.uint64((1 << COUNT_BITS - 1) - 1)), len(keys))
    told = np.stack([times > 1, regions >= crowd])[:, own]
    return [np.packbits(t).tobytes() for t in np.split(told, np.cumsum([len(p) for p in parts])[:-1], axis=1)]


def _window_rows(units: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray, k: int) -> pa.RecordBatch:
    """Each distinct window of the regions: two hashes, the smallest document that has it and its copies (2 for more)."""
    size = end - start - k + 1
    at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
    one = RollingHash(units).windows(k)[at]
    two = RollingHash(units ^ (units >> np.uint64(29)), base=0xC2B2AE3D27D4EB4F).windows(k)[at]
    order, new = _distinct_pairs(one, two)
    copies = np.minimum(np.diff(np.append(new, len(order))), 2)
    return pa.record_batch({"window": pa.array(one[order[new]]), "check": pa.array(two[order[new]]),
                            "first_doc": pa.array(np.minimum.reduceat(np.repeat(doc, size)[order], new)), "copies": pa.array(copies.astype(np.int8))})


def _repeated_windows(parts: list[pa.Table]) -> list[bytes]:
    """For each part, made by ``_window_rows``, the windows that occur more than once in all parts."""
    one, two, first, copies = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("window", "check", "first_doc", "copies"))
    order, new = _distinct_pairs(one, two)
    size = np.diff(np.append(new, len(order)))
    again, least = np.zeros(len(one), bool), np.zeros(len(one), np.int64)
    again[order] = np.repeat(np.add.reduceat(copies[order].astype(np.int64), new) > 1, size)
    least[order] = np.repeat(np.minimum.reduceat(first[order], new), size)
    out, at = [], 0
    for part in parts:
        good = at + np.flatnonzero(again[at:at + len(part)])
        # A window before the first one says that the hash is a window's own and not a region's.
        none = pa.array(np.full(len(good), -1, np.int32))
        out.append(to_block(pa.record_batch({"region": pa.array(one[good]), "from_window": none, "to_window": none, "first_doc": pa.array(least[good])})))
        at += len(part)
    return out


def _place_windows(told: pa.Table, units: np.ndarray, found: Regions, k: int) -> Iterator[tuple[int, int, int, int]]:
    """Document, first and last window, and ``first_doc`` of each run of windows that ``_repeated_windows`` reported."""
    order = np.argsort(told.column("region").to_numpy())
    keys, by = told.column("region").to_numpy()[order], told.column("first_doc").to_numpy()[order]
    hashes = RollingHash(units).windows(k)
    answer = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    place = np.flatnonzero(keys[answer] == hashes)
    region = np.searchsorted(found.start, place, side="right") - 1
    inside = (region >= 0) & (place + k <= found.end[region])
    place, doc = place[inside], found.doc[region[inside]]
    least = by[answer[place]]
    cut = np.flatnonzero((np.diff(place) != 1) | (np.diff(doc) != 0) | (np.diff(least) != 0))
    first, last = np.append(0, cut + 1), np.append(cut, len(place) - 1)
    yield from zip(doc[first].tolist(), place[first].tolist(), place[last].tolist(), least[first].tolist(), strict=True)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` and where each distinct one starts in it."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else order


def _distinct_pairs(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_distinct``, for pairs of keys."""
    order = np.lexsort((two, one))
    a, b = one[order], two[order]
    return order, np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))


def remove_repeats(docs: DataFrame, units: Callable, judge: Callable[[pa.Table], dict], finish: Callable[[list, list, list], dict],
                   fields: str, k: int, m: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and the ``fields`` that ``finish`` makes of its text and its repeated windows.

    ``units(texts)`` gives the unit hashes of some texts, the units of each text and a
    function that cuts the string of units a to b. ``judge`` gets the distinct regions of
    a bucket (``string``, ``region``, ``minimiser``, ``anchor``, ``n``, ``first_doc``,
    ``copies``) and reports windows as ``region``, ``from_window``, ``to_window``
    (inclusive) and ``first_doc``. ``finish`` gets ids, texts and, for each text, reported
    windows as rows of first, last and ``first_doc``. Documents without an id are not
    compared with others.
    """
    spark, crowd = docs.sparkSession, CROWD
    made = StructType.fromDDL(fields)
    arrow = to_arrow_schema(made)
    buckets = max(text_bytes(docs, text) // BUCKET_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = pack_blocks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")))

    def minimisers(packed: bytes) -> list[tuple[int, bytes]]:
        found = find_regions(packed, units, k, m)[0]
        keys, own, times = np.unique(found.minimiser >> np.uint64(COUNT_BITS), return_inverse=True, return_counts=True)
        different = np.bincount(own[np.unique(found.region, return_index=True)[1]], minlength=len(keys))
        sent = (keys << np.uint64(COUNT_BITS)) | ((np.frexp(different)[1] - 1).astype(np.uint64) << np.uint64(1)) | (times > 1).astype(np.uint64)
        return [(b, sent[at].tobytes()) for b, at in _deal(keys, buckets)]

    def regions(packed: bytes, answers: list | None) -> list[tuple[int, bytes]]:
        found, ids, _, _, string, hashes = find_regions(packed, units, k, m)
        keys, own = np.unique(found.minimiser >> np.uint64(COUNT_BITS), return_inverse=True)
        told, again = {a["bucket"]: a["message"] for a in answers or ()}, np.zeros((2, len(keys)), bool)
        for b, at in _deal(keys, buckets):
            again[:, at] = np.unpackbits(np.frombuffer(told[b], np.uint8), count=2 * len(at)).reshape(2, -1)
        seen, crowded = again[:, own]
        doc, out = np.array([-1 if i is None else i for i in ids])[found.doc], []
        single = np.flatnonzero(seen & crowded)
        if len(single):
            rows = _window_rows(hashes, found.start[single], found.end[single], doc[single], k)
            # Windows have buckets of their own, behind those of regions.
            out = [(buckets + b, to_block(rows.take(pa.array(at)))) for b, at in _deal(rows.column("window").to_numpy(), buckets)]
        good = np.flatnonzero(seen & ~crowded)
        if not len(good):
            return out
        order, new = _distinct(found.region[good])
        first = np.minimum.reduceat(doc[good[order]], new)
        copies, one = np.diff(np.append(new, len(order))), good[order[new]]
        rows = pa.record_batch({
            "string": pa.array([string(a, b) for a, b in zip(found.start[one].tolist(), found.end[one].tolist(), strict=True)], pa.binary()),
            "region": pa.array(found.region[one]), "minimiser": pa.array(found.minimiser[one]),
            "anchor": pa.array((found.anchor - found.start)[one].astype(np.int32)), "n": pa.array((found.end - found.start)[one].astype(np.int32)),
            "first_doc": pa.array(first), "copies": pa.array(np.minimum(copies, 2).astype(np.int8))})
        return out + [(b, to_block(rows.take(pa.array(at)))) for b, at in _deal(found.minimiser[one] >> np.uint64(COUNT_BITS), buckets)]

    def judged(messages: list[bytes]) -> list[bytes]:
        tables = [from_blocks([m]) for m in messages]
        if "window" in tables[0].column_names:
            return _repeated_windows(tables)
        parts, rows = [t.column("region").to_numpy() for t in tables], pa.concat_tables(tables).combine_chunks()
        order, new = _distinct(rows.column("region").to_numpy())
        merged = rows.take(pa.array(order[new])).drop_columns(["first_doc", "copies"])
        merged = merged.append_column("first_doc", pa.array(np.minimum.reduceat(rows.column("first_doc").to_numpy()[order], new)))
        copies = np.add.reduceat(rows.column("copies").to_numpy().astype(np.int64)[order], new)
        out = judge(merged.append_column("copies", pa.array(copies)))
        out = pa.record_batch({"region": pa.array(out["region"], pa.uint64()), "from_window": pa.array(out["from_window"], pa.int32()),
                               "to_window": pa.array(out["to_window"], pa.int32()), "first_doc": pa.array(out["first_doc"], pa.int64())})
        return [to_block(out.filter(pa.array(np.isin(out.column("region").to_numpy(), p)))) for p in parts]

    def finish_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, answers in zip(batch.column("texts").to_pylist(), batch.column("answers").to_pylist(), strict=True):
                found, ids, texts, base, _, hashes = find_regions(packed, units, k, m)
                windows: list[list] = [[] for _ in texts]
                told = from_blocks([a["message"] for a in answers]) if answers else None
                if told is not None:
                    single = told.column("from_window").to_numpy() < 0
                    if single.any():
                        for d, first, last, by in _place_windows(told.filter(pa.array(single)), hashes, found, k):
                            windows[d].append([first - int(base[d]), last - int(base[d]), by])
                        told = told.filter(pa.array(~single))
                if told is not None and len(told):
                    order = np.argsort(found.region, kind="stable")
                    low, high = (np.searchsorted(found.region[order], told.column("region").to_numpy(), side=s) for s in ("left", "right"))
                    answer = np.repeat(np.arange(len(told)), high - low)
                    place = order[np.arange(len(answer)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)]
                    doc, start = found.doc[place], found.start[place] - base[found.doc[place]]
                    first, last, by = (told.column(c).to_numpy()[answer] for c in ("from_window", "to_window", "first_doc"))
                    for d, *window in zip(doc.tolist(), (start + first).tolist(), (start + last).tolist(), by.tolist(), strict=True):
                        windows[d].append(window)
                out = finish(ids, texts, windows)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *[pa.array(out[f.name], f.type) for f in arrow]], names=["doc_id", *arrow.names])

    repeated = ask(ask(blocks, minimisers, partial(_seen_elsewhere, crowd=crowd)), regions, judged)
    return repeated.select("texts", "answers").mapInArrow(finish_all, StructType([StructField("doc_id", LongType()), *made]))


def covered(n: int, windows: list[list[int]], k: int) -> np.ndarray:
    """True for each of ``n`` units that lies in one of the windows of ``k`` units."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, [w[0] for w in windows], 1)
    np.add.at(steps, [w[1] + k for w in windows], -1)
    return np.cumsum(steps[:-1]) > 0
