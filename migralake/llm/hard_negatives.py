"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

1. All rows are sorted by label and, within it, along a Hilbert curve through the vector
   space, and written as Parquet blocks. Each block has a zone map: the range of its
   labels and the smallest and largest value of each dimension.
2. Interval arithmetic on a zone map bounds the inner product of an anchor with every row of
   the block. Only zone maps are read to choose, for each anchor, the blocks that may
   hold one of its best positives; then those blocks are searched.
3. Each positive opens a window of scores. The bounds choose the blocks that may hold a row of
   another label inside a window, and those are searched for the best ones.

Bounds never rule out a row that counts, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import written

POSITIVES, NEGATIVES = 5, 3
# A negative scores between these shares of its positive's score, in percent.
WINDOW = (50, 95)
BLOCK_ROWS = 1024
# Anchors that are compared with zone maps together, and zone maps that they are compared with at a time.
SET_ROWS, PAGE_BLOCKS = 512, 4096
# Bits of each of the first dimensions that place a vector on the curve.
CURVE_BITS, CURVE_DIMS = 2, 64

_ZONE = ["block", "n", "least_label", "largest_label", "least", "largest"]


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each row on a Hilbert curve, as bytes that sort like it.

    ``cells`` holds whole numbers of ``bits`` bits, one column per dimension.
    """
    x = cells.astype(np.int64).T.copy()
    # Undo the mirrors and swaps of the sub-cubes, from the largest to the smallest.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for row in x:
            mirrored = (row >> level) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(mirrored, below, swap)
            row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def curve_cells(vectors: np.ndarray) -> np.ndarray:
    """Grid cells of the first dimensions, with each vector scaled so that its parts are about 1 in size."""
    size = np.sqrt((vectors ** 2).mean(1, keepdims=True))
    scaled = vectors[:, :CURVE_DIMS] / np.where(size > 0, size, 1)
    return np.clip((scaled + 2) / 4 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)


def labelled_vectors(table: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (doubles) of the rows that have all three and only finite components.

    Vectors of another length than the commonest one are left out too.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector")).where("vec_id is not null and label is not null and size(vector) > 0").where(finite)
    sizes = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("vector") == (sizes["dims"] if sizes else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _numbers(packed: bytes, rows: int = -1, kind: type = np.float64) -> np.ndarray:
    values = np.frombuffer(packed, kind)
    return values if rows < 0 else values.reshape(rows, -1)


def _with_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = hilbert_keys(curve_cells(_matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], names=[*batch.schema.names, "curve"])


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.Table]]:
    """The rows of a task in numbered groups of ``size``."""
    number, waiting = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= size:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            for at in range(0, rows.num_rows - size + 1, size):
                yield number, rows.slice(at, size).combine_chunks()
                number += 1
            waiting = rows.slice(rows.num_rows - rows.num_rows % size).to_batches()
    if sum(b.num_rows for b in waiting):
        yield number, pa.Table.from_batches(waiting).combine_chunks()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in _packed(batches, BLOCK_ROWS):
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].combine_chunks())
        yield pa.RecordBatch.from_pylist([{
            "block": number, "n": len(ids), "least_label": int(labels.min()), "largest_label": int(labels.max()), "least": vectors.min(0).tolist(),
            "largest": vectors.max(0).tolist(), "ids": ids.tobytes(), "labels": labels.tobytes(), "vectors": vectors.tobytes()}])


def zoned_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (as ``labelled_vectors`` returns them) as Parquet blocks with zone maps, along the curve within each label."""
    placed = written(rows.mapInArrow(_with_curve, "vec_id long, label long, vector array<double>, curve binary"), "curve")
    ordered = placed.repartitionByRange("label", "curve", "vec_id").sortWithinPartitions("label", "curve", "vec_id").drop("curve")
    return written(ordered.mapInArrow(_blocks, """block long, n long, least_label long, largest_label long, least array<double>, largest array<double>,
        ids binary, labels binary, vectors binary"""), "zoned-blocks")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in _packed(batches, SET_ROWS):
        yield pa.RecordBatch.from_pylist([{
            "ids": rows["vec_id"].to_numpy().tobytes(), "labels": rows["label"].to_numpy().tobytes(),
            "vectors": _matrix(rows["vector"].combine_chunks()).tobytes(), "scores": _matrix(rows["scores"].combine_chunks()).tobytes()}])


def bounds(anchors: np.ndarray, least: np.ndarray, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest inner product that each anchor can have with a vector between ``least`` and ``largest``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ least.T + down @ largest.T, up @ largest.T + down @ least.T


def _asked(labels: np.ndarray, vectors: np.ndarray, scores: np.ndarray, zones: pa.StructArray) -> np.ndarray:
    """Which anchors (rows) must look into which blocks (columns), by the blocks' zone maps alone.

    Without ``scores``, they look for rows of their own label, else for others inside the windows of these scores.
    """
    n, first, last = (zones.field(c).to_numpy() for c in ("n", "least_label", "largest_label"))
    low, high = bounds(vectors, *[_matrix(zones.field(c)) for c in ("least", "largest")])
    own, only = (first <= labels[:, None]) & (labels[:, None] <= last), (first == labels[:, None]) & (last == labels[:, None])
    if scores.shape[1]:
        inside = [(100 * high >= WINDOW[0] * s[:, None]) & (100 * low <= WINDOW[1] * s[:, None]) for s in scores.T]
        return ~only & np.any(inside, axis=0)
    # Blocks of nothing but an anchor's label hold so many rows of it that score at least so much. Beside
    # the anchor itself, ``POSITIVES`` of them are enough, and no row below those is needed.
    enough = np.full(len(labels), -np.inf)
    for i, sure in enumerate(only):
        floor = np.argsort(-low[i, sure])
        at = np.searchsorted(np.cumsum(n[sure][floor]), POSITIVES + 1)
        if at < len(floor):
            enough[i] = low[i, sure][floor[at]]
    return own & (high >= enough[:, None])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, (ids, labels, vectors, scores) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("ids", "labels", "vectors", "scores")], strict=True)):
            ids, labels = _numbers(ids, kind=np.int64), _numbers(labels, kind=np.int64)
            vectors, scores, zones = _numbers(vectors, len(ids)), _numbers(scores).reshape(len(ids), -1 if scores else 0), batch.column("zones")[i].values
            for block, who in zip(zones.field("block").to_pylist(), _asked(labels, vectors, scores, zones).T, strict=True):
                if who.any():
                    yield pa.RecordBatch.from_pylist([{"block": block, "of_ids": ids[who].tobytes(), "of_labels": labels[who].tobytes(),
                                                       "of_vectors": vectors[who].tobytes(), "scores": scores[who].tobytes()}])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best rows of a block for each anchor that asked for it (and for each of its windows)."""
    for batch in batches:
        for row in batch.to_pylist():
            anchors, labels, ids, others = (_numbers(row[c], kind=np.int64) for c in ("of_ids", "of_labels", "ids", "labels"))
            score = _numbers(row["of_vectors"], len(anchors)) @ _numbers(row["vectors"], len(ids)).T
            given = _numbers(row["scores"]).reshape(len(anchors), -1 if row["scores"] else 0)
            found = []
            for i, anchor in enumerate(anchors):
                if not given.shape[1]:
                    best = np.flatnonzero((others == labels[i]) & (ids != anchor))
                    best = best[np.lexsort((ids[best], -score[i, best]))[:POSITIVES]]
                    found.append((i, 0, best))
                    continue
                rest = np.flatnonzero(others != labels[i])
                rest = rest[np.lexsort((ids[rest], -score[i, rest]))]
                falling = -100 * score[i, rest]
                for w, positive in enumerate(given[i]):
                    if positive == positive:
                        at = np.searchsorted(falling, -WINDOW[1] * positive)
                        found.append((i, w, rest[at:min(at + NEGATIVES, np.searchsorted(falling, -WINDOW[0] * positive, "right"))]))
            size = [len(best) for *_, best in found]
            who, best = np.repeat([i for i, *_ in found], size).astype(np.int64), np.concatenate([np.zeros(0, np.int64), *[b for *_, b in found]])
            yield pa.RecordBatch.from_arrays([pa.array(anchors[who]), pa.array(np.repeat([w for _, w, _ in found], size).astype(np.int64) + 1),
                                              pa.array(ids[best]), pa.array(score[who, best])], names=["anchor_id", "window", "vec_id", "score"])


def _best(anchors: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each anchor and window: ``anchor_id``, ``window``, ``vec_id``, ``score`` and ``rank``."""
    sets = anchors.mapInArrow(_sets, "ids binary, labels binary, vectors binary, scores binary")
    pages = max(1, -(-blocks.count() // PAGE_BLOCKS))
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(F.struct(*_ZONE)).alias("zones"))
    asked = sets.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long")))).join(zones, "page")
    chosen = asked.mapInArrow(_choose, "block long, of_ids binary, of_labels binary, of_vectors binary, scores binary")
    found = chosen.join(blocks.select("block", "ids", "labels", "vectors"), "block").mapInArrow(_search, "anchor_id long, window long, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label within the positive's window.

    Both tables are as ``labelled_vectors`` returns them, and ids are unique. An anchor's positives are the
    5 other rows of its label with the largest inner product; a negative scores between
    50 and 95 % of its positive, so a positive with a negative score has none. Ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Scores are exact for whole numbers up to 2**53.
    """
    blocks = zoned_blocks(rows)
    positives = written(_best(anchors.withColumn("scores", F.array().cast("array<double>")), blocks, POSITIVES), "positives")
    # Ranks are gap-free from 1 on, so each score stands at the place of its window.
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(POSITIVES - 1)), lambda i: F.coalesce(F.get(F.col("p.score"), i), F.lit(float("nan"))))
    negatives = _best(anchors.join(scores, "vec_id").select("vec_id", "label", "vector", padded.alias("scores")), blocks, NEGATIVES)
    of = positives.select("anchor_id", F.col("rank").cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(of, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
