"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into a code of one bit per
dimension. Codes are cut into substrings and indexed by each. Two codes that differ in at
most r of their bits agree in some substring up to r / substrings bits (pigeonhole), so
looking up the near values of every substring retrieves all codes within the radius.
Retrieved vectors are then ranked by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
# Rows that the rotation and the radius are learned from, at most.
SAMPLE_ROWS = 10_000
ROTATION_ROUNDS = 30
SUBSTRING_BITS = 8
# Share of true neighbours in the sample whose codes the radius must reach.
REACHED = 0.995
# Queries that are searched for in one pass over the index.
QUERY_BLOCK = 4096

ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * queries @ vectors.T


@dataclass
class Coder:
    """Centre, rotation and search radius of the binary codes."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, k: int = NEIGHBOURS) -> Coder:
        """Rotate the principal axes until the signs of the sample lose as little as possible."""
        centre, dims = sample.mean(0), sample.shape[1]
        axes = np.linalg.eigh((sample - centre).T @ (sample - centre))[1]
        flat = (sample - centre) @ axes
        turn = np.linalg.qr(np.random.default_rng(7).standard_normal((dims, dims)))[0]
        for _ in range(ROTATION_ROUNDS):
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        coder = cls(centre, axes @ turn, dims)
        if len(sample) > 1:
            asked = sample[:500]
            near = squared_distances(asked, sample)
            near[np.arange(len(asked)), np.arange(len(asked))] = np.inf
            near = np.argsort(near, axis=1)[:, :min(k, len(sample) - 1)]
            codes = coder.codes(sample)
            bits = ONES[codes[:len(asked), None] ^ codes[near]].sum(2)
            coder.radius = int(np.quantile(bits, REACHED, method="higher"))
        return coder

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of substrings (bytes) per vector."""
        return np.packbits((vectors - self.centre) @ self.rotation >= 0, axis=1)


class MultiIndex:
    """Vectors of one block, findable by every substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, coder: Coder):
        self.ids, self.vectors, self.coder = ids, vectors, coder
        self.codes = coder.codes(vectors)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.start = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in self.codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        reach, found = radius // len(code), np.zeros(len(self.ids), bool)
        for j, value in enumerate(code):
            for probe in np.flatnonzero(ONES[np.arange(256) ^ value] <= reach):
                found[self.order[self.start[j, probe]:self.start[j, probe + 1], j]] = True
        rows = np.flatnonzero(found)
        return rows[ONES[self.codes[rows] ^ code].sum(1) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` nearest rows other than the query's own; the radius grows until there are that many."""
        radius, others = self.coder.radius, len(self.ids) - int((self.ids == query_id).sum())
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= min(k, others):
                break
            radius += len(code)
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
        best = np.lexsort((self.ids[rows], distance))[:k]
        return self.ids[rows[best]], distance[best]


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector is not null, not zero and wholly finite.

    Rows without an id and vectors of another length than the commonest one are left out too.
    """
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), numbers.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("vector") == (sizes["dims"] if sizes else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, both as ``usable_vectors`` returns them.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance);
    a row is never its own neighbour, and ties go to the smaller id. Every vector is
    indexed. A query set of any size is taken in blocks. Neighbours are approximate: one
    whose code lies beyond the learned radius may be missed.
    """
    spark = vectors.sparkSession
    sample = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()]
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if sample:
        coder = spark.sparkContext.broadcast(Coder.fit(np.array(sample), k))
        for block in _blocks(queries):
            found = found.union(_search(vectors, coder, spark.sparkContext.broadcast(block), k))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, rows = [], []
    for row in queries.select("vec_id", "vector").toLocalIterator():
        ids.append(row[0])
        rows.append(row[1])
        if len(ids) == QUERY_BLOCK:
            yield np.array(ids), np.array(rows)
            ids, rows = [], []
    if ids:
        yield np.array(ids), np.array(rows)


def _search(vectors: DataFrame, coder, block, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (query_ids, queries), fitted = block.value, coder.value
        codes = fitted.codes(queries)
        for batch in batches:
            if not batch.num_rows:
                continue
            index = MultiIndex(batch.column("vec_id").to_numpy(), _matrix(batch.column("vector")), fitted)
            for query_id, query, code in zip(query_ids.tolist(), queries, codes, strict=True):
                ids, scores = index.nearest(query_id, query, code, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score double")


def run_embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest embeddings of each one whose id is divisible by 100."""
    vectors = usable_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
