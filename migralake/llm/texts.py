"""Steps the text operators share: bounded passes over texts, word hashes and rolling hashes."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..sources.session import scratch_dir

# Bytes of text that a block or a count holds; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
# Bytes of text that a step looks at together when it treats each row alone. What it makes of them
# takes some 40 times as much memory, and a Python worker keeps it for the steps that follow.
STEP_BYTES = 1 << 20
# Bytes of rows that Spark hands to a Python worker at once within ``small_batches``.
BATCH_BYTES = 4 << 20

# Words ASCII white space separates. bytes.split() without arguments splits on exactly
# blank, tab, newline, vertical tab, form feed and carriage return.
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The document table of a corpus folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def lower_ascii(text: bytes) -> bytes:
    """``text`` with A-Z in lower case and every other byte unchanged."""
    return text.translate(_LOWER)


def written(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, to cut its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, but the files go when the block ends. What is built on them must be written by then."""
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Plans that run within the block hand rows to Python workers in batches of about ``BATCH_BYTES``.

    Spark otherwise counts rows up to a much higher limit. Both the executor and the worker hold
    a batch outside the heap, so wide rows take much memory there.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def forget_finished_steps(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished jobs now, as it does once nothing refers to their plans any more.

    Without it, the rounds of a long computation keep theirs until the driver happens to collect garbage.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``limit`` bytes of text at most."""
    # What earlier tasks of this worker left unused goes back to the system first.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of each text, None for null."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def map_texts(docs: DataFrame, fn: Callable[..., dict], fields: str, keep: Sequence[str] = ("doc_id",),
              text: str = "text", extra: Sequence[str] = ()) -> DataFrame:
    """One output row per document: the ``keep`` columns and what ``fn`` makes of its text.

    ``fn`` gets the texts of a bounded slice as a list of UTF-8 bytes (None for null),
    then one Python list for each column of ``extra``, and returns a value list for
    every field of ``fields`` (a DDL string). Nothing is shuffled.
    """
    made = StructType.fromDDL(fields)
    schema = StructType([docs.schema[c] for c in keep] + list(made))
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, STEP_BYTES):
            out = fn(as_bytes(part.column(text)), *[part.column(c).to_pylist() for c in extra])
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in keep] + [pa.array(out[f.name], f.type) for f in arrow],
                names=[*keep, *arrow.names])

    return docs.select(*dict.fromkeys([*keep, text, *extra])).mapInArrow(run, schema)


def text_column(fn: Callable[..., list], kind: str) -> Callable[..., Column]:
    """A function of columns, the first of them a text, that gives what ``fn`` makes of each text.

    ``fn`` gets the texts of a bounded slice as a list of UTF-8 bytes (None for null), then a
    list for each further column, and returns a list of values of the type ``kind``. Only
    these columns go through Python; a row's other columns stay in Spark.
    """
    arrow = to_arrow_schema(StructType.fromDDL(f"made {kind}")).field(0).type

    def run(texts: pa.Array, *more: pa.Array) -> pa.Array:
        given = pa.RecordBatch.from_arrays([texts, *more], names=["text", *map(str, range(len(more)))])
        made = [pa.array(fn(as_bytes(part.column(0)), *[c.to_pylist() for c in part.columns[1:]]), arrow) for part in slices([given], "text", STEP_BYTES)]
        return pa.concat_arrays(made) if made else pa.array([], arrow)

    # A value that is used several times is still made once.
    return arrow_udf(run, kind).asNondeterministic()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts together, to size partitions by."""
    return int(docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("n")).first()["n"])


class WordHashes(dict):
    """64-bit hashes of words, remembered while they fit a bounded table."""

    LIMIT = 1 << 17

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class RollingHash:
    """Polynomial hashes (mod 2**64) of any stretch of a sequence of 64-bit unit hashes."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, units: np.ndarray, base: int = BASE):
        n = len(units)
        self._inverse = self._powers(pow(base, -1, 1 << 64), n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(units * self._powers(base, n), out=self._sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    def windows(self, k: int) -> np.ndarray:
        """The hash of every stretch of ``k`` units."""
        n = max(0, len(self._sums) - k)
        return mix((self._sums[k:] - self._sums[:n]) * self._inverse[:n]) if n else np.zeros(0, np.uint64)

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of units ``start[i]`` to ``end[i]`` (exclusive), for each i."""
        value = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(value + (end - start).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
