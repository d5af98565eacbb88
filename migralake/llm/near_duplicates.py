"""Group documents whose word shingles nearly agree, with HyperMinHash signatures.

1. A document's set holds its distinct shingles (5 consecutive words) as 64-bit hashes.
   Documents with equal sets are merged first; one of them stands for all.
2. Each set gets registers: the smallest hash of each bucket, kept as its number of
   leading zeros and a few bits behind them. Empty registers borrow from others, so
   short texts are comparable too.
3. Bands of registers are hashed. Documents that share a band are candidates.
4. Within a band all members are compared with a few centres, then with a few others,
   which links a large group of near copies at linear cost. Only members that
   no centre tied to the band's main component are compared with all others, so no link
   is lost. Here a bit vector of each set (odd or even number of shingles per bucket) comes
   first: two sets differ in at least as many shingles as their vectors do in bits, so the
   join drops pairs that differ too much before any set is fetched.
5. A comparison first estimates the similarity from the registers, corrected for chance
   agreement, and then counts the shared shingles of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .texts import STEP_BYTES, RollingHash, WordHashes, as_bytes, documents, lower_ascii, map_texts, mix, slices, small_batches, written

SHINGLE_WORDS = 5
# Two sets are linked from this similarity on, in percent, unless the caller says otherwise.
SIMILARITY = 85
REGISTERS = 192
# The share of pairs at the limit that may have no band in common.
MISSED = 3e-7
MANTISSA_BITS = 10
# Members of a band are compared with so many centres in each of so many rounds.
CENTRES, CENTRE_ROUNDS = 2, 2
# Bits of the vector that bounds how much two sets differ, in words of 64.
PARITY_WORDS = 8
# The estimate must be this many standard deviations too low before a pair is dropped.
DEVIATIONS = 6

WORDS = WordHashes()
_BORROW = np.random.default_rng(9).integers(0, REGISTERS, (24, REGISTERS))
_BAND_FACTORS = np.random.default_rng(10).integers(1, 1 << 62, REGISTERS, dtype=np.uint64) | np.uint64(1)


def band_shape(similarity: int) -> tuple[int, int]:
    """How many bands of how many registers: the longest bands that miss next to no pair of ``similarity`` percent."""
    for size in range(12, 1, -1):
        if (1 - (similarity / 100) ** size) ** (REGISTERS // size) <= MISSED:
            return REGISTERS // size, size
    return REGISTERS, 1


def shingle_sets(texts: list[bytes | None], k: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than ``k`` words make one shingle."""
    split = [lower_ascii(t or b"").split() for t in texts]
    hashes = RollingHash(WORDS.of([w for words in split for w in words]))
    windows, at, out = hashes.windows(k), 0, []
    for words in split:
        n = len(words)
        if n >= k:
            out.append(np.unique(windows[at:at + n - k + 1]))
        else:
            out.append(hashes.stretches(np.array([at]), np.array([at + n])) if n else np.zeros(0, np.uint64))
        at += n
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash signature of a set that is not empty."""
    values = mix(shingles * np.uint64(0x9FB21C651E98DF25))
    values.sort()
    fraction, exponent = np.frexp(values.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 62)
    packed = (zeros << MANTISSA_BITS) + ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64) + 1
    own = np.zeros(REGISTERS, np.uint16)
    # Written from the largest value down, so the smallest of each bucket stays.
    own[(mix(values) % np.uint64(REGISTERS)).astype(np.int64)[::-1]] = packed[::-1]
    full, out = own > 0, own.copy()
    empty = np.flatnonzero(~full)
    for source in _BORROW:
        if not len(empty):
            return out
        out[empty] = own[source[empty]]
        empty = empty[out[empty] == 0]
    filled = np.flatnonzero(full)
    out[empty] = own[filled[np.searchsorted(filled, empty) % len(filled)]]
    return out


@lru_cache(256)
def chance_agreement(log_size: int) -> float:
    """How often registers of unrelated sets of about 2**log_size shingles agree."""
    load = max(1.0, 2.0 ** log_size / REGISTERS)
    edges = (2.0 ** -np.arange(1, 63)[:, None] * (1 + np.arange((1 << MANTISSA_BITS) + 1) / (1 << MANTISSA_BITS)))
    return float((np.diff(-np.exp(-load * edges), axis=1) ** 2).sum())


def estimate(one: np.ndarray, two: np.ndarray, size: int) -> float:
    """Similarity of two sets by their registers."""
    chance = chance_agreement(int(size).bit_length())
    return (float((one == two).mean()) - chance) / (1 - chance)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITY_WORDS`` buckets, whether an odd number of shingles falls into it."""
    buckets = (mix(shingles) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits((np.bincount(buckets, minlength=64 * PARITY_WORDS) & 1).astype(np.uint8)).view(np.int64)


def _prints(texts: list[bytes | None]) -> dict:
    sets = shingle_sets(texts)
    signed = [s.view(np.int64) for s in sets]
    return {"n_shingles": [len(s) for s in sets],
            "print_a": [int(s.sum()) for s in signed], "print_b": [int(mix(s).view(np.int64).sum()) for s in sets],
            "signature": [registers(s).tobytes() if len(s) else b"" for s in sets], "parity": [parity(s) for s in sets]}


def _band_rows(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    n, size = band_shape(similarity)
    for part in slices(batches, "signature", STEP_BYTES):
        signatures = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        bands = signatures[:, :n * size].reshape(-1, n, size)
        keys = mix((bands.astype(np.uint64) * _BAND_FACTORS[:size]).sum(2, dtype=np.uint64) + np.arange(n, dtype=np.uint64) * np.uint64(0x51ED270B))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), *[pa.array(np.repeat(part.column(c).to_numpy(), n)) for c in ("id", "n")]],
            names=["band", "id", "n"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", STEP_BYTES):
        sets = shingle_sets(as_bytes(part.column("text")))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([s.tobytes() for s in sets], pa.binary()),
                                          pa.array([registers(s).tobytes() for s in sets], pa.binary())], names=["id", "shingles", "signature"])


def _similar(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "shingles_a", STEP_BYTES):
        columns = [batch.column(c).to_pylist() for c in ("shingles_a", "shingles_b", "signature_a", "signature_b")]
        good = []
        for a, b, sign_a, sign_b in zip(*columns, strict=True):
            one, two = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            size = max(len(one), len(two))
            low = similarity / 100 - DEVIATIONS * (0.1275 / min(size, REGISTERS)) ** 0.5
            if estimate(np.frombuffer(sign_a, np.uint16), np.frombuffer(sign_b, np.uint16), size) < low:
                good.append(False)
                continue
            shared = len(one) + len(two) - len(np.union1d(one, two))
            good.append(100 * shared >= similarity * (len(one) + len(two) - shared))
        names = ["from_a", "from_b"]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in names], names=names).filter(pa.array(good, pa.bool_()))


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The components ``a`` and ``b`` of the pairs whose full sets are similar enough."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"shingles_{c}"), F.col("signature").alias(f"signature_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(partial(_similar, similarity=similarity), "from_a long, from_b long").toDF("a", "b")


def _pairs(left: DataFrame, right: DataFrame, similarity: int) -> DataFrame:
    """Pairs that share a band, lie in different components and have sizes (and parities, if given) that allow a link."""
    other = right.select(*[F.col(c).alias(f"other_{c}") for c in right.columns])
    fits = 100 * F.least("n", "other_n") >= similarity * F.greatest("n", "other_n")
    if "parity" in left.columns:
        bits = [F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS)]
        fits &= (100 + similarity) * sum(bits[1:], bits[0]) <= (100 - similarity) * (F.col("n") + F.col("other_n"))
    joined = left.join(other, (F.col("band") == F.col("other_band")) & (F.col("component") != F.col("other_component")) & fits)
    one, two = F.struct(F.col("id"), F.col("component")), F.struct(F.col("other_id").alias("id"), F.col("other_component").alias("component"))
    return joined.select(F.least(one, two).alias("one"), F.greatest(one, two).alias("two")).distinct().select(
        F.col("one.id").alias("a"), F.col("two.id").alias("b"), F.col("one.component").alias("from_a"), F.col("two.component").alias("from_b"))


def _components_of_bands(members: DataFrame, sets: DataFrame, parities: DataFrame, similarity: int) -> DataFrame:
    """Components (as ``connected_components`` returns them) of all similar pairs that share a band."""
    found = members.sparkSession.createDataFrame([], "id long, component long")
    for turn in range(CENTRE_ROUNDS + 1):
        own = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        if turn < CENTRE_ROUNDS:
            # New centres each round; nothing but their rows is sent to the members of their band.
            chosen = [F.min_by(F.struct("id", "n", "component"), F.xxhash64("id", F.lit(CENTRES * turn + i))) for i in range(CENTRES)]
            centres = own.groupBy("band").agg(F.array_distinct(F.array(*chosen)).alias("c")).select("band", F.explode("c").alias("c"))
            pairs = _pairs(own, centres.select("band", "c.*"), similarity)
        else:
            sizes = own.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
            main = sizes.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
            apart = own.join(main.where("parts > 1").drop("parts"), "band").join(parities, "id")
            pairs = _pairs(apart.where("component != main"), apart, similarity)
        # Only components that a new link joins take part; their members are renamed afterwards.
        joined = connected_components(_linked(pairs, sets, similarity))
        renamed = joined.select(F.col("id").alias("component"), F.col("component").alias("new"))
        found = written(found.join(renamed, "component", "left").select("id", F.coalesce("new", "component").alias("component")).union(joined), "components")
    return found


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Link documents whose sets of 5-word shingles are at least ``similarity`` percent alike, and follow the links.

    Words are separated by ASCII white space, with A-Z in lower case. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach, the own one
    included) and ``kept`` (the document has that id). Null and blank texts have no
    shingles and are linked with nothing; neither are documents without an id, whose
    component is null and which are kept. Rows with the same id count as one document.
    """
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    same = ["n_shingles", "print_a", "print_b"]
    with small_batches(docs.sparkSession):
        prints = written(map_texts(given, _prints, "n_shingles long, print_a long, print_b long, signature binary, parity array<long>"), "shingle-prints")
        stand_in = written(prints.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("parity").alias("parity")), "distinct-sets")
        bands = stand_in.select("id", F.col("n_shingles").alias("n"), "signature").mapInArrow(partial(_band_rows, similarity=similarity), "band long, id long, n long")
        shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("band")
        members = written(bands.join(shared, "band"), "band-members")
        sets = written(given.withColumnRenamed("doc_id", "id").join(members.select("id").distinct(), "id")
                       .mapInArrow(_full_sets, "id long, shingles binary, signature binary"), "full-sets")
        found = _components_of_bands(members, sets, stand_in.select("id", "parity"), similarity)
    groups = stand_in.select(*same, "id").join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return prints.drop("signature", "parity").join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def run_near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_duplicates(documents(spark, source_dir))
