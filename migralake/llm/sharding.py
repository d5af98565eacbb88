"""Deal documents to a fixed number of shards of nearly equal size, copies together.

Documents with the same text form a group that stays in one shard. Groups are placed by
best-fit decreasing bin packing: largest first, each into the shard with the least room
that still takes it, at the smallest shard capacity for which everything fits.

The packing itself sees a bounded number of items. Groups above a small share of a shard
are items of their own, of which there can only be so many; smaller ones travel in
bundles chosen by hash. Everything else is grouping, a join with that bounded table and
numbering, so no shard passes through one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import documents, written

SHARDS = 24
# Bytes that a document takes beside its text.
ROW_BYTES = 8
# Items below this fraction of a shard are bundled.
BUNDLES_PER_SHARD = 256
# Rows of a shard that one task numbers, about.
ROWS_PER_TASK = 200_000


def _fit(sizes: list[int], capacity: int, bins: int) -> list[int] | None:
    """A bin for each size (given largest first), or None if they don't fit.

    The bins stay ordered by free room, so the tightest fit is found by bisection.
    """
    free = [(capacity, b) for b in range(bins)]
    placed = []
    for size in sizes:
        at = bisect_left(free, (size, -1))
        if at == len(free):
            return None
        room, b = free.pop(at)
        insort(free, (room - size, b))
        placed.append(b)
    return placed


def best_fit_decreasing(sizes: dict, bins: int) -> dict:
    """A bin for each key of ``sizes``, with the fullest bin as small as best fit allows.

    A key above the mean of what is left gets a bin of its own first, so that one giant
    doesn't raise the capacity of all others.
    """
    items = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))
    left, out, next_bin = sum(sizes.values()), {}, 0
    while items and bins - next_bin > 1 and items[0][1] * (bins - next_bin) > left:
        key, size = items.pop(0)
        out[key], left, next_bin = next_bin, left - size, next_bin + 1
    order = [size for _, size in items]
    low, high = max([0, *order[:1], -(-left // (bins - next_bin))]), left
    best = _fit(order, high, bins - next_bin)
    while low < high:
        middle = (low + high) // 2
        placed = _fit(order, middle, bins - next_bin)
        low, high, best = (low, middle, placed) if placed is not None else (middle + 1, high, best)
    return out | {key: next_bin + b for (key, _), b in zip(items, best, strict=True)}


def pack_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and ``ROW_BYTES``),
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... within the shard). A null text has
    no bytes and groups with empty ones. Shards differ by more than a bundle only where
    one group of copies is larger than a shard's share. An empty table gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    sized = written(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(value) + ROW_BYTES).cast("long").alias("size"),
                                F.crc32(value).alias("text_crc32"), F.xxhash64(value).alias("group")), "shard-sizes")
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"))
    whole = sized.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.col("group"), F.lit(bundles))
    large = groups.where(F.col("bytes") * bundles > whole["bytes"]).select("group", "bytes")
    # At most one large group for each bundle's share of the bytes, and one row for each bundle.
    alone = {r["group"]: r["bytes"] for r in large.collect()}
    small = groups.where(F.col("bytes") * bundles <= whole["bytes"]).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes"))
    sizes = {("group", k): v for k, v in alone.items()} | {("bundle", r["bundle"]): r["bytes"] for r in small.collect()}
    placed = best_fit_decreasing(sizes, shards)

    spark = docs.sparkSession
    own = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "group"], "group long, own int")
    shared = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "bundle"], "bundle long, shared int")
    parts = max(1, whole["rows"] // (shards * ROWS_PER_TASK), int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    dealt = (sized.join(F.broadcast(own), "group", "left").withColumn("bundle", bundle).join(F.broadcast(shared), "bundle", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"),
                     F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    first = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (dealt.withColumn("place", F.row_number().over(within)).join(first, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).cast("long").alias("slot")))


def run_byte_balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard and a slot for each document, shards equal in bytes."""
    return pack_shards(documents(spark, source_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
