"""What conversations share: a tree of all distinct beginnings, with what each is worth.

1. Every turn gets a 16-byte id from its role and text, so that texts are read once and stay
   in Spark. A conversation is the row of its turn ids, one key.
2. Conversations are sorted by key over the whole cluster. Runs of sorted keys of a bounded size
   form units, and each unit builds a radix tree. A beginning that only one unit has is
   counted there, with everything below it.
3. Only beginnings of a unit's first or last key can occur in other units too. These few are
   merged afterwards. A beginning shared by a large part of all conversations thus
   reaches the merge as one row per unit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .radix_tree import RadixTree
from .texts import written

TURN_BYTES = 16
# Keys of one unit, in bytes, each conversation counting for so many more.
UNIT_BYTES, CONVERSATION_BYTES = 16 << 20, 256
# Ids that are hashed in one step when a beginning's conversations lie in many units.
ID_CHUNK = 512
# Characters of a text that decide the order of turns with the same number and role.
TIE_CHARS = 64

EMPTY_HASH = hashlib.sha256(b"").hexdigest()
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NODES = pa.schema([
    *[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")], ("ends_sha256", pa.string()),
    ("parent_key", pa.binary()), ("key", pa.binary()), ("chains", pa.list_(pa.int64())), ("chars", pa.int64()), ("ends", pa.list_(pa.string()))])


def conversation_keys(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (its turn ids in a row) and ``chars`` (code points of each turn's text).

    Turns are ordered by ``turn``, NULL first, then by role, the text's first characters and
    the id, so repeated and tied rows have a fixed place. A NULL role or text counts as empty.
    Rows with a NULL ``conv_id`` are left out; columns other than ``conv_id``, ``turn``, ``role`` and
    ``text`` play no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    id = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("start"), id.alias("id"), F.length(text).alias("chars"))
    ordered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.chars").alias("chars"))


def _prefix_keys(path: bytes) -> list[bytes]:
    """A 16-byte key for every beginning of ``path``, the empty one first."""
    keys = [b"\0" * TURN_BYTES]
    for at in range(0, len(path), TURN_BYTES):
        keys.append(xxhash.xxh3_128_digest(keys[-1] + path[at:at + TURN_BYTES]))
    return keys


def _hash_ids(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if ids else EMPTY_HASH


def count_unit(unit: int, rows: list[tuple[int, bytes, list[int]]]) -> pa.RecordBatch:
    """The beginnings of one unit's conversations, which are sorted by path and id.

    Finished ones come with all their figures. Those of the first and the last path (``key`` is
    set) come with the unit's share: ``n_children``, ``n_leaves`` and ``saved_tokens`` of the finished
    ones right below, and the ids that end there.
    """
    tree = RadixTree(TURN_BYTES)
    for i, (_, path, _) in enumerate(rows):
        tree.insert(path, i)
    depth, parent, ends = map(list, zip(*tree.parts(), strict=True))
    n = len(depth)
    ids = [[rows[i][0] for i in e] for e in ends]
    convs, least, sample = [len(e) for e in ends], [min(e, default=None) for e in ids], [e[0] if e else -1 for e in ends]
    for i in range(n - 1, 0, -1):
        p = parent[i]
        convs[p] += convs[i]
        least[p] = least[i] if least[p] is None else min(least[p], least[i])
        sample[p] = sample[i]
    chars = [rows[s][2][d - 1] if d else 0 for s, d in zip(sample, depth, strict=True)]
    # The first and the last path may go on in other units. They end at the first beginning with an end and at the last one.
    keys, chains = [None] * n, [[] for _ in ends]
    ways = {0: next(i for i, e in enumerate(ends) if e), 1: n - 1}
    for number, at in ways.items():
        for key in reversed(_prefix_keys(rows[-number][1])):
            keys[at], chains[at], at = key, [*chains[at], 2 * unit + number], parent[at]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for i in range(n - 1, -1, -1):
        if keys[i] is None:
            p = parent[i]
            leaves[i] += not children[i]
            saved[i] += (convs[i] - 1) * chars[i]
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    finished = [k is None for k in keys]
    columns = {
        "conv_id": least, "depth": depth, "parent_conv_id": [least[p] if f and keys[p] is None else None for f, p in zip(finished, parent, strict=True)],
        "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [_hash_ids(e) if f else None for f, e in zip(finished, ids, strict=True)],
        "parent_key": [keys[p] if p >= 0 else None for p in parent], "key": keys, "chains": chains, "chars": chars,
        "ends": [None if f else [",".join(map(str, e[a:a + ID_CHUNK])) for a in range(0, len(e), ID_CHUNK)] for f, e in zip(finished, ids, strict=True)]}
    return pa.RecordBatch.from_arrays([pa.array(v, _NODES.field(c).type) for c, v in columns.items()], schema=_NODES)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unit, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "path", "chars")], strict=True):
            rows.append(row)
            size += len(row[1]) + CONVERSATION_BYTES
            if size >= UNIT_BYTES:
                yield count_unit(unit, rows)
                unit, rows, size = unit + 1, [], 0
    if rows:
        yield count_unit(unit, rows)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each key, which come chunk by chunk in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def _merged(shared: DataFrame) -> DataFrame:
    """The beginnings that may lie in many units, with ``key``, from each unit's share of them."""
    total = shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.first("chars").alias("chars"),
        F.min(F.array_min("chains")).alias("counted"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    below = total.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    total = total.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # A beginning's own figures count in one of the chains that it lies on. Sums from the end of each chain
    # up to a beginning, added over all chains, then cover everything below it.
    own = total.select("key", "counted", (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    upwards = Window.partitionBy("chain").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = lambda c: F.sum(F.when(F.col("chain") == F.col("counted"), F.col(c)).otherwise(F.lit(0))).over(upwards)
    sums = shared.select("key", "depth", F.explode("chains").alias("chain")).join(own, "key").select("key", counted("leaves").alias("n_leaves"), counted("saved").alias("saved_tokens")).groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    chunks = shared.select("key", F.explode("ends").alias("ids")).withColumn("first", F.substring_index("ids", ",", 1).cast("long"))
    hashes = chunks.repartition("key").sortWithinPartitions("key", "first").select("key", "ids").mapInArrow(_digests, "key binary, ends_sha256 string")
    return (total.drop("n_leaves", "saved_tokens", "counted", "more", "chars").join(sums, "key").join(hashes, "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_HASH))))


def shared_beginnings(keys: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns, from the empty one on, as a node of a tree.

    ``keys`` is what ``conversation_keys`` returns, one row per conversation; a conversation
    may have an empty path. Returns for each node ``conv_id`` (the smallest of its conversations),
    ``depth`` (turns), ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children from here down), ``saved_tokens`` (characters that need not be read again
    when its conversations share their beginnings) and ``ends_sha256`` (SHA-256 of the ids, ascending and
    comma-joined, of the conversations that end here). An empty table has no node.
    """
    keys = written(keys, "conversation-keys")
    ordered = keys.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(ordered.select("conv_id", "path", "chars").mapInArrow(_units, from_arrow_schema(_NODES)), "beginnings")
    merged = written(_merged(nodes.where("key is not null")), "shared-beginnings")
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    finished = nodes.where("key is null")
    below = finished.where("parent_conv_id is null").drop("parent_conv_id")
    return (finished.where("parent_conv_id is not null").select(*RESULT)
            .unionByName(below.join(names, "parent_key").select(*RESULT)).unionByName(merged.join(names, "parent_key", "left").select(*RESULT)))
