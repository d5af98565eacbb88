"""Documents packed into blocks of a few megabytes that ask buckets about what they hold.

Many operators need to know, for a word or a passage, what the rest of the corpus says
about it. Blocks make that exchange small and even: a block sends each distinct thing once,
however many of its documents hold it, and the answer comes back to the block. A
bucket gets one message per block at most; what must stay small is what a message says
about a single key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices, written

_ZSTD = pa.Codec("zstd", compression_level=5)


def to_block(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=_ZSTD)) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_blocks(blocks: list[bytes]) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(b).read_all() for b in blocks]).combine_chunks()


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column ``text``) as rows of ``block`` and ``texts``, written once so that blocks never change."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(slices(batches, "text")):
            number = (TaskContext.get().partitionId() << 32) + i
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([to_block(part)], pa.binary())], names=["block", "texts"])

    return written(docs.mapInArrow(pack, "block long, texts binary"), "text-blocks", compression="none")


def ask(blocks: DataFrame, send: Callable[..., list[tuple[int, bytes]]], answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """``blocks`` with ``answers``: what the buckets say to each block's messages.

    ``send`` gets a row's values and returns a message for each bucket it has to do with.
    ``answer`` gets all messages of a bucket and returns one reply for each.
    """
    columns = [c for c in blocks.columns if c != "block"]

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *row in zip(*[batch.column(c).to_pylist() for c in ("block", *columns)], strict=True):
                sent = send(*row)
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(sent), pa.int64()), pa.array([b for b, _ in sent], pa.int32()),
                                                  pa.array([m for _, m in sent], pa.binary())], names=["block", "bucket", "message"])

    def reply(rows: pa.Table) -> pa.Table:
        replies = answer(rows.column("message").to_pylist())
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "message": pa.array(replies, pa.binary())})

    kind = "block long, bucket int, message binary"
    replies = blocks.mapInArrow(ask_all, kind).groupBy("bucket").applyInArrow(reply, kind)
    answers = replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "message")).alias("answers"))
    return blocks.select("block", "texts").join(answers, "block", "left")
