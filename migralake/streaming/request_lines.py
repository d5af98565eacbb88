"""Streaming ingestion of request lines with exact repeats dropped.

Request-line files are read as a stream with the declared source schema. Rows
that share ``(itemcompraid, itemcompraversao)`` are copies, so deduplicating on
that key drops every exact repeat, whichever batch it arrives in: the keys seen so
far live in the query's state store (RocksDB, which spills to local disk and is
snapshotted to the checkpoint), and the parquet sink commits each batch once
through its metadata log. A restart from the checkpoint therefore resumes after
the last committed batch without writing a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import SOURCE_SCHEMAS
from .state import use_rocksdb_state, watch_path

LINE_KEY = ["itemcompraid", "itemcompraversao"]


def request_line_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request-line files under ``source_path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["itemcompra"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(watch_path(source_path))


def start_line_dedup(spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the deduplicating ingest; ``available_now`` processes what is there and stops."""
    use_rocksdb_state(spark)
    lines = request_line_stream(spark, source_path, max_files_per_trigger).dropDuplicates(LINE_KEY)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
