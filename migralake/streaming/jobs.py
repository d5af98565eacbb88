"""Runnable streaming jobs over a folder of source tables.

Each job streams one source table into a target under the session's target folder
(see ``migralake.sources.targets``), with its checkpoint beside it, processes all
data available now, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SourceTables
from ..sources.targets import TargetStore
from .book_value import current_book_values, start_book_value_stream
from .request_lines import start_line_dedup

DEDUP_COLUMNS = ["itemcompraid", "itemcompraversao", "itemcomprapedidoid", "itemcomprapedidoversao",
                 "itemcompramaterialid", "itemcompraquantidade"]


def _stream_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """The folder of a job over one source, the same in every run, so that a run resumes where the last one ended."""
    return f"{TargetStore.for_source(spark, source_dir).root}/streams/{name}"


def request_line_stream_dedup(spark: SparkSession, source_path: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the deduplicating ingest in ``work_dir`` and return the line table."""
    query = start_line_dedup(spark, source_path, f"{work_dir}/lines", f"{work_dir}/checkpoint",
                             max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/lines")


def asset_book_value_stream(spark: SparkSession, history_path: str, incorporacao: DataFrame, work_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the book-value stream in ``work_dir`` and return current values."""
    query = start_book_value_stream(spark, history_path, incorporacao, f"{work_dir}/changes",
                                    f"{work_dir}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return current_book_values(spark, f"{work_dir}/changes", incorporacao)


def run_request_line_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = request_line_stream_dedup(spark, f"{source_dir.rstrip('/')}/itemcompra.parquet",
                                      _stream_dir(spark, source_dir, "request_lines"))
    return lines.select(*DEDUP_COLUMNS)


def run_asset_book_value_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = source_dir.rstrip("/")
    assets = SourceTables(spark, root).incorporacao
    return asset_book_value_stream(spark, f"{root}/incorporacaohistorico.parquet", assets,
                                   _stream_dir(spark, source_dir, "book_value"))
