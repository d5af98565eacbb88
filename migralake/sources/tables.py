"""Access to the legacy source extract.

``SourceTables`` reads each source table once per instance from a folder of
``<name>.parquet`` files (or any reader the caller supplies), so a job that needs
the same table in two branches shares one scan definition. Only column pruning and
filters written by the jobs reach the scan; nothing is cached eagerly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas

SOURCE_TABLES = tuple(schemas.SOURCE_SCHEMAS)


class SourceTables:
    """Lazy, memoised readers for the source extract.

    ``root`` is a folder holding one Parquet dataset per table. ``reader`` may
    replace the Parquet reader, for example with a JDBC extract, and takes
    ``(spark, name)``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 reader: Callable[[SparkSession, str], DataFrame] | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._reader = reader
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, object] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._reader is not None:
                df = self._reader(self.spark, name)
            elif self.root is not None:
                # The declared schema spares a footer scan over every file of the table
                # and fixes the column types the jobs are written against.
                reader = self.spark.read
                if name in schemas.SOURCE_SCHEMAS:
                    reader = reader.schema(schemas.SOURCE_SCHEMAS[name])
                df = reader.parquet(f"{self.root}/{name}.parquet")
            else:
                raise KeyError(f"no source for table {name}")
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def records(self, name: str, kind: str) -> DataFrame:
        """The records of one kind from a table that holds several kinds."""
        return self.table(name).where(F.col("registro") == kind)

    def derived(self, key: str, build: Callable[[], object]) -> object:
        """Memoise an intermediate result (a DataFrame plan) shared by several jobs."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def pin(self, key: str, value: object) -> object:
        """Replace an intermediate result by its written copy.

        Jobs that run after a target is loaded then read the loaded table instead of
        recomputing the plan behind it, which also cuts the lineage at that point.
        """
        self._derived[key] = value
        return value


def open_sources(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)
