"""Versioned target tables: full reloads, slice reloads and insert-only loads.

Parquet folders cannot be updated in place, and Spark refuses to overwrite a path
that the same plan still reads. Every write therefore goes to a fresh folder

    <root>/<table>/v-<stamp>-<uuid>

and, once Spark has committed that folder, one row naming it is appended to the
table's version log ``<root>/<table>/_log``. Readers take the latest logged
version. A run that fails before its log row is written leaves the previous
version current, a rerun writes a new version instead of touching the old one,
and a reader holding the previous version keeps reading intact files. Insert-only loads
log further folders on top of the latest full load, which is not rewritten; they may
bring columns that earlier folders lack.

Tables split into slices (for example the asset ledger by movement kind) keep one
such versioned folder per slice, so reloading a slice rewrites only that slice.

The root is the ``spark.migralake.target.dir`` setting of the session; without it, a
folder for this application under the shared checkpoint folder is used.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..operators.merge import absent_rows
from .session import checkpoint_dir

TARGET_DIR_CONF = "spark.migralake.target.dir"
# Log of the versions that several tables took on together.
JOINT_LOG = "_joint_log"
_LOG_SCHEMA = "name string, stamp long, path string, added boolean, columns string"


def target_root(spark: SparkSession) -> str:
    configured = spark.conf.get(TARGET_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/targets-{spark.sparkContext.applicationId}"


class TargetStore:
    """Target tables under one root folder (see the module notes for the layout)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or target_root(spark)).rstrip("/")
        # Versions this store has written or looked up, so each log is read at most once.
        self._current: dict[str, list[Row]] = {}
        self._joint: list[Row] | None = None

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "TargetStore":
        """The store of the migration of one source extract.

        Targets built from different extracts live in separate folders under the
        target root, so insert-only loads of one extract never see another's rows.
        """
        import hashlib

        clean = source_dir.rstrip("/")
        label = "".join(ch for ch in clean.rsplit("/", 1)[-1] if ch.isalnum() or ch in "._-") or "source"
        digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{target_root(spark)}/{label}-{digest}")

    # -------------------------------------------------------------- versions
    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _entries(self, log: str) -> list[Row]:
        """Rows of a version log, none before the first write."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(log).collect()
        except AnalysisException:
            return []

    def _parts(self, name: str) -> list[Row]:
        """Log rows of the folders that make up the table now: the latest full load and what was added to it."""
        if name not in self._current:
            if self._joint is None:
                self._joint = self._entries(f"{self.root}/{JOINT_LOG}")
            rows = sorted([r for r in self._joint if r["name"] == name] + self._entries(self._log(name)), key=lambda r: r["stamp"])
            start = max((i for i, r in enumerate(rows) if not r["added"]), default=0)
            self._current[name] = rows[start:]
        return self._current[name]

    def exists(self, name: str) -> bool:
        return bool(self._parts(name))

    def read(self, name: str) -> DataFrame:
        """The current version. Columns that a part was written without are NULL in its rows."""
        parts = self._parts(name)
        if not parts:
            raise KeyError(f"target table {name} has never been loaded")
        paths = [p["path"] for p in parts]
        if any(p["columns"] is None for p in parts):
            return self.spark.read.option("mergeSchema", "true").parquet(*paths)
        fields: dict[str, StructField] = {}
        for p in parts:
            for field in StructType.fromJson(json.loads(p["columns"])):
                fields.setdefault(field.name, field)
        return self.spark.read.schema(StructType(list(fields.values()))).parquet(*paths)

    def read_or(self, name: str, empty: DataFrame) -> DataFrame:
        """The current version, or ``empty`` (a frame with the table's schema) before any load."""
        return self.read(name) if self.exists(name) else empty

    # ---------------------------------------------------------------- writes
    def _write(self, name: str, df: DataFrame, added: bool = False) -> Row:
        """Write ``df`` to a fresh folder and return the log row that will make it current."""
        stamp = time.time_ns()
        path = f"{self.root}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return Row(name=name, stamp=stamp, path=path, added=added, columns=df.schema.json())

    def _commit(self, log: str, entries: list[Row]) -> None:
        # One task and one file, so that all entries appear at once.
        fields = StructType.fromDDL(_LOG_SCHEMA)
        rows = F.array(*[F.struct(*[F.lit(e[f.name]).cast(f.dataType).alias(f.name) for f in fields]) for e in entries])
        self.spark.range(0, 1, 1, 1).select(F.inline(rows)).write.mode("append").parquet(log)
        for e in entries:
            self._current[e["name"]] = [*(self._parts(e["name"]) if e["added"] else []), e]

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Full reload: write ``df`` as the table's new version and return it read back.

        An empty ``df`` gives an empty version, so a reload can remove every row.
        """
        entry = self._write(name, df)
        self._commit(self._log(name), [entry])
        return self.spark.read.schema(df.schema).parquet(entry["path"])

    def replace_together(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Full reload of several tables that become current at once, or not at all.

        All folders are written first; one log file then names them all. A run that fails on
        the way leaves every table as it was.
        """
        entries = [self._write(name, df) for name, df in tables.items()]
        self._commit(f"{self.root}/{JOINT_LOG}", entries)
        return {e["name"]: self.spark.read.schema(tables[e["name"]].schema).parquet(e["path"]) for e in entries}

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table without rewriting it; ``df`` may bring new columns. Return the whole table."""
        current = self.read(name)
        known = {f.name: f.dataType for f in current.schema.fields}
        entry = self._write(name, df.select(*[F.col(c).cast(known[c]).alias(c) if c in known else F.col(c) for c in df.columns]), added=True)
        # A rerun that finds nothing new leaves no part behind.
        if not self.spark.read.schema(df.schema).parquet(entry["path"]).isEmpty():
            self._commit(self._log(name), [entry])
        return self.read(name)

    def insert_missing(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert-only load: rows of ``df`` whose key is absent are appended, others are left alone.

        Running it again with the same input adds nothing.
        """
        if not self.exists(name):
            return self.replace(name, df)
        return self.add(name, absent_rows(df, self.read(name), keys))

    # ---------------------------------------------------------------- slices
    @staticmethod
    def slice_name(name: str, key: str) -> str:
        safe = "".join(ch for ch in key if ch.isalnum()) or "empty"
        return f"{name}/slice={safe}"

    def replace_slice(self, name: str, key: str, df: DataFrame) -> DataFrame:
        """Reload one slice of a sliced table; the other slices are not touched."""
        return self.replace(self.slice_name(name, key), df)

    def read_slices(self, name: str, keys: Sequence[str]) -> DataFrame:
        frames = [self.read(self.slice_name(name, k)) for k in keys if self.exists(self.slice_name(name, k))]
        if not frames:
            raise KeyError(f"target table {name} has no loaded slice")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        return out
