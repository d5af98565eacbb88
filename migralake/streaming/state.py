"""State-store settings shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a provider.

    The default provider holds all state in executor memory; the deduplication
    and aggregation state of these jobs grows with the number of keys ever seen,
    so it must be able to spill to disk. A query keeps the provider it started
    with (it is recorded in the checkpoint).
    """
    current = spark.conf.get(PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB_PROVIDER)


def watch_path(path: str) -> str:
    """``path`` as a one-name glob (``<folder>/{<name>}``) for a file stream source.

    A file source given a plain path takes that path as the base of its file
    listing, which must be a folder; a glob is listed from the folder above, so
    the same job can watch a table stored as one file or as a folder of files.
    """
    stripped = path.rstrip("/")
    if "/" not in stripped or any(ch in stripped for ch in "*?[{"):
        return stripped
    folder, name = stripped.rsplit("/", 1)
    return f"{folder}/{{{name}}}"
