"""Reading source tables from, and loading targets into, relational databases over JDBC.

Extracts are split into parallel range reads on a numeric key: Spark issues one
query per partition (``WHERE key >= a AND key < b``), with the key bounds taken
from the database itself in one aggregate query, so no partition depends on a
guess. Tenant filters are pushed into every partition query.

Loads write in batches through each executor's own connection. A load is
idempotent: the target table is truncated (kept, with its grants and indexes)
and refilled, so a rerun leaves exactly one copy of every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str, quote: str = '"') -> str:
    """An identifier in SQL-standard double quotes (pass quote='`' for MySQL)."""
    return f"{quote}{name.replace(quote, quote * 2)}{quote}"


def _bounds(spark: SparkSession, url: str, table: str, column: str, where: str | None,
            options: dict[str, str], quote: str) -> tuple[int | None, int | None]:
    cond = f" WHERE {where}" if where else ""
    col = quoted(column, quote)
    query = f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}{cond}"
    row = (spark.read.format("jdbc").options(**options).option("url", url)
           .option("query", query).load().first())
    return (None, None) if row is None or row[0] is None else (int(row[0]), int(row[1]))


def read_table(spark: SparkSession, url: str, table: str, partition_column: str,
               num_partitions: int, tenants: Sequence[int] | None = None,
               tenant_column: str | None = None, fetch_size: int = 10000,
               options: dict[str, str] | None = None, quote: str = '"') -> DataFrame:
    """Partitioned parallel read of ``table``, optionally restricted to some tenants.

    ``partition_column`` must be numeric; rows outside the bounds fall into the
    first or last partition, so nothing is lost when the table grows meanwhile.
    Column names are given as the database stores them; ``quote`` is the
    database's identifier quote for the one bounds query written here.
    """
    opts = dict(options or {})
    where = None
    if tenants:
        if not tenant_column:
            raise ValueError("tenant_column is required with tenants")
        where = f"{quoted(tenant_column, quote)} IN ({', '.join(str(int(t)) for t in tenants)})"
    lo, hi = _bounds(spark, url, table, partition_column, where, opts, quote)
    reader = (spark.read.format("jdbc").options(**opts).option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if lo is not None and hi > lo:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
                  .option("upperBound", str(hi + 1)).option("numPartitions", str(max(1, num_partitions))))
    df = reader.load()
    if where:
        # A filter on the source column is pushed into each partition's query.
        df = df.where(F.col(tenant_column).isin([int(t) for t in tenants]))
    return df


def load_table(df: DataFrame, url: str, table: str, batch_size: int = 5000,
               num_connections: int | None = None, options: dict[str, str] | None = None) -> None:
    """Idempotent batched load: truncate ``table`` (create it when missing), then insert ``df``.

    ``num_connections`` caps the parallel writers the database sees; Spark then
    coalesces to that many partitions without a shuffle.
    """
    out = df.coalesce(num_connections) if num_connections else df
    (out.write.format("jdbc").options(**(options or {})).option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", "true")
     .option("isolationLevel", "READ_COMMITTED").mode("overwrite").save())
