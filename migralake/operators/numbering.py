"""Gap-free numbering of whole tables or of groups, without funnelling rows through one task.

An unpartitioned ``row_number()`` window moves every row into a single task, a
window partitioned by a hot group key does the same to that group, and
``monotonically_increasing_id`` leaves gaps. ``number_rows`` instead:

1. range-partitions the table on the full sort order (group keys, then order, then a
   hash of the whole row; the sampler splits even a hot leading key or a long run of
   tied rows),
   sorts within each partition and tags each row with its partition index and
   in-partition position;
2. writes that tagged table once, as Parquet, to a fresh folder under the shared
   checkpoint folder and reads it back, so counts and positions come from the same
   materialised rows even when tasks are re-run (one job, compressed and columnar,
   where ``checkpoint()`` would compute the sorted partitions twice);
3. counts rows per (partition, group) -- a table bounded by partitions x groups --
   and turns the counts into per-group offsets with a running sum over partitions;
4. joins the offsets back (broadcast when there are no group keys, since the table
   then has one row per partition) and adds the in-partition position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.session import scratch_dir

_PART, _POS = "__part", "__pos"


def _sort_key(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def number_rows(df: DataFrame, order: Sequence[Column | str], id_col: str,
                start: int | Column = 1, within: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``, gap-free.

    With ``within`` group keys, numbering restarts at ``start`` in every group (NULL
    is a group of its own). ``order`` entries may be column names (ascending, NULL
    first) or sort Columns. Rows tied on the whole order get an arbitrary but
    gap-free numbering; add tie-breakers when ids must be reproducible. ``start``
    may be an integer or a literal Column.
    """
    spark = df.sparkSession
    # A hash of the whole row ends the range key, so a long run of rows tied on the
    # whole order (which may be numbered in any order) can still be split.
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).asc()
    keys = [F.col(k).asc_nulls_first() for k in within] + _sort_key(order) + [spread]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(max(1, n), *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    path = scratch_dir(spark, "numbering")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)

    group = [_PART, *within]
    stats = tagged.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"))
    running = Window.partitionBy(*within).orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = stats.select(*[F.col(g).alias(f"__g_{g}") for g in group],
                           (F.sum("__n").over(running) - F.col("__n") - F.col("__first")).alias("__offset"))
    if not within:
        offsets = F.broadcast(offsets)
    cond = None
    for g in group:
        c = tagged[g].eqNullSafe(offsets[f"__g_{g}"])
        cond = c if cond is None else cond & c
    base = start if isinstance(start, Column) else F.lit(int(start))
    numbered = tagged.join(offsets, cond, "inner")
    return (numbered.withColumn(id_col, (base.cast("long") + F.col("__offset") + F.col(_POS)).cast("long"))
            .drop(_PART, _POS, "__offset", *[f"__g_{g}" for g in group]))


def max_id(existing: DataFrame, id_col: str) -> int:
    """Largest id in ``existing``, 0 when it is empty (one aggregate, one value)."""
    return int(existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("m")).first()["m"])


def number_after(new: DataFrame, existing: DataFrame, existing_id: str,
                 order: Sequence[Column | str], id_col: str) -> DataFrame:
    """Number ``new`` rows after the largest id in ``existing`` (from 1 when it is empty)."""
    return number_rows(new, order, id_col, start=max_id(existing, existing_id) + 1)

