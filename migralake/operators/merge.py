"""MERGE-style updates expressed as joins that return the table's next state.

Parquet tables cannot be updated in place, so each operator takes the current
state and the changes and returns a new DataFrame. Changes are reduced to one
row per key before the join, so targets never multiply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIT = "__matched"


def merge_update(target: DataFrame, source: DataFrame, on: Sequence[str],
                 set_cols: dict[str, str] | Sequence[str]) -> DataFrame:
    """``WHEN MATCHED THEN UPDATE SET``: matched rows take the source values, NULLs included.

    ``source`` must hold at most one row per key (use ``merge_last_wins`` otherwise).
    ``set_cols`` maps target columns to source columns (a list means same names).
    """
    mapping = dict(set_cols) if isinstance(set_cols, dict) else {c: c for c in set_cols}
    src = source.select(*[F.col(k) for k in on],
                        *[F.col(s).alias(f"__s_{t}") for t, s in mapping.items()]).withColumn(_HIT, F.lit(True))
    joined = target.join(src, list(on), "left")
    out = joined
    for t in mapping:
        out = out.withColumn(t, F.when(F.col(_HIT), F.col(f"__s_{t}")).otherwise(F.col(t)))
    return out.drop(_HIT, *[f"__s_{t}" for t in mapping]).select(*target.columns)


def merge_last_wins(target: DataFrame, changes: DataFrame, on: Sequence[str],
                    set_cols: dict[str, str] | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Apply keyed changes in turn: per key the change with the largest ``order`` wins."""
    mapping = dict(set_cols) if isinstance(set_cols, dict) else {c: c for c in set_cols}
    payload = F.struct(*[F.col(s).alias(s) for s in dict.fromkeys(mapping.values())])
    last = (changes.groupBy(*on).agg(F.max_by(payload, F.struct(*order)).alias("__v"))
            .select(*on, "__v.*"))
    return merge_update(target, last, on, mapping)


def absent_rows(source: DataFrame, target: DataFrame, on: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks. NULL key parts equal one another, so a rerun finds them too."""
    keys = target.select(*[F.col(k).alias(f"__k_{k}") for k in on])
    same = F.lit(True)
    for k in on:
        same = same & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    return source.join(keys, same, "left_anti")


def merge_insert_missing(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Insert source rows whose key is absent from the target; existing rows stay as they are."""
    return target.unionByName(absent_rows(source, target, on).select(*target.columns))


def merge_accumulate(target: DataFrame, deltas: DataFrame, on: Sequence[str],
                     cols: dict[str, tuple[str, str]], matched: str | None = None) -> DataFrame:
    """Add summed signed deltas to baseline columns.

    ``cols`` maps an output column to ``(baseline column, delta column)``. Deltas are
    summed per key first (partial aggregation), then left-joined; rows without
    deltas keep their baseline. ``matched`` names a column that tells which rows have any.
    """
    delta_cols = list(dict.fromkeys(d for _, d in cols.values()))
    summed = deltas.groupBy(*on).agg(*[F.sum(d).alias(f"__d_{d}") for d in delta_cols], F.lit(True).alias(_HIT))
    joined = target.join(summed, list(on), "left")
    out = joined
    for name, (base, delta) in cols.items():
        out = out.withColumn(name, F.col(base) + F.coalesce(F.col(f"__d_{delta}"), F.lit(0)))
    if matched is not None:
        out = out.withColumn(matched, F.coalesce(_HIT, F.lit(False)))
    return out.drop(_HIT, *[f"__d_{d}" for d in delta_cols])
