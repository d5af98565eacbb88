"""Key remapping through crosswalks that never multiply or drop rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(xwalk: DataFrame, keys: Sequence[str], values: Sequence[str],
                prefer: Sequence[Column] | None = None, largest: bool = True) -> DataFrame:
    """Reduce a crosswalk to one row per key.

    The kept row is the one with the largest (or smallest) ``prefer`` tuple, the
    values struct itself by default, so the choice does not depend on row order.
    Uses a grouped ``max_by``/``min_by`` with map-side partial aggregation, which
    stays balanced when a key is hot.
    """
    payload = F.struct(*[F.col(v) for v in values])
    rank = F.struct(*prefer) if prefer else payload
    pick = F.max_by if largest else F.min_by
    return (xwalk.groupBy(*keys)
            .agg(pick(payload, rank).alias("__v"))
            .select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values]))


def lookup_default(df: DataFrame, xwalk: DataFrame, on: dict[str, str], values: dict[str, str],
                   defaults: dict | None = None, prefer: Sequence[Column] | None = None) -> DataFrame:
    """Attach crosswalk values to ``df`` by ``on`` (df column -> crosswalk column).

    ``values`` maps crosswalk columns to output names. A miss, or a NULL key, gives
    ``defaults[name]`` (NULL when absent). Crosswalk duplicates are reduced first, so
    the row count of ``df`` is preserved exactly.
    """
    defaults = defaults or {}
    right_keys = list(on.values())
    reduced = one_per_key(xwalk, right_keys, list(values), prefer)
    renamed = reduced.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(right_keys)],
                             *[F.col(src).alias(f"__x_{dst}") for src, dst in values.items()])
    cond = None
    for i, left in enumerate(on):
        c = df[left] == renamed[f"__k{i}"]
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    out = joined
    for dst in values.values():
        val = F.col(f"__x_{dst}")
        if dst in defaults:
            val = F.coalesce(val, F.lit(defaults[dst]))
        out = out.withColumn(dst, val)
    return out.drop(*[f"__k{i}" for i in range(len(right_keys))], *[f"__x_{d}" for d in values.values()])
