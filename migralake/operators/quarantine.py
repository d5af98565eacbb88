"""Splitting rows into loadable ones and rejects with a reason.

Row rules come first and uniqueness is decided among the survivors only, because a
refused row must never take a key from a good one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.session import stored

REASON = "reason"


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition marks the row as bad; NULL when none does.

    Conditions that evaluate to NULL count as passing.
    """
    expr = None
    for name, bad in rules:
        cond = F.coalesce(bad, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(good, rejects); rejects carry ``reason`` = the first failing rule."""
    tagged = df.withColumn(REASON, first_failing_rule(rules))
    good = tagged.where(F.col(REASON).isNull()).drop(REASON)
    bad = tagged.where(F.col(REASON).isNotNull())
    return good, bad


def keep_unique(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                reason: str = "duplicate_key", null_reason: str | None = "null_key",
                materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Keep the first row per key by ``order``; the rest become rejects with ``reason``.

    Rows with a NULL key part are rejected with ``null_reason`` (kept when it is None).

    The kept row is ``row_number() == 1`` over a window partitioned by the key, which
    Spark plans with a partial group limit before the shuffle: each input partition
    sends at most one row per key, so a key holding a large share of the rows never
    lands whole in one task. Every other column is appended to ``order`` as a
    tie-breaker, so the choice is the same each time the plan is evaluated. Rejects
    are the input minus the kept rows (``exceptAll``, an aggregation over all columns
    that collapses exact copies map-side), so exact copies of a kept row are rejected
    and kept rows and rejects always add up to the input.

    With ``materialize`` (the default), the input and then the kept rows are written once
    as Parquet to fresh folders under the shared checkpoint folder and read back, so the
    input plan and the ranking run once however often kept rows and rejects are read.
    """
    if materialize:
        df = stored(df, "candidates")
    if null_reason is not None:
        has_null = F.lit(False)
        for k in keys:
            has_null = has_null | F.col(k).isNull()
        nulls = df.where(has_null).withColumn(REASON, F.lit(null_reason))
        cand = df.where(~has_null)
    else:
        nulls = None
        cand = df
    tiebreak = [F.col(c).asc_nulls_first() for c, dtype in cand.dtypes
                if c not in keys and not dtype.startswith("map")]
    window = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    good = (cand.withColumn("__rank", F.row_number().over(window))
            .where(F.col("__rank") == 1).drop("__rank"))
    if materialize:
        good = stored(good, "kept-rows")
    dups = cand.exceptAll(good).withColumn(REASON, F.lit(reason))
    rejects = dups if nulls is None else nulls.unionByName(dups)
    return good, rejects
