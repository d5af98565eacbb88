"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``keep_id``, the smallest id that it is linked with, of every id in ``links`` (``a``, ``b``).

    Every id takes the smallest name among its neighbours, then the name which that one
    has by now, so names travel further each time. It ends when no name changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("keep_id")), "names")
    while True:
        near = both.join(names.select(F.col("id").alias("b"), "keep_id"), "b").groupBy(F.col("a").alias("id")).agg(F.min("keep_id").alias("near"))
        lower = names.join(near, "id").select("id", F.col("keep_id").alias("was"), F.least("keep_id", "near").alias("via"))
        now = lower.join(names.select(F.col("id").alias("via"), "keep_id"), "via").select("id", "was", F.least("via", "keep_id").alias("keep_id"))
        now = stored(now, "names")
        if now.where("keep_id <> was").isEmpty():
            return now.select("id", "keep_id")
        names = now.select("id", "keep_id")
