"""Bring loaded procurement targets up to a later extract by applying only what changed.

Before a cut-over the old system is still in use, so the targets are loaded once ahead
of time and then follow the later extract.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.copies import expand_copies
from ..operators.merge import absent_rows
from ..sources.session import stored
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore
from . import awards, orders, quotations, requests, stock, tenders

# Names the load that brought a row; NULL in rows of the first load.
LOAD = "carga"
COUNTS = ["rows_before", "removed", "added", "rows_after"]


def built_targets(src: SourceTables) -> Iterator[tuple[str, DataFrame]]:
    """Each procurement target as the extract gives it, written once; later ones build on the written copies."""
    requests.share_lines(src)
    quotations.share_offers(src)
    tenders.share_proposals(src)
    src.pin("demand_lines", stored(quotations.demand_lines(src), "demand-lines"))
    builders = {
        "quote_headers": lambda: quotations.quote_headers(src).select(*quotations.HEADER_COLUMNS), "quote_items": lambda: quotations.quote_items(src),
        "quote_supplier_totals": lambda: quotations.quote_supplier_totals(src), "quote_offers": lambda: quotations.quote_offers(src),
        "tenders": lambda: tenders.tenders(src).select(*tenders.TENDER_COLUMNS), "tender_items": lambda: tenders.tender_items(src),
        "proposals": lambda: tenders.proposals(src), "awards": lambda: awards.awards(src).select(*awards.AWARD_COLUMNS),
        "award_allocations": lambda: awards.award_allocations(src), "price_registry": lambda: awards.price_registry(src)[1],
        "order_headers": lambda: orders.order_headers(src), "order_items": lambda: orders.order_items(src),
        "stock_documents": lambda: stock.stock_documents(src), "stock_lines": lambda: stock.stock_lines(src)}
    for name, build in builders.items():
        target = stored(build(), name)
        if name in ("awards", "order_headers", "order_items", "stock_documents", "stock_lines"):
            src.pin(name, target)
        yield name, target


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that ``before`` and ``after`` hold a different number of times: ``n_before`` and ``n_after``.

    Whole rows are compared over the columns of ``after``; NULL equals NULL. ``before`` may
    also name the load of its rows; of equal rows from several loads the latest name is given.
    """
    columns = after.columns
    load = F.col(LOAD) if LOAD in before.columns else F.lit(None).cast("string")
    both = before.select(*columns, load.alias(LOAD), F.lit(1).alias("b"), F.lit(0).alias("a")).union(
        after.select(*columns, F.lit(None).cast("string"), F.lit(0), F.lit(1)))
    return both.groupBy(*columns).agg(F.max(LOAD).alias(LOAD), F.sum("b").alias("n_before"), F.sum("a").alias("n_after")).where("n_before <> n_after")


def apply_changes(store: TargetStore, name: str, after: DataFrame, load: str) -> DataFrame:
    """Make the stored target hold the rows of ``after`` and return what changed (see ``changed_rows``).

    New rows are appended with the name of the ``load``. Only if rows went away is the
    target written anew, and its unchanged rows keep the load that brought them. With no
    change nothing is written.
    """
    columns = after.columns
    before = store.read(name)
    changes = stored(changed_rows(before, after), "changes")
    copies = lambda rows, n: expand_copies(rows, n).select(*columns, LOAD)
    added = copies(changes.where("n_after > n_before").withColumn(LOAD, F.lit(load)), F.col("n_after") - F.col("n_before"))
    # Written apart, so that Spark knows how few they are when it looks for them in the whole target.
    gone = stored(changes.where("n_before > n_after"), "gone")
    if gone.isEmpty():
        store.add(name, added)
    else:
        # Rows that occur less often than before, but still do, are written as often as they do now.
        same = absent_rows(before, gone.select(*columns), columns)
        store.replace(name, same.unionByName(copies(gone, F.col("n_after")), allowMissingColumns=True).unionByName(added))
    return changes


def load_first(store: TargetStore, src: SourceTables) -> None:
    """Full load of every procurement target."""
    for name, target in built_targets(src):
        store.replace(name, target)


def load_changes(store: TargetStore, src: SourceTables, load: str) -> DataFrame:
    """Apply a later extract to the stored targets; one row per target counts its rows before, removed, added and after."""
    def counts(name: str, df: DataFrame, **values) -> DataFrame:
        return df.agg(*[F.coalesce(values.get(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in COUNTS]).select(F.lit(name).alias("target"), *COUNTS)

    rows = []
    for name, target in built_targets(src):
        before = store.read(name)
        changes = apply_changes(store, name, target, load)
        rows += [counts(name, before, rows_before=F.count(F.lit(1))), counts(name, store.read(name), rows_after=F.count(F.lit(1))),
                 counts(name, changes, removed=F.sum(F.expr("greatest(n_before - n_after, 0)")), added=F.sum(F.expr("greatest(n_after - n_before, 0)")))]
    return reduce(DataFrame.union, rows).groupBy("target").agg(*[F.sum(c).alias(c) for c in COUNTS])
