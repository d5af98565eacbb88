"""Whole-migration runs and the reconciliation of what each load took in and put out.

``migrate_procurement`` runs every procurement job in dependency order, writing
each target before the jobs that read it, so later jobs read the written tables
instead of recomputing the plans behind them. ``load_reconciliation`` checks, per
target, that rows offered = rows loaded + rows rejected, and that the rejected
count is exactly what the job's quarantine holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.session import scratch_dir
from ..sources.tables import SourceTables
from ..sources.targets import TargetStore
from . import awards, catalog, centres, orders, parties, quotations, registers, requests, stock, suppliers, tenders
from .assets import migration_summary


def _count_row(target: str, offered: DataFrame, loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One reconciliation row from three global counts, computed as Spark aggregates.

    Each input is reduced to a one-row partial count; the three rows are stacked and
    summed, so no input is ever joined to another.
    """
    zero = F.lit(0).cast("long")
    parts = [offered.agg(F.count(F.lit(1)).alias("source_rows"), zero.alias("loaded"), zero.alias("quarantined")),
             loaded.agg(zero.alias("source_rows"), F.count(F.lit(1)).alias("loaded"), zero.alias("quarantined")),
             quarantined.agg(zero.alias("source_rows"), zero.alias("loaded"), F.count(F.lit(1)).alias("quarantined"))]
    row = parts[0].unionByName(parts[1]).unionByName(parts[2]).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("source_rows", "loaded", "quarantined")])
    rejected = F.col("source_rows") - F.col("loaded")
    return row.select(
        F.lit(target).alias("target"), F.col("source_rows"), F.col("loaded"), rejected.alias("rejected"),
        ((F.col("loaded") + rejected == F.col("source_rows")) & (rejected == F.col("quarantined")))
        .alias("balanced"))


def load_reconciled(store: TargetStore, src: SourceTables) -> None:
    """Load the targets that ``load_reconciliation`` compares with their source."""
    catalog.load_catalog(src, store)
    requests.load_request_lines(store, src)
    quotations.load_quote_headers(store, src)
    src.pin("demand_lines", store.replace("demand_lines", quotations.demand_lines(src)))
    quotations.load_quote_items(store, src)


def load_reconciliation(src: SourceTables, store: TargetStore | None = None) -> DataFrame:
    """Rows offered, loaded and rejected for the header, item, catalogue and request-line loads.

    Loaded and rejected rows are counted in the written targets of ``store``, so nothing is
    built again. Without a store, the targets are loaded into a fresh one first.
    """
    if store is None:
        store = TargetStore(src.spark, scratch_dir(src.spark, "reconciled-targets"))
        load_reconciled(store, src)
    item_key = [k for k in quotations.DEMAND_KEY if k != "pedidocompraforprocessoid"]
    loads = [
        ("quote_headers", src.pedidocompra, "quote_header_rejects"),
        ("quote_items", store.read("demand_lines").select(*item_key).distinct(), "quote_item_rejects"),
        ("material_catalog", src.material, "material_quarantine"),
        ("request_lines", src.itemcompra, "request_line_rejects"),
    ]
    rows = []
    for target, offered, rejects in loads:
        refused = store.read(rejects)
        # The catalogue loads materials with a flaw and names them; only those without a hierarchy row stay out.
        rows.append(_count_row(target, offered, store.read(target), refused.where("reason = 'no_hierarchy'") if target == "material_catalog" else refused))
    return reduce(DataFrame.unionByName, rows)


def migrate_procurement(store: TargetStore, src: SourceTables) -> dict[str, DataFrame]:
    """Every procurement job in dependency order; returns each written target read back."""
    out: dict[str, DataFrame] = {}
    requests.share_lines(src)
    quotations.share_offers(src)
    tenders.share_proposals(src)
    out["units_of_measure"] = store.replace("units_of_measure", registers.units_of_measure(src.cadastro))
    out["warehouses"] = store.replace("warehouses", registers.warehouses(src.cadastro))
    out["cost_centres"] = centres.load_cost_centres(store, src)
    out["material_catalog"] = catalog.load_catalog(src, store)
    out["catalog_overflow_subgroups"] = store.replace("catalog_overflow_subgroups", catalog.overflow_subgroups(src))
    out["supplier_register"] = store.replace("supplier_register", suppliers.supplier_register(src))
    out["supplier_placeholder"] = store.replace(
        "supplier_placeholder", suppliers.with_placeholder(out["supplier_register"], src.pessoa))
    out["request_lines"], out["request_line_rejects"] = requests.load_request_lines(store, src)
    out["quote_headers"] = quotations.load_quote_headers(store, src)
    out["demand_lines"] = src.pin("demand_lines", store.replace("demand_lines", quotations.demand_lines(src)))
    out["quote_items"] = quotations.load_quote_items(store, src)
    out["quote_offers"] = store.replace("quote_offers", quotations.quote_offers(src))
    out["quote_supplier_totals"] = store.replace("quote_supplier_totals", quotations.quote_supplier_totals(src))
    out["tender_counters"] = store.replace("tender_counters", tenders.tender_counters(src))
    out["tender_register"] = store.insert_missing(
        "tender_register", tenders.latest_tender(src).select(*tenders.REGISTER_COLUMNS), ["numlic"])
    out["tenders"] = store.replace("tenders", tenders.tenders(src).select(*tenders.TENDER_COLUMNS))
    out["quote_tender_links"] = store.replace("quote_tender_links", tenders.link_quotes_to_tenders(src))
    t_items, t_rejects, _ = tenders.tender_items_split(src)
    out["tender_items"] = store.replace("tender_items", t_items)
    out["tender_item_rejects"] = store.replace("tender_item_rejects", t_rejects)
    out["tender_item_details"] = store.insert_missing("tender_item_details", tenders.tender_item_details(src), ["numlic", "item"])
    out["tender_lots"] = store.replace("tender_lots", tenders.tender_lots(src))
    props, prop_rejects = tenders.proposals_split(src)
    out["proposals"] = store.replace("proposals", props)
    out["proposal_rejects"] = store.replace("proposal_rejects", prop_rejects)
    out["tender_sessions"] = store.replace("tender_sessions", tenders.tender_sessions(src))
    out["item_status"] = store.replace("item_status", tenders.item_status(src))
    out["bid_rounds"] = store.replace("bid_rounds", tenders.bid_rounds(src))
    out["final_bids"] = store.replace("final_bids", tenders.final_bids(src))
    out["tender_bidders"] = parties.load_bidders(store, src)
    awards.load_awards(store, src)
    out["amended_awards"] = src.pin("amended_awards", store.replace(
        "amended_awards", awards.amended_awards(src).select(*awards.AWARD_COLUMNS)))
    store.replace("award_allocations", awards.amended_allocations(src))
    out["registry_agreements"] = parties.load_agreements(store, src)
    out["contract_signatories"] = store.replace("contract_signatories", parties.contract_signatories(src))
    out["order_headers"], out["order_items"] = orders.load_orders(store, src)
    orders.load_consumption(store, src)
    out["order_cost_centre_repair"] = orders.apply_repair(store, src)
    out["stock_documents"], out["stock_lines"] = stock.load_stock(store, src)
    for name in ("quote_header_rejects", "quote_header_crosswalk", "quote_item_rejects", "awards", "price_registry_headers", "price_registry_lines", "price_registry_history", "award_allocations",
                 "tender_bidders", "order_headers", "order_items"):
        out[name] = store.read(name)
    out["load_reconciliation"] = store.replace("load_reconciliation", load_reconciliation(src, store))
    return out


# ---------------------------------------------------------------- queries

def run_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src, store = SourceTables(spark, source_dir), TargetStore.for_source(spark, source_dir)
    load_reconciled(store, src)
    return load_reconciliation(src, store)


def run_procurement_migration_run(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TargetStore.for_source(spark, source_dir)
    return migration_summary(migrate_procurement(store, SourceTables(spark, source_dir)))
