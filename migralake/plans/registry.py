"""Every job of the library by name, each a function of ``(spark, source_dir)``.

``source_dir`` holds one ``<table>.parquet`` dataset per source table. Jobs that
load targets write them under the session's target folder and return the loaded
table read back; the others return their result as a DataFrame plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..streaming import jobs
from . import (assets, awards, catalog, deliveries, duplicates, integrity, inventory, prices,
               purchase_plan, quotations, requests, runs, suggestions, tenders, valuation)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "account_reclassifications": assets.run_account_reclassifications,
    "amendments": awards.run_amendments,
    "annual_purchase_plan": purchase_plan.run_annual_purchase_plan,
    "approx_suppliers_per_material": quotations.run_approx_suppliers_per_material,
    "asset_acquisitions": assets.run_asset_acquisitions,
    "asset_book_value_stream": jobs.run_asset_book_value_stream,
    "asset_conditions": assets.run_asset_conditions,
    "asset_current_state": assets.run_asset_current_state,
    "asset_depreciation": assets.run_asset_depreciation,
    "asset_disposals": assets.run_asset_disposals,
    "asset_groups": assets.run_asset_groups,
    "asset_ledger": assets.run_asset_ledger,
    "asset_ledger_resequence": assets.run_asset_ledger_resequence,
    "asset_ledger_slice_reload": assets.run_asset_ledger_slice_reload,
    "asset_locations": assets.run_asset_locations,
    "asset_migration_run": assets.run_asset_migration_run,
    "asset_origin_backfill": assets.run_asset_origin_backfill,
    "asset_register": assets.run_asset_register,
    "asset_revaluations": assets.run_asset_revaluations,
    "asset_roll_forward": assets.run_asset_roll_forward,
    "asset_transfer_flows": assets.run_asset_transfer_flows,
    "asset_transfers": assets.run_asset_transfers,
    "asset_yearly_inventory": inventory.run_asset_yearly_inventory,
    "award_allocations": awards.run_award_allocations,
    "award_vs_estimate": awards.run_award_vs_estimate,
    "awards": awards.run_awards,
    "bid_rounds": tenders.run_bid_rounds,
    "book_value_by_account": assets.run_book_value_by_account,
    "catalog_code_collisions": catalog.run_catalog_code_collisions,
    "catalog_full_reload": catalog.run_catalog_full_reload,
    "catalog_overflow_subgroups": catalog.run_catalog_overflow_subgroups,
    "demand_lines": quotations.run_demand_lines,
    "document_numbers": requests.run_document_numbers,
    "extract_integrity": integrity.run_extract_integrity,
    "final_bids": tenders.run_final_bids,
    "item_status": tenders.run_item_status,
    "ledger_append_numbering": assets.run_ledger_append_numbering,
    "link_quotes_to_tenders": tenders.run_link_quotes_to_tenders,
    "load_reconciliation": runs.run_load_reconciliation,
    "material_catalog": catalog.run_material_catalog,
    "material_code_lookup": catalog.run_material_code_lookup,
    "material_demand_by_year": quotations.run_material_demand_by_year,
    "material_duplicates": duplicates.run_material_duplicates,
    "material_group_suggestion": suggestions.run_material_group_suggestion,
    "material_groups": catalog.run_material_groups,
    "material_quarantine": catalog.run_material_quarantine,
    "material_subgroups": catalog.run_material_subgroups,
    "order_deliveries": deliveries.run_order_deliveries,
    "price_quantiles_by_material": quotations.run_price_quantiles_by_material,
    "price_reference_audit": prices.run_price_reference_audit,
    "price_registry": awards.run_price_registry,
    "price_spread_by_material": quotations.run_price_spread_by_material,
    "procurement_migration_run": runs.run_procurement_migration_run,
    "proposals": tenders.run_proposals,
    "purchase_trace": integrity.run_purchase_trace,
    "quote_headers": quotations.run_quote_headers,
    "quote_items": quotations.run_quote_items,
    "quote_offers": quotations.run_quote_offers,
    "quote_supplier_totals": quotations.run_quote_supplier_totals,
    "quote_winner_vs_lowest": quotations.run_quote_winner_vs_lowest,
    "request_line_dedup": requests.run_request_line_dedup,
    "request_line_numbering": requests.run_request_line_numbering,
    "request_line_quarantine": requests.run_request_line_quarantine,
    "request_line_stream_dedup": jobs.run_request_line_stream_dedup,
    "request_to_tender_lag": awards.run_request_to_tender_lag,
    "revaluation_amount_rejects": assets.run_revaluation_amount_rejects,
    "stock_average_cost": valuation.run_stock_average_cost,
    "supplier_award_totals": awards.run_supplier_award_totals,
    "supplier_win_rates": quotations.run_supplier_win_rates,
    "tender_counters": tenders.run_tender_counters,
    "tender_item_details": tenders.run_tender_item_details,
    "tender_items": tenders.run_tender_items,
    "tender_lots": tenders.run_tender_lots,
    "tender_modality_summary": awards.run_tender_modality_summary,
    "tender_register": tenders.run_tender_register,
    "tender_sessions": tenders.run_tender_sessions,
    "tenders": tenders.run_tenders,
}
