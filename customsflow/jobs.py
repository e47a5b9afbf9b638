"""Catalogue of the ready-made jobs, each a function of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from customsflow.plans import (audit, deck, goods, incremental, kpis, layout, lead_time, ledger, receivables, reconcile,
                               restatements, snapshots)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # lead times
    "lead_time_band_counts": lead_time.lead_time_band_counts_from_tables,
    "lead_time_report": lead_time.lead_time_report_from_tables,
    "lead_time_detail": lead_time.lead_time_detail_from_tables,
    "correspondent_report": lead_time.correspondent_report_from_tables,
    "delivery_status": lead_time.delivery_status_from_tables,
    "client_scope_filter": lead_time.client_scope_filter_from_tables,
    # goods
    "goods_catalog_build": goods.goods_catalog_build_from_tables,
    "goods_catalog_refresh": goods.goods_catalog_refresh_from_tables,
    "best_goods_per_reference": goods.best_goods_per_reference_from_tables,
    "goods_resolution": goods.goods_resolution_from_tables,
    "goods_classification": goods.goods_classification_from_tables,
    "goods_family": goods.goods_family_from_tables,
    "goods_rule_coverage": goods.goods_rule_coverage_from_tables,
    "unclassified_goods_worklist": goods.unclassified_goods_worklist_from_tables,
    # KPIs
    "operations_by_entity": kpis.operations_by_entity_from_tables,
    "operations_by_branch": kpis.operations_by_branch_from_tables,
    "operations_by_family": kpis.operations_by_family_from_tables,
    "operations_by_port": kpis.operations_by_port_from_tables,
    "delay_reasons": kpis.delay_reasons_from_tables,
    "delay_matrix": kpis.delay_matrix_from_tables,
    "amendment_count": kpis.amendment_count_from_tables,
    "average_days_by_entity": kpis.average_days_by_entity_from_tables,
    "average_days_by_branch": kpis.average_days_by_branch_from_tables,
    "rows_per_month": kpis.rows_per_month_from_tables,
    "on_time_rate": kpis.on_time_rate_from_tables,
    "delayed_breakdown": kpis.delayed_breakdown_from_tables,
    "client_lead_time_scorecard": kpis.client_lead_time_scorecard_from_tables,
    "lead_time_quantiles": kpis.lead_time_quantiles_from_tables,
    "approx_monthly_references": kpis.approx_monthly_references_from_tables,
    "kpi_pack": deck.kpi_pack_from_tables,
    "two_month_deck": deck.two_month_deck,
    "kpi_restatements": restatements.kpi_restatements_from_tables,
    "stage_lead_times": kpis.stage_lead_times_from_tables,
    # layouts
    "customs_layout": layout.customs_layout_from_tables,
    "customs_layout_full": layout.customs_layout_full_from_tables,
    "container_layout": layout.container_layout_from_tables,
    "packaging_parse": layout.packaging_parse_from_tables,
    "tax_tiers": layout.tax_tiers_from_tables,
    "container_type_summary": layout.container_type_summary_from_tables,
    "pending_periods": incremental.pending_periods_from_tables,
    # expense ledger
    "third_party_costs": ledger.third_party_costs_from_tables,
    "agency_fees": ledger.agency_fees_from_tables,
    "fees_without_uuid": ledger.fees_without_uuid_from_tables,
    "expense_ledger": ledger.expense_ledger_from_tables,
    "unmatched_payment_keys": ledger.unmatched_payment_keys_from_tables,
    "supplier_cost_summary": ledger.supplier_cost_summary_from_tables,
    "shipment_cost_rollup": ledger.shipment_cost_rollup_from_tables,
    # reconciliation
    "first_portal_row": reconcile.first_portal_row_from_tables,
    "portal_overlay": reconcile.portal_overlay_from_tables,
    "document_table": reconcile.document_table_from_tables,
    "document_fill": reconcile.document_fill_from_tables,
    "declaration_propagation": reconcile.declaration_propagation_from_tables,
    "incomplete_partner_rows": reconcile.incomplete_partner_rows_from_tables,
    "document_matches": reconcile.document_matches_from_tables,
    "reconciled_ledger": reconcile.reconciled_ledger_from_tables,
    "unmatched_portal_costs": reconcile.unmatched_portal_costs_from_tables,
    "document_worklist": reconcile.document_worklist_from_tables,
    "missing_documents": reconcile.missing_documents_from_tables,
    "ledger_upsert": reconcile.ledger_upsert_from_tables,
    # receivables
    "invoice_classification": receivables.invoice_classification_from_tables,
    "invoice_aging": receivables.invoice_aging_from_tables,
    "account_statement": receivables.account_statement_from_tables,
    "statement_files": receivables.statement_files_from_tables,
    "statement_summary": receivables.statement_summary_from_tables,
    "statement_header": receivables.statement_header_from_tables,
    "client_exposure": receivables.client_exposure_from_tables,
    "receivables_aging_buckets": receivables.receivables_aging_buckets_from_tables,
    # tracking snapshots
    "dedup_key_choice": snapshots.dedup_key_choice_from_tables,
    "consolidate_snapshots": snapshots.consolidate_snapshots_from_tables,
    "snapshot_duplicates": snapshots.snapshot_duplicates_from_tables,
    "consolidation_summary": snapshots.consolidation_summary_from_tables,
    "snapshot_key_history": snapshots.snapshot_key_history_from_tables,
    # data quality
    "open_shipments": lead_time.open_shipments_from_tables,
    "cost_recovery": ledger.cost_recovery_from_tables,
    "stale_layout_months": incremental.stale_layout_months_from_tables,
    "holiday_business_days": lead_time.holiday_business_days_from_tables,
    "month_to_date_run": incremental.month_to_date_run_from_tables,
    "repeated_references": audit.repeated_references_from_tables,
    "date_quality_audit": audit.date_quality_audit_from_tables,
    "shipment_intake": audit.shipment_intake_from_tables,
}
