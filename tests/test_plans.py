"""Plan shape: no Python evaluation, no cartesian products, pruned scans, pushed filters."""

import pytest

from customsflow.jobs import JOBS

PLAN_JOBS = ["lead_time_report", "lead_time_band_counts", "goods_classification", "customs_layout", "expense_ledger",
             "reconciled_ledger", "account_statement", "consolidation_summary", "delay_matrix", "shipment_cost_rollup"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(JOBS["lead_time_band_counts"](spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "shipments" in line][0]
    assert "goods_type" not in scan and "gross_weight" not in scan


def test_period_filter_reaches_the_scan(spark, sf001):
    from customsflow.plans.layout import customs_layout
    from customsflow.sources.tables import read_table
    tables = (read_table(spark, sf001, name) for name in ("shipments", "entry_goods", "goods_rules"))
    text = plan_text(customs_layout(*tables, month="2025-03"))
    filters = [line for line in text.splitlines() if "PushedFilters" in line and "payment_date" in line]
    assert any("GreaterThanOrEqual(payment_date,2025-03-01)" in line for line in filters), text


def test_lead_time_kpis_join_no_goods(spark, sf001):
    text = plan_text(JOBS["on_time_rate"](spark, sf001))
    assert "entry_goods" not in text and "Join" not in text
