"""Laws of the jobs on the sf0.01 tables: idempotence, row counts kept by
enrichment joins, running balances ending at the totals, and independence
from the input's partitioning."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from customsflow.jobs import JOBS
from customsflow.plans import goods, reconcile, receivables, snapshots
from customsflow.sources.tables import read_table


def test_propagation_and_consolidation_are_idempotent(spark, sf001):
    filled = reconcile.document_fill_from_tables(spark, sf001)
    once = reconcile.declaration_propagation(filled)
    assert spark_rows(reconcile.declaration_propagation(once)) == spark_rows(once)
    snaps = read_table(spark, sf001, "tracking_snapshots")
    consolidated = snapshots.consolidate(snaps)
    assert spark_rows(snapshots.consolidate(consolidated)) == spark_rows(consolidated)


def test_enrichment_keeps_row_counts(spark, sf001):
    shipments = read_table(spark, sf001, "shipments")
    assert goods.goods_resolution(shipments, read_table(spark, sf001, "entry_goods")).count() == shipments.count()
    ledger = JOBS["expense_ledger"](spark, sf001)
    n = ledger.count()
    assert JOBS["portal_overlay"](spark, sf001).count() == n
    assert JOBS["document_fill"](spark, sf001).count() == n
    assert JOBS["declaration_propagation"](spark, sf001).count() == n
    assert JOBS["reconciled_ledger"](spark, sf001).count() == n


def test_running_balance_ends_at_the_total(spark, sf001):
    statement = JOBS["account_statement"](spark, sf001).filter(F.col("balance").isNotNull())
    order = [x for c in ("invoice_date", "invoice_no", "balance", "reference", "credit_days")
             for x in (F.col(c).isNull(), F.col(c))]
    last = statement.groupBy("client", "class").agg(
        F.max(F.struct(*order, F.col("running_balance").alias("run")))["run"].alias("last_run"),
        F.sum("balance").alias("total"))
    rows = last.collect()
    assert rows and all(r.last_run == r.total for r in rows)


@pytest.mark.parametrize("name", ["lead_time_band_counts", "customs_layout", "account_statement",
                                  "consolidate_snapshots", "repeated_references"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name, tmp_path):
    base = spark_rows(JOBS[name](spark, sf001))
    shuffled = str(tmp_path / "tables")
    for table in ("shipments", "entry_goods", "goods_catalog", "goods_rules", "receivables", "tracking_snapshots"):
        (read_table(spark, sf001, table).repartition(7, F.rand(seed=3))
         .write.parquet(f"{shuffled}/{table}.parquet"))
    assert spark_rows(JOBS[name](spark, shuffled)) == base


@pytest.mark.parametrize("name", ["lead_time_report", "account_statement", "snapshot_key_history",
                                  "declaration_propagation", "consolidate_snapshots", "delay_matrix"])
def test_no_single_partition_window_over_fact_rows(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
