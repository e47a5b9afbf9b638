"""Jobs that write: incremental monthly run, cumulative ledger, intake."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from customsflow.jobs import JOBS
from customsflow.plans import kpis, reconcile
from customsflow.plans.audit import shipment_intake_from_tables
from customsflow.sources.partitions import replace_partitions
from customsflow.sources.sinks import read_results
from customsflow.sources.tables import read_table


def test_ledger_upsert_replaces_only_its_month(spark, sf001, tmp_path):
    rec = reconcile.reconciled_ledger_from_tables(spark, sf001)
    reconcile.ledger_upsert(rec, "upsert_months", str(tmp_path))
    before = spark_rows(reconcile.read_ledger_table(spark, "upsert_months"))
    month = sorted(r.month for r in rec.select("month").distinct().collect())[0]
    reconcile.ledger_upsert(rec, "upsert_months", str(tmp_path), [month])
    reconcile.ledger_upsert(rec.filter(F.col("month") == month), "upsert_months", str(tmp_path), [month])
    assert spark_rows(reconcile.read_ledger_table(spark, "upsert_months")) == before == spark_rows(rec)


def test_a_stopped_partition_run_changes_nothing(spark, tmp_path):
    def rows(*found):
        return spark.createDataFrame(found, "part string, n int")

    def current():
        return sorted((str(r.part), r.n) for r in spark.table("stopped_run").collect())

    replace_partitions(rows(("01", 1), ("it's", 2), (None, 3)), "stopped_run", str(tmp_path), "part", ["01", "it's", None])
    assert current() == [("01", 1), ("None", 3), ("it's", 2)]
    # A run that fails while it writes the second partition.
    broken = rows(("01", 5), ("it's", 6)).withColumn("n", F.when(F.col("part") == "01", F.col("n"))
                                                     .otherwise(F.raise_error(F.lit("stopped")).cast("int")))
    with pytest.raises(Exception, match="stopped"):
        replace_partitions(broken, "stopped_run", str(tmp_path), "part", ["it's"])
    assert current() == [("01", 1), ("None", 3), ("it's", 2)]
    replace_partitions(broken, "stopped_run", str(tmp_path), "part", ["01"])
    replace_partitions(rows(), "stopped_run", str(tmp_path), "part", [None])
    assert current() == [("01", 5), ("it's", 2)]


def test_intake_splits_valid_rows_and_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "intake")
    rows = shipment_intake_from_tables(spark, sf001, output_dir=out)
    assert rows.count() == read_table(spark, sf001, "shipments").count()
    typed, quarantine = read_results(spark, out, "typed"), read_results(spark, out, "quarantine")
    assert typed.filter(~F.col("valid")).count() == 0 and quarantine.filter(F.col("valid")).count() == 0
    assert "pay_month" in typed.columns
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {
        "no_reference", "no_entry", "no_payment", "bad_declaration"}


def test_kpis_read_a_persisted_report(spark, sf001, tmp_path):
    path = str(tmp_path / "report")
    kpis.persist_lead_time_report(spark, sf001, path)
    for name in ("on_time_rate", "delay_reasons", "operations_by_branch"):
        fn = getattr(kpis, f"{name}_from_tables")
        assert spark_rows(fn(spark, sf001, report_table=path)) == spark_rows(fn(spark, sf001)), name


def test_sla_modes(spark):
    import pytest
    df = spark.createDataFrame([("AÉREO NORTE", 3, 1), ("X", 5, 0), ("X", None, 1), ("X", 6, 2)],
                               "channel string, entry_to_crossing int, completeness int")
    assert [r.on_time for r in kpis.sla_status(df).collect()] == [True, True, False, False]
    assert [r.on_time for r in kpis.sla_status(df, targets={"X": 6}).collect()] == [True, True, False, True]
    assert [r.on_time for r in kpis.sla_status(df, "flag").collect()] == [True, False, True, False]
    with pytest.raises(ValueError):
        kpis.sla_status(df.drop("completeness"), "flag")


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from customsflow.__main__ import main
    out = str(tmp_path / "cli")
    assert main(["tax_tiers", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["tax_tiers"](spark, sf001).count()


def test_ledger_upsert_empties_a_month_with_no_rows_left(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal
    cols = ("month string, reference string, declaration string, invoice_no string, supplier string, "
            "concept string, payment_date date, goods string, total decimal(18,2), repaired boolean")
    rows = [("2026-01", "R1", "D", "F", "S", "c", dt.date(2026, 1, 2), "g", Decimal("1"), False),
            ("2026-02", "R2", "D", "F", "S", "c", dt.date(2026, 2, 2), "g", Decimal("2"), False)]
    for month in (["2026-01"], None):
        reconcile.ledger_upsert(spark.createDataFrame(rows, cols), "emptied_month", str(tmp_path))
        reconcile.ledger_upsert(spark.createDataFrame(rows[1:], cols), "emptied_month", str(tmp_path), month)
        back = reconcile.read_ledger_table(spark, "emptied_month")
        assert [(r.month, r.reference) for r in back.collect()] == [("2026-02", "R2")]
