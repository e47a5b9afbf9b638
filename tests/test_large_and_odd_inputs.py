"""Jobs on inputs that are larger, emptier or odder than the usual tables, on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from customsflow.operators.rules import first_label, load_rules
from customsflow.plans import kpis, layout, lead_time, receivables, snapshots
from customsflow.plans.audit import shipment_intake_from_tables
from customsflow.sources.tables import read_table

RULES = "ruleset string, priority int, field string, match string, pattern string, label string"


def test_copies_of_a_rule_and_long_rule_sets(spark):
    copies = spark.createDataFrame([("x", 1, "goods", "contains", "A", "a")] * 5001, RULES)
    assert len(load_rules(copies, "x")) == 1
    many = [("x", i, "goods", "equals", f"item {i}", f"label {i}") for i in range(1201)]
    rules = load_rules(spark.createDataFrame(many, RULES), "x")
    rows = spark.createDataFrame([("Item 0",), ("item 1200 ",), ("none",), (None,)], "goods string")
    assert [r[0] for r in rows.select(first_label(rules)).collect()] == ["label 0", "label 1200", None, None]


def test_more_months_than_a_century(spark):
    months = (spark.range(1201).select(F.expr("date_format(add_months(DATE'1950-01-01', cast(id AS int)), 'yyyy-MM')")
                                       .alias("month"), F.lit("b").alias("branch"), F.lit("r").alias("ref_key")))
    assert kpis._dense_counts(months, "branch").count() == 1201


def workbook_rows(spark, rows):
    """(file_rank, sheet, row_no, key): numbers start anew in each sheet, as in workbooks."""
    columns = ["file", "sheet", "file_rank", "row_no", "concat_key", "row_id", "full_declaration", "traffic_reference",
               "master_waybill", "transport_doc", "house_waybill", "eta", "status", "goods", "notes"]
    schema = ", ".join(f"{c} {'int' if c == 'file_rank' else 'long' if c == 'row_no' else 'string'}" for c in columns)
    return spark.createDataFrame([(f"w{rank}.xlsx", sheet, rank, no, key, *[None] * 8, "goods", None)
                                  for rank, sheet, no, key in rows], schema)


def test_row_numbers_repeat_between_workbooks(spark):
    rows = workbook_rows(spark, [(1, "01", 1, "A"), (1, "01", 2, "B"), (2, "01", 1, "B"), (2, "01", 2, "a "), (2, "02", 1, "A")])
    kept = snapshots.consolidate(rows)
    assert sorted((r.sheet, r.file_rank, r.row_no) for r in kept.collect()) == [("01", 2, 1), ("01", 2, 2), ("02", 2, 1)]
    winners = snapshots.snapshot_duplicates(rows).where("winner").collect()
    assert sorted((r.file_rank, r.row_no) for r in winners) == [(2, 1), (2, 2)]


def test_files_of_one_rank(spark):
    """A table's row numbers run across files, so they decide; in workbooks the later name does."""
    rows = workbook_rows(spark, [(1, "01", 8, "A"), (1, "01", 5, "A")]).withColumn(
        "file", F.when(F.col("row_no") == 8, "a.xlsx").otherwise("b.xlsx"))
    assert [r.row_no for r in snapshots.consolidate(rows).collect()] == [8]
    assert [r.row_no for r in snapshots.snapshot_duplicates(rows).where("winner").collect()] == [8]
    assert [r.row_no for r in snapshots.consolidate(rows, order=snapshots.WORKBOOK_ORDER).collect()] == [5]


def test_more_than_a_thousand_sheets_and_numeric_names(spark, tmp_path):
    rows = workbook_rows(spark, [(1, f"{i:04}", 1, "A") for i in range(1001)])
    assert snapshots.fixed_choice(rows).count() == 1001
    few = rows.where("sheet < '0003'")
    few.write.parquet(f"{tmp_path}/tracking_snapshots.parquet")
    back = snapshots.consolidate_snapshots_from_tables(spark, str(tmp_path))
    assert sorted(r.sheet for r in back.collect()) == ["0000", "0001", "0002"]


def test_intake_without_valid_rows(spark, sf001, tmp_path):
    shipments = read_table(spark, sf001, "shipments").limit(5).withColumn("entry_date", F.lit(None).cast("string"))
    shipments.write.parquet(f"{tmp_path}/shipments.parquet")
    assert shipment_intake_from_tables(spark, str(tmp_path)).where("not valid").count() == 5


def test_percentages_round_by_the_exact_remainder(spark):
    def statement(part, rest):
        rows = [("c", "k", "VENCIDO", Decimal(part)), ("c", "k", "CORRIENTE", Decimal(rest))]
        df = spark.createDataFrame(rows, "client string, class string, status string, balance decimal(18,2)")
        row = receivables.statement_summary(df).first()
        return row.overdue_pct, row.current_pct

    assert statement("12500000.01", "87499999.99") == (13, 87)
    assert statement("12.50", "87.50") == (12, 88)
    assert statement("13.50", "86.50") == (14, 86)
    assert statement("-13.50", "113.50") == (-14, 114)
    assert statement("5.00", "-5.00") == (0, 0)


def test_tier_share_is_not_rounded(spark, sf001):
    shipments = read_table(spark, sf001, "shipments")
    for r in layout.tax_tiers(shipments).where("tier = 'PECE' and pece_share < 1").limit(20).collect():
        parts = layout.tax_tiers(shipments).where((F.col("month") == r.month) & F.col("customs_office").eqNullSafe(r.customs_office))
        total = parts.agg(F.sum("taxes")).first()[0]
        assert r.pece_share == float(r.taxes) / float(total)
        break


def test_holidays_count_as_weekends(spark, sf001):
    shipments = read_table(spark, sf001, "shipments")
    none = spark.createDataFrame([], "day date, name string")
    shared = ["reference", "declaration", "branch", "client", "pay_date", "entry_to_payment", "payment_band",
              "entry_to_crossing", "entry_to_invoice", "billing_days"]
    report = lead_time.lead_time_report_from_tables(spark, sf001).select(shared)
    plain = lead_time.holiday_business_days(shipments, none)
    assert plain.exceptAll(report).isEmpty() and report.exceptAll(plain).isEmpty()

    row = shipments.limit(1).withColumns({
        "branch": F.lit("b"), "payment_date": F.lit(dt.date(2025, 5, 6)), "entry_date": F.lit("30/04/2025"),
        "crossing_date": F.lit("01/05/2025"), "stamp_date": F.lit("29/04/2025"), "billing_receipt_date": F.lit("05/05/2025")})
    days = [(dt.date(2025, 5, 1), "x"), (dt.date(2025, 5, 1), None), (dt.date(2025, 5, 3), "a Saturday")]
    r = lead_time.holiday_business_days(row, spark.createDataFrame(days, "day date, name string")).first()
    # Wed 30 April to Tue 6 May without Thu 1 May; from Mon 5 May back to Tue 29 April lie 30 April and 2 May.
    assert (r.entry_to_payment, r.entry_to_crossing, r.entry_to_invoice, r.billing_days) == (4, 0, 0, -2)


def test_open_shipments_wait_at_their_last_stage(spark, sf001):
    row = read_table(spark, sf001, "shipments").limit(1).withColumns({
        "branch": F.lit("b"), "payment_date": F.lit(dt.date(2026, 3, 4)), "entry_date": F.lit("02/03/2026"),
        "crossing_date": F.lit("20/03/2026"), "delivery_date": F.lit(None).cast("string"), "stamp_date": F.lit("30/03/2026")})
    rows = row.union(row)  # a row extracted twice
    at = lambda day: [(r.stage, r.stage_date, r.waiting_days) for r in lead_time.open_shipments(
        rows, read_table(spark, sf001, "goods_rules"), dt.date(2026, 3, day)).collect()]
    assert at(1) == []
    assert at(3) == [("entry", dt.date(2026, 3, 2), 1)]
    assert at(10) == [("payment", dt.date(2026, 3, 4), 4)]
    assert at(22) == [("crossing", dt.date(2026, 3, 20), 0)]
    assert at(30) == []
