"""Hand-computed edge cases for the order-dependent and reconciliation operators."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from customsflow.operators.lookup import resolve_goods
from customsflow.operators.windows import in_ranges, running_sum
from customsflow.plans import kpis, receivables, reconcile, snapshots

SNAP_SCHEMA = ("file string, sheet string, file_rank int, row_no long, concat_key string, row_id string, "
               "full_declaration string, traffic_reference string, master_waybill string, transport_doc string, "
               "house_waybill string, eta string, status string, goods string, notes string")


def snap(rank, row_no, key, status="A", sheet="Seguimiento", goods="g"):
    return (f"f{rank}.xlsx", sheet, rank, row_no, key, None, None, None, None, None, None, None, status, goods, None)


def test_running_balance_of_a_client_without_dates(spark):
    """One client has half of the rows and none of them a date; its rows still spread over the tasks."""
    rng = random.Random(5)
    rows = [(i, "large" if i % 2 else f"client {i % 7}", None if i % 2 else rng.randrange(9), f"F{rng.randrange(10**6)}", rng.randrange(-50, 99))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "i int, client string, day int, invoice string, balance long")
    order = [F.col("day").asc_nulls_last(), F.col("invoice"), F.col("i")]
    ranged = in_ranges(df, [F.col("client"), *order], "part")
    sizes = [r["count"] for r in ranged.groupBy("client", "part").count().collect()]
    assert max(sizes) < 0.4 * len(rows)
    plain = F.sum("balance").over(Window.partitionBy("client").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    got = running_sum(ranged, ["client"], order, "balance", "run", F.col("part")).select("i", "run")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.select("i", plain).collect()))


def test_running_sum_keeps_nulls_and_order(spark):
    rows = [("c", "k", 1, Decimal("10")), ("c", "k", 2, None), ("c", "k", 3, Decimal("-4")), (None, "k", 1, Decimal("5"))]
    df = spark.createDataFrame(rows, "client string, class string, n int, balance decimal(18,2)")
    out = running_sum(df, ["client", "class"], [F.col("n").asc()], "balance", "run", F.col("n") / 2)
    got = {(r.client, r.n): (r.run if r.balance is not None else None) for r in out.collect()}
    assert got == {("c", 1): Decimal("10"), ("c", 2): None, ("c", 3): Decimal("6"), (None, 1): Decimal("5")}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 30), st.integers(-50, 50)),
                min_size=1, max_size=80), st.integers(1, 9))
def test_running_sum_equals_plain_window(spark, rows, width):
    data = [(k, n, i, v) for i, (k, n, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, n int, i int, v long")
    order = [F.col("n").asc(), F.col("i").asc()]
    chunk = F.floor(F.col("n") / F.lit(width))
    got = {r.i: r.run for r in running_sum(df, ["k"], order, "v", "run", chunk).collect()}
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = {r.i: r.run for r in df.withColumn("run", F.sum("v").over(w)).collect()}
    assert got == want


def test_consolidation_keeps_latest_and_keyless(spark):
    # keys "a" and " A " are the same key; blank keys fall back to keyless rows
    rows = [snap(1, 1, "a"), snap(2, 2, " A "), snap(2, 3, " "), snap(3, 4, None), snap(1, 5, "b")]
    df = spark.createDataFrame(rows, SNAP_SCHEMA)
    kept = sorted(r.row_no for r in snapshots.consolidate(df).collect())
    assert kept == [2, 3, 4, 5]
    dups = sorted((r.row_no, r.winner, r.group_rows) for r in snapshots.snapshot_duplicates(df).collect())
    assert dups == [(1, False, 2), (2, True, 2)]
    again = snapshots.consolidate(snapshots.consolidate(df))
    assert sorted(r.row_no for r in again.collect()) == kept


def test_sparse_rows_drop_and_key_choice(spark):
    rows = [snap(1, 1, None, status=None, goods="only one cell"),
            ("f1.xlsx", "Otra", 1, 2, None, None, None, None, "MW1", None, "HW1", None, "X", None, None)]
    df = spark.createDataFrame(rows, SNAP_SCHEMA)
    choice = {r.sheet: (r.candidate_no, r.key_columns) for r in snapshots.dedup_key_choice(df).collect()}
    assert choice == {"Seguimiento": (None, None), "Otra": (4, ["master_waybill", "house_waybill", "eta"])}
    summary = {r.sheet: (r.input_rows, r.sparse_rows, r.final_rows) for r in snapshots.consolidation_summary(df).collect()}
    assert summary == {"Seguimiento": (1, 1, 0), "Otra": (1, 0, 1)}


LEDGER = ("month string, reference string, declaration string, operation string, invoice_date date, "
          "invoice_no string, uuid string, supplier string, concept string, payment_date date, goods string, "
          "total decimal(18,2)")


def test_propagation_overwrites_with_last_value(spark):
    d = dt.date(2026, 1, 1)
    rows = [("m", "r1", "D1", "op", d, "1", None, "s1", "c", None, "x", Decimal("1")),
            ("m", "r2", "d1 ", "op", d, "1", None, "s2", "c", None, "y", Decimal("1")),
            ("m", "r3", "D1", "op", d, "1", None, None, "c", None, None, Decimal("1")),
            ("m", "r4", None, "op", d, "1", None, None, "c", None, None, Decimal("1")),
            ("n", "r5", "D1", "op", d, "1", None, None, "c", None, None, Decimal("1"))]
    out = reconcile.declaration_propagation(spark.createDataFrame(rows, LEDGER))
    got = {r.reference: (r.goods, r.supplier) for r in out.collect()}
    # Suppliers differ within a declaration, and each month stands alone.
    assert got == {"r1": ("y", "s1"), "r2": ("y", "s2"), "r3": ("y", None), "r4": (None, None), "r5": (None, None)}


def test_overlay_portal_wins_and_fill_base_wins(spark):
    base = spark.createDataFrame([("m", "ref/1", "D", "op", None, "old", None, "old", "c", None, "old",
                                   Decimal("5.00"))], LEDGER)
    portal = spark.createDataFrame([(1, "REF1", "new", "new", "new", "$5.00", "02/01/2026"),
                                    (2, "REF1", "later", "later", "later", "5", "03/01/2026")],
                                   "row_no long, reference string, goods string, invoice_no string, supplier string, "
                                   "amount string, payment_date string")
    first = reconcile.first_portal_row(portal)
    assert [(r.row_no, r.duplicates) for r in first.collect()] == [(1, 2)]
    over = reconcile.portal_overlay(base, first).first()
    assert (over.goods, over.supplier, over.payment_date, over.overlaid) == ("new", "new", dt.date(2026, 1, 2), True)
    docs = spark.createDataFrame([("a.pdf", "REF1", dt.date(2026, 2, 2), "doc goods")],
                                 "file string, reference string, payment_date date, goods string")
    filled = reconcile.document_fill(base, docs).first()
    assert (filled.goods, filled.payment_date) == ("old", dt.date(2026, 2, 2))


def test_ageing_statuses(spark):
    as_of = dt.date(2027, 1, 1)
    dates = [as_of + dt.timedelta(days=n) for n in (7, 6, 0, -3)]
    rows = [(f"i{i}", "FACTURADA", d.strftime("%d/%m/%Y"), 0, Decimal("1")) for i, d in enumerate(dates)]
    rows.append(("i9", "FACTURADA", None, 30, Decimal("1")))
    df = spark.createDataFrame(rows, "invoice_no string, status string, invoice_date string, credit_days int, "
                                     "balance decimal(18,2)").withColumn("client", F.lit("c"))
    got = {r.invoice_no: (r.status, r.alert, r.shown_days) for r in receivables.invoice_aging(df, as_of).collect()}
    assert got == {"i0": ("CORRIENTE", None, 0), "i1": ("CORRIENTE", "POR VENCER", 0),
                   "i2": ("VENCIDO", "VENCIDA", 0), "i3": ("VENCIDO", "VENCIDA", 3), "i9": ("SIN FECHA", None, None)}


def test_statement_summary_percentages(spark):
    rows = [("c", "L", Decimal("25"), "VENCIDO"), ("c", "L", Decimal("50"), "CORRIENTE"),
            ("c", "L", Decimal("25"), "SIN FECHA"), ("z", "L", Decimal("0"), "VENCIDO")]
    df = spark.createDataFrame(rows, "client string, class string, balance decimal(18,2), status string")
    got = {r.client: (r.total, r.overdue_pct, r.current_pct) for r in receivables.statement_summary(df).collect()}
    assert got == {"c": (Decimal("100.00"), 25, 50), "z": (Decimal("0.00"), 0, 0)}


def test_average_rounds_half_to_even(spark):
    rows = [("2026-01-10", "B", 2, 3), ("2026-01-11", "B", 3, 4), ("2026-02-10", "B", 3, None), ("2026-02-11", "B", 4, None)]
    df = (spark.createDataFrame(rows, "d string, branch string, entry_to_crossing int, billing_days int")
          .select(F.to_date("d").alias("pay_date"), "branch", "entry_to_crossing", "billing_days",
                  F.lit("X1").alias("reference"), F.lit("CH").alias("channel")))
    got = {r.month: (r.avg_entry_to_crossing, r.avg_billing) for r in kpis.average_days_by_branch(df).collect()}
    assert got == {"2026-01": (2, 4), "2026-02": (4, None)}


def test_ledger_writers(spark, tmp_path):
    from customsflow.plans.ledger import write_ledger
    from customsflow.plans.reconcile import still_incomplete, write_reconciled
    from customsflow.sources.sinks import read_results
    d = dt.date(2026, 1, 1)
    rows = [("2026-01", "LT1", "D", None, "S", "c", d, "g", Decimal("1"), False),
            ("2026-02", "X2", "D", "F1", "S", "c", d, "g", Decimal("2"), False)]
    df = spark.createDataFrame(rows, "month string, reference string, declaration string, invoice_no string, "
                                     "supplier string, concept string, payment_date date, goods string, "
                                     "total decimal(18,2), repaired boolean")
    assert still_incomplete(write_reconciled(df, str(tmp_path / "rec"))) == 1
    write_ledger(df.withColumn("operation", F.lit("op")), str(tmp_path / "ledger"))
    write_ledger(df.filter(F.col("month") == "2026-01").withColumn("operation", F.lit("new")), str(tmp_path / "ledger"),
                 "2026-01")
    back = {(r.month, r.operation) for r in read_results(spark, str(tmp_path / "ledger"), "ledger", by="month").collect()}
    assert back == {("2026-01", "new"), ("2026-02", "op")}


def test_goods_of_a_reference_with_half_of_the_rows(spark):
    """Its rows, and those without a reference, stay spread over the tasks; the result is that of the plain join."""
    i = F.col("id")
    reference = F.when(i % 2 == 0, "HOT1").when(i % 8 != 1, F.concat(F.lit("R"), (i % 900).cast("string")))
    declaration = F.when(i % 12 < 8, "D0000001").otherwise(F.format_string("D%07d", i % 500))
    rows = spark.range(0, 24000, 1, 8).select(
        "id", reference.alias("reference"), declaration.alias("declaration"), F.lit("b").alias("branch"),
        F.when(i % 3 == 0, F.concat(F.lit("own "), i.cast("string"))).alias("goods"))
    entries = rows.filter(i % 5 < 3).select("reference", "declaration", F.concat(F.lit("g"), i % 70).alias("goods"))
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
                "spark.sql.adaptive.coalescePartitions.enabled")
    for name, value in zip(settings, ("-1", "-1", "false")):
        spark.conf.set(name, value)
    try:
        def largest_task(joined):
            return joined.groupBy(F.spark_partition_id()).agg(
                F.count("*").alias("n"), F.max("goods_final"), F.max("goods_source")).agg(F.max("n")).first()[0]

        spread, plain = resolve_goods(rows, entries, heavy_rows=1000), resolve_goods(rows, entries)
        even_share = 24000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert largest_task(spread) <= even_share < largest_task(plain)
        assert sorted(map(str, spread.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))
    finally:
        for name in settings:
            spark.conf.unset(name)
