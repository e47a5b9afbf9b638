"""Generic table operators and writers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from customsflow.operators import tables as T
from customsflow.sources.sinks import read_results, save_results


def test_select_layout_strict_and_lenient(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert T.select_layout(df, [("b", "B"), ("a", "A")]).columns == ["B", "A"]
    with pytest.raises(ValueError, match="c"):
        T.select_layout(df, [("a", "A"), ("c", "C")])
    assert T.select_layout(df, [("a", "A"), ("c", "C")], strict=False).columns == ["A"]


def test_headers_and_aliases(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["  Fecha   de Pago ", "_c2", "Cliente"])
    assert T.normalize_headers(df).columns == ["Fecha de Pago", "Cliente"]
    out = T.resolve_columns(df, {"client": ["CLIENTE", "cliente "], "unit": ["UNIDAD"]})
    assert "client" in out.columns
    with pytest.raises(ValueError, match="unit"):
        T.resolve_columns(df, {"unit": ["UNIDAD"]}, required=["unit"])


def test_period_filter_and_exclusions(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2026, 1, 31), "TESORERIA", "X"), (d(2026, 2, 1), "ok", None),
                                (None, "ok", "x"), (d(2026, 3, 1), "ok", "x")], "d date, s string, c string")
    assert df.transform(lambda x: T.period_filter(x, "d", month="2026-01")).count() == 1
    assert T.period_filter(df, "d", months=["2026-01", "2026-03"]).count() == 2
    assert T.exclude_patterns(df, {"s": ["tesoreria"], "c": ["zz"]}).count() == 2
    refs = spark.createDataFrame([(" lt1", "IMPUESTOS AL COMERCIO EXTERIOR"), ("lt2", None), ("x", "IMPUESTOS")],
                                 "r string, c string")
    assert T.exclude_combination(refs, "r", ["LT", "MNS"], "c", "impuestos").count() == 2


def test_union_sort_distinct(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(None,)], "k int")
    u = T.union_by_name([a, b])
    assert [r.k for r in T.sort_report(u, ["k"]).collect()] == [None, 1]
    assert T.distinct_values(spark.createDataFrame([("a",), (" ",), (None,), ("a",)], "x string"), ["x"]).count() == 1


def test_published_results(spark, tmp_path):
    path = str(tmp_path / "set")
    df = spark.createDataFrame([("01", 1), ("02", 2), (None, 3)], "part string, n int")

    def current():
        return sorted((str(r.part), r.n) for r in read_results(spark, path, "t", df.schema, by="part").collect())

    save_results({"t": df}, path, by="part", order=["n"])
    assert current() == [("01", 1), ("02", 2), ("None", 3)]
    save_results({"t": df.filter("part = '01'").withColumn("n", F.lit(9))}, path, by="part", parts=["01"])
    assert current() == [("01", 9), ("02", 2), ("None", 3)]
    save_results({"t": df.limit(0)}, path, by="part", parts=["02"])
    assert current() == [("01", 9), ("None", 3)]
    save_results({"t": df.limit(0)}, path, by="part")
    assert current() == []


def test_small_text_helpers(spark):
    from customsflow.functions.text import blank_to_null, first_non_blank, last_n, unless_blank
    from customsflow.operators.rules import rule_condition
    df = spark.createDataFrame([("", None, "  25 47 3718 0039793 ", "x"), (None, "E", "12", "")],
                               "a string, b string, d string, e string")
    got = df.select(first_non_blank("a", "b").alias("f"), last_n("d").alias("l"), blank_to_null("a").alias("n"),
                    unless_blank("a", "e").alias("u"),
                    rule_condition(F.col("d"), "suffix", "0039793").alias("r")).collect()
    assert [tuple(r) for r in got] == [(None, "0039793", None, "x", True), ("E", "12", None, "", False)]


def test_to_wide_and_lineage(spark, tmp_path):
    long = spark.createDataFrame([("2026-01", "A", 3), ("2026-02", "B", 1)], "month string, branch string, n long")
    wide = T.to_wide(long, ["month"], "branch", "n", ["A", "B"], fill=0)
    assert sorted(tuple(r) for r in wide.collect()) == [("2026-01", 3, 0), ("2026-02", 0, 1)]
    long.write.parquet(str(tmp_path / "t"))
    lined = T.with_lineage(spark.read.parquet(str(tmp_path / "t")), "Hoja1")
    assert lined.columns[-2:] == ["source_file", "source_sheet"]
    assert all(r.source_file.endswith(".parquet") and r.source_sheet == "Hoja1" for r in lined.collect())


def test_statement_of_every_client_and_class(spark, tmp_path):
    from customsflow.plans.receivables import UNPLACED, read_statement_files, save_statements
    # Made-up clients whose names differ only in case, spaces or odd characters.
    clients = ["Acme", "ACME ", " acme", 'a "b", c\\', "two\nlines\r", "", None, "'x=1/%", "\\N", "\\\\N", "\\N\n"]
    rows = [(f"F{i}", "facturada", None if i % 3 else "2026-01-05", c, i, "IMPORT", "x") for i, c in enumerate(clients)]
    invoices = spark.createDataFrame(rows, "invoice_no string, status string, invoice_date string, client string, "
                                           "balance int, operation string, goods string").selectExpr(
        "* except (balance)", "cast(balance as decimal(18,2)) as balance", "'' as reference", "5 as credit_days")
    rules = spark.createDataFrame([("invoice_class", 1, "operation", "equals", "EXPORT", "GLOBAL")],
                                  "ruleset string, priority int, field string, match string, pattern string, label string")
    path = str(tmp_path / "statements")
    for _ in range(2):  # a rerun adds nothing
        statement, summary = save_statements(invoices, rules, path)
        assert spark_rows(read_statement_files(statement, path)) == spark_rows(statement)
        assert {r.client for r in statement.collect()} == set(clients)
        found = [(r.client, r["class"], r.statement_rows) for r in summary.collect()]
        assert sorted(found, key=str) == sorted(
            [(c, label, n) for c in clients for label, n in (("GLOBAL", 0), (UNPLACED, 1))], key=str)
    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    assert written.filter("path like '%statement_files%GLOBAL%' and length > 0").count() == 2 * len(clients)


def test_catalog_refresh(spark):
    from customsflow.plans.goods import catalog_changes, goods_lists
    tracked = spark.createDataFrame(
        [("Seguimiento", " tapa "), ("Otra", "TAPA"), ("Otra", "caja"), ("Otra", " "), ("Otra", None), ("Otra", "rule x")],
        "sheet string, goods string")
    old = spark.createDataFrame([("Caja", "PRODUCTIVO"), ("gone", "NO PRODUCTIVO"), ("tapa", "PRODUCTIVO")],
                                "description string, class string")
    rules = spark.createDataFrame([("goods_class", 1, "goods_final", "prefix", "RULE", "PRODUCTIVO")],
                                  "ruleset string, priority int, field string, match string, pattern string, label string")
    ships = spark.createDataFrame([("R1", "Caja "), ("R1", "Caja "), ("R2", "caja"), ("R3", "Rule X"), ("R4", "other")],
                                  "reference string, goods string").selectExpr(
        "*", "'1234567' as declaration", "'X' as branch")
    entry = spark.createDataFrame([], "reference string, declaration string, goods string")
    got = {tuple(r) for r in catalog_changes(goods_lists(tracked), old, ships, entry, rules).collect()}
    assert got == {("TAPA", "PRODUCTIVO", "PRODUCTIVO", "same", 0), ("CAJA", "NO PRODUCTIVO", "PRODUCTIVO", "changed", 3),
                   ("GONE", None, "NO PRODUCTIVO", "dropped", 0), ("RULE X", "NO PRODUCTIVO", None, "new", 0)}


def test_full_layout_has_the_rows_of_the_layout(spark, data_root):
    from customsflow.plans import layout
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        full = layout.customs_layout_full_from_tables(spark, folder)
        assert full.columns == layout.FULL_LAYOUT_COLUMNS
        assert spark_rows(full.select(*layout.LAYOUT_COLUMNS)) == spark_rows(
            layout.customs_layout_from_tables(spark, folder))
