"""KPI tables rolled up from shipment sets: against the single jobs, counting in memory, and loads in any order."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from customsflow.jobs import JOBS
from customsflow.operators.key_sets import count_keys, key_sets, number_keys
from customsflow.plans import deck, kpis, restatements
from customsflow.sources.sinks import read_results
from customsflow.sources.tables import read_table


def test_kpi_pack_tables_equal_the_single_jobs(spark, sf001, tmp_path):
    out = str(tmp_path / "pack")
    index = {r.table: r.rows for r in deck.kpi_pack_from_tables(spark, sf001, output_dir=out).collect()}
    assert len(index) == 12
    for name, rows in index.items():
        written = read_results(spark, out, name)
        single = JOBS[name](spark, sf001)
        assert written.dtypes == single.dtypes and rows == written.count()
        assert spark_rows(written) == spark_rows(single), name
    rows = read_results(spark, out, "rows_per_month").agg(F.sum("rows")).first()[0]
    assert read_results(spark, out, "lead_time_report").count() == rows


def test_sets_are_merged_not_added(spark):
    """Keys occur in several groups and runs, and in more numbers than a block holds."""
    rng = random.Random(4)
    rows = [(f"m{rng.randrange(4)}", rng.choice("ab"), f"key {rng.randrange(400)}") for _ in range(3000)] + [("m1", "a", None)]
    df = spark.createDataFrame(rows, "month string, member string, key string")
    many = spark.range(70_000).select(F.lit("m9").alias("month"), F.lit("b").alias("member"), F.col("id").cast("string").alias("key"))
    first = number_keys(df, "key", [F.col("month")]).checkpoint()
    numbers = first.union(number_keys(df.union(many), "key", [F.col("month")], first)).checkpoint()
    assert numbers.count() == numbers.select("number").distinct().count() == numbers.select("key").distinct().count()
    sets = key_sets(df.union(many).join(numbers, "key", "left"), ["month", "member"])
    for by in (["month", "member"], ["member"], ["month"]):
        wanted = df.union(many).groupBy(*by).agg(F.countDistinct("key").alias("n"))
        assert spark_rows(count_keys(sets, by, "n")) == spark_rows(wanted)


def test_a_deck_covers_its_two_months(spark, sf001, tmp_path, caplog):
    out = str(tmp_path / "decks")
    figures = deck.two_month_deck(spark, sf001, "2026-03", out)
    report = kpis._report(spark, sf001, dt.date(2026, 3, 1), dt.date(2026, 4, 30), with_goods=True)
    rules = read_table(spark, sf001, "goods_rules")
    for name, wanted in (("operations_by_family", kpis.operations_by_family(report)),
                         ("operations_by_entity", kpis.operations_by_entity(report, rules)),
                         ("delayed_breakdown", kpis.delayed_breakdown(report)), ("on_time_rate", kpis.on_time_rate(report))):
        written = read_results(spark, out, name, by="first_month")
        assert spark_rows(written.select(wanted.columns)) == spark_rows(wanted), name
    assert {r.first_month for r in figures.select("first_month").distinct().collect()} == {"2026-03"}
    assert figures.filter("table = 'amendment_count'").select("labels", "measure").distinct().count() == 2
    keys = ["first_month", "table", "labels", "measure"]
    assert figures.groupBy(*keys).count().filter("count > 1").isEmpty()
    assert deck.two_month_deck(spark, sf001, "1999-01", out).isEmpty() and "no shipments were paid" in caplog.text
    assert not read_results(spark, out, "on_time_rate", written.schema, by="first_month").isEmpty()
    with pytest.raises(ValueError):
        deck.two_month_deck(spark, sf001, "2026-02")


def test_first_months(spark):
    months = spark.createDataFrame([("2025-01",), ("2025-02",), ("2025-11",), ("2025-12",)], "m string")
    assert [r[0] for r in months.select(deck.first_month_of(F.col("m"))).collect()] == ["2025-01", "2025-01", "2025-11", "2025-11"]
    assert deck.pair_bounds("2025-11") == (dt.date(2025, 11, 1), dt.date(2025, 12, 31))
    assert deck.pair_bounds("2024-01") == (dt.date(2024, 1, 1), dt.date(2024, 2, 29))


def test_loads_in_any_order_give_one_history(spark, sf001, tmp_path):
    shipments, rules = read_table(spark, sf001, "shipments"), read_table(spark, sf001, "goods_rules")
    whole = restatements.kpi_restatements_from_tables(spark, sf001, str(tmp_path / "whole"))
    wanted = spark_rows(whole)
    loads = sorted({r[0] for r in shipments.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect()})
    path = str(tmp_path / "parts")
    late, early = loads[len(loads) // 2:], loads[:len(loads) // 2]
    assert restatements.load_months(shipments, rules, path, late) == late
    assert restatements.load_months(shipments, rules, path) == early
    assert restatements.load_months(shipments, rules, path) == []
    restatements.load_months(shipments, rules, path, loads[3:5])
    assert spark_rows(restatements.restatements(spark, path)) == wanted

    # Every reference counts once, in its earliest load; the last counts are those of the single job.
    first = {}
    for r in restatements._loaded_rows(shipments, rules, loads).distinct().collect():
        key = r["dimension"], r["member"], r["month"], r["ref_key"]
        first[key] = min(first.get(key, "9"), r["load_month"])
    added = defaultdict(int)
    for (*count, _), load in first.items():
        added[(load, *count)] += 1
    assert {tuple(r)[:4]: r["added"] for r in whole.collect()} == added
    latest = whole.filter("dimension = 'branch'").groupBy("month", F.col("member").alias("branch")).agg(F.max("operations").alias("operations"))
    assert spark_rows(latest) == spark_rows(JOBS["operations_by_branch"](spark, sf001).filter("operations > 0"))
