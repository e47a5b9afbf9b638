"""Streaming jobs: late rows count, repeats change nothing, restarts resume."""

import datetime as dt

from pyspark.sql import functions as F

from customsflow.plans.snapshots import SNAPSHOT_COLUMNS, consolidate, dedup_key_choice
from customsflow.streaming.band_counts import read_band_counts, start_band_counts
from customsflow.streaming.snapshot_latest import read_snapshot_latest, start_snapshot_latest

SHIP = ("reference string, branch string, entry_date string, payment_date date, partner_payment_date date, "
        "loaded_at timestamp")
RULES = "ruleset string, priority int, field string, match string, pattern string, label string"


def test_band_counts_stream(spark, tmp_path):
    rules = spark.createDataFrame([("channel", 1, "branch", "equals", "PUERTO", "MAR")], RULES)
    land, ckpt, out = (str(tmp_path / x) for x in ("land", "ckpt", "out"))
    d = dt.date
    first = [("A1", "PUERTO", "02/03/2026", d(2026, 3, 3), None, dt.datetime(2026, 3, 4)),
             ("a/1", "PUERTO", "02/03/2026", d(2026, 3, 3), None, dt.datetime(2026, 3, 5)),
             ("B2", "OTRA", "2026-03-02", None, d(2026, 3, 2), dt.datetime(2026, 3, 6))]
    late = [("C3", "PUERTO", "01/01/2026", d(2026, 1, 2), None, dt.datetime(2026, 9, 1))]
    batch1 = spark.createDataFrame(first, SHIP)
    batch1.write.mode("append").parquet(land)
    start_band_counts(spark, land, batch1.schema, rules, ckpt, out).awaitTermination()
    spark.createDataFrame(late, SHIP).write.mode("append").parquet(land)
    batch1.write.mode("append").parquet(land)  # the same rows arrive again
    start_band_counts(spark, land, batch1.schema, rules, ckpt, out).awaitTermination()
    got = {(r.month, r.channel, r.band): r.shipments for r in read_band_counts(spark, out).collect()}
    assert got == {("2026-03", "MAR", "2-3"): 1, ("2026-01", "MAR", "2-3"): 1}


SNAP = ("file string, sheet string, file_rank int, row_no long, concat_key string, row_id string, "
        "full_declaration string, traffic_reference string, master_waybill string, transport_doc string, "
        "house_waybill string, eta string, status string, goods string, notes string")


def row(rank, row_no, key, status):
    return (f"f{rank}", "Seguimiento", rank, row_no, key, None, None, None, None, None, None, None, status, "g", None)


def test_snapshot_latest_stream_equals_batch(spark, tmp_path):
    rows = [row(1, 1, "a", "X"), row(1, 2, None, "keyless"), row(2, 3, " A", "Y"), row(2, 4, "b", "Z"),
            row(3, 5, "b", "W")]
    table = spark.createDataFrame(rows, SNAP)
    choice = spark.createDataFrame(dedup_key_choice(table).collect(),
                                   "sheet string, candidate_no int, key_columns array<string>")
    land, ckpt, out = (str(tmp_path / x) for x in ("land", "ckpt", "out"))
    for ranks in ([1], [2, 3], [3]):
        table.filter(F.col("file_rank").isin(*ranks)).write.mode("append").parquet(land)
        start_snapshot_latest(spark, land, table.schema, choice, ckpt, out).awaitTermination()
    got = sorted(r.row_no for r in read_snapshot_latest(spark, out, SNAPSHOT_COLUMNS).collect())
    assert got == sorted(r.row_no for r in consolidate(table).collect()) == [2, 3, 5]
