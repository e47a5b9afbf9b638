"""Monthly shipment counts that stay current as rows are loaded, and how late rows change them.

The state of the counts is what each monthly load brought: the shipments of
every branch and entity, per payment month, as mergeable sets.  A run reads only
the rows of its own loads.  Since the sets of loads are merged when the counts
are read, loads may come in any order and more than once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from customsflow.functions.dates import month_range, month_text
from customsflow.functions.text import ref_key
from customsflow.operators.key_sets import key_sets, number_keys
from customsflow.operators.rules import first_label, load_rules
from customsflow.plans.lead_time import with_pay_date
from customsflow.session import run_dir
from customsflow.sources.sinks import read_results, save_results
from customsflow.sources.tables import read_table

KEYS, SETS = "keys", "sets"
#: Columns of the published tables; a run may have brought no rows, so they can't be told from the files.
SCHEMAS = {KEYS: "ref_key string, number long, run string",
           SETS: "dimension string, member string, month string, block long, bits binary, load_month string"}


def _published(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    schema = StructType.fromDDL(SCHEMAS[name])
    try:
        return read_results(spark, path, name, schema, by=schema.names[-1])
    except FileNotFoundError:
        return None


def _loaded_rows(shipments: DataFrame, rules: DataFrame, loads: list[str]) -> DataFrame:
    """Each branch and entity that a paid shipment row of these loads counts for."""
    # Whole months of the load time, so that the condition reaches the scan.
    in_loads = F.lit(False)
    for start, end in map(month_range, loads):
        after = end + dt.timedelta(days=1)
        in_loads = in_loads | F.expr(f"loaded_at >= TIMESTAMP_NTZ'{start}' AND loaded_at < TIMESTAMP_NTZ'{after}'")
    branch = F.trim("branch")
    members = F.array(F.when(branch != "", F.struct(F.lit("branch").alias("dimension"), branch.alias("member"))),
                      F.when(F.col("entity").isNotNull(), F.struct(F.lit("entity").alias("dimension"), F.col("entity").alias("member"))))
    return (with_pay_date(shipments.filter(in_loads)).filter(F.col("pay_date").isNotNull())
            .withColumn("entity", first_label(load_rules(rules, "entity")))
            .select(F.date_format("loaded_at", "yyyy-MM").alias("load_month"), month_text("pay_date").alias("month"),
                    ref_key("reference").alias("ref_key"), F.explode(F.array_compact(members)).alias("of"))
            .select("load_month", "month", "ref_key", "of.*"))


def load_months(shipments: DataFrame, rules: DataFrame, path: str, loads: list[str] | None = None) -> list[str]:
    """Brings the counts in ``path`` up to date with the given loads (yyyy-MM), by default with all new ones.

    A load that is given again replaces what it brought before.  Numbers of new
    references are published first: a run that stops after that is repeated
    without harm.
    """
    spark = shipments.sparkSession
    sets = _published(spark, path, SETS)
    if loads is None:
        done = set() if sets is None else {r[0] for r in sets.select("load_month").distinct().collect()}
        present = shipments.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct().collect()
        loads = sorted({r["m"] for r in present} - done)
    if not loads:
        return []
    rows = _loaded_rows(shipments, rules, loads)
    keys = _published(spark, path, KEYS)
    run = uuid.uuid4().hex
    new = number_keys(rows, "ref_key", [F.col("month"), F.col("member")], keys).withColumn("run", F.lit(run))
    save_results({KEYS: new}, path, by="run", parts=[run])
    numbered = rows.join(_published(spark, path, KEYS).select("ref_key", "number"), "ref_key")
    brought = key_sets(numbered, ["load_month", "dimension", "member", "month"])
    save_results({SETS: brought}, path, by="load_month", parts=loads)
    return loads


def restatements(spark: SparkSession, path: str) -> DataFrame:
    """How each load changed the counts: one row for each count that it raised.

    Columns: load_month, dimension (branch or entity), member, month, added,
    operations (the count after the load) and late (loaded after the month).
    A shipment counts in the earliest load that has it.
    """
    sets = _published(spark, path, SETS)
    if sets is None:
        raise FileNotFoundError(f"no loads are published in {path}")
    count = ["dimension", "member", "month"]
    earlier = Window.partitionBy(*count, "block").orderBy("load_month")
    so_far = F.bitmap_count(F.bitmap_or_agg("bits").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grown = sets.withColumn("so_far", so_far)
    added = (grown.withColumn("added", F.col("so_far") - F.lag("so_far", 1, 0).over(earlier))
             .groupBy("load_month", *count).agg(F.sum("added").alias("added")).filter(F.col("added") > 0))
    loads = Window.partitionBy(*count).orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select("load_month", *count, "added", F.sum("added").over(loads).alias("operations"),
                        (F.col("load_month") > F.col("month")).alias("late"))


def kpi_restatements_from_tables(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Loads what is new since the last run in ``work`` and returns the history of all counts."""
    path = work or run_dir(spark, "kpi-restatements")
    load_months(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "goods_rules"), path)
    return restatements(spark, path)
