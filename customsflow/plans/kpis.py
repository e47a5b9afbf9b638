"""KPI tables behind the two-month operations deck.

Every KPI reads the lead-time report (one row per shipment row paid in the
period).  ``month`` is the payment month and shipments are counted as
distinct reference keys (trimmed, upper-cased, without '/').
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from customsflow.functions.dates import month_text
from customsflow.functions.sqltext import expr, literal, quote
from customsflow.functions.text import is_amended, ref_key
from customsflow.operators.rules import first_label, load_rules
from customsflow.plans import lead_time as LT
from customsflow.session import work_dir
from customsflow.sources.sinks import read_results
from customsflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Entry-to-crossing targets in business days: air channels 3, every other 5.
FAST_CHANNELS = ("AÉREO CAPITAL", "AÉREO NORTE")
FAST_TARGET = 3
DEFAULT_TARGET = 5
ALL_BRANCHES = "TODAS"
CLIENT_PARTY = "CLIENTE"
# KPI runs cover every payment month unless a period is given.
KPI_START = None
KPI_END = None


def on_time(channel="channel", days="entry_to_crossing") -> Column:
    """Target mode: entry-to-crossing within the channel's target; NULL is late."""
    fast = ", ".join(literal(c) for c in FAST_CHANNELS)
    return expr(f"coalesce({quote(days)} <= CASE WHEN {quote(channel)} IN ({fast}) THEN {FAST_TARGET} "
                f"ELSE {DEFAULT_TARGET} END, false)")


def sla_status(df: DataFrame, mode: str = "target", targets: dict[str, int] | None = None) -> DataFrame:
    """Adds ``on_time`` in one of two explicit modes.

    ``target``: entry-to-crossing days within the channel's target (``targets``
    maps channel to days; others get the default target).  ``flag``: the
    delivery completeness flag is 1.  The mode's input column must exist.
    """
    if mode == "flag":
        if "completeness" not in df.columns:
            raise ValueError("flag mode needs a completeness column")
        return df.withColumn("on_time", F.coalesce(F.col("completeness") == 1, F.lit(False)))
    if mode != "target":
        raise ValueError(f"unknown service-level mode {mode!r}")
    for c in ("channel", "entry_to_crossing"):
        if c not in df.columns:
            raise ValueError(f"target mode needs a {c} column")
    if not targets:
        return df.withColumn("on_time", on_time())
    cases = " ".join(f"WHEN {quote('channel')} = {literal(ch)} THEN {int(days)}" for ch, days in targets.items())
    return df.withColumn("on_time", expr(f"coalesce({quote('entry_to_crossing')} <= CASE {cases} "
                                         f"ELSE {DEFAULT_TARGET} END, false)"))


def kpi_base(report: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Report rows with month, reference key, on-time flag (and legal entity)."""
    cols = {"month": month_text("pay_date"), "ref_key": ref_key("reference"), "on_time": on_time()}
    if rules is not None:
        cols["entity"] = first_label(load_rules(rules, "entity"))
    return report.withColumns(cols)


def _computed_once(df: DataFrame) -> DataFrame:
    """A small aggregate kept in the shared checkpoint folder, so that a grid
    built from it doesn't compute the report again."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def _dense_counts(base: DataFrame, dim: str) -> DataFrame:
    """Distinct references per (month, dim) for every month-dim pair present."""
    counts = _computed_once(base.groupBy("month", dim).agg(F.countDistinct("ref_key").alias("operations")))
    # One value per calendar month.
    months = sorted(r["month"] for r in counts.select("month").distinct().collect())
    grid = (counts.select(dim).distinct()
            .withColumn("month", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<string>"))))
    return (grid.join(counts, ["month", dim], "left")
            .select("month", dim, F.coalesce("operations", F.lit(0)).cast("bigint").alias("operations")))


def operations_by_entity(report: DataFrame, rules: DataFrame) -> DataFrame:
    base = kpi_base(report, rules).filter(F.col("entity").isNotNull())
    return _dense_counts(base, "entity")


def operations_by_branch(report: DataFrame) -> DataFrame:
    b = F.trim(F.col("branch"))
    base = kpi_base(report).withColumn("branch", b).filter(F.col("branch").isNotNull() & (F.col("branch") != ""))
    return _dense_counts(base, "branch")


def operations_by_family(report: DataFrame) -> DataFrame:
    counts = (kpi_base(report).filter(F.col("family").isNotNull())
              .groupBy("family").agg(F.countDistinct("ref_key").alias("operations")))
    # One row per family: the ranking window sees a small table.
    return counts.withColumn("rank", F.row_number().over(
        _global_order(F.col("operations").desc(), F.col("family").asc())).cast("int"))


def _global_order(*order):
    return Window.orderBy(*order)


def operations_by_port(report: DataFrame, rules: DataFrame) -> DataFrame:
    ports = (rules.filter(F.col("ruleset") == "channel").select(F.col("label").alias("port")).distinct())
    counts = (kpi_base(report).groupBy(F.col("channel").alias("port"))
              .agg(F.countDistinct("ref_key").alias("operations")))
    return (ports.join(counts, "port", "left")
            .select("port", F.coalesce("operations", F.lit(0)).cast("bigint").alias("operations")))


def delay_reasons(report: DataFrame) -> DataFrame:
    return (kpi_base(report)
            .filter(~F.col("on_time") & F.col("branch").isNotNull() & F.col("delay_reason_full").isNotNull())
            .withColumn("party", F.lit(CLIENT_PARTY))
            .groupBy("branch", "month", "delay_reason_full", "party")
            .agg(F.countDistinct("ref_key").alias("delayed")))


def delay_matrix(reasons: DataFrame) -> DataFrame:
    """Branch-and-reason rows crossed with every (month, party) cell present."""
    reasons = _computed_once(reasons)
    cells = reasons.select("month", "party").distinct().collect()
    cell_array = F.array(*[F.struct(F.lit(c["month"]).alias("month"), F.lit(c["party"]).alias("party"))
                           for c in cells]) if cells else F.array().cast("array<struct<month:string,party:string>>")
    sums = reasons.groupBy("branch", "delay_reason_full", "month", "party").agg(F.sum("delayed").alias("delayed"))
    grid = (reasons.select("branch", "delay_reason_full").distinct()
            .select("branch", "delay_reason_full", F.explode(cell_array).alias("cell"))
            .select("branch", "delay_reason_full", "cell.month", "cell.party"))
    totals = reasons.groupBy("branch", "delay_reason_full").agg(F.sum("delayed").alias("row_total"))
    return (grid.join(sums, ["branch", "delay_reason_full", "month", "party"], "left")
            .join(totals, ["branch", "delay_reason_full"], "left")
            .select("branch", "delay_reason_full", "month", "party",
                    F.coalesce("delayed", F.lit(0)).cast("bigint").alias("delayed"),
                    F.coalesce("row_total", F.lit(0)).cast("bigint").alias("row_total")))


def amendment_count(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame, rules: DataFrame,
                    start=KPI_START, end=KPI_END) -> DataFrame:
    """Distinct references with an amended declaration among the report's rows."""
    rows = LT.with_pay_date(shipments.select("reference", "branch", "payment_date", "partner_payment_date",
                                             "declaration_code"))
    cond = F.col("pay_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("pay_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("pay_date") <= F.lit(end))
    rk = ref_key("reference")
    return (rows.filter(cond)
            .agg(F.countDistinct(F.when(is_amended("declaration_code"), rk)).alias("amended"),
                 F.countDistinct(rk).alias("references")))


def _averages(base: DataFrame, dim: str) -> DataFrame:
    return (base.groupBy("month", dim)
            .agg(F.bround(F.avg("entry_to_crossing"), 0).cast("bigint").alias("avg_entry_to_crossing"),
                 F.bround(F.avg("billing_days"), 0).cast("bigint").alias("avg_billing")))


def average_days_by_entity(report: DataFrame, rules: DataFrame) -> DataFrame:
    return _averages(kpi_base(report, rules).filter(F.col("entity").isNotNull()), "entity")


def average_days_by_branch(report: DataFrame) -> DataFrame:
    base = kpi_base(report).withColumn("branch", F.trim("branch"))
    return _averages(base.filter(F.col("branch").isNotNull() & (F.col("branch") != "")), "branch")


def rows_per_month(report: DataFrame, warn: bool = True) -> DataFrame:
    out = (kpi_base(report).groupBy("month")
           .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ref_key").alias("references")))
    if warn and report.isEmpty():
        log.warning("the lead-time report has no rows for the requested period")
    return out


def on_time_rate(report: DataFrame) -> DataFrame:
    """On-time share per month overall (branch 'TODAS') and per trimmed branch."""
    base = kpi_base(report).withColumn("branch", F.trim("branch"))
    agg = [F.count(F.lit(1)).alias("rows"), F.sum(F.col("on_time").cast("long")).alias("on_time_rows")]
    overall = base.groupBy("month").agg(*agg).withColumn("branch", F.lit(ALL_BRANCHES))
    per_branch = base.filter(F.col("branch").isNotNull()).groupBy("month", "branch").agg(*agg)
    return (overall.unionByName(per_branch)
            .select("month", "branch", "rows", F.col("on_time_rows").cast("bigint").alias("on_time_rows"),
                    (F.lit(100.0) * F.col("on_time_rows") / F.col("rows")).alias("pct")))


def delayed_breakdown(report: DataFrame) -> DataFrame:
    """Per branch, family and goods: delayed references and their sorted list.

    References are de-duplicated per group before they are listed, so a
    group's list holds each reference once.
    """
    delayed = (kpi_base(report).filter(~F.col("on_time") & F.col("branch").isNotNull())
               .select("branch", "family", "goods_final", "ref_key").distinct())
    return (delayed.groupBy("branch", "family", "goods_final")
            .agg(F.count(F.lit(1)).alias("delayed"), F.sort_array(F.collect_list("ref_key")).alias("refs")))


def client_lead_time_scorecard(report: DataFrame) -> DataFrame:
    base = kpi_base(report).withColumn("client_key", F.upper(F.trim("client")))
    fast = F.col("payment_band").isin("0-1", "2-3")
    return (base.groupBy("client_key", "month")
            .agg(F.countDistinct("ref_key").alias("shipments"),
                 F.count(F.lit(1)).alias("rows"),
                 F.avg("entry_to_payment").alias("avg_entry_to_payment"),
                 (F.lit(100.0) * F.sum(F.col("on_time").cast("long")) / F.count(F.lit(1))).alias("on_time_pct"),
                 (F.lit(100.0) * F.sum(fast.cast("long")) / F.count(F.lit(1))).alias("fast_pct")))


def lead_time_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90 of entry-to-crossing per month and channel.

    The sketch's rank error is at most ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("entry_to_crossing", [0.5, 0.9], accuracy)
    return (kpi_base(report).groupBy("month", "channel")
            .agg(F.count("entry_to_crossing").alias("n"), q.alias("_q"))
            .select("month", "channel", "n",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")))


def approx_monthly_references(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row counts and HyperLogLog++ distinct reference estimates per month and channel."""
    return (kpi_base(report).groupBy("month", "channel")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("ref_key", rsd).alias("approx_refs")))


# Lead-time stages of the report, in process order.
STAGES = ["entry_to_payment", "entry_to_crossing", "crossing_to_delivery", "entry_to_invoice", "billing_days"]


def stage_lead_times(report: DataFrame) -> DataFrame:
    """Per payment month, trimmed branch and stage: how many rows carry the
    stage's duration, their mean and their maximum (NULL durations skipped)."""
    base = kpi_base(report).withColumn("branch", F.trim("branch")).filter(F.col("branch").isNotNull())
    stages = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("days")) for s in STAGES]))
    return (base.select("month", "branch", stages.alias("_s"))
            .groupBy("month", "branch", F.col("_s.stage").alias("stage"))
            .agg(F.count("_s.days").alias("rows"), F.avg("_s.days").alias("avg_days"),
                 F.max("_s.days").alias("max_days")))


# ---- entry points over a folder of tables --------------------------------

def _report(spark: SparkSession, tables_dir: str, start=KPI_START, end=KPI_END,
            report_table: str | None = None, with_goods: bool = False) -> DataFrame:
    """The KPI base: a persisted report table when given, else the report computed now,
    with its goods only where a job groups by them."""
    if report_table:
        report = read_results(spark, report_table, LT.REPORT_TABLE)
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("pay_date") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("pay_date") <= F.lit(end))
        return report.filter(cond)
    tables = (read_table(spark, tables_dir, t) for t in ("shipments", "entry_goods", "goods_catalog", "goods_rules"))
    return LT.lead_time_report(*tables, start, end, with_goods)


def persist_lead_time_report(spark: SparkSession, tables_dir: str, path: str, start=KPI_START,
                             end=KPI_END) -> DataFrame:
    """Compute the report once and write it where the KPI jobs can read it (``report_table``)."""
    return LT.persist_report(_report(spark, tables_dir, start, end, with_goods=True), path)


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "goods_rules")


def operations_by_entity_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return operations_by_entity(_report(spark, tables_dir, start, end, report_table), _rules(spark, tables_dir))


def operations_by_branch_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return operations_by_branch(_report(spark, tables_dir, start, end, report_table))


def operations_by_family_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return operations_by_family(_report(spark, tables_dir, start, end, report_table, with_goods=True))


def operations_by_port_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return operations_by_port(_report(spark, tables_dir, start, end, report_table), _rules(spark, tables_dir))


def delay_reasons_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return delay_reasons(_report(spark, tables_dir, start, end, report_table))


def delay_matrix_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END):
    return delay_matrix(delay_reasons(_report(spark, tables_dir, start, end)))


def amendment_count_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END):
    return amendment_count(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "entry_goods"),
                           read_table(spark, tables_dir, "goods_catalog"), _rules(spark, tables_dir), start, end)


def average_days_by_entity_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return average_days_by_entity(_report(spark, tables_dir, start, end, report_table), _rules(spark, tables_dir))


def average_days_by_branch_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return average_days_by_branch(_report(spark, tables_dir, start, end, report_table))


def rows_per_month_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return rows_per_month(_report(spark, tables_dir, start, end, report_table))


def on_time_rate_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return on_time_rate(_report(spark, tables_dir, start, end, report_table))


def delayed_breakdown_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return delayed_breakdown(_report(spark, tables_dir, start, end, report_table, with_goods=True))


def client_lead_time_scorecard_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return client_lead_time_scorecard(_report(spark, tables_dir, start, end, report_table))


def lead_time_quantiles_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return lead_time_quantiles(_report(spark, tables_dir, start, end, report_table))


def approx_monthly_references_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return approx_monthly_references(_report(spark, tables_dir, start, end, report_table))


def stage_lead_times_from_tables(spark, tables_dir, start=KPI_START, end=KPI_END, report_table=None):
    return stage_lead_times(_report(spark, tables_dir, start, end, report_table))
