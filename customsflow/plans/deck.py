"""The tables of the operations deck, rolled up from one aggregate.

The lead-time report is aggregated once, to the shipments (as mergeable sets)
and the sums of days of each month and group.  Every table of the deck, for two
months or for any other period, is a roll-up of that small aggregate.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from customsflow.functions.dates import month_range, month_text
from customsflow.functions.text import is_amended
from customsflow.operators.key_sets import count_keys, key_sets, number_keys
from customsflow.plans import lead_time as LT
from customsflow.plans.kpis import ALL_BRANCHES, CLIENT_PARTY, delay_matrix, kpi_base
from customsflow.session import run_dir, work_dir
from customsflow.sources.sinks import save_results
from customsflow.sources.tables import read_table

log = logging.getLogger(__name__)

#: Key columns of each table of a two-month deck.
DECK_KEYS = {
    "operations_by_entity": ["month", "entity"],
    "operations_by_branch": ["month", "branch"],
    "operations_by_family": ["family"],
    "operations_by_port": ["port"],
    "on_time_rate": ["month", "branch"],
    "delay_reasons": ["branch", "month", "delay_reason_full", "party"],
    "delayed_breakdown": ["branch", "family", "goods_final"],
    "amendment_count": [],
    "average_days_by_entity": ["month", "entity"],
    "average_days_by_branch": ["month", "branch"],
}


def _groups() -> Column:
    """The groups that a report row belongs to, each with its labels."""
    branch = F.trim("branch")
    late = ~F.col("on_time") & F.col("branch").isNotNull()
    groups = {
        "all": (F.lit(True), []),
        "amended": (F.col("amended"), []),
        "entity": (F.col("entity").isNotNull(), ["entity"]),
        "branch": (branch.isNotNull(), [branch]),
        "family": (F.col("family").isNotNull(), ["family"]),
        "port": (F.lit(True), ["channel"]),
        "late": (late & F.col("delay_reason_full").isNotNull(), ["branch", "delay_reason_full"]),
    }
    own = [F.when(belongs, F.struct(F.lit(name).alias("kind"), F.array(*labels).cast("array<string>").alias("labels")))
           for name, (belongs, labels) in groups.items()]
    return F.explode(F.array_compact(F.array(*own)))


def monthly_sets(rows: DataFrame) -> DataFrame:
    """Shipments, row counts and sums of days per deck, month and group, from KPI base rows with their deck."""
    work_dir(rows.sparkSession)
    numbers = number_keys(rows, "ref_key", [F.col("month"), F.col("branch")]).checkpoint()
    each = (rows.join(numbers, "ref_key", "left")
            .select("deck", "month", "number", "on_time", "entry_to_crossing", "billing_days", _groups().alias("of"))
            .select("*", "of.*"))
    return key_sets(each, ["deck", "month", "kind", "labels"], {
        "rows": F.count("*"), "on_time_rows": F.count_if("on_time"),
        "crossing_days": F.sum("entry_to_crossing"), "crossing_rows": F.count("entry_to_crossing"),
        "billing_sum": F.sum("billing_days"), "billing_rows": F.count("billing_days")})


def deck_tables(sets: DataFrame, delayed: DataFrame, ports: list[str], decks: DataFrame) -> dict[str, DataFrame]:
    """Every table of each deck, from its monthly sets and its delayed rows; ``deck`` is their first column."""
    def of(kind: str, *names: str) -> DataFrame:
        labels = {name: F.get("labels", F.lit(i)) for i, name in enumerate(names)}
        return sets.filter(F.col("kind") == kind).withColumns(labels)

    def every_month(rows: DataFrame, name: str) -> DataFrame:
        """Shipments for each pair of a month and a member of the deck, 0 where there are none."""
        grid = rows.select("deck", "month").distinct().join(rows.select("deck", name).distinct(), "deck")
        return (grid.join(count_keys(rows, ["deck", "month", name], "operations"), ["deck", "month", name], "left")
                .select("deck", "month", name, F.coalesce("operations", F.lit(0)).alias("operations")))

    def averages(rows: DataFrame, name: str) -> DataFrame:
        def mean(total: str, n: str) -> Column:
            return F.bround(F.try_divide(F.sum(total).cast("double"), F.sum(n)), 0).cast("bigint")

        return rows.groupBy("deck", "month", name).agg(mean("crossing_days", "crossing_rows").alias("avg_entry_to_crossing"),
                                                       mean("billing_sum", "billing_rows").alias("avg_billing"))

    entity, branch = of("entity", "entity"), of("branch", "branch")
    named = branch.filter(F.col("branch") != "")
    families = count_keys(of("family", "family"), ["deck", "family"], "operations")
    ranking = Window.partitionBy("deck").orderBy(F.desc("operations"), "family")
    all_ports = decks.withColumn("port", F.explode(F.array(*map(F.lit, ports)).cast("array<string>")))
    shares = of("all").withColumn("branch", F.lit(ALL_BRANCHES)).unionByName(branch).groupBy("deck", "month", "branch").agg(
        F.sum("rows").alias("rows"), F.sum("on_time_rows").alias("on_time_rows"))
    amended = count_keys(of("amended"), ["deck"], "amended")
    distinct_delayed = delayed.select("deck", "branch", "family", "goods_final", "ref_key").distinct()
    return {
        "rows_per_month": of("all").groupBy("deck", "month").agg(F.sum("rows").alias("rows")).join(
            count_keys(of("all"), ["deck", "month"], "references"), ["deck", "month"]),
        "operations_by_entity": every_month(entity, "entity"),
        "operations_by_branch": every_month(named, "branch"),
        "operations_by_family": families.withColumn("rank", F.row_number().over(ranking)),
        "operations_by_port": all_ports.join(count_keys(of("port", "port"), ["deck", "port"], "operations"),
                                             ["deck", "port"], "left").fillna(0, ["operations"]),
        "on_time_rate": shares.withColumn("pct", F.lit(100.0) * F.col("on_time_rows") / F.col("rows")),
        "delay_reasons": count_keys(of("late", "branch", "delay_reason_full"), ["deck", "branch", "month", "delay_reason_full"],
                                    "delayed").select("deck", "branch", "month", "delay_reason_full",
                                                      F.lit(CLIENT_PARTY).alias("party"), "delayed"),
        "delayed_breakdown": distinct_delayed.groupBy("deck", "branch", "family", "goods_final").agg(
            F.count("*").alias("delayed"), F.sort_array(F.collect_list("ref_key")).alias("refs")),
        "amendment_count": decks.join(amended, "deck", "left").join(count_keys(of("all"), ["deck"], "references"), "deck", "left")
            .fillna(0, ["amended", "references"]),
        "average_days_by_entity": averages(entity, "entity"),
        "average_days_by_branch": averages(named, "branch"),
    }


def _tables_of(report: DataFrame, rules: DataFrame, deck: Column, decks: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables of all decks that a report with declaration codes holds, or of the given ones."""
    rows = kpi_base(report, rules).withColumns({"deck": deck, "amended": is_amended("declaration_code")})
    sets = monthly_sets(rows).checkpoint()
    ports = [r["label"] for r in rules.filter("ruleset = 'channel'").select("label").distinct().collect()]
    delayed = rows.filter(~F.col("on_time") & F.col("branch").isNotNull())
    return deck_tables(sets, delayed, ports, sets.select("deck").distinct() if decks is None else decks)


def kpi_pack(report: DataFrame, rules: DataFrame) -> dict[str, DataFrame]:
    """Every KPI table over the whole period of a report that has the declaration codes."""
    decks = report.sparkSession.range(1).select(F.lit("").alias("deck"))
    pack = {name: table.drop("deck") for name, table in _tables_of(report, rules, F.lit(""), decks).items()}
    return pack | {"delay_matrix": delay_matrix(pack["delay_reasons"])}


def _report(spark: SparkSession, tables_dir: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    tables = (read_table(spark, tables_dir, t) for t in ("shipments", "entry_goods", "goods_catalog", "goods_rules"))
    return LT.lead_time_report(*tables, start, end, extra=("declaration_code",))


def kpi_pack_from_tables(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                         output_dir: str | None = None) -> DataFrame:
    """Writes the lead-time report and every KPI table as one named set; returns each table's name and rows.

    The set is published in ``output_dir``, by default a new folder under the
    session's work folder.
    """
    out = output_dir or run_dir(spark, "kpi_pack")
    report = LT.persist_report(_report(spark, tables_dir, start, end), out)
    if report.isEmpty():
        log.warning("the lead-time report has no rows for the requested period")
    written = save_results(kpi_pack(report, read_table(spark, tables_dir, "goods_rules")), out)
    index = None
    for name, table in written.items():
        rows = table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
        index = rows if index is None else index.unionByName(rows)
    return index


def first_month_of(month: Column) -> Column:
    """First month (yyyy-MM) of the pair January-February, March-April, ... that a month belongs to."""
    number = F.substring(month, 6, 2).cast("int")
    return F.concat(F.substring(month, 1, 5), F.lpad((number - F.pmod(number - 1, F.lit(2))).cast("string"), 2, "0"))


def pair_bounds(first_month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a pair of months."""
    if not re.fullmatch(r"[0-9]{4}-(01|03|05|07|09|11)", first_month):
        raise ValueError(f"{first_month!r} is not the first month (yyyy-MM) of a pair such as January-February")
    start, end = month_range(first_month)
    return start, month_range((end + dt.timedelta(days=1)).isoformat())[1]


def two_month_deck(spark: SparkSession, tables_dir: str, first_month: str | None = None,
                   output_dir: str | None = None) -> DataFrame:
    """Writes the deck of a pair of months, or of every pair with paid shipments, and returns all its figures.

    A deck is a named set of tables; in ``output_dir`` it replaces an earlier
    deck of the same months and leaves the others.  The result has one row per
    deck (``first_month``), table, row and number: the values of the row's key
    columns as ``labels``, the number's column as ``measure``, and its value.
    """
    period = pair_bounds(first_month) if first_month else (None, None)
    out = output_dir or run_dir(spark, "two-month-deck")
    report = LT.persist_report(_report(spark, tables_dir, *period), f"{out}/report")
    if first_month and report.isEmpty():
        log.warning("no shipments were paid in the two months from %s", first_month)
    deck = first_month_of(month_text("pay_date"))
    tables = _tables_of(report, read_table(spark, tables_dir, "goods_rules"), deck)
    tables = {name: tables[name].withColumnRenamed("deck", "first_month") for name in DECK_KEYS}
    written = save_results(tables, out, by="first_month", parts=[first_month] if first_month else None)
    figures = None
    for name, keys in DECK_KEYS.items():
        measures = [c for c in written[name].columns if c not in ("first_month", "refs", *keys)]
        rows = written[name].select(
            "first_month", F.lit(name).alias("table"), F.array(*keys).cast("array<string>").alias("labels"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                for m in measures])).alias("figure")).select("first_month", "table", "labels", "figure.*")
        figures = rows if figures is None else figures.unionByName(rows)
    return figures
