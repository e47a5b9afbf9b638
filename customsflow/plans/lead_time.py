"""Lead-time jobs: band counts, the lead-time report, the correspondent
report, delivery status and the client scope selection.

Lead times are Monday-Friday business days (no holiday calendar) between
the milestone dates operators type into the shipment view.
"""

from __future__ import annotations

import bisect
import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.functions import dates as D
from customsflow.functions.sqltext import sql_of
from customsflow.functions.text import expand_other, ref_key
from customsflow.operators import lookup
from customsflow.operators.rules import first_label, load_rules
from customsflow.session import run_dir
from customsflow.sources.sinks import save_results
from customsflow.sources.tables import read_table, require_columns

log = logging.getLogger(__name__)

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 12, 31)

REPORT_REQUIRED = ["reference", "declaration", "branch", "client", "goods", "entry_date", "payment_date",
                   "partner_payment_date", "crossing_date", "delivery_date", "billing_receipt_date",
                   "stamp_date", "delay_reason", "delay_detail"]

REPORT_COLUMNS = ["reference", "declaration", "branch", "channel", "client", "pay_date", "goods_final",
                  "goods_class", "family", "delay_reason_full", "entry_to_payment", "payment_band",
                  "entry_to_crossing", "crossing_to_delivery", "entry_to_invoice", "billing_days"]


def channel_expr(rules: DataFrame) -> Column:
    """Channel label: first channel rule matching its field, else the partner channel."""
    return F.coalesce(first_label(load_rules(rules, "channel")), F.lit("CORRESPONSALIAS"))


def with_pay_date(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("pay_date", D.effective_payment_date())


def lead_time_band_counts(shipments: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct shipments per payment month, channel and entry-to-payment band."""
    rows = (with_pay_date(shipments.select("reference", "branch", "entry_date", "payment_date",
                                           "partner_payment_date"))
            .filter(F.col("pay_date").isNotNull()))
    bd = D.business_days(D.parse_date("entry_date"), "pay_date")
    return (rows.select(D.month_text("pay_date").alias("month"),
                        channel_expr(rules).alias("channel"),
                        D.lead_time_band(bd).alias("band"),
                        ref_key("reference").alias("ref_key"))
            .groupBy("month", "channel", "band")
            .agg(F.countDistinct("ref_key").alias("shipments")))


def paid_rows(shipments: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Shipment rows paid in [start, end], with their ``pay_date``."""
    # The effective date is one of two columns.  Tested on both, the period reaches the scan.
    cond = "pay_date IS NOT NULL"
    for sign, day in ((">=", start), ("<=", end)):
        if day is not None:
            limit = f"{sign} DATE'{day.isoformat()}'"
            cond += f" AND pay_date {limit} AND (payment_date {limit} OR partner_payment_date {limit})"
    return with_pay_date(shipments).filter(cond)


def report_rows(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame, rules: DataFrame,
                start: dt.date | None, end: dt.date | None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Shipment rows paid in [start, end] with ``pay_date``, resolved goods, class and family
    (plus the ``extra`` shipment columns)."""
    require_columns(shipments, [*REPORT_REQUIRED, *extra], "shipments")
    resolved = lookup.resolve_goods(paid_rows(shipments.select(*REPORT_REQUIRED, *extra), start, end), entry_goods)
    return lookup.classify_goods(resolved, "goods_final", load_rules(rules, "goods_class"), catalog,
                                 load_rules(rules, "goods_family"))


def lead_time_report(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame, rules: DataFrame,
                     start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END,
                     with_goods: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per shipment row paid in [start, end], repeats included.

    Adds the channel, the resolved goods with class and family, the full
    delay reason and the business-day lead times:
    entry to payment (and its band), entry to crossing (minus one, never
    below 0), crossing to delivery (calendar days), entry to invoice stamp
    (0 without an entry date) and billing days (receipt to stamp).  Without
    goods, their columns and the joins behind them are left out.  ``extra``
    shipment columns follow as they are.
    """
    goods = ["goods_final", "goods_class", "family"] if with_goods else []
    classified = (report_rows(shipments, entry_goods, catalog, rules, start, end, extra) if with_goods
                  else paid_rows(shipments.select(*REPORT_REQUIRED, *extra), start, end))
    entry = D.parse_date("entry_date")
    crossing = D.parse_date("crossing_date")
    delivery = D.parse_date("delivery_date")
    stamp = D.parse_date("stamp_date")
    receipt = D.parse_date("billing_receipt_date")
    e2p = D.business_days(entry, "pay_date")
    return classified.select(
        "reference", "declaration", "branch",
        channel_expr(rules).alias("channel"),
        "client", "pay_date", *goods,
        expand_other().alias("delay_reason_full"),
        e2p.alias("entry_to_payment"),
        D.lead_time_band(e2p).alias("payment_band"),
        D.elapsed_business_days(entry, crossing).alias("entry_to_crossing"),
        D.calendar_days(crossing, delivery).alias("crossing_to_delivery"),
        F.expr(f"CASE WHEN {sql_of(entry)} IS NULL THEN 0 ELSE {sql_of(D.business_days(entry, stamp))} END")
        .alias("entry_to_invoice"),
        D.business_days(receipt, stamp).alias("billing_days"),
        *extra,
    )


def holiday_business_days(shipments: DataFrame, holidays: DataFrame, start: dt.date | None = DEFAULT_START,
                          end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Lead times of the paid shipment rows in days on which the customs offices work.

    As in the lead-time report, but a weekday in ``holidays`` counts no more
    than a weekend.  The calendar, one number for each day that it spans, becomes
    part of the expressions.
    """
    weekday = F.dayofweek("day").between(2, 6)
    closed = sorted(r[0] for r in holidays.filter(weekday).select(F.unix_date("day")).distinct().collect())
    # One entry for each day from the first holiday to the day after the last: the holidays before it.
    # Two look-ups then give those of a lead time, however long the calendar is.
    first, last = (closed[0], closed[-1] + 1) if closed else (0, 0)
    counts = ",".join(str(bisect.bisect_left(closed, day)) for day in range(first, last + 1))
    before = F.split(F.lit(counts), ",").cast("array<int>")

    def closed_before(day: Column) -> Column:
        return F.get(before, F.greatest(F.least(day, F.lit(last)), F.lit(first)) - first)

    def working_days(first: str, last: str) -> Column:
        between = closed_before(F.unix_date(last) + 1) - closed_before(F.unix_date(first))
        return F.when(F.col(first).isNotNull() & F.col(last).isNotNull(),
                      D.business_days(first, last) - between).cast("int")

    dates = {"_entry": "entry_date", "_crossing": "crossing_date", "_stamp": "stamp_date",
             "_receipt": "billing_receipt_date"}
    rows = paid_rows(shipments, start, end).withColumns({name: D.parse_date(c) for name, c in dates.items()})
    crossing = working_days("_entry", "_crossing")
    return (rows.withColumn("entry_to_payment", working_days("_entry", "pay_date"))
            .select("reference", "declaration", "branch", "client", "pay_date", "entry_to_payment",
                    D.lead_time_band(F.col("entry_to_payment")).alias("payment_band"),
                    F.when(crossing.isNotNull(), F.greatest(crossing - 1, F.lit(0))).alias("entry_to_crossing"),
                    F.when(F.col("_entry").isNull(), 0).otherwise(working_days("_entry", "_stamp"))
                    .alias("entry_to_invoice"),
                    working_days("_receipt", "_stamp").alias("billing_days")))


def holiday_business_days_from_tables(spark: SparkSession, tables_dir: str, start: dt.date | None = DEFAULT_START,
                                      end: dt.date | None = DEFAULT_END) -> DataFrame:
    return holiday_business_days(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "holidays"),
                                 start, end)


def open_shipments(shipments: DataFrame, rules: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Shipments begun but not invoiced on a day, the last stage each has reached and its working days there."""
    rows = with_pay_date(shipments.distinct()).withColumns(
        {f"_{stage}": D.parse_date(f"{stage}_date") for stage in ("entry", "crossing", "delivery", "stamp")})

    def reached(day: str) -> Column:
        return F.coalesce(F.col(day) <= F.lit(as_of), F.lit(False))

    stages = [("delivery", "_delivery"), ("crossing", "_crossing"), ("payment", "pay_date"), ("entry", "_entry")]
    last = F.coalesce(*[F.when(reached(day), F.struct(F.lit(stage).alias("stage"), F.col(day).alias("stage_date")))
                        for stage, day in stages])
    waiting = rows.filter(reached("_entry") & ~reached("_stamp")).withColumn("_last", last)
    waiting = waiting.withColumns({"stage": F.col("_last.stage"), "stage_date": F.col("_last.stage_date"),
                                   "_as_of": F.lit(as_of)})
    return waiting.select(
        "reference", "declaration", "branch", channel_expr(rules).alias("channel"), "client", "stage", "stage_date",
        D.elapsed_business_days("stage_date", "_as_of").alias("waiting_days"), expand_other().alias("delay_reason_full"))


def open_shipments_from_tables(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    return open_shipments(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "goods_rules"), as_of)


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def lead_time_detail(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame, rules: DataFrame,
                     start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Every lead-time metric of the full operations report, with band labels.

    Business days (Monday-Friday) or calendar days per metric:

    - entry to payment: business days; band of the value;
    - entry to crossing: business days minus one, never below 0; band of the
      unclamped value (negative is no data);
    - entry to delivery: calendar days from entry (crossing for partner
      branches) to delivery, 0 when delivery is blank; band of the business days;
    - entry to invoice: business days to the stamp date, 0 without entry; band of the value;
    - payment to crossing: business days from the declaration payment, 0 when
      it is blank; band of the value;
    - entry to payment in calendar days (no band);
    - crossing to delivery: calendar days; band of the value;
    - delivery to billing receipt: calendar days (no band);
    - delivery to invoice: business days to the invoice date (the delivery
      itself for partner branches); band of the calendar days to the invoice date;
    - billing time: business days from billing receipt to stamp (no band).
    """
    rows = report_rows(shipments, entry_goods, catalog, rules, start, end,
                       extra=("declaration_payment_date", "invoice_date"))
    dates = {name: D.parse_date(col) for name, col in (
        ("_entry", "entry_date"), ("_crossing", "crossing_date"), ("_delivery", "delivery_date"),
        ("_stamp", "stamp_date"), ("_receipt", "billing_receipt_date"), ("_decl_pay", "declaration_payment_date"),
        ("_invoice", "invoice_date"))}
    rows = rows.withColumns(dates).withColumn("_partner", D.is_partner_branch("branch"))
    bd, cal, band = D.business_days, D.calendar_days, D.lead_time_band
    e2c_raw = F.expr(f"{sql_of(bd('_entry', '_crossing'))} - 1")
    metrics = {
        "entry_to_payment": bd("_entry", "pay_date"),
        "entry_to_crossing": D.elapsed_business_days("_entry", "_crossing"),
        "entry_to_delivery": F.expr(f"CASE WHEN {_blank('delivery_date')} THEN 0 ELSE "
                                    f"datediff(_delivery, CASE WHEN _partner THEN _crossing ELSE _entry END) END"),
        "entry_to_invoice": F.expr(f"CASE WHEN _entry IS NULL THEN 0 ELSE {sql_of(bd('_entry', '_stamp'))} END"),
        "payment_to_crossing": F.expr(f"CASE WHEN {_blank('declaration_payment_date')} THEN 0 "
                                      f"ELSE {sql_of(bd('_decl_pay', '_crossing'))} END"),
        "entry_to_payment_days": cal("_entry", "pay_date"),
        "crossing_to_delivery": cal("_crossing", "_delivery"),
        "delivery_to_billing_receipt": cal("_delivery", "_receipt"),
        "delivery_to_invoice": F.expr("CASE WHEN _partner THEN " + sql_of(bd("_delivery", "_delivery"))
                                      + " ELSE " + sql_of(bd("_delivery", "_invoice")) + " END"),
        "billing_time": bd("_receipt", "_stamp"),
    }
    out = rows.withColumns(metrics)
    labels = {
        "entry_to_payment_band": band("entry_to_payment"),
        "entry_to_crossing_band": band(e2c_raw),
        "entry_to_delivery_band": band(F.expr(
            "CASE WHEN _partner THEN " + sql_of(bd("_crossing", "_delivery")) + " ELSE "
            + sql_of(bd("_entry", "_delivery")) + " END")),
        "entry_to_invoice_band": band("entry_to_invoice"),
        "payment_to_crossing_band": band("payment_to_crossing"),
        "crossing_to_delivery_band": band("crossing_to_delivery"),
        "delivery_to_invoice_band": band(cal("_delivery", "_invoice")),
    }
    out = out.withColumns(labels)
    return out.select("reference", "declaration", "branch", channel_expr(rules).alias("channel"), "client",
                      "pay_date", "goods_final", "goods_class", "family", expand_other().alias("delay_reason_full"),
                      *DETAIL_METRICS)


REPORT_TABLE = "lead_time_report"
DETAIL_METRICS = ["entry_to_payment", "entry_to_payment_band", "entry_to_crossing", "entry_to_crossing_band",
                  "entry_to_delivery", "entry_to_delivery_band", "entry_to_invoice", "entry_to_invoice_band",
                  "payment_to_crossing", "payment_to_crossing_band", "entry_to_payment_days",
                  "crossing_to_delivery", "crossing_to_delivery_band", "delivery_to_billing_receipt",
                  "delivery_to_invoice", "delivery_to_invoice_band", "billing_time"]


def correspondent_report(shipments: DataFrame, entry_goods: DataFrame, catalog: DataFrame, rules: DataFrame,
                         start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Lead-time report of partner branches with milestone dates as dd/MM/yyyy text."""
    partner = shipments.filter(D.is_partner_branch("branch"))
    classified = report_rows(partner, entry_goods, catalog, rules, start, end)
    return classified.select(
        "reference", "declaration", channel_expr(rules).alias("channel"), "client",
        "goods_final", "goods_class", "family", expand_other().alias("delay_reason_full"),
        F.month("pay_date").alias("month"),
        D.format_dmy("pay_date").alias("payment_text"),
        D.format_dmy(D.parse_date("entry_date")).alias("entry_text"),
        D.format_dmy(D.parse_date("crossing_date")).alias("crossing_text"),
        D.format_dmy(D.parse_date("delivery_date")).alias("delivery_text"),
    )


def delivery_status(shipments: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Delivery completeness flag and payment day relative to ``as_of`` per shipment row."""
    return shipments.select(
        "reference", "branch", "delivery_date", "invoice_date",
        D.completeness_flag("delivery_date", "invoice_date").alias("completeness"),
        D.relative_day(D.effective_payment_date(), as_of).alias("relative_day"),
    )


DEFAULT_SCOPE_PAIRS = (("ORIONTEC", "GENERICOS"), ("ORIONTEC", "CONSUMO"))


def scope_condition(names=(), pairs=DEFAULT_SCOPE_PAIRS, client="client", unit="business_unit") -> Column:
    """Client in a list of names, or client containing a part while the
    business unit starts with a prefix (trimmed, upper-cased)."""
    c = F.upper(F.trim(F.col(client)))
    u = F.upper(F.trim(F.col(unit)))
    cond = F.lit(False)
    if names:
        cond = cond | c.isin(*[n.upper() for n in names])
    for part, prefix in pairs:
        cond = cond | (c.contains(part.upper()) & u.startswith(prefix.upper()))
    return F.coalesce(cond, F.lit(False))


def client_scope_filter(shipments: DataFrame, names=(), pairs=DEFAULT_SCOPE_PAIRS,
                        start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Shipment rows of a client scope paid in [start, end]."""
    pay = D.effective_payment_date()
    return (shipments
            .filter(scope_condition(names, pairs) & pay.between(F.lit(start), F.lit(end)))
            .select("reference", "declaration", "branch", "client", "business_unit", pay.alias("pay_date")))


def persist_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report once as a table and return a frame over the written copy.

    Later jobs read the table instead of recomputing the report, and the
    written copy cuts the lineage so a lost executor does not replay it.
    """
    return save_results({REPORT_TABLE: report}, path)[REPORT_TABLE]


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def lead_time_band_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_time_band_counts(*_read(spark, tables_dir, "shipments", "goods_rules"))


def lead_time_report_from_tables(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                                 end=DEFAULT_END, output_dir: str | None = None) -> DataFrame:
    """Writes the report as the table that KPI jobs can read (their ``report_table``) and returns it."""
    report = lead_time_report(*_read(spark, tables_dir, "shipments", "entry_goods", "goods_catalog",
                                     "goods_rules"), start=start, end=end)
    return persist_report(report, output_dir or run_dir(spark, "lead-time-report"))


def correspondent_report_from_tables(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                                     end=DEFAULT_END) -> DataFrame:
    return correspondent_report(*_read(spark, tables_dir, "shipments", "entry_goods", "goods_catalog",
                                       "goods_rules"), start=start, end=end)


def lead_time_detail_from_tables(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                                 end=DEFAULT_END) -> DataFrame:
    return lead_time_detail(*_read(spark, tables_dir, "shipments", "entry_goods", "goods_catalog", "goods_rules"),
                            start=start, end=end)


def delivery_status_from_tables(spark: SparkSession, tables_dir: str, as_of=dt.date(2027, 1, 1)) -> DataFrame:
    return delivery_status(read_table(spark, tables_dir, "shipments"), as_of)


def client_scope_filter_from_tables(spark: SparkSession, tables_dir: str, names=(),
                                    pairs=DEFAULT_SCOPE_PAIRS, start=DEFAULT_START,
                                    end=DEFAULT_END) -> DataFrame:
    return client_scope_filter(read_table(spark, tables_dir, "shipments"), names, pairs, start, end)
