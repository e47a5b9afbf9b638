"""Expense ledger: third-party costs and agency fees per shipment, with the
follow-up reports on keys and stamps that do not match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.functions import dates as D
from customsflow.functions.money import MONEY, MONEY_SUM, sum_components
from customsflow.functions.text import invoice_key, partner_prefix, ref_key
from customsflow.session import run_dir
from customsflow.sources.sinks import save_results
from customsflow.sources.tables import read_table

LEDGER_COLUMNS = ["operation", "importer", "payment_date", "customs_office", "reference", "declaration", "goods",
                  "declaration_code", "invoice_date", "invoice_no", "supplier", "concept", "uuid", "subtotal",
                  "vat", "withholding", "total"]

SHIPMENT_COLUMNS = ["operation", "importer", "customs_office", "reference", "declaration", "goods",
                    "declaration_code", "declaration_payment_date"]

AGENCY_SUPPLIER = "AGENCIA ADUANAL"
AGENCY_CONCEPT = "HONORARIOS DE AGENCIA"
# Cost lines left out of the partner ledger: treasury payments, amendment
# charges and partner service fees.
EXCLUDED_SUPPLIER_TERMS = ("TESORERIA",)
EXCLUDED_CONCEPT_TERMS = ("RECTIFICACION DE PEDIMENTO", "SERVICIOS CORRESPONSALES")
# Partner references do not carry foreign-trade taxes in this ledger.
PARTNER_TAX_CONCEPT = "IMPUESTOS AL COMERCIO EXTERIOR"


def third_party_costs(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Cost lines joined to the shipment rows whose invoice key they carry.

    Every matching pair is a row; an empty key matches nothing.
    """
    ship = (shipments.select(*SHIPMENT_COLUMNS, invoice_key().alias("_key"))
            .filter(F.col("_key") != F.lit("")))
    pay = payments.filter(F.col("invoice_key").isNotNull() & (F.col("invoice_key") != F.lit("")))
    joined = ship.join(pay, ship["_key"] == pay["invoice_key"], "inner")
    return joined.select(
        ship["operation"], ship["importer"], D.parse_date(ship["declaration_payment_date"]).alias("payment_date"),
        ship["customs_office"], ship["reference"], ship["declaration"], ship["goods"], ship["declaration_code"],
        D.parse_date(pay["detail_date"]).alias("invoice_date"), pay["invoice_no"], pay["supplier"],
        pay["concept"], pay["uuid"], pay["subtotal"], pay["vat"], pay["withholding"], pay["total"])


def _fees_joined(shipments: DataFrame, invoices: DataFrame, seals: DataFrame, extra=()) -> DataFrame:
    ship = shipments.select(*SHIPMENT_COLUMNS, *extra, "invoice_date", "invoice_balance",
                            invoice_key().alias("invoice_no"))
    inv = invoices.select(F.concat(F.col("prefix"), F.col("number").cast("string")).alias("_ikey"),
                          "invoice_id", F.col("subtotal").alias("_sub"), F.col("vat").alias("_vat"),
                          F.col("total").alias("_total"))
    seal = seals.select(F.col("invoice_id").alias("_sid"), F.col("uuid").alias("_uuid"))
    # An empty key cannot match an invoice key (prefix plus number is never empty).
    j = ship.join(inv, ship["invoice_no"] == inv["_ikey"], "left")
    return j.join(seal, j["invoice_id"] == seal["_sid"], "left")


def _fee_columns(j: DataFrame) -> list:
    return [
        "operation", "importer", D.parse_date("declaration_payment_date").alias("payment_date"),
        "customs_office", "reference", "declaration", "goods", "declaration_code",
        D.parse_date("invoice_date").alias("invoice_date"), "invoice_no",
        F.lit(AGENCY_SUPPLIER).alias("supplier"), F.lit(AGENCY_CONCEPT).alias("concept"),
        F.col("_uuid").alias("uuid"), F.col("_sub").cast(MONEY).alias("subtotal"),
        F.col("_vat").cast(MONEY).alias("vat"), F.lit(0).cast(MONEY).alias("withholding"),
        F.coalesce("_total", "invoice_balance").cast(MONEY).alias("total"),
    ]


def agency_fees(shipments: DataFrame, invoices: DataFrame, seals: DataFrame) -> DataFrame:
    """One fee row per shipment row (a re-stamped invoice repeats it)."""
    j = _fees_joined(shipments, invoices, seals)
    return j.select(*_fee_columns(j))


def fees_without_uuid(shipments: DataFrame, invoices: DataFrame, seals: DataFrame) -> DataFrame:
    """Fee rows without a stamp UUID and where the chain broke."""
    j = _fees_joined(shipments, invoices, seals).filter(F.col("_uuid").isNull())
    reason = (F.when(F.col("invoice_no") == F.lit(""), F.lit("no_key"))
              .when(F.col("invoice_id").isNull(), F.lit("no_invoice"))
              .otherwise(F.lit("no_seal")))
    return j.select("reference", "declaration", "invoice_no",
                    F.coalesce("_total", "invoice_balance").cast(MONEY).alias("total"), reason.alias("reason"))


def _contains_any(c, terms) -> F.Column:
    u = F.upper(F.col(c))
    cond = None
    for t in terms:
        cond = u.contains(t) if cond is None else (cond | u.contains(t))
    return cond


def expense_ledger(shipments: DataFrame, payments: DataFrame, invoices: DataFrame, seals: DataFrame,
                   month: str | None = None) -> DataFrame:
    """The month's third-party costs and agency fees of partner-branch shipments.

    Shipments are scoped by branch and by their broker invoice date; with no
    month every invoiced month is laid out and ``month`` tells them apart.
    """
    inv_date = D.parse_date("invoice_date")
    scoped = shipments.filter(F.upper(F.col("branch")).contains("CORRESPONSALIAS"))
    if month is None:
        scoped = scoped.filter(inv_date.isNotNull())
    else:
        start, end = D.month_range(month)
        scoped = scoped.filter(inv_date.between(F.lit(start), F.lit(end)))
    scoped = scoped.withColumn("_month", D.month_text(inv_date))
    ship_cols = SHIPMENT_COLUMNS + ["_month"]
    ship = scoped.select(*ship_cols, invoice_key().alias("_key")).filter(F.col("_key") != F.lit(""))
    pay = payments.filter(F.col("invoice_key").isNotNull() & (F.col("invoice_key") != F.lit("")))
    cj = ship.join(pay, ship["_key"] == pay["invoice_key"], "inner")
    cost_rows = cj.select(
        ship["_month"].alias("month"), ship["operation"], ship["importer"],
        D.parse_date(ship["declaration_payment_date"]).alias("payment_date"), ship["customs_office"],
        ship["reference"], ship["declaration"], ship["goods"], ship["declaration_code"],
        D.parse_date(pay["detail_date"]).alias("invoice_date"), pay["invoice_no"], pay["supplier"],
        pay["concept"], pay["uuid"], pay["subtotal"], pay["vat"], pay["withholding"], pay["total"])
    keep = ~F.coalesce(_contains_any("supplier", EXCLUDED_SUPPLIER_TERMS)
                       | _contains_any("concept", EXCLUDED_CONCEPT_TERMS), F.lit(True))
    cost_rows = cost_rows.filter(keep)
    fj = _fees_joined(scoped, invoices, seals, ["_month"])
    fee_rows = fj.select(F.col("_month").alias("month"), *_fee_columns(fj))
    both = cost_rows.unionByName(fee_rows)
    drop = partner_prefix("reference", ("MNS", "LT")) & F.coalesce(
        F.upper(F.col("concept")).contains(PARTNER_TAX_CONCEPT), F.lit(False))
    return both.filter(~drop)


def write_ledger(ledger: DataFrame, path: str, month: str | None = None) -> DataFrame:
    """Publishes the ledger as one result per month, sorted by reference and operation.

    With a month only that one is replaced.  Returns what was written.
    """
    return save_results({"ledger": ledger}, path, by="month", order=["reference", "operation"],
                        parts=None if month is None else [month])["ledger"]


def unmatched_payment_keys(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Cost lines whose invoice key matches no shipment, grouped by key."""
    keys = (shipments.select(invoice_key().alias("invoice_key"))
            .filter(F.col("invoice_key") != F.lit("")).distinct())
    unmatched = payments.join(keys, "invoice_key", "left_anti")
    return (unmatched.groupBy("invoice_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("total").cast(MONEY_SUM).alias("total"),
                 F.countDistinct(F.upper(F.trim("supplier"))).alias("suppliers")))


def supplier_cost_summary(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Cost totals per supplier, concept and invoice month."""
    costs = third_party_costs(shipments, payments)
    zero = F.lit(0).cast(MONEY)
    return (costs.groupBy(F.upper(F.trim("supplier")).alias("supplier"),
                          F.upper(F.trim("concept")).alias("concept"),
                          D.month_text("invoice_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct(ref_key("reference")).alias("references"),
                 *[F.sum(F.coalesce(c, zero)).cast(MONEY_SUM).alias(c)
                   for c in ("subtotal", "vat", "withholding", "total")]))


def shipment_cost_rollup(shipments: DataFrame, payments: DataFrame, invoices: DataFrame,
                         seals: DataFrame) -> DataFrame:
    """Per reference: distinct shipment rows, third-party costs, fees, taxes and total.

    Exact repeats of a shipment row count once.  Each source is aggregated
    to one row per reference before the three are joined.
    """
    distinct_rows = shipments.distinct()
    zero = F.lit(0).cast(MONEY_SUM)
    base = (distinct_rows.groupBy(ref_key("reference").alias("ref_key"))
            .agg(F.count(F.lit(1)).alias("shipment_rows"), F.sum(sum_components()).cast(MONEY_SUM).alias("taxes")))
    tp = (third_party_costs(distinct_rows, payments)
          .groupBy(ref_key("reference").alias("ref_key")).agg(F.sum("total").cast(MONEY_SUM).alias("third_party")))
    fees = (agency_fees(distinct_rows, invoices, seals)
            .groupBy(ref_key("reference").alias("ref_key")).agg(F.sum("total").cast(MONEY_SUM).alias("fees")))
    out = base.join(tp, "ref_key", "left").join(fees, "ref_key", "left")
    tpc, fc, tc = (F.coalesce(F.col(c), zero) for c in ("third_party", "fees", "taxes"))
    return out.select("ref_key", "shipment_rows", tpc.alias("third_party"), fc.alias("fees"), tc.alias("taxes"),
                      (tpc + fc + tc).cast(MONEY_SUM).alias("total"))


def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


BILLED_STATUSES = ("FACTURADA", "PAGADA")


def cost_recovery(payments: DataFrame, receivables: DataFrame) -> DataFrame:
    """Third-party costs paid and billed per broker invoice, to find money never charged on.

    Rows extracted twice count once; cancelled and pro-forma invoices don't
    count as billed.
    """
    def keyed(df: DataFrame, column: str) -> DataFrame:
        return df.distinct().withColumn("key", F.trim(column)).filter(F.col("key") != "")

    paid = (keyed(payments, "invoice_key").groupBy("key")
            .agg(F.count(F.lit(1)).alias("cost_lines"), F.sum("total").alias("paid"), F.lit(None).alias("billed"),
                 F.lit(0).alias("bills")))
    billed = (keyed(receivables, "invoice_no").filter(F.upper(F.trim("status")).isin(*BILLED_STATUSES)).groupBy("key")
              .agg(F.lit(0).alias("cost_lines"), F.lit(None).alias("paid"), F.sum("third_party").alias("billed"),
                   F.count(F.lit(1)).alias("bills")))
    both = (paid.unionByName(billed).groupBy(F.col("key").alias("invoice_key"))
            .agg(F.sum("cost_lines").cast("bigint").alias("cost_lines"), F.sum("bills").alias("bills"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("paid", "billed")])
            .withColumn("gap", (F.col("paid") - F.col("billed")).cast(MONEY_SUM)))
    state = (F.when(F.col("bills") == 0, "unbilled").when(F.col("cost_lines") == 0, "no_cost")
             .when(F.col("gap") > 0, "short").when(F.col("gap") < 0, "over").otherwise("even"))
    return both.select("invoice_key", "cost_lines", "paid", "billed", "gap", state.alias("state"))


def cost_recovery_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_recovery(*_t(spark, tables_dir, "cost_payments", "receivables"))


def third_party_costs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return third_party_costs(*_t(spark, tables_dir, "shipments", "cost_payments"))


def agency_fees_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agency_fees(*_t(spark, tables_dir, "shipments", "expense_invoices", "invoice_seals"))


def fees_without_uuid_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fees_without_uuid(*_t(spark, tables_dir, "shipments", "expense_invoices", "invoice_seals"))


def expense_ledger_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                               output_dir: str | None = None) -> DataFrame:
    """Writes the ledger as the month's result (every month by default) and returns it."""
    return write_ledger(ledger_rows(spark, tables_dir, month), output_dir or run_dir(spark, "expense-ledger"), month)


def ledger_rows(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    return expense_ledger(*_t(spark, tables_dir, "shipments", "cost_payments", "expense_invoices", "invoice_seals"),
                          month=month)


def unmatched_payment_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_payment_keys(*_t(spark, tables_dir, "shipments", "cost_payments"))


def supplier_cost_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_cost_summary(*_t(spark, tables_dir, "shipments", "cost_payments"))


def shipment_cost_rollup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipment_cost_rollup(*_t(spark, tables_dir, "shipments", "cost_payments", "expense_invoices",
                                    "invoice_seals"))
