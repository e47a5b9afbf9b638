"""Monthly tax and logistics layout, container tables, packaging parse and tax tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from customsflow.functions import dates as D
from customsflow.functions.money import MONEY_SUM, amount_tier, sum_components
from customsflow.functions.packaging import parse_packaging
from customsflow.functions.text import count_items, expand_other, split_by_prefix, unless_blank
from customsflow.operators import lookup
from customsflow.plans.lead_time import channel_expr
from customsflow.session import run_dir
from customsflow.sources.sinks import new_folder, publish, read_written, save_results, write_tables
from customsflow.sources.tables import read_table

LAYOUT_COLUMNS = ["month", "reference", "channel", "client", "original_declaration", "amended_declaration",
                  "operation", "declaration_code", "customs_office", "container_count", "goods_final", "unit",
                  "plate", "taxes", "tier", "delay_reason_full"]

FULL_LAYOUT_COLUMNS = [
    "month", "branch", "channel", "reference", "client", "licence", "original_declaration", "amended_declaration",
    "operation", "declaration_code", "exchange_rate", "customs_office", "containers", "container_count",
    "gross_weight", "container_type", "pallets", "loose_packages", "commercial_value", "customs_value", "insurance",
    "freight", "duty", "surcharge", "processing_fee", "vat", "prevalidation", "prevalidation_vat", "taxes", "tier",
    "incoterm", "origin_country", "seller_country", "invoice_currency", "master_waybill", "house_waybill",
    "goods_final", "goods_type", "refrigerated", "unit", "plate", "entry_date", "pay_date", "clearance_days",
    "delay_reason_full", "invoice_folio"]


def _month_rows(shipments: DataFrame, month: str | None) -> DataFrame:
    rows = shipments.withColumn("pay_date", D.effective_payment_date())
    if month is None:
        return rows.filter(F.col("pay_date").isNotNull())
    return paid_between(rows, *D.month_range(month))


def paid_between(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows with a ``pay_date`` in the period.  It is one of two columns: tested on
    both, the period reaches the scan."""
    def within(column: str) -> Column:
        return F.col(column).between(F.lit(start), F.lit(end))

    return rows.filter(within("pay_date") & (within("payment_date") | within("partner_payment_date")))


def _laid_out(shipments: DataFrame, entry_goods: DataFrame, rules: DataFrame, month: str | None,
              columns: list[str]) -> DataFrame:
    """The given layout columns of each shipment row paid in the month; those not worked out here are copied."""
    original, amended = split_by_prefix("declaration_code", "declaration", "R")
    taxes = sum_components()
    own = {
        "month": D.month_text("pay_date"), "channel": channel_expr(rules),
        "original_declaration": original, "amended_declaration": amended,
        "container_count": count_items("containers"),
        "unit": unless_blank("rented_unit", "express_unit"), "plate": unless_blank("rented_plate", "express_plate"),
        "taxes": taxes, "tier": amount_tier(taxes), "delay_reason_full": expand_other(),
        "clearance_days": D.business_days(D.parse_date("entry_date"), "pay_date"),
    }
    rows = lookup.resolve_goods(_month_rows(shipments, month), entry_goods)
    return rows.select(*[own[c].alias(c) if c in own else F.col(c) for c in columns])


def customs_layout(shipments: DataFrame, entry_goods: DataFrame, rules: DataFrame,
                   month: str | None = None) -> DataFrame:
    """One row per shipment row paid in the month (every month by default)."""
    return _laid_out(shipments, entry_goods, rules, month, [*LAYOUT_COLUMNS, "packaging"])


def customs_layout_full(shipments: DataFrame, entry_goods: DataFrame, rules: DataFrame,
                        month: str | None = None) -> DataFrame:
    """The layout with every tax, value and logistics column that the shipments hold.

    Its rows are those of ``customs_layout``.  Packaging is parsed on every
    row, and ``clearance_days`` are the working days from entry to payment.
    """
    parsed = {"container_type", "pallets", "loose_packages"}
    rows = _laid_out(shipments, entry_goods, rules, month,
                     [*(c for c in FULL_LAYOUT_COLUMNS if c not in parsed), "packaging"])
    return (rows.withColumn("_p", parse_packaging("packaging", "container_count"))
            .select(*[F.col(f"_p.{c}" if c in parsed else c) for c in FULL_LAYOUT_COLUMNS]))


def container_tables(layout: DataFrame) -> DataFrame:
    """Containerised import and export rows with the parsed packaging."""
    op = F.upper(F.col("operation"))
    kind = F.when(op.contains("IMPORT"), F.lit("IMPORT")).when(op.contains("EXPORT"), F.lit("EXPORT"))
    parsed = parse_packaging("packaging", "container_count")
    return (layout.filter(F.col("container_count") > 0)
            .withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .withColumn("_p", parsed)
            .select("month", "kind", "reference", "original_declaration", "amended_declaration",
                    "container_count", "_p.container_type", "_p.pallets", "_p.loose_packages",
                    "_p.packaged_count", "_p.count_mismatch"))


def container_layout(shipments: DataFrame, entry_goods: DataFrame, rules: DataFrame,
                     month: str | None = None) -> DataFrame:
    return container_tables(customs_layout(shipments, entry_goods, rules, month))


def save_layouts(layout: DataFrame, path: str, months: list[str] | None = None) -> DataFrame:
    """Publishes the layout with its import and export container tables as one set per month.

    Only the given months are replaced, all by default.  The containers are
    taken from the written layout, which is returned.
    """
    folder = new_folder()
    write_tables({"layout": layout}, path, folder, by="month")
    written = read_written(layout, path, folder, "layout")
    containers = container_tables(written)
    kinds = {"import_containers": "IMPORT", "export_containers": "EXPORT"}
    write_tables({name: containers.filter(F.col("kind") == kind) for name, kind in kinds.items()}, path, folder,
                 by="month")
    publish(layout.sparkSession, path, folder, ["layout", *kinds], months)
    return written


def packaging_parse(shipments: DataFrame) -> DataFrame:
    """Packaging parse of every shipment row, whatever its operation."""
    cc = count_items("containers")
    return (shipments.select("reference", "packaging", cc.alias("container_count"))
            .withColumn("_p", parse_packaging("packaging", "container_count"))
            .select("reference", "packaging", "container_count", "_p.loose_packages", "_p.packaged_count",
                    "_p.container_type", "_p.pallets", "_p.count_mismatch"))


def tax_tiers(shipments: DataFrame) -> DataFrame:
    """Declarations and taxes per payment month, customs office and tier."""
    taxes = sum_components()
    rows = (shipments.select(D.effective_payment_date().alias("pay_date"),
                             F.trim("customs_office").alias("customs_office"), taxes.alias("taxes"))
            .filter(F.col("pay_date").isNotNull()))
    per_tier = (rows.groupBy(D.month_text("pay_date").alias("month"), "customs_office",
                             amount_tier(F.col("taxes")).alias("tier"))
                .agg(F.count(F.lit(1)).alias("declarations"), F.sum("taxes").cast(MONEY_SUM).alias("taxes")))
    # The window runs over the aggregated table: one row per tier of a month and office.
    office = Window.partitionBy("month", "customs_office")
    total = F.sum("taxes").over(office)
    pece = F.sum(F.when(F.col("tier") == "PECE", F.col("taxes")).otherwise(F.lit(0))).over(office)
    return per_tier.withColumn(
        "pece_share", F.when(total == 0, F.lit(0.0)).otherwise(pece.cast("double") / total.cast("double")))


def container_type_summary(containers: DataFrame) -> DataFrame:
    """Per month, kind and container type of the container tables: layout rows,
    containers listed, containers stated in the packaging text, and rows whose
    two counts disagree (unparsed packaging under a NULL type)."""
    return (containers.groupBy("month", "kind", "container_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("container_count").cast("bigint").alias("containers"),
                 F.sum("packaged_count").cast("bigint").alias("packaged"),
                 F.count(F.when(F.col("count_mismatch"), F.lit(1))).alias("mismatches")))


def container_type_summary_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    return container_type_summary(container_layout_from_tables(spark, tables_dir, month))


def customs_layout_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                               output_dir: str | None = None) -> DataFrame:
    """Writes the layout and its container tables as the month's set and returns the layout."""
    rows = customs_layout(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "entry_goods"),
                          read_table(spark, tables_dir, "goods_rules"), month)
    written = save_layouts(rows, output_dir or run_dir(spark, "customs-layout"), None if month is None else [month])
    return written.select(*LAYOUT_COLUMNS)


def customs_layout_full_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None,
                                    output_dir: str | None = None) -> DataFrame:
    """Writes the full layout, sorted by branch, as the month's result and returns it."""
    rows = customs_layout_full(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "entry_goods"),
                               read_table(spark, tables_dir, "goods_rules"), month)
    return save_results({"full_layout": rows}, output_dir or run_dir(spark, "full-layout"), by="month",
                        order=["branch"], parts=None if month is None else [month])["full_layout"]


def container_layout_from_tables(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    return container_layout(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "entry_goods"),
                            read_table(spark, tables_dir, "goods_rules"), month)


def packaging_parse_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packaging_parse(read_table(spark, tables_dir, "shipments"))


def tax_tiers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax_tiers(read_table(spark, tables_dir, "shipments"))
