"""Data-quality jobs over the raw shipment view: repeated references, date
text quality, and the typed intake with its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.functions import dates as D
from customsflow.functions.text import declaration_suffix, is_amended, ref_key
from customsflow.session import run_dir
from customsflow.sources.sinks import new_folder, publish, read_written, write_tables
from customsflow.sources.tables import EXPECTED_COLUMNS, check_schema, read_table

TEXT_DATE_COLUMNS = ["entry_date", "declaration_payment_date", "crossing_date", "delivery_date",
                     "billing_receipt_date", "stamp_date", "invoice_date"]


def repeated_references(shipments: DataFrame) -> DataFrame:
    """References on more than one row: declarations, amendments, exact repeats, spellings.

    Whole rows are grouped first (NULL equals NULL), so exact repeats are
    counted once per distinct row and combined map-side.
    """
    cols = shipments.columns
    distinct_rows = shipments.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows
            .groupBy(ref_key("reference").alias("ref_key"))
            .agg(F.sum("_n").alias("rows"),
                 F.countDistinct(F.regexp_replace("declaration", r"\s+", "")).alias("declarations"),
                 F.sum(F.when(is_amended("declaration_code"), F.col("_n")).otherwise(F.lit(0))).alias("amended"),
                 F.count(F.lit(1)).alias("_distinct"),
                 F.countDistinct("reference").alias("spellings"))
            .filter(F.col("rows") >= 2)
            .select("ref_key", "rows", "declarations", F.col("amended").cast("bigint").alias("amended"),
                    (F.col("rows") - F.col("_distinct")).alias("exact_repeats"), "spellings"))


def date_quality_audit(shipments: DataFrame, columns=TEXT_DATE_COLUMNS) -> DataFrame:
    """Outcome counts (null, blank, invalid, parsed) per text date column, and
    parsed dates that precede the row's entry date."""
    entry = D.parse_date("entry_date")
    cells = []
    for c in columns:
        raw = F.col(c)
        parsed = D.parse_date(c)
        outcome = (F.when(raw.isNull(), F.lit("null")).when(F.trim(raw) == F.lit(""), F.lit("blank"))
                   .when(parsed.isNotNull(), F.lit("parsed")).otherwise(F.lit("invalid")))
        before = F.lit(0) if c == "entry_date" else F.coalesce((parsed < entry).cast("int"), F.lit(0))
        cells.append(F.struct(F.lit(c).alias("column_name"), outcome.alias("outcome"), before.alias("before")))
    return (shipments.select(F.explode(F.array(*cells)).alias("_c"))
            .groupBy("_c.column_name", "_c.outcome")
            .agg(F.count(F.lit(1)).alias("values"), F.sum("_c.before").cast("bigint").alias("before_entry")))


def intake(shipments: DataFrame) -> DataFrame:
    """Typed shipment rows with validity and the first failing check."""
    rk = ref_key("reference")
    d7 = declaration_suffix("declaration")
    pay = D.effective_payment_date()
    entry = D.parse_date("entry_date")
    reason = (F.when(F.coalesce(rk, F.lit("")) == F.lit(""), F.lit("no_reference"))
              .when(entry.isNull(), F.lit("no_entry"))
              .when(pay.isNull(), F.lit("no_payment"))
              .when(~F.coalesce(d7.rlike(r"^[0-9]{7}$"), F.lit(False)), F.lit("bad_declaration")))
    return shipments.select(
        rk.alias("ref_key"), d7.alias("decl7"), "branch", "client", entry.alias("entry"), pay.alias("pay_date"),
        D.parse_date("crossing_date").alias("crossing"), D.parse_date("delivery_date").alias("delivery"),
        D.parse_date("stamp_date").alias("stamp"), reason.isNull().alias("valid"), reason.alias("reason"),
        "loaded_at")


INTAKE_COLUMNS = ["ref_key", "decl7", "branch", "client", "entry", "pay_date", "crossing", "delivery", "stamp",
                  "valid", "reason", "loaded_at"]


def write_intake(typed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows partitioned by payment month; invalid rows with their reason to quarantine."""
    folder = new_folder()
    valid = typed.filter(F.col("valid")).withColumn("pay_month", D.month_text("pay_date"))
    quarantine = typed.filter(~F.col("valid"))
    write_tables({"typed": valid}, path, folder, by="pay_month")
    write_tables({"quarantine": quarantine}, path, folder)
    publish(typed.sparkSession, path, folder, ["typed", "quarantine"])
    return read_written(valid, path, folder, "typed"), read_written(quarantine, path, folder, "quarantine")


def shipment_intake_from_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check the schema, write the typed table and quarantine, read both back."""
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/shipments.parquet")
    check_schema(raw.schema, EXPECTED_COLUMNS["shipments"], "shipments")
    typed = intake(raw)
    valid, quarantine = write_intake(typed, output_dir or run_dir(spark, "intake"))
    return valid.select(*INTAKE_COLUMNS).unionByName(quarantine.select(*INTAKE_COLUMNS))


def repeated_references_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_references(read_table(spark, tables_dir, "shipments"))


def date_quality_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_quality_audit(read_table(spark, tables_dir, "shipments"))
