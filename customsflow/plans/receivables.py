"""Receivables: invoice classes, ageing, account statements and client exposure."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from customsflow.functions import dates as D
from customsflow.functions.money import MONEY_SUM
from customsflow.operators.rules import first_match, load_rules
from customsflow.operators.windows import in_ranges, running_sum
from customsflow.session import run_dir
from customsflow.sources.sinks import in_order, new_folder, publish, published_folder, read_written, write_tables
from customsflow.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2027, 1, 1)
UNPLACED = "SIN UBICACIÓN"
OVERDUE, CURRENT, UNDATED = "VENCIDO", "CORRIENTE", "SIN FECHA"
ALERT_OVERDUE, ALERT_SOON = "VENCIDA", "POR VENCER"
# Current invoices due within this many days (1 to 6) raise the due-soon alert.
DUE_SOON_DAYS = 6


def classify_invoices(receivables: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``class`` and ``rule_priority``: first invoice rule on its field, else unplaced."""
    hit = first_match(load_rules(rules, "invoice_class"))
    return (receivables.withColumn("_hit", hit)
            .withColumn("class", F.coalesce(F.col("_hit.label"), F.lit(UNPLACED)))
            .withColumn("rule_priority", F.col("_hit.priority")).drop("_hit"))


def invoice_classification(receivables: DataFrame, rules: DataFrame) -> DataFrame:
    return classify_invoices(receivables, rules).select(
        "invoice_no", "reference", "client", "operation", "goods", "class", "rule_priority")


def age(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Due date, signed days overdue, status, alert and shown days of each row."""
    inv = D.parse_date("invoice_date")
    due = F.date_add(inv, F.coalesce(F.col("credit_days"), F.lit(0)))
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    status = (F.when(F.col("days_overdue").isNull(), F.lit(UNDATED))
              .when(F.col("days_overdue") >= 0, F.lit(OVERDUE)).otherwise(F.lit(CURRENT)))
    alert = (F.when(F.col("status") == OVERDUE, F.lit(ALERT_OVERDUE))
             .when(F.col("days_overdue").between(-DUE_SOON_DAYS, -1), F.lit(ALERT_SOON)))
    shown = F.when(F.col("status") == OVERDUE, F.col("days_overdue")).when(F.col("status") == CURRENT, F.lit(0))
    return (df.withColumn("invoice_date", inv).withColumn("due_date", due)
            .withColumn("days_overdue", days.cast("int")).withColumn("status", status)
            .withColumn("alert", alert).withColumn("shown_days", shown.cast("int")))


def invoice_aging(receivables: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return age(receivables.withColumn("record_status", F.upper(F.trim("status"))), as_of).select(
        "invoice_no", "client", "record_status", "invoice_date", "credit_days", "due_date", "days_overdue",
        F.col("status"), "alert", "shown_days", "balance")


def _invoiced(receivables: DataFrame) -> DataFrame:
    return receivables.filter(F.upper(F.trim("status")) == F.lit("FACTURADA"))


def statement_order() -> list[Column]:
    """Row order within a client and class: invoice date (undated last), then
    invoice number and balance, with the reference and credit days as tie-breaks."""
    return [F.col("invoice_date").asc_nulls_last(), F.col("invoice_no").asc_nulls_last(),
            F.col("balance").asc_nulls_last(), F.col("reference").asc_nulls_last(),
            F.col("credit_days").asc_nulls_last()]


def aged_invoices(receivables: DataFrame, rules: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Invoiced items with their class and ageing."""
    return age(classify_invoices(_invoiced(receivables), rules), as_of).select(
        "client", "class", "invoice_no", "reference", "invoice_date", "credit_days", "due_date",
        "days_overdue", "status", "alert", "shown_days", "balance")


def account_statement(receivables: DataFrame, rules: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Invoiced items per client and class with ageing and a running balance."""
    # Ranges of the statement order spread a large client over many tasks, even one whose invoices have no date.
    by = ["client", "class"]
    ranged = in_ranges(aged_invoices(receivables, rules, as_of), [*map(F.col, by), *statement_order()], "_range")
    with_sum = running_sum(ranged, by, statement_order(), "balance", "_run", F.col("_range"))
    return with_sum.withColumn(
        "running_balance", F.when(F.col("balance").isNotNull(), F.col("_run")).cast(MONEY_SUM)).drop("_run", "_range")


def statement_summary(statement: DataFrame) -> DataFrame:
    """Balances of each client and class, and the shares that are overdue and current."""
    return _statement_totals(statement).drop("statement_rows")


def _statement_totals(statement: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    bal = F.coalesce(F.col("balance"), zero)
    agg = (statement.groupBy("client", "class")
           .agg(F.count(F.lit(1)).alias("statement_rows"), F.sum(bal).cast(MONEY_SUM).alias("total"),
                F.sum(F.when(F.col("status") == OVERDUE, bal).otherwise(zero)).cast(MONEY_SUM).alias("overdue"),
                F.sum(F.when(F.col("status") == CURRENT, bal).otherwise(zero)).cast(MONEY_SUM).alias("current")))

    def pct(part: str) -> Column:
        # Rounded by the exact remainder: a quotient that is itself rounded first can turn 12.5000001 into 12.
        hundredfold, whole = f"abs(100 * `{part}`)", "abs(total)"
        down, rest = f"({hundredfold} div {whole})", f"2 * ({hundredfold} % {whole})"
        return F.expr(f"""CAST(CASE WHEN total = 0 THEN 0
            ELSE sign(`{part}`) * sign(total) * ({down} + CASE
                WHEN {rest} > {whole} THEN 1 WHEN {rest} = {whole} THEN {down} % 2 ELSE 0 END) END AS INT)""")

    return agg.withColumn("overdue_pct", pct("overdue")).withColumn("current_pct", pct("current"))


def statement_header(receivables: DataFrame) -> DataFrame:
    """First client name and first non-NULL credit days per client, in date order."""
    rows = (_invoiced(receivables).filter(F.col("client").isNotNull())
            .withColumn("_d", D.parse_date("invoice_date"))
            .withColumn("_undated", F.col("_d").isNull()))
    order = [F.col("_undated"), F.col("_d"), F.col("invoice_no").isNull(), F.col("invoice_no")]
    return (rows.groupBy(F.upper(F.trim("client")).alias("client_key"))
            .agg(F.min(F.struct(*order, F.col("client").alias("v")))["v"].alias("client_name"),
                 F.min(F.when(F.col("credit_days").isNotNull(),
                              F.struct(*order, F.col("credit_days").alias("v"))))["v"].alias("credit_days"),
                 F.count(F.lit(1)).alias("invoices")))


def client_exposure(statement: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    bal = F.coalesce(F.col("balance"), zero)

    def part(cond: Column) -> Column:
        return F.sum(F.when(cond, bal).otherwise(zero)).cast(MONEY_SUM)

    return (statement.groupBy(F.upper(F.trim("client")).alias("client_key"))
            .agg(F.sum(bal).cast(MONEY_SUM).alias("balance"), part(F.col("status") == OVERDUE).alias("overdue"),
                 part(F.col("alert") == ALERT_SOON).alias("due_soon"), part(F.col("status") == UNDATED).alias("undated"),
                 F.count(F.lit(1)).alias("invoices"),
                 F.max(F.when(F.col("status") == OVERDUE, F.col("days_overdue"))).cast("int").alias("oldest_overdue_days")))


# Ageing buckets by days past due (upper edge inclusive); current and undated
# invoices have their own buckets.
AGING_BUCKETS = [(30, "1-30"), (60, "31-60"), (90, "61-90")]
OLDEST_BUCKET = "91+"


def aging_bucket(days="days_overdue") -> Column:
    d = F.col(days)
    out = F.when(d.isNull(), F.lit(UNDATED)).when(d < 0, F.lit(CURRENT)).when(d == 0, F.lit("0"))
    for edge, label in AGING_BUCKETS:
        out = out.when(d <= edge, F.lit(label))
    return out.otherwise(F.lit(OLDEST_BUCKET))


def receivables_aging_buckets(statement: DataFrame) -> DataFrame:
    """Per client (trimmed, upper-cased) and ageing bucket of the invoiced
    statement rows: invoices and balance (NULL as 0)."""
    zero = F.lit(0).cast("decimal(18,2)")
    return (statement.groupBy(F.upper(F.trim("client")).alias("client_key"), aging_bucket().alias("bucket"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum(F.coalesce(F.col("balance"), zero)).cast(MONEY_SUM).alias("balance")))


# How statement files are written and read; with these every text comes back unchanged.  \N stands for NULL, so a text
# that is just that, or the same with more backslashes, gets one backslash more in the files.
STATEMENT_CSV = {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "multiLine": "true",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _texts(df: DataFrame, change: Callable[[str], Column]) -> dict[str, Column]:
    return {f.name: change(f.name) for f in df.schema if f.dataType == StringType()}


def _escaped(column: str) -> Column:
    return F.regexp_replace(column, r"^(\\+N)\z", r"\\$1")


def _unescaped(column: str) -> Column:
    return F.regexp_replace(column, r"^\\(\\+N)\z", "$1")


def _folder_name(column: str) -> Column:
    """A readable name that tells apart texts that differ in any character."""
    readable = F.regexp_replace(F.upper(F.coalesce(column, F.lit(""))), "[^A-Z0-9]+", "-")
    return F.concat_ws("_", F.substring(readable, 1, 40), F.lower(F.hex(F.xxhash64(column))))


def _write_statement_files(statement: DataFrame, summary: DataFrame, path: str) -> None:
    """CSV files in one folder per client and class, by invoice date; one with only the header where there are no rows."""
    folders = {"client_folder": _folder_name("client"), "class_folder": _folder_name("class")}
    rows = in_order(statement.withColumns(folders), [*folders, *statement_order()])
    rows.withColumns(_texts(statement, _escaped)).write.partitionBy(*folders).options(**STATEMENT_CSV).csv(path)
    header = ",".join(f'"{c}"' for c in statement.columns)
    empty = summary.filter(F.col("statement_rows") == 0).select(F.lit(header).alias("value"), *[
        name.alias(folder) for folder, name in folders.items()])
    in_order(empty, [*folders]).write.mode("append").partitionBy(*folders).text(path)


def _write_statement(computed: DataFrame, path: str, folder: str) -> DataFrame:
    """One part for each class, in which each client's invoices follow each other in date order."""
    # The part is named for the class and the class stays in the rows, so any text can be a class.
    parts = computed.withColumn("class_folder", _folder_name("class"))
    write_tables({"statement": parts}, path, folder, by="class_folder", order=["client", *statement_order()])
    return read_written(computed, path, folder, "statement")


def save_statements(receivables: DataFrame, rules: DataFrame, path: str,
                    as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Publishes the statement of every client and class as a file of its own, and a summary with one row for each.

    The classes are those of the invoice rules and the unplaced one; a client
    has a statement for each, even an empty one.  Returns the statement rows
    of all and the summary.
    """
    spark, folder = receivables.sparkSession, new_folder()
    statement = _write_statement(account_statement(receivables, rules, as_of), path, folder)
    classes = sorted({rule.label for rule in load_rules(rules, "invoice_class") if rule.label} | {UNPLACED})
    every = (statement.select("client").distinct()
             .select("client", F.explode(F.array(*map(F.lit, classes))).alias("class")))
    totals = _statement_totals(statement).withColumnsRenamed({"client": "_client", "class": "_class"})
    same = F.col("client").eqNullSafe(F.col("_client")) & (F.col("class") == F.col("_class"))
    filled = every.join(totals, same, "left").drop("_client", "_class").na.fill(0)
    write_tables({"summary": filled}, path, folder)
    summary = read_written(filled, path, folder, "summary")
    _write_statement_files(statement, summary, f"{path}/{folder}/statement_files")
    publish(spark, path, folder, ["statement", "summary", "statement_files"])
    return statement, summary


def read_statement_files(statement: DataFrame, path: str) -> DataFrame:
    """All statement files last published in ``path``, with the columns of ``statement``."""
    folder = published_folder(statement.sparkSession, path, "statement_files")
    rows = statement.sparkSession.read.schema(statement.schema).options(**STATEMENT_CSV).csv(folder)
    return rows.withColumns(_texts(statement, _unescaped)).select(*statement.columns)


def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def invoice_classification_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_classification(*_t(spark, tables_dir, "receivables", "goods_rules"))


def invoice_aging_from_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return invoice_aging(read_table(spark, tables_dir, "receivables"), as_of)


def account_statement_from_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                  output_dir: str | None = None) -> DataFrame:
    """Publishes the statements of all clients as one table, in parts by class, and returns it.

    The statement of one client and class is read from it by these two columns,
    also where it has no rows; ``statement_files`` writes each to a file.
    """
    path, folder = output_dir or run_dir(spark, "statements"), new_folder()
    statement = _write_statement(account_statement(*_t(spark, tables_dir, "receivables", "goods_rules"), as_of), path, folder)
    publish(spark, path, folder, ["statement"])
    return statement


def statement_files_from_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                output_dir: str | None = None) -> DataFrame:
    """Writes one statement per client and class and returns the summary, one row for each."""
    return save_statements(*_t(spark, tables_dir, "receivables", "goods_rules"),
                           output_dir or run_dir(spark, "statements"), as_of)[1]


def _aged(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return aged_invoices(*_t(spark, tables_dir, "receivables", "goods_rules"), as_of=as_of)


def statement_summary_from_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return statement_summary(_aged(spark, tables_dir, as_of))


def statement_header_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement_header(read_table(spark, tables_dir, "receivables"))


def receivables_aging_buckets_from_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return receivables_aging_buckets(_aged(spark, tables_dir, as_of))


def client_exposure_from_tables(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return client_exposure(_aged(spark, tables_dir, as_of))
