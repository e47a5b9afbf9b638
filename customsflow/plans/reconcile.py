"""Reconciliation of the partner expense ledger with the port portal and the
decoded declaration documents.

Stage order matters and is fixed: portal overlay, document fill,
propagation per declaration, then repair of partner rows from the archive
members whose file names carry the row's reference, UUID or invoice number.
Every stage keeps the ledger's row count.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from customsflow.functions import dates as D
from customsflow.functions.documents import extract_fields, file_name, reference_from_filename
from customsflow.functions.money import parse_money
from customsflow.functions.text import is_missing, partner_prefix, ref_key
from customsflow.operators.rules import first_label, load_rules
from customsflow.plans import ledger as L
from customsflow.session import run_dir, work_dir
from customsflow.sources.partitions import replace_partitions
from customsflow.sources.sinks import save_results
from customsflow.sources.tables import read_table

log = logging.getLogger(__name__)

BASE_COLUMNS = ["month", "reference", "declaration", "operation", "invoice_date", "invoice_no", "uuid",
                "supplier", "concept", "payment_date", "goods", "total"]
RECONCILED_COLUMNS = ["month", "reference", "declaration", "invoice_no", "supplier", "concept", "payment_date",
                      "goods", "total", "repaired"]
MATCH_KINDS = ("reference", "uuid", "invoice_no")


def _present(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c.cast("string")) != F.lit(""))


# ---- portal -----------------------------------------------------------------

def first_portal_row(portal: DataFrame) -> DataFrame:
    """One portal row per (reference key, parsed amount): the lowest row number.

    The winner is picked by an aggregate (minimum of row number and row), so
    a key repeated many times is combined map-side, never gathered in one task.
    """
    keyed = portal.select(ref_key("reference").alias("reference_key"), parse_money("amount").alias("amount"),
                          F.struct("row_no", "reference", "goods", "invoice_no", "supplier",
                                   "payment_date").alias("_r"))
    return (keyed.groupBy("reference_key", "amount")
            .agg(F.min("_r").alias("_r"), F.count(F.lit(1)).alias("duplicates"))
            .select("reference_key", "amount", "_r.row_no", "_r.reference", "_r.goods", "_r.invoice_no",
                    "_r.supplier", "_r.payment_date", "duplicates"))


def portal_overlay(ledger: DataFrame, portal_first: DataFrame) -> DataFrame:
    """Non-empty portal values win on ledger rows sharing reference key and amount."""
    p = portal_first.select(F.col("reference_key").alias("_pk"), F.col("amount").alias("_pa"),
                            D.parse_date("payment_date").alias("_pdate"), F.col("goods").alias("_pgoods"),
                            F.col("invoice_no").alias("_pinv"), F.col("supplier").alias("_psup"))
    base = ledger.withColumn("_bk", ref_key("reference"))
    j = base.join(p, (base["_bk"] == p["_pk"]) & (base["total"] == p["_pa"]), "left")
    hit = F.col("_pk").isNotNull()

    def win(portal_col: str, base_col: str) -> Column:
        pc = F.col(portal_col)
        return F.when(hit & _present(pc), pc).otherwise(F.col(base_col))

    return j.select("month", "reference", "declaration", "operation", "invoice_date",
                    win("_pinv", "invoice_no").alias("invoice_no"), "uuid",
                    win("_psup", "supplier").alias("supplier"), "concept",
                    F.when(hit & F.col("_pdate").isNotNull(), F.col("_pdate"))
                    .otherwise(F.col("payment_date")).alias("payment_date"),
                    win("_pgoods", "goods").alias("goods"), "total", hit.alias("overlaid"))


# ---- documents --------------------------------------------------------------

def document_table(docs: DataFrame) -> DataFrame:
    """Labelled fields of each decoded declaration document, one row per file."""
    return (docs.select(F.col("path").alias("file"), reference_from_filename("path").alias("reference"),
                        extract_fields("text").alias("_f"), "error")
            .select("file", "reference", "_f.declaration", "_f.customs_office", "_f.licence", "_f.entry_date",
                    "_f.payment_date", "_f.amount", "_f.supplier", "_f.goods", "error"))


def document_fill(base: DataFrame, documents: DataFrame) -> DataFrame:
    """Missing payment date and goods from the first document (lowest file) of the reference.

    Blank goods count as missing; where no document fills them they become NULL.
    """
    first = (documents.filter(F.col("reference").isNotNull())
             .groupBy(F.col("reference").alias("_dref"))
             .agg(F.min(F.struct("file", "payment_date", "goods")).alias("_d")))
    b = base.withColumn("_bk", ref_key("reference"))
    j = b.join(first, b["_bk"] == first["_dref"], "left")
    return j.select(
        *[c for c in BASE_COLUMNS if c not in ("payment_date", "goods")],
        F.coalesce(F.col("payment_date"), F.col("_d.payment_date")).alias("payment_date"),
        F.coalesce(F.when(F.trim("goods") != "", F.col("goods")), F.col("_d.goods")).alias("goods"),
    ).select(*BASE_COLUMNS)


# The cost lines of one declaration have different suppliers, so theirs isn't propagated.
PROPAGATED_FIELDS = ("payment_date", "goods")
PROPAGATION_ORDER = ("reference", "operation", "invoice_date", "invoice_no", "total")


def declaration_propagation(base: DataFrame, fields=PROPAGATED_FIELDS, order=PROPAGATION_ORDER) -> DataFrame:
    """Per month and declaration key, the last non-NULL value of each field overwrites every row.

    "Last" follows ``order`` ascending with NULLs after values, ties broken by
    the greatest value.
    The per-key winners come from an aggregate, which combines map-side, and
    are joined back; rows without a key take no part in the join, so they don't
    meet in one task, and are left as they are.
    """
    key = F.upper(F.trim("declaration"))
    keyed = base.withColumn("_dk", F.when(key != F.lit(""), key))
    # Each order column contributes (is NULL, value): NULLs sort after values.
    sort_key = [x for o in order for x in (F.col(o).isNull().alias(f"_n_{o}"), F.col(o))]
    with_key = keyed.filter(F.col("_dk").isNotNull())
    winners = with_key.groupBy(F.col("month").alias("_wm"), F.col("_dk").alias("_wk")).agg(*[
        F.max(F.when(F.col(f).isNotNull(), F.struct(*sort_key, F.col(f).alias("v"))))["v"]
        .alias(f"_w_{f}") for f in fields])
    j = with_key.join(winners, F.col("month").eqNullSafe(F.col("_wm")) & (F.col("_dk") == F.col("_wk")))
    out = j.select(*[F.coalesce(F.col(f"_w_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
                     for c in base.columns])
    return out.unionByName(keyed.filter(F.col("_dk").isNull()).select(*base.columns))


MISSING_FIELD_ORDER = ("supplier", "payment_date", "goods", "invoice_no")


def incomplete_condition() -> Column:
    missing = [is_missing(c) for c in MISSING_FIELD_ORDER]
    any_missing = missing[0] | missing[1] | missing[2] | missing[3]
    return partner_prefix("reference", ("LT", "MNS")) & any_missing


def incomplete_partner_rows(base: DataFrame) -> DataFrame:
    """Partner-reference rows still missing a field, with the missing field names."""
    names = F.array_compact(F.array(*[F.when(is_missing(c), F.lit(c)) for c in MISSING_FIELD_ORDER]))
    return base.filter(incomplete_condition()).withColumn("missing", names)


GRAM = 4
_PAD = "\0"


def _grams(text: Column) -> Column:
    """The distinct pieces of GRAM characters in a text, one for each place (one row each)."""
    return F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length(text) - (GRAM - 1)), lambda at: F.substring(text, at, F.lit(GRAM)))))


def names_with(values: DataFrame, members: DataFrame) -> DataFrame:
    """Every ``value`` with the members (``path`` and further columns) whose upper-cased file name contains it.

    Names are filed under their pieces of four characters.  A value is looked
    up under the one of its pieces that the fewest names have, and the names
    found there are searched for all of it; so a name gives one row for each
    of its characters, however many lengths the values have.  Names are filed
    with padding at their end: a value shorter than a piece then starts each
    piece that begins where it stands, and is looked up under all of those.
    """
    name = F.upper(file_name("path"))
    filed = members.filter(name != "").withColumn("_gram", _grams(F.concat(name, F.lit(_PAD * (GRAM - 1)))))
    frequency = filed.groupBy("_gram").agg(F.count(F.lit(1)).alias("_names"))
    distinct = values.select("value").filter(F.col("value") != "").distinct()
    # A piece that no name has is the rarest of all: its value is then found nowhere.
    rarest = (distinct.filter(F.length("value") >= GRAM).withColumn("_gram", _grams(F.col("value")))
              .join(frequency, "_gram", "left").groupBy("value")
              .agg(F.min(F.struct(F.coalesce("_names", F.lit(0)), "_gram"))["_gram"].alias("_gram")))
    starts = frequency.select("_gram", F.explode(F.array(*[
        F.substring("_gram", 1, n) for n in range(1, GRAM)])).alias("value"))
    short = distinct.filter(F.length("value") < GRAM).join(starts, "value").select("value", "_gram")
    # Only short values can meet a name under several pieces.
    return (rarest.unionByName(short).join(filed, "_gram").filter(F.contains(name, F.col("value")))
            .drop("_gram").distinct())


def _lookup_values(incomplete: DataFrame) -> DataFrame:
    """The texts to look for: reference, UUID and invoice number of each distinct lookup, in this order."""
    lookups = incomplete.select(*MATCH_KINDS).distinct()
    return lookups.select(*MATCH_KINDS, F.posexplode(F.array(*[F.upper(F.trim(k)) for k in MATCH_KINDS]))
                          .alias("kind_no", "value"))


def _archive_members(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("archive").isNotNull()).select("path", "archive", "member_no")


def document_matches(incomplete: DataFrame, docs: DataFrame) -> DataFrame:
    """Archive members whose file name contains a lookup's reference, UUID or invoice number, ranked."""
    values = _lookup_values(incomplete)
    best = (values.join(names_with(values, _archive_members(docs)), "value")
            .groupBy(*MATCH_KINDS, "path", "archive", "member_no").agg(F.min("kind_no").alias("_k")))
    kinds = F.array(*[F.lit(k) for k in MATCH_KINDS])
    w = Window.partitionBy(*MATCH_KINDS).orderBy(
        F.col("archive").asc_nulls_last(), F.col("member_no").asc_nulls_last(), F.col("path").asc_nulls_last())
    return best.select(*MATCH_KINDS, "path", "archive", "member_no",
                       F.element_at(kinds, F.col("_k") + F.lit(1)).alias("matched_on"),
                       F.row_number().over(w).cast("int").alias("rank"))


def first_matches(incomplete: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``path`` that ``document_matches`` ranks first for each lookup.

    A short invoice number stands in very many names, so the first member is
    taken for each text, before the lookups that share it.
    """
    values = _lookup_values(incomplete)
    place = F.struct("archive", F.col("member_no").isNull().alias("unplaced"), "member_no", "path")
    first = names_with(values, _archive_members(docs)).groupBy("value").agg(F.min(place).alias("_place"))
    return (values.join(first, "value").groupBy(*MATCH_KINDS).agg(F.min("_place").alias("_place"))
            .select(*MATCH_KINDS, "_place.path"))


def repair(base: DataFrame, matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Fill still-NULL supplier, payment date and goods of incomplete partner rows
    from the document of their first match; the invoice number never changes."""
    top = (matches
           .join(documents.select(F.col("file").alias("path"), F.col("supplier").alias("_rs"),
                                  F.col("payment_date").alias("_rp"), F.col("goods").alias("_rg")), "path", "left")
           .select(F.col("reference").alias("_lr"), F.col("uuid").alias("_lu"), F.col("invoice_no").alias("_li"),
                   "_rs", "_rp", "_rg"))
    b = base.withColumn("_inc", incomplete_condition())
    cond = (b["_inc"] & b["reference"].eqNullSafe(top["_lr"]) & b["uuid"].eqNullSafe(top["_lu"])
            & b["invoice_no"].eqNullSafe(top["_li"]))
    j = b.join(top, cond, "left")
    fixed = {c: F.when(F.col(c).isNull(), F.col(src)).otherwise(F.col(c))
             for c, src in (("supplier", "_rs"), ("payment_date", "_rp"), ("goods", "_rg"))}
    changed = None
    for c, src in (("supplier", "_rs"), ("payment_date", "_rp"), ("goods", "_rg")):
        ch = F.col(c).isNull() & F.col(src).isNotNull()
        changed = ch if changed is None else (changed | ch)
    return j.select(*[fixed.get(c, F.col(c)).alias(c) for c in base.columns],
                    F.coalesce(changed, F.lit(False)).alias("repaired"))


def reconciled_ledger(ledger: DataFrame, portal: DataFrame, docs: DataFrame) -> DataFrame:
    """Overlay, fill, propagate and repair the ledger; same rows as the ledger."""
    # The propagated ledger feeds both the member search and the repair, and the
    # documents fill and repair it: both are kept once in the shared checkpoint
    # folder rather than computed twice.
    work_dir(ledger.sparkSession)
    documents = document_table(docs).checkpoint()
    overlaid = portal_overlay(ledger, first_portal_row(portal)).select(*BASE_COLUMNS)
    filled = document_fill(overlaid, documents)
    propagated = declaration_propagation(filled).checkpoint()
    matches = first_matches(incomplete_partner_rows(propagated), docs)
    return repair(propagated, matches, documents).select(*RECONCILED_COLUMNS)


def write_reconciled(reconciled: DataFrame, path: str, month: str | None = None) -> DataFrame:
    """Publish the reconciled ledger as one result per month, sorted by
    reference, and log how many partner rows remain incomplete."""
    written = save_results({"reconciled": reconciled}, path, by="month", order=["reference"],
                           parts=None if month is None else [month])["reconciled"]
    still_incomplete(written)
    return written


def still_incomplete(reconciled: DataFrame) -> int:
    """Count of partner rows still missing a field after repair (logged)."""
    n = reconciled.filter(incomplete_condition()).count()
    if n:
        log.warning("%d partner ledger rows are still incomplete after repair", n)
    return n


def unmatched_portal_costs(ledger: DataFrame, portal: DataFrame) -> DataFrame:
    """Portal keys with no ledger row of the same reference key and amount."""
    keys = first_portal_row(portal)
    lk = ledger.select(ref_key("reference").alias("reference_key"), F.col("total").alias("amount"))
    exact = lk.filter(F.col("amount").isNotNull()).distinct()
    unmatched = keys.join(exact, ["reference_key", "amount"], "left_anti")
    per_ref = lk.groupBy("reference_key").agg(F.count(F.lit(1)).alias("_n"))
    j = unmatched.join(per_ref, "reference_key", "left")
    lines = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return j.select("reference_key", "amount", "row_no", (lines > 0).alias("known_reference"),
                    lines.alias("ledger_lines"))


# ---- work lists ---------------------------------------------------------------

def document_worklist(shipments: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct partner references needing documents, grouped by legal entity
    (NULL entity: clients that map to no entity)."""
    rows = shipments.filter(F.upper(F.trim("branch")) == F.lit("CORRESPONSALIAS")) \
        .filter(F.coalesce(F.upper(F.trim("reference")).contains("LT"), F.lit(False)))
    refs = (rows.select(first_label(load_rules(rules, "entity")).alias("entity"), ref_key("reference").alias("ref"))
            .distinct())
    return (refs.groupBy("entity").agg(F.sort_array(F.collect_list("ref")).alias("refs"))
            .withColumn("ref_count", F.size("refs").cast("bigint")))


def warn_unmapped(worklist: DataFrame) -> int:
    """Log how many worklist references belong to clients that map to no entity."""
    row = worklist.filter(F.col("entity").isNull()).agg(F.sum("ref_count")).first()
    n = int(row[0] or 0) if row else 0
    if n:
        log.warning("%d partner references belong to clients that map to no entity", n)
    return n


def missing_documents(worklist: DataFrame, documents: DataFrame) -> DataFrame:
    """Worklist references without a decoded document, with their failed files."""
    refs = worklist.select("entity", F.explode("refs").alias("reference"))
    stats = (documents.groupBy("reference")
             .agg(F.bool_or(F.col("error").isNull()).alias("_ok"),
                  F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("failed_files")))
    j = refs.join(stats, "reference", "left")
    return (j.filter(~F.coalesce(F.col("_ok"), F.lit(False)))
            .select("entity", "reference", F.coalesce("failed_files", F.lit(0)).cast("bigint").alias("failed_files")))


# ---- cumulative ledger --------------------------------------------------------

def ledger_upsert(reconciled: DataFrame, table: str, path: str, months: list[str | None] | None = None) -> None:
    """Replace these months of the cumulative table, or all that it or the ledger has when None.

    ``table`` is a table of Spark's catalog with its files under ``path``.
    Other months stay as they are, and the same run repeated gives the same
    table.  Each month is switched as a whole: a run that stops midway leaves
    it as it was before or after the run.
    """
    if months is None:
        found = reconciled.select("month")
        if reconciled.sparkSession.catalog.tableExists(table):
            found = found.union(read_ledger_table(reconciled.sparkSession, table).select("month"))
        months = _months(found)
    replace_partitions(reconciled, table, path, "month", months)


def _months(rows: DataFrame) -> list[str | None]:
    return [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]


def read_ledger_table(spark: SparkSession, table: str) -> DataFrame:
    """The cumulative table as it is now."""
    return spark.table(table).select(*RECONCILED_COLUMNS)


# ---- entry points ---------------------------------------------------------------

def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def _ledger(spark, d, month=None):
    return L.ledger_rows(spark, d, month)


def first_portal_row_from_tables(spark, tables_dir):
    return first_portal_row(read_table(spark, tables_dir, "portal_costs"))


def portal_overlay_from_tables(spark, tables_dir, month=None):
    return portal_overlay(_ledger(spark, tables_dir, month),
                          first_portal_row(read_table(spark, tables_dir, "portal_costs")))


def document_table_from_tables(spark, tables_dir):
    return document_table(read_table(spark, tables_dir, "declaration_docs"))


def _filled(spark, d, month=None):
    base = portal_overlay_from_tables(spark, d, month).select(*BASE_COLUMNS)
    return document_fill(base, document_table(read_table(spark, d, "declaration_docs")))


def document_fill_from_tables(spark, tables_dir, month=None):
    return _filled(spark, tables_dir, month)


def declaration_propagation_from_tables(spark, tables_dir, month=None):
    return declaration_propagation(_filled(spark, tables_dir, month))


def incomplete_partner_rows_from_tables(spark, tables_dir, month=None):
    return incomplete_partner_rows(declaration_propagation(_filled(spark, tables_dir, month)))


def document_matches_from_tables(spark, tables_dir, month=None):
    # The member search reads the incomplete rows more than once: they are kept
    # in the shared checkpoint folder.
    work_dir(spark)
    inc = incomplete_partner_rows(declaration_propagation(_filled(spark, tables_dir, month))).checkpoint(eager=True)
    return document_matches(inc, read_table(spark, tables_dir, "declaration_docs"))


def reconciled_ledger_from_tables(spark, tables_dir, month=None, output_dir: str | None = None):
    """Writes the reconciled ledger as the month's result (every month by default) and returns it."""
    return write_reconciled(_reconciled(spark, tables_dir, month), output_dir or run_dir(spark, "reconciled"), month)


def _reconciled(spark, tables_dir, month=None):
    return reconciled_ledger(_ledger(spark, tables_dir, month), *_t(spark, tables_dir, "portal_costs",
                                                                      "declaration_docs"))


def unmatched_portal_costs_from_tables(spark, tables_dir):
    return unmatched_portal_costs(_ledger(spark, tables_dir), read_table(spark, tables_dir, "portal_costs"))


def document_worklist_from_tables(spark, tables_dir):
    wl = document_worklist(*_t(spark, tables_dir, "shipments", "goods_rules"))
    warn_unmapped(wl)
    return wl


def missing_documents_from_tables(spark, tables_dir):
    wl = document_worklist(*_t(spark, tables_dir, "shipments", "goods_rules"))
    return missing_documents(wl, document_table(read_table(spark, tables_dir, "declaration_docs")))


def ledger_upsert_from_tables(spark, tables_dir, table: str | None = None, path: str | None = None):
    """Build the cumulative ledger month by month (twice for the first month) and read it back.

    Without a name it is a new table of the catalog.
    """
    table = table or f"cumulative_ledger_{uuid.uuid4().hex[:12]}"
    path = path or run_dir(spark, "cumulative-ledger")
    reconciled = reconciled_ledger_from_tables(spark, tables_dir)
    months = _months(reconciled)
    for run in (months[:1], months):
        replace_partitions(reconciled, table, path, "month", run)
    return read_ledger_table(spark, table)
