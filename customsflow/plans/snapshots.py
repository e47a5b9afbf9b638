"""Consolidation of weekly tracking workbooks into one current table.

Rows of later files win.  The de-duplication key is chosen once per sheet
from an ordered list of candidate column lists; keyless rows are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from customsflow.session import run_dir, work_dir
from customsflow.sources.files import list_snapshots, read_workbook_sheets, resolve_cells, workbook_files
from customsflow.sources.sinks import save_results
from customsflow.sources.tables import read_table

LINEAGE_COLUMNS = ("file", "sheet", "file_rank", "row_no")
SNAPSHOT_COLUMNS = ["file", "sheet", "file_rank", "row_no", "concat_key", "row_id", "full_declaration",
                    "traffic_reference", "master_waybill", "transport_doc", "house_waybill", "eta", "status",
                    "goods", "notes"]
MAIN_SHEET = "Seguimiento"
# Key candidates in order; the fourth depends on the sheet's waybill column.
CANDIDATES = [["concat_key"], ["row_id"], ["full_declaration", "traffic_reference"]]
MAIN_SHEET_WAYBILL_KEY = ["master_waybill", "transport_doc", "eta"]
OTHER_SHEET_WAYBILL_KEY = ["master_waybill", "house_waybill", "eta"]
MIN_VALUES = 2
# Headers of the weekly tracking workbooks are on the second row.
HEADER_ROW = 2
# Workbook header names (any case, outer spaces ignored) of each snapshot column.
TRACKING_HEADERS = {
    "concat_key": ["CONCAT"],
    "row_id": ["ID"],
    "full_declaration": ["PEDIMENTO COMPLETO"],
    "traffic_reference": ["REFERENCE / TRAFICO", "REFERENCIA"],
    "master_waybill": ["MAWB"],
    "transport_doc": ["DOC. DE TRANSPORTE"],
    "house_waybill": ["HAWB / BL"],
    "eta": ["ETA"],
    "status": ["ESTATUS", "STATUS"],
    "goods": ["MERCANCIA", "DESCRIPCION"],
    "notes": ["OBSERVACIONES", "NOTAS"],
}


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LINEAGE_COLUMNS]


def drop_sparse_rows(df: DataFrame, min_values: int = MIN_VALUES) -> DataFrame:
    """Drops rows with fewer than ``min_values`` non-NULL data cells."""
    return df.na.drop(thresh=min_values, subset=data_columns(df))


def _nonnull(cols) -> Column:
    total = None
    for c in cols:
        term = F.count(c)
        total = term if total is None else total + term
    return total


def dedup_key_choice(snapshots: DataFrame) -> DataFrame:
    """First candidate column list holding any value in each sheet (one aggregate per sheet)."""
    rows = drop_sparse_rows(snapshots)
    counts = rows.groupBy("sheet").agg(
        *[_nonnull(c).alias(f"_c{i + 1}") for i, c in enumerate(CANDIDATES)],
        _nonnull(MAIN_SHEET_WAYBILL_KEY).alias("_c4main"), _nonnull(OTHER_SHEET_WAYBILL_KEY).alias("_c4other"))
    all_sheets = snapshots.select("sheet").distinct()
    c4 = F.when(F.col("sheet") == MAIN_SHEET, F.col("_c4main")).otherwise(F.col("_c4other"))
    key4 = F.when(F.col("sheet") == MAIN_SHEET, F.array(*[F.lit(c) for c in MAIN_SHEET_WAYBILL_KEY])) \
        .otherwise(F.array(*[F.lit(c) for c in OTHER_SHEET_WAYBILL_KEY]))
    j = all_sheets.join(counts, "sheet", "left")
    no = (F.when(F.col("_c1") > 0, F.lit(1)).when(F.col("_c2") > 0, F.lit(2))
          .when(F.col("_c3") > 0, F.lit(3)).when(c4 > 0, F.lit(4)))
    cols = (F.when(no == 1, F.array(*[F.lit(c) for c in CANDIDATES[0]]))
            .when(no == 2, F.array(*[F.lit(c) for c in CANDIDATES[1]]))
            .when(no == 3, F.array(*[F.lit(c) for c in CANDIDATES[2]]))
            .when(no == 4, key4))
    return j.select("sheet", no.cast("int").alias("candidate_no"), cols.alias("key_columns"))


def _part(c: str) -> Column:
    return F.upper(F.trim(F.coalesce(F.col(c), F.lit(""))))


def with_key(snapshots: DataFrame, choice: DataFrame) -> DataFrame:
    """Non-sparse rows with ``key_parts`` (NULL when the row or sheet has no key)."""
    rows = drop_sparse_rows(snapshots).join(choice.select("sheet", "candidate_no"), "sheet", "left")
    no = F.col("candidate_no")
    parts = (F.when(no == 1, F.array(*[_part(c) for c in CANDIDATES[0]]))
             .when(no == 2, F.array(*[_part(c) for c in CANDIDATES[1]]))
             .when(no == 3, F.array(*[_part(c) for c in CANDIDATES[2]]))
             .when((no == 4) & (F.col("sheet") == MAIN_SHEET), F.array(*[_part(c) for c in MAIN_SHEET_WAYBILL_KEY]))
             .when(no == 4, F.array(*[_part(c) for c in OTHER_SHEET_WAYBILL_KEY])))
    keyed = F.exists(parts, lambda p: p != F.lit(""))
    return rows.withColumn("key_parts", F.when(F.coalesce(keyed, F.lit(False)), parts)).drop("candidate_no")


# What makes a row the later one.  A table numbers its rows across all files; rows read from workbooks are numbered in
# each sheet anew, so there the file decides between workbooks of one rank.
TABLE_ORDER = ("file_rank", "row_no", "file")
WORKBOOK_ORDER = ("file_rank", "file", "row_no")


def _latest_rows(keyed: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Place of the latest row of each key and the number of rows that share it."""
    return (keyed.groupBy("sheet", "key_parts")
            .agg(F.max(F.struct(*order)).alias("_latest"), F.count(F.lit(1)).alias("group_rows"))
            .select("sheet", "key_parts", "_latest.*", "group_rows"))


def consolidate(snapshots: DataFrame, choice: DataFrame | None = None,
                order: tuple[str, ...] = TABLE_ORDER) -> DataFrame:
    """Latest row in ``order`` per sheet and key; keyless rows stay."""
    choice = choice if choice is not None else dedup_key_choice(snapshots)
    rows = with_key(snapshots, choice)
    keyed = rows.filter(F.col("key_parts").isNotNull())
    # The winners join back on the place of their row: an evenly spread key,
    # whatever the size of the largest group.
    kept = keyed.join(_latest_rows(keyed, order).select("sheet", *order), ["sheet", *order], "left_semi")
    keyless = rows.filter(F.col("key_parts").isNull())
    return kept.unionByName(keyless).select(*snapshots.columns)


def snapshot_duplicates(snapshots: DataFrame, choice: DataFrame | None = None,
                        order: tuple[str, ...] = TABLE_ORDER) -> DataFrame:
    """Every row of a key that occurs more than once in its sheet, winner flagged."""
    choice = choice if choice is not None else dedup_key_choice(snapshots)
    keyed = with_key(snapshots, choice).filter(F.col("key_parts").isNotNull())
    groups = (_latest_rows(keyed, order).filter(F.col("group_rows") >= 2)
              .select("sheet", "key_parts", "group_rows", F.struct(*order).alias("_winner")))
    j = keyed.join(groups, ["sheet", "key_parts"], "inner")
    return j.select("sheet", "row_no", "file", "file_rank", "key_parts", "group_rows",
                    (F.struct(*order) == F.col("_winner")).alias("winner"))


def consolidation_summary(snapshots: DataFrame, choice: DataFrame | None = None,
                          order: tuple[str, ...] = TABLE_ORDER) -> DataFrame:
    # The choice feeds three branches; fixed once, it is not recomputed for each.
    choice = choice if choice is not None else fixed_choice(snapshots)
    dcols = data_columns(snapshots)
    inputs = snapshots.groupBy("sheet").agg(F.count(F.lit(1)).alias("input_rows"))
    kept_rows = drop_sparse_rows(snapshots).groupBy("sheet").agg(F.count(F.lit(1)).alias("_kept"))
    final = consolidate(snapshots, choice, order)
    final_stats = final.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("final_rows"),
        sum(F.when(F.count(c) > 0, F.lit(1)).otherwise(F.lit(0)) for c in dcols).alias("data_columns"))
    dups = snapshot_duplicates(snapshots, choice, order).groupBy("sheet").agg(F.count(F.lit(1)).alias("duplicate_rows"))
    j = (inputs.join(kept_rows, "sheet", "left").join(final_stats, "sheet", "left")
         .join(dups, "sheet", "left").join(choice, "sheet", "left"))
    return j.select("sheet", "input_rows",
                    (F.col("input_rows") - F.coalesce("_kept", F.lit(0))).alias("sparse_rows"),
                    F.coalesce("final_rows", F.lit(0)).cast("bigint").alias("final_rows"),
                    F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
                    F.array_join("key_columns", ", ").alias("key_used"),
                    F.coalesce("data_columns", F.lit(0)).cast("int").alias("data_columns"))


def snapshot_key_history(snapshots: DataFrame, choice: DataFrame | None = None) -> DataFrame:
    """How each key moved through the weekly files: counts, ranks, status changes.

    Status changes are counted without a window over a whole key: rows are
    compared with their predecessor inside each (key, file) chunk, and each
    chunk's first status with the previous chunk's last status in a small
    table of one row per chunk.  A key seen in many files never lands whole
    in one task.
    """
    choice = choice if choice is not None else dedup_key_choice(snapshots)
    keyed = (with_key(snapshots, choice).filter(F.col("key_parts").isNotNull())
             .withColumn("_st", F.upper(F.trim("status"))))
    key = ["sheet", "key_parts"]
    in_file = Window.partitionBy(*key, "file_rank").orderBy("row_no")
    prev = F.lag("_st").over(in_file)
    inner = keyed.withColumn("_chg", F.when(F.row_number().over(in_file) > 1,
                                            (~F.col("_st").eqNullSafe(prev)).cast("int")).otherwise(F.lit(0)))
    chunks = (inner.groupBy(*key, "file_rank")
              .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_chg").alias("_inner"),
                   F.min(F.struct("row_no", F.col("_st").alias("s")))["s"].alias("_first"),
                   F.max(F.struct("row_no", F.col("_st").alias("s"), F.col("status").alias("raw"))).alias("_last")))
    across = Window.partitionBy(*key).orderBy("file_rank")
    prev_last = F.lag(F.col("_last")["s"]).over(across)
    edges = chunks.withColumn("_edge", F.when(F.row_number().over(across) > 1,
                                              (~F.col("_first").eqNullSafe(prev_last)).cast("int")).otherwise(F.lit(0)))
    return (edges.groupBy(*key)
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                 F.min("file_rank").alias("first_rank"), F.max("file_rank").alias("last_rank"),
                 (F.sum("_inner") + F.sum("_edge")).cast("bigint").alias("status_changes"),
                 F.max(F.struct("file_rank", F.col("_last")["raw"].alias("raw")))["raw"].alias("last_status")))


def fixed_choice(snapshots: DataFrame) -> DataFrame:
    """The key choice computed once and kept in the shared checkpoint folder
    (one row per sheet), so several outputs reuse it instead of recomputing it."""
    work_dir(snapshots.sparkSession)
    return dedup_key_choice(snapshots).checkpoint()


def consolidation_set(snapshots: DataFrame, order: tuple[str, ...] = TABLE_ORDER) -> dict[str, DataFrame]:
    """The named result set written per run: consolidated rows, duplicates, summary."""
    choice = fixed_choice(snapshots)
    return {"consolidated": consolidate(snapshots, choice, order),
            "duplicates": snapshot_duplicates(snapshots, choice, order),
            "summary": consolidation_summary(snapshots, choice, order)}


def write_consolidation(snapshots: DataFrame, path: str, order: tuple[str, ...] = TABLE_ORDER) -> dict[str, DataFrame]:
    """Publishes the set, each table in parts by sheet, and returns what was written."""
    return save_results(consolidation_set(snapshots, order), path, by="sheet")


def snapshots_from_workbooks(spark: SparkSession, folder: str, ranks: list[str] | dict[str, int] | None = None,
                             sheets: list[str] | None = None, exclude: str | None = "CONSOLIDADO") -> DataFrame:
    """Snapshot rows read from a folder of weekly tracking workbooks.

    Files are ranked by the caller or by modification time (later files are
    newer).  All sheets are read unless some are named; ``row_no`` is the data
    row's position in its sheet.  A sheet that can't be read is left out.
    """
    ranked = list_snapshots(spark, folder, "*.xlsx", ranks, exclude)
    files = workbook_files(spark, folder, "*.xlsx", ranks).join(ranked.select("path"), "path", "left_semi")
    cells = read_workbook_sheets(files, sheets, HEADER_ROW)
    rows = resolve_cells(cells.filter(F.col("error").isNull()).drop("error"), TRACKING_HEADERS)
    return (rows.join(ranked.select("path", F.col("name").alias("file"), "file_rank"), "path")
            .select(*SNAPSHOT_COLUMNS))


def consolidate_workbooks(spark: SparkSession, folder: str, output_dir: str | None = None,
                          ranks: list[str] | dict[str, int] | None = None, sheets: list[str] | None = None) -> DataFrame:
    """The consolidated tracking table of a folder of weekly workbooks, in one job.

    Reads every sheet (or the named ones), writes the consolidated rows, the
    duplicate report and the summary per sheet, and returns the first.
    ``sheet_row`` is the row's position among the data rows of its sheet.
    """
    # Written first: the tables of the set read the rows many times, and each time would decode every workbook anew.
    rows = save_results({"rows": snapshots_from_workbooks(spark, folder, ranks, sheets)}, run_dir(spark, "workbook-rows"))["rows"]
    written = write_consolidation(rows, output_dir or run_dir(spark, "workbooks-consolidated"), WORKBOOK_ORDER)
    return (written["consolidated"]
            .select("file_rank", "file", "sheet", F.col("row_no").cast("int").alias("sheet_row"),
                    *[c for c in SNAPSHOT_COLUMNS if c not in LINEAGE_COLUMNS]))


def _snap(spark, d):
    return read_table(spark, d, "tracking_snapshots")


def dedup_key_choice_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_key_choice(_snap(spark, tables_dir))


def consolidate_snapshots_from_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the consolidation set and returns the consolidated table read back."""
    snaps = _snap(spark, tables_dir)
    return write_consolidation(snaps, output_dir or run_dir(spark, "consolidation"))["consolidated"]


def snapshot_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_duplicates(_snap(spark, tables_dir))


def consolidation_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consolidation_summary(_snap(spark, tables_dir))


def snapshot_key_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_key_history(_snap(spark, tables_dir))
