"""Generic table operators: layouts, headers, lineage, periods, exclusions, unions and sorts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from customsflow.functions.dates import month_range


def select_layout(df: DataFrame, layout: list[tuple[str, str]], strict: bool = True) -> DataFrame:
    """Rename and order columns by ``(source, target)`` pairs.

    Strict mode raises naming every missing source column; lenient mode
    skips them.
    """
    missing = [src for src, _ in layout if src not in df.columns]
    if missing and strict:
        raise ValueError(f"layout columns missing from the input: {missing}")
    return df.select(*[F.col(src).alias(dst) for src, dst in layout if src in df.columns])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names trimmed with inner white space collapsed; unnamed columns
    (blank, or Spark's ``_c<n>`` placeholders) are dropped."""
    keep = []
    for c in df.columns:
        name = " ".join(c.split())
        if not name or (name.startswith("_c") and name[2:].isdigit()):
            continue
        keep.append(F.col(f"`{c}`").alias(name))
    return df.select(*keep)


def resolve_columns(df: DataFrame, aliases: dict[str, list[str]], required: list[str] | None = None) -> DataFrame:
    """Rename the first existing candidate of each target (exact, then ignoring
    case and outer spaces); raise if a required target has no candidate."""
    lookup = {c.strip().lower(): c for c in df.columns}
    renames, absent = {}, []
    for target, candidates in aliases.items():
        found = next((c for c in candidates if c in df.columns), None)
        if found is None:
            found = next((lookup[c.strip().lower()] for c in candidates if c.strip().lower() in lookup), None)
        if found is None:
            absent.append(target)
        elif found != target:
            renames[found] = target
    missing = [t for t in (required or []) if t in absent]
    if missing:
        raise ValueError(f"required columns not found under any alias: {missing}")
    return df.withColumnsRenamed(renames) if renames else df


def with_lineage(df: DataFrame, sheet: str | None = None) -> DataFrame:
    """Source file name (from the file metadata of a file-based frame) and sheet
    as the last columns."""
    out = df.withColumn("source_file", F.col("_metadata.file_name"))
    return out.withColumn("source_sheet", F.lit(sheet).cast("string"))


def period_filter(df: DataFrame, date_col: str, start: dt.date | None = None, end: dt.date | None = None,
                  month: str | None = None, months: list[str] | None = None) -> DataFrame:
    """Inclusive date range, one ``yyyy-MM`` month, or a batch of months
    (widened to their covering range, then filtered to exactly those months).
    NULL dates drop out; the range is a plain comparison Spark pushes to the scan."""
    c = F.col(date_col)
    if month:
        start, end = month_range(month)
    if months:
        bounds = [month_range(m) for m in months]
        start, end = min(b[0] for b in bounds), max(b[1] for b in bounds)
        df = df.filter(F.date_format(c, "yyyy-MM").isin(*months))
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return df.filter(cond)


def contains_any(col: str, terms) -> Column:
    u = F.upper(F.col(col))
    return reduce(lambda a, b: a | b, [u.contains(t.upper()) for t in terms])


def exclude_patterns(df: DataFrame, terms_by_column: dict[str, list[str]]) -> DataFrame:
    """Drop rows whose column contains any of its terms (any case); a NULL in
    a tested column drops the row too."""
    cond = reduce(lambda a, b: a | b, [contains_any(c, terms) for c, terms in terms_by_column.items()])
    return df.filter(~F.coalesce(cond, F.lit(True)))


def exclude_combination(df: DataFrame, ref_col: str, prefixes: list[str], concept_col: str, term: str) -> DataFrame:
    """Drop rows whose trimmed reference starts with a prefix while the concept
    contains the term; NULLs keep the row."""
    ref = F.upper(F.trim(F.col(ref_col)))
    starts = reduce(lambda a, b: a | b, [ref.startswith(p.upper()) for p in prefixes])
    both = starts & F.upper(F.col(concept_col)).contains(term.upper())
    return df.filter(~F.coalesce(both, F.lit(False)))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows of the columns with no NULL or blank value."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & (F.trim(F.col(c).cast("string")) != "") for c in cols])
    return df.select(*cols).filter(cond).distinct()


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a frame are NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sort_report(df: DataFrame, keys: list[str], nulls_first: bool = True) -> DataFrame:
    """Final report order (SQL reports put NULL first, spreadsheet ones last)."""
    order = [F.col(k).asc_nulls_first() if nulls_first else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def to_wide(long: DataFrame, index: list[str], column: str, value: str, values: list[str],
            fill=None) -> DataFrame:
    """Pivot a long KPI table to one column per listed value (gaps filled with ``fill``)."""
    wide = long.groupBy(*index).pivot(column, values).agg(F.first(value))
    if fill is not None:
        wide = wide.fillna(fill, subset=values)
    return wide
