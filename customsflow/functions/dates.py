"""Date parsing, business-day arithmetic and date labels as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from customsflow.functions.sqltext import expr, literal, sql_all

# Spanish month names, January first, used by the long date labels.
MONTH_NAMES_ES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
                  "agosto", "septiembre", "octubre", "noviembre", "diciembre"]

# Lead-time bands: upper edge (inclusive) and label; larger values are "16+",
# and missing or negative durations are "S/D" (no data).
BAND_EDGES = [(1, "0-1"), (3, "2-3"), (5, "4-5"), (10, "6-10"), (15, "11-15")]
TOP_BAND = "16+"
NO_DATA = "S/D"

_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Operator-typed date text to a date.

    The text is trimmed and cut at its first space (dropping a time or a
    suffix such as `` ENTREGADO``), then read as ``d/M/yyyy`` or
    ``yyyy-MM-dd``.  Anything else, or a day not on the calendar, is NULL.
    Date-typed input is passed through.
    """
    texts = sql_all(c)
    if texts:
        x = f"substring_index(trim(CAST({texts[0]} AS STRING)), ' ', 1)"
        return expr(f"CASE WHEN {x} RLIKE '{_DMY}' THEN try_to_date({x}, 'd/M/yyyy') "
                    f"WHEN {x} RLIKE '{_ISO}' THEN try_to_date({x}, 'yyyy-MM-dd') END")
    s = F.substring_index(F.trim(_col(c).cast("string")), " ", 1)
    return F.coalesce(
        F.when(s.rlike(_DMY), F.try_to_date(s, "d/M/yyyy")),
        F.when(s.rlike(_ISO), F.try_to_date(s, "yyyy-MM-dd")),
    )


def is_partner_branch(branch) -> Column:
    """Correspondent (partner) branch rows."""
    texts = sql_all(branch)
    if texts:
        return expr(f"upper(trim({texts[0]})) = 'CORRESPONSALIAS'")
    return F.upper(F.trim(_col(branch))) == F.lit("CORRESPONSALIAS")


def effective_payment_date(branch="branch", partner="partner_payment_date",
                           own="payment_date") -> Column:
    """Partner rows use the partner's payment date, others their own; no fallback."""
    texts = sql_all(branch, partner, own)
    if texts:
        b, p, o = texts
        return expr(f"CASE WHEN upper(trim({b})) = 'CORRESPONSALIAS' THEN CAST({p} AS DATE) ELSE CAST({o} AS DATE) END")
    return F.when(is_partner_branch(branch), _col(partner).cast("date")).otherwise(_col(own).cast("date"))


def _weekdays_before(day_number: Column) -> Column:
    # Monday-to-Friday days strictly before the given epoch day number,
    # counted from Monday 1970-01-05 (epoch day 4).
    n = day_number - F.lit(4)
    return F.lit(5) * F.floor(n / F.lit(7)) + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start, end) -> Column:
    """Monday-Friday days from start to end, both included.

    If end is before start the result is minus the weekdays strictly between
    them; NULL if either date is NULL.  No holiday calendar.
    """
    texts = sql_all(start, end)
    if texts:
        def before(day: str) -> str:
            return f"(5 * floor(({day} - 4) / 7) + least(pmod({day} - 4, 7), 5))"
        return expr(f"CAST({before(f'(unix_date({texts[1]}) + 1)')} - {before(f'unix_date({texts[0]})')} AS INT)")
    a = F.unix_date(_col(start))
    b = F.unix_date(_col(end))
    return (_weekdays_before(b + F.lit(1)) - _weekdays_before(a)).cast("int")


def elapsed_business_days(start, end) -> Column:
    """Business days minus one, never below zero; NULL if a date is missing."""
    bd = business_days(start, end)
    texts = sql_all(bd)
    if texts:
        return expr(f"CASE WHEN {texts[0]} IS NOT NULL THEN greatest({texts[0]} - 1, 0) END")
    return F.when(bd.isNotNull(), F.greatest(bd - F.lit(1), F.lit(0)))


def calendar_days(start, end) -> Column:
    """Signed calendar days from start to end."""
    texts = sql_all(start, end)
    if texts:
        return expr(f"datediff({texts[1]}, {texts[0]})")
    return F.datediff(_col(end), _col(start))


def lead_time_band(days) -> Column:
    """Band label of a business-day duration."""
    texts = sql_all(days)
    if texts:
        x = texts[0]
        branches = " ".join(f"WHEN {x} <= {edge} THEN {literal(label)}" for edge, label in BAND_EDGES)
        return expr(f"CASE WHEN {x} IS NULL OR {x} < 0 THEN {literal(NO_DATA)} {branches} ELSE {literal(TOP_BAND)} END")
    d = _col(days)
    out = F.when(d.isNull() | (d < 0), F.lit(NO_DATA))
    for edge, label in BAND_EDGES:
        out = out.when(d <= edge, F.lit(label))
    return out.otherwise(F.lit(TOP_BAND))


def month_text(c) -> Column:
    """``yyyy-MM`` of a date."""
    texts = sql_all(c)
    if texts:
        return expr(f"date_format({texts[0]}, 'yyyy-MM')")
    return F.date_format(_col(c), "yyyy-MM")


def format_dmy(c) -> Column:
    """``dd/MM/yyyy`` text of a date."""
    texts = sql_all(c)
    if texts:
        return expr(f"date_format({texts[0]}, 'dd/MM/yyyy')")
    return F.date_format(_col(c), "dd/MM/yyyy")


def month_name_es(c) -> Column:
    """Spanish month name of a date (``date_format`` only knows English)."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_ES])
    return F.try_element_at(names, F.month(_col(c)))


def long_date_es(c) -> Column:
    """``5 de marzo de 2026`` style label."""
    d = _col(c)
    return F.when(d.isNotNull(), F.concat_ws(" de ", F.dayofmonth(d).cast("string"), month_name_es(d),
                                              F.year(d).cast("string")))


DATE_STYLES = ("dmy", "month", "year_month", "month_name", "long")


def format_date(c, style: str = "dmy") -> Column:
    """A date as report text: ``dd/MM/yyyy`` (``dmy``), month number (``month``),
    ``yyyy-MM`` (``year_month``), Spanish month name (``month_name``) or a
    long Spanish date (``long``)."""
    if style == "dmy":
        return format_dmy(c)
    if style == "month":
        return F.month(_col(c))
    if style == "year_month":
        return month_text(c)
    if style == "month_name":
        return month_name_es(c)
    if style == "long":
        return long_date_es(c)
    raise ValueError(f"unknown date style {style!r}; expected one of {DATE_STYLES}")


def relative_day(c, as_of) -> Column:
    """Whether a date is before, on or after ``as_of``; NULL if the date is NULL."""
    d = _col(c)
    ref = F.lit(as_of) if isinstance(as_of, (dt.date, str)) else as_of
    ref = ref.cast("date")
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d < ref, F.lit("ANTERIOR"))
            .when(d == ref, F.lit("HOY"))
            .otherwise(F.lit("POSTERIOR")))


def completeness_flag(delivery, invoice) -> Column:
    """0 when delivery is blank, or its first 10 characters do not read as a date
    while an invoice date exists; 1 when both are present; else 2."""
    dlv = _col(delivery)
    inv = _col(invoice)
    blank = dlv.isNull() | (F.trim(dlv) == F.lit(""))
    unreadable = parse_date(F.substring(dlv, 1, 10)).isNull()
    return (F.when(blank, F.lit(0))
            .when(unreadable & inv.isNotNull(), F.lit(0))
            .when(inv.isNotNull(), F.lit(1))
            .otherwise(F.lit(2))).cast("int")


def period_bounds(as_of: dt.date, kind: str) -> tuple[dt.date, dt.date]:
    """Date range of a reporting period relative to ``as_of``.

    ``previous_month``: the whole month before; ``month_to_date``: first of
    the month to ``as_of``; ``two_months``: the two months before; ``lag``:
    first day of month M-2 to the last day of M-1.
    """
    first = as_of.replace(day=1)
    prev_end = first - dt.timedelta(days=1)
    prev_start = prev_end.replace(day=1)
    if kind == "previous_month":
        return prev_start, prev_end
    if kind == "month_to_date":
        return first, as_of
    if kind in ("two_months", "lag"):
        start2 = (prev_start - dt.timedelta(days=1)).replace(day=1)
        return start2, prev_end
    raise ValueError(f"unknown period kind: {kind}")


def month_range(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a ``yyyy-MM`` month."""
    start = dt.date(int(month[:4]), int(month[5:7]), 1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return start, nxt - dt.timedelta(days=1)
