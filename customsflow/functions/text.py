"""Key normalisation and small text rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from customsflow.functions.sqltext import expr, sql_all

# Text that operators type for "no value".
MISSING_SENTINELS = ["S/D", "NAN", "NONE"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ref_key(c="reference") -> Column:
    """Shipment reference key: trimmed, upper-cased, without '/'."""
    texts = sql_all(c)
    if texts:
        return expr(f"replace(upper(trim({texts[0]})), '/', '')")
    return F.replace(F.upper(F.trim(_col(c))), F.lit("/"), F.lit(""))


def norm_text(c) -> Column:
    """Trimmed, upper-cased text (accents kept)."""
    texts = sql_all(c)
    if texts:
        return expr(f"upper(trim({texts[0]}))")
    return F.upper(F.trim(_col(c)))


def last_n(c, n: int = 7) -> Column:
    """Last ``n`` characters of the trimmed text."""
    return F.right(F.trim(_col(c)), F.lit(n))


def declaration_suffix(c="declaration", n: int = 7) -> Column:
    """Last ``n`` characters of a declaration with all white space removed."""
    return F.right(F.regexp_replace(_col(c), r"\s+", ""), F.lit(n))


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when blank."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def invoice_key(series="invoice_series", folio="invoice_folio") -> Column:
    """Broker invoice key: first character of the trimmed series plus the
    trimmed folio; a NULL part counts as empty."""
    texts = sql_all(series, folio)
    if texts:
        return expr(f"concat_ws('', substring(trim({texts[0]}), 1, 1), trim({texts[1]}))")
    return F.concat_ws("", F.substring(F.trim(_col(series)), 1, 1), F.trim(_col(folio)))


def null_if_missing(c, sentinels=MISSING_SENTINELS) -> Column:
    """NULL for blank text and for typed 'no value' sentinels, any case."""
    x = _col(c)
    t = F.upper(F.trim(x))
    return F.when((t != F.lit("")) & ~t.isin(*[s.upper() for s in sentinels]), x)


def is_missing(c, sentinels=MISSING_SENTINELS) -> Column:
    """True when a value is NULL, blank or a 'no value' sentinel."""
    x = _col(c).cast("string")
    t = F.upper(F.trim(x))
    return x.isNull() | (t == F.lit("")) | t.isin(*[s.upper() for s in sentinels])


def first_non_blank(*cols) -> Column:
    """First value that is neither NULL nor empty."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def unless_blank(first, fallback) -> Column:
    """``first`` unless it is NULL or empty, then ``fallback`` as it is."""
    texts = sql_all(first, fallback)
    if texts:
        a, b = texts
        return expr(f"CASE WHEN {a} IS NULL OR {a} = '' THEN {b} ELSE {a} END")
    a = _col(first)
    return F.when(a.isNull() | (a == F.lit("")), _col(fallback)).otherwise(a)


def expand_other(code="delay_reason", detail="delay_detail") -> Column:
    """The free-text detail replaces the catch-all reason ``OTRO``."""
    texts = sql_all(code, detail)
    if texts:
        return expr(f"CASE WHEN upper(trim({texts[0]})) = 'OTRO' THEN {texts[1]} ELSE {texts[0]} END")
    return F.when(F.upper(F.trim(_col(code))) == F.lit("OTRO"), _col(detail)).otherwise(_col(code))


def count_items(c, sep: str = ",") -> Column:
    """Items of a separated list: separators plus one, 0 when NULL or empty."""
    texts = sql_all(c)
    if texts and sep == ",":
        x = texts[0]
        return expr(f"CAST(CASE WHEN {x} IS NULL OR {x} = '' THEN 0 "
                    f"ELSE length({x}) - length(replace({x}, ',', '')) + 1 END AS INT)")
    x = _col(c)
    return (F.when(x.isNull() | (x == F.lit("")), F.lit(0))
            .otherwise(F.length(x) - F.length(F.replace(x, F.lit(sep), F.lit(""))) + F.lit(1))).cast("int")


def split_by_prefix(code="declaration_code", value="declaration", prefix: str = "R") -> tuple[Column, Column]:
    """(original, amended): the value goes to the amended column when the code
    starts with ``prefix``; a NULL code fills neither."""
    cd = _col(code)
    amended = cd.startswith(prefix)
    return (F.when(cd.isNotNull() & ~amended, _col(value)),
            F.when(cd.isNotNull() & amended, _col(value)))


def is_amended(code="declaration_code") -> Column:
    """Amended declarations have a code starting with R (trimmed, any case)."""
    return F.coalesce(F.upper(F.trim(_col(code))).startswith("R"), F.lit(False))


def partner_reference(c="reference") -> Column:
    """Partner references contain LT or MNS."""
    u = F.upper(_col(c))
    return F.coalesce(u.contains("LT") | u.contains("MNS"), F.lit(False))


def partner_prefix(c="reference", prefixes=("LT", "MNS")) -> Column:
    """References whose trimmed, upper-cased text starts with a partner prefix."""
    t = F.upper(F.trim(_col(c)))
    cond = None
    for p in prefixes:
        cond = t.startswith(p) if cond is None else (cond | t.startswith(p))
    return F.coalesce(cond, F.lit(False))
