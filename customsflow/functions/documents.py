"""Field extraction from decoded declaration document text.

Each field is the first labelled match, and a value never runs across a
line end.  Labels are matched in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"

# Label patterns of the two document layouts; group 1 is the value.
DECLARATION_PATTERN = r"(?i)(?:NUM\. PEDIMENTO|PEDIMENTO:)[ \t]*([0-9][0-9 \t]*)"
OFFICE_PATTERN = r"(?i)ADUANA:?[ \t]*([0-9]+)"
LICENCE_PATTERN = r"(?i)PATENTE:?[ \t]*([0-9]+)"
ENTRY_PATTERN = r"(?i)ENTRADA:?[ \t]*" + _DATE
PAYMENT_PATTERN = r"(?i)PAGO:?[ \t]*" + _DATE
AMOUNT_PATTERN = r"(?i)(?:IMPORTE PAGADO:|TOTAL EFECTIVO)[ \t]*\$?[ \t]*([0-9][0-9,]*(?:\.[0-9]+)?)"
SUPPLIER_PATTERN = r"(?i)PROVEEDOR:([^\n]*)"
# An item line (sequence number, space, 8-digit tariff code, more) and the
# description on the line after it, captured without consuming it.
ITEM_PATTERN = r"(?m)^[0-9]+ [0-9]{8}(?![0-9])[^\n]*\n(?=([^\n]*))"
FILENAME_REFERENCE = r"^([A-Za-z]+[0-9]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first(text: Column, pattern: str) -> Column:
    value = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(pattern) & (value != F.lit("")), value)


def file_name(path) -> Column:
    """Name after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def reference_from_filename(path) -> Column:
    """Leading letters-then-digits of the file name, upper-cased; else the
    name without its final '.pdf'."""
    name = file_name(path)
    lead = F.regexp_extract(name, FILENAME_REFERENCE, 1)
    return F.when(lead != F.lit(""), F.upper(lead)).otherwise(F.regexp_replace(name, r"(?i)\.pdf$", ""))


def extract_items(text) -> Column:
    """Item descriptions joined with ' / ' in order; NULL if there are none."""
    t = _col(text)
    items = F.transform(F.regexp_extract_all(t, F.lit(ITEM_PATTERN), 1), lambda s: F.trim(s))
    return F.when(F.size(items) > 0, F.array_join(items, " / "))


def extract_fields(text) -> Column:
    """Struct of the labelled declaration fields of one document text."""
    t = _col(text)
    supplier = F.trim(_first(t, SUPPLIER_PATTERN))
    return F.struct(
        F.regexp_replace(_first(t, DECLARATION_PATTERN), r"\s+", "").alias("declaration"),
        _first(t, OFFICE_PATTERN).alias("customs_office"),
        _first(t, LICENCE_PATTERN).alias("licence"),
        F.try_to_date(_first(t, ENTRY_PATTERN), "d/M/yyyy").alias("entry_date"),
        F.try_to_date(_first(t, PAYMENT_PATTERN), "d/M/yyyy").alias("payment_date"),
        F.replace(_first(t, AMOUNT_PATTERN), F.lit(","), F.lit("")).try_cast("decimal(18,2)").alias("amount"),
        F.when(supplier != F.lit(""), supplier).alias("supplier"),
        extract_items(t).alias("goods"),
    )
