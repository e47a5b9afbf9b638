"""Money parsing, tax totals and financing tiers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from customsflow.functions.sqltext import expr, sql_all

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# Tax components of a declaration, summed into its tax total.
TAX_COMPONENTS = ["duty", "surcharge", "processing_fee", "vat", "prevalidation", "prevalidation_vat"]

# Financing tiers of a tax total: [1, 25000) is financed, 25000 and up goes
# through the electronic payment channel, anything else is unclassified.
FINANCED_FROM = Decimal("1")
PECE_FROM = Decimal("25000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c, default: Decimal | None = Decimal("0")) -> Column:
    """Money text to decimal(18,2): drops '$', commas and white space, rounds
    half to even; NULL, blank or unreadable text gives ``default``."""
    cleaned = F.regexp_replace(_col(c).cast("string"), r"[\$,\s]", "")
    value = F.bround(cleaned.try_cast("decimal(38,10)"), 2).try_cast(MONEY)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast(MONEY))


def sum_components(*cols) -> Column:
    """Sum of amounts with NULL as 0."""
    cols = cols or TAX_COMPONENTS
    texts = sql_all(*cols)
    if texts:
        return expr("CAST(" + " + ".join(f"coalesce({t}, CAST(0 AS {MONEY}))" for t in texts) + f" AS {MONEY})")
    total = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0).cast(MONEY))
        total = term if total is None else total + term
    return total.cast(MONEY)


def amount_tier(c) -> Column:
    """FINANCIADO for [1, 25000), PECE from 25000, else SIN CLASIFICAR."""
    texts = sql_all(c)
    if texts:
        x = texts[0]
        return expr(f"CASE WHEN {x} >= {FINANCED_FROM} AND {x} < {PECE_FROM} THEN 'FINANCIADO' "
                    f"WHEN {x} >= {PECE_FROM} THEN 'PECE' ELSE 'SIN CLASIFICAR' END")
    x = _col(c)
    return (F.when((x >= F.lit(FINANCED_FROM)) & (x < F.lit(PECE_FROM)), F.lit("FINANCIADO"))
            .when(x >= F.lit(PECE_FROM), F.lit("PECE"))
            .otherwise(F.lit("SIN CLASIFICAR")))
