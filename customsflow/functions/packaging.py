"""Packaging text: loose packages or a container count, type and pallets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "<count> CONTENEDOR[ES] <type> [(<pallets>)]", any case, the whole text.
CONTAINER_PATTERN = r"(?i)^([0-9]+) +CONTENEDOR(?:ES)? +([^()]+?)(?: +\(([^()]*)\))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_packaging(packaging="packaging", container_count=None) -> Column:
    """Struct of loose_packages, packaged_count, container_type, pallets and
    count_mismatch (against ``container_count`` when given).

    Text with ``BULT`` and without ``CONTENEDOR`` is loose packages kept whole.
    Otherwise a whole-text match of the container pattern gives the count,
    the type and the bracketed pallets; anything else leaves all NULL.
    """
    p = F.trim(_col(packaging))
    up = F.upper(p)
    loose = F.coalesce(up.contains("BULT") & ~up.contains("CONTENEDOR"), F.lit(False))
    matched = F.coalesce(p.rlike(CONTAINER_PATTERN), F.lit(False)) & ~loose
    count = F.when(matched, F.regexp_extract(p, CONTAINER_PATTERN, 1).try_cast("int"))
    ctype = F.when(matched, F.trim(F.regexp_extract(p, CONTAINER_PATTERN, 2)))
    has_pallets = p.rlike(r"\)$")
    pallets = F.when(matched & has_pallets, F.trim(F.regexp_extract(p, CONTAINER_PATTERN, 3)))
    fields = [
        F.when(loose, p).alias("loose_packages"),
        count.alias("packaged_count"),
        F.when(ctype != F.lit(""), ctype).alias("container_type"),
        pallets.alias("pallets"),
    ]
    if container_count is not None:
        fields.append((count != _col(container_count)).alias("count_mismatch"))
    return F.struct(*fields)
