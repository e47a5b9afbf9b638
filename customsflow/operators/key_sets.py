"""Sets of keys as bitmaps: exact distinct counts that can be merged.

A distinct count can't be added up: a shipment paid in two months counts once
over both.  Here every key gets a number once, and a set of keys becomes
bitmaps, one for each block of numbers.  The sets of months, members or loads
are then merged by joining their bits, and counted without going back to rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers given in one run start at a multiple of this, which leaves room for all tasks of a run.
RUN_NUMBERS = 1 << 33


def number_keys(rows: DataFrame, key: str, near: list[Column], known: DataFrame | None = None) -> DataFrame:
    """A number for each key of ``rows`` that is not among the ``known`` ones (key, number).

    Keys that are close in ``near`` get close numbers, so that the sets of one
    month or branch touch few blocks.  Write the result before using it: the
    numbers may differ if it is computed again.
    """
    new = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*near)).alias("_near"))
    first = 1
    if known is not None:
        new = new.join(known.select(key), key, "left_anti")
        first += (known.agg(F.max("number")).first()[0] or 0) // RUN_NUMBERS * RUN_NUMBERS + RUN_NUMBERS
    return new.orderBy("_near", key).select(key, (F.monotonically_increasing_id() + first).alias("number"))


def key_sets(rows: DataFrame, by: list[str], also: dict[str, Column] | None = None, number: str = "number") -> DataFrame:
    """The keys of each group as bitmaps: one row per group and ``block`` with its ``bits``.

    ``also`` names aggregates of the same rows, such as sums, which add up over the blocks.
    """
    return (rows.groupBy(*by, F.bitmap_bucket_number(number).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"),
                 *[column.alias(name) for name, column in (also or {}).items()]))


def count_keys(sets: DataFrame, by: list[str], name: str) -> DataFrame:
    """Distinct keys of each group, whatever groups the sets were made for: their sets are merged first."""
    merged = sets.groupBy(*by, "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("bits")).alias(name))
