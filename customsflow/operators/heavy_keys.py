"""Lookup joins in which the rows of one key never meet in one task, however many they are."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fewer rows than this with one key are joined by one task in seconds.
HEAVY_ROWS = 1_000_000


def heavy_keys(rows: DataFrame, keys: list[str], limit: int = HEAVY_ROWS) -> DataFrame | None:
    """The keys with more than ``limit`` rows (NULL is one of them), or None if there are none.

    A table of n rows has fewer than n / limit such keys: a hundred thousand at most
    for a hundred billion rows.
    """
    found = rows.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
    listed = found.collect()
    return rows.sparkSession.createDataFrame(listed, found.schema) if listed else None


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], heavy: DataFrame | None) -> DataFrame:
    """Left join with a lookup that has at most one row for each key.

    The rows of heavy keys stay where they are, and the lookup rows of those
    few keys are sent to every task.  All others are shuffled by key.
    """
    if heavy is None:
        return rows.join(lookup, keys, "left")
    names = {key: f"_heavy{key}" for key in keys}
    found = F.broadcast(heavy.join(lookup, keys, "left").withColumnsRenamed(names))
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()])
    stay = rows.join(found, same).drop(*names.values())
    move = rows.join(F.broadcast(heavy.withColumnsRenamed(names)), same, "left_anti").join(lookup, keys, "left")
    return stay.unionByName(move)
