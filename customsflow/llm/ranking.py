"""The first rows of each group, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(rows: DataFrame, by: list[str], order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of each group in ``order``, with their rank from 1.

    Slices of a group are ranked first, each by itself, so that a group of any
    size reaches its last task as a few short lists.  Rows that are equal in
    ``order`` should be equal altogether: which of them stay is open.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = [c for c in rows.columns]
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*own), F.lit(slices)))
    kept = (sliced.withColumn("rank", F.row_number().over(Window.partitionBy(*by, "slice").orderBy(*order)))
            .where(F.col("rank") <= limit).select(*own))
    return (kept.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
            .where(F.col("rank") <= limit))
