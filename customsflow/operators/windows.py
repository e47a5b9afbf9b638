"""Order-dependent operators that stay distributed when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from customsflow.session import work_dir


def running_sum(df: DataFrame, partition_cols: list[str], order: list[Column], value: str, out: str,
                chunk: Column) -> DataFrame:
    """Cumulative sum of ``value`` per partition in ``order`` (NULL adds nothing).

    A plain window would send a whole partition to one task, so a client
    holding a third of the rows would run alone.  ``chunk`` splits each
    partition into ordered pieces: it must never decrease along ``order``
    (``in_ranges`` gives one for any order).  Each (partition, chunk) computes its
    local running sum in its own task; the totals of earlier chunks of the
    same partition, a small table with one row per chunk, give the offset.
    Offset plus local sum is the exact running sum.
    """
    # Partition columns as (is NULL, value) pairs: plain equality then matches
    # NULL with NULL, so the join below can reuse the window's partitioning.
    keys, extra = [], {}
    for c in partition_cols:
        extra[f"_n_{c}"] = F.col(c).isNull()
        extra[f"_v_{c}"] = F.coalesce(F.col(c).cast("string"), F.lit(""))
        keys += [f"_n_{c}", f"_v_{c}"]
    extra["_chunk"] = chunk
    keyed = df.withColumns(extra)
    part = keys + ["_chunk"]
    in_chunk = Window.partitionBy(*part)
    local = (keyed.withColumn("_local", F.sum(value).over(
                 in_chunk.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_ctotal", F.sum(value).over(in_chunk)))
    # One row per chunk, taken from the rows already partitioned by chunk.
    totals = local.groupBy(*part).agg(F.first("_ctotal").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.sum("_t").over(before)).drop("_t")
    j = local.join(offsets, part, "left")
    running = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    return j.select(*[F.col(c) for c in df.columns], running.alias(out))


def in_ranges(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """The rows with the number of their range: those of a lower range come first in ``order``.

    Ranges hold about equally many rows whatever the values are, as long as
    rows equal in ``order`` aren't too many, which makes the number a good
    ``chunk`` for running sums.  The rows are kept in the shared checkpoint
    folder: ranges drawn again might have other bounds.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(df.sparkSession)
    return df.repartitionByRange(tasks, *order).withColumn(out, F.spark_partition_id()).checkpoint()


def latest_per_key(df: DataFrame, key_cols: list[str], order_cols: list[str], id_col: str) -> DataFrame:
    """Id of the row with the highest ``order_cols`` per key, by an aggregate
    (combined map-side, so a hot key never lands whole in one task)."""
    return (df.groupBy(*key_cols)
            .agg(F.max(F.struct(*order_cols, F.col(id_col).alias("_id"))).alias("_w"),
                 F.count(F.lit(1)).alias("group_rows"))
            .select(*key_cols, F.col("_w._id").alias(id_col), "group_rows"))
