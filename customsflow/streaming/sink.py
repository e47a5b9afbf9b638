"""An update log sink: the changed rows of each micro-batch, with its epoch.

A micro-batch that is replayed after a stop appends the same rows again.
Readers take, per key, one row of the latest epoch, so a restart neither loses
nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_writer(result_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("_epoch", F.lit(int(epoch_id)).cast("long"))
         .write.mode("append").parquet(result_dir))
    return write


def latest_rows(spark: SparkSession, result_dir: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest epoch."""
    log = spark.read.parquet(result_dir)
    values = [c for c in log.columns if c not in keys and c != "_epoch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("_epoch", *values)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
