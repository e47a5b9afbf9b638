"""The consolidated tracking table kept current as weekly workbook rows stream in.

The key choice per sheet is fixed beforehand (a small static table joined to
the stream).  The state store keeps, per sheet and key, the row with the
highest (file rank, row number); keyless rows are kept under their own row
number, so a file that arrives again replaces rather than duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from customsflow.plans.snapshots import with_key
from customsflow.streaming.sink import epoch_writer, latest_rows

KEYS = ["sheet", "key_parts", "keyless_row"]


def start_snapshot_latest(spark: SparkSession, source_dir: str, schema: StructType, choice: DataFrame,
                          checkpoint_dir: str, result_dir: str, available_now: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    columns = [f.name for f in schema.fields]
    keyed = (with_key(stream, F.broadcast(choice.select("sheet", "candidate_no")))
             .withColumn("keyless_row", F.when(F.col("key_parts").isNull(), F.col("row_no"))))
    others = [c for c in columns if c not in ("file_rank", "row_no", "sheet")]
    latest = (keyed.groupBy(*KEYS)
              .agg(F.max(F.struct("file_rank", "row_no", *others)).alias("_r"))
              .select(*KEYS, *[F.col(f"_r.{c}").alias(c) for c in ["file_rank", "row_no", *others]]))
    writer = (latest.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(epoch_writer(result_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_snapshot_latest(spark: SparkSession, result_dir: str, columns: list[str]) -> DataFrame:
    """The current consolidated rows (latest update per key), in the snapshot layout."""
    rows = latest_rows(spark, result_dir, KEYS)
    return rows.select(*columns)
