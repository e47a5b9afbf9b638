"""Lead-time band counts kept current while shipment rows stream in.

Rows may arrive months after their entry; none is dropped for lateness (no
watermark), so a late row updates its own month's groups.  Distinct
references are kept exact by de-duplicating (group, reference) pairs in the
state store before counting, so a row seen twice changes nothing.  Progress
lives in the checkpoint folder: a restart resumes after the last committed
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from customsflow.functions import dates as D
from customsflow.functions.text import ref_key
from customsflow.plans.lead_time import channel_expr
from customsflow.streaming.sink import epoch_writer, latest_rows

GROUP = ["month", "channel", "band"]


def band_rows(shipments: DataFrame, rules: DataFrame) -> DataFrame:
    """(month, channel, band, reference key) of each paid shipment row; works on a stream."""
    pay = D.effective_payment_date()
    bd = D.business_days(D.parse_date("entry_date"), pay)
    return (shipments.filter(pay.isNotNull())
            .select(D.month_text(pay).alias("month"), channel_expr(rules).alias("channel"),
                    D.lead_time_band(bd).alias("band"), ref_key("reference").alias("ref_key")))


def start_band_counts(spark: SparkSession, source_dir: str, schema: StructType, rules: DataFrame,
                      checkpoint_dir: str, result_dir: str, available_now: bool = True,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Start the streaming count over the Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = band_rows(reader.parquet(source_dir), rules)
    counts = (rows.dropDuplicates(GROUP + ["ref_key"])
              .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("shipments")))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(epoch_writer(result_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_band_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current counts: the latest update of every group."""
    return latest_rows(spark, result_dir, GROUP).select(*GROUP, F.col("shipments").cast("bigint"))
