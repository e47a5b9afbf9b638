"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from customsflow.session import run_dir
from customsflow.sources.tables import table_path

#: Shuffle files of a written table are of no more use; without this they stay until the garbage collector runs.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written to the shared work folder and read back.

    Later steps then start from files that survive the loss of an executor,
    and nothing before them is computed twice.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    kept = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, kept)
    return spark.read.schema(df.schema).parquet(path)
