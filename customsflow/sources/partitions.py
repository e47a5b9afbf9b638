"""Tables of Spark's catalog whose partitions are replaced one by one."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from customsflow.functions.sqltext import literal, quote
from customsflow.sources.sinks import PARALLEL_WRITES, new_folder


def replace_partitions(rows: DataFrame, table: str, path: str, by: str, values: Iterable[str | None]) -> None:
    """Makes ``rows`` the content of these partitions of a catalog table; the others stay as they are.

    Each partition is written to a new folder under ``path`` and then switched
    to it in the catalog, in one step: readers see the old rows or the new
    ones, and a run that stops before the switch changes nothing.  A partition
    for which there are no rows becomes empty.  The table is created when it
    is first written to; to outlive the session it needs a catalog that does,
    such as a Hive metastore.  ``rows`` is read once for each partition, so it
    should itself be stored by partition.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        (rows.limit(0).write.partitionBy(by).option("path", f"{path}/{new_folder()}")
         .saveAsTable(table, format="parquet", mode="ignore"))

    def replace(value: str | None) -> None:
        folder = f"{path}/{new_folder()}"
        rows.filter(F.col(by).eqNullSafe(F.lit(value))).drop(by).write.parquet(folder)
        partition = f"PARTITION ({quote(by)} = {'NULL' if value is None else literal(value)})"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {literal(folder)}")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {literal(folder)}")

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(replace, values))
