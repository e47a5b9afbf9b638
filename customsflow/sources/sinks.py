"""Results that are published whole.

A run writes its tables to a new folder and then names that folder in the
result's index, by one small file.  Readers follow the index: they see all that
a run has written or nothing of it, and a run that stops midway changes
nothing.  No run removes files; whoever owns the storage may clear folders that
the index no longer needs.  Runs on one result follow each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INDEX = "run long, name string, part string, folder string"
PARALLEL_WRITES = 8


def new_folder() -> str:
    return f"data-{uuid.uuid4().hex}"


def in_order(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """The rows in order, in ranges for as many tasks as the session shuffles to.

    A plain sort may end in one task if the rows are few, which then writes
    every file: for many small files it's their number that takes the time.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def write_tables(tables: dict[str, DataFrame], path: str, folder: str, by: str | None = None,
                 order: Iterable[str | Column] = ()) -> None:
    """Writes each table under ``path/folder``, one part for each value of ``by`` and in ``order``.

    Readers don't see them yet.  The order is made by ranges, so a large part
    is written by many tasks.
    """
    order = [*([by] if by else []), *order] if order else []

    def write(item: tuple[str, DataFrame]) -> None:
        name, rows = item
        writer = (in_order(rows, order) if order else rows).write
        (writer.partitionBy(by) if by else writer).parquet(f"{path}/{folder}/{name}")

    # Independent Spark jobs, sent from a few threads so that they share the cluster.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(write, tables.items()))


def _index(spark: SparkSession, path: str) -> list:
    """Entries of the index in order: one for each run, table and part."""
    try:
        return spark.read.schema(INDEX).parquet(f"{path}/index").orderBy("run").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def publish(spark: SparkSession, path: str, folder: str, names: Iterable[str],
            parts: Iterable[str] | None = None) -> None:
    """Makes written tables the current ones: as a whole, or only these parts of them.

    A part that the run has no rows for is empty from then on.
    """
    run = max((entry["run"] for entry in _index(spark, path)), default=0) + 1
    entries = [(run, name, part, folder) for name in names for part in ([None] if parts is None else parts)]
    if entries:
        spark.createDataFrame(entries, INDEX).coalesce(1).write.mode("append").parquet(f"{path}/index")


def read_written(table: DataFrame, path: str, folder: str, name: str) -> DataFrame:
    """What a run has written of a table; later steps start from there."""
    return table.sparkSession.read.schema(table.schema).parquet(f"{path}/{folder}/{name}").select(*table.schema.names)


def save_results(tables: dict[str, DataFrame], path: str, by: str | None = None, order: Iterable[str | Column] = (),
                 parts: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Writes and publishes a named set of tables; returns what was written."""
    folder = new_folder()
    write_tables(tables, path, folder, by, order)
    publish(next(iter(tables.values())).sparkSession, path, folder, tables, parts)
    return {name: read_written(table, path, folder, name) for name, table in tables.items()}


def published_folder(spark: SparkSession, path: str, name: str) -> str:
    """Where the current files are of a result that runs replace as a whole."""
    folders = [entry["folder"] for entry in _index(spark, path) if entry["name"] == name]
    if not folders:
        raise FileNotFoundError(f"nothing is published as {name} in {path}")
    return f"{path}/{folders[-1]}/{name}"


def read_results(spark: SparkSession, path: str, name: str, schema: StructType | None = None,
                 by: str | None = None) -> DataFrame:
    """The current rows of a published table.

    With its schema the text of a part stays as it was (``01`` is no number)
    and even a table without rows can be read.  ``by`` is needed where runs
    have replaced single parts.
    """
    whole, parts = None, {}
    for entry in _index(spark, path):
        if entry["name"] == name and entry["part"] is None:
            whole, parts = entry["folder"], {}
        elif entry["name"] == name:
            parts[entry["part"]] = entry["folder"]
    if whole is None and not parts:
        raise FileNotFoundError(f"nothing is published as {name} in {path}")

    def rows(folder: str) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(f"{path}/{folder}/{name}")

    current = None if whole is None else rows(whole)
    if current is not None:
        schema = schema or current.schema
        current = current.select(*schema.names)
        if parts:
            current = current.filter(~F.coalesce(F.col(by).isin(*parts), F.lit(False)))
    for folder in sorted(set(parts.values())):
        own = rows(folder).filter(F.col(by).isin(*[part for part, at in parts.items() if at == folder]))
        current = own if current is None else current.unionByName(own)
    return current if schema is None else current.select(*schema.names)
