"""Mixing sources to target weights by systematic sampling.

Each source has a target size.  All its documents are expected in the mix
equally often, target / source size times.  The expected copies are summed
along an order of the documents, a random offset is added, and a document is
emitted once for each integer that the sum crosses at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.storage import read_corpus, saved
from customsflow.operators.windows import running_sum

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MOST_COPIES = 3
ROWS_PER_CHUNK = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[float], most_copies: float = MOST_COPIES) -> list[float]:
    """Shares the total size out by weight; what a source can't take goes to the others by weight."""
    left, open_, targets = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most_copies * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most_copies * sizes[i])
            left -= targets[i]
        open_ -= full
    return targets


def mix_sources(documents: DataFrame, seed: int = 11) -> DataFrame:
    """How often each document enters the mix.

    One row per document: doc_id, source, size (words), source_size, target,
    copies and taken (copies x size).  Sources weigh 5, 2, 1, repeating in
    their order, NULL last.  Within a source documents are ordered by size, so
    that short and long ones are drawn alike and the words taken come within
    about one long document of the target.  The same input gives the same mix.
    A NULL or empty text has size 0 and takes nothing; repeated rows are
    documents of their own.
    """
    sized = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "source-mix")
    # One row per source: what the mix is configured by.
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = target_sizes([r["size"] for r in sources], [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))])
    plan = sized.sparkSession.createDataFrame(
        [(r["source"], r["size"], t) for r, t in zip(sources, targets, strict=True)],
        "source string, source_size long, target double")

    # Chunks that follow the order (size first) and hold a bounded number of rows.
    parts = max((r["rows"] for r in sources), default=0) // ROWS_PER_CHUNK + 1
    octave = F.floor(4 * F.log2(F.col("size") + 1)).cast("long")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    ordered = sized.withColumns({"chunk": octave * parts + part, "one": F.lit(1)})
    placed = running_sum(ordered, ["source"], [F.col("size"), F.col("doc_id")], "one", "place", F.col("chunk"))

    planned = placed.withColumnRenamed("source", "own").join(plan, F.col("own").eqNullSafe(F.col("source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) + 0.5) / 1024
    copies = F.floor(offset + rate * F.col("place")) - F.floor(offset + rate * (F.col("place") - 1))
    return (planned.withColumn("copies", copies.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_sources_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mix_sources(read_corpus(spark, folder))
