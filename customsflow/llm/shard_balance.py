"""Sharding by balanced label propagation.

Documents with equal texts are linked.  Every document starts in a shard drawn
from its id; then groups of linked documents move, round by round, to the
shard where most of their neighbours already are, as long as its quota has
room.  Groups that found none there go to any shard with room, the largest
first; only what fits nowhere whole stays apart.  At the end unlinked documents
fill the shards up, so that row counts differ by one at most.

A group larger than a shard is first cut into cells of about half a shard, which
are placed like other groups.  Cells of half a shard or more, of which there are
two for each shard at most, get their shards before all others: later they might
find no room in one piece.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.storage import read_corpus, saved
from customsflow.operators.windows import running_sum

SHARDS = 40
ROUNDS = 6
ROWS_PER_CHUNK = 50_000


def _by_shard(values: list[int], shard: str) -> Column:
    """The value of a row's shard, from one value per shard."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(shard) + 1)


def share_room(sizes: dict[int, int], free: list[int]) -> list[tuple[int, list[int], list[int]]]:
    """Shards for cells that may go anywhere, from the number of cells of each size and the free places.

    One (size, ends, shards) per size: the cells of that size up to the first
    end go to the first shard, those up to the next end to the next one.  Cells
    after the last end fit nowhere.
    """
    free, plan = list(free), []
    for size, cells in sorted(sizes.items(), reverse=True):
        ends, shards, done = [], [], 0
        # The fullest shard with room goes first, so that large gaps stay.
        for shard in sorted(range(len(free)), key=free.__getitem__):
            fit = min(free[shard] // size, cells - done)
            if fit:
                done += fit
                free[shard] -= fit * size
                ends.append(done)
                shards.append(shard)
        if shards:
            plan.append((size, ends, shards))
    return plan


def _place_anywhere(cells: DataFrame, free: list[int], chunks: int) -> DataFrame:
    """Shard of each cell (cell, size) that fits into the free places of any shard: cell, shard, size."""
    # Sizes add up to the number of rows at most, so there are few different ones.
    sizes = {r["size"]: r["count"] for r in cells.groupBy("size").count().collect()}
    plan = cells.sparkSession.createDataFrame(share_room(sizes, free), "size long, ends array<long>, shards array<int>")
    queue = running_sum(cells.withColumn("one", F.lit(1)), ["size"], [F.col("cell")], "one", "place",
                        F.pmod(F.xxhash64("cell"), F.lit(chunks)))
    before = F.size(F.filter("ends", lambda end: end < F.col("place")))
    return (queue.join(F.broadcast(plan), "size").where(F.col("place") <= F.element_at("ends", -1))
            .select("cell", F.element_at("shards", before + 1).alias("shard"), "size"))


def _place_cells(cells: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Shard of each cell, from its rows per shard (cell, shard, n); a cell that fits nowhere is left out."""
    cells, free = saved(cells, "shard-votes"), list(quotas)
    large = cells.groupBy("cell").agg(F.sum("n").alias("size")).where(F.col("size") * 2 >= max(quotas))
    first = saved(_place_anywhere(saved(large, "shard-large"), free, 1), "shard-placed")
    placed = [first.select("cell", "shard")]
    for cell in first.collect():
        free[cell["shard"]] -= cell["size"]
    cells = cells.join(first.select("cell"), "cell", "left_anti")
    for _ in range(rounds):
        sizes = cells.groupBy("cell").agg(F.sum("n").alias("size"))
        # Neighbours vote for the shard they are in; only shards with room for all of them count.
        wants = (cells.join(sizes, "cell").where(_by_shard(free, "shard") >= F.col("size"))
                 .groupBy("cell", "size")
                 .agg(F.max(F.struct("n", F.xxhash64("cell", "shard").alias("tie"), "shard")).alias("best"))
                 .select("cell", "size", F.col("best.shard").alias("shard")))
        # Larger cells go first; a chunk holds the cells of one octave of sizes and a part of their hashes.
        parts = max(quotas) // ROWS_PER_CHUNK + 1
        chunk = (64 - F.floor(F.log2("size"))) * parts + F.pmod(F.xxhash64("cell"), F.lit(parts))
        queue = running_sum(saved(wants, "shard-moves"), ["shard"], [F.col("size").desc(), F.col("cell")],
                            "size", "total", chunk)
        moved = saved(queue.where(F.col("total") <= _by_shard(free, "shard")).select("cell", "shard", "size"),
                      "shard-placed")
        taken = {r["shard"]: r["rows"] for r in moved.groupBy("shard").agg(F.sum("size").alias("rows")).collect()}
        if not taken:
            break
        placed.append(moved.select("cell", "shard"))
        free = [room - taken.get(s, 0) for s, room in enumerate(free)]
        cells = cells.join(moved.select("cell"), "cell", "left_anti")
    left = saved(cells.groupBy("cell").agg(F.sum("n").alias("size")), "shard-left")
    anywhere = _place_anywhere(left, free, sum(quotas) // ROWS_PER_CHUNK + 1).select("cell", "shard")
    return reduce(DataFrame.union, placed, anywhere)


def balance_shards(documents: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of every document; the row counts of two shards differ by one at most.

    One row per document: doc_id, size (UTF-8 bytes of the text plus 16),
    text_crc32, law (``rows``), shard, slot (0, 1, ... within the shard) and
    grown_shard (NULL: only a law on keys would give one).  A NULL text counts
    as an empty one, and repeated rows each have a slot.
    """
    text = F.coalesce("text", F.lit(""))
    base = saved(documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("content"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")),
        "shard-documents")
    rows = base.count()
    quotas = [rows // shards + (s < rows % shards) for s in range(shards)]

    alike = saved(base.groupBy("content").agg(F.count("*").alias("alike")).where("alike > 1"), "shard-groups")
    parts = F.when(F.col("alike") > quotas[0], F.ceil(F.col("alike") * 2 / max(quotas[0], 1))).otherwise(1)
    cell = F.concat_ws("/", "content", F.pmod(F.xxhash64("doc_id", F.lit("cell")), parts))
    linked = saved(base.join(alike, "content").withColumn("cell", cell).drop("alike"), "shard-linked")
    single = base.join(alike, "content", "left_anti").withColumn("linked", F.lit(0))
    placed = saved(_place_cells(linked.groupBy("cell", "shard").agg(F.count("*").alias("n")), quotas, rounds),
                   "shard-cells").withColumnRenamed("shard", "new_shard")
    moved = (linked.join(placed, "cell", "left")
             .withColumns({"shard": F.coalesce("new_shard", "shard"), "linked": F.lit(1)}))

    # Linked documents take the first places of their shard, so those above its quota are single ones.
    spread = rows // shards // ROWS_PER_CHUNK + 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(spread))
    queued = (single.unionByName(moved.select(single.columns))
              .withColumns({"chunk": (1 - F.col("linked")) * spread + part, "one": F.lit(1)}))
    queued = saved(queued, "shard-queue")
    load = {r["shard"]: r["count"] for r in queued.groupBy("shard").count().collect()}
    kept = [min(load.get(s, 0), q) for s, q in enumerate(quotas)]
    over = [0, *accumulate(load.get(s, 0) - k for s, k in enumerate(kept))]
    gaps = [0, *accumulate(q - k for q, k in zip(quotas, kept, strict=True))]

    place = running_sum(queued, ["shard"], [F.col("doc_id")], "one", "place", F.col("chunk"))
    surplus = _by_shard(over[:-1], "shard") + F.col("place") - 1 - _by_shard(quotas, "shard")
    gap_starts = F.array(*map(F.lit, gaps[:-1]))
    return (place.withColumn("surplus", F.when(F.col("place") > _by_shard(quotas, "shard"), surplus))
            # The last shard whose gap starts at or before this surplus document.
            .withColumn("to", F.size(F.filter(gap_starts, lambda start: start <= F.col("surplus"))) - 1)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.when(F.col("surplus").isNull(), F.col("shard")).otherwise(F.col("to")).cast("int").alias("shard"),
                    F.when(F.col("surplus").isNull(), F.col("place") - 1)
                    .otherwise(_by_shard(kept, "to") + F.col("surplus") - _by_shard(gaps[:-1], "to"))
                    .cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def balance_shards_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return balance_shards(read_corpus(spark, folder))
