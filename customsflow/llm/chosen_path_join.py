"""N-gram Jaccard join with chosen paths.

A document is the set of its five-word shingles.  A run splits all sets by a
shared token sampled at random (the shingle with the least hash under a random
order): similar sets mostly follow the same path.  Buckets that are small enough
are compared by brute force; larger ones are split again by another token, and
what three tokens don't part is a dense group and is compared in blocks.  A run
misses some pairs, so runs are repeated until the wanted recall is certain.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.hashing import distinct, mixed, substring_hashes
from customsflow.llm.storage import read_corpus, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
BUCKET = 256
TEXTS_AT_ONCE = 256
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def runs_for(similarity: float, recall: float) -> int:
    """Runs that find a pair of just this similarity with the given probability, even if always split to the end."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTH))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one with fewer than five words has one shingle of them all."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(encoded), np.uint8)
    space = _SPACE[data].astype(np.int8)
    starts, stops = np.flatnonzero(np.diff(space) == -1) + 1, np.flatnonzero(np.diff(space) == 1) + 1
    words = substring_hashes(data, starts, stops)
    bounds = np.searchsorted(starts, np.cumsum([1, *map(len, encoded)]))
    whole = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        whole = mixed(whole + words[i:i + len(whole)])
    out = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            out.append(distinct(whole[first:last - SHINGLE_WORDS + 1]))
        else:
            few = np.zeros(int(last > first), np.uint64)
            for word in words[first:last]:
                few = mixed(few + word)
            out.append(few)
    return out


def _sketches(documents: DataFrame, runs: int) -> DataFrame:
    """Per document: a hash of its set (NULL without words), its size, its shingles and the sampled tokens."""
    orders = np.random.default_rng(3).integers(0, 1 << 63, runs * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                sets = shingle_sets(part["text"].tolist())
                sizes = np.array([len(s) for s in sets])
                full, everything = sizes > 0, np.concatenate(sets)
                tokens = np.zeros((len(sets), len(orders)), np.int64)
                if len(everything):
                    begins = (np.cumsum(sizes) - sizes)[full]
                    for k, order in enumerate(orders):
                        tokens[full, k] = np.minimum.reduceat(everything * order, begins).view(np.int64)
                keys = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "big", signed=True)
                        if len(s) else None for s in sets]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").array, "content": pd.array(keys, dtype="Int64"),
                    "shingles": [s.astype("<u4").tobytes() for s in sets], "tokens": list(tokens)})

    return documents.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, content long, shingles binary, tokens array<long>")


def _paths(sets: DataFrame, runs: int) -> DataFrame:
    """Buckets to compare (content, run, leaf, size), each with two sets at least."""
    each = sets.select("content", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), "tokens")
    open_ = each.select("content", "run", F.col("run").cast("long").alias("path"),
                        F.slice("tokens", F.col("run") * DEPTH + 1, DEPTH).alias("tokens"))
    leaves = None
    for level in range(DEPTH):
        open_ = saved(open_.withColumn("path", F.xxhash64("path", F.get("tokens", F.lit(level)))), "path-level")
        sizes = saved(open_.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "path-sizes")
        split = open_.join(sizes, "path")
        small = F.lit(True) if level == DEPTH - 1 else F.col("size") <= BUCKET
        found = split.where(small).select("content", "run", F.col("path").alias("leaf"), "size")
        leaves = found if leaves is None else leaves.union(found)
        open_ = split.where(~small).drop("size")
    return saved(leaves, "path-leaves")


def _compare(runs: int, similarity: float):
    """Compares the sets of one bucket, or of two blocks of a large one.

    Gives per set the documents it is linked to here for the first time, and
    the first set of those it hangs together with.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, "<u4") for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        same = values[1:] == values[:-1]
        shared = np.append(same, False) | np.append(False, same)
        column = np.cumsum(np.append(True, ~same))[shared]
        column, owner = np.unique(column, return_inverse=True)[1], owner[shared]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 1 << 14):
            part = (column >= start) & (column < start + (1 << 14))
            has = np.zeros((len(sets), 1 << 14), np.float32)
            has[owner[part], column[part] - start] = 1
            common += has @ has.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        block = rows["block"].to_numpy()
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            linked &= block[:, None] != block
        group = np.arange(len(sets))
        while True:
            least = np.minimum(group, np.where(linked, group, len(sets)).min(axis=1))
            if (least == group).all():
                break
            group = least
        # A pair counts in the first run that brings it together.
        a, b = np.nonzero(linked)
        leaves = np.array(rows["leaves"].tolist(), dtype=np.int64).reshape(-1, runs)
        first = ((leaves[a] == leaves[b]) & (leaves[a] != 0)).argmax(axis=1) == rows["run"].iloc[0]
        copies = rows["copies"].to_numpy()
        links = np.bincount(a[first], weights=copies[b[first]], minlength=len(sets)).astype(np.int64)
        content = rows["content"].to_numpy()
        return pd.DataFrame({"content": content, "links": links, "head": content[group]})[linked.any(axis=1)]

    return compare


def connected(edges: DataFrame) -> DataFrame:
    """The least member of the component of each node (node, component), from edges (a, b)."""
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "component-edges")
    nodes = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
                  "component-nodes")
    while True:
        near = (both.join(nodes, both["b"] == nodes["node"]).groupBy("a").agg(F.min("component").alias("near")))
        step = nodes.join(near, nodes["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("to"))
        # Follow the new component one step further: paths halve in each round.
        ahead = nodes.select(F.col("node").alias("to"), F.col("component").alias("next"))
        step = saved(step.join(ahead, "to", "left").select(
            "node", "component", F.least("to", F.coalesce("next", "to")).alias("to")), "component-nodes")
        nodes = step.select("node", F.col("to").alias("component"))
        if step.where("to <> component").isEmpty():
            return nodes


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity``; linked documents are in one
    class.  One row per document: doc_id, class_id (the least id in its
    class), n_links (other documents it is linked to) and n_equal (documents
    with the same set, itself included).  Documents without words, or with a
    NULL text, are alone in their class; repeated rows are copies of each other.

    Documents with equal sets go through the join once.  Pairs are counted
    where they are compared and never leave the task.
    """
    runs = runs_for(similarity, recall)
    sketches = saved(_sketches(documents, runs), "shingle-sketches")
    worded = sketches.where("content is not null")
    sets = saved(worded.groupBy("content").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies")),
                 "shingle-sets")
    one = worded.groupBy("content").agg(F.first("tokens").alias("tokens"))
    paths = _paths(one, runs)

    # The leaf of each run, 0 where the set was alone; a leaf whose sets all met in an earlier run adds nothing.
    own = paths.groupBy("content").agg(F.map_from_entries(F.collect_list(F.struct("run", "leaf"))).alias("by_run"))
    own = own.select("content", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)),
                                            lambda r: F.coalesce(F.element_at("by_run", r), F.lit(0))).alias("leaves"))
    members = saved(paths.join(own, "content"), "path-members")
    met = [F.when((F.min(F.get("leaves", F.lit(r))) == F.max(F.get("leaves", F.lit(r)))) & (F.min(F.get("leaves", F.lit(r))) != 0),
                  r) for r in range(runs)]
    fresh = saved(members.groupBy("run", "leaf").agg(F.coalesce(*met).alias("met")).where("met = run").select("run", "leaf"),
                  "path-fresh")
    blocks = F.ceil(F.col("size") / BUCKET).cast("int")
    placed = (members.join(fresh, ["run", "leaf"])
              .withColumn("block", F.pmod(F.xxhash64("content"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    # One copy of a set is picked before anything is joined: a text may have any number of copies.
    shingles = (worded.groupBy("content").agg(F.first("shingles").alias("shingles"))
                .join(placed.select("content").distinct(), "content").join(sets, "content"))
    compared = saved(placed.join(saved(shingles, "shingle-candidates"), "content")
                     .select("content", "run", "leaf", "low", "high", "block", "leaves", "shingles", "copies")
                     .groupBy("run", "leaf", "low", "high")
                     .applyInPandas(_compare(runs, similarity), "content long, links long, head long"), "shingle-links")

    links = compared.groupBy("content").agg(F.sum("links").alias("links"))
    components = connected(compared.select(F.col("content").alias("a"), F.col("head").alias("b")))
    grouped = components.join(sets, F.col("node") == F.col("content")).select("content", "component", "least_id")
    classes = grouped.groupBy("component").agg(F.min("least_id").alias("class_id"))
    linked = grouped.join(classes, "component").join(links, "content").select("content", "class_id", "links")
    known = saved(sets.join(linked, "content", "left").select(
        "content", "copies", F.coalesce("class_id", "least_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "shingle-classes")
    alone = sketches.where("content is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(1).cast("long").alias("n_equal"))
    return (worded.select("doc_id", "content").join(known, "content")
            .select("doc_id", "class_id", "n_links", F.col("copies").alias("n_equal")).union(alone))


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_corpus(spark, folder))
