"""Ranked lexical search with range-maximum tables.

The index is cut into segments of documents.  For each term of a segment it
holds the documents that have the term, shortest document first, and how often
they have it.  A search turns these counts into impacts, what a term adds to the
score of a document, and builds a range-maximum table over each list.

The sum of the terms' greatest impacts within an interval of documents bounds
the score of every document there.  The interval with the highest bound is
taken first and is split at the document with the greatest impact, which gets
its exact score; intervals that can't reach the best documents found so far are
never opened.

A first short look finds a few good documents in every segment.  The k-th best
score of these is one that a document must reach to be among the k best of all,
so the second look opens few intervals in each segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.id_ranges import NO_ID, id_order
from customsflow.llm.ranking import first_rows
from customsflow.llm.storage import read_corpus, saved
from customsflow.llm.words import WORD, lowered_bytes

BEST = 50
#: Bytes of text in a segment of the index, but for longer documents.
SEGMENT_BYTES = 8 << 20
#: Items that are searched for together in a segment.
ITEMS_AT_ONCE = 256
#: The first look ends after so many rounds and gives so many documents of each segment.
GLANCE_ROUNDS, GLANCE_BEST = 3, 8
#: Intervals that are opened together at first; later ones are opened in growing numbers.
INTERVALS = 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: A row for each term of a segment, and one with an empty term for its documents: their ids and numbers of terms.
INDEX = "segment long, term string, ids array<long>, places array<int>, counts array<int>"


def _segment(number: int, ids: list[int], sizes: list[int], words: list[bytes]) -> pa.RecordBatch:
    """Index rows of documents, from their ids, their numbers of words, and all their words one after another."""
    order = np.argsort(sizes, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    found = np.sort(encoded.indices.to_numpy() * np.int64(len(ids)) + np.repeat(place, sizes))
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    term, place = np.divmod(found[first], len(ids))
    counts = np.diff(np.append(first, len(found)))
    # The documents' own row comes last: their ids, and after the counts of the terms their numbers of words.
    ends = np.concatenate(([0], np.cumsum(np.bincount(term)), [len(first)]))
    return pa.record_batch({
        "segment": np.full(len(ends) - 1, number),
        "term": pa.concat_arrays([encoded.dictionary.cast(pa.string()), pa.array([""])]),
        "ids": pa.ListArray.from_arrays(np.append(np.zeros(len(ends) - 1, np.int32), np.int32(len(ids))),
                                        np.array(ids, np.int64)[order]),
        "places": pa.ListArray.from_arrays(ends.astype(np.int32), place.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(np.append(ends[:-1], ends[-1] + len(ids)).astype(np.int32),
                                           np.concatenate((counts, np.array(sizes)[order])).astype(np.int32)),
    })


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The index of all documents that have a term, as a table; write it to search it more than once.

    Terms are runs of letters, digits and characters outside ASCII, with only
    A-Z lower-cased.  Nothing is shuffled.  Rows with equal ids are documents
    of their own.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, sizes, words = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("order").to_pylist(), lowered_bytes(batch.column("text")), strict=True):
                if own := WORD.findall(text):
                    ids.append(doc_id)
                    sizes.append(len(own))
                    words += own
                    size += len(text)
                if size >= segment_bytes:
                    yield _segment(number, ids, sizes, words)
                    number, size = number + 1, 0
                    ids, sizes, words = [], [], []
        if ids:
            yield _segment(number, ids, sizes, words)

    return documents.select(id_order().alias("order"), "text").mapInArrow(segments, INDEX)


class ImpactLists:
    """Impacts of the terms of one segment, list after list, with the place of the maximum of any range."""

    def __init__(self, places: list[np.ndarray], impacts: list[np.ndarray], documents: int) -> None:
        sizes = np.array([len(x) for x in places])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.documents = documents
        self.place = np.concatenate(places).astype(np.int64)
        self.impact = np.concatenate(impacts)
        self.keys = np.repeat(np.arange(len(places)), sizes) * documents + self.place
        # Row j has the greatest of each 2^j neighbours; ranges that would cross into the next list are never asked for.
        self.table = np.zeros((max(1, int(sizes.max()).bit_length()), len(self.place)), np.int32)
        self.table[0] = np.arange(len(self.place))
        for j in range(1, len(self.table)):
            half, last = 1 << (j - 1), len(self.place) - (1 << j) + 1
            self.table[j, :last] = self._greater(self.table[j - 1, :last], self.table[j - 1, half:half + last])

    def _greater(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impact[b] > self.impact[a], b, a)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the greatest impact of each range is, and that impact: 0 for an empty one."""
        some = low < high
        level = np.frexp(np.where(some, high - low, 1))[1] - 1
        first = np.where(some, low, 0)
        at = self._greater(self.table[level, first], self.table[level, np.where(some, high - (1 << level), 0)])
        return at, np.where(some, self.impact[at], 0)


def best_documents(lists: ImpactLists, terms: np.ndarray, ids: np.ndarray, k: int, floor: int = 1,
                   rounds: int | None = None) -> list[tuple[int, int]]:
    """(score, place) of the k best documents with a score of ``floor`` or more; of equal ones those with the least ids.

    After ``rounds`` the search ends with good documents, perhaps not the best.
    """
    low, high = lists.starts[terms][None], lists.ends[terms][None]
    at, most = lists.greatest(low, high)
    scores, places, width = np.zeros(0, np.int64), np.zeros(0, np.int64), INTERVALS
    while rounds is None or (rounds := rounds - 1) >= 0:
        bound = most.sum(axis=1)
        hopeful = np.flatnonzero(bound >= floor)
        if not len(hopeful):
            break
        if len(hopeful) > width:
            hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
        opened, rest = hopeful[:width], hopeful[width:]
        width *= 2
        low_now, high_now, at_now = low[opened], high[opened], at[opened]
        split = lists.place[at_now[np.arange(len(opened)), most[opened].argmax(axis=1)]]
        middle = np.clip(np.searchsorted(lists.keys, terms * lists.documents + split[:, None]), low_now, high_now)
        inside = np.minimum(middle, len(lists.keys) - 1)
        has = (middle < high_now) & (lists.place[inside] == split[:, None])
        scores = np.append(scores, np.where(has, lists.impact[inside], 0).sum(axis=1))
        places = np.append(places, split)
        keep = np.lexsort((ids[places], -scores))[:k]
        keep = keep[scores[keep] >= floor]
        scores, places = scores[keep], places[keep]
        if len(scores) == k:
            floor = max(floor, int(scores[-1]))
        new_low, new_high = np.concatenate((low_now, middle + has)), np.concatenate((middle, high_now))
        new_at, new_most = lists.greatest(new_low, new_high)
        low, high = np.concatenate((low[rest], new_low)), np.concatenate((high[rest], new_high))
        at, most = np.concatenate((at[rest], new_at)), np.concatenate((most[rest], new_most))
    return list(zip(scores.tolist(), places.tolist(), strict=True))


def _search_segment(n_documents: int, n_terms: int, k: int, rounds: int | None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The k best documents of a segment for each item of a block, from the index rows of the items' terms."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        documents = rows["term"] == ""
        head, rows = rows[documents].iloc[0], rows[~documents]
        found = []
        if len(rows):
            damping = 20 * (50 + 50 * head["counts"].astype(np.int64) * n_documents // n_terms)
            impacts = []
            for weight, places, counts in zip(rows["weight"], rows["places"], rows["counts"], strict=True):
                counts = counts.astype(np.int64)
                impacts.append(weight * (1_000_000_000 * counts // (1000 * counts + damping[places])))
            lists = ImpactLists(rows["places"].tolist(), impacts, len(head["ids"]))
            floors = dict(zip(head["items"], head["floors"], strict=True))
            term, item = np.repeat(np.arange(len(rows)), rows["items"].map(len)), np.concatenate(rows["items"].tolist())
            for number in np.unique(item):
                best = best_documents(lists, term[item == number], head["ids"], k, floors[number], rounds)
                found += [(number, head["ids"][place], score) for score, place in best]
        return pd.DataFrame(found, columns=["item", "doc", "score"])

    return search


def _terms_of(items: DataFrame) -> DataFrame:
    """The different terms of each item; every item also has the empty term."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return items.select("item_id", F.explode(F.concat(F.array(F.lit("")), F.coalesce(found, F.array()))).alias("term")).distinct()


def in_blocks(numbers: DataFrame) -> DataFrame:
    """Numbered items with their block: few blocks of about ``ITEMS_AT_ONCE`` items, whatever the partitions.

    Each block gets the lists of its terms anew, so more blocks than needed cost a multiple of the work.
    """
    blocks = numbers.count() // ITEMS_AT_ONCE + 1
    return numbers.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))


def search(index: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The k best documents of each item (item_id, rank, doc_id, score).

    A document scores the sum of its impacts over the different terms of the
    item's text; documents without any of them are left out, and equal scores
    go by ascending id.  Items with equal ids are one, with the terms of all
    their texts; one without terms finds nothing.

    Items are searched for in blocks.  A block and a segment meet in one task,
    which gets the lists of the block's terms only.
    """
    own = index.where("term = ''")
    n_documents, n_terms = own.agg(F.sum(F.size("ids")), F.sum(F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, n: total + n))).first()
    terms = _terms_of(items)
    numbers = in_blocks(saved(terms.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()),
                              "search-items"))
    same = terms["item_id"].eqNullSafe(numbers["item_id"])
    wanted = saved(terms.join(numbers, same).select("term", "item", "block"), "search-terms")
    lists = saved(index.join(wanted.select("term").distinct(), "term"), "search-lists")
    weights = lists.groupBy("term").agg(F.sum(F.size("places")).alias("df")).select("term", F.floor(
        1000 * F.log((2.0 * F.lit(n_documents) + 2) / (2 * F.col("df") + 1))).alias("weight"))

    def look(floors: DataFrame, k: int, rounds: int | None) -> DataFrame:
        blocks = (wanted.join(floors, "item").groupBy("block", "term")
                  .agg(F.collect_list(F.struct("item", "floor")).alias("of"))
                  .select("block", "term", F.col("of.item").alias("items"), F.col("of.floor").alias("floors")))
        return saved(lists.join(blocks.join(weights, "term"), "term").groupBy("segment", "block").applyInPandas(
            _search_segment(n_documents or 0, n_terms or 0, k, rounds), "item long, doc long, score long"), "search-found")

    any_score = numbers.select("item", F.lit(1).cast("long").alias("floor"))
    glance = first_rows(look(any_score, GLANCE_BEST, GLANCE_ROUNDS), ["item"], [F.desc("score"), F.col("doc")], k)
    reached = glance.where(F.col("rank") == k).select("item", "score")
    floors = any_score.join(reached, "item", "left").select("item", F.coalesce("score", "floor").alias("floor"))
    best = first_rows(look(floors, k, None), ["item"], [F.desc("score"), F.col("doc")], k)
    return best.join(numbers, "item").select("item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")


def search_benchmark_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The documents nearest to each benchmark item."""
    index = saved(build_index(read_corpus(spark, folder)), "lexical-index")
    return search(index, read_corpus(spark, folder, "benchmark"))
