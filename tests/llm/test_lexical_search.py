"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import corpus, odd_rows, sentence
from pyspark.sql import functions as F

from customsflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranking(documents, items, k):
    documents = [(i, found) for i, text in documents if (found := terms(text))]
    n_all, total = len(documents), sum(found.total() for _, found in documents)
    df = Counter(term for _, found in documents for term in found)
    rows = []
    for item, wanted in items.items():
        scores = []
        for doc_id, found in documents:
            m = 50 + 50 * found.total() * n_all // total
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 20 * m)) for t in wanted if found[t])
            if score > 0:
                scores.append((-score, -math.inf if doc_id is None else doc_id))
        rows += [(item, rank, None if doc_id == -math.inf else doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("k", [3, 50])
def test_search_finds_what_scoring_all_documents_finds(spark, k):
    rng = random.Random(6)
    texts = [sentence(rng, rng.choice([3, 30, 200])) for _ in range(150)]
    rows = odd_rows() + [(100 + i, rng.choice([t, t, texts[0], "É" + t.upper()]), None, None, 0) for i, t in enumerate(texts)]
    items = [(1, texts[5]), (2, "KA lo, ka!"), (2, "mi"), (3, None), (4, "?"), (None, texts[9]), (5, "nowhere"), (6, texts[0])]
    index = lexical_search.build_index(corpus(spark, rows), segment_bytes=6000)
    assert index.where("term = ''").count() > 5
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    by_item = sorted(ranking([r[:2] for r in rows], wanted, k), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == by_item


def test_few_items_share_a_block_however_many_partitions_hold_them(spark):
    numbers = spark.range(600).repartition(50).select(F.monotonically_increasing_id().alias("item"))
    sizes = [r["count"] for r in lexical_search.in_blocks(numbers).groupBy("block").count().collect()]
    assert sum(sizes) == 600 and len(sizes) == 600 // lexical_search.ITEMS_AT_ONCE + 1
    assert max(sizes) < 2 * min(sizes)


def test_search_of_empty_tables(spark):
    documents, items = corpus(spark, odd_rows()), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(documents.where("false")), items).collect() == []
    assert lexical_search.search(lexical_search.build_index(documents), items.where("false")).collect() == []


def test_few_intervals_are_opened():
    rng = np.random.default_rng(1)
    places = [np.sort(rng.choice(20_000, n, replace=False)) for n in (9000, 5000, 3000)]
    lists = lexical_search.ImpactLists(places, [rng.pareto(1.5, len(p)).astype(np.int64) + 1 for p in places], 20_000)
    looked_at = []
    greatest = lists.greatest
    lists.greatest = lambda low, high: looked_at.append(len(low)) or greatest(low, high)
    best = lexical_search.best_documents(lists, np.arange(3), np.arange(20_000), 10)
    total = np.zeros(20_000, np.int64)
    np.add.at(total, lists.place, lists.impact)
    assert sorted((-score, place) for score, place in best) == sorted(zip(-total, range(20_000), strict=True))[:10]
    assert sum(looked_at) < 2000
