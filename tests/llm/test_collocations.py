"""Collocations against counting every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import corpus, odd_rows, sentence

from customsflow.llm import collocations


def counted(rows, least, best):
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in often.items():
            if any(len(p) == 3 and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, text.decode(), -a, left, right, words_of[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "best"), [(2, 40), (10, 2000)])
def test_collocations_are_those_counted_in_memory(spark, least, best):
    rng = random.Random(3)
    phrases = [sentence(rng, n) for n in (2, 2, 3, 3, 4)]
    rows = odd_rows()
    for i in range(400):
        words = [rng.choice([*phrases, "a", "É", "b.", "c\nd", "\t", "x,y", sentence(rng, 1)]) for _ in range(30)]
        rows.append((100 + i, " ".join(words), rng.choice(["en", "de", None]), None, 0))
    found = collocations.mine_collocations(corpus(spark, rows), least, best, range_bytes=20_000, partition_bytes=20_000)
    assert sorted(map(tuple, found.collect())) == counted(rows, least, best)


def test_a_word_may_be_the_name_of_its_language(spark):
    rows = [(i, text, lang, None, 0) for i, (text, lang) in enumerate(
        [("en route en route to en en en", "en"), ("und der und die und und und", "und"), ("und so", None)] * 12)]
    assert sorted(map(tuple, collocations.mine_collocations(corpus(spark, rows)).collect())) == counted(rows, 10, 2000)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(corpus(spark, odd_rows()).where("false")).collect() == []


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    for _ in range(20):
        stream = np.concatenate((rng.integers(0, 10**9, 5000), np.repeat(rng.integers(0, 10**9, 40), 60))).astype(np.uint64)
        rng.shuffle(stream)
        parts = [np.unique(part, return_counts=True) for part in np.split(stream, 37 * np.arange(1, 200))]
        capacity = len(stream) // 60 + 1
        kept = collocations.merge_summaries(iter(parts), capacity)
        keys, counts = np.unique(stream, return_counts=True)
        assert len(kept) <= capacity
        assert set(keys[counts >= 60]) <= set(kept)
