"""Collocations: phrases whose words stand together far more often than chance.

All phrases of up to three words are counted, whatever the size of the corpus.
Texts go by ranges; a range sends each of its phrases once, with its count, to
the hash partition of the phrase.  There Misra-Gries summaries of the ranges are
merged.  A summary that may hold more counters than the partition's mass divided
by the least frequency keeps every phrase of that frequency, so memory follows
the phrases that may be frequent and not the many that are rare.  A second pass
over the partition counts the survivors exactly.

Phrases are told apart by 64-bit hashes.  Each frequent one is then looked up
once, in one range that has it, to get its words back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.hashing import mixed
from customsflow.llm.ranking import first_rows
from customsflow.llm.storage import read_corpus, saved

LEAST, BEST, WORDS = 10, 2000, 3
#: A candidate is dropped if a longer one with the same words has this share of its occurrences.
COVERED = 0.5
RANGE_BYTES = 16 << 20
PARTITION_BYTES = 32 << 20
#: Words take many times the memory of their text.
CHARS_AT_ONCE = 2 << 20
UNDETERMINED = "und"

BREAK = rb".,;:!?\x0A-\x0D"
TOKEN = re.compile(rb"[" + BREAK + rb"]+|[^\x20\x09" + BREAK + rb"]+")
IS_BREAK = re.compile(rb"[" + BREAK + rb"]")


class Phrases:
    """All words of some texts of one language, and a key for the phrase of each length at each place."""

    def __init__(self, lang: str, texts: list[str | None]) -> None:
        joined = "\n".join(text or "" for text in texts).encode("utf-8", "surrogatepass").lower()
        encoded = pa.array(TOKEN.findall(joined), pa.binary()).dictionary_encode()
        known = encoded.dictionary.to_numpy(zero_copy_only=False)
        # No word has a space, so none has the hash of its own language, which would cancel out.
        seed = pd.util.hash_array(np.array([f"language {lang}"], object))[0]
        hashes = mixed(pd.util.hash_array(known, categorize=False) ^ seed) if len(known) else np.zeros(0, np.uint64)
        codes = encoded.indices.to_numpy()
        is_word = np.array([not IS_BREAK.match(word) for word in known], bool)[codes]
        self.known, self.codes, self.total = known, codes, int(is_word.sum())
        #: For phrases of 1, 2, ... words: their keys, and whether no break lies within.
        self.keys, self.whole = [hashes[codes]], [is_word]
        for n in range(1, WORDS):
            places = max(0, len(codes) - n)
            self.keys.append(mixed(self.keys[-1][:places] * np.uint64(0x9E3779B97F4A7C15) + self.keys[0][n:]))
            self.whole.append(self.whole[-1][:places] & is_word[n:])

    @classmethod
    def of(cls, texts: pd.DataFrame) -> Iterator[tuple[str, Phrases]]:
        """The phrases of all texts, some texts at a time."""
        for lang, own in texts.groupby("lang"):
            part, size = [], 0
            for text in own["text"]:
                part.append(text)
                size += len(text or "")
                if size >= CHARS_AT_ONCE:
                    yield lang, cls(lang, part)
                    part, size = [], 0
            yield lang, cls(lang, part)

    def text(self, place: int, words: int) -> str:
        return b" ".join(self.known[self.codes[place:place + words]]).decode("utf-8", "replace")


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def merge_summaries(parts: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int) -> np.ndarray:
    """Keys of the Misra-Gries summary of all parts (keys, counts), with ``capacity`` counters at most.

    Every key with more than the total count divided by ``capacity + 1`` is among them.
    """
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        all_keys, sums = _summed(np.concatenate([keys, *[k for k, _ in waiting]]),
                                 np.concatenate([counts, *[c for _, c in waiting]]))
        if len(all_keys) > capacity:
            sums = sums - np.partition(sums, len(sums) - capacity - 1)[len(sums) - capacity - 1]
            all_keys, sums = all_keys[sums > 0], sums[sums > 0]
        return all_keys, sums

    for part in parts:
        waiting.append(part)
        size += len(part[0])
        # Small parts are merged together, so that the summary isn't sorted again for each.
        if size > capacity:
            keys, counts = merged()
            waiting, size = [], 0
    return merged()[0]


def _count_partition(least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The frequent phrases of a hash partition: their keys, exact counts and a range that has them."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for keys, counts in zip(rows["keys"], rows["counts"], strict=True):
                yield np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64)

        survivors = merge_summaries(parts(), int(rows["mass"].sum()) // least + 1)
        exact, home = np.zeros(len(survivors), np.int64), np.zeros(len(survivors), np.int32)
        for number, (keys, counts) in zip(rows["range"], parts(), strict=True):
            at = np.searchsorted(keys, survivors)
            has = at < len(keys)
            has[has] = keys[at[has]] == survivors[has]
            exact[has] += counts[at[has]]
            home[has] = number
        often = exact >= least
        return pd.DataFrame({"key": survivors[often].view(np.int64), "occurrences": exact[often], "home": home[often]})

    return count


def _send_counts(bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each phrase of a range with its count, as sorted arrays for each hash partition."""
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)

    def send(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts = None, [[] for _ in range(1 << bits)]
        for batch in texts:
            number = batch["range"].iloc[0]
            for _, phrases in Phrases.of(batch):
                keys = np.concatenate([keys[whole] for keys, whole in zip(phrases.keys, phrases.whole, strict=True)])
                keys.sort()
                for part, own in zip(parts, np.split(keys, np.searchsorted(keys, starts)), strict=True):
                    part.append(own.copy())
        # One partition at a time, so that the phrases of a range are in memory once.
        for partition in range(1 << bits):
            keys, parts[partition] = np.concatenate(parts[partition]), None
            keys.sort()
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            if len(first):
                counts = np.diff(np.append(first, len(keys))).astype(np.uint32)
                yield pd.DataFrame({"range": [number], "partition": [partition], "mass": [len(keys)],
                                    "keys": [keys[first].tobytes()], "counts": [counts.tobytes()]})

    return send


CUTS = "key long, lang string, phrase string, words int, cut int, first long, rest long, total long"


def _name_phrases(texts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """Each wanted phrase of two words or more once for each way to cut it in two; also the words of each language."""
    keys, rows = np.sort(wanted["key"].to_numpy(np.int64).view(np.uint64)), []
    named = np.zeros(len(keys), bool)
    for lang, phrases in Phrases.of(texts):
        rows.append((None, lang, None, None, None, None, None, phrases.total))
        for words in range(2, WORDS + 1):
            places = np.flatnonzero(phrases.whole[words - 1])
            found, first = np.unique(phrases.keys[words - 1][places], return_index=True)
            new = np.isin(found, keys[~named], assume_unique=True)
            named[np.searchsorted(keys, found[new])] = True
            for place in places[first[new]].tolist():
                text, key = phrases.text(place, words), phrases.keys[words - 1][place]
                for cut in range(1, words):
                    parts = phrases.keys[cut - 1][place], phrases.keys[words - cut - 1][place + cut]
                    rows.append((key.view(np.int64), lang, text, words, cut, *(p.view(np.int64) for p in parts), None))
    # As objects first: with gaps, pandas would make whole numbers floats and round the keys.
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CUTS.split(", ")], dtype=object).astype(
        {c: "Int64" for c in ("key", "words", "cut", "first", "rest", "total")})


def mine_collocations(documents: DataFrame, least: int = LEAST, best: int = BEST, range_bytes: int = RANGE_BYTES,
                      partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """The ``best`` collocations of two or three words of each language, with their counts.

    Words are lower-cased (A-Z only) and phrases don't cross punctuation or
    line ends.  A phrase that occurs ``a`` times and can be cut into parts with
    ``l`` and ``r`` occurrences scores a million times a * a / (l * r); its
    lowest-scoring cut counts.  A phrase with fewer than ``least`` occurrences
    is left out, and so is one that mostly stands within a longer candidate.

    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score.
    A NULL language is ``und``; NULL and empty texts have no words; repeated
    rows count each time.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // range_bytes + 1
    texts = documents.select(F.pmod(F.xxhash64("text", "doc_id"), F.lit(ranges)).cast("int").alias("range"),
                             F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    counts = texts.groupBy("range").applyInPandas(
        _send_counts((size // partition_bytes).bit_length()),
        "range int, partition int, mass long, keys binary, counts binary")
    frequent = saved(counts.groupBy("partition").applyInPandas(
        _count_partition(least), "key long, occurrences long, home int"), "frequent-phrases")
    named = saved(texts.groupBy("range").cogroup(frequent.select(F.col("home").alias("range"), "key").groupBy("range"))
                  .applyInPandas(_name_phrases, CUTS), "phrase-cuts")

    def count_of(key: str, name: str) -> DataFrame:
        return frequent.select(F.col("key").alias(key), F.col("occurrences").alias(name))

    # Decimals, as these products may pass 64 bits.
    score = F.expr("(cast(1000000 as decimal(38, 0)) * a * a) div (cast(l as decimal(38, 0)) * r)")
    cuts = saved(named.where("key is not null").join(count_of("key", "a"), "key").join(count_of("first", "l"), "first")
                 .join(count_of("rest", "r"), "rest").withColumn("score", score), "phrase-scores")
    phrases = (cuts.groupBy("key", "lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
               .select("key", "lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))
    # A longer phrase without its first or last word is a phrase that it covers.
    shorter = F.when(F.col("cut") == 1, F.col("rest")).otherwise(F.col("first"))
    covers = (cuts.where(F.col("words") > 2).select(shorter.alias("key"), "a")
              .groupBy("key").agg(F.max("a").alias("longer")))
    own = (phrases.join(covers, "key", "left").where(F.col("longer").isNull() | (F.col("longer") < COVERED * F.col("a")))
           .select("lang", "phrase", "a", "l", "r", "score"))
    ranked = first_rows(own, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], best)
    totals = named.where("key is null").groupBy("lang").agg(F.sum("total").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                              "score")


def mine_collocations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mine_collocations(read_corpus(spark, folder))
