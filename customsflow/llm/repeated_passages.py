"""Removal of passages that an earlier document already has.

Only the first 50 bytes of a suffix matter here, so suffixes aren't put in the
order of their bytes: 64-bit hashes of these 50 bytes are sorted instead, one
bucket at a time.  A difference cover decides which positions take part.  A
cover is a set of residues such that for any two positions some shift below the
period puts both on the cover.  Two equal 50-byte strings therefore contain an
equal shorter string that starts at a cover position in both.  First only the
cover positions are looked at, a quarter of all; positions near no repeated
cover string can't be repeated and never take part.

Texts go by ranges of document ids; each range sends the distinct hashes of a
bucket in one array, and gets back one bit for each.  The bytes themselves are
not compared again: two different strings with one hash would count as equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.hashing import distinct, substring_hashes
from customsflow.llm.id_ranges import id_order, range_cuts, range_of
from customsflow.llm.storage import read_corpus, saved

LENGTH = 50
#: Every difference modulo PERIOD is a difference of two residues of the cover.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
COVER_LENGTH = LENGTH - PERIOD + 1
RANGE_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20
#: Passes over the texts in which the suffixes are sorted, each time those of other buckets.
PASSES = 2
BLOCK = 1 << 20


@dataclass
class Texts:
    """The texts of one range, joined, in the order of their ids."""

    ids: list[int | None]
    data: bytes
    starts: np.ndarray
    #: Equal for rows with equal ids: none of them is the earlier one.
    rank: np.ndarray

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


def string_hashes(data: bytes, positions: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the strings of ``width`` bytes at ascending positions."""
    out = np.zeros(len(positions), dtype=np.uint64)
    for start in range(0, len(data), BLOCK):
        low, high = np.searchsorted(positions, (start, start + BLOCK))
        if low < high:
            part = np.frombuffer(data, np.uint8, min(BLOCK + width, len(data) - start), start)
            at = positions[low:high] - start
            out[low:high] = substring_hashes(part, at, at + width)
    return out


def cover_positions(texts: Texts) -> np.ndarray:
    """Positions on the cover, counted from the start of each text, where a cover string fits."""
    sizes = np.diff(texts.starts, append=len(texts.data))
    found = []
    for start, size in zip(texts.starts, sizes, strict=True):
        if size >= LENGTH:
            periods = np.arange(start, start + size, PERIOD)
            at = (periods[:, None] + np.array(COVER)).ravel()
            found.append(at[at + COVER_LENGTH <= start + size])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class Buckets:
    """Hashes dealt out to buckets by their first bits."""

    def __init__(self, bits: int, short: bool) -> None:
        # A filter may err now and then: 32 bits within the bucket do.
        self.drop, self.kind = (np.uint64(32 - bits), np.uint32) if short else (np.uint64(0), np.uint64)
        self.shift, self.count = np.uint64(32 if short else 64 - bits), 1 << bits

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> self.drop

    def split(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Bucket and members of sorted distinct keys."""
        ends = np.searchsorted(keys >> self.shift if self.shift < 64 else np.zeros_like(keys),
                               np.arange(self.count + 1, dtype=np.uint64))
        for bucket in np.flatnonzero(np.diff(ends)):
            yield int(bucket), keys[ends[bucket]:ends[bucket + 1]].astype(self.kind)

    def marked(self, keys: np.ndarray, answers: dict[int, bytes]) -> np.ndarray:
        """Whether each of the sorted distinct keys has its bit set in the answers."""
        marks = [np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=len(part)).astype(bool)
                 if bucket in answers else np.zeros(len(part), bool) for bucket, part in self.split(keys)]
        return np.concatenate(marks) if marks else np.zeros(0, bool)


def _compare(buckets: Buckets, earlier: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sorts one bucket; for each hash of each range: does another range have it, or an earlier one?"""
    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values("range")
        arrays = [np.frombuffer(x, buckets.kind) for x in bucket["data"]]
        everything = np.sort(np.concatenate(arrays))
        repeated = distinct(everything[1:][everything[1:] == everything[:-1]])
        seen = np.full(len(repeated) + 1, not earlier)
        bits = []
        for own in arrays:
            at = np.searchsorted(repeated, own)
            known = np.append(repeated, 0)[at] == own
            known &= at < len(repeated)
            bits.append(np.packbits(known & seen[at]).tobytes())
            seen[at[known]] = True
        return pd.DataFrame({"range": bucket["range"], "bucket": bucket["bucket"], "data": bits})

    return compare


def _over_texts(texts: DataFrame, answers: DataFrame | None, parts: int, schema: str,
                work: Callable[[int, Texts, dict[int, bytes]], pd.DataFrame]) -> DataFrame:
    """``work`` on each range of texts and what was answered to it, which comes first in the partition."""
    rows = texts.withColumns({"bucket": F.lit(None).cast("int"), "data": F.lit(None).cast("binary")})
    if answers is not None:
        rows = rows.unionByName(answers, allowMissingColumns=True)
    rows = rows.repartitionById(parts, F.col("range") % parts).sortWithinPartitions(
        "range", F.desc_nulls_last("bucket"), "order", "text")

    def joined(rows: list[tuple[int | None, bytes]]) -> Texts:
        ids = [doc_id for doc_id, _ in rows]
        sizes = np.array([len(text) for _, text in rows])
        new = np.array([True] + [a != b for a, b in zip(ids[1:], ids, strict=False)])
        return Texts(ids, b"".join(text for _, text in rows), np.cumsum(sizes) - sizes, np.cumsum(new))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, answered = None, [], {}
        for batch in batches:
            for number, doc_id, text, bucket, data in batch[["range", "doc_id", "text", "bucket", "data"]].itertuples(
                    index=False, name=None):
                if number != current:
                    if held:
                        yield work(current, joined(held), answered)
                    current, held, answered = number, [], {}
                if data is None:
                    held.append((None if pd.isna(doc_id) else int(doc_id), text.encode("utf-8", "surrogatepass")))
                else:
                    answered[int(bucket)] = data
        if held:
            yield work(current, joined(held), answered)

    return rows.select("range", "doc_id", "text", "bucket", "data").mapInPandas(run, schema)


def _windows(texts: Texts, spans: np.ndarray) -> np.ndarray:
    """All positions in the spans (first, last) of suffixes worth sorting."""
    lengths = spans[:, 1] - spans[:, 0] + 1
    return np.repeat(spans[:, 0] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


#: Where a range keeps its spans among the answers, which have bucket numbers from 0.
SPANS = -1
SENT = "range int, bucket int, data binary"


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What remains of each document without passages that an earlier one has.

    Removes each byte of the UTF-8 text inside a 50-byte string that also
    starts in a document with a smaller id.  One row per document: doc_id,
    n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (of the bytes
    that remain, joined).  A NULL text is empty; a NULL id is the smallest;
    rows with equal ids don't count as earlier than each other.  A single text
    must fit into a task's memory many times over.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cuts = range_cuts(documents, size // RANGE_BYTES + 1)
    parts = max(1, min(len(cuts) + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    bits = max(0, (size // BUCKET_BYTES).bit_length())
    cover, suffixes = Buckets(bits, short=True), Buckets(bits, short=False)
    texts = documents.select(range_of(id_order(), cuts).alias("range"), "doc_id", id_order().alias("order"),
                             F.coalesce("text", F.lit("")).alias("text"))

    def sent(number: int, found: list[tuple[int, bytes]]) -> pd.DataFrame:
        return pd.DataFrame({"range": number, "bucket": [b for b, _ in found], "data": [d for _, d in found]})

    def send_cover(number: int, own: Texts, _: dict[int, bytes]) -> pd.DataFrame:
        keys = distinct(cover.keys(string_hashes(own.data, cover_positions(own), COVER_LENGTH)))
        return sent(number, [(bucket, part.tobytes()) for bucket, part in cover.split(keys)])

    def find_spans(number: int, own: Texts, answers: dict[int, bytes]) -> pd.DataFrame:
        at = cover_positions(own)
        keys = cover.keys(string_hashes(own.data, at, COVER_LENGTH))
        own_keys, counts = np.unique(keys, return_counts=True)
        repeated = own_keys[cover.marked(own_keys, answers) | (counts > 1)]
        place = np.searchsorted(repeated, keys)
        at = at[np.append(repeated, 0)[place] == keys] if len(repeated) else at[:0]
        # A repeated string of LENGTH bytes starts less than a period before the cover string in it.
        owner = own.owner(at)
        ends = np.append(own.starts[1:], len(own.data))
        first, last = np.maximum(at - PERIOD + 1, own.starts[owner]), np.minimum(at, ends[owner] - LENGTH)
        fits = first <= last
        first, last, owner = first[fits], last[fits], owner[fits]
        new = np.append(True, (first[1:] > last[:-1] + 1) | (owner[1:] != owner[:-1]))[:len(first)]
        begins = np.flatnonzero(new)
        spans = np.stack((first[begins], last[np.append(begins[1:], len(first)) - 1]), axis=1) if len(begins) else first
        return sent(number, [(SPANS, spans.astype("<i8").tobytes())])

    def spans_of(answers: dict[int, bytes]) -> np.ndarray:
        return np.frombuffer(answers.get(SPANS, b""), "<i8").reshape(-1, 2)

    def send_suffixes(turn: int) -> Callable[[int, Texts, dict[int, bytes]], pd.DataFrame]:
        def send(number: int, own: Texts, answers: dict[int, bytes]) -> pd.DataFrame:
            keys = distinct(string_hashes(own.data, _windows(own, spans_of(answers)), LENGTH))
            return sent(number, [(b, part.tobytes()) for b, part in suffixes.split(keys) if b % PASSES == turn])
        return send

    def remove(_: int, own: Texts, answers: dict[int, bytes]) -> pd.DataFrame:
        at = _windows(own, spans_of(answers))
        order = np.argsort(keys := string_hashes(own.data, at, LENGTH), kind="stable")
        keys, at = keys[order], at[order]
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        group, rank = np.cumsum(new) - 1, own.rank[own.owner(at)]
        repeated = suffixes.marked(keys[new], answers)[group] | (rank > rank[new][group])
        at = np.sort(at[repeated])
        owner = own.owner(at)
        begins = np.flatnonzero(np.append(True, (at[1:] > at[:-1] + LENGTH) | (owner[1:] != owner[:-1]))[:len(at)])
        stops = at[np.append(begins[1:], len(at)) - 1] + LENGTH if len(at) else at
        runs = list(zip(at[begins].tolist(), stops.tolist(), strict=True))
        of = np.searchsorted(owner[begins], np.arange(len(own.ids) + 1))
        ends, rows = np.append(own.starts[1:], len(own.data)).tolist(), []
        for i, (doc_id, start) in enumerate(zip(own.ids, own.starts.tolist(), strict=True)):
            kept, done, removed = hashlib.sha256(), start, 0
            for low, high in runs[of[i]:of[i + 1]]:
                kept.update(own.data[done:low])
                done, removed = high, removed + high - low
            kept.update(own.data[done:ends[i]])
            rows.append((doc_id, ends[i] - start, removed, int(of[i + 1] - of[i]), kept.hexdigest()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype(
            {"doc_id": "Int64"})

    hashes = _over_texts(texts, None, parts, SENT, send_cover)
    answers = saved(hashes.groupBy("bucket").applyInPandas(_compare(cover, earlier=False), SENT), "cover-answers")
    spans = saved(_over_texts(texts, answers, parts, SENT, find_spans), "repeat-spans")
    answers = spans
    for turn in range(PASSES):
        hashes = _over_texts(texts, spans, parts, SENT, send_suffixes(turn))
        answers = answers.union(saved(hashes.groupBy("bucket").applyInPandas(_compare(suffixes, earlier=True), SENT),
                                      "suffix-answers"))
    return _over_texts(texts, answers, parts,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", remove)


def remove_repeats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeats(read_corpus(spark, folder))
