"""Document fingerprints from Lempel-Ziv phrases.

Compression splits a text into phrases, each the shortest piece not yet in the
dictionary.  Texts that compress well together share phrases, so the share of
common phrases tells how alike two texts are.  A fingerprint keeps the least
hash of the phrases in each of a fixed number of bins; two texts agree in a
bin about as often as they share phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.hashing import substring_hashes
from customsflow.llm.id_ranges import id_order, range_cuts, range_of
from customsflow.llm.storage import read_corpus

BINS = 128


def _add_phrases(text: str, start: int, stop: int, seen: set[str]) -> list[int]:
    """Ends of the new phrases of ``text[start:stop]``, which ``seen`` then has too."""
    ends = []
    for end in range(start + 1, stop + 1):
        phrase = text[start:end]
        if phrase not in seen:
            seen.add(phrase)
            ends.append(end)
            start = end
    return ends


def _bins(text: str, ends: list[int]) -> np.ndarray:
    """The least phrase hash of each bin as 16 bits, 0 for an empty bin."""
    out = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    if ends:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        stops = np.array(ends)
        h = substring_hashes(points, np.append(0, stops[:-1]), stops)
        np.minimum.at(out, (h >> np.uint64(57)).astype(np.int64), h & np.uint64((1 << 57) - 1))
    filled = out != np.iinfo(np.uint64).max
    return np.where(filled, out % np.uint64(0xFFFF) + np.uint64(1), 0).astype(">u2")


def fingerprint(text: str | None) -> np.ndarray:
    text = text or ""
    return _bins(text, _add_phrases(text, 0, len(text), set()))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common; two empty texts are alike."""
    used = (a != 0) | (b != 0)
    return float((a == b)[used].mean()) if used.any() else 1.0


def _with_edit(text: str, other: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Fingerprints of a text and of its edited copy, and that copy; the half they share is parsed once."""
    half = len(text) // 2
    kept = len(text) - half
    edited = text[:kept] + other[:half]
    seen: set[str] = set()
    common = _add_phrases(text, 0, kept, seen)
    start = common[-1] if common else 0
    changed = common + _add_phrases(edited, start, len(edited), set(seen))
    return _bins(text, common + _add_phrases(text, start, len(text), seen)), _bins(edited, changed), edited


def _compare_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one range in order, the first document of the next range last, with ``guest`` set."""
    last, done = None, None

    def finished(row: dict, after: np.ndarray) -> dict:
        return row | {"fingerprint": row["fingerprint"].tobytes().hex(),
                      "edited_fingerprint": row["edited_fingerprint"].tobytes().hex(),
                      "near_edited": likeness(row["fingerprint"], row["edited_fingerprint"]),
                      "near_next": likeness(row["fingerprint"], after)}

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    ended = False
    for batch in batches:
        out = []
        for doc_id, text, guest in batch[["doc_id", "text", "guest"]].itertuples(index=False):
            if ended:
                break
            if last is not None:
                own, changed, edited = _with_edit(last[1], text)
                if done is not None:
                    out.append(finished(done, own))
                done = {"doc_id": last[0], "n_chars": len(last[1]), "fingerprint": own, "edited_fingerprint": changed,
                        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()}
            if guest:
                ended = True
                if done is not None:
                    out.append(finished(done, fingerprint(text)))
            last = (doc_id, text)
        yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint of every text, of an edited copy, and how near both and the next document are.

    Documents follow each other by descending doc_id (NULL last; rows with
    equal ids by text) and the first follows the last.  The copy's last
    floor(n_chars / 2) characters are replaced by as many first ones of the
    next document, or by all it has.  One row per document: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.

    The ids are cut into as many ranges as the session has shuffle partitions,
    and the texts are shuffled once.  The first document of each range also
    goes to the range before, whose last document needs it.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = range_cuts(own, ranges)
    order = id_order()
    own_range = F.lit(len(cuts)) - range_of(order, cuts)
    ranged = own.select(order.alias("order"), own_range.alias("range"))
    heads = sorted((r["range"], r["head"]) for r in ranged.groupBy("range").agg(F.max("order").alias("head")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    guests = documents.sparkSession.createDataFrame(list(before.items()), "order long, range int")

    texts = own.withColumn("order", order)
    first = texts.join(F.broadcast(guests), "order").withColumn("guest", F.lit(True))  # a row per range
    rows = (texts.withColumns({"range": own_range, "guest": F.lit(False)})
            .unionByName(first)
            .repartitionById(ranges, F.col("range"))
            .sortWithinPartitions("guest", F.desc("order"), "text"))
    return rows.select("doc_id", "text", "guest").mapInPandas(
        _compare_in_order, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                           "edited_fingerprint string, near_edited double, near_next double")


def compare_edited_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return compare_edited(read_corpus(spark, folder))
