"""Licences found in texts by diagonal voting.

A template is a licence text or a short notice.  Every run of three words of a
document is joined to the places of the templates that have the same words.  A
match votes for its diagonal, the place in the document less the one in the
template: all words of an unchanged copy are on one diagonal, and each word that
is put in or left out moves the rest to a neighbouring one.  Diagonals near each
other are therefore merged, and what they cover of the template is the score.

A run of words is a number made of the words' numbers in the templates'
vocabulary, so that runs match only if their words do; runs with any other word
match nothing and are left out before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.license_texts import NOTICES, TEXTS
from customsflow.llm.storage import read_corpus, saved
from customsflow.llm.words import WORD, lowered_bytes

RUN = 3
#: Notices that count wherever their words stand one after another, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Share of a template's words that must be found.
COVERAGE = 0.8
#: Diagonals up to this many words apart are merged.
SHIFT = 16
#: Templates with this many runs of words are sent to every task; larger sets are joined like any other table.
BROADCAST_RUNS = 200_000

Templates = list[tuple[str, str]]


def _words(text: str) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower())


def _runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and numbers of the runs of words that are all in the vocabulary (code 0: not in it)."""
    places = max(0, len(codes) - RUN + 1)
    known, number = np.ones(places, bool), np.zeros(places, np.int64)
    for i in range(RUN):
        known &= codes[i:i + places] > 0
        number = number << 21 | codes[i:i + places]
    return np.flatnonzero(known).astype(np.int32), number[known]


def license_places(documents: DataFrame, templates: Templates) -> tuple[DataFrame, DataFrame]:
    """Every document (doc_id, text_hash, n_words), and the diagonals on which it matches a template.

    A diagonal has the columns doc_id, text_hash, template (its number),
    diagonal and places, those in the template where matching runs start.
    """
    worded = [_words(text) for _, text in templates]
    if any(len(words) < RUN for words in worded):
        raise ValueError(f"a template needs {RUN} words at least")
    numbers = {word: n for n, word in enumerate(sorted({w for words in worded for w in words}), 1)}
    if len(numbers) >= 1 << 21:
        raise ValueError("the templates have more different words than a run's number can hold")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, runs = [], [], []
            for text in lowered_bytes(batch.column("text")):
                words = WORD.findall(text)
                at, own = _runs(np.fromiter((numbers.get(word, 0) for word in words), np.int64, len(words)))
                sizes.append(len(words))
                places.append(at)
                runs.append(own)
            ends = np.cumsum([0, *map(len, places)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_words": pa.array(sizes, pa.int64()),
                "at": pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *places])),
                "run": pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *runs]))})

    scanned = saved(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        scan, "doc_id long, text_hash long, n_words long, at array<int>, run array<long>"), "license-runs")
    rows = [(run, template, place) for template, words in enumerate(worded)
            for place, run in zip(*(x.tolist() for x in _runs(np.array([numbers[w] for w in words]))), strict=True)]
    known = documents.sparkSession.createDataFrame(rows, "run long, template int, place int")
    each = scanned.select("doc_id", "text_hash", F.explode(F.arrays_zip("at", "run")).alias("found"))
    matches = each.select("doc_id", "text_hash", "found.*").join(
        F.broadcast(known) if len(rows) <= BROADCAST_RUNS else known, "run")
    diagonals = (matches.groupBy("doc_id", "text_hash", "template", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places")))
    return scanned.select("doc_id", "text_hash", "n_words"), saved(diagonals, "license-diagonals")


def _by_template(values: list, template: str = "template") -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col(template) + 1)


def verified_spans(diagonals: DataFrame, templates: Templates, coverage: float = COVERAGE) -> DataFrame:
    """Spans of documents that hold enough of a template.

    Columns: doc_id, text_hash, label, first_word and last_word of the span,
    and score, the share of the template's words that stand there.  A span may
    come twice, from two groups of neighbouring diagonals.
    """
    sizes = [len(_words(text)) for _, text in templates]
    # Each diagonal belongs to two bands that overlap by half: any two within SHIFT share a band.
    band = F.floor(F.col("diagonal") / SHIFT)
    banded = diagonals.withColumn("band", F.explode(F.array(band, band + 1)))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("places")),
                                                     lambda p: F.sequence(p, p + (RUN - 1)))))
    return (banded.groupBy("doc_id", "text_hash", "template", "band")
            .agg(F.size(covered).alias("covered"), F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
                 F.max(F.col("diagonal") + F.array_max("places") + (RUN - 1)).alias("last_word"))
            .withColumn("score", F.col("covered") / _by_template(sizes)).where(F.col("score") >= coverage)
            .select("doc_id", "text_hash", _by_template([label for label, _ in templates]).alias("label"),
                    "first_word", "last_word", "score"))


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, templates: Templates | None = None) -> DataFrame:
    """Licences of every document.

    One row per document: doc_id, n_words, n_base (places where the words of a
    phrase stand one after another), first_word and last_word (the first and
    last of these places, NULL if there are none), base_labels (the labels of
    these phrases), labels (those of templates as well) and score (the largest
    share of a template that is there; 1 with a phrase, 0 with nothing).
    Labels are sorted and comma-joined.  A NULL or empty text has none.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = NOTICES + TEXTS if templates is None else templates
    exact = [(label, phrase) for phrase, label in phrases.items()]
    texts, diagonals = license_places(documents, exact + templates)
    runs = [len(_words(phrase)) - RUN + 1 for _, phrase in exact] or [0]
    is_phrase = F.col("template") < len(exact)
    whole = diagonals.where(is_phrase).where(F.size("places") == _by_template(runs)).select(
        "doc_id", "text_hash", F.col("diagonal").alias("start"), _by_template([label for label, _ in exact] or [""]).alias("label"),
        F.lit(1.0).alias("score"))
    others = verified_spans(diagonals.where(~is_phrase).withColumn("template", F.col("template") - len(exact)), templates)
    found = whole.unionByName(others.select("doc_id", "text_hash", "label", "score"), allowMissingColumns=True)

    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    by_document = found.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count("start").alias("n_base"), F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"),
        labels(F.when(F.col("start").isNotNull(), F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("score").alias("score"))
    same = (F.col("text_hash") == F.col("found_hash")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return texts.join(by_document, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def scan_licenses_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return scan_licenses(read_corpus(spark, folder))
