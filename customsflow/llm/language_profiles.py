"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is
bound into one vector by permuting (rolling) the first letter's vector twice,
the second one's once, and multiplying the three.  A text is the bundle (sum)
of its trigram vectors, a language the bundle of its texts, and a text gets
the language whose prototype has the greatest cosine with it.

Letters are compared in lower case; every run of other characters counts as
one gap, so trigrams also describe how words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.storage import read_corpus

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Letters share this many vectors; alphabets below U+1000 never collide.
LETTER_VECTORS = 4096
#: What is turned into vectors at once: some 40 bytes of memory go to each character.
TEXTS_AT_ONCE = 256
CHARACTERS_AT_ONCE = 1 << 21
SEED = 7


@cache
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(SEED).integers(0, 2, (LETTER_VECTORS + 1, DIMENSIONS), dtype=np.int8)
    return signs * 2 - 1


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _trigram_vectors(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    letters = _letter_vectors()
    bound = np.roll(letters[first], 2, axis=1) * np.roll(letters[second], 1, axis=1) * letters[third]
    return bound.astype(np.float32)


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bundled vector of each text, and whether the text has a letter at all."""
    # A gap before and after each text: no trigram reaches from one into the next unnoticed.
    padded = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    letter = _is_letter()[points]
    symbol = np.where(letter, points % LETTER_VECTORS + 1, 0)
    keep = letter | np.concatenate(([True], letter[:-1])) | np.concatenate(([True], owner[1:] != owner[:-1]))
    symbol, owner = symbol[keep], owner[keep]
    has_letter = np.bincount(owner, weights=symbol > 0, minlength=len(texts)) > 0

    used = np.flatnonzero(np.bincount(symbol, minlength=LETTER_VECTORS + 1))
    size = len(used)
    local = np.zeros(LETTER_VECTORS + 1, dtype=np.int64)
    local[used] = np.arange(size)
    s = local[symbol]
    code = (s[:-2] * size + s[1:-1]) * size + s[2:]
    inside = owner[:-2] == owner[2:]
    code, owner = code[inside], owner[:-2][inside]
    if size ** 3 <= 1 << 23:
        present = np.flatnonzero(np.bincount(code, minlength=size ** 3))
        column = np.zeros(size ** 3, dtype=np.int32)
        column[present] = np.arange(len(present))
        column = column[code]
    else:
        present, column = np.unique(code, return_inverse=True)

    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    counts = np.zeros((len(texts), min(len(present), 8192)), dtype=np.float32)
    for start in range(0, len(present), 8192):
        part = present[start:start + 8192]
        vectors = _trigram_vectors(used[part // size // size], used[part // size % size], used[part % size])
        for i in range(len(texts)):
            own = column[bounds[i]:bounds[i + 1]]
            if len(present) > 8192:
                own = own[(own >= start) & (own < start + len(part))] - start
            counts[i, :len(part)] = np.bincount(own, minlength=len(part))
        out += counts[:, :len(part)] @ vectors
    return out, has_letter


def _slices(texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The texts in pieces that fit in memory; a text longer than the limit is a piece of its own."""
    whole = ["" if t is None else t for t in texts]
    ends = np.cumsum([len(t) for t in whole])
    start = 0
    while start < len(whole):
        limit = CHARACTERS_AT_ONCE + (ends[start - 1] if start else 0)
        end = min(max(int(np.searchsorted(ends, limit, side="right")), start + 1), start + TEXTS_AT_ONCE)
        yield slice(start, end), *text_vectors(whole[start:end])
        start = end


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``lang_pred``, ``score`` (the cosine with that language's prototype) and ``has_letter``.

        A NULL text or one without a letter gives ``und`` and 0, and so does
        every text when no language was learned; ``has_letter`` tells them apart.
        """
        languages = np.array([*self.languages, UNDETERMINED], dtype=object)
        norms = np.linalg.norm(self.prototypes, axis=1, keepdims=True) if self.languages else 1.0
        directions = (self.prototypes / np.maximum(norms, 1e-9)).astype(np.float32)

        @F.pandas_udf("lang_pred string, score double, has_letter boolean")
        def best(texts: pd.Series) -> pd.DataFrame:
            pick = np.full(len(texts), len(languages) - 1)
            score = np.zeros(len(texts))
            lettered = np.fromiter((t is not None and any(map(str.isalpha, t)) for t in texts), bool, len(texts))
            if len(directions):
                for at, vectors, has_letter in _slices(texts):
                    cosine = vectors @ directions.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                    pick[at] = np.where(has_letter, cosine.argmax(axis=1), len(languages) - 1)
                    score[at] = np.where(has_letter, cosine.max(axis=1).clip(0, 1), 0)
            return pd.DataFrame({"lang_pred": languages[pick], "score": score, "has_letter": lettered})

        # Spark would run a deterministic function twice where its result is both tested and kept.
        return best.asNondeterministic()(text)


def learn_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Prototypes from all rows of ``labelled`` (text, lang); rows with a NULL in either teach nothing.

    Each task bundles what it reads into one vector per language.  Spark adds
    them up, so the driver receives one vector per language whatever the size
    of the corpus.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for _, vectors, _ in _slices(rows["text"]):
                    total[lang] = total.get(lang, 0) + vectors.sum(axis=0, dtype=np.float64)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(DIMENSIONS), "value": vector})

    rows = (labelled.select("text", "lang").dropna()
            .mapInPandas(bundle, "lang string, dimension int, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias("vector"))
            .orderBy("lang").collect())
    vectors = [[x["value"] for x in row["vector"]] for row in rows]
    return LanguageProfiles([row["lang"] for row in rows], np.array(vectors).reshape(-1, DIMENSIONS))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    A document is held out of the learning if the CRC-32 of its id leaves 2
    when divided by 4.  One row per document: doc_id, held_out, lang_pred, score.
    A text that is NULL or has no letter is ``und``; repeated rows get equal results.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), profiles.predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def predict_languages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return predict_languages(read_corpus(spark, folder))
