"""Personal data found by fixed forms and by bootstrapped contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form, and so are long random keys.  They are the seeds: the words before
a seed are a pattern, and what else stands behind the same words is an
instance.  Patterns and instances score each other over a few rounds, and
identifiers behind patterns with a high score are reported too, whatever their
form.

Patterns are learned from identifiers with several digits.  Those with fewer
may be plain words, so a second look at the texts finds them only behind
patterns that are trusted by then, and which lose that trust for words if too
many different ones follow.

Scoring only needs to know which identifiers are equal, so work files hold them
as hashes under a key that is made for the run and never written.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.storage import read_corpus, saved

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
ROUNDS = 4
LEAST_SCORE = 0.6
#: A pattern is trusted as if it had this many more instances that are no identifiers.
DOUBT = 1.0

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IDENTIFIER = re.compile(r"[A-Za-z0-9][A-Za-z0-9._:/@-]{4,}[A-Za-z0-9]")
RANDOM_KEY = re.compile(r"(?=.*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z])[A-Za-z0-9]{32,}")
CONTEXT = re.compile(r"\w+|[^\w\s]")
CONTEXT_CHARS, CONTEXT_WORDS = 60, 3
#: Identifiers with fewer digits may be plain words.
TELLING_DIGITS = 4
#: Trusted patterns reach the second look as marks in a table of this size, whatever their number.
MARKS = 1 << 22


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with all the local part before it: the leftmost match, found without trying every start."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each entity with a fixed form; kind is its place in KINDS."""
    found = [(0, *span) for span in _emails(text)]
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= len(re.sub(r"[^0-9]", "", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def _identifiers(text: str, taken: list[tuple[int, int]]) -> Iterator[re.Match]:
    """Identifiers that overlap none of the ``taken`` spans."""
    taken, i = sorted(taken), 0
    for match in IDENTIFIER.finditer(text):
        while i < len(taken) and taken[i][1] <= match.start():
            i += 1
        if i == len(taken) or taken[i][0] >= match.end():
            yield match


def _is_word(identifier: str) -> bool:
    return sum(map(str.isdigit, identifier)) < TELLING_DIGITS and not RANDOM_KEY.fullmatch(identifier)


def _pattern(text: str, start: int) -> str:
    """The words before ``start``: fewer than elsewhere near the start of the text."""
    return " ".join(CONTEXT.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-CONTEXT_WORDS:])


def _sealed(identifier: str, key: bytes) -> str:
    """Stands for an identifier in work files: equal ones are equal, and without the key it can't be read."""
    return blake2b(identifier.lower().encode("utf-8", "surrogatepass"), key=key, digest_size=16).hexdigest()


def mentions(text: str, key: bytes) -> tuple[list[dict], list[dict]]:
    """Spans with a fixed form, and every mention of a telling identifier with the words before it."""
    base = base_spans(text)
    found = [(start, end, KINDS[kind]) for kind, start, end in base]
    found += [(*match.span(), "secret" if RANDOM_KEY.fullmatch(match[0]) else None)
              for match in _identifiers(text, [span for _, *span in base]) if not _is_word(match[0])]
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in base], [
        {"pattern": _pattern(text, start), "instance": _sealed(text[start:end], key), "seed": seed, "start": start, "end": end}
        for start, end, seed in found]


def _mark(words: str) -> int:
    return crc32(words.encode()) % MARKS


def _last_word(pattern: str) -> str:
    return (CONTEXT.findall(pattern) or [""])[-1]


def words_behind(text: str, marked: np.ndarray, key: bytes) -> list[dict]:
    """Identifiers that may be plain words, behind patterns whose hash is marked.

    The hash of each pattern's last word is marked as well: few identifiers
    stand behind one of those, and only they need their whole pattern.
    """
    found, last_words = [], {}
    for match in IDENTIFIER.finditer(text):
        start = match.start()
        near = text[max(0, start - CONTEXT_CHARS):start].rsplit(None, 1)[-1:]
        near = near[0] if near else ""
        if near not in last_words:
            last_words[near] = marked[_mark(_last_word(near.lower()))]
        if not last_words[near]:
            continue
        pattern = _pattern(text, start)
        if marked[_mark(pattern)] and _is_word(match[0]):
            found.append({"pattern": pattern, "instance": _sealed(match[0], key), "start": match.start(), "end": match.end()})
    if found:
        free = {match.start() for match in _identifiers(text, [span for _, *span in base_spans(text)])}
        found = [f for f in found if f["start"] in free]
    return found


SPANS = "array<struct<kind:int,start:int,end:int>>"


MENTIONS = "array<struct<pattern:string,instance:string,seed:string,start:int,end:int>>"
WORDS = "array<struct<pattern:string,instance:string,start:int,end:int>>"


def _scan(key: bytes) -> Callable[[pd.Series], pd.DataFrame]:
    def scan(texts: pd.Series) -> pd.DataFrame:
        digit_or_at = re.compile("[0-9@]")
        found = [mentions(t, key) if t and digit_or_at.search(t) else ([], []) for t in texts]
        return pd.DataFrame({"base": [b for b, _ in found], "mentions": [m for _, m in found]})

    return scan


def _word_scan(marked: np.ndarray, key: bytes) -> Callable[[pd.Series], pd.Series]:
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([words_behind(t, marked, key) if t else [] for t in texts], dtype=object)

    return scan


def score_patterns(mentioned: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score of each pattern for each kind (pattern, kind, score, instances), from mentions (pattern, instance, seed).

    A seed scores 1 for its kind.  A pattern scores the mean of its instances;
    any other instance scores as its best pattern does.  Repeated mentions of
    an instance behind a pattern count once, so copies of a text add nothing.
    """
    pairs = saved(mentioned.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "identifier-pairs")
    sizes = pairs.groupBy("pattern").agg(F.count("*").alias("instances"))
    known = pairs.where("seed is not null").select("instance", F.col("seed").alias("kind"),
                                                   F.lit(1.0).alias("score")).distinct()
    instances, patterns = known, None
    for _ in range(rounds):
        total = pairs.join(instances, "instance").groupBy("pattern", "kind").agg(F.sum("score").alias("total"))
        patterns = saved(total.join(sizes, "pattern")
                         .select("pattern", "kind", (F.col("total") / (F.col("instances") + DOUBT)).alias("score"),
                                 "instances"),
                         "identifier-patterns")
        learned = (pairs.where("seed is null").join(patterns, "pattern")
                   .groupBy("instance", "kind").agg(F.max("score").alias("score")))
        instances = known.unionByName(learned).groupBy("instance", "kind").agg(F.max("score").alias("score"))
    return patterns


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def _trusted_words(documents: DataFrame, best: DataFrame, key: bytes) -> DataFrame:
    """Identifiers with few digits behind the patterns of ``best`` (doc_id, text_hash, kind, start, end)."""
    marked = np.zeros(MARKS, dtype=bool)
    last_word = F.substring_index("pattern", " ", -1)
    marks = best.select(F.explode(F.array(*[F.crc32(c) % MARKS for c in (F.col("pattern"), last_word)])).alias("mark"))
    marked[marks.distinct().toArrow()["mark"].to_numpy()] = True
    scan = F.pandas_udf(_word_scan(marked, key), WORDS)
    words = saved(documents.where(F.lit(bool(marked.any())))
                  .select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(scan("text")).alias("w"))
                  .select("doc_id", "text_hash", "w.*").join(best, "pattern"), "identifier-words")
    # Different words count against a pattern: where they are many, they are what usually stands there.
    known = F.col("score") * (F.col("instances") + DOUBT)
    open_to_words = (words.groupBy("pattern", "score", "instances").agg(F.count_distinct("instance").alias("words"))
                     .where(known >= LEAST_SCORE * (F.col("instances") + F.col("words"))).select("pattern"))
    return words.join(open_to_words, "pattern", "left_semi").select("doc_id", "text_hash", "kind", "start", "end")


def personal_spans(documents: DataFrame) -> DataFrame:
    """All spans of every document (doc_id, text_hash, base, spans), as arrays of kind, start and end."""
    key = secrets.token_bytes(32)
    scan = F.pandas_udf(_scan(key), f"base {SPANS}, mentions {MENTIONS}")
    scanned = saved(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), scan("text").alias("found"))
                    .select("doc_id", "text_hash", "found.*"), "identifier-mentions")
    each = scanned.select("doc_id", "text_hash", F.explode("mentions").alias("m")).select("doc_id", "text_hash", "m.*")
    best = saved(score_patterns(each).where(F.col("score") >= LEAST_SCORE).groupBy("pattern")
                 .agg(F.max(F.struct("score", "kind", "instances")).alias("best")).select("pattern", "best.*"),
                 "identifier-trusted")
    place = ["doc_id", "text_hash", "kind", "start", "end"]
    new = (each.where("seed is null").join(best, "pattern").select(place)
           .union(each.where("seed = 'secret'").withColumn("kind", F.col("seed")).select(place))
           .union(_trusted_words(documents, best, key).select(place)))
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    new = (new
           .groupBy("doc_id", "text_hash")
           .agg(F.collect_set(F.struct(kind.alias("kind"), "start", "end")).alias("new"))
           .withColumnsRenamed({"doc_id": "new_id", "text_hash": "new_hash"}))
    same = (F.col("text_hash") == F.col("new_hash")) & F.col("doc_id").eqNullSafe(F.col("new_id"))
    spans = F.concat("base", F.coalesce("new", F.array().cast(SPANS)))
    return scanned.join(new, same, "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document.

    One row per document: doc_id, n_email, n_ip, n_card and n_phone (found by
    their form), base_sha256 (of their list) and spans, which also has what
    contexts gave away.  A span is ``kind:start:end`` in characters, end
    exclusive, in the order of KINDS and then by start.  A NULL text has none.
    """
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return personal_spans(documents).select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                                            _listed(F.col("spans")).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, such as ``<email>``."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            if text is not None and found is not None:
                parts, done = [], 0
                for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found):
                    if start >= done:
                        parts += [text[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                text = "".join(parts) + text[done:]
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = (personal_spans(documents).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select(F.col("doc_id").alias("span_id"), F.col("text_hash").alias("span_hash"), "spans"))
    # Held as one value, the row's own columns can have any name.
    rows = documents.select(F.struct("*").alias("row"))
    same = (F.xxhash64("row.text") == F.col("span_hash")) & F.col("row.doc_id").eqNullSafe(F.col("span_id"))
    return (rows.join(spans, same, "left").select(F.col("row").withField("text", mask("row.text", "spans")).alias("row"))
            .select("row.*"))


def find_personal_data_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return find_personal_data(read_corpus(spark, folder))
