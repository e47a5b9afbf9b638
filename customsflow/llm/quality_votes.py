"""Quality rules combined by weak supervision.

Each rule looks at one trait of a text and votes good, bad, or abstains.
Nobody labels documents: expectation-maximisation over all votes estimates how
often each rule votes which way on good and on bad texts, and a document is
kept by its posterior probability of being good.  One odd trait therefore
doesn't remove a text that is sound otherwise.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from customsflow.llm.storage import read_corpus, saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
GOOD, BAD, ABSTAIN = 1, 0, -1
ITERATIONS = 50


def text_traits(documents: DataFrame) -> DataFrame:
    """Counts that the rules look at, for each document (a NULL text has no words)."""
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    split = own.withColumns({"words": F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)), "lines": lines})
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - WINDOW + 1)).otherwise(
        F.array().cast("array<int>"))
    traits = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
        F.regexp_count("text", F.lit(r"\p{L}+")).alias("n_letter_runs"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]{2,}|(?<= )[^\p{L}\p{N}\x20\x09-\x0D](?= )"))
        .alias("n_marks"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("windows"))
    # Only a text with equal windows needs the search for where they are.
    by_hash = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                     F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    traits = traits.withColumn("by_hash", by_hash).drop("windows")

    def twice(window: Column, i: Column) -> Column:
        return (F.get("by_hash", i - 1)["hash"].eqNullSafe(window["hash"])
                | F.get("by_hash", i + 1)["hash"].eqNullSafe(window["hash"]))

    repeated = F.sort_array(F.transform(F.filter("by_hash", twice), lambda window: window["at"]))
    traits = traits.withColumn("repeated", repeated).drop("by_hash")
    # Each repeated window adds its words up to where the next one starts.
    own_words = F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.get("repeated", i + 1) - at))
    n_repeat = F.coalesce(F.aggregate(own_words, F.lit(0), lambda total, n: total + n), F.lit(0))
    return traits.withColumn("n_repeat_words", n_repeat.cast("long")).drop("repeated")


def rule_votes() -> dict[str, Column]:
    """The rules over the traits: 1 good, 0 bad, -1 abstains."""
    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    length, runs = F.col("word_chars") / words, F.col("n_letter_runs") / words
    upper, repeats = F.col("n_upper") / F.greatest("word_chars", F.lit(1)), F.col("n_repeat_words") / words
    return {
        "symbols": vote(F.col("n_symbols") / words < 0.05, F.col("n_symbols") / words > 0.2),
        "marks": vote(F.col("n_marks") / words < 0.05, F.col("n_marks") / words > 0.2),
        "letters": vote((runs > 0.8) & (runs < 1.5), (runs < 0.6) | (runs > 3)),
        "word_length": vote((length >= 3) & (length <= 7.5), (length < 2.5) | (length > 12)),
        "upper_case": vote(upper < 0.1, upper > 0.3),
        "equal_lines": vote((F.col("n_dup_lines") == 0) & (lines >= 3), F.col("n_dup_lines") / lines > 0.3),
        "repeated_words": vote((repeats < 0.02) & (words >= 50), repeats > 0.15),
        "vocabulary": vote(F.col("n_distinct") / F.sqrt(words) > 3, (F.col("n_distinct") / words < 0.2) & (words < 500)),
    }


def fit_votes(counts: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their document counts.

    Returns the log odds of a good document before any vote, and for each rule
    what each of its votes adds.  The first guess is the majority of the votes;
    each count starts at one, so no vote is ever taken as proof, and no rule is
    taken to be worse than chance.
    """
    rules = range(len(next(iter(counts), ())))
    good = {v: 1 / (1 + math.exp(-sum(1 if x == GOOD else -1 if x == BAD else 0 for x in v))) for v in counts}
    prior, weights = 0.0, [{GOOD: 0.0, BAD: 0.0, ABSTAIN: 0.0} for _ in rules]
    for _ in range(ITERATIONS):
        yes = sum(n * good[v] for v, n in counts.items())
        no = sum(n * (1 - good[v]) for v, n in counts.items())
        prior = math.log((yes + 1) / (no + 1))
        for r in rules:
            for vote in (GOOD, BAD, ABSTAIN):
                hit = sum(n * good[v] for v, n in counts.items() if v[r] == vote)
                miss = sum(n * (1 - good[v]) for v, n in counts.items() if v[r] == vote)
                weights[r][vote] = math.log((hit + 1) / (yes + 3)) - math.log((miss + 1) / (no + 3))
            weights[r][GOOD], weights[r][BAD] = max(0.0, weights[r][GOOD]), min(0.0, weights[r][BAD])
        for v in counts:
            odds = prior + sum(weights[r][v[r]] for r in rules)
            good[v] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return prior, weights


def judge_quality(documents: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Traits, votes and verdict of every document.

    One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than 20 words, or over 30 % of them in
    repeated windows), kept, p_good (the posterior probability) and the votes.
    Documents that fail the base rules teach nothing.  Estimation sees one row
    per pattern of votes, at most 3 to the power of the number of rules, however
    many documents there are.  A NULL text has no words and fails like an empty
    one; repeated rows are judged, and count in the estimates, each by itself.
    """
    votes = rule_votes()
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = saved(text_traits(documents).withColumns({"base_failed": failed, **votes}), "quality-votes")
    patterns = judged.where(~F.col("base_failed")).groupBy(*votes).count().collect()
    prior, weights = fit_votes({tuple(row[r] for r in votes): row["count"] for row in patterns})
    adds = [F.when(F.col(rule) == GOOD, w[GOOD]).when(F.col(rule) == BAD, w[BAD]).otherwise(w[ABSTAIN])
            for rule, w in zip(votes, weights, strict=False)]
    odds = reduce(add, adds, F.lit(prior))
    return (judged.withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("p_good") >= least_probability)).alias("kept"), "p_good", *votes))


def judge_quality_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return judge_quality(read_corpus(spark, folder))
