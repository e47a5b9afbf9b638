"""Small corpora that the tests build; all texts are made up."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
CLASHING = ["size", "chunk", "range", "order", "content", "run", "path", "leaf", "cell", "shard", "bucket", "data",
            "copies", "target", "words", "lines", "kept", "base", "spans", "guest", "host", "place", "one",
            "copy", "text_hash", "kept_id", "mixed_id", "row", "id"]


def sentence(rng: random.Random, words: int) -> str:
    syllables = ["ka", "lo", "mi", "tu", "re", "sa", "no", "vi", "pe", "du"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, copies, near copies and a repeated row."""
    rng = random.Random(5)
    text = sentence(rng, 120)
    near = text.split()
    near[60] = "changed"
    rows = [(1, text), (2, text), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "), (7, "é"), (None, text),
            (None, None), (8, "word " * 30_000), (9, "a" * 60_000), (10, sentence(rng, 300)), (10, sentence(rng, 9)),
            (11, "x 1.2.3.4 y@z.org"), (11, "x 1.2.3.4 y@z.org"), (12, "12345 67 !!! \U0001F600"), (13, "a\x1c b\x0b c")]
    return [(i, t, "en" if n % 3 else None, f"s{n % 2}" if n % 5 else None, len(t or "")) for n, (i, t) in enumerate(rows)]


def corpus(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({name: F.lit("own") for name in CLASHING})
