"""Licences found by diagonals against looking at every place."""

import random
import re

from corpus_rows import corpus, odd_rows, sentence

from customsflow.llm import license_scan
from customsflow.llm.license_texts import TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def base(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_are_found_at_every_place(spark):
    rng = random.Random(7)
    pieces = ["under the MIT License.", "Under the, mit", "license", "the Apache License, Version 2.0", "apache license version 3",
              "CC BY-NC 4.0", "cc by", "nc", "cc by nc cc by nc", "É", "\n", *sentence(rng, 5).split()]
    rows = odd_rows() + [(100 + i, " ".join(rng.choices(pieces, k=rng.randint(1, 25))), None, None, 0) for i in range(200)]
    found = license_scan.scan_licenses(corpus(spark, rows)).collect()
    assert sorted((str(r[0]), *map(str, r[1:6])) for r in found) == sorted(
        (str(i), *map(str, base(text))) for i, text, *_ in rows)
    for r in found:
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
        assert r["score"] == 1 if r["n_base"] else r["score"] <= 1


def test_changed_licence_texts_are_found_and_prose_is_not(spark):
    rng = random.Random(9)
    rows, labels = [], {}
    for i, (label, text) in enumerate(TEXTS):
        words = text.split()
        for at in sorted(rng.sample(range(len(words)), len(words) // 40), reverse=True):
            # A word is put in, left out or replaced here and there.
            words[at:at + 1] = rng.choice([[words[at], "really"], [], ["thing"]])
        rows.append((i, f"{sentence(rng, 50)} {' '.join(words)} {sentence(rng, 50)}", None, None, 0))
        labels[i] = label
    shuffled = " ".join(rng.sample(TEXTS[0][1].split(), len(TEXTS[0][1].split())))
    half = " ".join(TEXTS[0][1].split()[:60])
    rows += [(50, shuffled, None, None, 0), (51, half, None, None, 0), (52, "The software is provided to any person.", None, None, 0)]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(corpus(spark, rows)).collect()}
    for i, label in labels.items():
        assert label in found[i]["labels"].split(",")
        assert 0.8 <= found[i]["score"] <= 1
    assert [found[i]["labels"] for i in (50, 51, 52)] == ["", "", ""]


def test_spans_say_where_a_licence_stands(spark):
    text = TEXTS[1][1]
    rows = [(1, f"one two three {text} four", None, None, 0)]
    _, diagonals = license_scan.license_places(corpus(spark, rows), TEXTS)
    spans = {tuple(r)[2:] for r in license_scan.verified_spans(diagonals, TEXTS).collect()}
    assert spans == {("apache-2", 3, 2 + len(WORD.findall(text.lower())), 1.0)}


def test_scan_of_an_empty_table(spark):
    assert license_scan.scan_licenses(corpus(spark, odd_rows()).where("false")).collect() == []
