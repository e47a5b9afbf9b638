"""Operators that learn or choose: held-out accuracy, round trips and limits."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from corpus_rows import corpus, odd_rows
from pyspark.sql import functions as F

from customsflow.llm import host_trust, language_profiles, source_mix, vector_packing


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_profiles.predict_languages(documents).join(documents.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
    assert found.where("score < 0 or score > 1").isEmpty()


def test_language_stage_keeps_every_text_with_a_letter(spark):
    import corpus_pipeline
    texts = ["the cat and the dog", "el perro y el gato", "the dog", "el gato", "12 !?", "", None]
    given = ["en", "es", None, None, "en", None, "es"]
    for langs, wanted in [(given, ["en", "es", "en", "es"]), ([None] * 7, [None] * 4)]:
        rows = [(i, t, lang, None, 0) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
        kept = corpus_pipeline.identify_language(spark, corpus(spark, rows), "").orderBy("doc_id").collect()
        assert [(r["text"], r["lang"]) for r in kept] == list(zip(texts, wanted))


def test_vectors_of_texts_dont_depend_on_their_neighbours():
    texts = ["Hello world", "", "größer 12 ñ", "漢字かな交じり文", "hello  WORLD!"]
    together, letters = language_profiles.text_vectors(texts)
    assert letters.tolist() == [True, False, True, True, True]
    for i, text in enumerate(texts):
        assert np.allclose(together[i], language_profiles.text_vectors([text])[0][0])
    assert np.allclose(together[0], together[4])


def test_both_tokenizers_agree():
    folder = os.environ["TOKENIZER_DIR"]
    exact = vector_packing._encoder(folder)[1]
    for text in ["", " a  b\n\n c ", "it's ÑANDÚ 漢字 \U0001F600 1234567", "x<|endoftext|>y", "   tab\t\t", "'ll 'LL ''s"]:
        ids = vector_packing.token_ids(text, folder)
        assert ids.tolist() == [*exact.encode(text, add_special_tokens=False).ids, 0]


def test_pieces_rebuild_the_documents(spark, sf001):
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in vector_packing.pack_documents(documents).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        ids, at = vector_packing.token_ids(text, folder), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0  # full, or a smaller power of two


def test_examples_keep_all_limits():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 400, 2000)
    loss = (sizes * rng.random(2000)).astype(int)
    limits = vector_packing.Limits(1024, 6, 500)
    packer, held = vector_packing.Packer(limits), defaultdict(list)
    placed = [*packer.add([(i, int(n), int(m)) for i, (n, m) in enumerate(zip(sizes, loss, strict=True))]), *packer.finish()]
    for p in placed:
        held[p.sequence].append(p.example)
    assert sorted(p.example for p in placed) == list(range(2000))
    assert all(sizes[x].sum() <= 1024 and len(x) <= 6 and loss[x].sum() <= 500 for x in held.values())
    # Examples in their own order, a new sequence whenever one doesn't fit, take a good deal more.
    in_order, room = 1, np.array(limits)
    for need in zip(sizes, [1] * 2000, loss, strict=True):
        if (need > room).any():
            in_order, room = in_order + 1, np.array(limits)
        room = room - need
    assert len(held) < 0.9 * in_order


def test_packing_examples_in_spark(spark):
    examples = spark.createDataFrame([(i, 100, 50) for i in range(40)] + [(90, None, 1), (91, 0, 0)],
                                     "example_id long, tokens long, loss_tokens long").coalesce(1)
    found = vector_packing.pack_examples(examples).groupBy("sequence_id").count().collect()
    assert sorted(r["count"] for r in found) == [10, 10, 10, 10]


def test_the_longest_rule_wins(spark):
    urls = ["http://www.Example.com/en/x?y", "http://example.com/en/x", "http://blog.example.com/en/", "http://a.com/",
            "http://a.com", "http://b.net/es/", "http://b.net/de/", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = [(r["rule"], r["verdict"]) for r in host_trust.judge_urls(pages).orderBy("page_id").collect()]
    assert found == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("example.com/en/", "block"),
                     ("com/", "allow"), (None, "allow"), ("net/es/", "block"), (None, "block"), ("com/", "allow")]


def test_distrust_goes_against_links_and_trust_along_them(spark):
    link = "<a href='http://{}/'>".format
    pages = [(1, "http://good.com/", link("praised.org")), (2, "http://bad.net/es/", link("victim.org")),
             (3, "http://accomplice.org/", link("bad.net")), (4, "http://praised.org/", None), (5, "http://victim.org/", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["host"]: r["verdict"] for r in host_trust.judge_urls(df).collect()}
    assert found == {"good.com": "allow", "bad.net": "block", "accomplice.org": "block", "praised.org": "allow",
                     "victim.org": "allow"}


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(12)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h0", "trust", 1.0)], "host string, kind string, score double")
    found = {r["host"]: r["trust"] for r in host_trust.spread_trust(links, seeds).collect()}
    assert found.keys() == {f"h{i}" for i in range(13)}
    assert all(abs(found[f"h{i}"] - 0.15 * 0.85 ** i) < 1e-9 for i in range(13))


def test_trust_settles_in_a_circle(spark):
    links = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "source string, target string, links long")
    seeds = spark.createDataFrame([("a", "trust", 1.0)], "host string, kind string, score double")
    found = {r["host"]: r["trust"] for r in host_trust.spread_trust(links, seeds).collect()}
    assert abs(found["a"] - 0.15 / (1 - 0.85 ** 2)) < 1e-5 and abs(found["b"] - 0.85 * found["a"]) < 1e-5


def test_trust_and_distrust_on_a_random_graph(spark):
    """Scores of many seeds and weighted links equal those of a matrix iteration."""
    rng = np.random.default_rng(4)
    size = 60
    weight = np.where(rng.random((size, size)) < 0.06, rng.integers(1, 9, (size, size)), 0) * (1 - np.eye(size, dtype=int))
    seed = {kind: rng.random(size) * (rng.random(size) < 0.3) for kind in ("trust", "distrust")}
    links = spark.createDataFrame([(f"h{a}", f"h{b}", int(weight[a, b])) for a, b in zip(*np.nonzero(weight))],
                                  "source string, target string, links long")
    seeds = spark.createDataFrame([(f"h{i}", kind, float(x)) for kind in seed for i, x in enumerate(seed[kind]) if x],
                                  "host string, kind string, score double")
    found = {r["host"]: r for r in host_trust.spread_trust(links, seeds).collect()}
    for kind, ways in (("trust", weight), ("distrust", weight.T)):
        share = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        scores = np.zeros(size)
        for _ in range(300):
            scores = 0.15 * seed[kind] + 0.85 * scores @ share
        got = [found[f"h{i}"][kind] if f"h{i}" in found else 0 for i in range(size)]
        assert np.allclose(got, scores, atol=1e-4)


def test_copies_of_a_source_follow_its_rate_at_every_place(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " w" * int(rng.integers(0, 40)), None, [None, "a", "b", "c"][int(rng.choice(4, p=[.1, .6, .2, .1]))], 0)
            for i in range(600)]
    found = defaultdict(list)
    for r in source_mix.mix_sources(corpus(spark, rows)).collect():
        found[r["source"]].append(r)
    assert len(found) == 4
    for members in found.values():
        members.sort(key=lambda r: (r["size"], r["doc_id"]))
        drawn = np.cumsum([r["copies"] for r in members])
        rate = members[0]["target"] / members[0]["source_size"]
        assert np.abs(drawn - rate * np.arange(1, len(members) + 1)).max() < 1
        assert max(r["copies"] for r in members) <= 3


def test_long_texts_are_taken_by_themselves(monkeypatch):
    texts = pd.Series(["ab cd", None, "long text " * 9, "x", "", "yz", "another long one " * 5])
    monkeypatch.setattr(language_profiles, "CHARACTERS_AT_ONCE", 20)
    pieces = list(language_profiles._slices(texts))
    assert [(at.start, at.stop) for at, _, _ in pieces] == [(0, 2), (2, 3), (3, 6), (6, 7)]
    whole = language_profiles.text_vectors(["" if t is None else t for t in texts])[0]
    assert np.array_equal(np.concatenate([vectors for _, vectors, _ in pieces]), whole)


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    import corpus_pipeline
    corpus(spark, odd_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
        assert docs.where("text_hash <> 'own' or copy <> 'own' or copies <> 'own'").isEmpty(), name
        if name == "near_duplicates":
            texts = [r["text"] for r in docs.collect()]
            assert len(texts) == len(set(texts)) and "é" in texts
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
