"""Every operator gives each row of an odd table a result, and takes an empty table."""

import pytest
from corpus_rows import corpus, odd_rows

from customsflow.llm import (chosen_path_join, host_trust, language_profiles, personal_data, phrase_fingerprints,
                             quality_votes, repeated_passages, shard_balance, source_mix, vector_packing)

OPERATORS = [
    repeated_passages.remove_repeats, phrase_fingerprints.compare_edited, chosen_path_join.near_duplicates,
    quality_votes.judge_quality, source_mix.mix_sources, shard_balance.balance_shards,
    language_profiles.predict_languages, personal_data.find_personal_data, personal_data.mask_personal_data,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_each_row_gets_one_result(spark, operator):
    rows = odd_rows()
    found = operator(corpus(spark, rows)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    assert operator(corpus(spark, rows).where("false")).collect() == []


def test_packing_takes_odd_rows(spark):
    rows = odd_rows()
    found = vector_packing.pack_documents(corpus(spark, rows)).collect()
    assert {r["doc_id"] for r in found} == {r[0] for r in rows}
    assert sum(1 for r in found if r["start"] == 0) == len(rows)
    assert vector_packing.pack_documents(corpus(spark, rows).where("false")).collect() == []


def test_url_verdicts_take_odd_rows(spark):
    rows = [(1, None, None), (2, "", "<a href=>"), (3, "no scheme", None), (None, "http://a.org/x", None),
            (4, "HTTP://A.Com", "<a href='//b.org/'>"), (4, "HTTP://A.Com", "<a href='//b.org/'>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "*", "'own' as host", "'own' as path", "'own' as rule", "'own' as source", "'own' as kind")
    found = host_trust.judge_urls(pages).collect()
    assert sorted((str(r["page_id"]), r["host"], r["path"], r["verdict"]) for r in found) == [
        ("1", "", "", "allow"), ("2", "", "", "allow"), ("3", "", "", "allow"), ("4", "a.com", "", "allow"),
        ("4", "a.com", "", "allow"), ("None", "a.org", "/x", "allow")]
    assert host_trust.judge_urls(pages.where("false")).collect() == []
