"""Test that the Bloom filter has no false negatives and puts each row in exactly one of its two outputs."""

import pytest

from rosterlake.operators import screen
from tests.builders import values


@pytest.mark.parametrize(("words", "most_passed"), [(4, 1500), (2**19, 100)])
def test_bloom_filter_has_no_false_negatives_and_loses_no_rows(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(screen, "_WORDS", words)
    df = spark.range(2000).selectExpr("id", "string(nullif(id % 1000, 0)) AS key")
    matching_df = df.filter("id % 1000 < 50")
    bloom_filter = screen.KeyBloomFilter(matching_df.select("key"))
    passed = values(bloom_filter.passed(df, "key"))
    rejected = values(bloom_filter.stopped(df, "key"))
    assert set(values(matching_df)) <= set(passed) and len(passed) <= most_passed
    assert sorted(passed + rejected) == values(df)


def test_empty_bloom_filter_rejects_all_rows(spark):
    df = spark.range(10)
    bloom_filter = screen.KeyBloomFilter(df.limit(0))
    assert (
        bloom_filter.passed(df, "id").count(),
        bloom_filter.stopped(df, "id").count(),
    ) == (0, 10)
