"""Tests that the duplicate-key filter and the Bloom filter never drop matching rows."""

from pyspark.sql.functions import col, when, xxhash64

from tests.samples import values
from tickloom.llm import joins


def test_finds_duplicate_keys_regardless_of_sample(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") == 1, 2).otherwise(col("id"))
    df = spark.range(0, 900, numPartitions=6).withColumn("key", key)
    expected = sorted([1, 2, *range(0, 900, 3)])
    for sample_df in (df.limit(0), df.filter("id < 30"), df):
        assert (
            values(joins.filter_duplicate_keys(df, sample_df, "key"), "id") == expected
        )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000).withColumn("key", xxhash64("id"))
    keys_df = df.filter("id < 500")
    assert values(joins.apply_bloom_filter(df, keys_df, "key"), "id")[:500] == list(
        range(500)
    )
    assert joins.apply_bloom_filter(df, keys_df, "key").count() < 510
    monkeypatch.setattr(joins, "FILTER_WORDS", 4)
    assert values(joins.apply_bloom_filter(df, keys_df, "key"), "id")[:500] == list(
        range(500)
    )
