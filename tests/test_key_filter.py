"""Test that the Bloom filter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql import functions as F

from ownergraph.operators.key_filter import KeyBloomFilter


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_split_has_no_false_negatives_and_few_false_positives(spark, count):
    total = 60_000
    df = spark.range(total).select(
        "id", F.xxhash64("id").alias("hash"), F.lit(1).alias("_words")
    )
    bloom_filter = KeyBloomFilter(spark.range(count).select(F.xxhash64("id")), count)

    parts = bloom_filter.split(df, "hash")

    candidate_ids, unmatched_ids = (part.toArrow()["id"].to_pylist() for part in parts)
    assert [part.columns for part in parts] == [df.columns] * 2
    assert sorted(candidate_ids + unmatched_ids) == list(range(total))
    assert min(unmatched_ids) >= count and len(unmatched_ids) > 0.97 * (total - count)


def test_filter_size_is_bounded():
    assert KeyBloomFilter.fits(60_000_000) and not KeyBloomFilter.fits(70_000_000)
