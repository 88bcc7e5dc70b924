"""Tests that the Bloom filter has no false negatives and respects the broadcast threshold."""

import pytest

from halfstar.operators.bloom import BYTES_PER_BLOCK, BloomFilter, bloom_inner_join
from halfstar.storage.sized import compute_stats
from tests.compare import assert_same_rows


def pairs(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "nullif(id, 3) AS a", "string(id % 7) AS b"
    )


@pytest.mark.parametrize(
    ("n_blocks", "low", "high"), [(391, 0, 2), (195, 48, 53), (0, 100, 100)]
)
def test_size_limited_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, configure, n_blocks, low, high
):
    configure("spark.sql.autoBroadcastJoinThreshold", str(n_blocks * BYTES_PER_BLOCK))
    present_df = pairs(spark, 0, 20_000)
    absent_df = pairs(spark, 20_000, 70_000)
    bloom = BloomFilter.of(present_df, 20_000)
    assert bloom.blocks.count() == n_blocks
    assert bloom.ruled_out(
        present_df.selectExpr("int(a) AS x", "b"), "x", "b"
    ).isEmpty()
    n_false_positives = bloom.possible(absent_df, "a", "b").count()
    assert low <= 100 * n_false_positives / 50_000 <= high
    assert n_false_positives + bloom.ruled_out(absent_df, "a", "b").count() == 50_000


def test_empty_filter_rejects_all_keys(spark):
    assert (
        BloomFilter.of(pairs(spark, 0, 0), 0)
        .possible(pairs(spark, 0, 99), "a", "b")
        .isEmpty()
    )


@pytest.mark.parametrize("limit", ["10m", "5k", "-1"])
def test_bloom_join_matches_inner_join_at_any_broadcast_threshold(
    spark, configure, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_df = pairs(spark, 0, 2000).selectExpr("*", "-a AS value")
    joined_df = bloom_inner_join(
        pairs(spark, -30_000, 1000), ("a", "b"), compute_stats(lookup_df)
    )
    assert_same_rows(joined_df, [(a, str(a % 7), -a) for a in range(1000) if a != 3])
