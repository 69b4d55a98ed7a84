from collections import Counter
from fractions import Fraction

import pytest

from tablewright.operators.sampling import sample_rows, sample_share
from tests.support.compare import collect_values


@pytest.mark.parametrize("n", [10, 3000])
def test_sample_depends_on_seed_and_not_on_partitioning(spark, n):
    df = spark.range(10_000)
    sampled_ids = collect_values(sample_rows(df, n, "id", seed=1), "id")
    assert len(sampled_ids) == len(set(sampled_ids)) == n
    assert set(
        collect_values(sample_rows(df.repartition(7), n, "id", seed=1), "id")
    ) == set(sampled_ids)
    assert set(collect_values(sample_rows(df, n, "id", seed=2), "id")) != set(
        sampled_ids
    )


def test_multi_pass_sample_matches_single_pass(spark, monkeypatch):
    df = spark.range(50_000)
    single_pass_ids = set(collect_values(sample_rows(df, 33_333, "id"), "id"))
    assert set(collect_values(sample_rows(df, 100, "id"), "id")) < single_pass_ids
    monkeypatch.setattr("tablewright.operators.sampling._BITS_PER_PASS", 2)
    assert set(collect_values(sample_rows(df, 33_333, "id"), "id")) == single_pass_ids


def test_gaps_between_sampled_rows_follow_geometric_distribution(spark):
    sampled_ids = sorted(
        collect_values(sample_share(spark.range(100_009), Fraction(1, 10), "id"), "id")
    )
    assert len(sampled_ids) == 10_000
    gap_counts = Counter(
        next_id - prev_id for prev_id, next_id in zip(sampled_ids, sampled_ids[1:])
    )
    for gap in (1, 2, 5, 10):
        assert gap_counts[gap] == pytest.approx(
            10_000 * 0.1 * 0.9 ** (gap - 1), rel=0.2
        )


@pytest.mark.parametrize(("n", "expected"), [(0, 0), (20, 12), (5000, 12)])
def test_sample_size_is_capped_at_row_count(spark, n, expected):
    assert sample_rows(spark.range(12), n, "id").count() == expected


def test_invalid_sample_sizes_raise(spark):
    with pytest.raises(ValueError, match="-1"):
        sample_rows(spark.range(1), -1, "id")
    with pytest.raises(ValueError, match="share"):
        sample_share(spark.range(1), 1.5, "id")


@pytest.mark.parametrize(
    ("n", "n_keys"), [(1000, 70), (1001, 70), (1001, 100), (4500, 3)]
)
def test_sample_size_is_exact_with_duplicate_keys(spark, n, n_keys):
    df = spark.range(10_000).selectExpr("id", f"id % {n_keys} AS key")
    sampled_ids = collect_values(sample_rows(df, n, "key"), "id")
    assert len(sampled_ids) == len(set(sampled_ids)) == n
