import pytest
from pyspark.sql import functions as F

from tablewright.operators import ranges
from tests.support.compare import collect_values

N_ROWS, BUDGET = 8_000, 200_000


@pytest.fixture
def names(spark, monkeypatch):
    """Return rows where half share one long name, which a naive sample would collect 200 times."""
    monkeypatch.setattr(ranges, "MAX_SAMPLED_BYTES", BUDGET)
    name_col = F.when(F.col("id") % 2 == 0, "a" * 2_400).otherwise("b")
    return spark.range(N_ROWS, numPartitions=4).select(name_col.alias("name"), "id")


def test_sampling_long_keys_respects_byte_limit(names):
    assert (
        0
        < sum(collect_values(ranges.sample_keys(names, 400, N_ROWS), F.length("name")))
        < BUDGET
    )


def test_long_skewed_key_is_split_evenly(names):
    assigned_df = ranges.KeyRanges.sample(names, ["name", "id"]).assign(names)
    sizes = collect_values(assigned_df.groupBy(ranges.RANGE).count(), "count")
    assert len(sizes) == 4 and max(sizes) < 1.5 * N_ROWS / 4
