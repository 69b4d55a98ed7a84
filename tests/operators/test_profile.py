import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import profile, quantiles
from tablewright.sources.literal import from_rows
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(params=["windows", "ranges"])
def either_method(request, monkeypatch):
    """Run a test with window-based quantiles, then with the range-based fallback for large inputs."""
    if request.param == "ranges":
        monkeypatch.setattr(quantiles, "MAX_WINDOW_VALUES", -1)


@pytest.fixture(scope="module")
def matrix(spark):
    return from_rows(
        spark,
        [[1, 2, 3], [4, 5, 6], [7, 8, 9]],
        ["A", "B", "C"],
        labels=["x", "y", "z"],
    )


def test_profiles_exclude_position_and_label_columns(matrix):
    assert collect_rows(profile.shape(matrix)) == [(3, 3)]
    assert collect_rows(profile.info(matrix)) == [
        (i, name, "bigint", 3, 3, 3) for i, name in enumerate("ABC")
    ]
    assert sorted(collect_rows(profile.describe(matrix))) == [
        ("A", 3, 4, 3, 1, 2.5, 4, 5.5, 7),
        ("B", 3, 5, 3, 2, 3.5, 5, 6.5, 8),
        ("C", 3, 6, 3, 3, 4.5, 6, 7.5, 9),
    ]


def test_counts_exclude_nan_and_include_empty_strings(table):
    df = table(
        real=[0.0, -0.0, math.inf, math.nan, None], text=["", "", "NaN", " ", None]
    )
    assert collect_rows(profile.count_non_null(df)) == [("real", 3), ("text", 4)]
    assert collect_rows(profile.distinct_counts(df)) == [("real", 3, 2), ("text", 4, 3)]


def test_frequent_values_threshold_is_inclusive(table):
    df = table(x=[1.0] * 5 + [2.0] * 2 + [3.0] + [math.nan, None] * 4)
    assert_same_rows(profile.frequent_values(df, "x", one_in=4), [(1.0, 5), (2.0, 2)])


def test_describe_handles_small_samples(table, either_method):
    df = table(
        three=[10.0, 20.0, 40.0, None],
        one=[5.0, math.nan, math.inf, None],
        none=[math.nan, -math.inf, None, None],
        constant=[0.1, 0.1, 0.1, None],
    )
    assert sorted(collect_rows(profile.describe(df))) == [
        ("constant", 3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("none", 0, *[None] * 7),
        ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        (
            "three",
            3,
            pytest.approx(70 / 3),
            pytest.approx(math.sqrt(700 / 3)),
            10,
            15,
            20,
            30,
            40,
        ),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_grouped_describe_matches_pandas(table, either_method, seed):
    rng = random.Random(seed)
    data = {
        "Group Name": rng.choices(
            ["hot"] * 200 + [None, ""] * 30 + list(map(str, range(150))), k=3000
        ),
        "spread": [
            rng.choice([None, rng.gauss(1e6, 5), rng.gauss(1e6, 5)])
            for _ in range(3000)
        ],
        "tied": [rng.choice([7, 7, rng.randint(-50, 50)]) for _ in range(3000)],
    }
    expected = []
    for group, group_pdf in pd.DataFrame(data).groupby("Group Name", dropna=False):
        for name in ("spread", "tied"):
            n, *stats = group_pdf[name].describe()
            expected.append(
                [None if pd.isna(v) else v for v in (group, name, int(n), *stats)]
            )
    assert_same_rows(profile.describe(table(data), by=["Group Name"]), expected)


def test_describe_handles_cardinality_above_window_limit(spark):
    n = quantiles.MAX_WINDOW_VALUES + 2
    max_value = n - 1.0
    expected = (
        "id",
        n,
        max_value / 2,
        math.sqrt(n * (n + 1) / 12),
        0.0,
        max_value / 4,
        max_value / 2,
        max_value * 0.75,
        max_value,
    )
    assert_same_rows(profile.describe(spark.range(n)), [expected])


def test_cut_points_are_actual_column_values(spark, either_method):
    squares_df = spark.range(1000).select((F.col("id") ** 2).alias("x"))
    assert quantiles.cut_points(squares_df, "x", 3) == [333**2, 666**2]
    assert quantiles.cut_points(squares_df.where("x < 0"), "x", 3) == []


def test_describe_raises_without_numeric_columns(table):
    with pytest.raises(ValueError, match="numeric"):
        profile.describe(table(x=["a"]))
