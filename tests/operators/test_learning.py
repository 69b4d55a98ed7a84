import math
import random

from tablewright.operators.learning import fit_classes, fit_line
from tablewright.operators.outliers import trim_outliers
from tests.support.compare import assert_same_rows, collect_values
from tests.support.expected import trimmed_outliers


def make_points_df(table, points):
    xs, ys = zip(*points)
    return table(id=range(len(points)), x=xs, y=ys)


def test_regression_holdout_rmse_is_near_noise_level(table):
    rng = random.Random(3)
    heights = [rng.uniform(150, 200) for _ in range(2000)]
    df = make_points_df(
        table, [(height, 0.9 * height - 85 + rng.gauss(0, 4)) for height in heights]
    )
    model = fit_line(df.where("id < 1000"), "x", "y")
    errors = collect_values(df.where("id >= 1000"), model.predict("x") - df.y)
    assert math.sqrt(sum(error**2 for error in errors) / len(errors)) < 4.2


def test_regression_predicts_mean_for_constant_x_and_null_without_valid_rows(table):
    df = make_points_df(
        table, [(170.1, 60.0), (170.1, 70.0), (170.1, 80.0), (190.0, math.nan)]
    )
    assert collect_values(df, fit_line(df, "x", "y").predict("x")) == [70.0] * 4
    assert (
        collect_values(df, fit_line(df.where("id > 2"), "x", "y").predict("x"))
        == [None] * 4
    )


def test_finds_well_separated_clusters_of_unequal_size(table):
    rng = random.Random(4)
    sizes_by_centroid = {(0, 0): 600, (30, 10): 300, (60, 60): 100}
    points = [
        (rng.gauss(x, 2), rng.gauss(y, 2))
        for (x, y), n in sizes_by_centroid.items()
        for _ in range(n)
    ]
    model = fit_classes(make_points_df(table, points), ["x", "y"], 3, "id")
    assert all(
        math.dist(actual, expected) < 1
        for actual, expected in zip(model.centres, sizes_by_centroid, strict=True)
    )


def test_no_cluster_is_empty_when_one_point_dominates(table):
    df = make_points_df(
        table, [(1.0, 1.0)] * 50 + [(2.0, 2.0), (9.0, 9.0), (math.nan, 1.0)]
    )
    assert fit_classes(df, ["x", "y"], 3, "id", tolerance=0).centres == [
        (1, 1),
        (2, 2),
        (9, 9),
    ]


def test_cluster_count_is_capped_at_distinct_point_count(table):
    df = make_points_df(table, [(1.0, 2.0), (2.0, 1.0)] * 3)
    assert fit_classes(df, ["x", "y"], 3, "id").centres == [(1, 2), (2, 1)]


def test_trim_outliers_matches_exact_arithmetic_on_edge_cases(table):
    rng = random.Random(5)
    columns = {
        "far_from_zero": [1e12 + rng.gauss(0, 1) for _ in range(59)] + [1e12 + 50],
        "one_giant": [rng.gauss(0, 1) for _ in range(58)] + [20.0, 1e100],
        "long_tail": [0.0, 1.0] * 25 + [10.0**power for power in range(1, 11)],
        "constant": [0.1] * 59 + [5.0],
        "barely_filled": [None, math.nan, math.inf] * 19 + [None, None, 3.0],
    }
    expected = [
        (key, name, value, round_no)
        for name, values in columns.items()
        for key, value, round_no in trimmed_outliers(dict(enumerate(values)))
    ]
    assert max(row[-1] for row in expected) == 10
    assert_same_rows(
        trim_outliers(table(columns, id=range(60)), list(columns), "id"), expected
    )
