"""Test samples, sketches and fitted models against exact results and documented error bounds."""

import math
import operator
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tablewright.catalog import read_table
from tablewright.operators.columns import numeric_columns
from tablewright.plans import (
    athlete_dates,
    athlete_models,
    athlete_search,
    profiles,
    sales_order,
    sales_revenue,
)
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_input_rows,
)
from tests.support.expected import price_and_revenue, trimmed_outliers, weight_class


def is_finite(value):
    return value is not None and math.isfinite(value)


def is_within(value, low, high):
    return value is not None and low <= value <= high


def assert_quartiles_near(quartiles, values, rank_error):
    if not values:
        assert list(quartiles) == [None] * 3
        return
    values, max_rank = sorted(values), len(values) - 1
    for quantile, actual in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        low = math.floor((quantile - rank_error) * max_rank)
        high = math.ceil((quantile + rank_error) * max_rank)
        assert values[low] <= actual <= values[high]


def test_samples_are_exact_size_subsets_of_input(spark, data_dir):
    sales = {tuple(row.values()) for row in read_input_rows(data_dir, "coffee")}
    for sample_fn, size in [
        (sales_order.ten_random_sales, min(10, len(sales))),
        (sales_order.random_tenth_of_sales, len(sales) // 10),
    ]:
        sampled_rows = collect_rows(sample_fn(spark, data_dir))
        assert len(sampled_rows) == len(sales.intersection(sampled_rows)) == size


def test_large_sample_is_uniform_across_shops_drinks_and_row_order(spark, typical_dir):
    sampled_ids = {
        row_id
        for row_id, *_ in collect_rows(
            sales_order.random_tenth_of_sales(spark, typical_dir)
        )
    }
    sales = sorted(
        read_input_rows(typical_dir, "coffee"), key=lambda sale: sale["row_id"]
    )
    ids_by_group = defaultdict(set)
    for position, sale in enumerate(sales):
        for group in enumerate(
            [sale["shop_id"], sale["coffee_type"], position * 10 // len(sales)]
        ):
            ids_by_group[group].add(sale["row_id"])
    for row_ids in ids_by_group.values():
        assert abs(len(row_ids & sampled_ids) - len(row_ids) / 10) <= 5 + 2 * math.sqrt(
            len(row_ids)
        )


def test_revenue_quartiles_by_shop(spark, data_dir):
    revenues = defaultdict(list)
    for sale in read_input_rows(data_dir, "coffee"):
        _, revenue = price_and_revenue(sale["coffee_type"], sale["units_sold"])
        revenues[sale["shop_id"]] += [] if revenue is None else [round(revenue, 2)]
    actual = collect_rows(sales_revenue.revenue_quartiles_by_shop(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(shop_id, len(values)) for shop_id, values in revenues.items()],
    )
    for shop, _, *quartiles in actual:
        assert_quartiles_near(quartiles, revenues[shop], 0.01)


def test_order_lines_summary(spark, data_dir):
    lines = read_input_rows(data_dir, "lineitem")
    actual = collect_rows(profiles.order_lines_summary(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        numeric_columns(read_table(spark, data_dir, "lineitem"))
    )
    for name, n, mean, std, min_value, *quartiles, max_value in actual:
        values = [float(line[name]) for line in lines if is_finite(line[name])]
        exact_stats = [
            stat_fn(values) if values else None
            for stat_fn in (statistics.mean, statistics.stdev, min, max)
        ]
        assert_same_rows(
            [(n, mean, std, min_value, max_value)], [(len(values), *exact_stats)]
        )
        assert_quartiles_near(quartiles, values, 0.001)


def test_distinct_counts(spark, data_dir):
    bios = read_input_rows(data_dir, "bios")
    actual = collect_rows(profiles.bios_distinct_counts(spark, data_dir))
    assert len(actual) == 9
    for name, n_non_null, n_distinct in actual:
        values = [
            row[name]
            for row in bios
            if row[name] is not None and row[name] == row[name]
        ]
        assert n_distinct <= n_non_null == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_saved_filter_counts(spark, data_dir):
    bios = read_input_rows(data_dir, "bios")
    dtypes = dict(read_table(spark, data_dir, "bios").dtypes)
    comparison_pattern = r' *(\w+) *(==|>=|<=|>|<) *(-?[0-9.]+|"[^"]*") *'
    comparators = {
        "==": operator.eq,
        ">=": operator.ge,
        "<=": operator.le,
        ">": operator.gt,
        "<": operator.lt,
    }

    def evaluate_filter(filter_text):
        if not re.fullmatch(
            f"{comparison_pattern}(and{comparison_pattern})*", filter_text or ""
        ):
            return False, None, None
        matches = bios
        for name, op, literal in re.findall(
            f"(?:^|and){comparison_pattern}", filter_text
        ):
            if name not in dtypes or (dtypes[name] == "string") != literal.startswith(
                '"'
            ):
                return False, None, None
            convert = {"string": str, "bigint": int, "double": float}[dtypes[name]]
            value = convert(literal.strip('"'))
            matches = [
                row
                for row in matches
                if row[name] is not None and comparators[op](row[name], value)
            ]
        return True, len(matches), min((row["row_id"] for row in matches), default=None)

    expected = [
        (f["filter_id"], *evaluate_filter(f["filter_text"]))
        for f in read_input_rows(data_dir, "saved_filters")
    ]
    assert_same_rows(athlete_search.saved_filter_counts(spark, data_dir), expected)


def test_inferred_date_formats_match_declared_formats(spark, data_dir):
    expected = run_sql(data_dir, athlete_dates.BIRTHS_IN_STATED_LAYOUTS_SQL)
    assert_same_rows(athlete_dates.births_in_guessed_layouts(spark, data_dir), expected)


def test_measure_outliers(spark, data_dir):
    bios = read_input_rows(data_dir, "bios")
    expected = [
        (row_id, name, value, round_no)
        for name in ("height_cm", "weight_kg")
        for row_id, value, round_no in trimmed_outliers(
            {row["row_id"]: row[name] for row in bios}
        )
    ]
    assert_same_rows(athlete_models.measure_outliers(spark, data_dir), expected)


def test_missing_weights_are_imputed_by_linear_regression(spark, data_dir):
    bios = [
        row
        for row in read_input_rows(data_dir, "bios")
        if is_within(row["height_cm"], 120, 230)
    ]
    training_data = [
        (b["height_cm"], b["weight_kg"])
        for b in bios
        if is_within(b["weight_kg"], 30, 200)
    ]
    expected = []
    model = (
        statistics.linear_regression(*zip(*training_data)) if training_data else None
    )
    for row in bios:
        height = row["height_cm"]
        weight = row["weight_kg"]
        predicted = model.intercept + model.slope * height
        is_missing = weight is None or math.isnan(weight)
        imputed = predicted if is_missing else weight
        expected.append(
            (
                row["row_id"],
                height,
                is_missing,
                predicted,
                imputed,
                weight_class(height, imputed),
            )
        )
    assert_same_rows(athlete_models.filled_weights(spark, data_dir), expected)


def test_height_and_weight_clustering(spark, data_dir):
    valid_rows = [
        (row["row_id"], row["height_cm"], row["weight_kg"])
        for row in read_input_rows(data_dir, "bios")
        if is_within(row["height_cm"], 120, 230)
        and is_within(row["weight_kg"], 30, 200)
    ]
    actual = collect_rows(athlete_models.learned_body_classes(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], valid_rows)
    if not valid_rows:
        return

    clusters = sorted({row[3:] for row in actual}, key=lambda cluster: cluster[::-1])
    assert [cluster_id for cluster_id, *_ in clusters] == [0, 1, 2]
    actual.sort(key=lambda row: (row[1] + row[2], row[0]))
    points = np.array([row[1:3] for row in actual])
    cluster_ids = np.array([row[3] for row in actual])
    centroids = np.array(clusters)[:, 1:]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).all()
    assert all(
        math.dist(points[cluster_ids == i].mean(axis=0), centroids[i]) <= 0.5
        for i in range(3)
    )
    baseline_inertia = sum(
        ((chunk - chunk.mean(axis=0)) ** 2).sum() for chunk in np.array_split(points, 3)
    )
    assert squared_distances.min(axis=1).sum() <= baseline_inertia
