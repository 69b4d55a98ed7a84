import math

import pytest

from tablewright import rules
from tablewright.functions.classify import band
from tablewright.plans import athlete_classes
from tests.support.compare import get_physical_plan, collect_rows, collect_values

# Height, weight, expected height band and expected weight class.
ATHLETES = [
    (164.9, 64.9, "Short", "LightWeight"),
    (165.0, 60.0, "Average", "Middleweight"),
    (160.0, 65.0, "Short", "Middleweight"),
    (179.9, 74.9, "Average", "Middleweight"),
    (170.0, 75.0, "Average", "HeavyWeight"),
    (180.0, 50.0, "Tall", "HeavyWeight"),
    (None, 50.0, "Tall", "HeavyWeight"),
    (math.nan, 50.0, "Tall", "HeavyWeight"),
    (150.0, None, "Short", "HeavyWeight"),
]


@pytest.fixture(scope="module")
def athletes(table):
    heights, weights, *_ = zip(*ATHLETES)
    return table(height_cm=heights, weight_kg=weights)


def test_upper_bounds_are_exclusive_and_missing_values_get_last_label(athletes):
    assert collect_rows(athletes.select(*rules.build_category_columns().values())) == [
        row[2:] for row in ATHLETES
    ]


def test_missing_label_applies_only_to_missing_values(athletes):
    expected = [row[2:] for row in ATHLETES[:-3]] + [
        ("?", "?"),
        ("?", "?"),
        ("Short", "?"),
    ]
    assert (
        collect_rows(athletes.select(*rules.build_category_columns("?").values()))
        == expected
    )


def test_espresso_price_requires_exact_match(table):
    drinks_df = table(coffee_type=["Espresso", "espresso", "Espresso ", None])
    assert collect_values(drinks_df, rules.price()) == [3.5, 4.89, 4.89, 4.89]


@pytest.mark.parametrize(("limits", "labels"), [([1, 2], "ab"), ([2, 1], "abc")])
def test_rejects_inconsistent_bands(limits, labels):
    with pytest.raises(ValueError, match="limits"):
        band("x", limits, labels)


def test_rules_use_no_python_udfs(spark, typical_dir):
    assert "Python" not in get_physical_plan(
        athlete_classes.classes_with_unknown(spark, typical_dir)
    )
