import math
import operator
import re

import pytest

from tablewright.catalog import read_table
from tablewright.functions.masks import (
    all_of,
    any_of,
    compare,
    contains,
    excludes_chars,
    is_in,
)
from tests.support.compare import get_physical_plan, collect_values

NUMBERS = [179.9, 180.0, 180.1, math.inf, -math.inf, math.nan, None]
TEXTS = [
    "Jesus",
    "x\nMohammad",
    "mohammad",
    "Ng\n",
    "Ng\r",
    "Gül",
    "Gu\u0308l",
    "",
    "a-z]^&\\",
    "٣",
    None,
]


@pytest.mark.parametrize(
    ("op", "holds"),
    [
        ("==", operator.eq),
        ("!=", operator.ne),
        (">", operator.gt),
        (">=", operator.ge),
        ("<", operator.lt),
        ("<=", operator.le),
    ],
)
def test_missing_numbers_follow_python_nan_semantics(table, op, holds):
    expected = [holds(math.nan if value is None else value, 180) for value in NUMBERS]
    assert collect_values(table(x=NUMBERS), compare("x", op, 180)) == expected


def test_null_and_nan_literals_never_match(table):
    df = table(x=NUMBERS)
    assert not any(
        collect_values(df, compare("x", "==", math.nan) | compare("x", "<=", None))
    )
    assert collect_values(df, is_in("x", [180, math.nan, None])) == [
        value == 180 for value in NUMBERS
    ]
    assert collect_values(df, is_in("x", [])) == [False] * len(NUMBERS)


def test_text_compares_by_code_point(table):
    expected = [text is not None and text >= "Ng" for text in TEXTS]
    assert (
        collect_values(table({"a.b c": TEXTS}), compare("a.b c", ">=", "Ng"))
        == expected
    )


def test_rejects_unknown_comparison_operator():
    with pytest.raises(ValueError, match="=>"):
        compare("x", "=>", 1)


@pytest.mark.parametrize(
    "pattern", ["Mohammad|Jesus", "", "g$", r"^G\wl", r"\d", "^[^aeiou]*$", "x.M"]
)
def test_contains_matches_python_regex_search(table, pattern):
    expected = [
        text is not None and re.search(pattern, text) is not None for text in TEXTS
    ]
    assert collect_values(table(x=TEXTS), contains("x", pattern)) == expected


@pytest.mark.parametrize(
    "chars", ["AEIOUaeiou", "", "a-z", "^", "]", "\\", "&&G", "\n"]
)
def test_excludes_chars_treats_characters_as_literals(table, chars):
    expected = [text is not None and set(text).isdisjoint(chars) for text in TEXTS]
    assert collect_values(table(x=TEXTS), excludes_chars("x", chars)) == expected


def test_empty_all_of_is_true_and_empty_any_of_is_false(table):
    assert collect_values(table(x=[1]), all_of([]) & ~any_of([])) == [True]


def test_masks_support_predicate_pushdown(spark, typical_dir):
    mask = (
        compare("height_cm", ">", 180)
        & contains("name", "Al|Bo")
        & is_in("born_country", "AB")
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        get_physical_plan(read_table(spark, typical_dir, "bios").where(mask)),
    )
    for condition in (
        "GreaterThan(height_cm,180.0)",
        "StringContains(name,Bo)",
        "In(born_country",
    ):
        assert condition in pushed_filters
