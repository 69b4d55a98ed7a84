import math

import pytest

from tablewright.errors import PredicateError
from tablewright.functions.predicates import parse_predicate
from tests.support.compare import collect_values


@pytest.fixture(scope="module")
def people(table):
    return table(
        {"Shoe Size": [40, 41, None, 43]},
        id=[2**53, 2**53 + 1, 3, 4],
        name=["A and B", "${spark.app.name}", None, "it's -- (x > 1)"],
        height=[180.0, math.nan, None, 150.5],
    )


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("height>=180", [0]),
        ("height >= 1.5e2 and height<151", [3]),
        ("height != 180", [1, 2, 3]),
        ("not height > 160", [1, 2, 3]),
        ("(height > 160 or id == 3) and id > -.5", [0, 2]),
        ('  name=="A and B"and height>1 ', [0]),
        ("height>1and id<5", [3]),
        ("name == '${spark.app.name}'", [1]),
        ('name == "it\'s -- (x > 1)"', [3]),
        (f"id == {2**53 + 1}", [1]),
        (f"id < {10**50}", [0, 1, 2, 3]),
        ("`Shoe Size` > 40.5", [1, 3]),
    ],
)
def test_predicate_matches_expected_rows(people, text, rows):
    assert collect_values(people, parse_predicate(people, text)) == [
        row in rows for row in range(4)
    ]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " ",
        "height",
        "height >= and",
        "height > 1 and",
        "and height > 1",
        "height > 1 id > 1",
        "(height > 1",
        "height > 1) or (id > 1",
        "height = 1",
        "height > 1d",
        'name == "open',
        "Height > 1",
        "weight > 1",
        "name > 5",
        'height > "5"',
        "height > 1 or raise_error('x')",
        "height > 1 -- comment",
        "id > (select 1)",
    ],
)
def test_rejects_invalid_predicates_before_execution(people, text):
    with pytest.raises(PredicateError):
        parse_predicate(people, text)
