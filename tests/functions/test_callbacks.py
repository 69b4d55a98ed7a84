import math
from datetime import date

import pytest
from pyspark.sql.types import LongType

from tablewright.functions.callbacks import apply_row, apply_value
from tablewright.plans import athlete_classes
from tests.support.compare import get_physical_plan, collect_rows, collect_values


def test_apply_value_passes_missing_values_to_callback(table):
    df = table(
        real=[1.5, None, math.nan], whole=[2**53 + 1, None, 0], text=["", None, "x"]
    )
    assert collect_rows(
        df.select(*(apply_value(name, repr, "string") for name in df.columns))
    ) == [
        ("1.5", "9007199254740993", "''"),
        ("nan", "nan", "None"),
        ("nan", "0", "'x'"),
    ]


def test_missing_results_become_null(table):
    incremented = apply_value("x", lambda value: value + 1, LongType())
    assert collect_values(table(x=[2**53, None]), incremented) == [2**53 + 1, None]


def test_apply_value_supports_array_return_type(table):
    parts = apply_value("x", lambda day: day and [day.year, day.month], "array<int>")
    assert collect_values(table(x=[date(1875, 3, 2), None]), parts) == [[1875, 3], None]


def test_row_fields_are_read_by_name(table):
    df = table({"Units Sold": [2, None], "a.b": ["x", None]})
    description = apply_row(
        df.columns, lambda row: f"{row['Units Sold']} {row['a.b']}", "string"
    )
    assert collect_values(df, description) == ["2 x", "nan None"]


def test_callback_plan_prunes_unused_columns(spark, typical_dir):
    plan = get_physical_plan(
        athlete_classes.weight_classes_by_callback(spark, typical_dir)
    )
    assert "ArrowEvalPython" in plan and "notes" not in plan


@pytest.mark.parametrize(
    ("shape", "dtype"),
    [
        (lambda x: x, "bigint"),
        (lambda x: [x], "array<int>"),
        (lambda x: {"half": x}, "struct<half: bigint>"),
        (lambda x: [("half", x)], "map<string, int>"),
    ],
)
def test_fractional_result_for_integer_type_raises(table, shape, dtype):
    half = apply_value("x", lambda value: shape(value / 2), dtype)
    assert collect_values(table(x=[4]), half) == [shape(2)]
    with pytest.raises(Exception, match="returned 1.5"):
        collect_values(table(x=[4, 3]), half)
