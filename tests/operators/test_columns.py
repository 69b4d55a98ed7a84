import pytest
from pyspark.sql import functions as F

from tablewright.errors import ColumnError
from tablewright.operators.columns import (
    POS,
    assign,
    drop,
    present,
    rename,
    select,
    select_ordinals,
)
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def df(table):
    return table({"a": [1], "Units Sold": [2], "x.y": [3], "t`k": [4]})


def test_select_uses_literal_names_in_requested_order(df):
    assert collect_rows(select(df, "t`k", "x.y", "Units Sold")) == [(4, 3, 2)]


def test_select_ordinals_skips_position_column(df):
    numbered_df = df.select(F.lit(9).alias(POS), "*")
    assert present(select_ordinals(numbered_df, [0, -2])).columns == ["pos", "a", "x.y"]


def test_assign_preserves_column_order_and_reads_original_values(df):
    assigned_df = assign(df, {"new": F.col("a"), "a": "text", "x.y": None})
    assert assigned_df.columns == [*df.columns, "new"]
    assert collect_rows(assigned_df) == [("text", 2, None, 4, 1)]


def test_drop(df):
    assert drop(df, "x.y", "t`k").columns == ["a", "Units Sold"]


def test_rename_swaps_and_ignores_unknown_names(df):
    renamed_df = rename(df, {"a": "x.y", "x.y": "a", "A": "no", "absent": "no"})
    assert renamed_df.columns == ["x.y", "Units Sold", "a", "t`k"]


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: select(df, "A"),
        lambda df: drop(df, "a", "absent"),
        lambda df: select_ordinals(df, [4]),
        lambda df: assign(df, {"A": 1}),
        lambda df: rename(df, {"x.y": "a"}),
    ],
)
def test_unknown_or_ambiguous_columns_raise(df, misuse):
    with pytest.raises(ColumnError):
        misuse(df)
