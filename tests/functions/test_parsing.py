from contextlib import suppress

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions.parsing import (
    parse_text,
    infer_value_kind,
    infer_type_from_kinds,
)
from tests.support.brute_force import text_as
from tests.support.compare import collect_rows
from tests.support.datasets import NUMBER_TEXTS

TYPES = ("int", "bigint", "double", "boolean")


def parse_or_none(text, dtype):
    with suppress(ValueError):
        return text_as(text, dtype)


@given(
    st.lists(st.text("019 +-.ed", min_size=1, max_size=5), min_size=100, max_size=200)
)
def test_parse_text_matches_reference_parser(table, texts):
    texts = [
        *texts,
        *NUMBER_TEXTS,
        str(2**31),
        "1e999",
        "0x10",
        "tRUE",
        " true",
        "y",
        "falſe",
    ]
    actual = collect_rows(
        table(x=texts).select(*(parse_text(F.col("x"), dtype) for dtype in TYPES))
    )
    assert actual == [
        tuple(parse_or_none(text, dtype) for dtype in TYPES) for text in texts
    ]


def test_infers_first_type_compatible_with_all_values(table):
    cases = [
        (["1", " -2 ", None], "bigint"),
        (["1", "2.5"], "double"),
        (["1", str(2**63)], "double"),
        (["True", "FALSE", None], "boolean"),
        (["true", "1"], "string"),
        (["1", "1d"], "string"),
        (["1990-05-17"], "string"),
        ([None], "double"),
    ]
    cases_df = table(no=range(len(cases)), x=[texts for texts, _ in cases])
    values_df = cases_df.select("no", F.explode("x"))
    types_df = values_df.groupBy("no").agg(
        infer_type_from_kinds(F.bit_or(infer_value_kind(F.col("col"))))
    )
    assert sorted(collect_rows(types_df)) == [
        (index, dtype) for index, (_, dtype) in enumerate(cases)
    ]


def test_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        parse_text(F.col("x"), "binary")
