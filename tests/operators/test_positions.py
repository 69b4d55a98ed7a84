import math
import random
import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.errors import ColumnError
from tablewright.operators.columns import LABEL, POS
from tablewright.operators.ordering import SortKey, desc
from tablewright.operators.positions import (
    RowOrder,
    head,
    keep_renumbered,
    number_rows,
    with_running_total,
    slice_rows,
    sort_values,
)
from tablewright.operators.ranges import MAX_RANGES, RANGE, KeyRanges
from tests.support.compare import get_physical_plan, collect_rows, collect_values

IDS = list(range(5, 4505, 3))
KEY_VALUES = {
    "real": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5, -2.0],
    "text": [None, "", "a", "a ", "B", '"', "\N{FULLWIDTH DIGIT ONE}", "\N{ICE CUBE}"],
    "flag": [None, False, True],
    "day": [None, date(1875, 3, 2), date(2000, 2, 29)],
    "moment": [
        None,
        datetime(2018, 11, 4, 0, 0, 0, 1),
        datetime(2018, 11, 4, 0, 0, 0, 2),
    ],
    "money": [None, Decimal("1.10"), Decimal("-0.01")],
}


@pytest.fixture(scope="module")
def shuffled(table):
    return table(id=random.Random(1).sample(IDS, len(IDS)))


def ids_by_position(df):
    return sorted(collect_rows(df.select(POS, "id")))


@given(
    st.dictionaries(st.sampled_from(list(KEY_VALUES)), st.booleans(), min_size=2),
    st.integers(),
)
def test_sort_matches_pandas(table, ascending, seed):
    rng = random.Random(seed)
    data = {"id": rng.sample(IDS, 500)} | {
        name: rng.choices(KEY_VALUES[name], k=500) for name in ascending
    }
    expected = pd.DataFrame(data).sort_values(
        [*ascending, "id"], ascending=[*ascending.values(), True]
    )
    sorted_df = sort_values(
        table(data), list(ascending), list(ascending.values()), ties="id"
    )
    assert ids_by_position(sorted_df) == list(enumerate(expected["id"]))


def test_sort_is_stable(shuffled):
    descending_df = sort_values(
        shuffled.withColumn("odd", F.col("id") % 2), "id", 0, ties="id"
    )
    expected = sorted(reversed(IDS), key=lambda value: value % 2)
    assert ids_by_position(sort_values(descending_df, "odd")) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_positions_do_not_depend_on_partitioning(shuffled, n_partitions):
    numbered_df = number_rows(shuffled.repartition(n_partitions), "id")
    assert ids_by_position(numbered_df) == list(enumerate(IDS))


@pytest.mark.parametrize(
    "follow",
    [
        lambda df: df.coalesce(1),
        lambda df: df.orderBy(F.desc("id")),
        lambda df: df.sortWithinPartitions(F.desc("id")),
        lambda df: df.groupBy("id").agg(F.max(POS).alias(POS)),
        lambda df: df.where("id % 2 = 0").union(df.where("id % 2 = 1")),
        lambda df: df.join(df.select(POS), POS),
    ],
)
def test_downstream_transformations_preserve_positions(shuffled, follow):
    assert ids_by_position(follow(number_rows(shuffled, "id"))) == list(enumerate(IDS))


def test_positions_are_stable_across_task_retries(shuffled):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2:
            raise OSError("this task is lost")

    numbered_df = RowOrder.measure(shuffled, "id").number(
        shuffled.mapInArrow(fail_first_attempt, "id long")
    )
    retried_df = numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema)
    assert ids_by_position(retried_df) == list(enumerate(IDS))


@pytest.mark.parametrize(
    ("start", "stop"),
    [
        (5, 12),
        (0, 0),
        (12, 5),
        (5, None),
        (400, 1300),
        (1490, 9999),
        (9999, None),
        (-7, -2),
    ],
)
def test_slice_rows_matches_python_slicing(shuffled, start, stop):
    actual = ids_by_position(slice_rows(shuffled, "id", start, stop))
    assert actual == list(enumerate(IDS))[start:stop]


def test_head(shuffled):
    assert ids_by_position(head(shuffled, desc("id"))) == list(enumerate(IDS[::-1][:5]))


@pytest.mark.parametrize(
    ("ascending", "ids"), [(True, [2, 4, 3, 0, 1]), (False, [3, 2, 4, 0, 1])]
)
def test_clustering_hint_does_not_change_results(table, ascending, ids):
    df = table(id=range(5), x=[None, math.nan, 1.0, 2.0, 1.0])
    for n in (0, 1, 4):
        head_df = head(df, [SortKey("x", ascending, clustered=True), "id"], n)
        assert ids_by_position(head_df) == list(enumerate(ids[:n]))


def test_filtered_rows_get_labels_and_new_positions(shuffled):
    filtered_df = keep_renumbered(
        shuffled, F.nullif(F.col("id") % 4 == 0, F.lit(False)), "id"
    )
    expected = [(label, value) for label, value in enumerate(IDS) if value % 4 == 0]
    assert sorted(collect_rows(filtered_df.select(POS, LABEL, "id"))) == [
        (i, *row) for i, row in enumerate(expected)
    ]


def test_running_total(shuffled):
    totals_df = with_running_total(shuffled, "id", F.col("id"), "before")
    assert sorted(collect_rows(totals_df)) == list(zip(IDS, accumulate(IDS, initial=0)))


def test_skewed_key_is_distributed_across_ranges(spark):
    df = spark.range(40_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id"))
    )
    offsets = RowOrder.measure(df, ["key", "id"]).starts
    sizes = [stop - start for start, stop in zip(offsets, offsets[1:])]
    assert len(sizes) > 1 and max(sizes) < 1.5 * 40_000 / len(sizes)


def test_range_assignment_is_monotonic_with_unsorted_bounds(shuffled):
    unsorted_bounds = tuple(
        f'{{"k0":{value}}}' for value in random.Random(2).choices([*IDS, "null"], k=31)
    )
    ranges = replace(KeyRanges.sample(shuffled, "id"), bounds=unsorted_bounds)
    range_by_id = dict(sorted(collect_rows(ranges.assign(shuffled))))
    assert list(range_by_id.values()) == sorted(range_by_id.values())
    selected_ids = sorted(collect_values(ranges.between(shuffled, 5, 22), "id"))
    assert selected_ids == [
        value for value, index in range_by_id.items() if 5 <= index < 22
    ]


def test_range_search_scales_to_max_ranges(spark):
    df = spark.range(0, MAX_RANGES, 7)
    bounds = tuple(f'{{"k0":{value}}}' for value in range(MAX_RANGES - 1))
    ranges = replace(KeyRanges.sample(df, "id"), bounds=bounds)
    assert all(
        value == index
        for value, index in collect_rows(ranges.assign(df).select("id", RANGE))
    )
    sliced_df = RowOrder(ranges, range(MAX_RANGES + 1)).slice(df, 1000, 50_000)
    assert (
        get_physical_plan(sliced_df.join(df.toDF(POS), POS)).count("element_at") < 100
    )


def test_slice_rows_shuffles_once_and_pushes_down_filters(spark, typical_dir):
    sliced_df = slice_rows(read_table(spark, typical_dir, "coffee"), "row_id", 20_000)
    plan = get_physical_plan(sliced_df.select(POS, "shop_id"))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "SinglePartition" not in plan and "day_name" not in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(row_id", plan)


def test_unknown_sort_column_raises(shuffled):
    with pytest.raises(ColumnError):
        number_rows(shuffled, "ID")
