import pytest
from pyspark.sql import functions as F

from tablewright.errors import LabelError
from tablewright.functions.masks import compare
from tablewright.operators import labels
from tablewright.operators.columns import LABEL, POS
from tablewright.operators.filters import keep
from tablewright.operators.ordering import SortKey
from tablewright.operators.positions import slice_rows, sort_values
from tablewright.sources.literal import from_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_values

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
UNITS = [12, 9, 12, 20, None, 9, 30, 30, 0, 18, 25, 14, 40, 22]
SALES = [
    (DAYS[i // 2], ["Espresso", "Latte"][i % 2], units) for i, units in enumerate(UNITS)
]


@pytest.fixture(scope="module")
def week(spark):
    return from_rows(spark, SALES, ["Day", "Coffee Type", "Units Sold"])


def ordered_values(df, column, order_by=POS):
    return collect_values(df.orderBy(order_by, POS), f"`{column}`")


def test_fetch_preserves_request_order(week):
    assert ordered_values(
        labels.fetch_labels(week, [4, 0, 4]), LABEL, "request_no"
    ) == [4, 0, 4]
    by_position_df = labels.fetch_positions(week, POS, [13, 2, 13])
    assert ordered_values(by_position_df, POS, "request_no") == [13, 2, 13]


def test_duplicate_label_fetches_all_matching_rows(week):
    fetched_df = labels.fetch_labels(
        labels.set_labels(week, "Day"), ["Sunday", "Monday"]
    )
    assert ordered_values(fetched_df, POS, "request_no") == [12, 13, 0, 1]


def test_empty_request_returns_no_rows(week):
    assert collect_rows(labels.fetch_labels(week, [])) == []
    assert collect_rows(labels.fetch_positions(week, POS, [])) == []


def test_fetch_error_lists_unknown_labels(week):
    with pytest.raises(LabelError, match=r"\['monday', None\]"):
        labels.fetch_labels(
            labels.set_labels(week, "Day"), ["Sunday", "monday", None, "monday"]
        )
    with pytest.raises(LabelError, match=r"\[14, -1\]"):
        labels.fetch_positions(week, POS, [13, 14, -1])


def test_requested_label_is_cast_to_label_column_type(week):
    with pytest.raises(LabelError, match=r"\[1\]"):
        labels.fetch_labels(labels.set_labels(week, "Day"), [1])


@pytest.mark.parametrize(
    ("first", "last", "positions"),
    [
        ("Tuesday", "Friday", range(2, 10)),
        ("Monday", "Monday", range(2)),
        (None, "Tuesday", range(4)),
        ("Saturday", None, range(10, 14)),
        ("Friday", "Tuesday", []),
    ],
)
def test_string_labels_are_sliced_in_row_order(week, first, last, positions):
    sliced_df = labels.slice_labels_in_order(
        labels.set_labels(week, "Day"), first, last
    )
    assert ordered_values(sliced_df, POS) == list(positions)


@pytest.mark.parametrize("ascending", [True, False])
def test_row_order_slice_spans_first_to_last_match(table, ascending):
    tags_by_key = {
        350: "to",
        700: "from",
        701: None,
        1200: "from",
        1201: "To",
        1650: "to",
    }
    tags = [tags_by_key.get(key, "") for key in range(2000)]
    df = table(key=range(2000), tag=tags).repartition(5)
    sliced_df = labels.slice_labels_in_order(
        df, "from", "to", SortKey("key", ascending), POS, "tag"
    )
    keys = range(700, 1651) if ascending else range(350, 1201)
    assert_same_rows(
        sliced_df, [(key, tags[key], key if ascending else 1999 - key) for key in keys]
    )


def test_row_order_slice_error_lists_unknown_bounds(week):
    by_day_df = labels.set_labels(week, "Day")
    with pytest.raises(LabelError, match=r"\['friday'\]"):
        labels.slice_labels_in_order(by_day_df, "Tuesday", "friday")
    with pytest.raises(LabelError, match=r"\['Tue', 'Fri'\]"):
        labels.slice_labels_in_order(by_day_df, "Tue", "Fri")
    assert collect_rows(labels.slice_labels_in_order(by_day_df.limit(0))) == []


def test_fetch_handles_more_labels_than_pushdown_limit(spark):
    requested_labels = list(range(2 * labels.MAX_PUSHDOWN_LABELS, 0, -1))
    fetched_df = labels.fetch_labels(spark.range(5000), requested_labels, label="id")
    assert sorted(collect_rows(fetched_df)) == list(enumerate(requested_labels))


def test_slice_end_is_inclusive_for_labels_and_exclusive_for_positions(week):
    assert ordered_values(labels.slice_labels(week, 5, 12), LABEL) == list(range(5, 13))
    assert ordered_values(labels.slice_labels(week, first=12), LABEL) == [12, 13]
    assert ordered_values(labels.slice_default_labels(week, POS, -3, 1), LABEL) == [
        0,
        1,
    ]
    assert ordered_values(slice_rows(week, POS, 5, 12), LABEL) == list(range(5, 12))


def test_sort_and_filter_preserve_labels(week):
    sorted_df = sort_values(week, ["Units Sold", "Coffee Type"], ascending=[0, 1])
    assert ordered_values(sorted_df, LABEL) == [
        12,
        6,
        7,
        10,
        13,
        3,
        9,
        11,
        0,
        2,
        1,
        5,
        8,
        4,
    ]
    labels_df = labels.list_labels(keep(sorted_df, compare("Units Sold", "<", 12)), POS)
    assert sorted(collect_rows(labels_df)) == [(0, 1), (1, 5), (2, 8)]


def test_assignment_updates_all_rows_matching_label(week):
    updated_df = labels.set_cells(
        labels.set_labels(week, "Day"), "Wednesday", "Units Sold", 7
    )
    assert ordered_values(updated_df, "Units Sold") == [*UNITS[:4], 7, 7, *UNITS[6:]]


def test_assignment_to_new_label_appends_row_idempotently(week):
    upserted_df = labels.set_cells(labels.set_labels(week, "Day"), 1, "Units Sold", 7)
    assert sorted(collect_rows(upserted_df))[13:] == [
        (13, "Sunday", *SALES[13]),
        (14, "1", None, None, 7),
    ]
    assert_same_rows(labels.set_cells(upserted_df, 1, "Units Sold", 7), upserted_df)


def test_assignment_widens_column_type_instead_of_truncating(week):
    assert ordered_values(labels.set_cells(week, 0, "Units Sold", 7.5), "Units Sold")[
        :2
    ] == [7.5, 9.0]
    assert ordered_values(labels.set_cells(week, 99, "Units Sold", 7.5), "Units Sold")[
        -2:
    ] == [22.0, 7.5]


def test_assignment_by_default_label(week):
    updated_df = labels.set_cell_at(week, POS, 4, "Units Sold", 7)
    assert ordered_values(updated_df, "Units Sold")[3:6] == [20, 7, 9]
    assert ordered_values(labels.set_cell_at(week, POS, 20, "Day", "Extra"), LABEL)[
        -2:
    ] == [13, 20]


def test_lookup_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    requests_df = session.range(4000).select(
        F.col("id").alias("request"), F.lit(3).alias("id")
    )
    result_df = labels.look_up(requests_df, session.range(10), "id", "request")
    partition_sizes = collect_values(
        result_df.where("found").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 4000 * 0.6


@pytest.mark.parametrize(("value", "stored"), [(7.0, 7), (float("nan"), None)])
def test_assigning_integral_float_or_nan_preserves_integer_precision(
    spark, value, stored
):
    df = from_rows(spark, [[1], [2**53 + 1]], ["n"])
    assert_same_rows(
        labels.set_cells(df, 0, "n", value).select("n"), [(stored,), (2**53 + 1,)]
    )
    assert ordered_values(labels.set_cells(df, 2, "n", value), "n") == [
        1,
        2**53 + 1,
        stored,
    ]


def test_type_widening_raises_on_precision_loss(spark):
    with pytest.raises(Exception, match="would round 9007199254740993"):
        labels.set_cells(
            from_rows(spark, [[1], [2**53 + 1]], ["n"]), 0, "n", 0.5
        ).collect()


def test_fractional_label_raises_for_integer_labels(week):
    with pytest.raises(LabelError, match="1.9"):
        labels.set_cells(week, 1.9, "Units Sold", 7)
    with pytest.raises(LabelError, match="1.9"):
        labels.set_cell_at(week, POS, 1.9, "Units Sold", 7)
    with pytest.raises(LabelError, match="1.9"):
        labels.fetch_labels(week, [1.0, 1.9])


def test_slice_labels_rejects_string_labels(week):
    with pytest.raises(LabelError, match="text labels"):
        labels.slice_labels(labels.set_labels(week, "Day"), "Monday", "Thursday")
