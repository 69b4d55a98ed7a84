import csv

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.errors import BadFileError, ColumnError
from tablewright.plans.deliveries import csv_rejects, delivered_sales, workbook_audit
from tablewright.sources.csv_files import write_csv
from tablewright.sources.csv_format import CsvFormat
from tablewright.sources.feeds import Feed
from tablewright.sources.folders import read_deliveries
from tablewright.sources.inference import load_with_inferred_schema
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tests.support.datasets import BOM, csv_text

CSV_FIELDS = st.text(f'a ,"\\\r\n\0{BOM}🧊', max_size=5)
CSV_FILES = st.tuples(
    st.lists(st.tuples(CSV_FIELDS, CSV_FIELDS), max_size=25),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
PAIRS_FEED = Feed(
    "pairs",
    CsvFormat(large_file_bytes=60, block_rows=3),
    {"x": "string", "y": "string"},
)


@pytest.fixture(scope="module")
def deliveries(table):
    def build(*contents):
        return table(
            file_id=range(len(contents)),
            file_name=["sent.csv"] * len(contents),
            content=contents,
        )

    return build


@given(st.lists(CSV_FILES, min_size=8, max_size=16))
def test_small_and_split_files_round_trip(deliveries, files):
    contents = [
        csv_text([("x", "y"), *records], quoting=quoting) for records, quoting in files
    ]
    expected = [
        (file_id, record_no, x or None, y or None)
        for file_id, (records, _) in enumerate(files)
        for record_no, (x, y) in enumerate(records)
    ]
    assert_same_rows(PAIRS_FEED.records(deliveries(*contents)), expected)


def test_reject_reasons_follow_precedence_order(deliveries):
    feed = Feed("numbers", CsvFormat(), {"a": "bigint", "b": "double"})
    files_df = deliveries(
        "", f"{BOM}\n", "A,c\n1,2", 'b,a\nx," 1,2"\nx,y,\n\n1e2\n1,"NA"\nx,1'
    )
    assert_same_rows(
        feed.rejects(files_df),
        [
            (0, None, "empty_file", None, None),
            (1, None, "empty_file", None, None),
            (2, None, "missing_column", "a", None),
            (3, 0, "bad_value", "a", " 1,2"),
            (3, 1, "too_many_fields", None, None),
            (3, 4, "bad_value", "b", "x"),
        ],
    )
    assert_same_rows(feed.records(files_df), [(3, 2, None, 100.0), (3, 3, None, 1.0)])


def test_quote_inside_unquoted_field_is_literal(deliveries):
    records_df = PAIRS_FEED.records(deliveries("x,y\n5'9\",a\n6'1\",b\n"))
    assert_same_rows(records_df, [(0, 0, "5'9\"", "a"), (0, 1, "6'1\"", "b")])


def test_unclosed_quote_does_not_corrupt_later_records(deliveries):
    records_df = PAIRS_FEED.records(deliveries('x,y\n"open,a\n' + "b,c\r\r\n" * 20))
    assert_same_rows(
        records_df.where("record_no > 0"), [(0, i, "b", "c\r") for i in range(1, 21)]
    )


def test_long_fields_do_not_cause_stack_overflow(deliveries):
    text = 'a "quoted",\nword ' * 100_000
    files_df = deliveries(csv_text([("x", "y"), (text, "b")]))
    assert collect_rows(PAIRS_FEED.records(files_df)) == [(0, 0, text, "b")]


def test_large_file_is_parsed_in_parallel_without_python_udfs(deliveries):
    records_df = PAIRS_FEED.records(
        deliveries("x,y\n" + "a,b\n" * 3000, *["x,y\n"] * 20)
    )
    partition_sizes = collect_values(
        records_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1500
    assert "Python" not in get_physical_plan(
        records_df
    ) and "Arrow" not in get_physical_plan(records_df)


def test_reserved_column_name_raises():
    with pytest.raises(ColumnError):
        Feed("clash", CsvFormat(), {"Reason": "string"})


def test_schema_inference_merges_differing_headers(deliveries):
    loaded_df = load_with_inferred_schema(
        deliveries("a,file_id\n1,x\n1,2,3", "A,a,a\ntrue,2.5,no", ""), CsvFormat()
    )
    assert loaded_df.dtypes[2:] == [
        ("a", "double"),
        ("file_id_2", "string"),
        ("A_2", "boolean"),
    ]
    assert_same_rows(loaded_df, [(0, 0, 1.0, "x", None), (1, 0, 2.5, None, True)])


def test_strict_schema_inference_raises_with_bad_file_name(deliveries):
    with pytest.raises(BadFileError, match="sent.csv: empty_file"):
        load_with_inferred_schema(deliveries("a\n1", ""), CsvFormat(), strict=True)


def test_file_ids_are_assigned_in_path_order(spark, tmp_path):
    (tmp_path / "b").mkdir()
    for name in ("c.csv", "b/z.csv", "a.csv"):
        (tmp_path / name).write_text(f"y,x\n{name},é")
    records_df = PAIRS_FEED.records(read_deliveries(spark, tmp_path))
    assert_same_rows(
        records_df, [(0, 0, "é", "a.csv"), (1, 0, "é", "b/z.csv"), (2, 0, "é", "c.csv")]
    )


def test_empty_and_hidden_files_are_loaded_or_reported(spark, tmp_path):
    csv_prefix = "Day,Coffee Type,Units Sold\nMonday,Latte,"
    files = {
        "coffee_csv/.a.csv": csv_prefix + "1",
        "coffee_csv/_c.csv": csv_prefix + "2",
        "coffee_csv/_late/d e%20.csv": csv_prefix + "3",
        "coffee_csv/empty.csv": "",
        "coffee_csv/f g%20.csv": csv_prefix + "4",
        "coffee_csv/_SUCCESS": "",
        "coffee_csv/_temporary/h.csv": csv_prefix + "5",
        "bios_csv/empty.csv": "",
        "workbooks/empty.xlsx": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    loaded_df = delivered_sales(spark, tmp_path).select("file_id", "Units Sold")
    assert_same_rows(loaded_df, [(0, 1), (1, 2), (2, 3), (4, 4)])
    rejected_df = csv_rejects(spark, tmp_path).select("feed", "file_id", "reason")
    assert_same_rows(
        rejected_df, [("coffee_csv", 3, "empty_file"), ("bios_csv", 0, "empty_file")]
    )
    assert collect_values(workbook_audit(spark, tmp_path), "status") == ["unreadable"]


def test_reads_only_current_output_version(spark, table, tmp_path):
    for text in ("old", "new"):
        write_csv(table(x=[text], y=["y"]), tmp_path)
    assert collect_values(
        PAIRS_FEED.records(read_deliveries(spark, tmp_path)), "x"
    ) == ["new"]


def test_multi_file_parquet_feed_is_scanned_once(spark, deliveries, tmp_path):
    files_df = deliveries("x,y\n" + "a,b\n" * 3000, *["x,y\nc,d"] * 40)
    files_df.repartition(8).write.parquet(str(tmp_path / "feed"))
    records_df = PAIRS_FEED.records(spark.read.parquet(str(tmp_path / "feed")))
    assert get_physical_plan(records_df).count("ReadSchema") == 1
    partition_sizes = collect_values(
        records_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 3040 and max(partition_sizes) < 1500


def test_size_filter_pushdown_scans_each_file_once(spark, tmp_path):
    for i in range(12):
        (tmp_path / f"{i}.csv").write_text("x,y\n" + "a,b\n" * i * 2)
    records_df = PAIRS_FEED.records(read_deliveries(spark, tmp_path))
    assert "GreaterThan(length,60)" in get_physical_plan(records_df)
    assert "LessThanOrEqual(length,60)" in get_physical_plan(records_df)
    assert records_df.count() == 132
