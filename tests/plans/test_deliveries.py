"""Test the reports on delivered files against brute-force parsing of the same files."""

from collections import defaultdict

from tablewright.catalog import CSV_FEEDS, WORKBOOK_FEED
from tablewright.functions.missing import MISSING_TOKENS
from tablewright.plans import deliveries
from tablewright.sources.outputs import Output
from tests.support.brute_force import (
    parse_csv_rows,
    files_of,
    valid_records,
    infer_type,
    rejects,
)
from tests.support.compare import assert_same_rows, collect_rows, read_input_rows


def header_fields(data_dir):
    """Yield (feed name, file ID, header, ordinal, non-missing values) per column of each CSV file."""
    for feed in CSV_FEEDS:
        for file in read_input_rows(data_dir, feed.name):
            header, *records = parse_csv_rows(file["csv_text"]) or [[]]
            for i in range(len(header)):
                values = [
                    record[i] for record in records if i < len(record) <= len(header)
                ]
                non_missing_values = [
                    value for value in values if value not in MISSING_TOKENS
                ]
                yield feed.name, file["file_id"], header, i, non_missing_values


def test_delivered_sales_are_numbered_in_file_order(spark, data_dir):
    expected = [
        (label, *sale)
        for label, sale in enumerate(valid_records(data_dir, "coffee_csv"))
    ]
    assert_same_rows(deliveries.numbered_delivered_sales(spark, data_dir), expected)


def test_delivered_results(spark, awkward_dir):
    expected = valid_records(awkward_dir, "workbooks")
    assert_same_rows(deliveries.delivered_results(spark, awkward_dir), expected)


def test_file_schemas(spark, data_dir):
    expected = [
        (feed, file_id, i, header[i], infer_type(values), len(values))
        for feed, file_id, header, i, values in header_fields(data_dir)
    ]
    assert_same_rows(deliveries.csv_file_schemas(spark, data_dir), expected)


def test_feed_schemas(spark, data_dir):
    values_by_column = defaultdict(list)
    n_files = defaultdict(int)
    for feed, _, header, i, file_values in header_fields(data_dir):
        if header.index(header[i]) == i:
            values_by_column[feed, header[i]] += file_values
            n_files[feed, header[i]] += 1
    expected = [
        (*key, infer_type(values), n_files[key], len(values))
        for key, values in values_by_column.items()
    ]
    assert_same_rows(deliveries.csv_feed_schemas(spark, data_dir), expected)


def test_csv_rejects_are_returned_and_stored(spark, data_dir, tmp_path):
    expected = [
        (feed.name, *row) for feed in CSV_FEEDS for row in rejects(data_dir, feed.name)
    ]
    assert_same_rows(deliveries.csv_rejects(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(Output(spark, tmp_path / "csv_rejects").read_parquet(), expected)


def test_workbook_audit(spark, data_dir):
    expected = [
        (
            f.file_id,
            f.file_name,
            f.fault[0] if f.fault else "ok",
            f.n_sheets,
            len(f.good),
            len(f.bad),
        )
        for f in files_of(data_dir, "workbooks")
    ]
    assert_same_rows(deliveries.workbook_audit(spark, data_dir), expected)


def test_inferred_schema_workbook_load_matches_declared_schema_load(spark, typical_dir):
    inferred_df = deliveries.inferred_workbook_records(spark, typical_dir)
    # Integers are inferred as bigint, and `place` as string because some values are non-numeric.
    expected_types = {
        **WORKBOOK_FEED.columns,
        "games_year": "bigint",
        "place": "string",
    }
    assert expected_types.items() <= set(inferred_df.dtypes)

    cast_df = inferred_df.withColumn("place", inferred_df.place.try_cast("int"))
    loaded_rows = set(
        collect_rows(cast_df.select("file_id", "record_no", *expected_types))
    )
    assert set(valid_records(typical_dir, "workbooks")) <= loaded_rows
    invalid_record_keys = {
        (f.file_id, record_no)
        for f in files_of(typical_dir, "workbooks")
        for record_no in f.bad
    }
    assert invalid_record_keys and invalid_record_keys <= {
        row[:2] for row in loaded_rows
    }


def test_inferred_schema_workbook_load_rejects_no_records(
    spark, awkward_dir, empty_dir
):
    loaded_rows = collect_rows(deliveries.inferred_workbook_records(spark, awkward_dir))
    files = files_of(awkward_dir, "workbooks")
    assert {(f.file_id, record_no) for f in files for record_no in f.good | f.bad} < {
        row[:2] for row in loaded_rows
    }
    assert collect_rows(deliveries.inferred_workbook_records(spark, empty_dir)) == []
