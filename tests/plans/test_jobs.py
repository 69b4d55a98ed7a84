"""End-to-end job tests that compare results with a reference implementation."""

from itertools import groupby, islice

import pyarrow as pa

from tablewright.catalog import FEEDS
from tablewright.plans import jobs
from tablewright.sources.outputs import Output
from tests.support.brute_force import files_of, valid_records
from tests.support.compare import assert_same_rows, collect_rows, read_input_rows
from tests.support.datasets import write_tables
from tests.support.expected import classified_bios, coffee_revenue, exported_bios


def test_coffee_revenue(spark, data_dir):
    assert_same_rows(jobs.coffee_revenue_job(spark, data_dir), coffee_revenue(data_dir))


def test_coffee_revenue_updates_day_1_rows_without_appending(spark, tmp_path):
    text = "Day,Coffee Type,Units Sold\n1,Espresso,\n 1,Latte,2\n1,Latte,3\n"
    files = pa.table({"file_id": [1], "file_name": ["a.csv"], "csv_text": [text]})
    revenue_df = jobs.coffee_revenue_job(
        spark, write_tables(tmp_path, {"coffee_csv": files})
    )
    assert sorted(collect_rows(revenue_df.select("pos", "units_sold"))) == [
        (0, 7),
        (1, 2),
        (2, 7),
    ]


def test_coffee_ranking(spark, data_dir):
    def sort_key(sale):
        *_, coffee_type, units = sale
        return units is None, -(units or 0), coffee_type is None, coffee_type or ""

    ranked_sales = sorted(valid_records(data_dir, "coffee_csv"), key=sort_key)
    expected = [(rank, *sale) for rank, sale in enumerate(ranked_sales)]
    assert_same_rows(jobs.coffee_ranking_job(spark, data_dir), expected)


def test_bios_search(spark, data_dir, empty_dir):
    expected = []
    for label, record in enumerate(valid_records(data_dir, "bios_csv")):
        _, _, _, name, _, _, country, height, _, _ = record
        if country == "TUR" and "Ahmet" in (name or "") and (height or 0) >= 180:
            expected.append((label, *record))
    assert expected or data_dir == empty_dir
    assert_same_rows(jobs.bios_search_job(spark, data_dir), expected)


def test_bios_classify(spark, data_dir):
    assert_same_rows(jobs.bios_classify_job(spark, data_dir), classified_bios(data_dir))


def test_bios_export_writes_valid_and_malformed_records(spark, data_dir, tmp_path):
    valid_rows, malformed_rows = exported_bios(data_dir)
    assert_same_rows(jobs.bios_export_job(spark, data_dir, str(tmp_path)), valid_rows)
    assert_same_rows(
        Output(spark, tmp_path / "malformed_dates").read_parquet(), malformed_rows
    )


def test_bios_export_overwrites_previous_output(
    spark, typical_dir, awkward_dir, tmp_path
):
    jobs.bios_export_job(spark, typical_dir, str(tmp_path))
    rerun_df = jobs.bios_export_job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, exported_bios(awkward_dir)[0])


def test_workbook_load(spark, data_dir):
    assert_same_rows(
        jobs.workbook_load_job(spark, data_dir), valid_records(data_dir, "workbooks")
    )


def test_workbook_preview(spark, data_dir):
    indexed_rows = [
        (pos, *record)
        for pos, record in enumerate(valid_records(data_dir, "workbooks"))
    ]
    rows_by_file = groupby(indexed_rows, key=lambda row: row[1])
    expected = [row for _, rows in rows_by_file for row in islice(rows, 5)]
    assert_same_rows(jobs.workbook_preview_job(spark, data_dir), expected)


def test_feeds_load_audits_every_file(spark, awkward_dir):
    expected = [
        (
            feed.name,
            f.file_id,
            "rejected" if f.fault else "loaded",
            len(f.good),
            len(f.bad),
        )
        for feed in FEEDS
        for f in files_of(awkward_dir, feed.name)
    ]
    audit_df = jobs.feeds_load_job(spark, awkward_dir)
    assert_same_rows(audit_df.drop("file_name", "n_bytes"), expected)


def test_feeds_load_from_folders_overwrites_previous_output(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    header = "Day,Coffee Type,Units Sold\n"
    for feed in FEEDS:
        (input_dir / feed.name).mkdir(parents=True)
        (input_dir / feed.name / "_SUCCESS").touch()
    (input_dir / "coffee_csv" / "b.csv").write_text(header)
    (input_dir / "workbooks" / ".a.xlsx").touch()
    jobs.feeds_load_job(spark, str(input_dir), output_dir)

    (input_dir / "coffee_csv" / "_a.csv").write_text(
        f"{header}Monday,Latte,1\nMonday,Latte,x\n"
    )
    audit_df = jobs.feeds_load_job(spark, str(input_dir), output_dir)
    expected = [
        ("coffee_csv", 0, f"file:{input_dir}/coffee_csv/_a.csv", 57, "loaded", 1, 1),
        ("coffee_csv", 1, f"file:{input_dir}/coffee_csv/b.csv", 27, "loaded", 0, 0),
        ("workbooks", 0, f"file:{input_dir}/workbooks/.a.xlsx", 0, "rejected", 0, 0),
    ]
    assert_same_rows(audit_df, expected)


def test_inputs_inspect(spark, data_dir):
    inputs = {
        feed.name: (feed.columns, [r[2:] for r in valid_records(data_dir, feed.name)])
        for feed in FEEDS
    }
    results = [tuple(row.values()) for row in read_input_rows(data_dir, "results")]
    inputs["results"] = (dict(jobs.results_load_job(spark, data_dir).dtypes), results)
    expected = [
        (
            name,
            i,
            column,
            dtype,
            sum(row[i] is not None for row in rows),
            len(rows),
            len(columns),
        )
        for name, (columns, rows) in inputs.items()
        for i, (column, dtype) in enumerate(columns.items())
    ]
    assert_same_rows(jobs.inputs_inspect_job(spark, data_dir), expected)
