import shutil

import pytest

from tablewright.catalog import FEEDS
from tablewright.errors import MissingInputError
from tablewright.plans.batch import JOBS, run_all_jobs
from tablewright.sources.csv_files import read_csv
from tablewright.sources.feeds import RECORD_KEY_COLUMNS
from tablewright.sources.outputs import Output
from tablewright.sources.quarantine import LoadResult
from tests.support.brute_force import valid_records, rejects
from tests.support.compare import assert_same_rows, collect_rows, read_input_rows
from tests.support.expected import classified_bios, coffee_revenue, exported_bios
from tests.support.stops import stopped_at

EXPORT_SCHEMA = (
    "athlete_id bigint, name string, born_date string, born_city string, born_country string,"
    " height_cm double, weight_kg double, notes string, first_name string,"
    " birth_datetime timestamp_ntz"
)


def assert_outputs_complete(spark, data_dir, output_dir, counts_df):
    expected = {
        "coffee_revenue_job": coffee_revenue(data_dir),
        "results_load_job": [
            row.values() for row in read_input_rows(data_dir, "results")
        ],
        "workbook_load_job": valid_records(data_dir, "workbooks"),
        "bios_export_job": [row[:-1] for row in exported_bios(data_dir)[0]],
        "bios_classify_job": classified_bios(data_dir),
    }
    assert dict(collect_rows(counts_df)) == {
        name: len(rows) for name, rows in expected.items()
    }
    export_df = read_csv(spark, output_dir / "bios_export_job", EXPORT_SCHEMA)
    assert_same_rows(export_df, expected.pop("bios_export_job"))
    for name, rows in expected.items():
        assert_same_rows(Output(spark, output_dir / name).read_parquet(), rows)
    for feed in FEEDS:
        load_result = LoadResult(
            Output(spark, output_dir / "loaded" / feed.name).read_parquet(),
            RECORD_KEY_COLUMNS,
        )
        assert_same_rows(load_result.quarantine, rejects(data_dir, feed.name))


def test_restart_reruns_only_incomplete_job(spark, typical_dir, tmp_path):
    with stopped_at("bios_classify_job", committed=False):
        run_all_jobs(spark, typical_dir, tmp_path)
    counts_df = run_all_jobs(spark, typical_dir, tmp_path)
    assert_outputs_complete(spark, typical_dir, tmp_path, counts_df)
    unused_path_counts = {
        name: len(Output(spark, tmp_path / name).unused_paths()) for name in JOBS
    }
    assert unused_path_counts == dict.fromkeys(JOBS, 0) | {"bios_classify_job": 1}


def test_repeatedly_interrupted_run_overwrites_previous_outputs(
    spark, empty_dir, awkward_dir, tmp_path
):
    assert_outputs_complete(
        spark, empty_dir, tmp_path, run_all_jobs(spark, empty_dir, tmp_path)
    )
    failure_points = [
        ("coffee_csv", False),
        ("coffee_csv", True),
        ("workbook_load_job", False),
    ]
    failure_points += [
        ("malformed_dates", True),
        ("bios_export_job", False),
        ("bios_classify_job", True),
    ]
    for output, committed in failure_points:
        with stopped_at(output, committed):
            run_all_jobs(spark, awkward_dir, tmp_path)
    assert_outputs_complete(
        spark, awkward_dir, tmp_path, run_all_jobs(spark, awkward_dir, tmp_path)
    )


def test_only_incomplete_run_is_resumed(spark, empty_dir, tmp_path):
    run_ids = []

    def job(run, name):
        run_ids.append(run.run_id)
        return run.save(name, lambda: spark.range(1))

    for resume in (True, False):
        with stopped_at("only_job", committed=False):
            run_all_jobs(spark, empty_dir, tmp_path, resume, {"only_job": job})
    for _ in range(2):
        run_all_jobs(spark, empty_dir, tmp_path, to_run={"only_job": job})
    assert [run_ids.index(run_id) for run_id in run_ids] == [0, 1, 1, 3]


def test_missing_input_raises_before_writing_output(spark, awkward_dir, tmp_path):
    shutil.copytree(
        awkward_dir,
        tmp_path / "in",
        ignore=shutil.ignore_patterns("workbooks*", "results*"),
    )
    with pytest.raises(MissingInputError, match=r"\['workbooks', 'results'\]"):
        run_all_jobs(spark, tmp_path / "in", tmp_path / "out")
    assert not (tmp_path / "out").exists()
