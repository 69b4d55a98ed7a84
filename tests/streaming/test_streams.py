"""Tests for streaming jobs with multiple micro-batches, out-of-order input and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright import streaming
from tablewright.catalog import SCHEMAS
from tablewright.cli import discover_jobs
from tablewright.errors import CheckpointError, MissingInputError
from tablewright.sources.feeds import RECORD_KEY_COLUMNS
from tablewright.sources.outputs import Output
from tablewright.sources.quarantine import LoadResult
from tablewright.streaming import athletes, sales
from tablewright.streaming.runner import Pace
from tests.support.brute_force import files_of, valid_records, rejects
from tests.support.compare import assert_same_rows, run_sql
from tests.support.datasets import awkward_tables, write_file
from tests.support.expected import price_and_revenue
from tests.support.stops import stopped_at

ONE_FILE_AT_A_TIME = Pace(batch_bytes=1, compact=False)


class StreamFeeder:
    """Feeds a table to a streaming job as three files, each of which may mix early and late rows."""

    def __init__(self, spark, base_dir, job, name):
        self.input_dir = base_dir / "in"
        self.output_dir = base_dir / "out"
        self.run = lambda: job(
            spark, str(self.input_dir), str(self.output_dir), ONE_FILE_AT_A_TIME
        )
        self._name = name

    def deliver(self, *file_indices):
        table = awkward_tables()[self._name]
        for index in file_indices:
            write_file(
                self.input_dir,
                self._name,
                index,
                table.take(list(range(index, len(table), 3))),
            )

    def run_with_a_replayed_batch(self):
        """Simulate a crash between the first batch's sink write and checkpoint commit, then resume."""
        self.deliver(2)
        self.run()
        commits = list(self.output_dir.glob("*/checkpoint/commits/*"))
        assert commits
        for commit in commits:
            commit.unlink()
        self.deliver(0, 1)
        return self.run()

    def run_with_stops(self):
        """Interrupt the job just before and just after the table commit, then resume."""
        self.deliver(0)
        self.run()
        self.deliver(2, 1)
        for committed in (False, True):
            with stopped_at("table", committed):
                self.run()
        return self.run()


def priced_records(data_dir):
    return [
        (*sale, *price_and_revenue(*sale[-2:]))
        for sale in valid_records(data_dir, "coffee_csv")
    ]


def latest_workbook_records(data_dir):
    latest_by_name = {
        file.file_name: file
        for file in files_of(data_dir, "workbooks")
        if not file.fault
    }
    return [
        (name, f.file_id, record_no, *values)
        for name, f in latest_by_name.items()
        for record_no, values in f.good.items()
    ]


def test_coffee_files_in_one_batch(spark, data_dir):
    assert_same_rows(
        sales.price_arriving_files(spark, data_dir), priced_records(data_dir)
    )


def test_workbooks_in_one_batch(spark, data_dir):
    assert_same_rows(
        athletes.current_workbook_results(spark, data_dir),
        latest_workbook_records(data_dir),
    )


def test_coffee_files_are_stored_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, sales.price_arriving_files, "coffee_csv")
    assert_same_rows(feeder.run_with_a_replayed_batch(), priced_records(awkward_dir))
    load_result = LoadResult(
        spark.read.parquet(f"{feeder.output_dir}/priced_sales/table"),
        RECORD_KEY_COLUMNS,
    )
    assert_same_rows(load_result.quarantine, rejects(awkward_dir, "coffee_csv"))


def test_bios_are_stored_or_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, athletes.enrich_arriving_bios, "bios")
    enriched_sql = athletes.ENRICH_ARRIVING_BIOS_SQL
    assert_same_rows(
        feeder.run_with_a_replayed_batch(), run_sql(awkward_dir, enriched_sql)
    )
    quarantine_sql = f"""
        SELECT row_id, 'malformed_date', 'born_date', born_date
        FROM bios ANTI JOIN ({enriched_sql}) USING (row_id)
    """
    load_result = LoadResult(
        spark.read.parquet(f"{feeder.output_dir}/enriched_bios/table"), ["row_id"]
    )
    assert_same_rows(load_result.quarantine, run_sql(awkward_dir, quarantine_sql))


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        pytest.param(
            sales.daily_revenue, "coffee", sales.DAILY_REVENUE_SQL, id="daily_revenue"
        ),
        pytest.param(
            athletes.running_profile, "bios", athletes.RUNNING_PROFILE_SQL, id="profile"
        ),
    ],
)
def test_aggregates_count_each_batch_exactly_once(
    spark, awkward_dir, tmp_path, job, name, sql
):
    assert_same_rows(
        StreamFeeder(spark, tmp_path, job, name).run_with_stops(),
        run_sql(awkward_dir, sql),
    )


def test_late_and_duplicate_edits_do_not_change_result(spark, awkward_dir, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, sales.current_sales, "coffee_edits")
    write_file(feeder.input_dir, "coffee", 0, awkward_tables()["coffee"])
    assert_same_rows(
        feeder.run_with_stops(), run_sql(awkward_dir, sales.CURRENT_SALES_SQL)
    )
    quarantine_df = Output(
        spark, feeder.output_dir / "current_sales/quarantine"
    ).read_parquet()
    missing_label_sql = (
        "SELECT *, 'missing_label' FROM coffee_edits WHERE row_id IS NULL"
    )
    assert_same_rows(quarantine_df, run_sql(awkward_dir, missing_label_sql))


def test_keeps_latest_valid_workbook_per_file_name(spark, awkward_dir, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, athletes.current_workbook_results, "workbooks"
    )
    assert_same_rows(feeder.run_with_stops(), latest_workbook_records(awkward_dir))
    quarantine_df = Output(
        spark, feeder.output_dir / "workbook_results/quarantine"
    ).read_parquet()
    assert_same_rows(quarantine_df.drop("file_name"), rejects(awkward_dir, "workbooks"))


def test_polling_stream_ingests_new_files_until_stopped(spark, awkward_dir, tmp_path):
    coffee = awkward_tables()["coffee"]
    source_dir = tmp_path / "in" / "coffee.parquet"
    write_file(tmp_path, "coffee", 0, coffee.slice(0, 500))
    write_file(tmp_path, "coffee", 1, coffee.slice(500))
    source_dir.mkdir(parents=True)
    output = Output(spark, tmp_path / "out/daily_revenue/table")

    with ThreadPoolExecutor() as pool:
        trigger = Pace(interval="200 milliseconds")
        future = pool.submit(
            sales.daily_revenue, spark, source_dir.parent, tmp_path / "out", trigger
        )
        for batch_id, file in enumerate(
            sorted((tmp_path / "coffee.parquet").iterdir())
        ):
            file.rename(source_dir / file.name)
            deadline = time.monotonic() + 60
            while (
                output.state().get("batch_id") != batch_id
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert_same_rows(future.result(), run_sql(awkward_dir, sales.DAILY_REVENUE_SQL))


@pytest.mark.parametrize("name", discover_jobs(streaming))
def test_stream_starts_without_input_files(spark, tmp_path, name):
    for table_name in SCHEMAS:
        (tmp_path / f"{table_name}.parquet").mkdir()
    result_df = discover_jobs(streaming)[name](spark, tmp_path)
    assert result_df.count() == (2 if name == "running_profile" else 0)


def test_existing_table_without_checkpoint_raises(spark, empty_dir, tmp_path):
    athletes.enrich_arriving_bios(spark, empty_dir, tmp_path / "out")
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "out", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(CheckpointError):
        athletes.enrich_arriving_bios(spark, empty_dir, tmp_path / "copy")


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (sales.price_arriving_files, "coffee_csv"),
        (athletes.current_workbook_results, "workbooks"),
    ],
)
def test_raw_file_folder_raises_missing_input_error(spark, tmp_path, job, name):
    (tmp_path / name).mkdir()
    with pytest.raises(MissingInputError, match=f"{name}.parquet"):
        job(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "name", "changes"),
    [
        (sales.current_sales, "coffee_edits", {"edit_id": 2**62, "row_id": 5}),
        (sales.daily_revenue, "coffee", {"row_id": 2**62}),
        (athletes.current_workbook_results, "workbooks", {"file_id": 2**62}),
    ],
)
def test_late_row_rewrites_only_its_bucket(
    spark, typical_dir, tmp_path, job, name, changes
):
    tables = {
        table_name: pq.read_table(f"{typical_dir}/{table_name}.parquet")
        for table_name in ("coffee", name)
    }
    for table_name, table in tables.items():
        write_file(tmp_path, table_name, 0, table)
    job(spark, tmp_path, tmp_path / "out")
    output = Output(spark, next(tmp_path.glob("out/*/table")))

    def snapshot_files():
        files = (
            file for path in output.paths() for file in Path(path).glob("*.parquet")
        )
        return {(file, file.stat().st_mtime_ns) for file in files}

    before = snapshot_files()
    late_row = tables[name][:1].to_pylist()[0] | changes
    write_file(tmp_path, name, 1, pa.Table.from_pylist([late_row], tables[name].schema))
    incremental_df = job(spark, tmp_path, tmp_path / "out")
    assert (
        len(before) >= 4
        and len(before - snapshot_files()) == len(snapshot_files() - before) == 1
    )
    assert_same_rows(incremental_df, job(spark, tmp_path))
