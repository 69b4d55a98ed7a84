"""A resumable job run that reads from a data directory and writes to an output directory."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.catalog import read_feed, read_table
from tablewright.cluster import resolve_output_dir
from tablewright.filesystem import join_path
from tablewright.sources.csv_files import TIMESTAMP_FORMAT, csv_writer, read_saved_csv
from tablewright.sources.feeds import RECORD_KEY_COLUMNS, Feed
from tablewright.sources.outputs import Output, WriterFactory, parquet_writer
from tablewright.sources.quarantine import PART, LoadResult, with_partition_column

DataFrameFactory = Callable[[], DataFrame]


@dataclass(frozen=True)
class Run:
    """A job run in which each step overwrites a named :class:`Output` and returns its rows.

    Each output records the ``run_id`` that wrote it. If that matches the current run, the step
    skips building and writing its DataFrame. This lets jobs share feed loads, and lets an
    interrupted run resume when it is restarted with the same ID.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    run_id: str

    @classmethod
    def start(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> "Run":
        """Create a run with a new ID, so its steps overwrite the outputs of previous runs."""
        return cls(
            spark,
            str(data_dir),
            resolve_output_dir(spark, output_dir),
            uuid.uuid4().hex,
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def output(self, name: str) -> Output:
        return Output(self.spark, join_path(self.output_dir, name))

    def load(self, feed: Feed, source_files: DataFrame | None = None) -> LoadResult:
        """Parse a feed and write its valid and quarantined records under ``loaded/``.

        The feed's files are read from the data directory unless ``source_files`` is provided.
        """

        def validate_feed() -> DataFrame:
            files = (
                read_feed(self.spark, self.data_dir, feed)
                if source_files is None
                else source_files
            )
            return with_partition_column(feed.check(files))

        output = self._step(
            f"loaded/{feed.name}",
            validate_feed,
            lambda df: parquet_writer(df).partitionBy(PART),
        )
        return LoadResult(output.read_parquet(), RECORD_KEY_COLUMNS)

    def save(self, name: str, build_df: DataFrameFactory) -> DataFrame:
        """Write the result of ``build_df`` as Parquet and read it back."""
        return self._step(name, build_df, parquet_writer).read_parquet()

    def save_csv(
        self,
        name: str,
        build_df: DataFrameFactory,
        timestamp_format: str = TIMESTAMP_FORMAT,
    ) -> DataFrame:
        """Write the result of ``build_df`` as CSV and read it back."""
        output = self._step(name, build_df, lambda df: csv_writer(df, timestamp_format))
        return read_saved_csv(self.spark, output.folder)

    def _step(
        self, name: str, build_df: DataFrameFactory, writer: WriterFactory
    ) -> Output:
        output = self.output(name)
        if output.state().get("run_id") != self.run_id:
            output.replace(build_df(), writer, run_id=self.run_id)
        return output
