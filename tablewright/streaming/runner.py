"""Runner for streaming jobs, each with its own checkpoint and output directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.catalog import require_inputs, stream_feed, stream_table
from tablewright.cluster import resolve_output_dir, get_shuffle_partitions
from tablewright.errors import CheckpointError
from tablewright.filesystem import FileSystem, join_path
from tablewright.sources.feeds import Feed
from tablewright.sources.outputs import Output
from tablewright.sources.quarantine import PART, LoadResult, with_partition_column
from tablewright.streaming.merged_table import MergedTable

_BATCH_BYTES_PER_TASK = 256 << 20
_TABLE = "table"


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and compaction settings for a streaming query.

    Each micro-batch reads at least one file and about ``batch_bytes``, by default enough to saturate
    the cluster. Without an ``interval``, the query stops after processing all available input. With
    one, such as ``"1 minute"``, it polls until it is stopped.

    With ``compact``, the affected buckets of a merged table are compacted after the query ends, so
    that any Parquet reader can use the table. Otherwise readers must merge on read.
    """

    batch_bytes: int | None = None
    interval: str | None = None
    compact: bool = True


AVAILABLE_NOW = Pace()


class StreamJob:
    """The inputs, checkpoint and outputs of the streaming job at ``<output_dir>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        trigger_config: Pace,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = resolve_output_dir(spark, output_dir, name)
        self._pace = trigger_config
        self._batch_bytes = (
            trigger_config.batch_bytes
            or get_shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
        )
        self._checkpoint = join_path(self._folder, "checkpoint")

        # Without a checkpoint, batch IDs restart at 0 and the table would treat them as committed.
        fs = FileSystem(spark, self._folder)
        if fs.exists(join_path(self._folder, _TABLE)) and not fs.exists(
            self._checkpoint
        ):
            raise CheckpointError(
                f"{self._folder} has a table but no checkpoint; use a new folder"
            )
        fs.create_folder(self._checkpoint)

    def table(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        require_inputs(self._spark, self._data_dir, [name])
        return stream_table(self._spark, self._data_dir, name, self._batch_bytes)

    def deliveries(self, feed: Feed) -> DataFrame:
        """Read a feed's input files as a stream."""
        require_inputs(self._spark, self._data_dir, [feed.name])
        return stream_feed(self._spark, self._data_dir, feed, self._batch_bytes)

    def output(self, name: str = _TABLE) -> Output:
        return Output(self._spark, join_path(self._folder, name))

    def layout(self, layout_factory: Callable[[], object]) -> object:
        """Return the table's bucket layout, a JSON value computed and persisted on the first run."""
        layout_output = self.output("layout")
        if not layout_output.state():
            layout_output.commit([], layout=layout_factory())
        return layout_output.state()["layout"]

    def append(self, validated_df: DataFrame, key_columns: Sequence[str]) -> LoadResult:
        """Append a validated stream to the table. Spark's file sink commits each batch exactly once."""
        df = with_partition_column(validated_df)
        path = join_path(self._folder, _TABLE)
        self._run(
            df.writeStream.format("parquet").partitionBy(PART).option("path", path)
        )
        return LoadResult(self._spark.read.schema(df.schema).parquet(path), key_columns)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` on each micro-batch. An interrupted batch is replayed on restart."""
        self._run(stream_df.writeStream.outputMode(mode).foreachBatch(handler))

    def finish(self, table: MergedTable) -> DataFrame:
        """Read a merged table after the query has ended, compacting it first if configured."""
        if self._pace.compact:
            table.compact()
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", self._checkpoint)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
