"""Cluster utilities for shared storage, parallelism and broadcast joins."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.errors import SharedDirError
from tablewright.filesystem import FileSystem, join_path

SHARED_DIR_CONF = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BROADCAST_BYTES = 128 << 20

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session that names none gets a temporary folder, for as long as it runs.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise SharedDirError(f"set {SHARED_DIR_CONF} to a folder on shared storage")
    parent = f"file:{tempfile.gettempdir()}"
    sc.setCheckpointDir(
        FileSystem(spark, parent).create_session_folder(parent, "tablewright")
    )
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None = None, *names: str
) -> str:
    """Append ``names`` to ``output_dir``, or to a unique path in the shared directory if unset."""
    root = output_dir or join_path(get_shared_dir(spark), f"output-{uuid.uuid4().hex}")
    return join_path(root, *names)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory on shared storage. It is removed when the application exits."""
    parent = get_shared_dir(spark)
    return FileSystem(spark, parent).create_session_folder(parent, "scratch")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so multi-pass plans compute it only once.

    Unlike a cache, the data survives executor loss. It is removed when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    path = join_path(scratch_dir, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = scratch_dir
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. No-op for any other DataFrame."""
    if scratch_dir := _MATERIALIZED_PATHS.pop(df, None):
        FileSystem(df.sparkSession, scratch_dir).remove(scratch_dir)


def create_local_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Create a DataFrame from a small Arrow table. Naive timestamps become ``timestamp_ntz``."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for a shuffle of unknown size."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def create_file_packing_reader(
    spark: SparkSession, task_bytes: int, open_cost_bytes: int
) -> DataFrameReader:
    """Create a reader that caps partition size and file open cost, keeping lower session values.

    Spark reads both settings from the session that created the scan, so they are set on a clone.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    sql_conf = cloned_session._jsparkSession.sessionState().conf()
    task_bytes = min(task_bytes, sql_conf.filesMaxPartitionBytes())
    open_cost_bytes = min(open_cost_bytes, sql_conf.filesOpenCostInBytes())
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    cloned_session.conf.set("spark.sql.files.openCostInBytes", open_cost_bytes)
    return cloned_session.read


def limit_arrow_batches(spark: SparkSession, n_bytes: int) -> None:
    """Cap the session's Arrow batch size at about ``n_bytes``, keeping any lower existing limit.

    Both the JVM and the Python worker buffer batches off-heap and are slow to release that
    memory. A row larger than the limit is still sent intact.
    """
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(ARROW_BATCH_BYTES_CONF, min(n_bytes, current_limit))


def count_input_splits(df: DataFrame) -> int:
    """Return the number of input partitions in a batch scan."""
    return df.rdd.getNumPartitions()


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether a scan would leave at least half the task slots idle.

    Always true for streams, because micro-batches tend to have few input splits.
    """
    return df.isStreaming or 2 * count_input_splits(df) <= get_task_slots(
        df.sparkSession
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all task slots before expensive work, if its parallelism is low."""
    return (
        df.repartition(get_task_slots(df.sparkSession))
        if has_low_parallelism(df)
        else df
    )


def broadcast_if_small(
    df: DataFrame, n_bytes: int | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join.

    If ``n_bytes`` is not given, one extra pass estimates it conservatively from the JSON row size.
    """
    if n_bytes is None:
        (n_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (
        F.broadcast(df) if (n_bytes or 0) <= (max_bytes or MAX_BROADCAST_BYTES) else df
    )
