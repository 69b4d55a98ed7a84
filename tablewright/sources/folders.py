"""Read a directory of delivered files into a deliveries DataFrame.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. Every delivery must
be loaded or reported, so this module lists the directory itself. Spark reads the visible files,
and executor tasks read the hidden ones through Arrow.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tablewright.cluster import (
    broadcast_if_small,
    create_local_df,
    create_file_packing_reader,
    create_scratch_dir,
    get_task_slots,
)
from tablewright.filesystem import (
    FileSystem,
    ListedFile,
    arrow_reaches,
    join_path,
    read_bytes,
)
from tablewright.sources.outputs import resolve_current_paths

# Target partition size and per-file open cost for packing files into tasks. Spark's defaults
# would create a task, and therefore new output files, for every 32 deliveries, however small.
TASK_BYTES = 16 << 20
OPEN_COST_BYTES = 8 << 10

# Metadata files from Spark, Hadoop and file browsers, plus in-progress uploads.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.DS_Store|\..*\.crc|.*\._COPYING_"
)
_LISTING_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "file_name": pa.string(), "length": pa.int64()}
)
_COLUMNS = ("file_id", "file_name", "content", "length")

_FilesById = dict[int, ListedFile]


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at a path or glob pattern, or in the current version of an output.

    The columns are ``file_id`` (assigned in name order), ``file_name``, ``content`` and ``length``.
    Only marker files such as ``_SUCCESS`` are excluded. Spark rejects files of 2 GiB or more. On
    storage that only Hadoop can access, hidden files are first copied sequentially to scratch space.
    """
    roots = resolve_current_paths(spark, path)
    files = FileSystem(spark, str(path))
    listed_files = sorted(
        {
            file
            for root in roots
            for file in files.walk(root, _MARKER_FILE_PATTERN.fullmatch)
        }
    )
    empty, hidden, visible = {}, {}, {}
    for file_id, file in enumerate(listed_files):
        if not file.size:
            empty[file_id] = file
        elif any(name[0] in "_." for name in file.names):
            hidden[file_id] = file
        else:
            visible[file_id] = file

    dfs = [_scan(spark, roots, visible, [file.path for file in visible.values()])]
    if empty:
        dfs.append(
            create_local_df(spark, _build_listing_table(empty)).withColumn(
                "content", F.lit(b"")
            )
        )
    if hidden:
        is_arrow_readable = arrow_reaches(next(iter(hidden.values())).path)
        dfs.append(
            _read_hidden_files(spark, hidden)
            if is_arrow_readable
            else _scan_copies(spark, files, hidden)
        )
    return reduce(DataFrame.union, [df.select(*_COLUMNS) for df in dfs])


def _build_listing_table(numbered: _FilesById) -> pa.Table:
    files = numbered.values()
    columns = [
        list(numbered),
        [file.path for file in files],
        [file.size for file in files],
    ]
    return pa.table(columns, schema=_LISTING_SCHEMA)


def _scan(
    spark: SparkSession,
    roots: Sequence[str],
    numbered: _FilesById,
    paths: Sequence[str],
) -> DataFrame:
    """Read each file in ``numbered`` with Spark, from its entry in ``paths`` under ``roots``."""
    listing = (
        _build_listing_table(numbered)
        .drop("length")
        .append_column("path", pa.array(paths, pa.string()))
    )
    listing_df = broadcast_if_small(create_local_df(spark, listing), listing.nbytes)
    reader = create_file_packing_reader(spark, TASK_BYTES, OPEN_COST_BYTES)
    contents_df = reader.load(list(roots), "binaryFile", recursiveFileLookup=True)
    # A join inherits the SparkSession of its left side, which must be the caller's session.
    return listing_df.join(contents_df, "path")


def _scan_copies(
    spark: SparkSession, files: FileSystem, hidden: _FilesById
) -> DataFrame:
    scratch_dir = create_scratch_dir(spark)
    copied_paths = [
        files.copy(file.path, join_path(scratch_dir, str(file_id)))
        for file_id, file in hidden.items()
    ]
    return _scan(spark, [scratch_dir], hidden, copied_paths)


def _read_hidden_files(spark: SparkSession, hidden: _FilesById) -> DataFrame:
    read_costs = [file.size + OPEN_COST_BYTES for file in hidden.values()]
    task_bytes = min(TASK_BYTES, sum(read_costs) // get_task_slots(spark) + 1)
    partition_ids = [
        offset // task_bytes for offset in accumulate(read_costs[:-1], initial=0)
    ]
    listing = _build_listing_table(hidden).append_column(
        "task", pa.array(partition_ids, pa.int32())
    )
    partitioned_df = create_local_df(spark, listing).repartitionById(
        partition_ids[-1] + 1, "task"
    )
    return partitioned_df.withColumn(
        "content", F.arrow_udf(_read_file_contents, BinaryType())("file_name")
    )


def _read_file_contents(paths: pa.Array) -> pa.Array:
    return pa.array(map(read_bytes, paths.to_pylist()), pa.binary())
