"""Corpus sharding using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniformly random permutation
of all rows, which is split into contiguous, evenly sized shards.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.catalog import read_table
from tablewright.cluster import resolve_output_dir
from tablewright.llm.rows import (
    with_duplicate_index,
    row_digest,
    unnest_columns,
    nest_columns,
)
from tablewright.llm.steps import materialize_step
from tablewright.llm.texts import text_bytes
from tablewright.operators.positions import with_running_total
from tablewright.sources.outputs import Output

BUCKET_BYTES = 16 << 20
MAX_TASKS = 200_000

# Estimated size of a row in a bucket, excluding its text.
_ROW_OVERHEAD_BYTES = 128


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row; with fewer rows than shards, the last shards are empty.
    The order depends only on row content and the arguments. Rows with nulls are treated like any
    other, and duplicate rows are shuffled independently of each other.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = with_duplicate_index(
        nest_columns(docs, digest=row_digest(docs), size=F.length(text_bytes()))
    )
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "digest", "copy"))
    row_hashes = materialize_step(rows.select("draw", "size"))
    n_rows, n_bytes = row_hashes.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    n_buckets = max(1, ceil((n_bytes + n_rows * _ROW_OVERHEAD_BYTES) / bucket_bytes))
    bucket = F.pmod("draw", F.lit(n_buckets)).cast("int").alias("bucket")
    bucket_counts = materialize_step(row_hashes.groupBy(bucket).count())
    bucket_offsets = with_running_total(
        bucket_counts, "bucket", F.col("count"), "start", n_buckets
    )

    def shuffle_bucket(bucket_rows: pa.Table, bucket_info: pa.Table) -> pa.Table:
        # Rows arrive in arbitrary order. Sort first so that task retries are deterministic.
        sort_keys = [("digest", "ascending"), ("copy", "ascending")]
        indices = pc.sort_indices(bucket_rows, sort_keys=sort_keys).to_numpy().copy()
        # NumPy's shuffle is Fisher-Yates.
        np.random.default_rng(
            [seed % 2**64, bucket_info["bucket"][0].as_py()]
        ).shuffle(indices)
        positions = bucket_info["start"][0].as_py() + np.arange(len(indices))
        return pa.table(
            [bucket_rows["row"].take(indices), positions],
            schema=to_arrow_schema(schema),
        )

    bucketed = rows.select("row", "digest", "copy", bucket)
    schema = bucketed.select("row", F.col("copy").alias("position")).schema.toNullable()
    cogrouped = _group_by_bucket(bucketed, n_buckets).cogroup(
        _group_by_bucket(bucket_offsets, n_buckets)
    )
    shard, slot = _compute_shard_and_slot(F.col("position"), n_rows, n_shards)
    return unnest_columns(
        cogrouped.applyInArrow(shuffle_bucket, schema), shard=shard, slot=slot
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of :func:`assign_shards` as Parquet partitioned by shard, and read it back.

    Each file is sorted by slot. Larger buckets produce larger files.
    """
    output = Output(docs.sparkSession, output_dir)
    sharded = assign_shards(docs, n_shards, seed, bucket_bytes)
    output.replace(
        sharded.sortWithinPartitions("shard", "slot"),
        lambda df: df.write.format("parquet").partitionBy("shard"),
    )
    return output.read_parquet()


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 16 shuffled shards and return each document's shard, slot and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(
        docs, resolve_output_dir(spark, output_dir, "shards"), n_shards=16
    ).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by bucket, assigning buckets to tasks round-robin to avoid hash partitioning skew."""
    return df.repartitionById(min(n_buckets, MAX_TASKS), "bucket").groupBy("bucket")


def _compute_shard_and_slot(
    position: Column, n_rows: int, n_shards: int
) -> tuple[Column, Column]:
    """Map a position to its shard and slot. The first ``n_rows % n_shards`` shards get an extra row."""
    base_size, n_larger_shards = divmod(n_rows, n_shards)
    in_larger_shard = position < n_larger_shards * (base_size + 1)
    adjusted_position = F.when(in_larger_shard, position).otherwise(
        position - n_larger_shards
    )
    shard_size = F.when(in_larger_shard, base_size + 1).otherwise(base_size)
    return (
        F.call_function("div", adjusted_position, shard_size).cast("int"),
        adjusted_position % shard_size,
    )
