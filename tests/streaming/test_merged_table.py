import pytest
from pyspark.sql import functions as F

from tablewright.errors import CheckpointError
from tablewright.sources.outputs import Output
from tablewright.sources.parquet import read_parquet
from tablewright.streaming.merged_table import BUCKET, MergedTable
from tests.support.compare import collect_rows


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def in_four_buckets(rows):
    return rows.withColumn(BUCKET, F.col("id") % 4)


def make_unit_counts_df(spark, n_keys):
    return spark.range(n_keys).withColumn("n", F.lit(1).cast("bigint"))


def test_small_batches_are_compacted_without_rewriting_large_part(spark, tmp_path):
    output = Output(spark, tmp_path)
    table = MergedTable(output, make_unit_counts_df(spark, 1).schema, add_up)
    assert collect_rows(table.read()) == []
    table.start_from(make_unit_counts_df(spark, 50_000))
    (large_part_path,) = output.paths()

    for batch_id in range(6):
        table.add(make_unit_counts_df(spark, 3), batch_id)
    assert output.paths()[0] == large_part_path and len(output.paths()) <= 3
    assert sorted(collect_rows(table.read().groupBy("n").count())) == [
        (1, 49_997),
        (7, 3),
    ]

    table.add(make_unit_counts_df(spark, 50_000), 6)
    assert len(output.paths()) == 1
    assert sorted(collect_rows(output.read_parquet().groupBy("n").count())) == [
        (2, 49_997),
        (8, 3),
    ]


def test_initial_load_and_batch_writes_are_idempotent(spark, tmp_path):
    table = MergedTable(
        Output(spark, tmp_path), make_unit_counts_df(spark, 1).schema, add_up
    )
    for _ in range(2):
        table.start_from(make_unit_counts_df(spark, 1))
        table.add(make_unit_counts_df(spark, 1), 0)
    assert collect_rows(table.read()) == [(0, 2)]


def test_compacted_table_is_plain_parquet_and_skips_replayed_batches(spark, tmp_path):
    output = Output(spark, tmp_path)
    table = MergedTable(output, make_unit_counts_df(spark, 1).schema, add_up)
    table.start_from(make_unit_counts_df(spark, 50_000))
    for _ in range(2):
        table.add(make_unit_counts_df(spark, 1), 0)
        table.compact()
    assert collect_rows(output.read_parquet().where("id = 0")) == [(0, 2)]


def test_batch_id_reset_raises_checkpoint_error(spark, tmp_path):
    table = MergedTable(
        Output(spark, tmp_path), make_unit_counts_df(spark, 1).schema, add_up
    )
    table.add(make_unit_counts_df(spark, 1), 5)
    with pytest.raises(CheckpointError):
        table.add(make_unit_counts_df(spark, 1), 0)


def test_repeated_compaction_of_one_bucket_uses_bounded_storage(spark, tmp_path):
    output = Output(spark, tmp_path)
    table = MergedTable(
        output, make_unit_counts_df(spark, 1).schema, add_up, in_four_buckets
    )
    table.start_from(make_unit_counts_df(spark, 50_000))
    unchanged_paths = output.paths()[1:]
    for batch_id in range(5):
        table.add(make_unit_counts_df(spark, 1), batch_id)
        table.compact()
    assert output.paths()[:-1] == unchanged_paths
    assert (
        len(output.unused_paths()) == 2
        and len(list(tmp_path.glob("_commits/*.json"))) == 2
    )
    assert sorted(collect_rows(output.read_parquet().groupBy("n").count())) == [
        (1, 49_999),
        (6, 1),
    ]


def test_table_without_buckets_reads_as_empty(spark, tmp_path):
    table = MergedTable(
        Output(spark, tmp_path),
        make_unit_counts_df(spark, 1).schema,
        add_up,
        in_four_buckets,
    )
    table.add(make_unit_counts_df(spark, 0), 0)
    assert collect_rows(read_parquet(spark, tmp_path).select("id", "n")) == []
