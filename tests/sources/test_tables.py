import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright import cluster
from tablewright.sources.literal import from_rows
from tablewright.sources.parquet import read_parquet
from tests.support.compare import collect_rows


@pytest.mark.parametrize("broadcast_bytes", [0, cluster.MAX_BROADCAST_BYTES])
def test_parquet_positions_span_files_and_row_groups(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", broadcast_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    for name, values in {
        "b": range(10, 3000),
        "a": range(10),
        "c": range(3000, 3001),
    }.items():
        pq.write_table(
            pa.table({"x": values}), tmp_path / f"{name}.parquet", row_group_size=400
        )
    numbered_df = read_parquet(session, tmp_path, numbered=True)
    assert sorted(collect_rows(numbered_df)) == [(x, x, x) for x in range(3001)]
    assert collect_rows(numbered_df.where("x = 2500")) == [(2500, 2500, 2500)]


def test_literal_table_has_positions_labels_and_types(spark):
    df = from_rows(
        spark,
        [[1, "a", 0.5], [None, "b", 2]],
        ["n", "Some Text", "x"],
        labels=["p", "q"],
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "string",
        "double",
    ]
    assert collect_rows(df) == [(0, "p", 1, "a", 0.5), (1, "q", None, "b", 2.0)]


@pytest.mark.parametrize(("rows", "labels"), [([[1, 2]], None), ([[1]], ["p", "q"])])
def test_from_rows_raises_on_length_mismatch(spark, rows, labels):
    with pytest.raises(ValueError, match="need"):
        from_rows(spark, rows, ["n"], labels)
