"""Tests for reading hidden files, which Spark's readers skip, and folders of many small files."""

from unittest.mock import Mock

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME

from tablewright.cluster import (
    create_file_packing_reader,
    count_input_splits,
    get_task_slots,
)
from tablewright.filesystem import FileSystem, arrow_reaches
from tablewright.sources import folders
from tests.support.compare import assert_same_rows, get_physical_plan

FILE_CONTENTS = {
    ".a 50%+#?.csv": b"dot",
    "_b.csv.gz": b"not unpacked",
    "_empty.csv": b"",
    "_late/c.csv": b"\x00\xff",
    "_d=1.csv": b"seen by both",
    "e.csv": b"plain",
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILE_CONTENTS.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


def expected_file_rows(folder):
    return [
        (file_id, f"file:{folder}/{name}", content, len(content))
        for file_id, (name, content) in enumerate(sorted(FILE_CONTENTS.items()))
    ]


def test_hidden_files_are_read_by_multiple_tasks_without_copying(
    spark, folder, monkeypatch
):
    monkeypatch.delattr(FileSystem, "copy")
    monkeypatch.setattr(folders, "TASK_BYTES", 2 * folders.OPEN_COST_BYTES)
    assert_same_rows(
        folders.read_deliveries(spark, str(folder)), expected_file_rows(folder)
    )


def test_hidden_files_are_copied_on_hadoop_only_filesystems(spark, folder, monkeypatch):
    assert not arrow_reaches(f"viewfs://cluster{folder}/e.csv")
    monkeypatch.setattr(folders, "arrow_reaches", lambda path: False)
    assert_same_rows(
        folders.read_deliveries(spark, str(folder)), expected_file_rows(folder)
    )


def test_selecting_file_metadata_prunes_content_column(spark, folder):
    metadata_df = folders.read_deliveries(spark, str(folder)).select(
        "file_name", "length"
    )
    assert "content" not in get_physical_plan(metadata_df).replace(str(folder), "")


def write_small_files(folder, names):
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(name.encode())


def test_listing_jvm_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    fs = FileSystem(spark, str(tmp_path))
    client = spark._jvm._gateway_client
    monkeypatch.setattr(client, "send_command", Mock(wraps=client.send_command))

    def count_jvm_calls(n_files):
        folder = tmp_path / str(n_files)
        write_small_files(folder, [f"{n // 5}/{n}.csv" for n in range(n_files)])
        client.send_command.reset_mock()
        assert len(list(fs.walk(str(folder), lambda name: False))) == n_files
        commands = [call.args[0] for call in client.send_command.call_args_list]
        return sum(not command.startswith(MEMORY_COMMAND_NAME) for command in commands)

    assert count_jvm_calls(5) >= count_jvm_calls(300)


def test_listing_preserves_special_characters_and_skips_only_below_glob_matches(
    spark, tmp_path
):
    special_name = "a, b;\\n\n%20.csv"
    write_small_files(
        tmp_path,
        ["old/b.csv", "old/old/c.csv", f"old/new/{special_name}", "one.csv", "x"],
    )
    fs = FileSystem(spark, str(tmp_path))
    assert sorted(fs.walk(f"{tmp_path}/o*", lambda name: name == "old")) == [
        (f"file:{tmp_path}/old/b.csv", 9, ("b.csv",)),
        (
            f"file:{tmp_path}/old/new/{special_name}",
            8 + len(special_name),
            ("new", special_name),
        ),
        (f"file:{tmp_path}/one.csv", 7, ("one.csv",)),
    ]
    assert not list(fs.walk(f"{tmp_path}/none*", lambda name: False))


@pytest.mark.parametrize("prefix", ["", "_"])
def test_small_files_are_packed_into_one_task_per_slot(spark, tmp_path, prefix):
    names = [f"{prefix}{n:04d}.csv" for n in range(1000)]
    write_small_files(tmp_path, names)
    files_df = folders.read_deliveries(spark, str(tmp_path))
    assert count_input_splits(files_df) == get_task_slots(spark)
    assert_same_rows(
        files_df,
        [
            (n, f"file:{tmp_path}/{name}", name.encode(), len(name))
            for n, name in enumerate(names)
        ],
    )


def test_file_packing_respects_task_size_limit(spark, tmp_path):
    write_small_files(tmp_path, [f"{n:04d}.csv" for n in range(100)])
    reader = create_file_packing_reader(spark, task_bytes=100, open_cost_bytes=2)
    assert count_input_splits(reader.load(str(tmp_path), "binaryFile")) == 10


def test_reading_folder_does_not_modify_session(spark, folder):
    original_conf = spark.conf.getAll
    files_df = folders.read_deliveries(spark, str(folder))
    assert spark.conf.getAll == original_conf
    assert spark.sql("SELECT * FROM {found}", found=files_df).count() == len(
        FILE_CONTENTS
    )
