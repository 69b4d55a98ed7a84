"""Output directories whose contents are replaced atomically.

Spark's overwrite mode deletes the old files before it writes the new ones, so a job that fails
midway leaves neither version. Here every write goes to a new subdirectory, and a small versioned
commit file then lists the active subdirectories. Readers see either the old or the new version,
never a mix, and an incomplete write is never referenced::

    revenue/_commits/0000000002.json     {"parts": ["data-7f3a..."], "schema": {...}}
    revenue/data-7f3a.../part-*.parquet

Committing version N expires version N-2, so in-flight reads of N-1 can finish. The expired
version's subdirectories and commit file are deleted only if this process wrote them. Data from
earlier runs is never deleted: :meth:`Output.unused_paths` lists it for a retention policy.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tablewright.errors import MissingInputError
from tablewright.filesystem import FileSystem, join_path

_COMMITS_DIR = "_commits"
_PART_PREFIX = "data-"

# Subdirectories and commit files (with their parts) that this process created and may delete.
_OWN_SUBFOLDERS: set[str] = set()
_OWN_COMMITS: dict[str, frozenset[str]] = {}

WriterFactory = Callable[[DataFrame], DataFrameWriter]


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet")


class Output:
    """A versioned output directory with atomic commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.files = FileSystem(spark, self.folder)
        self._commits = join_path(self.folder, _COMMITS_DIR)

    def state(self) -> dict:
        """Return the latest commit's ``parts`` and metadata, or an empty dict if there is none."""
        name = self.files.last_name(self._commits, "*.json")
        return (
            json.loads(self.files.read_text(join_path(self._commits, name)))
            if name
            else {}
        )

    def write_part(
        self, rows: DataFrame, writer_factory: WriterFactory = parquet_writer
    ) -> str:
        """Write rows to a new subdirectory and return its name. It is invisible until committed."""
        part = _PART_PREFIX + uuid.uuid4().hex
        writer_factory(rows).save(self.path(part))
        _OWN_SUBFOLDERS.add(self.path(part))
        return part

    def commit(self, parts: Sequence[str], **notes: object) -> None:
        """Commit ``parts`` (written subdirectories or their partitions) as the entire output."""
        latest_commit = self.files.last_name(self._commits, "*.json")
        version = int(latest_commit.removesuffix(".json")) + 1 if latest_commit else 1
        payload = json.dumps({"parts": list(parts), **notes})
        self.files.create_text(self._commit_path(version), payload)
        _OWN_COMMITS[self._commit_path(version)] = frozenset(parts)
        self._retire(version - 2)

    def replace(
        self,
        rows: DataFrame,
        writer_factory: WriterFactory = parquet_writer,
        **notes: object,
    ) -> str:
        """Overwrite the output with ``rows``, record their schema and return the new part's path."""
        part = self.write_part(rows, writer_factory)
        self.commit([part], schema=rows.schema.jsonValue(), **notes)
        return self.path(part)

    def path(self, part: str) -> str:
        return join_path(self.folder, part)

    def paths(self) -> list[str]:
        """Return the paths of the parts in the current version."""
        return [self.path(part) for part in self._committed()["parts"]]

    def schema(self) -> StructType:
        """Return the committed schema, which cannot always be inferred from the data files."""
        return StructType.fromJson(self._committed()["schema"])

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, including any in progress."""
        current_parts = set(self.state().get("parts", []))
        active_subfolders = set(map(_get_subfolder, current_parts))
        unused_parts = []
        for name in self.files.names(self.folder, f"{_PART_PREFIX}*"):
            if name not in active_subfolders:
                unused_parts.append(name)
            elif name not in current_parts:
                unused_parts += [
                    part for part in self.partitions(name) if part not in current_parts
                ]
        return list(map(self.path, unused_parts))

    def partitions(self, part: str) -> list[str]:
        """List the partitions of a written subdirectory. Each can be committed independently."""
        return [f"{part}/{name}" for name in self.files.names(self.path(part), "*=*")]

    def read_parquet(self) -> DataFrame:
        """Read the current version of a Parquet output."""
        state = self._committed()
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.parquet(*map(self.path, state["parts"]))

    def _committed(self) -> dict:
        state = self.state()
        if not state:
            raise MissingInputError(f"nothing has been written to {self.folder}")
        return state

    def _commit_path(self, version: int) -> str:
        return join_path(self._commits, f"{version:010d}.json")

    def _retire(self, version: int) -> None:
        """Delete this process's files for ``version``, except those the next two versions use."""
        expired_commit, *later_commits = (
            self._commit_path(version + offset) for offset in range(3)
        )
        if not _OWN_COMMITS.keys() >= {expired_commit, *later_commits}:
            return
        retained_parts = {
            part for commit in later_commits for part in _OWN_COMMITS[commit]
        }
        active_subfolders = set(map(_get_subfolder, retained_parts))
        for part in _OWN_COMMITS.pop(expired_commit) - retained_parts:
            subfolder = self.path(_get_subfolder(part))
            if subfolder not in _OWN_SUBFOLDERS:
                continue
            if _get_subfolder(part) in active_subfolders:
                self.files.remove(self.path(part))
            else:
                self.files.remove(subfolder)
                _OWN_SUBFOLDERS.remove(subfolder)
        self.files.remove(expired_commit)


def resolve_current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the committed part paths if ``path`` is an :class:`Output`, otherwise ``[path]``."""
    output = Output(spark, path)
    state = output.state()
    return [output.path(part) for part in state["parts"]] if state else [str(path)]


def _get_subfolder(part: str) -> str:
    return part.partition("/")[0]
