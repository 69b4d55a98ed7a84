"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{},"
# Captures scheme, authority and path. Hadoop prints paths without percent-encoding.
_URI_PATTERN = re.compile(r"(?:([^:/]+):(?://([^/]*))?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"": "file", "s3a": "s3"}
# Delimiter for passing many values between Python and the JVM as one string, in a single call.
_SEPARATOR = "\0"


def join_path(base: str, *parts: str) -> str:
    """Append ``parts`` to a local path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and a path within it.

    Python workers need this because they have no Hadoop client.
    """
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups("")
    fs, root = _get_arrow_filesystem(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return fs, root.rstrip("/") + uri_path


def arrow_reaches(path: str) -> bool:
    """Return whether Arrow supports the storage and can find the file without the Hadoop config."""
    try:
        fs, arrow_path = resolve_arrow_path(path)
        return fs.get_file_info(arrow_path).is_file
    except (pa.ArrowException, OSError):
        return False


def read_bytes(path: str) -> bytes:
    """Read the contents of a file that is accessible to Arrow (see :func:`arrow_reaches`)."""
    fs, arrow_path = resolve_arrow_path(path)
    with fs.open_input_file(arrow_path) as stream:
        return stream.read()


@cache
def _get_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(uri)


class ListedFile(NamedTuple):
    """A file in a listing. ``names`` holds its path components relative to the listed directory."""

    path: str
    size: int
    names: tuple[str, ...]


class FileSystem:
    """Wrapper for the file system of ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._tools = self._jvm.org.apache.hadoop.fs
        self._path = self._tools.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names of the entries in ``directory`` that match a glob pattern."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others."""
        matches = self._matches(directory, pattern)
        return matches[-1].getPath().getName() if matches else None

    def walk(self, pattern: str, skip: Callable[[str], object]) -> Iterator[ListedFile]:
        """Recursively yield files that match a glob pattern or are under a matching directory.

        Entries below a match are excluded if ``skip(name)`` is true. Each level of the tree takes
        a small, fixed number of JVM calls, regardless of how many entries it has.
        """
        statuses, depth = self._fs.globStatus(self._path(pattern)), 0
        while statuses:
            directories = []
            columns = [
                self._column(statuses, getter)
                for getter in ("getPath", "getLen", "isDirectory")
            ]
            for path, size, is_dir in zip(*columns, strict=True):
                parts = tuple(path.rsplit("/", max(depth, 1))[1:])
                if depth and skip(parts[-1]):
                    continue
                if is_dir == "true":
                    directories.append(path)
                else:
                    yield ListedFile(path, int(size), parts)
            statuses, depth = (
                self._entries(directories) if directories else None
            ), depth + 1

    def copy(self, source: str, target: str) -> str:
        """Copy a file to a new path on any file system and return the fully qualified target."""
        hadoop_conf = self._fs.getConf()
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(hadoop_conf)
        self._tools.FileUtil.copy(
            self._fs, self._path(source), target_fs, target_path, False, hadoop_conf
        )
        return target_fs.makeQualified(target_path).toString()

    def remove(self, path: str) -> None:
        """Recursively delete a path. Only use on paths the caller created in the current run."""
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was created by another writer")

    def create_folder(self, path: str) -> str:
        """Create a directory and any missing parents, and return its fully qualified path."""
        self._fs.mkdirs(self._path(path))
        return self._fs.makeQualified(self._path(path)).toString()

    def create_session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
        session_dir = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self.create_folder(session_dir)
        self._fs.deleteOnExit(self._path(session_dir))
        return session_dir

    def _matches(self, directory: str, pattern: str):
        return (
            self._fs.globStatus(self._path(join_path(escape_glob(directory), pattern)))
            or []
        )

    def _entries(self, directories: list[str]):
        splitter = self._jvm.java.util.regex.Pattern.compile(_SEPARATOR)
        paths = splitter.split(_SEPARATOR.join(directories))
        return self._fs.listStatus(
            self._jvm.org.apache.hadoop.util.StringUtils.stringToPath(paths)
        )

    def _column(self, statuses, getter: str) -> list[str]:
        """Return a getter's result for each ``FileStatus`` as a string, looping inside the JVM."""
        invoke = self._jvm.java.lang.invoke
        scala = self._jvm.scala
        method = self._tools.FileStatus._java_lang_class.getMethod(getter, None)
        function = invoke.MethodHandleProxies.asInterfaceInstance(
            scala.Function1._java_lang_class,
            invoke.MethodHandles.publicLookup().unreflect(method),
        )
        values = scala.collection.mutable.ArraySeq.make(statuses).map(function)
        return values.mkString(_SEPARATOR).split(_SEPARATOR)
