"""Manage folders and small JSON metadata files on any file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# The fixed schema of Spark's `binaryFile` source. Files are not opened unless `content` is selected.
LISTING_DDL = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)

# Only paths created by this process may be deleted.
_made_by_this_process: set[str] = set()


def base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def build_glob_pattern(parent: str, paths: Iterable[str]) -> str:
    """Build a glob matching exactly `paths` under `parent`. Brace expansion consumes one level of escaping."""
    subpaths = (literal_path(path.removeprefix(f"{parent}/")) for path in paths)
    return (
        literal_path(parent)
        + "/{"
        + ",".join(re.sub(r"([{},\\])", r"\\\1", path) for path in subpaths)
        + "}"
    )


def can_be_streamed(path: str) -> bool:
    """Check that `path` has no glob characters, which make Spark's file stream read the rest of the batch twice."""
    return literal_path(path) == path


class Files:
    """Wraps the Hadoop file system for `root`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create the folder {path}")

    def make_new_folder(self, prefix: str) -> str:
        """Create a folder at `prefix` plus a random suffix, so that it contains no pre-existing files."""
        path = f"{prefix}{uuid.uuid4().hex[:16]}"
        self.make_folder(path)
        _made_by_this_process.add(path)
        return path

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named folder under the root. Hadoop deletes it when this process exits."""
        path = self.make_new_folder(f"{self.root}/{prefix}-")
        self._fs.deleteOnExit(self._path(path))
        return path

    def is_own(self, path: str) -> bool:
        """Check whether this process created `path` or an ancestor with `write_note` or `make_new_folder`."""
        parts = path.split("/")
        prefixes = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
        return ".." not in parts and not _made_by_this_process.isdisjoint(prefixes)

    def remove_own(self, path: str) -> tuple[int, int]:
        """Recursively delete `path` and return its file and byte counts. Raises PermissionError unless `is_own`."""
        if not self.is_own(path):
            raise PermissionError(f"{path} was not made by this process")
        summary = self._fs.getContentSummary(self._path(path))
        if not self._fs.delete(self._path(path), True):
            raise OSError(f"cannot remove {path}")
        _made_by_this_process.discard(path)
        return summary.getFileCount(), summary.getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def bytes_in(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises FileExistsError if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rsplit("/", 1)[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def write_note(self, path: str, content: Any) -> None:
        """Atomically write a new JSON metadata file. Never overwrites an existing file."""
        temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
        self._write_json(temp_path, content, overwrite=False)
        self.move(temp_path, path)
        _made_by_this_process.add(path)

    def write_hint(self, path: str, content: Any) -> None:
        """Overwrite a JSON hint file in place. Unlike with `write_note`, the file may be stale or unreadable."""
        self._write_json(path, content, overwrite=True)

    def read_hint(self, path: str) -> Any:
        try:
            return self.read_note(path) if self.exists(path) else None
        except (Py4JJavaError, ValueError):
            return None

    def read_note(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _write_json(self, path: str, content: Any, overwrite: bool) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


class Journal:
    """A log of JSON entries in one folder, numbered sequentially from 1."""

    def __init__(self, files: Files, folder: str) -> None:
        self._files = files
        self.folder = folder
        self._hint = f"{folder}/_newest"

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Lists the folder only if the hint is missing or invalid."""
        number = self._files.read_hint(self._hint)
        if not number or not self.holds(number):
            return max(self.numbers(), default=0)
        while self.holds(number + 1):
            number += 1
        return number

    def numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json")) for name in self._files.names(self.folder)
        ]

    def holds(self, number: int) -> bool:
        return self._files.exists(self.path(number))

    def read(self, number: int) -> Any:
        return self._files.read_note(self.path(number))

    def write(self, number: int, content: Any) -> None:
        """Write entry `number`. Raises FileExistsError if another writer has already written it."""
        self._files.write_note(self.path(number), content)
        # Keep the hint current: earlier entries may expire, so scanning forward from a stale hint could stop at a gap.
        self._files.write_hint(self._hint, number)

    def path(self, number: int) -> str:
        return f"{self.folder}/{number:09d}.json"
