"""Directory operations with atomic publishing, for any file system that Spark can write to."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_path(uri: str) -> str:
    """Decode ``uri`` and escape glob characters so Spark's readers match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


class Folder:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide.

    Publishing relies on atomic directory renames, as Spark's streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()

    @property
    def depth(self) -> int:
        """The number of path segments from the file system root to this directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).depth()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def names(self, inside: str = "") -> list[str]:
        """List entry names in this directory or its subdirectory ``inside``; empty if it does not exist."""
        if not self.has(inside):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(inside))
        ]

    def partitions(self, column: str, inside: str = "") -> list[str]:
        """List the values of the ``column=value`` partitions in this directory or its subdirectory ``inside``."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names(inside)
            if name.startswith(f"{column}=")
        ]

    def create(self, name: str = "") -> None:
        """Create this directory, or its subdirectory ``name``, if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str, into: "Folder | None" = None) -> None:
        """Atomically move an entry, optionally ``into`` a directory on the same file system. Fail if the target exists."""
        target_dir = into or self
        target_path = target_dir._entry(new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path):
            raise FileExistsError(
                f"another writer has published {target_dir.child(new_name)}"
            )
        if not self._files.rename(self._entry(name), target_path):
            raise OSError(
                f"cannot rename {self.child(name)} to {target_dir.child(new_name)}"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the name of a hidden staging directory, which is renamed to ``name`` if the block succeeds."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
            self.move(staging_dir, name)
        except Exception:
            self._files.delete(self._entry(staging_dir), True)
            raise
        self._published.add(name)

    @contextmanager
    def adding(self, names: Iterable[str]) -> Iterator[None]:
        """Mark any subdirectories in ``names`` that the block creates as published by this instance."""
        missing_names = [name for name in names if not self.has(name)]
        yield
        self._published.update(filter(self.has, missing_names))

    def discard_own(self, name: str) -> None:
        """Delete ``name`` only if it is, or is inside, a subdirectory published by this instance."""
        if name.partition("/")[0] in self._published:
            self._files.delete(self._entry(name), True)
            self._published.discard(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
