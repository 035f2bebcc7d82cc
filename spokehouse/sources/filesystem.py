"""File and folder operations on the file system that Spark is configured to use."""

import posixpath
import re
from collections.abc import Iterator
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the glob characters in ``path`` that Spark and Hadoop would expand."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = cache(partial(getattr, spark._jvm))
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self, path: str) -> str:
        """Return the absolute, percent-encoded form of ``path``, as Spark's file sources report it."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entries of ``folder`` that Spark does not treat as hidden, or ``[]`` if it is missing."""
        return self.glob(folder, "[^_.]*")

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to ``folder``.

        The paths are transferred from the JVM as a single string.
        """
        statuses = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        hadoop_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths = self._java("scala.Predef").genericWrapArray(hadoop_paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in paths.split("\0")
            if path
        )

    def has_match(self, folder: str, pattern: str) -> bool:
        return (
            len(self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))) > 0
        )

    def files_under(self, path: str) -> Iterator[str]:
        """Yield ``path`` if it is a file, otherwise all files under it recursively, including hidden ones."""
        if self._fs.getFileStatus(self._path(path)).isFile():
            yield path
        else:
            for name in self.glob(path, "*"):
                yield from self.files_under(f"{path}/{name}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file by streaming it to ``target``, which may be on another file system."""
        source = self._path(source)
        target = self._path(target)
        hadoop_conf = self._fs.getConf()
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._fs,
            source,
            target.getFileSystem(hadoop_conf),
            target,
            False,
            hadoop_conf,
        )

    def size_bytes(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder(FileSystem):
    """A new, uniquely named folder under ``parent``. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str = "spokehouse"):
        super().__init__(spark, parent)
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self.make_folder(self.path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def until_exit(self) -> str:
        """Schedule the folder for deletion when the application exits, and return its path."""
        self._fs.deleteOnExit(self._path(self.path))
        return self.path
