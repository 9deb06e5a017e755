"""Directory operations on any file system available to the Spark session."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def path(self) -> str:
        """The absolute path without scheme and host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._path)

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._fs.exists(self._path_type(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching absolute paths."""
        entries = self._fs.globStatus(self._path) or ()
        return [entry.getPath().toUri().getPath() for entry in entries]

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete the directory now, but only if :meth:`create_temporary` created it."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def touch(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._fs.createNewFile(self._path_type(self._path, name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._fs.create(self._path_type(self._path, name), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._path_type(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, both relative to this directory."""
        paths = (self._path_type(self._path, name) for name in (source, target))
        if not self._fs.rename(*paths):
            raise OSError(f"Could not move {source} to {target} in {self.uri}")
