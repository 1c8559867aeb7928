"""Folder operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any file system Spark can read and write.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def children(self) -> list[str]:
        """Return sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def contains(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def create(self, name: str) -> None:
        """Create an empty subfolder to use as a marker."""
        self._fs.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.contains(new_name):
            raise FileExistsError(f"{self._child(new_name).toString()} already exists")
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Cannot rename {self._child(name).toString()} to {new_name}")

    def _child(self, name: str):
        return self._to_path(self._path, name)


class TemporaryFolder:
    """A temporary folder created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._made = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._made.getFileSystem(spark._jsc.hadoopConfiguration())
        if self._fs.exists(self._made):
            raise FileExistsError(f"{self.path} already exists")
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
